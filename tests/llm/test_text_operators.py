"""Text operators against brute-force versions and the tokenizer libraries, on small made-up rows."""

import os
import random
import time
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from parcelscope.llm import decision_list, mixing, ordinal_grades, simhash, string_kernel, token_counts, word_bpe
from parcelscope.llm.long_texts import in_parts
from parcelscope.llm.vantage_forest import grow_forest, link_leaf

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, text_key string, place string"
WORDS = "the quick brown fox jumps over a lazy dog while nine small birds sing near an old stone bridge".split()


def prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(30)) for _ in range(words))


def odd_texts():
    """Made-up texts: empty, null, only spaces, repeated, very long, and with special tokens."""
    return [None, "", " \n\t ", "one", prose(1), prose(1), "é ß İ Σς <|endoftext|> don't", "ab " * 40_000, "a" * 3000, "x y\x0bz"]


def table(spark, texts, sources=("s1", "s2", None)):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "k", "p") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None, None), rows[-1]], SCHEMA)


def tokenizer(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def test_near_duplicates_match_brute_force(spark):
    texts = odd_texts() + [prose(s, 400) for s in range(20)] + [prose(s, 400) + " more" for s in range(20)]
    rows = simhash.near_duplicates(table(spark, texts), 4, 4).collect()
    prints = {i: expected_print(t) for i, t in enumerate(texts)} | {None: expected_print("no id")}
    assert len(rows) == len(texts) + 2
    group = {i: i for i in range(len(texts))}
    for _ in texts:
        for i in group:
            group[i] = min(group[j] for j in group if (prints[i] ^ prints[j]).bit_count() <= 4)
    for r in rows:
        assert r.fingerprint == f"{prints[r.doc_id]:016x}"
        assert r.component_id == group.get(r.doc_id)
    kept = simhash.drop_near_duplicates(table(spark, texts), 4, 4)
    assert sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(group.values()))
    assert kept.columns == table(spark, texts).columns
    assert simhash.near_duplicates(table(spark, texts).limit(0), 4, 4).count() == 0


def test_trees_lose_no_close_pair():
    import numpy as np

    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    near = base[:300] ^ np.array([np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 4, dtype=np.uint64)) for _ in range(300)])
    prints = np.unique(np.concatenate([base, near]))
    met = set()
    for tree in grow_forest(prints[::3], len(prints), 100, 4):
        row, leaf, home = tree.visits(prints)
        assert home.sum() == len(prints)
        for number in np.unique(leaf):
            at = leaf == number
            met |= set(zip(*(x.tolist() for x in link_leaf(prints[row[at]], home[at], 4))))
    close = {frozenset(map(int, (a, b))) for a in prints for b in prints[np.bitwise_count(prints ^ a) <= 4] if a != b}
    assert {p for p in close} <= {frozenset(p) for p in met} and len(close) >= 250


def test_bpe_round_trip_matches_library(spark):
    library = Tokenizer.from_file(tokenizer())
    texts = odd_texts()
    encoded = word_bpe.encode(table(spark, texts), tokenizer())
    decoded = {r.doc_id: r.text for r in word_bpe.decode(encoded, tokenizer()).collect()}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(table(spark, texts), tokenizer()).collect()}
    for r in encoded.where("doc_id IS NOT NULL").collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and counts[r.doc_id] == len(ids)
        assert decoded[r.doc_id] == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_spliced_chunks_count_as_the_whole(name):
    with open(tokenizer(name), "rb") as file:
        counter = token_counts.Counter(os.path.splitext(name)[1], file.read())
    for text in (prose(3, 3000), "é à " * 3000, "a" * 9000):
        assert token_counts.count_in_chunks(text, counter.encode, 2000, 20) == len(counter.encode(text))


@pytest.mark.parametrize("letters", ["ab", "aaaab", "thequickbrownfoxé", "a"])
def test_long_words_merge_as_in_the_library(letters):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    draw = random.Random(len(letters))
    texts = ["".join(draw.choice(letters) for _ in range(size)) for size in (401, 1500, 9000)] + [letters * 2000]
    library = Tokenizer.from_str(specification)
    encoded = word_bpe.WordBpe(specification).encode_parts(texts)
    assert [e[1] for e in encoded] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]


def test_merging_looks_again_only_at_changed_pairs(monkeypatch):
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    # Words made up for the test.
    draw = random.Random(7)
    texts = [" ".join("".join(draw.choices("etaoinshr", k=draw.randrange(1, 60))) for _ in range(300)) for _ in range(5)]
    looked_up, look_up = [], word_bpe.WordBpe._pair_ranks
    monkeypatch.setattr(word_bpe.WordBpe, "_pair_ranks", lambda self, *pairs: looked_up.append(len(pairs[0])) or look_up(self, *pairs))
    encoded = word_bpe.WordBpe(specification).encode_parts(texts)
    library = Tokenizer.from_str(specification)
    assert [e[1] for e in encoded] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]
    # Each letter once, then at most two pairs for each merge.
    assert sum(looked_up) <= 3 * sum(map(len, texts))


@pytest.mark.parametrize("known_bytes", [0, 2_000, 32_000_000])
def test_encodings_do_not_depend_on_what_is_remembered(monkeypatch, known_bytes):
    monkeypatch.setattr(word_bpe, "KNOWN_BYTES", known_bytes)
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    bpe, library = word_bpe.WordBpe(specification), Tokenizer.from_str(specification)
    texts = [t for t in odd_texts() if t is not None] + [prose(s, 200) for s in range(6)]
    for group in (texts[:4], texts[2:9], texts[7:], texts, []):
        for text, (count, ids, decoded, _) in zip(group, bpe.encode_parts(group), strict=True):
            expected = library.encode(text, add_special_tokens=False).ids
            assert (count, ids) == (len(expected), " ".join(map(str, expected)))
            assert decoded == library.decode(expected, skip_special_tokens=False)


def test_token_ids_take_little_memory():
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        specification = file.read()
    # Words made up for the test, with special tokens, odd spaces and an empty text.
    words = [f"{i:x}parcel" for i in range(40_000)]
    texts = [" ".join(words), "", " \n ", *odd_texts(), "a<|endoftext|>b <|endoftext|>"]
    texts = [t for t in texts if t is not None]
    expected = [ids for *_, ids in word_bpe.WordBpe(specification).encode_parts(texts)]
    bpe = word_bpe.WordBpe(specification)
    tracemalloc.start()
    try:
        assert bpe.ids_of_parts(texts[:1]) == expected[:1]
        kept = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert kept < 300 * len(words)
    assert bpe.ids_of_parts(texts) == expected


def test_small_groups_leave_texts_whole():
    texts = ["a b " * 50, None, "", "c" * 90, "d e " * 200]
    groups = list(in_parts(iter(texts), limit=500, together=100))
    assert [rows for rows, _ in groups] == [[0], [2, 3, 4], [4]]
    for row in (0, 2, 3, 4):
        assert "".join(p for rows, parts in groups for r, p in zip(rows, parts) if r == row) == texts[row]


def test_unbroken_texts_take_time_in_proportion():
    draw = random.Random(1)
    text = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200_000))
    with open(tokenizer("word_bpe_49k.json"), "rb") as file:
        content = file.read()
    start = time.process_time()
    (encoded,) = word_bpe.WordBpe(content.decode()).encode_parts([text])
    merged = time.process_time()
    counted = token_counts.count_in_chunks(text, token_counts.Counter(".json", content).encode, 4000, 100)
    assert counted == encoded[0]
    assert merged - start < 20 and time.process_time() - merged < 20


def brute_repeats(words):
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(inside)


def test_statistics_match_brute_force(spark):
    texts = odd_texts() + [prose(1) + "\n#a\nb $\n#a\n" + prose(1), "one two " * 9, "a b c d e f g h " * 2]
    rows = table(spark, texts).where("doc_id IS NOT NULL").select("doc_id", decision_list.judge(F.col("text"), []).alias("j")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert r.j.n_words == len(words) and r.j.word_chars == sum(map(len, words))
        assert r.j.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.j.n_dup_lines == len(lines) - len(set(lines))
        assert r.j.n_repeat_words == brute_repeats(words)
        assert r.j.kept == (len(words) >= 20 and 100 * r.j.n_repeat_words <= 30 * len(words))


def test_learned_rules_reject_marked_texts(spark):
    # Made-up labels: texts full of symbols are bad.
    texts = [prose(i) if i % 3 else prose(i).replace(" ", "*** ") for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id bigint, quality int")
    documents = table(spark, texts).where("doc_id IS NOT NULL")
    rules = decision_list.fit_quality_rules(documents, labels)
    kept = {r.doc_id for r in documents.where(decision_list.judge(F.col("text"), rules)["kept"]).collect()}
    assert kept == {i for i in range(150) if i % 3}
    assert decision_list.fit_quality_rules(documents, labels.limit(0)) == []


def test_every_kind_of_bad_text_is_learned(spark):
    """Eight kinds of bad rows, made up, and good rows that share the first one's most telling measure."""
    draw = random.Random(8)
    names = list(decision_list.MEASURES)
    kinds = [(name, 9.0) for name in names] + [(name, -9.0) for name in names[:2]]
    rows = []
    for i in range(3000):
        m = {name: draw.uniform(-1, 1) for name in names}
        kind = i % 12
        if kind < 8:
            name, far = kinds[kind]
            m[name] = far + draw.random()
        # Half bad: no rule for these is good enough, and other rules must follow it.
        mixed = kind == 8
        if mixed:
            m[names[0]], m[names[1]] = 20 + draw.random(), draw.uniform(-1, 1)
        rows.append((m, int(kind < 8 or (mixed and draw.random() < 0.8)), i // 12 % 3, kind))
    layout = "m struct<" + ", ".join(f"{name}: double" for name in names) + ">, bad int, part int, kind int"
    labelled = spark.createDataFrame(rows, layout)
    rules = decision_list.learn_rules(labelled.drop("kind"))
    found = labelled.select("kind", "bad", decision_list.first_match(rules, F.col("m")).alias("rule")).collect()
    caught = Counter(r.kind for r in found if r.rule)
    assert all(caught[kind] == 250 for kind in range(8)), caught
    assert not any(caught[kind] for kind in range(9, 12))


def test_mix_reaches_targets(spark):
    documents = table(spark, [prose(i, 5 + i % 50) for i in range(300)] + odd_texts()[:4])
    rows = mixing.mixed_sizes(documents, (5.0, 2.0, 1.0), 1.5).collect()
    total = sum(r["size"] for r in rows)
    sources = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in sources) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * s for s, t in sources) and all(r.taken <= 2 * r["size"] and r.times <= 2 for r in rows)
    for size, target in sources:
        assert abs(sum(r.taken for r in rows if (r.source_size, r.target) == (size, target)) - target) < 0.02 * target
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mixed_sizes(documents, (5.0, 2.0, 1.0), 1.5).collect()))
    mixed = mixing.mix(documents, (5.0, 2.0, 1.0), 1.5)
    assert mixed.count() == sum(r.times for r in rows) and mixed.columns == documents.columns
    assert mixing.mixed_sizes(documents.limit(0), (1.0,), 1.5).count() == 0


def test_mix_passes_over_only_what_does_not_fit(spark):
    draw = random.Random(3)
    sizes = {"a": [40] * 300 + [20_000], None: [draw.randrange(400) for _ in range(300)] + [30_000]}
    rows = [(source, size, draw.randrange(2**63)) for source, listed in sizes.items() for size in listed]
    sized = spark.createDataFrame(rows, "source string, size bigint, place bigint")
    targets = {source: 1.5 * sum(listed) for source, listed in sizes.items()}
    sources = [(source, sum(listed), targets[source]) for source, listed in sizes.items()]
    plan = mixing.plan_mix(sized, spark.createDataFrame(sources, "source string, source_size bigint, target double"))
    found = {r.place: r.times for r in mixing._repetitions(sized, plan).collect()}
    left = {source: targets[source] - sum(listed) for source, listed in sizes.items()}
    for source, size, place in sorted(rows, key=lambda r: r[2]):
        fits = size <= left[source]
        left[source] -= size * fits
        assert size == 0 or found[place] == 1 + fits


def test_toxicity_tolerates_inserted_letters():
    # Made-up insults in made-up prose.
    texts = [prose(i) + (f" {('blorgh', 'snarkle')[i % 2]} " + prose(i + 999) if i % 4 < 2 else "") for i in range(200)]
    model = string_kernel.fit(texts, [i % 4 < 2 for i in range(200)])
    disguised = "blorgh blo*rgh snarkles blxorgh bloorrgh snarqkle blorghz".split() + ["b l o r g h", "s n a r k l e"]
    found = model.scores(model.worst([f"{prose(5002 + i)} {word} {prose(i)}" for i, word in enumerate(disguised)]))
    assert (found >= 0.5).all(), dict(zip(disguised, found))
    clean = ["", "a b c d e", "x y z " * 9, "b l u e b i r d s", "a", *[prose(5101 + i, 300) for i in range(20)]]
    assert (model.scores(model.worst(clean)) < 0.5).all()


def test_grades_are_ordered():
    # Made-up ratings: the more symbols, the worse.
    texts = [prose(i).replace(" ", (" ", "* ", "*** ")[i % 3]) for i in range(240)]
    model = ordinal_grades.fit(texts[:180], [2 - i % 3 for i in range(180)])
    chances = model.at_least(model.positions(texts[180:]))
    assert (chances[:, 0] >= chances[:, 1]).all()
    right = [round(c.sum()) == 2 - i % 3 for i, c in enumerate(chances, 180)]
    assert sum(right) >= 0.9 * len(right)
