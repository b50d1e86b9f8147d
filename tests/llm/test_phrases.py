"""Phrase mining against a direct count, and quotient filters against plain counters."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from parcelscope.llm import phrases, quotient_filter


@pytest.mark.parametrize("words,word_bits,part_bits", [(2, 3, 0), (2, 15, 4), (3, 21, 2), (4, 16, 3), (5, 25, 6), (5, 13, 1), (1, 1, 5)])
def test_filters_hold_every_sequence(words, word_bits, part_bits):
    rng = np.random.default_rng(words * word_bits)
    layout = quotient_filter.Layout(words, word_bits, part_bits)
    rows = rng.integers(0, 1 << word_bits, size=(3000, words)) >> rng.integers(0, word_bits, size=(3000, 1))
    rows[:2500] = rows[0]
    shards = [layout.write(*layout.counted(*layout.permute(list(part.T)))).to_pylist() for part in np.array_split(rows, 4)]
    found = Counter()
    for part in range(1 << part_bits):
        stored = [row for shard in shards for row in shard if row["part"] == part]
        if stored:
            high, low, counters = layout.merged(stored)
            for *sequence, n in zip(*layout.restore(high, low), counters):
                found[tuple(int(x) for x in sequence)] += int(n)
    assert found == Counter(tuple(row) for row in rows.tolist())


def brute(rows, min_count, max_words, top):
    """The contract by plain counting."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                own.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        inside = {
            q[i : i + k] for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= own[q[i : i + k]]
        }
        ranked = []
        for phrase, a in often.items():
            if phrase in inside:
                continue
            cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return found


def test_phrases_match_a_direct_count(spark):
    # Texts made up for the test.
    rng = random.Random(4)
    words = ["new", "York", "CITY", "post", "office", "é", "a", "the", "Zoë", "x" * 300]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", " . "]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None, "und"]), text + rng.choice(["New York city post office", "", "the the the the"])))
    rows += [("en", None), ("fr", ""), ("fr", "."), (None, "new york " * 5000)] + [rows[0]] * 30
    table = spark.createDataFrame(rows, "lang string, text string")
    for min_count, max_words, top in ((5, 5, 2000), (20, 3, 7)):
        found = {tuple(r) for r in phrases.mine_phrases(table, min_count, max_words, top).collect()}
        assert found == brute(rows, min_count, max_words, top)
    assert phrases.mine_phrases(table.limit(0)).count() == 0
