"""Language-model scores against the sequential definition of context-tree weighting."""

from collections import Counter
from math import exp, lgamma, log, log10, pi

import pytest
from pyspark.sql import functions as F

from parcelscope.llm import context_tree
from parcelscope.llm.blocks import in_blocks

# Texts made up for the test; the flag says which the model learns from.
ROWS = [
    (1, "The cat sat on the mat. The cat  ran", True, 9),
    (2, "the cat sat\non the hat", False, 9),
    (3, None, True, 9),
    (4, "", False, 9),
    (5, "zebra été É", False, 9),
    (1, "The cat sat on the mat. The cat  ran", True, 9),
    (None, "cat" * 3000, True, 9),
    (8, " \t\n", None, 9),
]
COLUMNS = "doc_id bigint, text string, learns boolean, block int"


def told(text):
    """The bytes a model reads for a text."""
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return " ".join(lower.split()).encode() + b"\n"


def bit_counts(texts, depth):
    """Zeros and ones after every (context, bits told) of every length up to ``depth``."""
    counts = Counter()
    for text in texts:
        padded = bytes(depth) + text
        for at in range(depth, len(padded)):
            bits = f"{padded[at]:08b}"
            for length in range(depth + 1):
                for i in range(8):
                    counts[padded[at - length : at], bits[:i], bits[i]] += 1
    return counts


def brute_log10(text, counts, depth):
    """The text's probability by mixing estimates from the longest context down to none."""
    children = {}
    for context, bits, _ in counts:
        if context:
            children.setdefault((context[1:], bits), set()).add(context)
    weights = {}

    def own(context, bits):
        a, b = counts[context, bits, "0"], counts[context, bits, "1"]
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    def below(context, bits):
        return sum(weighted(c, bits) for c in children.get((context, bits), ()))

    def weighted(context, bits):
        if (context, bits) not in weights:
            mine = own(context, bits)
            if len(context) < depth:
                rest = below(context, bits)
                top = max(mine, rest)
                mine = top + log(exp(mine - top) + exp(rest - top)) - log(2)
            weights[context, bits] = mine
        return weights[context, bits]

    total, padded = 0.0, bytes(depth) + text
    for at in range(depth, len(padded)):
        bits = f"{padded[at]:08b}"
        for i in range(8):
            chance = None
            for length in range(depth, -1, -1):
                context = padded[at - length : at]
                a, b = counts[context, bits[:i], "0"], counts[context, bits[:i], "1"]
                here = ((b if bits[i] == "1" else a) + 0.5) / (a + b + 1)
                if chance is None:
                    chance = here
                else:
                    ratio = exp(min(below(context, bits[:i]) - own(context, bits[:i]), 700))
                    chance = (here + ratio * chance) / (1 + ratio)
            total += log10(chance)
    return total


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_scores_match_the_definition(spark, depth):
    rows = ROWS[:6] + [(None, "catcat", True, 9)]
    found = context_tree.with_scores(spark.createDataFrame(rows, COLUMNS), F.col("learns"), depth).collect()
    assert len(found) == len(rows)
    training = [told(text) for _, text, learns, _ in rows if learns]
    counts = bit_counts(training, depth)
    words = Counter(word for text in training for word in [*text.split(), "end"])
    size, distinct = sum(words.values()), len(words)
    for doc_id, text, _, _ in rows:
        row = next(r for r in found if r.doc_id == doc_id)
        tokens = [*told(text).split(), "end"]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(words[t] > 0 for t in tokens))
        assert row.train_tokens == size
        assert row.base_score == pytest.approx(sum(log10((words[t] + 1) / (size + distinct + 1)) for t in tokens), rel=1e-12)
        assert row.score == pytest.approx(brute_log10(told(text), counts, depth), rel=1e-9)


def test_all_rows_are_scored_without_training_texts_too(spark):
    table = spark.createDataFrame(ROWS, COLUMNS)
    assert context_tree.with_scores(table, F.col("learns")).count() == len(ROWS)
    untaught = context_tree.with_scores(table, F.lit(False)).collect()
    for row in untaught:
        assert row.bits_per_byte == pytest.approx(8) and row.base_score == 0 and row.n_known == 0
    assert context_tree.with_scores(table.limit(0), F.col("learns")).count() == 0


def test_familiar_words_cost_less_than_strange_ones(spark):
    taught = [(i, f"parcels number {i} leave the office in the morning", True, 0) for i in range(200)]
    tried = [(1000, "the parcels leave in the morning", False, 0), (1001, "qwx zzkj vvbnq pfft xkcd jjh qqq", False, 0)]
    scores = context_tree.with_scores(spark.createDataFrame(taught + tried, COLUMNS), F.col("learns"))
    cost = {r.doc_id: r.bits_per_byte for r in scores.where("doc_id >= 1000").collect()}
    assert cost[1000] < 2 and cost[1001] > 6


def test_the_keys_of_a_block_move_in_few_rows(spark, monkeypatch):
    rows = []

    def watched(*args, **options):
        blocks, asked = in_blocks(*args, **options)
        rows.append(asked.count())
        return blocks, asked

    monkeypatch.setattr(context_tree, "in_blocks", watched)
    context_tree.with_scores(spark.createDataFrame(ROWS, COLUMNS).coalesce(1), F.col("learns"))
    assert rows == [3]  # texts, words and contexts
