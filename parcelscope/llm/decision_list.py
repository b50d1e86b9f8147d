"""Learned quality rules: an ordered list of threshold conjunctions.

Sequential covering: each rule grows one threshold condition at a time towards
rows labelled bad, on part of the labelled rows; it is then cut back to the
prefix that does best on the rest, and rows it covers are set aside before the
next rule.  The rules read as ``repeat_share > 0.42 AND mean_word_chars <= 5.1``
and are applied as one ordered Spark CASE expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import bind, stored
from parcelscope.llm.text_statistics import text_statistics

MEASURES = {
    "symbols_per_word": "n_symbols",
    "repeat_share": "n_repeat_words",
    "dup_lines_per_word": "n_dup_lines",
    "distinct_share": "n_distinct_words",
    "mean_word_chars": "word_chars",
    "exclamations_per_word": "n_exclamations",
}


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    limit: float

    def holds(self, measures: Column) -> Column:
        value = measures[self.measure]
        return value > self.limit if self.above else value <= self.limit

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:g}"


Rule = tuple[Condition, ...]


def measures_of(statistics: Column) -> Column:
    """The rules' inputs: each count for each word (zero without words)."""
    size = F.greatest(statistics["n_words"], F.lit(1))
    return F.struct(*[(statistics[count] / size).alias(name) for name, count in MEASURES.items()])


def _covers(rule: Rule, measures: Column) -> Column:
    holds = F.lit(True)
    for condition in rule:
        holds = holds & condition.holds(measures)
    return holds


def first_match(rules: list[Rule], measures: Column) -> Column:
    """The number (from 1) of the first rule that covers a row; null if none does."""
    number = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        number = F.when(_covers(rule, measures), i).otherwise(number)
    return number


def _gain(bad: int, good: int, before_bad: int, before_good: int) -> float:
    """First-order information gain of a condition that leaves ``bad`` and ``good`` rows."""
    if not bad:
        return 0.0
    return bad * (log2(bad / (bad + good)) - log2(before_bad / (before_bad + before_good)))


def _with_bins(labelled: DataFrame) -> tuple[DataFrame, dict[str, list[float]]]:
    """Add ``bins``: for each measure, how many of its candidate thresholds the row's value is above.

    Candidates are quantiles of all rows and of the bad ones, and the middles between them.
    """
    shares = [i / 33 for i in range(1, 33)]
    quantiles = [
        F.percentile_approx(F.when(F.col("bad") >= least, F.col("m")[name]), shares, 1000).alias(f"{name}{least}")
        for name in MEASURES for least in (0, 1)
    ]
    found = labelled.agg(*quantiles).first()
    limits: dict[str, list[float]] = {}
    for name in MEASURES:
        edges = sorted({*(found[f"{name}0"] or []), *(found[f"{name}1"] or [])})
        limits[name] = sorted({*edges, *((a + b) / 2 for a, b in zip(edges, edges[1:]))})

    def bin_of(name: str) -> str:
        candidates = ", ".join(f"{x!r}D" for x in limits[name])
        return f"struct('{name}' AS measure, size(filter(array({candidates}), x -> m.{name} > x)) AS bin)"

    bins = ", ".join(bin_of(name) for name in MEASURES if limits[name])
    return labelled.withColumn("bins", F.expr(f"array({bins})")), limits


def _best_condition(
    rows: DataFrame, limits: dict[str, list[float]], barred: set[tuple[str, bool]]
) -> tuple[Condition | None, int]:
    """The condition with the most gain, and the good rows that it leaves; none on a ``barred`` side of a measure.

    Of neighbouring thresholds that do equally well, the middle one is taken.
    """
    counted = rows.select("bad", F.explode("bins").alias("x")).groupBy("x.measure", "x.bin").agg(
        F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")
    ).collect()
    tied: list[tuple[Condition, int]] = []
    gain = 1e-9
    for name, candidates in limits.items():
        own = [r for r in counted if r.measure == name]
        totals = {c: sum(r[c] for r in own) for c in ("bad", "good")}
        for above in (side for side in (True, False) if (name, side) not in barred):
            for k, limit in enumerate(candidates):
                bad, good = (sum(r[c] for r in own if (r.bin > k) == above) for c in ("bad", "good"))
                new = _gain(bad, good, totals["bad"], totals["good"])
                condition = Condition(name, above, limit)
                if new > gain + 1e-9:
                    tied, gain = [(condition, good)], new
                elif tied and new > gain - 1e-9 and (tied[0][0].measure, tied[0][0].above) == (name, above):
                    tied.append((condition, good))
    return tied[len(tied) // 2] if tied else (None, 0)


def learn_rules(
    labelled: DataFrame, max_conditions: int = 3, min_precision: float = 0.95, min_rows: int = 3
) -> list[Rule]:
    """Rules for the rows labelled bad.

    ``labelled`` has ``m`` (the struct of measures), ``bad`` (0 or 1) and
    ``part`` (0 to 2; rows of part 0 judge the rules that the others grew).  A
    rule is kept if at least ``min_precision`` of the rows it covers there are
    bad, so that good texts stay.  After one that is not, the next begins with
    another measure, or another side of it, and the same rows.  Learning ends when
    no condition tells bad rows from good ones.  Without bad or good rows there are
    no rules.
    """
    if labelled.select("bad").distinct().count() < 2:
        return []
    binned, limits = _with_bins(labelled)
    left = stored(binned, "binned")
    rules: list[Rule] = []
    barred: set[tuple[str, bool]] = set()
    while True:
        rule: Rule = ()
        growing = left.where("part <> 0")
        while len(rule) < max_conditions:
            condition, good = _best_condition(growing, limits, set() if rule else barred)
            if condition is None:
                break
            rule += (condition,)
            growing = growing.where(condition.holds(F.col("m")))
            if not good:
                break
        if not rule:
            break
        start = rule[0]
        judged = left.where("part = 0").agg(*[
            F.sum(F.when(_covers(rule[: k + 1], F.col("m")), value)).alias(f"{name}{k}")
            for k in range(len(rule)) for name, value in (("bad", F.col("bad")), ("all", F.lit(1)))
        ]).first()
        bad, covered = zip(*[(judged[f"bad{k}"] or 0, judged[f"all{k}"] or 0) for k in range(len(rule))])
        best = max(range(len(rule)), key=lambda k: ((2 * bad[k] - covered[k]) / max(covered[k], 1), bad[k]))
        tightest = {(c.measure, c.above): c for c in rule[: best + 1]}
        rule = tuple(tightest.values())
        if covered[best] >= min_rows and bad[best] >= min_precision * covered[best]:
            rules.append(rule)
            left = left.where(~_covers(rule, F.col("m")))
            barred = set()
        else:
            barred.add((start.measure, start.above))
    return rules


def fit_quality_rules(documents: DataFrame, labels: DataFrame, sample_size: int = 10_000) -> list[Rule]:
    """Learn rules from the labelled texts of ``documents``.

    ``labels`` has doc_id and quality (1 good, 0 bad; others are ignored).  At
    most ``sample_size`` labelled ids are used, chosen by hash.
    """
    marked = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(
        F.max(1 - F.col("quality")).alias("bad")
    )
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    rows = documents.select("doc_id", "text").join(marked, "doc_id").select(
        "bad", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(3)).alias("part"),
        bind(text_statistics(F.col("text")), measures_of).alias("m"),
    )
    return learn_rules(stored(rows, "labelled"))


def judge(text: Column, rules: list[Rule], min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """A struct with the text's statistics, base_failed, rule (the first that rejects it, or null) and kept.

    Texts under ``min_words`` words, or with more than ``max_repeat_percent`` of
    their words inside repeated windows, fail before any learned rule.
    """

    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > max_repeat_percent * s["n_words"])
        rule = bind(measures_of(s), lambda m: first_match(rules, m))
        return F.struct(
            *[s[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"), rule.alias("rule"), (~failed & rule.isNull()).alias("kept"),
        )

    return bind(text_statistics(text), verdict)
