"""Counts over whole texts, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.llm.storage import bind

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def words(text: Column) -> Column:
    """The runs of characters other than space, tab and the line-break characters; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def _occurrences(text: Column, characters: str) -> Column:
    left = text
    for character in characters:
        left = F.replace(left, F.lit(character), F.lit(""))
    return F.length(text) - F.length(left)


def _repeated_words(tokens: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more, the first occurrence included."""

    def covered(windows: Column) -> Column:
        def count(ordered: Column) -> Column:
            size = F.size(ordered)
            again = F.filter(
                ordered,
                lambda x, i: ((i > 0) & (F.get(ordered, i - 1)["key"] == x["key"]))
                | ((i + 1 < size) & (F.get(ordered, i + 1)["key"] == x["key"])),
            )
            starts = F.array_sort(F.transform(again, lambda x: x["at"]))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
                lambda a, at: F.struct(
                    (at + WINDOW).alias("end"), (a["total"] + at + WINDOW - F.greatest(at, a["end"])).alias("total")
                ),
                lambda a: a["total"],
            )

        keyed = F.transform(windows, lambda key, i: F.struct(key.alias("key"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bind(F.array_sort(keyed), count)).otherwise(0)

    def windows(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - WINDOW),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]),
        )

    whole = bind(bind(F.transform(tokens, lambda w: F.xxhash64(w)), windows), covered)
    return F.when(F.size(tokens) > WINDOW, whole).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts (bigint) over the whole text; all zero for a null or empty one.

    n_words, word_chars (code points in words), n_symbols (characters of
    ``SYMBOLS``), n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words inside repeated windows of eight), n_distinct_words and
    n_exclamations.
    """
    full = F.coalesce(text, F.lit(""))

    def repeated_lines(lines: Column) -> Column:
        return F.size(lines) - F.size(F.array_distinct(lines))

    def counts(tokens: Column) -> Column:
        lines = F.filter(F.split(full, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
        columns = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": _occurrences(full, SYMBOLS),
            "n_dup_lines": bind(lines, repeated_lines),
            "n_repeat_words": _repeated_words(tokens),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_exclamations": _occurrences(full, "!"),
        }
        return F.struct(*[value.cast("bigint").alias(name) for name, value in columns.items()])

    return bind(words(text), counts)
