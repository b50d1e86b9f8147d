"""The operators applied to whole tables of a data folder.

Each function takes (spark, root) and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import (
    context_tree, decision_list, hilbert_search, host_paths, mixing, ordinal_grades, page_archive, phrases, simhash, string_kernel, token_counts, whitening, word_bpe,
)
from parcelscope.session import run_folder

SHINGLE_WORDS = 4
MAX_BITS = 4
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_TOKENS = 2048
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksum(doc_id: str = "doc_id"):
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by checksum of the id, whose labels no model learns from."""
    return _checksum(doc_id) % 5 == 0


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id among its near copies."""
    return simhash.near_duplicates(_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text statistics and whether the base and learned rules keep it."""
    documents = _table(spark, root, "documents")
    rules = decision_list.fit_quality_rules(documents, _table(spark, root, "labels"))
    return documents.select("doc_id", decision_list.judge(F.col("text"), rules).alias("judged")).select(
        "doc_id", "judged.*"
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    return mixing.mixed_sizes(_table(spark, root, "documents"), SOURCE_WEIGHTS, MIX_SHARE)


def document_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the text decoded from them."""
    return word_bpe.round_trip_digests(_table(spark, root, "documents"), tokenizer_path(WORD_TOKENIZER))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, from a model that never saw the held-out labels."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    model = string_kernel.fit_on(documents, _table(spark, root, "labels").where(~is_held_out()))
    return string_kernel.with_toxicity(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_quality_grades(spark: SparkSession, root: str) -> DataFrame:
    """Every document's expected grade and the chance of each grade or better; kept if grade 1 is likely.

    Grades come from the labels: 0 for bad texts, 1 for good but toxic ones, 2 for the rest.
    """
    documents = _table(spark, root, "documents")
    ratings = _table(spark, root, "labels").where(~is_held_out()).select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade")
    )
    graded = ordinal_grades.with_grades(documents, ordinal_grades.fit_on(documents, ratings))
    chance = [F.coalesce(F.get("at_least", i), F.lit(0.0)) for i in (0, 1)]
    return graded.select(
        "doc_id", "expected_grade", chance[0].alias("p_usable"), chance[1].alias("p_good"), (chance[0] >= 0.5).alias("kept")
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Every page's article text and its length."""
    texts = host_paths.extract_main_text(_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_path(WORD_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def page_archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives written in the shared folder."""
    folder = run_folder(spark, "archives")
    page_archive.write_archives(_table(spark, root, "pages"), folder)
    return page_archive.read_archives(spark, folder).drop("target_uri", "payload")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors by cosine of every embedding whose vec_id is divisible by 50."""
    return hilbert_search.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability under a byte model and a word model of six sevenths of the corpus."""
    held_out = _checksum() % 7 == 2
    documents = _table(spark, root, "documents")
    scores = context_tree.with_scores(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight directions in which all embeddings differ most, each with variance one.

    Entries are rounded to whole numbers first, so that sums and deviations are exact;
    a deviation beyond 64 bits is null.
    """
    finite = _table(spark, root, "embeddings").where(whitening.is_finite(F.col("embedding")))
    whole = finite.select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000).alias("embedding")
    )
    model = whitening.fit(whole)
    dimensions = len(model.mean) if model else 0
    count, *sums = whole.agg(F.count("*"), *[F.sum(F.get("embedding", i)) for i in range(dimensions)]).first()
    apart = F.zip_with(
        "embedding", F.array(*[F.lit(s).cast("bigint") for s in sums]), lambda x, s: (count * x - s).cast("decimal(19,0)")
    )
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    error = whitening.identity_error(whole, model, 8) if model else 0.0
    rows = whole.withColumn("deviation", deviation.try_cast("bigint"))
    return whitening.whiten(rows, model).select(
        "vec_id", "component", F.lit(count).cast("bigint").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best 2,000 phrases of each language among those that occur at least 100 times."""
    return phrases.mine_phrases(_table(spark, root, "documents"))
