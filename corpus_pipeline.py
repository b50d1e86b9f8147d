"""A training corpus from raw documents: filter, deduplicate, mix and tokenise.

Each stage takes (spark, documents, root), where ``root`` holds the tables that
its models learn from, and works on all that the stage before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelscope.llm import decision_list, mixing, simhash, string_kernel, word_bpe
from parcelscope.llm.queries import (
    MAX_BITS, MIX_SHARE, SHINGLE_WORDS, SOURCE_WEIGHTS, WORD_TOKENIZER, is_held_out, tokenizer_path,
)
from parcelscope.llm.storage import stored


def drop_toxic(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out())
    model = string_kernel.fit_on(documents, labels)
    return string_kernel.with_toxicity(documents, model, "toxicity__").where("toxicity__ < 0.5").drop("toxicity__")


def drop_low_quality(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base checks and every learned rule."""
    rules = decision_list.fit_quality_rules(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return documents.where(decision_list.judge(F.col("text"), rules)["kept"])


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(documents, SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return mixing.mix(documents, SOURCE_WEIGHTS, MIX_SHARE)


def tokenise(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return word_bpe.encode(documents, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", tokenise),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents of ``root``, each stored before the next reads it."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        documents = stored(stage(spark, documents, root), "corpus")
    return documents
