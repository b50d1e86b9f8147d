"""Every stage of the corpus pipeline on small made-up tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import odd_texts, prose, table

# Names that the operators use for their own columns.
OWN_NAMES = (
    "score", "size", "range", "times", "whole", "cut", "extra", "weight", "target", "source_size",
    "fingerprint", "group", "component_id", "count", "kept", "judged", "toxic", "quality", "ids",
)


@pytest.fixture(scope="module")
def root(spark):
    """Labels for the documents below: every fifth one toxic, every seventh bad."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    labels = spark.range(60).select(
        F.col("id").alias("doc_id"), (F.col("id") % 7 != 0).cast("int").alias("quality"),
        (F.col("id") % 5 == 0).cast("int").alias("toxic"),
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


def made_up(spark):
    texts = odd_texts() + [prose(s) + (" zzblorg" if (s + 10) % 5 == 0 else "") for s in range(50)]
    return table(spark, texts).withColumns({name: F.lit(f"own {name}") for name in OWN_NAMES})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_keeps_other_columns_and_takes_an_empty_table(spark, root, name, stage):
    documents = made_up(spark)
    done = stage(spark, documents, root)
    rows = done.collect()
    assert rows
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert done.columns == documents.columns
        given = set(documents.collect())
        assert set(rows) <= given
    assert stage(spark, documents.limit(0), root).count() == 0


def test_toxic_documents_go(spark, root):
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, made_up(spark), root).collect()}
    assert not kept & set(range(10, 60, 5))
    assert kept >= {i for i in range(10, 60) if i % 5}
