"""Laws the jobs keep: zone independence, repeats and replays, input order."""

import tempfile

from pyspark.sql import functions as F

from parcelscope.plans import backlog, history
from parcelscope.sources.lake import read_table

TABLES = ("scans", "waybills", "offices", "packages", "version_ledger")


def _copy(spark, src, changes):
    """A copy of the tables under a new root, with some tables rewritten."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in TABLES:
        df = read_table(spark, src, name)
        if name in changes:
            df = changes[name](df)
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_the_session_zone(spark, sf0001):
    utc = backlog.backlog_detail(spark, sf0001).collect()
    ages = history.time_text_normalise(spark, sf0001).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        assert sorted(backlog.backlog_detail(spark, sf0001).collect()) == sorted(utc)
        local = history.time_text_normalise(spark, sf0001).collect()
        assert sorted((r.parcel_id, r.sent_at_ms) for r in local) == sorted((r.parcel_id, r.sent_at_ms) for r in ages)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_exact_repeats_change_nothing(spark, sf0001):
    twice = _copy(spark, sf0001, {"scans": lambda df: df.unionByName(df), "waybills": lambda df: df.unionByName(df),
                                  "offices": lambda df: df.unionByName(df)})
    assert _same(backlog.backlog_detail(spark, twice), backlog.backlog_detail(spark, sf0001))
    assert _same(history.scan_replay_dedup(spark, twice), history.scan_replay_dedup(spark, sf0001))
    assert _same(history.office_directory_load(spark, twice), history.office_directory_load(spark, sf0001))


def test_older_relanded_copies_change_nothing(spark, sf0001):
    def older(df):
        copies = df.withColumn("ingest_id", F.lit("1000.0")).withColumn("office", F.lit("ELSEWHERE"))
        return df.unionByName(copies)

    replayed = _copy(spark, sf0001, {"scans": older})
    assert _same(history.scan_replay_dedup(spark, replayed), history.scan_replay_dedup(spark, sf0001))
    assert _same(backlog.backlog_detail(spark, replayed), backlog.backlog_detail(spark, sf0001))


def test_input_order_and_partitioning_do_not_matter(spark, sf0001):
    shuffled = _copy(spark, sf0001, {name: (lambda df: df.repartition(7).orderBy(F.rand(3)))
                                     for name in ("scans", "waybills", "offices")})
    assert _same(backlog.backlog_detail(spark, shuffled), backlog.backlog_detail(spark, sf0001))
    assert _same(history.office_directory_load(spark, shuffled), history.office_directory_load(spark, sf0001))
    assert _same(history.latest_waybill(spark, shuffled), history.latest_waybill(spark, sf0001))
