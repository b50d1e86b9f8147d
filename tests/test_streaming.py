import os
import tempfile

from pyspark.sql import functions as F

from parcelscope.plans import history
from parcelscope.plans.backlog import backlog_detail_of, backlog_summary_of
from parcelscope.plans.lake import Lake
from parcelscope.sources.lake import SCAN_SCHEMA, read_table
from parcelscope.streaming.backlog import (
    batch_writer,
    parcel_updates,
    read_backlog_stream,
    read_summary_counts,
    start_backlog_stream,
    store_backlog_base,
)
from parcelscope.streaming.changelog import current_rows, run_available
from parcelscope.streaming.scan_dedup import read_scan_dedup, start_scan_dedup, store_scan_dedup_base


def _land(spark, root, name, folder, days):
    rows = read_table(spark, root, name).where(F.col("partition").isin(*days))
    rows.write.mode("append").partitionBy("partition").parquet(f"{folder}/{name}")


def _days(spark, root):
    return sorted(r.partition for r in read_table(spark, root, "scans").select("partition").distinct().collect())


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scan_dedup_stream_in_three_landings_with_a_stored_base(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = _days(spark, sf0001)
    # Land the newest third first: later landings carry older days (late data).
    for part in (days[60:], days[:30], days[30:60]):
        _land(spark, sf0001, "scans", folder, part)
        run_available(start_scan_dedup(spark, f"{folder}/scans", f"{folder}/sink", f"{folder}/progress", 7))
        store_scan_dedup_base(spark, f"{folder}/sink")
    assert _same(read_scan_dedup(spark, f"{folder}/sink"), history.scan_replay_dedup(spark, sf0001))


def test_backlog_stream_equals_batch_with_unbounded_lookback(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, sf0001)
    directory = lake.offices()
    days = _days(spark, sf0001)
    for i, part in enumerate((days[:45], days[45:])):
        _land(spark, sf0001, "scans", folder, part)
        _land(spark, sf0001, "waybills", folder, part)
        run_available(start_backlog_stream(spark, f"{folder}/scans", f"{folder}/waybills", directory,
                                           f"{folder}/sink", f"{folder}/progress", lake.as_of(), 11))
        if i == 0:
            store_backlog_base(spark, f"{folder}/sink")
    full = backlog_detail_of(lake.scans(), lake.waybills(), directory, lake.as_of())
    assert _same(read_backlog_stream(spark, f"{folder}/sink"), full)


def test_summary_counts_kept_in_place_equal_the_recomputed_summary(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lake = Lake(spark, sf0001)
    directory = lake.offices()
    days = _days(spark, sf0001)
    for part in (days[:30], days[30:60], days[60:]):
        _land(spark, sf0001, "scans", folder, part)
        _land(spark, sf0001, "waybills", folder, part)
        run_available(start_backlog_stream(spark, f"{folder}/scans", f"{folder}/waybills", directory,
                                           f"{folder}/sink", f"{folder}/progress", lake.as_of(), 9,
                                           f"{folder}/summary"))
        store_backlog_base(spark, f"{folder}/sink")
    counts = read_summary_counts(spark, f"{folder}/summary", lake.as_of())
    expected = backlog_summary_of(read_backlog_stream(spark, f"{folder}/sink"))
    assert _same(counts, expected)
    rows = counts.collect()
    assert len(rows) == len({(r.current_branch, r.current_office, r.goods_type) for r in rows})


def test_a_batch_run_again_after_a_base_was_stored_changes_no_count(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sink, summary = f"{folder}/sink", f"{folder}/summary"
    lake = Lake(spark, sf0001)
    assert read_summary_counts(spark, summary, lake.as_of()).count() == 0
    updates = parcel_updates(lake.scans(), lake.waybills())
    write = batch_writer(spark, lake.offices(), lake.as_of(), sink, summary, base_every=2)
    write(updates.where("x is null"), 0)
    write(updates, 1)
    expected = backlog_summary_of(read_backlog_stream(spark, sink))
    # A write that stopped half way leaves a folder without its completion mark.
    os.makedirs(f"{sink}_base/partition=29991231/attempt=0")
    store_backlog_base(spark, sink)
    write(updates, 1)
    write(updates, 2)
    assert expected.count() > 0
    assert _same(read_summary_counts(spark, summary, lake.as_of()), expected)
    assert _same(backlog_summary_of(read_backlog_stream(spark, sink)), expected)


def test_scan_dedup_keeps_no_state_and_the_largest_batch_id_wins_in_any_order(spark, tmp_path):
    for ingest_id, office in (("5", "A"), ("3", "B"), ("9", "C"), ("7", "D")):
        rows = [("P1", "300", "1", office, None, ingest_id, "20261001")]
        spark.createDataFrame(rows, SCAN_SCHEMA).write.mode("append").partitionBy("partition").parquet(f"{tmp_path}/scans")
        query = start_scan_dedup(spark, f"{tmp_path}/scans", f"{tmp_path}/sink", f"{tmp_path}/progress")
        run_available(query)
        assert query.lastProgress["stateOperators"] == []
        store_scan_dedup_base(spark, f"{tmp_path}/sink")
        best = read_scan_dedup(spark, f"{tmp_path}/sink").collect()
        assert [(r.office, r.ingest_id) for r in best] == [("A", 5) if ingest_id in "53" else ("C", 9)]


def test_touched_keys_are_not_broadcast(spark, tmp_path):
    spark.range(9).withColumn("batch_id", F.lit(0).cast("bigint")).write.partitionBy("batch_id").parquet(f"{tmp_path}/sink")
    keys = spark.range(5, 20)
    found = current_rows(spark, f"{tmp_path}/sink", ("id",), keys.schema, only=keys)
    assert sorted(r.id for r in found.collect()) == [5, 6, 7, 8]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
