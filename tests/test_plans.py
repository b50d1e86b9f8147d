"""Physical plan checks: pushed-down day windows, broadcast offices, no Python UDFs."""

import contextlib
import io
import re

from parcelscope.plans import backlog, history
from parcelscope.plans.incremental import HISTORY_SCHEMA, open_history_compaction_of


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_detail_plan(spark, sf001):
    plan = _plan(backlog.backlog_detail(spark, sf001, "2026-11-30"))
    pushed = " ".join(re.findall(r"PushedFilters: \[.*\]", plan))
    assert "GreaterThanOrEqual(partition,20261002)" in pushed
    assert "LessThanOrEqual(partition,20261130)" in pushed
    assert "GreaterThanOrEqual(partition,20260912)" in pushed
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Courier is not needed, so it is not read.
    scan_schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert any("event_ms" in s and "courier" not in s for s in scan_schema)


def test_per_parcel_state_is_one_partial_aggregate(spark, sf001):
    plan = _plan(history.current_parcel_state(spark, sf001))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"\bExchange\b", tree)) == 1
    assert "partial_max" in plan


def test_no_python_udf_anywhere_in_the_backlog_jobs(spark, sf001):
    for job in (backlog.backlog_summary, backlog.documented_backlog, backlog.status_202_fallback):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan


def test_history_compaction_moves_its_scans_once(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        row = ("P1", 300, 1, "A", None, 1)
        compacted = open_history_compaction_of(spark.createDataFrame([row], HISTORY_SCHEMA))
        plan = compacted._jdf.queryExecution().executedPlan().toString()
        # One exchange for the scans and one for the closed parcels.
        assert plan.count("Exchange hashpartitioning") == 2
        assert [tuple(r) for r in compacted.collect()] == [row]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
