import datetime as dt
import os
import tempfile

import pytest

from parcelscope.plans import backlog
from parcelscope.plans.incremental import rebuild_checkpoints, refresh_from_store
from parcelscope.plans.lake import Lake
from parcelscope.plans.series import backlog_restatement, detail_by_day
from tests import golden


@pytest.fixture(scope="module")
def golden_root(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    golden.write_tables(spark, root)
    return root


def _ids(df):
    return {r.parcel_id for r in df.select("parcel_id").collect()}


def test_full_backlog(spark, golden_root):
    assert _ids(backlog.backlog_detail(spark, golden_root, golden.AS_OF.isoformat())) == golden.FULL


def test_full_summary(spark, golden_root):
    rows = backlog.backlog_summary(spark, golden_root, golden.AS_OF.isoformat()).collect()
    got = {(r.current_branch, r.current_office, r.goods_type): r.parcel_count for r in rows}
    assert got == golden.FULL_SUMMARY
    assert {r.report_date for r in rows} == {golden.AS_OF}


def test_documented_backlog(spark, golden_root):
    assert _ids(backlog.documented_backlog(spark, golden_root, golden.AS_OF.isoformat())) == golden.DOCUMENTED


def test_refresh_from_yesterdays_checkpoints(spark, golden_root):
    lake = Lake(spark, golden_root)
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    rebuild_checkpoints(lake, store, golden.AS_OF - dt.timedelta(days=1))
    refreshed = refresh_from_store(lake, store, golden.AS_OF)
    assert _ids(refreshed) == golden.REFRESH
    assert refreshed.count() == len(golden.REFRESH)


def test_tie_goes_to_higher_status_and_newest_batch(spark, golden_root):
    detail = backlog.backlog_detail(spark, golden_root, golden.AS_OF.isoformat())
    rows = {r.parcel_id: r for r in detail.collect()}
    assert rows["G23"].status == 400 and rows["G23"].current_office == "C"
    assert rows["G07"].current_office == "B" and rows["G07"].goods_type == "THU"
    assert rows["G10"].current_branch == "CHUA_XAC_DINH" and rows["G10"].goods_type == "CHUA_XAC_DINH"


def test_every_day_in_one_pass_matches_single_days(spark, golden_root):
    lake = Lake(spark, golden_root)
    first = golden.AS_OF - dt.timedelta(days=5)
    multi = detail_by_day(lake, first, golden.AS_OF).collect()
    for i in range(6):
        day = first + dt.timedelta(days=i)
        single = backlog.backlog_detail(spark, golden_root, day.isoformat()).collect()
        assert sorted(r for r in multi if r.report_date == day) == sorted(single), day


def test_later_batches_are_not_seen(spark, golden_root):
    lake = Lake(spark, golden_root, landed_until_ms=1)
    assert _ids(backlog.detail_for_day(lake, golden.AS_OF)) == golden.FULL - {"G07"}


def test_nothing_to_restate_when_all_landed_on_time(spark, golden_root):
    rows = backlog_restatement(spark, golden_root).collect()
    assert rows and all(r.correction == 0 and r.reported_count > 0 for r in rows)
