import datetime as dt

from pyspark.sql import functions as F

from parcelscope.plans import backlog, reports
from parcelscope.plans.lake import Lake


def test_documented_summary_adds_up(spark, sf001):
    summary = reports.documented_backlog_summary(spark, sf001)
    detail = backlog.documented_backlog(spark, sf001)
    assert summary.agg(F.sum("parcel_count")).first()[0] == detail.count()


def test_office_backlog_cover_by_brute_force(spark, odd):
    got = {r.current_office: r for r in reports.office_backlog_cover(spark, odd).collect()}
    lake = Lake(spark, odd)
    day = lake.as_of()
    first = day - dt.timedelta(days=6)
    scans = lake.scans(day).where("status = 500 and event_ms is not null").toPandas()
    scans["d"] = [dt.date(1970, 1, 1) + dt.timedelta(days=int(ms // 86_400_000)) for ms in scans.event_ms]
    scans = scans[(scans.d >= first) & (scans.d <= day)]
    per_office = scans.drop_duplicates(["office", "parcel_id", "d"]).groupby("office").size()
    detail = backlog.backlog_detail(spark, odd).toPandas()
    counts = detail.groupby("current_office").size()
    assert set(got) == set(counts.index)
    for office, n in counts.items():
        row = got[office]
        assert row.n_backlog == n
        rate = per_office.get(office, 0) / 7.0
        assert abs(row.dispatched_per_day - rate) < 1e-9
        assert (row.cover_days is None) == (rate == 0)
        if rate:
            assert abs(row.cover_days - n / rate) < 1e-9
