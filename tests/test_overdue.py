import datetime as dt

from parcelscope.plans.backlog import detail_for_day
from parcelscope.plans.lake import Lake
from parcelscope.plans.series import backlog_overdue_trend


def test_overdue_trend_by_brute_force(spark, odd):
    lake = Lake(spark, odd)
    last = lake.as_of()
    first = last - dt.timedelta(days=9)
    got = {(r.report_date, r.current_office): (r.n_backlog, r.n_overdue)
           for r in backlog_overdue_trend(spark, odd, first.isoformat(), last.isoformat()).collect()}
    expected = {}
    for i in range(10):
        day = first + dt.timedelta(days=i)
        end_ms = int(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc).timestamp() * 1000)
        for r in detail_for_day(lake, day).collect():
            n, o = expected.get((day, r.current_office), (0, 0))
            expected[(day, r.current_office)] = (n + 1, o + (r.last_event_ms + 86_400_000 < end_ms))
    assert got == expected
