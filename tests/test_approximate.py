import math

import pandas as pd

from parcelscope.operators.parcels import scan_replay_dedup
from parcelscope.plans import analytics
from parcelscope.plans.lake import Lake


def test_distinct_parcels_within_five_percent(spark, sf001):
    got = analytics.office_daily_distinct_parcels_approx(spark, sf001).toPandas()
    scans = Lake(spark, sf001).scans().where("event_ms is not null and office is not null")
    exact = scans.selectExpr("office", "date_add(date'1970-01-01', cast(floor(event_ms / 86400000) as int)) as day",
                             "parcel_id").distinct().groupBy("office", "day").count().toPandas()
    merged = got.merge(exact, on=["office", "day"], how="outer")
    assert len(merged) == len(got) == len(exact)
    err = (merged["approx_parcels"] - merged["count"]).abs()
    assert (err <= (0.05 * merged["count"]).clip(lower=1)).all()


def test_dwell_quantiles_within_rank_tolerance(spark, sf001):
    got = analytics.office_dwell_quantiles(spark, sf001).toPandas().set_index("office")
    rows = scan_replay_dedup(Lake(spark, sf001).scans()).where(
        "event_ms is not null and office is not null").toPandas()
    d5 = rows[rows.status == 500].groupby(["parcel_id", "office"]).event_ms.min().rename("t5").reset_index()
    r4 = rows[rows.status == 400][["parcel_id", "office", "event_ms"]]
    pairs = d5.merge(r4, on=["parcel_id", "office"])
    pairs = pairs[pairs.event_ms <= pairs.t5].groupby(["parcel_id", "office", "t5"]).event_ms.max().reset_index()
    pairs["h"] = (pairs.t5 - pairs.event_ms) / 3_600_000
    assert set(got.index) == set(pairs.office)
    for office, grp in pairs.groupby("office"):
        values = sorted(grp.h)
        n = len(values)
        assert got.loc[office, "n_pairs"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got.loc[office, col], abs_tol=1e-9)]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (office, q)
    assert isinstance(got, pd.DataFrame)
