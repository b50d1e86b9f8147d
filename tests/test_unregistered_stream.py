"""The stream of unregistered parcels against its definition, with different landings and a restart."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.sources.lake import SCAN_SCHEMA, WAYBILL_SCHEMA
from parcelscope.streaming.changelog import run_available
from parcelscope.streaming.unregistered import land_closing_rows, read_unregistered_parcels, start_unregistered_parcels

DAY = 86_400_000
FIRST = dt.date(2026, 9, 2)
START = int(dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)


def made_up():
    """Scans and waybills of random parcels; some land late, some too late, some repeat."""
    rng = random.Random(11)

    def landed(ms):
        late = rng.choice([0, 0, 0, 1, 7, 8, -1])
        return (FIRST + dt.timedelta(days=(ms - START) // DAY + late)).strftime("%Y%m%d")

    scans, waybills = [], []
    for i in range(120):
        for _ in range(rng.randrange(1, 4)):
            at = START + rng.randrange(100 * DAY)
            scans.append((f"P{i}", rng.choice(["100", "400", None]), rng.choice([f"{at}.0", f"{at}.0", None]), "A", None, "1", landed(at)))
            if rng.random() < 0.5:
                entered = at + rng.choice([-81 * DAY, -80 * DAY, -DAY, 0, 3_600_000, DAY, DAY + 1])
                text = rng.choice([f"{entered}", f"{entered}", None])
                waybills.append((f"P{i}", "A", "B", None, None, text, None, None, None, None, None, "1", landed(entered)))
    return scans + scans[:50], waybills + waybills[:20]


def expected(spark, scans, waybills, hours, end):
    def on_time(ms, day):
        return ms is not None and 0 <= (day - (dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY))).days <= 7

    entries = {}
    for w in type_waybills(spark.createDataFrame(waybills, WAYBILL_SCHEMA)).collect():
        entered = w.entered_ms if w.entered_ms is not None else (w.day - dt.date(1970, 1, 1)).days * DAY
        if on_time(entered, w.day):
            entries.setdefault(w.parcel_id, []).append(entered)
    found = set()
    for s in type_scans(spark.createDataFrame(scans, SCAN_SCHEMA)).collect():
        if on_time(s.event_ms, s.day):
            due = s.event_ms + hours * 3_600_000
            if due <= end and not any(s.event_ms - 80 * DAY <= e <= due for e in entries.get(s.parcel_id, [])):
                found.add((s.parcel_id, s.status, s.event_ms, due))
    return found


@pytest.mark.parametrize("edges,hours", [((0, 200), 24), ((0, 20, 21, 60, 200), 6)])
def test_unregistered_parcels(spark, tmp_path, edges, hours):
    scans, waybills = made_up()
    end = START + 90 * DAY
    folders = {name: f"{tmp_path}/{name}" for name in ("scans", "waybills", "sink", "progress")}
    keys = [(FIRST + dt.timedelta(days=d)).strftime("%Y%m%d") for d in range(-100, 201)]
    for first, last in zip([-100, *edges[1:]], edges[1:]):
        days = keys[first + 100 : last + 100]
        for name, rows, schema in (("scans", scans, SCAN_SCHEMA), ("waybills", waybills, WAYBILL_SCHEMA)):
            part = spark.createDataFrame(rows, schema).where(F.col("partition").isin(days)).coalesce(1)
            part.write.mode("append").partitionBy("partition").parquet(folders[name])
        run_available(start_unregistered_parcels(spark, *folders.values(), hours))
    land_closing_rows(spark, folders["scans"], folders["waybills"], end)
    run_available(start_unregistered_parcels(spark, *folders.values(), hours))
    found = read_unregistered_parcels(spark, folders["sink"], end).collect()
    want = expected(spark, scans, waybills, hours, end)
    assert len(found) == len(want) > 20 and {tuple(r) for r in found} == want
