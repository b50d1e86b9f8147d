"""The stream of deadline alarms against its definition, with different landings and restarts."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from parcelscope.sources.lake import SCAN_SCHEMA
from parcelscope.streaming.changelog import run_available
from parcelscope.streaming.deadlines import due_alarms, land_closing_scan, read_deadline_alarms, start_deadline_alarms, watch

HOUR = 3_600_000
DAY = 24 * HOUR
FIRST = dt.date(2026, 9, 2)
START = int(dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)


def made_up():
    """Scans of random parcels as (parcel, status, time, office, courier, batch, days until landing)."""
    rng = random.Random(5)
    rows = []
    for i in range(150):
        at = START + rng.randrange(20 * DAY)
        for _ in range(rng.randrange(1, 7)):
            status, late = rng.choice([200, 300, 400, 400, 400, 500]), rng.choice([0, 0, 0, 1, 5, 7, 8, -1])
            for _ in range(rng.choice([1, 1, 2])):
                rows.append((f"P{i}", status, at, rng.choice(["A", "B", None]), None, rng.choice([1, 2, None]), late))
            at += rng.choice([0, HOUR, DAY, DAY + 1, 3 * DAY, 12 * DAY])
    return rows


def expected(rows, hours, end):
    scans = {}
    for parcel, status, at, office, _, batch, late in rows:
        if 0 <= late <= 7 and status >= 300:
            copies = scans.setdefault(parcel, {}).setdefault((at, status), [])
            copies.append((batch or 0, office or "", office))
    alarms = set()
    for parcel, found in scans.items():
        for at, status in found:
            due = at + hours * HOUR
            later = [scan for scan in found if scan > (at, status)]
            moved = min(later)[0] if later else None
            if status == 400 and due < end and (moved is None or moved > due):
                alarms.add((parcel, at, max(found[at, status])[2], due, moved))
    return alarms


@pytest.mark.parametrize("edges,hours", [((0, 200), 24), ((0, 6, 7, 15, 30, 200), 24), ((0, 11, 200), 6)])
def test_deadline_alarms(spark, tmp_path, edges, hours):
    rows = made_up()
    end = START + 60 * DAY
    scans, sink, progress = (f"{tmp_path}/{name}" for name in ("scans", "sink", "progress"))

    def landed(row):
        return (row[2] - START) // DAY + row[6]

    for first, last in zip([-1, *edges[1:]], edges[1:]):
        part = [
            (r[0], str(r[1]), str(r[2]), r[3], r[4], r[5] and str(r[5]), (FIRST + dt.timedelta(days=landed(r))).strftime("%Y%m%d"))
            for r in rows if first <= landed(r) < last
        ]
        spark.createDataFrame(part, SCAN_SCHEMA).coalesce(1).write.mode("append").partitionBy("partition").parquet(scans)
        run_available(start_deadline_alarms(spark, scans, sink, progress, hours))
    land_closing_scan(spark, scans, end)
    run_available(start_deadline_alarms(spark, scans, sink, progress, hours))
    found = read_deadline_alarms(spark, sink, end).collect()
    want = expected(rows, hours, end)
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


def test_an_alarm_is_raised_before_the_next_scan_and_withdrawn_by_a_late_one(spark, tmp_path):
    scans, sink, progress = (f"{tmp_path}/{name}" for name in ("scans", "sink", "progress"))
    standing = []
    # P is received on the first day; on the fourth another parcel is scanned; on the fifth P's early departure lands.
    for parcel, status, at, day in (("P", 400, 0, 0), ("Q", 300, 3 * DAY, 3), ("P", 500, HOUR, 4)):
        row = (parcel, str(status), str(START + at), "A", None, "1", (FIRST + dt.timedelta(days=day)).strftime("%Y%m%d"))
        spark.createDataFrame([row], SCAN_SCHEMA).write.mode("append").partitionBy("partition").parquet(scans)
        run_available(start_deadline_alarms(spark, scans, sink, progress))
        standing.append([tuple(r) for r in read_deadline_alarms(spark, sink, START + 4 * DAY).collect()])
    assert standing == [[], [("P", START, "A", START + DAY, None)], []]


def test_a_deadline_passes_only_after_its_last_moment():
    scans = {(0, 400): (1, "A", None)}
    assert due_alarms(scans, DAY, DAY) == {}
    assert due_alarms(scans, DAY, DAY + 1) == {0: ["A", None]}
    assert due_alarms({**scans, (DAY, 500): (1, "A", None)}, DAY, 9 * DAY) == {}


def test_all_parcels_are_watched_together_in_spark(spark):
    rows = [(f"P{i % 40}", START + i * 7 * HOUR, 300 if i % 3 else 400, i, f"O{i % 5}", None, None) for i in range(200)]
    columns = "parcel_id string, event_ms bigint, status int, ingest_id bigint, office string, courier string, told struct<office: string, moved_ms: bigint>"
    clock = START + 60 * DAY
    watched = watch(spark.createDataFrame(rows, columns), 11 * DAY, clock)
    found = {(r.parcel_id, r.event_ms): list(r.alarm) for r in watched.where("alarm IS NOT NULL").collect()}
    want = {}
    for parcel in {r[0] for r in rows}:
        scans = {(r[1], r[2]): (r[3], r[4], r[5]) for r in rows if r[0] == parcel}
        want |= {(parcel, at): alarm for at, alarm in due_alarms(scans, 11 * DAY, clock).items()}
    assert found == want and want
    plan = watched._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
