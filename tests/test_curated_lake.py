"""The clean lake against a plain day-by-day load of made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest

from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.plans import curated
from parcelscope.plans.lake import Lake
from parcelscope.sources.lake import SCAN_SCHEMA, WAYBILL_SCHEMA

FIRST = dt.date(2024, 3, 28)
START = 1_711_584_000_000


def made_up():
    rng = random.Random(3)
    scans, waybills = [], []
    for _ in range(400):
        day = (FIRST + dt.timedelta(days=rng.choice([0, 1, 1, 3, 4, 5]))).strftime("%Y%m%d")
        parcel, batch = f"P{rng.randrange(25)}", rng.choice(["1", "2", "3", None])
        time = rng.choice([None, "9" * 18, f"{START}", f"{START + 90_000_000}.0"])
        scans.append((parcel, rng.choice(["400", "500.0", "", None]), time, rng.choice(["A", "B", None]), rng.choice(["c", None]), batch, day))
        if rng.random() < 0.3:
            waybills.append((parcel, "A", rng.choice(["B", "C", None]), None, None, time, None, None, None, None, None, batch, day))
    return scans, waybills


def load_plainly(rows, keys, order):
    """Clean table and (added, changed) of each day, one row after the other."""
    table, counts = {}, {}
    for row in sorted(rows, key=lambda r: r.day):
        counts.setdefault(row.day, ({}, {}))
        key = tuple(row[k] for k in keys)

        def rank(r):
            return [(r[c] is not None, r[c]) for c in order]

        held = table.get(key)
        if held is None or rank(row) > rank(held):
            table[key] = row
            added, changed = counts[row.day]
            if held is None:
                added[key] = True
            elif key not in added:
                changed[key] = True
    return set(table.values()), {day: (len(added), len(changed)) for day, (added, changed) in counts.items()}


@pytest.mark.parametrize("loads", [(5,), (0, 1, 3, 4, 5), (2, 5)])
def test_clean_tables_and_report(spark, tmp_path, monkeypatch, loads):
    scans, waybills = made_up()
    spark.createDataFrame(scans, SCAN_SCHEMA).write.parquet(f"{tmp_path}/scans.parquet")
    spark.createDataFrame(waybills, WAYBILL_SCHEMA).write.parquet(f"{tmp_path}/waybills.parquet")
    lake, store = Lake(spark, str(tmp_path)), f"{tmp_path}/store"
    assert curated.load_report(spark, store).count() == curated.clean_scans(spark, store).count() == 0
    write = curated.write_day_snapshot

    def stop_before_the_report(df, root, day, by=()):
        if root.endswith("/loads"):
            raise InterruptedError
        return write(df, root, day, by)

    for i, last in enumerate(loads):
        until = FIRST + dt.timedelta(days=last)
        if i == len(loads) - 1:
            monkeypatch.setattr(curated, "write_day_snapshot", stop_before_the_report)
            with pytest.raises(InterruptedError):
                curated.load_new_days(lake, store, until)
            monkeypatch.setattr(curated, "write_day_snapshot", write)
        curated.load_new_days(lake, store, until)
        # Loading the same days again does nothing.
        curated.load_new_days(lake, store, until)

    typed = type_scans(spark.createDataFrame(scans, SCAN_SCHEMA)).collect()
    clean, scan_counts = load_plainly(typed, curated.SCAN_KEYS, curated.SCAN_ORDER)
    found = curated.clean_scans(spark, store).collect()
    assert len(found) == len(clean) and {tuple(r) for r in found} == {tuple(r) for r in clean}

    typed = type_waybills(spark.createDataFrame(waybills, WAYBILL_SCHEMA)).collect()
    clean, waybill_counts = load_plainly(typed, ("parcel_id",), ("entered_ms", "ingest_id", "dest_office"))
    found = curated.clean_waybills(spark, store).collect()
    assert len(found) == len(clean) and {tuple(r) for r in found} == {tuple(r) for r in clean}

    unusable = [row for row in scans if not row[1]]
    assert Counter(map(tuple, curated.quarantined_scans(spark, store).collect())) == Counter(unusable)

    def by_day(rows):
        return Counter(dt.datetime.strptime(row[-1], "%Y%m%d").date() for row in rows)

    expected = {("scans", day, n, by_day(unusable)[day], *scan_counts[day]) for day, n in by_day(scans).items()}
    expected |= {("waybills", day, n, 0, *waybill_counts[day]) for day, n in by_day(waybills).items()}
    assert {tuple(r) for r in curated.load_report(spark, store).collect()} == expected
