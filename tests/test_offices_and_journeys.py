"""Office and journey reports against brute-force versions on small made-up scans."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from parcelscope.plans import journeys
from parcelscope.plans.lake import Lake
from parcelscope.sources.lake import OFFICE_SCHEMA, SCAN_SCHEMA, WAYBILL_SCHEMA

DAY = 86_400_000
START = int(dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc).timestamp() * 1000)
N_DAYS = 20
END = START + N_DAYS * DAY


def nulls_low(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


@pytest.fixture(scope="module")
def made_up(tmp_path_factory, spark):
    """A lake of random journeys with repeats, ties, missing values and times out of range."""
    rng = random.Random(7)
    names = ["A", "B", "C", "D", "a", "B ", None]
    scans, waybills = [], []
    for i in range(150):
        at = START + rng.randrange(N_DAYS - 3) * DAY + rng.randrange(DAY)
        for _ in range(rng.randrange(1, 9)):
            status = rng.choice([100, 200, 300, 400, 400, 500, 501, 503])
            scans.append((f"P{i}", str(status), f"{at}.0", rng.choice(names), rng.choice(["k1", "k2", None]), "1.0", "20260902"))
            at += rng.choice([0, 1000, 4 * 3_600_000, rng.randrange(DAY), rng.randrange(3 * DAY)])
        for _ in range(rng.randrange(3)):
            waybills.append((f"P{i}", "A", rng.choice(names), None, None, rng.choice([f"{at - rng.randrange(6) * DAY}.0", None]),
                             None, None, None, None, None, f"{rng.randrange(3)}.0", "20260902"))
    untimed, far = scans[0][:2] + (None,) + scans[0][3:], scans[1][:2] + (f"{END * 10**6}",) + scans[1][3:]
    same_time = waybills[0][:5] + (scans[4][2],) + waybills[0][6:]
    scans += [*scans[:40], untimed, far, ("P0", "400", f"{END - 1}", "A", None, "1", "20260921")]
    waybills += [*waybills[:10], same_time, ("P1",) + same_time[1:]]
    root = str(tmp_path_factory.mktemp("lake"))
    spark.createDataFrame(scans, SCAN_SCHEMA).write.parquet(f"{root}/scans.parquet")
    spark.createDataFrame(waybills, WAYBILL_SCHEMA).write.parquet(f"{root}/waybills.parquet")
    spark.createDataFrame([], OFFICE_SCHEMA).write.parquet(f"{root}/offices.parquet")
    return root


def deduplicated(root, spark):
    """Scans by definition: of copies, the newest batch, then the greatest office and courier."""
    best = {}
    for r in Lake(spark, root).scans().collect():
        key, rank = (r.parcel_id, r.status, r.event_ms), nulls_low(r.ingest_id, r.office, r.courier)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return [r for _, r in best.values()]


def test_waybill_in_force(spark, made_up):
    waybills = [w for w in Lake(spark, made_up).waybills().collect() if w.entered_ms is not None]
    expected = Counter()
    for s in deduplicated(made_up, spark):
        known = [w for w in waybills if w.parcel_id == s.parcel_id and s.event_ms is not None and w.entered_ms <= s.event_ms]
        w = max(known, key=lambda w: nulls_low(w.entered_ms, w.ingest_id, w.dest_office), default=None)
        entered, dest = (w.entered_ms, w.dest_office) if w else (None, None)
        expected[s.parcel_id, s.status, s.event_ms, s.office, entered, dest, s.office is not None and s.office == dest] += 1
    assert Counter(map(tuple, journeys.scan_waybill_in_force(spark, made_up).collect())) == expected
    assert any(row[6] for row in expected) and any(row[4] is None for row in expected)


@pytest.mark.parametrize("gap", [4, 0.5])
def test_courier_sessions(spark, made_up, gap):
    by_courier = defaultdict(list)
    for s in deduplicated(made_up, spark):
        if s.courier is not None and s.event_ms is not None:
            by_courier[s.courier].append(s)
    expected = set()
    for courier, scans in by_courier.items():
        scans.sort(key=lambda s: s.event_ms)
        sessions = [[scans[0]]]
        for before, s in itertools.pairwise(scans):
            if s.event_ms - before.event_ms >= gap * 3_600_000:
                sessions.append([])
            sessions[-1].append(s)
        for own in sessions:
            expected.add((
                courier, own[0].event_ms, own[-1].event_ms, len(own), len({s.parcel_id for s in own}),
                len({s.parcel_id for s in own if s.status == 501}), len({s.office for s in own} - {None}),
            ))
    assert {tuple(r) for r in journeys.courier_work_sessions(spark, made_up, gap).collect()} == expected


@pytest.mark.parametrize("min_share", [0.001, 0.1])
def test_frequent_routes(spark, made_up, min_share):
    by_parcel = defaultdict(list)
    for s in deduplicated(made_up, spark):
        by_parcel[s.parcel_id].append(s)
    routes = []
    for scans in by_parcel.values():
        if any(s.status == 501 for s in scans if s.event_ms is not None and s.office is not None):
            scans = sorted((s for s in scans if s.event_ms is not None and s.office is not None), key=lambda s: (s.event_ms, s.status))
            routes.append([office for office, _ in itertools.groupby(s.office for s in scans)])
    counts = Counter()
    for route in routes:
        counts.update({c for k in range(2, len(route) + 1) for c in itertools.combinations(route, k)})
    expected = {(c, n) for c, n in counts.items() if n >= 2 and n >= min_share * len(routes)}
    found = journeys.frequent_parcel_routes(spark, made_up, min_share).collect()
    assert len(found) == len(expected) and {(tuple(r.offices), r.n_parcels) for r in found} == expected
    assert all(r.share == pytest.approx(r.n_parcels / len(routes)) for r in found)


def brute_waits(scans, until):
    """Office, start, end and whether the wait is over."""
    by_parcel = defaultdict(list)
    for s in scans:
        if s.event_ms is not None and s.event_ms < until:
            by_parcel[s.parcel_id].append(s)
    for own in by_parcel.values():
        own.sort(key=lambda s: (s.event_ms, s.status))
        for i, s in enumerate(own):
            if s.status == 400 and s.office is not None:
                later = next((t.event_ms for t in own[i + 1 :] if t.status >= 300), None)
                yield s.office, s.event_ms, until if later is None else later, later is not None


def brute_changes(row, shortest):
    """Every way to cut the days, the best by cost, then number of cuts, then earliest cuts."""
    days = len(row)
    charge = 3 * np.log(days) * (np.diff(row) ** 2).mean() / 2

    def ways(start):
        yield []
        for cut in range(start + shortest, days - shortest + 1):
            for rest in ways(cut):
                yield [cut, *rest]

    costs = [(sum(((row[a:b] - row[a:b].mean()) ** 2).sum() for a, b in zip([0, *w], [*w, days])) + charge * len(w), w) for w in ways(0)]
    least = min(cost for cost, _ in costs)
    return min(((len(w), w) for cost, w in costs if cost <= least * (1 + 1e-9) + 1e-9))[1]
