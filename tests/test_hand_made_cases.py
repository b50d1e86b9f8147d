"""Reports on a few hand-written parcels, with results worked out by hand (all rows are made up for the tests).

Hours count from 2024-03-28 00:00 UTC, a Thursday.  Office A belongs to branch NORTH, B and C to SOUTH; X is unknown.
"""

import datetime as dt

import pytest

from parcelscope.plans import analytics, audit, history, reports, versions
from parcelscope.sources.lake import TABLE_SCHEMAS
from tests import golden

START = 1_711_584_000_000
MINUTE = 60_000

# parcel, status, hour, office, batch, landing day in March
SCANS = [
    ("K1", 100, 0, "A", 1, 28), ("K1", 200, 1, "A", 1, 28), ("K1", 300, 2, "A", 1, 28),
    ("K1", 400, 10, "B", 1, 28), ("K1", 500, 20, "B", 1, 28), ("K1", 501, 21, "B", 1, 28),
    # K2 is returned and sent out again.
    ("K2", 200, 0, "A", 1, 28), ("K2", 300, 1, "A", 1, 28), ("K2", 400, 5, "C", 1, 28),
    ("K2", 500, 6, "C", 1, 28), ("K2", 504, 30, "C", 1, 29), ("K2", 300, 34, "C", 1, 29),
    # K3 lands late, twice, with a corrected office, and has a scan without a time.
    ("K3", 400, 24, "A", 1, 31), ("K3", 400, 24, "C", 2, 31), ("K3", 107, None, "A", 1, 29),
    ("K4", 500, 50, None, 1, 30), ("K4", 500, 70, "B", 1, 30), ("K4", 503, 80, "B", 1, 31), ("K4", 504, 81, "B", 1, 31),
    ("K5", 200, 3, "A", 1, 28),
    # K6 is scanned by a clock that runs fast.
    ("K6", 300, 100, "A", 1, 31),
    ("K8", 400, 9, "C", 1, 28),
]
# parcel, destination, hour of entry, minutes since sending, weight, fee, cash on delivery, goods
WAYBILLS = [
    ("K1", "B", 0, 1, 500, 50_000, 0, "HH"),
    ("K2", "C", 0, 1, 50, 50_000, 20_000, "TH"), ("K2", "B", 4, 1, 50, 50_000, 20_000, "TH"),
    ("K4", "X", 0, 5, 5_000, 5_000, 5, "TH"),
    ("K5", "B", 2, 3, 10_000, None, None, "HH"),
    ("K7", "B", 2, 0, None, 10_000, 1_000_000, "KH"),
    ("K8", "C", 0, 1, 50, 50_000, 30_000, "TH"), ("K8", "B", 10, 1, 50, 50_000, 30_000, "TH"),
]
LEDGER = [
    (dt.date(2024, 3, 1), "backlog_unassigned", 1, 1_000), (dt.date(2024, 3, 2), "backlog_unassigned", 2, 5_000),
    (dt.date(2024, 3, 3), "backlog_unassigned", 2, 61_000), (dt.date(2024, 3, 4), "other", 7, START),
    (dt.date(2024, 3, 4), "other", 6, START + 1),
]


def at(hour, minutes=0):
    return None if hour is None else START + hour * 60 * MINUTE + minutes * MINUTE


def text(value):
    return None if value is None else f"{value}.0"


def write(spark, root, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parcels"))
    write(spark, folder, "scans", [
        (parcel, text(status), text(at(hour)), office, None, text(batch), f"202403{day}")
        for parcel, status, hour, office, batch, day in SCANS
    ])
    write(spark, folder, "waybills", [
        (parcel, "A", dest, text(at(hour, -minutes)), text(fee), text(at(hour)), text(weight), text(cod), goods, None, None, "1", "20240328")
        for parcel, dest, hour, minutes, weight, fee, cod, goods in WAYBILLS
    ])
    write(spark, folder, "offices", [("A", "NORTH", "D1", "One"), ("B", "SOUTH", "D2", "Two"), ("C", "SOUTH", "D2", "Two")])
    write(spark, folder, "version_ledger", LEDGER)
    return folder


@pytest.fixture(scope="module")
def backlog_root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("backlog"))
    golden.write_tables(spark, folder)
    write(spark, folder, "packages", [("G01", "C1"), ("G01", "C1"), ("G01", "C2"), ("G07", None), ("G02", "C9")])
    return folder


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(str, rows)))
    return {r[0]: r[1:] for r in rows} if len({r[0] for r in rows}) == len(rows) else set(rows)


def test_journey_audit(spark, root):
    assert rows_of(audit.journey_audit(spark, root)) == {
        "K1": (100, 6, False, 0, 0, True),
        "K2": (200, 6, False, 0, 1, True),
        "K3": (400, 1, True, 0, 0, False),
        "K4": (500, 4, True, 2, 2, False),
        "K5": (200, 1, False, 0, 0, True),
        "K6": (300, 1, True, 0, 0, False),
        "K8": (400, 1, True, 0, 0, False),
    }


def test_waybill_audit(spark, root):
    assert rows_of(audit.waybill_audit(spark, root)) == {
        "duplicate_id": (2,), "no_scan": (1,), "slow_entry": (1,), "weight_band": (1,), "fee_range": (2,), "cod_range": (2,),
    }


def test_parcel_histories_run_from_newest_to_oldest(spark, root):
    found = {p: ([tuple(scan) for scan in scans], n) for p, (scans, n) in rows_of(history.parcel_histories(spark, root)).items()}
    assert found["K3"] == ([(at(24), 400, "C", 2), (None, 107, "A", 1)], 2)
    assert found["K4"] == ([(at(81), 504, "B", 1), (at(80), 503, "B", 1), (at(70), 500, "B", 1), (at(50), 500, None, 1)], 4)
    assert {p: n for p, (_, n) in found.items()} == {"K1": 6, "K2": 6, "K3": 2, "K4": 4, "K5": 1, "K6": 1, "K8": 1}


def test_event_dates(spark, root):
    rows = {tuple(r) for r in history.ingest_date_derive(spark, root).where("parcel_id IN ('K3', 'K6')").collect()}
    assert rows == {
        ("K3", 400, at(24), "A", dt.date(2024, 3, 29), True),
        ("K3", 400, at(24), "C", dt.date(2024, 3, 29), True),
        ("K3", 107, None, "A", dt.date(2024, 3, 29), False),
        ("K6", 300, at(100), "A", dt.date(2024, 4, 1), False),
    }


def test_late_landing(spark, root):
    assert rows_of(analytics.late_landing_report(spark, root)) == {
        dt.date(2024, 3, 28): (12, 0, 0, 0, 0),
        dt.date(2024, 3, 29): (3, 1, 0, 0, 0),
        dt.date(2024, 3, 30): (2, 0, 0, 0, 0),
        dt.date(2024, 3, 31): (5, 0, 2, 2, 1),
    }


def test_disqualified_parcels(spark, root):
    assert rows_of(history.disqualified_parcels(spark, root)) == {
        "K1": (True, [501]), "K2": (True, [504]), "K3": (True, [107]), "K4": (True, [503, 504]),
        "K5": (False, []), "K6": (False, []), "K8": (False, []),
    }


def test_first_dispatch_office(spark, root):
    assert rows_of(history.first_dispatch_office(spark, root)) == {"K1": (501, "B", at(20)), "K4": (504, None, at(50))}


def test_returned_parcels_sent_out_again(spark, root):
    assert rows_of(analytics.return_reentry_parcels(spark, root)) == {"K2": (504, at(30), at(34), "C", 4.0)}


def test_delivery_outcomes(spark, root):
    assert rows_of(analytics.delivery_outcome_rates(spark, root)) == {"SOUTH": (2, 1, 0, 1, 0.5), None: (1, 0, 1, 1, 0.0)}


def test_misrouted_arrivals(spark, root):
    assert rows_of(analytics.misrouted_arrivals(spark, root)) == {"C": (2, 2)}


def test_readdressed_waybills(spark, root):
    assert rows_of(history.waybill_readdress_history(spark, root)) == {"K2": ("C", "B", 2, 2), "K8": ("C", "B", 2, 2)}


@pytest.mark.parametrize("day,expected", [
    ("2024-03-29", {"current": ("2024-03-29", 3, 1.0), "day_1": ("2024-03-28", 12, 0.25), "day_7": ("2024-03-22", 0, None),
                    "month_1": ("2024-02-29", 0, None), "year_1": ("2023-03-29", 0, None)}),
    ("2024-03-31", {"current": ("2024-03-31", 2, 1.0), "day_1": ("2024-03-30", 2, 1.0), "day_7": ("2024-03-24", 0, None),
                    "month_1": ("2024-02-29", 0, None), "year_1": ("2023-03-31", 0, None)}),
])
def test_volume_against_earlier_periods(spark, root, day, expected):
    found = rows_of(analytics.period_over_period_scans(spark, root, day))
    assert {period: (str(date), *rest) for period, (date, *rest) in found.items()} == expected


def test_deliveries_per_weighted_day(spark, root):
    # March 2024 has 21 weekdays, five Saturdays and five Sundays.
    found = rows_of(analytics.month_to_date_daily_average(spark, root, "2024-03-31", 1.0, 0.25, 0.5))
    assert found == {"SOUTH": (1, 24.75, pytest.approx(1 / 24.75))}
    assert rows_of(analytics.month_to_date_daily_average(spark, root, "2024-03-31", 0.0, 0.0, 0.0)) == {"SOUTH": (1, 0.0, None)}


def test_ledger_reports(spark, root):
    assert rows_of(versions.freshness_report(spark, root)) == {
        "backlog_unassigned": (2, 61_000, "1970-01-01 00:01:01"), "other": (7, START, "2024-03-28 00:00:00"),
    }
    assert rows_of(versions.old_version_listing(spark, root, before="2024-03-04")) == {
        1: (dt.date(2024, 3, 1),), 2: (dt.date(2024, 3, 3),),
    }
    assert rows_of(versions.old_version_listing(spark, root, "other", "2024-03-04")) == {}


def summary_counts(df):
    return {(r.current_branch, r.current_office, r.goods_type): r.parcel_count for r in df.collect()}


def test_summary_drilldown(spark, backlog_root):
    def drill(**chosen):
        return summary_counts(reports.summary_drilldown(spark, backlog_root, str(golden.AS_OF), **chosen))

    south = {key: n for key, n in golden.FULL_SUMMARY.items() if key[0] == "SOUTH"}
    assert drill(office="B") == golden.FULL_SUMMARY
    assert drill(branch="SOUTH") == south
    assert drill(branch="SOUTH", office="B") == {("SOUTH", "B", "HANG"): 6, ("SOUTH", "B", "THU"): 2}
    assert drill(branch="south") == {}


def test_branches_and_their_offices(spark, backlog_root):
    assert rows_of(reports.branch_office_lists(spark, backlog_root, str(golden.AS_OF))) == {
        "CHUA_XAC_DINH": (["Z"], 1), "NORTH": (["TN1"], 1), "SOUTH": (["B", "C"], 10),
    }


def test_summary_search(spark, backlog_root):
    found = reports.summary_search_sort(spark, backlog_root, str(golden.AS_OF), "an").orderBy("rank").collect()
    assert [(r.rank, r.current_office, r.goods_type, r.parcel_count) for r in found] == [
        (1, "B", "HANG", 6), (2, "TN1", "HANG", 1), (3, "C", "HANG", 1),
    ]
    assert summary_counts(reports.summary_search_sort(spark, backlog_root, str(golden.AS_OF), "")) == golden.FULL_SUMMARY


def test_backlog_age(spark, backlog_root):
    received = golden._ms(-1, 12)
    ages = rows_of(reports.backlog_age(spark, backlog_root, str(golden.AS_OF)))
    assert set(ages) == golden.FULL
    assert ages["G01"] == ("SOUTH", "B", received, 36 * 3600, 1, 88 * 3600)
    # A report made a moment before the scan gives a negative age, rounded down.
    early = rows_of(reports.backlog_age(spark, backlog_root, str(golden.AS_OF), received - 1))
    assert early["G01"][3:5] == (-1, -1)


def test_missed_deadlines(spark, backlog_root):
    def late(**shift):
        return rows_of(reports.handover_deadline_breach(spark, backlog_root, str(golden.AS_OF), days=0, **shift))

    # Most parcels were received 36 hours before the report: a deadline at that moment is not yet missed.
    assert set(late(hours=36)) == {"G20", "G22"}
    found = late(hours=35, minutes=59)
    assert set(found) == golden.FULL - {"G08", "G11"}
    assert found["G01"] == ("SOUTH", "B", golden._ms(1, 0) - MINUTE, 1)


def test_split_packages(spark, backlog_root):
    found = {(r.package_id, r.parcel_id) for r in reports.split_package_backlog(spark, backlog_root, str(golden.AS_OF)).collect()}
    assert found == {("C1", "G01"), ("C2", "G01")} | {(parcel, parcel) for parcel in golden.FULL - {"G01"}}
