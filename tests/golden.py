"""Hand-written parcels, each pinning one backlog rule (made up for the tests).

Day 0 is 2024-03-30 (UTC).  Offices A and TN1 belong to branch NORTH, B and C
to SOUTH; Z is not in the directory.  A waybill ``(dest, day, goods)`` is
entered at 08:00 of its day; a scan ``(status, office, day, batch)`` happens
at 12:00 of its day.
"""

from __future__ import annotations

import datetime as dt

AS_OF = dt.date(2024, 3, 30)
DAY_MS = 86_400_000


def _ms(day: int, hour: int) -> int:
    base = int(dt.datetime.combine(AS_OF, dt.time(), tzinfo=dt.timezone.utc).timestamp() * 1000)
    return base + day * DAY_MS + hour * 3_600_000


def _key(day: int) -> str:
    return (AS_OF + dt.timedelta(days=day)).strftime("%Y%m%d")


# parcel: (waybills [(dest, day, goods)], scans [(status, office, day, batch)])
PARCELS = {
    "G01": ([("B", -3, "HH")], [(200, "A", -3, 1), (300, "A", -2, 1), (400, "B", -1, 1)]),
    "G02": ([("B", -3, "HH")], [(400, "C", -1, 1)]),
    "G03": ([("B", -3, "HH")], [(400, "B", -2, 1), (300, "B", 0, 1)]),
    "G04": ([("B", -3, "HH")], [(400, "B", -1, 1), (500, "B", 0, 1)]),
    "G05": ([("B", -6, "HH")], [(201, "A", -5, 1), (400, "B", -1, 1)]),
    "G06": ([("B", -6, "HH")], [(107, "A", -5, 1), (400, "B", -1, 1)]),
    "G07": ([("B", -3, "TH")], [(400, "C", -1, 1), (400, "B", -1, 2)]),
    "G08": ([("C", -2, "KH")], [(300, "A", -1, 1), (400, "C", 0, 1)]),
    "G09": ([], [(400, "B", -1, 1)]),
    "G10": ([("Z", -3, "XX")], [(400, "Z", -1, 1)]),
    "G11": ([("B", -20, "HH")], [(300, "A", -19, 1), (400, "B", 0, 1)]),
    "G12": ([("B", -8, "HH")], [(500, "B", -6, 1), (504, "B", -5, 1), (300, "A", -2, 1), (400, "B", -1, 1)]),
    "G13": ([("B", -3, "HH"), ("C", 0, "HH")], [(400, "B", -1, 1)]),
    "G14": ([("B", -6, "HH")], [(201, None, -5, 1), (400, "B", -1, 1)]),
    "G15": ([("B", -3, "TH")], [(101, "A", -3, 1), (400, "B", -1, 1)]),
    "G16": ([("B", -3, "HH")], [(400, "B", -2, 1), (202, "B", -1, 1)]),
    "CH17": ([("B", -3, "HH")], [(400, "B", -1, 1)]),
    "G18BP": ([("B", -3, "HH")], [(400, "B", -1, 1)]),
    "G19": ([("TN1", -3, "HH")], [(400, "TN1", -1, 1)]),
    "G20": ([("B", -30, "HH")], [(400, "B", -28, 1)]),
    "G21": ([("B", -70, "HH")], [(400, "B", -60, 1)]),
    "G22": ([("B", -79, "HH")], [(400, "B", -59, 1)]),
    "G23": ([("C", -3, "HH")], [(300, "C", -1, 1), (400, "C", -1, 1)]),
}

FULL = {"G01", "G07", "G08", "G10", "G11", "G15", "CH17", "G18BP", "G19", "G20", "G22", "G23"}
# The refresh starts from checkpoints rebuilt for day -1, which read scans of
# days -60..-1: G21's day -60 scan is still inside that look-back.
REFRESH = (FULL - {"G11"}) | {"G12", "G13", "G14", "G21"}
DOCUMENTED = {"G01", "G07", "G08", "G10", "G11", "G16", "G20", "G22", "G23"}
DOCUMENTED_REFRESH = (DOCUMENTED - {"G11"}) | {"G12", "G13", "G14", "G21"}

FULL_SUMMARY = {
    ("CHUA_XAC_DINH", "Z", "CHUA_XAC_DINH"): 1,
    ("NORTH", "TN1", "HANG"): 1,
    ("SOUTH", "B", "HANG"): 6,
    ("SOUTH", "B", "THU"): 2,
    ("SOUTH", "C", "HANG"): 1,
    ("SOUTH", "C", "KIEN"): 1,
}


def write_tables(spark, root: str) -> None:
    """Write the golden parcels as raw text tables under ``root``."""
    from parcelscope.sources.lake import LEDGER_SCHEMA, OFFICE_SCHEMA, SCAN_SCHEMA, WAYBILL_SCHEMA

    waybills, scans = [], []
    for pid, (wbs, scs) in PARCELS.items():
        for dest, day, goods in wbs:
            entered = _ms(day, 8)
            waybills.append((pid, "A", dest, f"{entered - 3_600_000}.0", "50000.0", f"{entered}.0", "500.0",
                             "0.0", goods, None, None, "1.0", _key(day)))
        for status, office, day, batch in scs:
            scans.append((pid, str(status), f"{_ms(day, 12)}.0", office, None, f"{batch}.0", _key(day)))
    offices = [("A", "NORTH", "D1", "District 1"), ("TN1", "NORTH", "D1", "District 1"),
               ("B", "SOUTH", "D2", "District 2"), ("C", "SOUTH", "D3", "District 3")]
    spark.createDataFrame(waybills, WAYBILL_SCHEMA).write.parquet(f"{root}/waybills.parquet")
    spark.createDataFrame(scans, SCAN_SCHEMA).write.parquet(f"{root}/scans.parquet")
    spark.createDataFrame(offices, OFFICE_SCHEMA).write.parquet(f"{root}/offices.parquet")
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(f"{root}/version_ledger.parquet")
