"""No single text or time may stop a job: odd values are read exactly or are null."""

from parcelscope.functions.numbers import text_to_long
from parcelscope.functions.times import utc_date_of_ms
from parcelscope.operators.waybills import time_text_normalise


def test_odd_numbers(spark):
    texts = {"1e2147483647": None, "1e-2147483648": 0, "\t1.788372E+12\t": 1788372000000, "." + "9" * 19: 0, "-2.9": -2, "nan": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", text_to_long("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts


def test_times_beyond_the_calendar_have_no_date(spark):
    rows = spark.createDataFrame([(1796083200000,), (1796083200000000000,), (None,)], "ms bigint")
    assert [r.d is None for r in rows.select(utc_date_of_ms("ms").alias("d")).collect()] == [False, True, True]


def test_send_times_match_exactly(spark):
    texts = ["2026-11-30 10:00:59", "2026-11-30 10:00:60", "2026-11-30 10:00:00\n"]
    rows = time_text_normalise(spark.createDataFrame([("p", t) for t in texts], "parcel_id string, sent_at string"))
    assert [r.sent_at_ts is None for r in rows.collect()] == [False, True, True]
