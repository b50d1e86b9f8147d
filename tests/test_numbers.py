import pytest

from parcelscope.functions.numbers import text_to_int, text_to_long

# Number texts as they land in the lake, and their parsed values.
CASES = [
    ("400", 400),
    ("400.0", 400),
    (" 400 ", 400),
    ("1.788372E+12", 1788372000000),
    ("1788372688344.0", 1788372688344),
    ("486920.1341875887", 486920),
    ("-12.9", -12),
    ("1e3", 1000),
    ("1.9999999999999999999999", 1),
    ("5.99999999999999999999e1", 59),
    ("-5.99999999999999999999e1", -59),
    ("9.99999999999999999999e-1", 0),
    ("1.5e-3", 0),
    ("-1.5e0", -1),
    (".5e1", 5),
    ("5.e1", 50),
    ("1E+2", 100),
    ("1e19", None),
    ("e5", None),
    ("1e", None),
    ("-1.9999999999999999999999", -1),
    ("nan", None),
    ("None", None),
    ("", None),
    ("CHUA_XAC_DINH", None),
    ("Infinity", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_text_to_long(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(text_to_long("s")).first()[0] == expected


def test_int_out_of_range_is_null(spark):
    df = spark.createDataFrame([("99999999999",), ("201.0",)], "s string")
    assert [r[0] for r in df.select(text_to_int("s")).collect()] == [None, 201]


def test_cluster_conf_scales_partitions():
    from parcelscope.session import cluster_conf

    small = cluster_conf(10 * 1024**3, 4, 2)
    big = cluster_conf(100 * 1024**4, 8, 1000)
    assert int(small["spark.sql.shuffle.partitions"]) == 40
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
