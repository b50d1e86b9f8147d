"""Column-level helpers built from Spark's native functions (no Python UDFs)."""

from parcelscope.functions.labels import goods_type_label, fill_unknown
from parcelscope.functions.numbers import text_to_int, text_to_long
from parcelscope.functions.times import (
    day_key,
    ms_to_timestamp,
    parse_day_key,
    utc_date_of_ms,
)

__all__ = [
    "day_key",
    "fill_unknown",
    "goods_type_label",
    "ms_to_timestamp",
    "parse_day_key",
    "text_to_int",
    "text_to_long",
    "utc_date_of_ms",
]
