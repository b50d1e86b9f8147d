"""Office directory lookups: branch and district of offices.

The directory has one row per office.  Spark broadcasts it where its own size
estimate allows, and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_office(
    df: DataFrame, directory: DataFrame, office_col: str, fields: dict[str, str]
) -> DataFrame:
    """Left-join directory fields for ``office_col``; exact text match, null never matches."""
    key = f"_dir_{office_col}"
    lookup = directory.select(
        F.col("office").alias(key), *[F.col(src).alias(dst) for src, dst in fields.items()]
    )
    return df.join(lookup, df[office_col] == lookup[key], "left").drop(key)


def office_geography_enrich(latest_waybills: DataFrame, directory: DataFrame) -> DataFrame:
    """Branch and district of each waybill's origin and destination office."""
    out = attach_office(
        latest_waybills,
        directory,
        "origin_office",
        {"branch": "origin_branch", "district": "origin_district", "district_name": "origin_district_name"},
    )
    out = attach_office(
        out,
        directory,
        "dest_office",
        {"branch": "dest_branch", "district": "dest_district", "district_name": "dest_district_name"},
    )
    return out.select(
        "parcel_id",
        "origin_office",
        "origin_branch",
        "origin_district",
        "origin_district_name",
        "dest_office",
        "dest_branch",
        "dest_district",
        "dest_district_name",
    )
