"""Parsing several number columns stays cheap: the JVM compiles only methods of up to 8,000 bytes."""

from parcelscope.operators.typed import type_scans, type_waybills
from parcelscope.sources.lake import SCAN_SCHEMA, WAYBILL_SCHEMA

LARGEST_COMPILED = 8000


def test_generated_code_stays_small_enough_to_be_compiled(spark, tmp_path):
    for name, schema, typed in (("scans", SCAN_SCHEMA, type_scans), ("waybills", WAYBILL_SCHEMA, type_waybills)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
        rows = typed(spark.read.schema(schema).parquet(f"{tmp_path}/{name}"))
        stages = rows._jdf.queryExecution().debug().codegenToSeq()
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
        assert max(sizes, default=0) <= LARGEST_COMPILED, name
