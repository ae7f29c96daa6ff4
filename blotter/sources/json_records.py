"""Read pages of JSON records from files: one row per record, an absent key giving null.

Pages are JSON arrays of objects (or JSON lines). With declared columns the
read is all-text under exactly those names, so undeclared keys are dropped
and a declared key missing everywhere is an all-null column. Without columns
every primitive is read as text and the union of keys becomes the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def source_json_records(
    spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True
) -> DataFrame:
    reader = spark.read.option("multiLine", str(multi_line).lower()).option("mode", "FAILFAST")
    if columns:
        schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
        return reader.schema(schema).json(path)
    return reader.option("primitivesAsString", "true").json(path)
