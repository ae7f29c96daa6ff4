"""Read staged CSV from the lake under the declared schema.

The header row is skipped and columns bind by position, as the staged files
and the fact table share one declared order. A ragged line or a value that does
not convert is an error for any read that touches it. Text may hold line ends,
so each file is read by one task; the writer bounds the rows of a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions.typed_values import typed_or_fail

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "multiLine": "true",
    "lineSep": "\n",
}


def source_csv_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    contract: Contract = DEFAULT_CONTRACT,
    with_partitions: bool = False,
    keep: Sequence[Column] = (),
) -> DataFrame:
    """Staged CSV under ``path`` (or several) as typed rows; partition folders add report_year and report_quarter.

    ``keep`` adds columns such as the file's metadata.

    Dates and times are read as text and converted by the declared types' own rules.
    """
    by_rule = {n: t for n, t in contract.fields if t in ("DATETIME", "TIME")}
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in by_rule else f for f in contract.schema()])
    rows = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    partitions = [c for c in rows.columns if c not in contract.names] if with_partitions else []
    return rows.select(*[typed_or_fail(n, by_rule[n]) if n in by_rule else F.col(n) for n in contract.names], *partitions, *keep)
