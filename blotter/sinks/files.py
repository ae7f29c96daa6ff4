"""Writers for the lake (staged CSV) and the tables (Parquet), by path.

Replacing one quarter uses a dynamic partition overwrite by path: only the
partitions present in the written rows are replaced, the others are kept.
Writes of partitioned data first rebalance on the partition columns, so each
quarter becomes a few large files instead of one small file per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.contract import PARTITION_COLUMNS

# CSV dialect of the lake: header row, comma, quotes doubled, null as an empty
# field, text written exactly (no trimming of outer spaces).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    # A file whose text may hold line ends is read by one task, so files stay small.
    "maxRecordsPerFile": "500000",
}


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def sink_table_overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the entire contents of a Parquet table."""
    w = _rebalanced(df, partition_by).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sink_table_append(df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Append a batch to a Parquet table, creating it if absent; repeats are kept."""
    w = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def sink_named_table(df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet", **options: str) -> None:
    """Write a catalog table by name, or through the connector ``fmt``: "overwrite" replaces it, "append" adds to it."""
    df.write.mode(mode).format(fmt).options(**options).saveAsTable(name)


#: Characters that Spark writes as % and their code in the folder name of a partition, besides control characters.
ESCAPED_IN_FOLDERS = "\"#%'*/:=?\\\x7f{[]^"


def _folder_value(value) -> str:
    """A partition value as Spark names its folder."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(c):02X}" if c < " " or c in ESCAPED_IN_FOLDERS else c for c in str(value))


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str] = PARTITION_COLUMNS, replaced: Sequence[Sequence] = ()
) -> None:
    """Replace the partitions present in ``df`` and those listed in ``replaced``; other partitions stay.

    A listed partition that receives no row is overwritten with no rows, so
    that none of its old ones stay.
    """
    seen = Observation()
    if replaced:
        held = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, p, strict=True)]) for p in replaced]
        df = df.observe(seen, *[F.count_if(h).alias(f"p{k}") for k, h in enumerate(held)])
    (
        _rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    if not replaced:
        return
    try:
        counts = seen.get
    except Py4JJavaError:  # Spark found the frame empty while planning and observed nothing.
        counts = {}
    columns = T.StructType([f for f in df.schema if f.name not in partition_by])
    for k, values in enumerate(replaced):
        if not counts.get(f"p{k}"):
            folder = "/".join(f"{c}={_folder_value(v)}" for c, v in zip(partition_by, values, strict=True))
            df.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def sink_csv_quarterly(df: DataFrame, lake: str, partition_by: Sequence[str] = PARTITION_COLUMNS) -> None:
    """Stage rows in the lake as header CSV, one folder per quarter; rewriting a quarter replaces it."""
    (
        _rebalanced(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy(*partition_by)
        .csv(lake)
    )


def sink_csv_batch(df: DataFrame, path: str) -> None:
    """Stage one batch as header CSV under its own name (a folder of part files), replacing an earlier staging."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
