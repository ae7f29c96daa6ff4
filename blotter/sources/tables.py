"""Scan stored tables by name or path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table kept as ``{tables_dir}/{name}.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a Parquet table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def source_table(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """Scan a whole table: a catalog name when ``fmt`` is None, else a path in ``fmt``."""
    if fmt is None:
        return spark.read.table(table)
    return spark.read.format(fmt).load(table)
