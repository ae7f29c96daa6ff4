"""Replaced quarters lose their old rows, and malformed input stops a job instead of losing data."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from blotter import jobs
from blotter.functions.typed_values import typed_value
from blotter.sinks.files import replace_partitions
from blotter.sources.json_records import source_json_records
from blotter.sources.landing import land_rows

from .conftest import tables

KIND = "n int, report_year int, report_quarter int"


def test_replaced_partition_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "fact")
    replace_partitions(spark.createDataFrame([(1, 2020, 0), (2, 2020, 1), (3, None, None)], KIND), path)
    replace_partitions(spark.createDataFrame([(4, 2020, 1)], KIND), path, replaced=[(2020, 0), (2020, 1), (None, None)])
    assert [tuple(r) for r in spark.read.schema(KIND).parquet(path).collect()] == [(4, 2020, 1)]


def test_landed_line_with_too_many_fields_is_named(spark):
    lines = spark.createDataFrame([("a.csv", 0, "x,y"), ("a.csv", 1, "1,2,3")], "file_name string, line_no int, line string")
    with pytest.raises(PySparkException, match="a.csv, line 1"):
        land_rows(lines, ["x", "y"]).collect()


def test_value_with_a_line_end_is_bad(spark):
    row = spark.createDataFrame([("12\n", "10:00:00\n")], "i string, t string").select(typed_value(F.col("i"), "INTEGER"), typed_value(F.col("t"), "TIME")).first()
    assert tuple(row) == (None, None)


def test_truncated_json_page_fails(spark, tmp_path):
    (tmp_path / "page.json").write_text('[{"a": "1"}, {"a": ')
    with pytest.raises((PySparkException, Py4JJavaError)):
        source_json_records(spark, str(tmp_path), ["a"]).collect()


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    for name in ("complaint_feed", "field_contract"):
        source = spark.read.parquet(f"{tables('odd')}/{name}.parquet")
        source.repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    want = jobs.streaming_fetch_volume_windows(spark, tables("odd")).collect()
    assert sorted(jobs.streaming_fetch_volume_windows(spark, str(tmp_path)).collect()) == sorted(want)
