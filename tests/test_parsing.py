"""What counts as a JSON object, a nested value, a date or a time; samples and named tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.functions.json_text import key_values
from blotter.operators.feed_reports import schema_drift_report
from blotter.operators.sampling import stratified_quarter_sample
from blotter.sinks.files import sink_named_table
from blotter.sources.csv_typed import source_csv_typed
from blotter.sources.tables import source_table

from .rows import GOLDEN, NAMES, fact_rows, feed_frame

# Texts made up for the test: only the first four are one JSON object.
RECORDS = {
    '{"a":"1"}': {"a": "1"},
    ' {"a": 15, "b": null} ': {"a": "15", "b": None},
    "{}": {},
    '{"a":"[x","b":{"c":[1]}}': {"a": "[x", "b": '{"c":[1]}'},
    '{"a":"1"} x': None,
    "{'a':'1'}": None,
    '{"a":"1"}]': None,
    '{"a":"1"},{"b":"2"}': None,
    '{"a":"1"}] x {"b":"2"}': None,
    '{"a":"1"': None,
    '[{"a":"1"}]': None,
    "null": None,
    "12": None,
    "": None,
    None: None,
}


def test_only_one_whole_object_counts(spark):
    got = spark.createDataFrame([(k,) for k in RECORDS], "record string").select("record", key_values(F.col("record")).alias("kv")).collect()
    assert {r.record: r.kv for r in got} == RECORDS


def test_text_that_looks_nested_is_not(spark):
    feed = feed_frame(spark, [{"record": '{"extra":"[x"}'}, {"record": '{"extra":{"y":1}}'}, {"record": '{"extra":[]}'}, {"record": '{"extra":null}'}])
    row = schema_drift_report(feed).first()
    assert (row.key_name, row.records, row.nested_records) == ("extra", 4, 2)


def staged(tmp_path, **values) -> str:
    line = ",".join(values.get(n, "") for n in NAMES)
    (tmp_path / "batch.csv").write_text(",".join(NAMES) + "\n" + line + "\n")
    return str(tmp_path / "batch.csv")


@pytest.mark.parametrize("text", ["2019-01-24", "2019-01-24 08:00:00", "2019-01-24T08:00:00.5"])
def test_staged_dates(spark, tmp_path, text):
    assert source_csv_typed(spark, staged(tmp_path, rpt_dt=text)).first().rpt_dt.day == 24


@pytest.mark.parametrize("column, text, error", [("cmplnt_fr_tm", "25:00:00", "TIME"), ("rpt_dt", "2019-02-30", "DATETIME"), ("x_coord_cd", "1.5", "MALFORMED")])
def test_staged_values_that_do_not_convert(spark, tmp_path, column, text, error):
    with pytest.raises(Exception, match=error):
        source_csv_typed(spark, staged(tmp_path, **{column: text})).collect()


def test_sample_size_holds_for_every_seed(spark):
    rows = [dict(GOLDEN[0], cmplnt_num=str(k)) for k in range(340)] + [GOLDEN[0]] * 160 + [GOLDEN[5]] * 30 + [GOLDEN[9]]
    fact = fact_rows(spark, rows).cache()
    for seed in range(6):
        sample = stratified_quarter_sample(fact, 0.1, seed)
        sizes = {r.report_year: r["count"] for r in sample.groupBy("report_year").count().collect()}
        assert sizes == {2015: 50, 2016: 3, None: 1}
        assert sample.select(*NAMES).exceptAll(fact).isEmpty()


def test_named_table_is_replaced_and_extended(spark, tmp_path):
    path = str(tmp_path / "summary")
    sink_named_table(spark.range(3), "summary_by_name", path=path)
    sink_named_table(spark.range(2), "summary_by_name", path=path)
    sink_named_table(spark.range(2), "summary_by_name", "append", path=path)
    assert source_table(spark, "summary_by_name", None).count() == 4
    spark.sql("drop table summary_by_name")
