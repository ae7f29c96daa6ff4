"""Small invented complaint rows for tests, as typed frames, feed records or staged lines."""

from __future__ import annotations

import datetime as dt
import json

from blotter.contract import DEFAULT_CONTRACT

NAMES = DEFAULT_CONTRACT.names


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    return dt.datetime.fromisoformat(text)


def fact_rows(spark, rows: list[dict]):
    """A typed fact frame; columns not given are null."""
    data = []
    for r in rows:
        out = []
        for n, t in DEFAULT_CONTRACT.fields:
            v = r.get(n)
            if t == "DATETIME" and isinstance(v, str):
                v = ts(v)
            out.append(v)
        data.append(tuple(out))
    return spark.createDataFrame(data, DEFAULT_CONTRACT.schema())


# A small golden set made up for the tests: complaint 1 twice, the range edges, '05' against '5',
# a leap day with null keys, case variants and rows outside the backfill.
GOLDEN = [
    {"cmplnt_num": "1", "rpt_dt": "2015-01-01", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "1", "rpt_dt": "2015-01-01", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "2", "rpt_dt": "2015-03-31", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "3", "rpt_dt": "2015-04-01", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "4", "rpt_dt": "2015-03-31 08:00:00", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "05", "ofns_desc": "THEFT"},
    {"cmplnt_num": "5", "rpt_dt": "2016-02-29"},
    {"cmplnt_num": "6", "rpt_dt": "2020-03-31", "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "theft"},
    {"cmplnt_num": "7", "rpt_dt": "2014-12-31", "cmplnt_fr_dt": "2014-12-31", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "8", "rpt_dt": "2020-04-01", "cmplnt_fr_dt": "2020-04-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
    {"cmplnt_num": "9", "rpt_dt": None, "cmplnt_fr_dt": "2015-01-01", "addr_pct_cd": "5", "ofns_desc": "THEFT"},
]


def record_text(fields: dict) -> str:
    """A feed record as the service sends it: text values, null fields left out."""
    out = {}
    for k, v in fields.items():
        if v is None:
            continue
        if isinstance(v, dt.datetime):
            v = v.isoformat(timespec="milliseconds")
        out[k] = str(v)
    return json.dumps(out)


def feed_frame(spark, records: list[dict]):
    """Feed rows; each dict gives record (text) and optional request fields."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("fetch_id", T.LongType()),
            T.StructField("request_id", T.LongType()),
            T.StructField("dataset", T.StringType()),
            T.StructField("where_from", T.StringType()),
            T.StructField("where_to", T.StringType()),
            T.StructField("page_offset", T.LongType()),
            T.StructField("page_limit", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("record", T.StringType()),
        ]
    )
    data = []
    for i, r in enumerate(records):
        data.append(
            (
                r.get("fetch_id", i),
                r.get("request_id", 1),
                r.get("dataset", "ds-1"),
                r.get("where_from", "2015-01-01"),
                r.get("where_to", "2015-03-31"),
                r.get("page_offset", 0),
                r.get("page_limit", 50),
                r.get("fetched_at", dt.datetime(2015, 4, 3, 0, 5) + dt.timedelta(seconds=i)),
                r["record"],
            )
        )
    return spark.createDataFrame(data, schema)


def csv_line(values: list[str | None]) -> str:
    """One staged CSV line: quotes doubled, fields with comma or quote quoted, null empty."""
    out = []
    for v in values:
        if v is None:
            out.append("")
        elif any(c in v for c in ',"') or v == "":
            out.append('"' + v.replace('"', '""') + '"')
        else:
            out.append(v)
    return ",".join(out)


def staged_frame(spark, files: list[tuple[str, int, str, list[str]]]):
    """Staged lines: each file is (batch_name, chunk_no, staged_at ISO, data lines); a header is added."""
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("batch_name", T.StringType()),
            T.StructField("chunk_no", T.IntegerType()),
            T.StructField("staged_at", T.TimestampType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    )
    data = []
    for batch, chunk, staged, lines in files:
        at = dt.datetime.fromisoformat(staged)
        data.append((batch, chunk, at, 0, ",".join(NAMES)))
        for i, line in enumerate(lines, start=1):
            data.append((batch, chunk, at, i, line))
    return spark.createDataFrame(data, schema)


def text_values(row: dict) -> list[str | None]:
    """The 21 declared values of a row as staged text, dates as YYYY-MM-DDTHH:MM:SS."""
    out = []
    for n, t in DEFAULT_CONTRACT.fields:
        v = row.get(n)
        if v is None:
            out.append(None)
        elif t == "DATETIME":
            out.append(ts(v).isoformat() if isinstance(v, str) else v.isoformat())
        else:
            out.append(str(v))
    return out
