"""Records fetched from the open-data service: parse, type, and pick a quarter's delivery.

Each feed row is one received record as JSON text, with the paged request it
came from. Parsing is JVM-side: each record is read once into a map of its
top-level keys, which is null for anything but one object (truncated text,
arrays, scalars), and the declared keys are taken by exact, case-sensitive name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.json_text import key_values
from blotter.functions.typed_values import bad_columns, duckdb_is_bad, duckdb_typed, first_bad_column, typed_value


def parse_feed_records(feed: DataFrame, contract: Contract = DEFAULT_CONTRACT, keep: tuple[str, ...] = ("fetch_id", "request_id", "fetched_at")) -> DataFrame:
    """One row per feed row: ``keep`` columns, ``parse_ok`` and the declared keys as text.

    Each record is parsed once, into a map of top-level key to value text;
    keys match exactly (case-sensitive). Values are the JSON text values
    unchanged; an absent key gives null, and a record that is not a JSON
    object gives ``parse_ok`` false and all nulls.
    """
    parsed = feed.select(*keep, key_values(F.col("record")).alias("_kv"))
    kv = F.col("_kv")
    # One generated row per record: later filters cannot be pushed below the
    # generator, so they never copy the parse into each of their terms.
    fields = F.struct(kv.isNotNull().alias("parse_ok"), *[F.element_at(kv, F.lit(n)).alias(n) for n in contract.names])
    return parsed.select(*keep, F.inline(F.array(fields)))


def with_typed(parsed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Add ``bad_column`` (first declared column whose text does not type, in position order)
    and replace the declared text columns by typed ones."""
    names = contract.names
    keep = [c for c in parsed.columns if c not in names]
    return parsed.select(
        *keep,
        F.when(F.col("parse_ok"), first_bad_column(contract)).alias("bad_column"),
        *[typed_value(F.col(n), t).alias(n) for n, t in contract.fields],
    )


def validate_feed_values(feed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Every declared value that does not convert, and every record that is not a JSON object."""
    parsed = parse_feed_records(feed, contract, keep=("fetch_id", "record"))
    bad_values = parsed.where("parse_ok").select("fetch_id", F.explode(bad_columns(contract)).alias("b")).select(
        "fetch_id", "b.column_name", "b.declared_type", "b.raw_value"
    )
    not_objects = parsed.where(~F.col("parse_ok")).select(
        "fetch_id",
        F.lit(None).cast("string").alias("column_name"),
        F.lit(None).cast("string").alias("declared_type"),
        F.col("record").alias("raw_value"),
    )
    return bad_values.unionByName(not_objects)


def latest_quarter_requests(feed: DataFrame) -> DataFrame:
    """Per calendar quarter, the request asking for exactly that quarter with the latest fetch.

    Returns (report_year, report_quarter, request_id). A request counts for a
    quarter when its where_from and where_to are the quarter's first and last day.
    """
    wf = F.to_date("where_from")
    per_request = feed.groupBy("request_id", "where_from", "where_to").agg(F.max("fetched_at").alias("last_fetch"))
    quarter_like = per_request.where(
        (F.to_date("where_from") == Q.quarter_start(wf)) & (F.to_date("where_to") == Q.quarter_end(wf))
    )
    return quarter_like.groupBy(
        Q.report_year(wf).alias("report_year"), Q.report_quarter(wf).alias("report_quarter")
    ).agg(F.max_by("request_id", F.struct("last_fetch", "request_id")).alias("request_id"))


def deliveries_for_quarters(feed: DataFrame, quarters: list[tuple[int, int]]) -> DataFrame:
    """Feed rows of each quarter's latest request, one row per distinct record text, with the quarter as columns.

    The kept row of a repeated text is its first fetch. Requests for other ranges are left out in the scan.
    """
    feed = feed.where(
        F.col("where_from").isin([str(Q.quarter_first_day(*k)) for k in quarters])
        & F.col("where_to").isin([str(Q.quarter_last_day(*k)) for k in quarters])
    )
    chosen = latest_quarter_requests(feed)
    wanted = F.lit(False)
    for y, q in quarters:
        wanted = wanted | ((F.col("report_year") == y) & (F.col("report_quarter") == q))
    chosen = chosen.where(wanted)
    rows = feed.join(chosen, "request_id", "inner")
    return rows.groupBy("report_year", "report_quarter", "request_id", "record").agg(
        F.min("fetch_id").alias("fetch_id"), F.min("fetched_at").alias("fetched_at")
    )


def latest_version_per_complaint(typed: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The newest typed record per complaint number: latest fetched_at, then larger fetch_id."""
    keyed = typed.where(F.col("cmplnt_num").isNotNull())
    others = [n for n in contract.names if n != "cmplnt_num"]
    best = keyed.groupBy("cmplnt_num").agg(
        F.max_by(F.struct(*others, "fetched_at", "fetch_id"), F.struct("fetched_at", "fetch_id")).alias("v")
    )
    return best.select("cmplnt_num", *[F.col(f"v.{n}").alias(n) for n in others], "v.fetched_at", "v.fetch_id")


# ---------------------------------------------------------------------------
# The same parsing and typing as DuckDB SQL, to state expected results.

DUCKDB_IS_OBJECT = "coalesce(CASE WHEN json_valid(record) THEN json_type(record::JSON) = 'OBJECT' END, false)"


def duckdb_parsed(source: str = "complaint_feed", keep: str = "fetch_id, request_id, fetched_at") -> str:
    """Rows of ``source`` with parse_ok and every declared key as text."""
    cols = ", ".join(
        f"CASE WHEN parse_ok THEN json_extract_string(record, '$.{n}') END AS {n}" for n in DEFAULT_CONTRACT.names
    )
    return f"SELECT {keep}, parse_ok, {cols} FROM (SELECT *, {DUCKDB_IS_OBJECT} AS parse_ok FROM {source})"


def duckdb_typed_columns() -> str:
    return ", ".join(f"{duckdb_typed(n, t)} AS {n}" for n, t in DEFAULT_CONTRACT.fields)


def duckdb_any_bad() -> str:
    return "(" + " OR ".join(duckdb_is_bad(n, t) for n, t in DEFAULT_CONTRACT.fields) + ")"


PARSE_FEED_RECORDS_SQL = duckdb_parsed()

VALIDATE_FEED_VALUES_SQL = (
    f"WITH p AS ({duckdb_parsed(keep='fetch_id, record')})\n"
    + "\nUNION ALL\n".join(
        f"SELECT fetch_id, '{n}' AS column_name, '{t}' AS declared_type, {n} AS raw_value FROM p "
        f"WHERE parse_ok AND {duckdb_is_bad(n, t)}"
        for n, t in DEFAULT_CONTRACT.fields
        if t != "STRING"
    )
    + "\nUNION ALL\nSELECT fetch_id, NULL, NULL, record FROM p WHERE NOT parse_ok"
)


def duckdb_quarter_delivery(first: str, last: str) -> str:
    """Distinct record texts of the latest request for the range [first, last], typed."""
    return f"""
    SELECT {duckdb_typed_columns()}, parse_ok, {duckdb_any_bad()} AS any_bad FROM ({duckdb_parsed(
        source=f"(SELECT DISTINCT record FROM complaint_feed WHERE request_id = (SELECT arg_max(request_id, (last_fetch, request_id)) FROM (SELECT request_id, max(fetched_at) AS last_fetch FROM complaint_feed WHERE where_from = '{first}' AND where_to = '{last}' GROUP BY request_id)))",
        keep="record",
    )})
    """
