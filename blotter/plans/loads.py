"""Quarterly loads into the partitioned fact table, from feed deliveries or staged CSV.

The fact table is Parquet partitioned by report_year and the zero-based
report_quarter. A quarter is replaced with a dynamic partition overwrite by
path, so reloading a quarter leaves every other quarter untouched and a
repeated load gives the same table. Inputs are validated by one aggregation
before anything is written: a bad value, a record that is not a JSON object,
a ragged CSV line or an empty quarter stops the load with nothing written.

Feed loads follow the lake's flow: each quarter's records are typed and staged
as the header CSV batch ``{lake}/{year}|{quarter}.csv``, then the batch is read
back under the declared schema and loaded into the fact table.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.contract import DEFAULT_CONTRACT, PARTITION_COLUMNS, Contract
from blotter.functions import quarters as Q
from blotter.functions.csv_text import duckdb_csv_fields
from blotter.functions.typed_values import duckdb_is_bad, duckdb_typed
from blotter.session import ensure_checkpoint_dir, run_folder
from blotter.sinks.files import replace_partitions, sink_csv_batch, sink_table_append, sink_table_overwrite
from blotter.sources.csv_typed import source_csv_typed
from blotter.sources.feed import (
    deliveries_for_quarters,
    duckdb_any_bad,
    duckdb_parsed,
    duckdb_quarter_delivery,
    duckdb_typed_columns,
    latest_version_per_complaint,
    parse_feed_records,
    with_typed,
)
from blotter.sources.staged_lines import batch_name_of, batch_quarter, classify_lines, current_versions, in_batch_range, typed_rows_or_fail

# How many offending inputs an error message quotes.
EXAMPLES = 5


class LoadError(ValueError):
    """A load refused before writing: bad input or nothing to load."""


def fact_columns(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    return df.select(*contract.names)


def with_report_quarter(df: DataFrame) -> DataFrame:
    r = F.col("rpt_dt")
    return df.withColumn("report_year", Q.report_year(r)).withColumn("report_quarter", Q.report_quarter(r))


def write_fact_table(df: DataFrame, fact_path: str, contract: Contract = DEFAULT_CONTRACT) -> None:
    """Write a whole fact table, partitioned by report quarter of rpt_dt."""
    sink_table_overwrite(with_report_quarter(fact_columns(df, contract)), fact_path, PARTITION_COLUMNS)


def read_fact_table(spark: SparkSession, fact_path: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    schema = T.StructType(
        contract.schema().fields
        + [T.StructField("report_year", T.IntegerType()), T.StructField("report_quarter", T.IntegerType())]
    )
    return spark.read.schema(schema).parquet(fact_path)


def overwrite_in_place(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace a table with a frame computed from that same table.

    The frame is checkpointed to the shared checkpoint folder first, which cuts
    its lineage from the files about to be replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sink_table_overwrite(df.checkpoint(eager=True), path, partition_by)


# ---------------------------------------------------------------------------
# Feed deliveries


def typed_deliveries(feed: DataFrame, quarters: list[tuple[int, int]], contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The chosen delivery of each quarter, parsed and typed, with parse_ok and bad_column.

    It is stored by quarter in the shared folder, so that checks and loads read it without parsing again.
    """
    rows = deliveries_for_quarters(feed, quarters)
    parsed = parse_feed_records(rows, contract, keep=("report_year", "report_quarter", "request_id", "fetch_id", "record"))
    typed = with_typed(parsed, contract)
    path = run_folder(feed.sparkSession, "deliveries")
    sink_table_overwrite(typed, path, PARTITION_COLUMNS)
    return feed.sparkSession.read.schema(typed.schema).parquet(path)


def _in_own_quarter() -> F.Column:
    r = F.col("rpt_dt")
    return (Q.report_year(r) == F.col("report_year")) & (Q.report_quarter(r) == F.col("report_quarter"))


def check_deliveries(typed: DataFrame, quarters: list[tuple[int, int]], require_each: bool) -> list[tuple[int, int]]:
    """Refuse a load when any record is bad, or when a quarter (or the whole range) has no rows.

    Returns the quarters that have rows to load.
    """
    bad = ~F.col("parse_ok") | F.col("bad_column").isNotNull()
    stats = typed.groupBy("report_year", "report_quarter").agg(
        F.count(F.when(bad, 1)).alias("bad"), F.count(F.when(~bad & _in_own_quarter(), 1)).alias("rows")
    ).collect()
    problems = sum(r.bad for r in stats)
    if problems:
        examples = (
            typed.where(bad)
            .select("fetch_id", F.coalesce(F.col("bad_column"), F.lit("<not a JSON object>")).alias("why"))
            .limit(EXAMPLES)
            .collect()
        )
        raise LoadError(f"{problems} bad feed records, for example {[(e.fetch_id, e.why) for e in examples]}")
    loaded = {(r.report_year, r.report_quarter): r.rows for r in stats}
    if require_each:
        empty = [q for q in quarters if not loaded.get(q)]
        if empty:
            raise LoadError(f"no rows to load for quarters {empty}")
    elif not any(loaded.values()):
        raise LoadError("no rows to load in the whole range")
    return [q for q in quarters if loaded.get(q)]


def load_batches(
    spark: SparkSession, paths: list[str], fact_path: str, mode: str = "replace", contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Load staged CSV batches, given by path, into the fact table.

    ``mode`` "replace" replaces the quarters that the batches hold; "append" adds to them.
    """
    rows = with_report_quarter(source_csv_typed(spark, paths, contract))
    if mode == "replace":
        replace_partitions(rows, fact_path)
    elif mode == "append":
        sink_table_append(rows, fact_path)
    else:
        raise ValueError(f"unknown load mode {mode}")


def stage_and_load(
    spark: SparkSession,
    rows: DataFrame,
    lake: str,
    fact_path: str,
    quarters: list[tuple[int, int]],
    mode: str = "replace",
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Stage each quarter's typed rows as its own lake batch, then load those batches."""
    paths = []
    for y, q in quarters:
        paths.append(f"{lake}/{y}|{q}.csv")
        sink_csv_batch(rows.where((F.col("report_year") == y) & (F.col("report_quarter") == q)).select(*contract.names), paths[-1])
    load_batches(spark, paths, fact_path, mode, contract)


def ingest_feed_quarters(
    spark: SparkSession,
    feed: DataFrame,
    quarters: list[tuple[int, int]],
    lake: str,
    fact_path: str,
    mode: str = "replace",
    require_each: bool = True,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Load the chosen delivery of each quarter: validate, stage as CSV, load into the fact table."""
    typed = typed_deliveries(feed, quarters, contract)
    with_rows = check_deliveries(typed, quarters, require_each)
    good = typed.where(_in_own_quarter())
    stage_and_load(spark, good, lake, fact_path, with_rows, mode, contract)


def ingest_quarter(
    spark: SparkSession,
    feed: DataFrame,
    run_date: dt.date | str,
    lake: str,
    fact_path: str,
    mode: str = "replace",
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Load the report quarter containing ``run_date``; returns the loaded quarter of the fact table."""
    y, q = Q.quarter_of(Q.as_date(run_date))
    ingest_feed_quarters(spark, feed, [(y, q)], lake, fact_path, mode, True, contract)
    fact = read_fact_table(spark, fact_path, contract)
    return fact_columns(fact.where((F.col("report_year") == y) & (F.col("report_quarter") == q)), contract)


def backfill_from_feed(
    spark: SparkSession,
    feed: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    lake: str,
    fact_path: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Load every fetched quarter from the quarter of ``first`` to that of ``last`` in one plan.

    Quarters without a matching request keep their fact rows. Returns the fact table.
    """
    quarters = Q.quarters_between(Q.as_date(first), Q.as_date(last))
    ingest_feed_quarters(spark, feed, quarters, lake, fact_path, "replace", False, contract)
    return fact_columns(read_fact_table(spark, fact_path, contract), contract)


def ingest_quarter_quarantine(
    spark: SparkSession,
    feed: DataFrame,
    run_date: dt.date | str,
    lake: str,
    fact_path: str,
    rejects_path: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Quarterly load that sets bad records aside in a reject table instead of failing."""
    y, q = Q.quarter_of(Q.as_date(run_date))
    typed = typed_deliveries(feed, [(y, q)], contract)
    bad = ~F.col("parse_ok") | F.col("bad_column").isNotNull()
    rejects = typed.where(bad).select(
        "fetch_id",
        "request_id",
        "record",
        F.when(~F.col("parse_ok"), F.lit("not_object")).otherwise(F.lit("bad_value")).alias("reason"),
        "bad_column",
        "report_year",
        "report_quarter",
    )
    # Rejects are kept per quarter, so loading a quarter again replaces its rejects.
    replace_partitions(rejects, rejects_path, replaced=[(y, q)])
    good = typed.where(~bad & _in_own_quarter())
    if good.limit(1).count() == 0:
        raise LoadError(f"no accepted rows to load for quarter {(y, q)}")
    stage_and_load(spark, good, lake, fact_path, [(y, q)], "replace", contract)
    fact = read_fact_table(spark, fact_path, contract)
    return fact_columns(fact.where((F.col("report_year") == y) & (F.col("report_quarter") == q)), contract)


def latest_versions(feed: DataFrame, skipped_path: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """The newest clean feed record of each complaint number, with its fetched_at and fetch_id.

    The feed is parsed once. Skipped records (not objects, bad values, no number) are written
    to ``skipped_path`` with the reason.
    """
    spark = feed.sparkSession
    typed = with_typed(parse_feed_records(feed, contract, keep=("fetch_id", "request_id", "fetched_at", "record")), contract)
    reason = (
        F.when(~F.col("parse_ok"), F.lit("not_object"))
        .when(F.col("bad_column").isNotNull(), F.lit("bad_value"))
        .when(F.col("cmplnt_num").isNull(), F.lit("no_complaint_number"))
    )
    # The text is kept only where the report of skipped records needs it.
    sorted_out = typed.withColumn("reason", reason).withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    path = run_folder(spark, "typed-feed")
    sink_table_overwrite(sorted_out, path)
    stored = spark.read.schema(sorted_out.schema).parquet(path)
    sink_table_overwrite(stored.where("reason IS NOT NULL").select("fetch_id", "request_id", "record", "reason", "bad_column"), skipped_path)
    return latest_version_per_complaint(stored.where("reason IS NULL"), contract)


def replace_complaints(
    spark: SparkSession, fact_path: str, numbers: DataFrame, rows: DataFrame | None = None, contract: Contract = DEFAULT_CONTRACT
) -> list[tuple]:
    """Take all fact rows of the given complaint numbers out of the fact table and put ``rows`` in.

    ``numbers`` has distinct cmplnt_num. Only quarters that hold such a row, or receive one, are
    written again. Returns those quarters.
    """
    ensure_checkpoint_dir(spark)
    fact = read_fact_table(spark, fact_path, contract)
    keyed = F.col("cmplnt_num").isNotNull()
    touched = fact.where(keyed).select("cmplnt_num", *PARTITION_COLUMNS).join(numbers, "cmplnt_num", "left_semi").select(*PARTITION_COLUMNS)
    if rows is not None:
        rows = with_report_quarter(fact_columns(rows, contract)).checkpoint()
        touched = touched.unionByName(rows.select(*PARTITION_COLUMNS))
    quarters = [tuple(t) for t in touched.distinct().collect()]
    if not quarters:
        return []
    held = F.lit(False)
    for y, q in quarters:
        held = held | (F.col("report_year").eqNullSafe(y) & F.col("report_quarter").eqNullSafe(q))
    old = fact.where(held).select(*contract.names, *PARTITION_COLUMNS)
    # Rows without a number pass by the join, so they never gather under one null key.
    kept = old.where(~keyed).unionByName(old.where(keyed).join(numbers, "cmplnt_num", "left_anti").select(*old.columns))
    new = kept if rows is None else kept.unionByName(rows)
    # Checkpointed to cut the lineage from the partitions about to be replaced.
    replace_partitions(new.checkpoint(), fact_path, replaced=quarters)
    return quarters


def merge_feed_revisions(
    spark: SparkSession,
    feed: DataFrame,
    fact_path: str,
    skipped_path: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Upsert the fact table with the newest clean feed version of each complaint number.

    Fact rows of numbers without a feed version stay as they are (null numbers
    and repeats included); each number in the feed ends up as exactly one row.
    Skipped feed records are written to ``skipped_path``. Returns the merged fact table.
    """
    ensure_checkpoint_dir(spark)
    winners = fact_columns(latest_versions(feed, skipped_path, contract), contract).checkpoint()
    replace_complaints(spark, fact_path, winners.select("cmplnt_num"), winners, contract)
    return fact_columns(read_fact_table(spark, fact_path, contract), contract)


# ---------------------------------------------------------------------------
# Staged CSV batches


def check_staged(classified: DataFrame) -> int:
    """Refuse a load with a ragged line or bad value; returns the number of data lines."""
    stats = classified.agg(F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"), F.count(F.lit(1)).alias("rows")).first()
    if stats.bad:
        examples = (
            classified.where(F.col("reason").isNotNull())
            .select("batch_name", "chunk_no", "line_no", "reason", "bad_column")
            .limit(EXAMPLES)
            .collect()
        )
        raise LoadError(f"{stats.bad} rejected staged lines, for example {[tuple(e) for e in examples]}")
    return stats.rows


def load_staged_csv(
    spark: SparkSession, lines: DataFrame, batch: str, fact_path: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Append one staged batch (current chunk versions) to the fact table; returns the fact table."""
    if not re.fullmatch(r"crime_data/\d{4}\|[0-3]\.csv", batch):
        raise LoadError(f"not the name of a quarterly batch: {batch!r}")
    current = current_versions(lines.where(F.col("batch_name") == batch))
    check_staged(classify_lines(current, contract))
    rows = in_batch_range(typed_rows_or_fail(current, contract, keep=("batch_name",)), (0, 0), (9999, 3))
    sink_table_append(rows.drop("batch_name"), fact_path)
    return fact_columns(read_fact_table(spark, fact_path, contract), contract)


def backfill_quarters(
    spark: SparkSession,
    lines: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    fact_path: str,
    refused_path: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Load every staged batch from the quarter of ``first`` to that of ``last``, each quarter replaced.

    A ragged line or bad value refuses its whole quarter: the fact table keeps that quarter as
    it was, and the bad lines go to ``refused_path``. The other quarters load in one partitioned
    write. If no row loads, the job fails and the fact table stays as it was. Returns the loaded
    quarters of the fact table.
    """
    wanted = {batch_name_of(*k): k for k in Q.quarters_between(Q.as_date(first), Q.as_date(last))}
    # A list of names, so the filter reaches the scan.
    current = current_versions(lines.where(F.col("batch_name").isin(list(wanted))))
    checked = batch_quarter(classify_lines(current, contract))
    stored = run_folder(spark, "checked-lines")
    sink_table_overwrite(checked, stored, PARTITION_COLUMNS)
    checked = spark.read.schema(checked.schema).parquet(stored)

    bad = checked.where(F.col("reason").isNotNull())
    sink_table_overwrite(bad.select("batch_name", "chunk_no", "line_no", "reason", "bad_column", "line"), refused_path)
    refused = {r.batch_name for r in bad.select("batch_name").distinct().collect()}
    rows = checked.where(~F.col("batch_name").isin(list(refused))).select(*contract.names, *PARTITION_COLUMNS)
    if rows.isEmpty():
        raise LoadError(f"no staged rows to load from {first} to {last}; refused: {sorted(refused)}")
    # A quarter whose chunks hold no data line any more loses its old rows too.
    staged = {r.batch_name for r in current.select("batch_name").distinct().collect()}
    quarters = [wanted[name] for name in sorted(staged - refused)]
    replace_partitions(rows, fact_path, replaced=quarters)
    fact = read_fact_table(spark, fact_path, contract)
    index = F.col("report_year") * 4 + F.col("report_quarter")
    return fact_columns(fact.where(index.isin([y * 4 + q for y, q in quarters])), contract)


def quarantine_staged_lines(
    lines: DataFrame, clean_path: str, quarantine_path: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Split current staged lines into a typed clean table and a quarantine table of rejected lines.

    Every staged quarter is replaced in the clean table, also one whose lines are all rejected now.
    """
    c = classify_lines(current_versions(lines), contract)
    # A line whose batch has another name is kept too, without a quarter.
    clean = batch_quarter(c.where(F.col("reason").isNull()))
    staged = [tuple(r) for r in batch_quarter(lines.select("batch_name").distinct()).select(*PARTITION_COLUMNS).distinct().collect()]
    replace_partitions(clean.select(*contract.names, *PARTITION_COLUMNS), clean_path, replaced=staged)
    sink_table_overwrite(
        c.where(F.col("reason").isNotNull()).select("batch_name", "chunk_no", "line_no", "reason", "bad_column", "line"),
        quarantine_path,
    )


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over the stored tables, for the jobs' default parameters.

_NAMES = ", ".join(DEFAULT_CONTRACT.names)


def _delivery_rows(first: str, last: str, lo: str, hi: str) -> str:
    return (
        f"SELECT {_NAMES} FROM ({duckdb_quarter_delivery(first, last)}) "
        f"WHERE rpt_dt >= TIMESTAMP '{lo}' AND rpt_dt < TIMESTAMP '{hi}'"
    )


INGEST_QUARTER_SQL = _delivery_rows("2020-01-01", "2020-03-31", "2020-01-01", "2020-04-01")

INGEST_QUARTER_APPEND_MODE_SQL = f"SELECT {_NAMES} FROM complaint_history UNION ALL " + INGEST_QUARTER_SQL

INGEST_QUARTER_QUARANTINE_SQL = (
    f"SELECT {_NAMES} FROM ("
    + duckdb_quarter_delivery("2020-07-01", "2020-09-30")
    + ") WHERE parse_ok AND NOT any_bad AND rpt_dt >= TIMESTAMP '2020-07-01' AND rpt_dt < TIMESTAMP '2020-10-01'"
)

BACKFILL_FROM_FEED_SQL = (
    f"SELECT {_NAMES} FROM complaint_history WHERE NOT (rpt_dt >= TIMESTAMP '2019-10-01' AND rpt_dt < TIMESTAMP '2020-07-01') UNION ALL "
    + _delivery_rows("2019-10-01", "2019-12-31", "2019-10-01", "2020-01-01")
    + " UNION ALL "
    + _delivery_rows("2020-01-01", "2020-03-31", "2020-01-01", "2020-04-01")
    + " UNION ALL "
    + _delivery_rows("2020-04-01", "2020-06-30", "2020-04-01", "2020-07-01")
)


def _merge_sql() -> str:
    typed = (
        f"SELECT fetch_id, fetched_at, {duckdb_typed_columns()} FROM ({duckdb_parsed(keep='fetch_id, fetched_at')}) "
        f"WHERE parse_ok AND NOT {duckdb_any_bad()}"
    )
    return f"""
WITH t AS ({typed}),
w AS (SELECT cmplnt_num, arg_max(struct_pack({_NAMES}), (fetched_at, fetch_id)) AS v FROM t WHERE cmplnt_num IS NOT NULL GROUP BY cmplnt_num)
SELECT {_NAMES} FROM complaint_history h WHERE h.cmplnt_num IS NULL OR h.cmplnt_num NOT IN (SELECT cmplnt_num FROM w)
UNION ALL SELECT v.* FROM w
"""


MERGE_FEED_REVISIONS_SQL = _merge_sql()

REFRESH_SUMMARY_AFTER_LOAD_SQL = f"""
WITH f AS (
  SELECT {_NAMES} FROM complaint_history WHERE NOT (rpt_dt >= TIMESTAMP '2020-01-01' AND rpt_dt < TIMESTAMP '2020-04-01')
  UNION ALL {INGEST_QUARTER_SQL}
)
SELECT cmplnt_fr_dt AS crime_date, addr_pct_cd AS precinct, ofns_desc AS category, count(*) AS crime_count
FROM f GROUP BY ALL
"""


def _staged_typed(where: str, extra: str = "") -> str:
    fields = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(DEFAULT_CONTRACT.names))
    typed = ", ".join(f"{duckdb_typed(n, t)} AS {n}" for n, t in DEFAULT_CONTRACT.fields)
    bad = " OR ".join(duckdb_is_bad(n, t) for n, t in DEFAULT_CONTRACT.fields)
    current = """(SELECT l.* FROM staged_csv_lines l JOIN (SELECT batch_name, chunk_no, max(staged_at) AS staged_at
                  FROM staged_csv_lines GROUP BY ALL) m USING (batch_name, chunk_no, staged_at))"""
    return f"""
SELECT {typed}{extra} FROM (
  SELECT *, {fields} FROM (SELECT *, {duckdb_csv_fields('line')} AS f FROM {current} WHERE line_no > 0 AND {where})
  WHERE len(f) = {len(DEFAULT_CONTRACT.names)}
) WHERE NOT ({bad})
"""


LOAD_STAGED_CSV_SQL = f"SELECT {_NAMES} FROM complaint_history UNION ALL " + _staged_typed("batch_name = 'crime_data/2017|0.csv'")


BACKFILL_RECENT_QUARTERS_SQL = _staged_typed(
    "batch_name IN ('crime_data/2019|1.csv', 'crime_data/2019|2.csv', 'crime_data/2019|3.csv', 'crime_data/2020|0.csv')"
)

INCREMENTAL_INGEST_SQL = _staged_typed("true", extra=", batch_name, staged_at").replace(
    """(SELECT l.* FROM staged_csv_lines l JOIN (SELECT batch_name, chunk_no, max(staged_at) AS staged_at
                  FROM staged_csv_lines GROUP BY ALL) m USING (batch_name, chunk_no, staged_at))""",
    "staged_csv_lines",
)


def _quarantine_sql() -> str:
    fields = ", ".join(f"f[{i + 1}] AS {n}" for i, n in enumerate(DEFAULT_CONTRACT.names))
    first_bad = "CASE " + " ".join(
        f"WHEN {duckdb_is_bad(n, t)} THEN '{n}'" for n, t in DEFAULT_CONTRACT.fields if t != "STRING"
    ) + " END"
    width = len(DEFAULT_CONTRACT.names)
    return f"""
WITH cur AS (SELECT l.* FROM staged_csv_lines l JOIN (SELECT batch_name, chunk_no, max(staged_at) AS staged_at
             FROM staged_csv_lines GROUP BY ALL) m USING (batch_name, chunk_no, staged_at)),
s AS (SELECT *, {duckdb_csv_fields('line')} AS f FROM cur WHERE line_no > 0),
t AS (SELECT *, {fields} FROM s),
c AS (SELECT batch_name, chunk_no, line_no, line, len(f) <> {width} AS ragged, {first_bad} AS bad FROM t)
SELECT batch_name, chunk_no, line_no, CASE WHEN ragged THEN 'field_count' ELSE 'bad_value' END AS reason,
       CASE WHEN ragged THEN NULL ELSE bad END AS bad_column, line
FROM c WHERE ragged OR bad IS NOT NULL
"""


QUARANTINE_STAGED_LINES_SQL = _quarantine_sql()

BACKFILL_QUARTERS_SQL = f"""
SELECT {_NAMES} FROM ({_staged_typed("batch_name BETWEEN 'crime_data/2015|0.csv' AND 'crime_data/2020|0.csv'", extra=", batch_name")})
WHERE batch_name NOT IN (SELECT batch_name FROM ({QUARANTINE_STAGED_LINES_SQL}))
"""
