"""Structured Streaming over arriving feed records and staged lines.

Rows may arrive in any order and arbitrarily late, so no watermark is used;
state lives in the checkpointed state store, and each job's result does not
depend on how the input was split into micro-batches or how often the
query was stopped and restarted:

* keyed "first" and "latest" choices are streaming aggregations in update
  mode (``min_by``/``max_by`` over an order key), so a later-arriving row
  that wins replaces the earlier choice;
* the live counts are changes per group: each micro-batch looks up the earlier
  version of the complaints it changed, takes 1 from the old group and adds 1
  to the new one;
* every micro-batch is written with ``foreachBatch`` into a folder named by
  its batch id, replaced as a whole, so a batch replayed after a failure
  rewrites the same files instead of adding a second copy.

``read_*`` functions give the current result from what a job has written.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.json_text import is_json_object
from blotter.operators.relational import cast_contract
from blotter.sources.feed import (
    DUCKDB_IS_OBJECT,
    duckdb_any_bad,
    duckdb_parsed,
    duckdb_typed_columns,
    parse_feed_records,
    with_typed,
)
from blotter.sources.staged_lines import classify_lines


def stream_files(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop; the checkpoint keeps the progress."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


# ---------------------------------------------------------------------------
# Typed feed records, without page-overlap copies


def feed_ingest_query(
    feed: DataFrame, out: str, rejects: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Parse and type arriving records; keep one row per (request, record text) with its
    earliest fetch; send bad records to ``rejects``."""
    parsed = with_typed(parse_feed_records(feed, contract, keep=("fetch_id", "request_id", "fetched_at", "record")), contract)
    good = parsed.where(F.col("parse_ok") & F.col("bad_column").isNull())
    keyed = good.withColumn("record_key", F.sha2(F.col("record"), 256))
    first = keyed.groupBy("request_id", "record_key").agg(
        F.min_by(F.struct(*contract.names), F.struct("fetched_at", "fetch_id")).alias("v"),
        F.min("fetched_at").alias("fetched_at"),
    )
    rows = first.select(*[F.col(f"v.{n}").alias(n) for n in contract.names], "request_id", "fetched_at", "record_key")
    run_until_caught_up(
        rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", f"{checkpoint}/good")
    )
    bad = parsed.where(~F.col("parse_ok") | F.col("bad_column").isNotNull()).select(
        "fetch_id", "request_id", "fetched_at", "record",
        F.when(~F.col("parse_ok"), F.lit("not_object")).otherwise(F.lit("bad_value")).alias("reason"), "bad_column",
    )
    run_until_caught_up(
        bad.writeStream.outputMode("append").format("parquet").option("path", rejects).option("checkpointLocation", f"{checkpoint}/rejects")
    )


def read_feed_ingest(spark: SparkSession, out: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    schema = T.StructType(
        contract.schema().fields
        + [T.StructField("request_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()), T.StructField("record_key", T.StringType())]
    )
    written = _read_batches(spark, out, schema)
    best = written.groupBy("request_id", "record_key").agg(F.min_by(F.struct(*contract.names, "fetched_at"), F.col("fetched_at")).alias("v"))
    return best.select(*[F.col(f"v.{n}").alias(n) for n in contract.names], "request_id", F.col("v.fetched_at").alias("fetched_at"))


def paged_source_query(pages: DataFrame, fact: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT) -> None:
    """Append the typed records of a followed paged source to a fact table of its own.

    ``pages`` comes from :func:`blotter.sources.paged_api.follow_paged_api`. A micro-batch that was
    stopped is fetched and written again as a whole. A value that does not convert stops the stream.
    """
    typed = cast_contract(pages, contract)
    _start_batches(pages.sparkSession, fact, typed.schema)
    run_until_caught_up(typed.writeStream.foreachBatch(_batch_writer(fact)).option("checkpointLocation", checkpoint))


def read_paged_fact(spark: SparkSession, fact: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    return _read_batches(spark, fact, contract.schema()).drop("batch_id")


# ---------------------------------------------------------------------------
# First delivery of each complaint number


FIRST_SEEN_FIELDS = ("rpt_dt", "addr_pct_cd", "ofns_desc")


def first_seen_query(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Per complaint number, the earliest delivery (fetched_at, then fetch_id) and a few of its texts."""
    objs = feed.where(is_json_object(F.col("record"))).select(
        "fetch_id", "fetched_at", "request_id", F.json_tuple(F.col("record"), "cmplnt_num", *FIRST_SEEN_FIELDS).alias("cmplnt_num", *FIRST_SEEN_FIELDS)
    ).where(F.col("cmplnt_num").isNotNull() & (F.col("cmplnt_num") != ""))
    first = objs.groupBy("cmplnt_num").agg(
        F.min_by(F.struct("fetch_id", "fetched_at", "request_id", *FIRST_SEEN_FIELDS), F.struct("fetched_at", "fetch_id")).alias("v")
    )
    rows = first.select("cmplnt_num", "v.*")
    run_until_caught_up(
        rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint)
    )


FIRST_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("cmplnt_num", T.StringType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
    + [T.StructField(f, T.StringType()) for f in FIRST_SEEN_FIELDS]
)


def read_first_seen(spark: SparkSession, out: str) -> DataFrame:
    written = _read_batches(spark, out, FIRST_SEEN_SCHEMA)
    best = written.groupBy("cmplnt_num").agg(
        F.min_by(F.struct(*FIRST_SEEN_SCHEMA.names[1:]), F.struct("fetched_at", "fetch_id")).alias("v")
    )
    return best.select("cmplnt_num", "v.*")


# ---------------------------------------------------------------------------
# Hourly arrival volume


def fetch_volume_query(feed: DataFrame, out: str, checkpoint: str) -> None:
    """Records, requests and non-JSON records per dataset and one-hour window of arrival."""
    w = F.window("fetched_at", "1 hour")
    agg = feed.groupBy("dataset", w.alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.collect_set("request_id").alias("request_ids"),
        F.count(F.when(~F.coalesce(is_json_object(F.col("record")), F.lit(False)), 1)).alias("bad_json"),
    )
    rows = agg.select(
        "dataset",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "records",
        F.size("request_ids").cast("bigint").alias("requests"),
        "bad_json",
    )
    run_until_caught_up(
        rows.writeStream.outputMode("update").foreachBatch(_batch_writer(out)).option("checkpointLocation", checkpoint)
    )


FETCH_VOLUME_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("requests", T.LongType()),
        T.StructField("bad_json", T.LongType()),
    ]
)


def read_fetch_volume(spark: SparkSession, out: str) -> DataFrame:
    """The last written state of each window: running counts only grow, so the largest batch id wins."""
    written = _read_batches(spark, out, FETCH_VOLUME_SCHEMA)
    best = written.groupBy("dataset", "window_start").agg(
        F.max_by(F.struct("window_end", "records", "requests", "bad_json"), F.col("batch_id")).alias("v")
    )
    return best.select("dataset", "window_start", "v.*")


# ---------------------------------------------------------------------------
# Live counts by occurrence date, precinct and offence, one current version per complaint

GROUP_FIELDS = {"cmplnt_fr_dt": "crime_date", "addr_pct_cd": "precinct", "ofns_desc": "category"}
GROUP_SCHEMA = T.StructType(
    [
        T.StructField("crime_date", T.TimestampNTZType()),
        T.StructField("precinct", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)
VERSION_SCHEMA = T.StructType([T.StructField("cmplnt_num", T.StringType())] + GROUP_SCHEMA.fields)
CHANGE_SCHEMA = T.StructType(GROUP_SCHEMA.fields + [T.StructField("change", T.LongType())])


def _newest_groups(feed: DataFrame, contract: Contract) -> DataFrame:
    """The summary group in the newest clean record of each complaint, as a running aggregation."""
    typed = with_typed(parse_feed_records(feed, contract), contract)
    good = typed.where(F.col("parse_ok") & F.col("bad_column").isNull() & F.col("cmplnt_num").isNotNull())
    group = F.struct(*[F.col(c).alias(name) for c, name in GROUP_FIELDS.items()])
    return good.groupBy("cmplnt_num").agg(F.max_by(group, F.struct("fetched_at", "fetch_id")).alias("v")).select("cmplnt_num", "v.*")


def _moves(batch: DataFrame, batch_id: int, versions: str) -> DataFrame:
    """Stores a micro-batch's versions and returns them with ``one`` = 1, and those they replace with -1.

    It reads earlier versions of the batch's complaints only, so a replayed micro-batch gives the same rows.
    """
    spark = batch.sparkSession
    _batch_writer(versions)(batch, batch_id)
    # Read back, the batch has a known size, so Spark can send a small one to the earlier versions.
    new = spark.read.schema(VERSION_SCHEMA).parquet(f"{versions}/batch_id={batch_id}")
    earlier = _read_batches(spark, versions, VERSION_SCHEMA).where(F.col("batch_id") < batch_id)
    old = (
        earlier.join(new.select("cmplnt_num"), "cmplnt_num", "left_semi")
        .groupBy("cmplnt_num")
        .agg(F.max_by(F.struct(*GROUP_SCHEMA.names), "batch_id").alias("v"))
        .select("cmplnt_num", "v.*", F.lit(-1).alias("one"))
    )
    return new.withColumn("one", F.lit(1)).unionByName(old)


def _start_batches(spark: SparkSession, path: str, schema: T.StructType | str) -> None:
    """An empty first batch lets a folder of batches be read before any record has arrived."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")


def precinct_counts_query(
    feed: DataFrame, counts_path: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Maintain counts of current complaints by occurrence date, precinct and offence.

    A micro-batch writes the newest version of each complaint it saw to ``versions``, then what
    that changes in each group to ``changes``.
    """
    versions, changes = f"{counts_path}/versions", f"{counts_path}/changes"
    _start_batches(feed.sparkSession, versions, VERSION_SCHEMA)
    _start_batches(feed.sparkSession, changes, CHANGE_SCHEMA)

    def fold(batch: DataFrame, batch_id: int) -> None:
        moved = _moves(batch, batch_id, versions)
        changed = moved.groupBy(*GROUP_SCHEMA.names).agg(F.sum("one").alias("change")).where("change != 0")
        _batch_writer(changes)(changed, batch_id)

    newest = _newest_groups(feed, contract)
    run_until_caught_up(newest.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", checkpoint))


def read_precinct_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current count of each group that has a complaint."""
    changes = _read_batches(spark, f"{counts_path}/changes", CHANGE_SCHEMA)
    return changes.groupBy(*GROUP_SCHEMA.names).agg(F.sum("change").alias("crime_count")).where("crime_count > 0")


# ---------------------------------------------------------------------------
# Complaints whose newest revision left the summary group of their fact rows

REVISION_SCHEMA = "report_year int, report_quarter int, change bigint"


def late_revision_counts_query(
    feed: DataFrame, fact: DataFrame, counts_path: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Maintain, per report quarter, the complaints whose fact rows are outdated by their newest record.

    A fact row is outdated when the newest clean record of its complaint has another occurrence
    date, precinct or offence. A later record that restores the old group lowers the count again.
    Each micro-batch looks up the fact rows of its own complaints only.
    """
    versions, changes = f"{counts_path}/versions", f"{counts_path}/changes"
    spark = feed.sparkSession
    _start_batches(spark, versions, VERSION_SCHEMA)
    _start_batches(spark, changes, REVISION_SCHEMA)
    held = fact.select(
        "cmplnt_num", Q.report_year(F.col("rpt_dt")).alias("report_year"), Q.report_quarter(F.col("rpt_dt")).alias("report_quarter"),
        F.struct(*GROUP_FIELDS).alias("held"),
    )

    def fold(batch: DataFrame, batch_id: int) -> None:
        met = _moves(batch, batch_id, versions).join(held, "cmplnt_num")
        outdated = met.where(~reduce(and_, [F.col(f"held.{c}").eqNullSafe(F.col(name)) for c, name in GROUP_FIELDS.items()]))
        quarters = outdated.select("cmplnt_num", "one", "report_year", "report_quarter").distinct()
        changed = quarters.groupBy("report_year", "report_quarter").agg(F.sum("one").alias("change")).where("change != 0")
        _batch_writer(changes)(changed, batch_id)

    newest = _newest_groups(feed, contract)
    run_until_caught_up(newest.writeStream.outputMode("update").foreachBatch(fold).option("checkpointLocation", checkpoint))


def read_late_revision_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The current number of changed complaints of each report quarter that has one."""
    changes = spark.read.schema(REVISION_SCHEMA + ", batch_id bigint").parquet(f"{counts_path}/changes")
    return changes.groupBy("report_year", "report_quarter").agg(F.sum("change").alias("changed_complaints")).where("changed_complaints > 0")


# ---------------------------------------------------------------------------
# Staged chunk files, loaded once each


def incremental_ingest_query(
    lines: DataFrame, fact: str, rejects: str, checkpoint: str, contract: Contract = DEFAULT_CONTRACT
) -> None:
    """Type every arriving data line; accepted rows go to ``fact``, rejected lines to ``rejects``."""

    def load(batch: DataFrame, batch_id: int) -> None:
        c = classify_lines(batch, contract)
        c.where(F.col("reason").isNull()).select(*contract.names, "batch_name", "staged_at").write.mode("overwrite").parquet(
            f"{fact}/batch_id={batch_id}"
        )
        c.where(F.col("reason").isNotNull()).select(
            "batch_name", "chunk_no", "staged_at", "line_no", "line", "reason", "bad_column"
        ).write.mode("overwrite").parquet(f"{rejects}/batch_id={batch_id}")

    run_until_caught_up(lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def read_incremental_fact(spark: SparkSession, fact: str, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    schema = T.StructType(
        contract.schema().fields + [T.StructField("batch_name", T.StringType()), T.StructField("staged_at", T.TimestampType())]
    )
    return _read_batches(spark, fact, schema).drop("batch_id")


# ---------------------------------------------------------------------------
# Expected final results as DuckDB SQL over the whole feed.

_NAMES = ", ".join(DEFAULT_CONTRACT.names)
_GOOD = (
    f"SELECT fetch_id, request_id, fetched_at, record, {duckdb_typed_columns()} "
    f"FROM ({duckdb_parsed(keep='fetch_id, request_id, fetched_at, record')}) WHERE parse_ok AND NOT {duckdb_any_bad()}"
)

STREAMING_FEED_INGEST_SQL = f"""
WITH g AS ({_GOOD})
SELECT v.*, request_id, fetched_at FROM (
  SELECT request_id, record, min(fetched_at) AS fetched_at, arg_min(struct_pack({_NAMES}), (fetched_at, fetch_id)) AS v
  FROM g GROUP BY request_id, record
)
"""

STREAMING_PRECINCT_COUNTS_SQL = f"""
WITH g AS ({_GOOD}),
c AS (SELECT cmplnt_num, arg_max(struct_pack(cmplnt_fr_dt, addr_pct_cd, ofns_desc), (fetched_at, fetch_id)) AS v
      FROM g WHERE cmplnt_num IS NOT NULL GROUP BY cmplnt_num)
SELECT v.cmplnt_fr_dt AS crime_date, v.addr_pct_cd AS precinct, v.ofns_desc AS category, count(*) AS crime_count
FROM c GROUP BY ALL
"""

STREAMING_FIRST_SEEN_COMPLAINTS_SQL = f"""
WITH o AS (
  SELECT fetch_id, fetched_at, request_id, cmplnt_num, rpt_dt, addr_pct_cd, ofns_desc
  FROM ({duckdb_parsed(keep='fetch_id, request_id, fetched_at')}) WHERE parse_ok
)
SELECT cmplnt_num, v.* FROM (
  SELECT cmplnt_num, arg_min(struct_pack(fetch_id, fetched_at, request_id, rpt_dt, addr_pct_cd, ofns_desc), (fetched_at, fetch_id)) AS v
  FROM o WHERE cmplnt_num IS NOT NULL AND cmplnt_num <> '' GROUP BY cmplnt_num
)
"""

STREAMING_FETCH_VOLUME_WINDOWS_SQL = f"""
SELECT dataset, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE NOT {DUCKDB_IS_OBJECT}) AS bad_json
FROM complaint_feed GROUP BY 1, 2, 3
"""

STREAMING_LATE_REVISION_COUNTS_SQL = f"""
WITH g AS ({_GOOD}),
c AS (SELECT cmplnt_num, arg_max(struct_pack(cmplnt_fr_dt, addr_pct_cd, ofns_desc), (fetched_at, fetch_id)) AS v
      FROM g WHERE cmplnt_num IS NOT NULL GROUP BY cmplnt_num)
SELECT year(rpt_dt)::INT AS report_year, (quarter(rpt_dt) - 1)::INT AS report_quarter, count(DISTINCT cmplnt_num) AS changed_complaints
FROM complaint_history h JOIN c USING (cmplnt_num)
WHERE h.cmplnt_fr_dt IS DISTINCT FROM v.cmplnt_fr_dt OR h.addr_pct_cd IS DISTINCT FROM v.addr_pct_cd OR h.ofns_desc IS DISTINCT FROM v.ofns_desc
GROUP BY ALL
"""
