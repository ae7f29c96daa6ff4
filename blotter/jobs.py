"""Runnable jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables (as
``{folder}/{table}.parquet``), runs one report or load, and returns the
resulting DataFrame. Jobs that write tables write them under a new run folder
in the cluster's shared checkpoint folder and return the written table read
back, so the returned frame shows what was stored. Load jobs write to the
partitioned fact table at ``fact_path``; without one they start from a copy of
the stored table in their run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.contract import Contract, contract_from_table
from blotter.operators import approx as AP
from blotter.operators import feed_reports as FR
from blotter.operators import learning as ML
from blotter.operators import near_repeats as NR
from blotter.operators import quality as QU
from blotter.operators import relational as RL
from blotter.operators import runs as RU
from blotter.operators import sampling as SA
from blotter.operators import spatial as SP
from blotter.operators import summaries as S
from blotter.operators import timeseries as TS
from blotter.operators.relational import filter_report_range as select_report_range
from blotter.plans import lake as LK
from blotter.plans import loads as LD
from blotter.plans import restatements as RE
from blotter.plans import warehouse as WH
from blotter.plans.summary import rebuild_summary
from blotter.plans.summary import refresh_summary_after_load as refresh_summary
from blotter.session import run_folder, spread_rows
from blotter.sinks import files as SK
from blotter.sinks.single_files import publish_quarter_files as publish_files
from blotter.sinks.single_files import published_files
from blotter.sources import feed as FD
from blotter.sources import landing as LA
from blotter.sources import staged_lines as SL
from blotter.sources.csv_typed import source_csv_typed
from blotter.sources.tables import read_named, table_path
from blotter.sources.tables import source_table as scan_table
from blotter.streaming import feed_streams as ST

# Parameters the jobs run with unless told otherwise.
REPORT_RANGE = ("2015-01-01", "2015-03-31")
BACKFILL_RANGE = ("2015-01-01", "2020-02-01")
RECENT_BACKFILL_RANGE = ("2019-04-03", "2020-02-01")
FEED_BACKFILL_RANGE = ("2019-10-03", "2020-04-03")
RUN_DATE = "2020-01-03"
QUARANTINE_RUN_DATE = "2020-07-03"
STAGED_BATCH = "crime_data/2017|0.csv"


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "complaint_history")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_rows(read_named(spark, tables_dir, "complaint_feed"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_rows(read_named(spark, tables_dir, "staged_csv_lines"))


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_rows(read_named(spark, tables_dir, "landing_lines"))


_CONTRACTS: dict[str, Contract] = {}


def _contract(spark: SparkSession, tables_dir: str) -> Contract:
    """The declared schema of a tables folder, read once per folder."""
    if tables_dir not in _CONTRACTS:
        _CONTRACTS[tables_dir] = contract_from_table(read_named(spark, tables_dir, "field_contract"))
    return _CONTRACTS[tables_dir]


def _fact_table(spark: SparkSession, tables_dir: str, run: str, fact_path: str | None) -> str:
    """The given partitioned fact table, or a copy of the stored one in the run folder."""
    if fact_path:
        return fact_path
    path = f"{run}/fact"
    LD.write_fact_table(_history(spark, tables_dir), path, _contract(spark, tables_dir))
    return path


# ---------------------------------------------------------------------------
# Summary and breakdowns


def daily_precinct_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily summary from the whole fact table and overwrite the summary table."""
    out = run_folder(spark, "daily_precinct_summary")
    return rebuild_summary(spark, _history(spark, tables_dir), f"{out}/complaint_summary")


def monthly_offence_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per occurrence month, borough and level of offence, for trend charts."""
    return S.monthly_offence_trend(_history(spark, tables_dir))


def borough_category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by borough and level of offence, with borough subtotals and a grand total."""
    return S.borough_category_rollup(_history(spark, tables_dir))


def hour_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by ISO weekday and hour of occurrence start, for a weekly heat map."""
    return S.hour_weekday_heatmap(_history(spark, tables_dir))


def attempted_share_by_offence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempted against completed complaints per offence."""
    return S.attempted_share_by_offence(_history(spark, tables_dir))


def premises_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each premises type's share of its borough's complaints."""
    return S.premises_mix_by_borough(_history(spark, tables_dir))


def grid_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and felonies per 1000-foot grid cell and report year, to map hotspots."""
    return S.grid_cell_counts(_history(spark, tables_dir))


def precinct_share_of_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each precinct's share of its borough's complaints per report year."""
    return S.precinct_share_of_borough(_history(spark, tables_dir))


def top_offences_per_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent offences of each borough."""
    return S.top_offences_per_borough(_history(spark, tables_dir))


def report_occurrence_quarter_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows by report quarter against occurrence quarter: how each load changes earlier periods."""
    return S.report_occurrence_quarter_matrix(_history(spark, tables_dir))


def year_over_year_offence_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per offence and occurrence year against the year before."""
    return S.year_over_year_offence_change(_history(spark, tables_dir))


# ---------------------------------------------------------------------------
# Series


def rolling_28day_precinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows per precinct with a trailing 28-day calendar total."""
    return TS.rolling_28day_precinct_counts(_history(spark, tables_dir))


def daily_count_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a precinct's reports jump more than three deviations above its previous four weeks."""
    return TS.daily_count_anomalies(_history(spark, tables_dir))


def precinct_monthly_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precincts ranked within their borough by rows reported each month."""
    return TS.precinct_monthly_rank(_history(spark, tables_dir))


def late_report_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected final counts of recent occurrence quarters, from the reporting delays of earlier ones."""
    return TS.late_report_nowcast(_history(spark, tables_dir))


def late_report_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report quarter, the share of complaints reported over 30 and over 365 days late."""
    return TS.late_report_share(_history(spark, tables_dir))


def report_lag_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact reporting-delay statistics and percentiles per level of offence."""
    return TS.report_lag_distribution(_history(spark, tables_dir))


def summary_days_touched_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report quarter, the earlier occurrence days whose summary counts it changes."""
    return TS.summary_days_touched_by_quarter(_history(spark, tables_dir))


# ---------------------------------------------------------------------------
# Quality of the fact table


def dedupe_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct fact row with how often it occurs, to repair doubled loads."""
    return QU.dedupe_history_rows(_history(spark, tables_dir))


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report quarter, exact repeated rows and their share."""
    return QU.duplicate_load_report(_history(spark, tables_dir))


def conflicting_complaint_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint numbers carried by differing fact rows, and the columns that differ."""
    return QU.conflicting_complaint_numbers(_history(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report year and declared column, null and blank counts."""
    return QU.null_profile(_history(spark, tables_dir), _contract(spark, tables_dir))


def coordinate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose location is missing, out of the service area, or inconsistent."""
    return QU.coordinate_outliers(_history(spark, tables_dir))


def date_sanity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report year, rows with implausible dates."""
    return QU.date_sanity_report(_history(spark, tables_dir))


def text_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key text values that differ only by case or white space and so split summary groups."""
    return QU.text_variant_groups(_history(spark, tables_dir))


def offence_code_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each offence code maps to one description and one level."""
    return QU.offence_code_consistency(_history(spark, tables_dir))


def precinct_borough_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precinct codes filed under more than one borough."""
    return QU.precinct_borough_conflicts(_history(spark, tables_dir))


def quarter_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct complaint numbers per report quarter, with its lake batch."""
    return QU.quarter_row_counts(_history(spark, tables_dir))


def missing_quarter_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quarter of the backfill range with its row count, empty quarters included."""
    return QU.missing_quarter_check(spark, _history(spark, tables_dir), *BACKFILL_RANGE)


def filter_report_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows reported in the closed range of bare dates 2015-01-01 to 2015-03-31."""
    return select_report_range(_history(spark, tables_dir), *REPORT_RANGE)


# ---------------------------------------------------------------------------
# Feed pages


def parse_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched JSON records as rows of the declared text columns."""
    return FD.parse_feed_records(_feed(spark, tables_dir), _contract(spark, tables_dir))


def validate_feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed value that does not convert to its declared type, and every non-object record."""
    return FD.validate_feed_values(_feed(spark, tables_dir), _contract(spark, tables_dir))


def page_completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paged request: pages, records, whether it reached its end, short pages inside."""
    return FR.page_completeness_check(_feed(spark, tables_dir))


def page_overlap_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a paged request received more than once."""
    return FR.page_overlap_records(_feed(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undeclared top-level keys of fetched records per dataset."""
    return FR.schema_drift_report(_feed(spark, tables_dir), _contract(spark, tables_dir))


def feed_fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetched quarter, complaint numbers only in the feed, only in the fact table, or in both."""
    return FR.feed_fact_reconciliation(_feed(spark, tables_dir), _history(spark, tables_dir))


def complaint_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each re-delivered complaint, the fields whose value changed against the fact table."""
    return FR.complaint_revision_diff(_feed(spark, tables_dir), _history(spark, tables_dir), _contract(spark, tables_dir))


def complaint_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of each complaint's classification with validity periods."""
    return FR.complaint_version_history(_feed(spark, tables_dir), _history(spark, tables_dir))


# ---------------------------------------------------------------------------
# Staged CSV and landing files


def header_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged chunks whose header differs from the declared names."""
    return SL.header_mismatch_report(_lines(spark, tables_dir), _contract(spark, tables_dir).names)


def latest_staged_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and chunk: versions staged, the current one, and its data lines."""
    return SL.latest_staged_chunks(_lines(spark, tables_dir))


def quarantine_staged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split current staged lines into a clean typed table and a quarantine table; returns the quarantine."""
    run = run_folder(spark, "quarantine_staged_lines")
    LD.quarantine_staged_lines(_lines(spark, tables_dir), f"{run}/clean", f"{run}/quarantine", _contract(spark, tables_dir))
    return spark.read.parquet(f"{run}/quarantine")


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed raw file: data lines, short, long and repeated lines, distinct references."""
    return LA.landing_file_profile(_landing(spark, tables_dir))


def land_raw_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw CSV lines as an untyped table named by the header."""
    run = run_folder(spark, "land_raw_csv")
    return LK.land_raw_csv(spark, _landing(spark, tables_dir), f"{run}/landed")


def stage_quarter_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the fact table in the lake as header CSV per report quarter, read back typed."""
    run = run_folder(spark, "stage_quarter_csv")
    return LK.stage_quarter_csv(spark, _history(spark, tables_dir), f"{run}/lake/crime_data", _contract(spark, tables_dir))


# ---------------------------------------------------------------------------
# Load runs


def plan_run_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each load run, its report quarter, the quarter's bounds and the lake batch."""
    return RU.plan_run_batches(read_named(spark, tables_dir, "ingest_runs"))


def run_history_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date: attempts, final outcome, time spent and batch."""
    return RU.run_history_status(read_named(spark, tables_dir, "ingest_runs"))


# ---------------------------------------------------------------------------
# Loads into the fact table


def ingest_quarter(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Replace the quarter of the run date in a copy of the fact table from the feed."""
    run = run_folder(spark, "ingest_quarter")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    return LD.ingest_quarter(spark, _feed(spark, tables_dir), RUN_DATE, f"{run}/lake/crime_data", fact, "replace", _contract(spark, tables_dir))


def ingest_quarter_append_mode(spark: SparkSession, tables_dir: str, runs: int = 1, fact_path: str | None = None) -> DataFrame:
    """Append the run date's quarter from the feed ``runs`` times; returns the whole fact table."""
    run = run_folder(spark, "ingest_quarter_append_mode")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    contract = _contract(spark, tables_dir)
    for _ in range(runs):
        LD.ingest_quarter(spark, _feed(spark, tables_dir), RUN_DATE, f"{run}/lake/crime_data", fact, "append", contract)
    return LD.fact_columns(LD.read_fact_table(spark, fact, contract), contract)


def ingest_quarter_quarantine(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Quarterly feed load that sets bad records aside in a reject table instead of failing."""
    run = run_folder(spark, "ingest_quarter_quarantine")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    return LD.ingest_quarter_quarantine(
        spark, _feed(spark, tables_dir), QUARANTINE_RUN_DATE, f"{run}/lake/crime_data", fact, f"{run}/rejects",
        _contract(spark, tables_dir),
    )


def backfill_from_feed(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load every fetched quarter of the range from the feed, each quarter replaced once."""
    run = run_folder(spark, "backfill_from_feed")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    return LD.backfill_from_feed(
        spark, _feed(spark, tables_dir), *FEED_BACKFILL_RANGE, f"{run}/lake/crime_data", fact, _contract(spark, tables_dir)
    )


def merge_feed_revisions(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Upsert the fact table with the newest clean feed version of each complaint number."""
    run = run_folder(spark, "merge_feed_revisions")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    return LD.merge_feed_revisions(spark, _feed(spark, tables_dir), fact, f"{run}/skipped", _contract(spark, tables_dir))


def refresh_summary_after_load(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Replace the run date's quarter from the feed, then bring the summary up to date."""
    run = run_folder(spark, "refresh_summary_after_load")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    summary = f"{run}/complaint_summary"
    return refresh_summary(spark, _feed(spark, tables_dir), RUN_DATE, f"{run}/lake/crime_data", fact, summary)


def summary_restatements(spark: SparkSession, tables_dir: str, fact_path: str | None = None, summary_path: str | None = None) -> DataFrame:
    """Apply new, revised and withdrawn complaints; returns the summary groups whose published count changes.

    Without a ``summary_path``, the published summary is first counted from the fact table.
    """
    run = run_folder(spark, "summary_restatements")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    if not summary_path:
        summary_path = f"{run}/complaint_summary"
        rebuild_summary(spark, LD.read_fact_table(spark, fact), summary_path)
    return RE.summary_restatements(
        spark, _feed(spark, tables_dir), read_named(spark, tables_dir, "complaint_withdrawals"), fact, summary_path,
        f"{run}/restated", f"{run}/skipped", _contract(spark, tables_dir),
    )


def purge_withdrawn_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove withdrawn complaints from copies of every stored layer; returns a receipt for each."""
    run = run_folder(spark, "purge_withdrawn_complaints")
    contract = _contract(spark, tables_dir)
    fact = _fact_table(spark, tables_dir, run, None)
    RE.store_feed(_feed(spark, tables_dir), f"{run}/feed")
    publish_files(LD.read_fact_table(spark, fact, contract), f"{run}/lake/crime_data", None, contract)
    rebuild_summary(spark, LD.read_fact_table(spark, fact, contract), f"{run}/complaint_summary")
    return RE.purge_withdrawn_complaints(
        spark, read_named(spark, tables_dir, "complaint_withdrawals"), f"{run}/feed", fact, f"{run}/lake/crime_data",
        f"{run}/complaint_summary", f"{run}/receipts", contract,
    )


def rebuild_warehouse_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every fetched quarter, load the staged files into a named table, publish the named summary."""
    run = run_folder(spark, "rebuild_warehouse_from_feed")
    namespace = "warehouse_" + run.rsplit("-", 1)[-1]
    return WH.rebuild_warehouse_from_feed(
        spark, _feed(spark, tables_dir), f"{run}/lake/crime_data", namespace, f"{run}/warehouse", _contract(spark, tables_dir)
    )


def publish_quarter_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each report quarter of the fact table as one CSV file; returns what each file holds."""
    run = run_folder(spark, "publish_quarter_files")
    contract = _contract(spark, tables_dir)
    rows = LD.with_report_quarter(_history(spark, tables_dir).where("rpt_dt IS NOT NULL"))
    names = publish_files(rows, f"{run}/crime_data", None, contract)
    return published_files(spark, f"{run}/crime_data", names, contract)


def load_staged_csv(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Append one staged batch to a copy of the fact table, as a plain load step does."""
    run = run_folder(spark, "load_staged_csv")
    fact = _fact_table(spark, tables_dir, run, fact_path)
    return LD.load_staged_csv(spark, _lines(spark, tables_dir), STAGED_BATCH, fact, _contract(spark, tables_dir))


def backfill_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged batches of 2015|0 to 2020|0 into a new fact table; quarters with a bad line are refused and reported."""
    run = run_folder(spark, "backfill_quarters")
    return LD.backfill_quarters(spark, _lines(spark, tables_dir), *BACKFILL_RANGE, f"{run}/fact", f"{run}/refused", _contract(spark, tables_dir))


def backfill_recent_quarters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged batches of 2019|1 to 2020|0 into a new fact table."""
    run = run_folder(spark, "backfill_recent_quarters")
    return LD.backfill_quarters(spark, _lines(spark, tables_dir), *RECENT_BACKFILL_RANGE, f"{run}/fact", f"{run}/refused", _contract(spark, tables_dir))


# ---------------------------------------------------------------------------
# Streams over arriving tables



def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a stream of its files, whether it is one file or a folder of them."""
    table = read_named(spark, tables_dir, name)
    files = table.inputFiles()
    if files and f"/{name}.parquet/" in files[0]:
        return ST.stream_files(spark, f"{tables_dir}/{name}.parquet", table.schema)
    return ST.stream_files(spark, tables_dir, table.schema, glob=f"{name}.parquet")


def streaming_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream arriving feed records: type them, drop page-overlap copies, reject bad ones."""
    run = run_folder(spark, "streaming_feed_ingest")
    ST.feed_ingest_query(_stream(spark, tables_dir, "complaint_feed"), f"{run}/raw_fact", f"{run}/rejects", f"{run}/checkpoint", _contract(spark, tables_dir))
    return ST.read_feed_ingest(spark, f"{run}/raw_fact", _contract(spark, tables_dir))


def streaming_precinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live counts by occurrence date, precinct and offence, one current version per complaint."""
    run = run_folder(spark, "streaming_precinct_counts")
    ST.precinct_counts_query(_stream(spark, tables_dir, "complaint_feed"), f"{run}/counts", f"{run}/checkpoint", _contract(spark, tables_dir))
    return ST.read_precinct_counts(spark, f"{run}/counts")


def streaming_late_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live counts per report quarter of complaints whose newest revision changes their summary group."""
    run = run_folder(spark, "streaming_late_revision_counts")
    ST.late_revision_counts_query(
        _stream(spark, tables_dir, "complaint_feed"), _history(spark, tables_dir), f"{run}/counts", f"{run}/checkpoint", _contract(spark, tables_dir)
    )
    return ST.read_late_revision_counts(spark, f"{run}/counts")


def streaming_first_seen_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complaint number once, at its first delivery."""
    run = run_folder(spark, "streaming_first_seen_complaints")
    ST.first_seen_query(_stream(spark, tables_dir, "complaint_feed"), f"{run}/first_seen", f"{run}/checkpoint")
    return ST.read_first_seen(spark, f"{run}/first_seen")


def streaming_fetch_volume_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched records per dataset in one-hour windows of arrival."""
    run = run_folder(spark, "streaming_fetch_volume_windows")
    ST.fetch_volume_query(_stream(spark, tables_dir, "complaint_feed"), f"{run}/volume", f"{run}/checkpoint")
    return ST.read_fetch_volume(spark, f"{run}/volume")


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only staged chunk files not loaded before, surviving restarts."""
    run = run_folder(spark, "incremental_ingest")
    ST.incremental_ingest_query(_stream(spark, tables_dir, "staged_csv_lines"), f"{run}/fact", f"{run}/rejects", f"{run}/checkpoint", _contract(spark, tables_dir))
    return ST.read_incremental_fact(spark, f"{run}/fact", _contract(spark, tables_dir))


# ---------------------------------------------------------------------------
# Building blocks as jobs: scans, writes, projections and quarter keys



def source_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan the whole stored fact table by path."""
    return scan_table(spark, table_path(tables_dir, "complaint_history"))


def sink_csv_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every quarter as CSV, restage the first quarter of 2015, read the lake back."""
    run = run_folder(spark, "sink_csv_quarterly")
    lake = f"{run}/lake/crime_data"
    fact = LD.with_report_quarter(_history(spark, tables_dir))
    SK.sink_csv_quarterly(fact, lake)
    SK.sink_csv_quarterly(fact.where("report_year = 2015 AND report_quarter = 0"), lake)
    return source_csv_typed(spark, lake, with_partitions=True)


def sink_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the whole fact table to a new table, then the 2015 rows again; repeats are kept."""
    run = run_folder(spark, "sink_table_append")
    fact = LD.with_report_quarter(_history(spark, tables_dir))
    SK.sink_table_append(fact, f"{run}/fact")
    SK.sink_table_append(fact.where("report_year = 2015"), f"{run}/fact")
    return LD.fact_columns(LD.read_fact_table(spark, f"{run}/fact"))


def sink_table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole fact table, then overwrite it with the 2016 rows only."""
    run = run_folder(spark, "sink_table_overwrite")
    fact = _history(spark, tables_dir)
    SK.sink_table_overwrite(fact, f"{run}/table")
    SK.sink_table_overwrite(fact.where("year(rpt_dt) = 2016"), f"{run}/table")
    return spark.read.parquet(f"{run}/table")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three summary keys selected and renamed."""
    return RL.project_rename(
        _history(spark, tables_dir), {"cmplnt_fr_dt": "crime_date", "addr_pct_cd": "precinct", "ofns_desc": "category"}
    )


def count_by_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per precinct and offence, nulls as key values."""
    return RL.count_by_keys(_history(spark, tables_dir), ["addr_pct_cd", "ofns_desc"])


def quarter_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report year and zero-based report quarter of each row."""
    return RL.quarter_key(_history(spark, tables_dir).select("cmplnt_num", "rpt_dt")).drop("rpt_dt")


def quarter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of each row's report quarter."""
    return RL.quarter_bounds(_history(spark, tables_dir).select("cmplnt_num", "rpt_dt")).drop("rpt_dt")


def batch_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake batch name of each row's report quarter."""
    return RL.batch_name(_history(spark, tables_dir).select("cmplnt_num", "rpt_dt")).drop("rpt_dt")


# ---------------------------------------------------------------------------
# Estimates, samples, hotspots and learned reports


def normalized_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary after cleaning key text, so variants count together."""
    return S.normalized_daily_summary(_history(spark, tables_dir))


def approx_distinct_complaints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct complaint numbers per precinct and report month."""
    return AP.approx_distinct_complaints(_history(spark, tables_dir))


def approx_report_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate reporting-delay percentiles per precinct."""
    return AP.approx_report_lag_quantiles(_history(spark, tables_dir))


def approx_heavy_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid points holding at least 0.1% of located rows."""
    return AP.approx_heavy_locations(_history(spark, tables_dir))


def stratified_quarter_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of about one percent of each report quarter."""
    return SA.stratified_quarter_sample(_history(spark, tables_dir))


def hot_cell_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent busy grid cells grouped into connected hotspot areas."""
    return SP.hot_cell_components(_history(spark, tables_dir))


def near_repeat_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of same-offence complaints close in place and time, by distance band and weeks apart."""
    return NR.near_repeat_pairs(_history(spark, tables_dir))


def spatial_cluster_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complaint locations clustered into k hotspots with k-means."""
    return SP.spatial_cluster_hotspots(_history(spark, tables_dir))


def law_category_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the level of offence from classification text and codes for held-out rows."""
    return ML.law_category_classifier(_history(spark, tables_dir))


def complaint_count_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next quarter's complaint counts per precinct and level from a linear trend."""
    return ML.complaint_count_forecast(_history(spark, tables_dir))


# Expected results of the building-block jobs, as DuckDB SQL over the stored tables.

SOURCE_TABLE_SQL = "SELECT * FROM complaint_history"

SINK_CSV_QUARTERLY_SQL = LK.STAGE_QUARTER_CSV_SQL

SINK_TABLE_APPEND_SQL = """
SELECT * FROM complaint_history UNION ALL SELECT * FROM complaint_history WHERE year(rpt_dt) = 2015
"""

SINK_TABLE_OVERWRITE_SQL = "SELECT * FROM complaint_history WHERE year(rpt_dt) = 2016"
