"""Row predicates, projections, typing, counting and union of record batches.

Each function is a lazy transform. Nothing is collected; Catalyst pushes the
predicates and column choices down to the scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.contract import DEFAULT_CONTRACT, Contract
from blotter.functions import quarters as Q
from blotter.functions.typed_values import first_bad_column, typed_value


def filter_report_range(
    df: DataFrame, start: dt.date | str, end: dt.date | str, column: str = "rpt_dt"
) -> DataFrame:
    """Keep rows with start 00:00 <= column <= end 00:00; a null date drops out.

    Both bounds are bare dates, so a report later on the end day is not kept;
    this is the open-data service's own range predicate.
    """
    c = F.col(column)
    return df.where((c >= Q.ntz(Q.as_date(start))) & (c <= Q.ntz(Q.as_date(end))))


def project_contract(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Exactly the declared columns in declared order; a missing one is an error naming it."""
    missing = [n for n in contract.names if n not in df.columns]
    if missing:
        raise ValueError(f"declared columns missing from the input: {missing}")
    return df.select(*contract.names)


def cast_contract(df: DataFrame, contract: Contract = DEFAULT_CONTRACT, fail: bool = True) -> DataFrame:
    """Convert text columns to the declared types.

    Empty text becomes null. With ``fail`` a bad value raises an error naming
    its column when the result is computed; the check is part of the same
    projection, so it runs wherever the typed columns are written.
    """
    typed = [typed_value(F.col(n).cast("string"), t).alias(n) for n, t in contract.fields]
    if not fail:
        return df.select(*typed)
    bad = first_bad_column(contract)
    checked = df.select(
        *[F.col(n).cast("string").alias(n) for n in contract.names]
    ).withColumn("_bad", bad)
    guard = F.when(
        F.col("_bad").isNotNull(), F.raise_error(F.concat(F.lit("bad value in column "), F.col("_bad")))
    )
    return checked.select(
        *[
            (F.coalesce(guard.cast(contract.schema()[n].dataType), typed_value(F.col(n), t))).alias(n)
            for n, t in contract.fields
        ]
    )


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``mapping`` goes from old name to new name, in output order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key combination; null is a key value of its own."""
    return df.groupBy(*keys).count()


def union_pages(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union by column name; a column missing from one input is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("no pages to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def quarter_key(df: DataFrame, column: str = "rpt_dt") -> DataFrame:
    """Add report_year and the zero-based report_quarter of a date column."""
    c = F.col(column)
    return df.withColumn("report_year", Q.report_year(c)).withColumn("report_quarter", Q.report_quarter(c))


def quarter_bounds(df: DataFrame, column: str = "rpt_dt") -> DataFrame:
    """Add quarter_start and quarter_end, the first and last calendar day of the quarter."""
    c = F.col(column)
    return df.withColumn("quarter_start", Q.quarter_start(c)).withColumn("quarter_end", Q.quarter_end(c))


def batch_name(df: DataFrame, column: str = "rpt_dt", prefix: str = Q.BATCH_PREFIX) -> DataFrame:
    """Add batch_name, the lake object of the row's quarter; null for a null date."""
    c = F.col(column)
    return df.withColumn("batch_name", Q.batch_name(Q.report_year(c), Q.report_quarter(c), prefix))


FILTER_REPORT_RANGE_SQL = """
SELECT * FROM complaint_history WHERE rpt_dt BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2015-03-31'
"""

PROJECT_RENAME_SQL = """
SELECT cmplnt_fr_dt AS crime_date, addr_pct_cd AS precinct, ofns_desc AS category FROM complaint_history
"""

COUNT_BY_KEYS_SQL = """
SELECT addr_pct_cd, ofns_desc, count(*) AS "count" FROM complaint_history GROUP BY 1, 2
"""

QUARTER_KEY_SQL = """
SELECT cmplnt_num, year(rpt_dt)::INT AS report_year, ((month(rpt_dt) - 1) // 3)::INT AS report_quarter
FROM complaint_history
"""

QUARTER_BOUNDS_SQL = """
SELECT cmplnt_num, date_trunc('quarter', rpt_dt)::DATE AS quarter_start,
       last_day(date_trunc('quarter', rpt_dt) + INTERVAL 2 MONTH) AS quarter_end
FROM complaint_history
"""

BATCH_NAME_SQL = """
SELECT cmplnt_num, concat('crime_data/', year(rpt_dt), chr(124), quarter(rpt_dt) - 1, '.csv') AS batch_name
FROM complaint_history
"""
