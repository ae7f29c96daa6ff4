"""The declared complaint record: column names, their declared types and order.

The order matters twice: staged CSV binds columns by position, and the fact
table keeps the same order. The declared types are the warehouse types of the
source (DATETIME, STRING, INTEGER, TIME, FLOAT); each maps to one Spark type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 21 declared complaint columns with their declared types, in declared order.
COMPLAINT_FIELDS: tuple[tuple[str, str], ...] = (
    ("cmplnt_to_dt", "DATETIME"),
    ("rpt_dt", "DATETIME"),
    ("ofns_desc", "STRING"),
    ("prem_typ_desc", "STRING"),
    ("y_coord_cd", "INTEGER"),
    ("x_coord_cd", "INTEGER"),
    ("cmplnt_fr_tm", "TIME"),
    ("latitude", "FLOAT"),
    ("addr_pct_cd", "STRING"),
    ("cmplnt_to_tm", "TIME"),
    ("crm_atpt_cptd_cd", "STRING"),
    ("cmplnt_num", "STRING"),
    ("longitude", "FLOAT"),
    ("law_cat_cd", "STRING"),
    ("pd_desc", "STRING"),
    ("pd_cd", "STRING"),
    ("ky_cd", "STRING"),
    ("boro_nm", "STRING"),
    ("cmplnt_fr_dt", "DATETIME"),
    ("juris_desc", "STRING"),
    ("loc_of_occur_desc", "STRING"),
)

# Spark type of each declared type. TIME stays text (validated as HH:MM:SS[.f])
# because Spark's TIME type is not enabled by default.
SPARK_TYPES: dict[str, T.DataType] = {
    "DATETIME": T.TimestampNTZType(),
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "TIME": T.StringType(),
    "FLOAT": T.DoubleType(),
}

# Partition columns the lake and the fact table add to the declared ones.
PARTITION_COLUMNS = ("report_year", "report_quarter")


@dataclass(frozen=True)
class Contract:
    """An ordered list of (column name, declared type)."""

    fields: tuple[tuple[str, str], ...] = COMPLAINT_FIELDS

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    def declared_type(self, name: str) -> str:
        return dict(self.fields)[name]

    def schema(self) -> T.StructType:
        """Typed schema of the fact table, all columns nullable."""
        return T.StructType(
            [T.StructField(n, SPARK_TYPES[t], True, {"declared_type": t}) for n, t in self.fields]
        )

    def text_schema(self) -> T.StructType:
        """All-text schema with the declared names, as records arrive."""
        return T.StructType([T.StructField(n, T.StringType(), True) for n in self.names])

    def text_columns(self) -> list[str]:
        return [n for n, t in self.fields if t in ("STRING", "TIME")]


DEFAULT_CONTRACT = Contract()


def contract_from_table(field_contract: DataFrame) -> Contract:
    """Read a declared schema table (position, column_name, declared_type).

    The table is a schema: it has one row for each column.
    """
    rows = (
        field_contract.select("position", "column_name", "declared_type")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError("the declared schema is empty")
    unknown = sorted({r.declared_type for r in rows} - set(SPARK_TYPES))
    if unknown:
        raise ValueError(f"unknown declared types: {unknown}")
    return Contract(tuple((r.column_name, r.declared_type) for r in rows))
