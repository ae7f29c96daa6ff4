"""Small helpers that the operators share for building DataFrames."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters between words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def once(value: Column) -> Column:
    """``value`` behind a generator, so that Spark computes it once for all its later uses.

    Without it, a filter or a projection above would repeat the expression in every place
    that names the column, lambda bodies included.
    """
    return F.explode(F.array(value))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ``BLANKS``. Null and blank texts have none."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[\x20\x09-\x0d]+")).otherwise(F.array().cast("array<string>"))


def in_part(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents that fall into one of ``parts`` equal parts by checksum of their id."""
    return F.crc32(doc_id.cast("string")) % parts == part


#: Size of the table that :func:`split_by` sends to every task, whatever the number of keys.
FILTER_BITS_LOG2 = 24


def split_by(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` surely does not occur in ``keys``, and all others.

    A table of bits of fixed size decides, so most rows without a match stay out of a later join.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS_LOG2))
    words = keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros((1 << FILTER_BITS_LOG2) // 64, np.int64)
    bits[words.column("at").to_numpy()] = words.column("bits").to_numpy()

    def having(wanted: bool):
        def run(batches):
            for batch in batches:
                at = batch.column("slot").to_numpy()
                yield batch.filter(pa.array((bits[at >> 6] >> (at & 63) & 1).astype(bool) == wanted))

        return run

    slotted = rows.withColumn("slot", slot)
    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in slotted.schema)
    return tuple(slotted.mapInArrow(having(wanted), kind).drop("slot") for wanted in (False, True))
