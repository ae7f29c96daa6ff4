"""Indexed pages hold each record once for any page size, and a followed source fetches each date once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.sources.page_index import by_day, by_quarter, read_index, store_pages
from blotter.sources.paged_api import IndexedTransport, follow_paged_api, source_paged_api
from blotter.streaming.feed_streams import paged_source_query, read_paged_fact


def made_records(spark, days: int, each: int = 3):
    """Made-up reports, several a day, the last one of a day in the evening."""
    data = [(f"{d}-{k}", dt.datetime(2015, 3, 25, 20 if k == each - 1 else 0) + dt.timedelta(d)) for d in range(days) for k in range(each)]
    rows = spark.createDataFrame(data, "cmplnt_num string, at timestamp_ntz")
    text = F.to_json(F.struct("cmplnt_num", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss").alias("rpt_dt")))
    return rows.select(F.col("at").alias("rpt_dt"), text.alias("record"))


@pytest.mark.parametrize("page_size", [1, 4, 1000])
def test_pages_hold_each_record_once(spark, tmp_path, page_size):
    records, endpoint = made_records(spark, 10), str(tmp_path / "source")
    store_pages(records.select("*", *by_quarter(F.col("rpt_dt"))), endpoint, page_size)
    index = read_index(spark, endpoint).collect()
    # Seven days in the first quarter, without the evening of its last day, and three in the next.
    assert {q: sum(r.records for r in index if r.where_from == q) for q in ("2015-01-01", "2015-04-01")} == {"2015-01-01": 20, "2015-04-01": 9}
    assert all(r.records <= page_size and r.page_offset % page_size == 0 for r in index)
    got = source_paged_api(spark, endpoint, "2015-01-01", "2015-03-31", page_size).select("cmplnt_num").collect()
    assert len(got) == len(set(got)) == 20


def test_a_page_reads_only_its_own_bytes(spark, tmp_path):
    store_pages(made_records(spark, 4).coalesce(1).select("*", *by_day(F.col("rpt_dt"))), str(tmp_path), 2)
    source = IndexedTransport(str(tmp_path))
    pages = source.counts("2015-03-26", "2015-03-26")
    assert sorted(pages.values()) == [1, 2]
    for path in (tmp_path / "pages").glob("part=*/part-*"):
        text = path.read_bytes()
        # Deliberately destroy every record of the other days.
        path.write_bytes(b"\n".join(line if b"03-26" in line else b"x" * len(line) for line in text.split(b"\n")))
    assert sorted(r["cmplnt_num"] for place, n in pages.items() for r in source.page(place, "", "", 0, n, [])) == ["1-0", "1-1", "1-2"]


def test_a_followed_source_fetches_new_dates_only(spark, tmp_path):
    endpoint, fact, place = str(tmp_path / "source"), str(tmp_path / "fact"), str(tmp_path / "checkpoint")

    def follow(days: int) -> list[str]:
        store_pages(made_records(spark, days).select("*", *by_day(F.col("rpt_dt"))), endpoint, 2)
        paged_source_query(follow_paged_api(spark, endpoint), fact, place)
        return sorted(r.cmplnt_num for r in read_paged_fact(spark, fact).collect())

    first = follow(2)
    assert len(first) == 6 and follow(2) == first
    more = follow(5)
    assert len(more) == len(set(more)) == 15
    written = [r.n for r in spark.read.parquet(fact).where("batch_id >= 0").groupBy("batch_id").agg(F.count("*").alias("n")).collect()]
    assert sorted(written) == [6, 9]


@pytest.mark.parametrize("packed", [False, True])
def test_added_pages_leave_stored_ones_untouched(spark, tmp_path, packed):
    records = made_records(spark, 6).select("*", *by_day(F.col("rpt_dt")))
    early, late, endpoint = records.where("rpt_dt < '2015-03-28'"), records.where("rpt_dt >= '2015-03-28'"), str(tmp_path / "source")
    store_pages(early, endpoint, 2, packed=packed)
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "source").glob("*/**/part-*")}
    store_pages(late, endpoint, 2, add=True, packed=packed)
    assert before and all(p.stat().st_mtime_ns == at for p, at in before.items())
    got = source_paged_api(spark, endpoint, "2015-03-25", "2015-03-31", 2).select("cmplnt_num").collect()
    assert sorted(r.cmplnt_num for r in got) == sorted(f"{d}-{k}" for d in range(6) for k in range(3))
    with pytest.raises(ValueError, match="stored already"):
        store_pages(late, endpoint, 2, add=True, packed=packed)


def test_packed_pages_are_small_and_read_by_group(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("blotter.sources.page_index.GROUP_BYTES", 1 << 10)
    records = made_records(spark, 40, 500).select("*", *by_day(F.col("rpt_dt")))
    for name in ("plain", "packed"):
        store_pages(records, str(tmp_path / name), 300, packed=name == "packed")
    size = {n: sum(p.stat().st_size for p in (tmp_path / n / "pages").glob("part=*/part-*")) for n in ("plain", "packed")}
    assert size["packed"] < size["plain"] / 4
    stores = [IndexedTransport(str(tmp_path / name)) for name in ("plain", "packed")]
    texts = [[r["cmplnt_num"] for place, n in s.counts("2015-04-01", "2015-04-09").items() for r in s.page(place, "", "", 0, n, [])] for s in stores]
    assert texts[0] == texts[1] and len(set(texts[0])) == 9 * 500
