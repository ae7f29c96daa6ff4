"""Load plans on small invented inputs: replace and append, failures, backfills, staging round trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from blotter.operators.summaries import daily_precinct_summary
from blotter.plans import lake, loads
from blotter.sources.staged_lines import header_mismatch_report

from .rows import GOLDEN, NAMES, csv_line, fact_rows, feed_frame, record_text, staged_frame, text_values


def key_rows_of(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


def key_rows(df):
    return key_rows_of(df.select(*NAMES))


def test_golden_backfill_summary(spark):
    fact = fact_rows(spark, GOLDEN)
    r = F.col("rpt_dt")
    loaded = fact.where((r >= F.lit("2015-01-01").cast("timestamp_ntz")) & (r < F.lit("2020-04-01").cast("timestamp_ntz")))
    assert loaded.count() == 7
    got = sorted(
        (str(x.crime_date), x.precinct, x.category, x.crime_count) for x in daily_precinct_summary(loaded).collect()
    )
    assert got == sorted(
        [
            ("2015-01-01 00:00:00", "5", "THEFT", 4),
            ("2015-01-01 00:00:00", "05", "THEFT", 1),
            ("2015-01-01 00:00:00", "5", "theft", 1),
            ("None", None, None, 1),
        ]
    )


def quarter_feed(spark, rows, request_id=1, where=("2015-01-01", "2015-03-31"), start_id=0):
    recs = []
    for i, row in enumerate(rows):
        fields = {n: v for n, v in zip(NAMES, text_values(row))}
        recs.append({"fetch_id": start_id + i, "request_id": request_id, "where_from": where[0], "where_to": where[1], "record": record_text(fields)})
    return recs


def test_ingest_quarter_replace_twice_and_append(spark, tmp_path):
    fact_path, lake_path = str(tmp_path / "fact"), str(tmp_path / "lake")
    loads.write_fact_table(fact_rows(spark, GOLDEN[:4] + GOLDEN[5:]), fact_path)
    q1 = [g for g in GOLDEN if g["cmplnt_num"] in ("1", "2", "4")]
    feed = feed_frame(spark, quarter_feed(spark, q1))
    first = loads.ingest_quarter(spark, feed, "2015-01-03", lake_path, fact_path)
    # The range is [2015-01-01, 2015-04-01): the 08:00 report on the last day is kept. The two
    # identical records of complaint 1 are one record text, so it is loaded once.
    assert sorted(r.cmplnt_num for r in first.collect()) == ["1", "2", "4"]
    before = key_rows(loads.read_fact_table(spark, fact_path))
    loads.ingest_quarter(spark, feed, "2015-02-15", lake_path, fact_path)
    assert key_rows(loads.read_fact_table(spark, fact_path)) == before
    others = loads.read_fact_table(spark, fact_path).where("NOT (report_year = 2015 AND report_quarter = 0)")
    assert sorted(r.cmplnt_num for r in others.collect()) == ["3", "5", "6", "7", "8"]
    loads.ingest_quarter(spark, feed, "2015-01-03", lake_path, fact_path, mode="append")
    q = loads.read_fact_table(spark, fact_path).where("report_year = 2015 AND report_quarter = 0")
    assert q.count() == 6


def test_ingest_quarter_bad_value_writes_nothing(spark, tmp_path):
    fact_path, lake_path = str(tmp_path / "fact"), str(tmp_path / "lake")
    loads.write_fact_table(fact_rows(spark, GOLDEN[:3]), fact_path)
    before = key_rows(loads.read_fact_table(spark, fact_path))
    recs = quarter_feed(spark, GOLDEN[:3])
    # A made-up bad coordinate in one record of the quarter.
    recs.append({"fetch_id": 99, "request_id": 1, "record": '{"cmplnt_num": "x", "rpt_dt": "2015-02-01", "x_coord_cd": "12.0"}'})
    with pytest.raises(loads.LoadError):
        loads.ingest_quarter(spark, feed_frame(spark, recs), "2015-01-03", lake_path, fact_path)
    assert key_rows(loads.read_fact_table(spark, fact_path)) == before


def test_ingest_quarter_empty_fails(spark, tmp_path):
    feed = feed_frame(spark, quarter_feed(spark, GOLDEN[:2]))
    with pytest.raises(loads.LoadError):
        loads.ingest_quarter(spark, feed, "2016-01-03", str(tmp_path / "lake"), str(tmp_path / "fact"))


def test_latest_request_wins(spark, tmp_path):
    fact_path, lake_path = str(tmp_path / "fact"), str(tmp_path / "lake")
    loads.write_fact_table(fact_rows(spark, GOLDEN[5:6]), fact_path)
    old = quarter_feed(spark, GOLDEN[:2], request_id=1)
    new = quarter_feed(spark, GOLDEN[2:3], request_id=2, start_id=10)
    for r in new:
        r["fetched_at"] = dt.datetime(2015, 5, 1)
    out = loads.ingest_quarter(spark, feed_frame(spark, old + new), "2015-01-03", lake_path, fact_path)
    assert [r.cmplnt_num for r in out.collect()] == ["2"]


def test_backfill_equals_single_quarter_loads(spark, tmp_path):
    rows = [g for g in GOLDEN if g.get("rpt_dt") and "2015" <= g["rpt_dt"][:4] <= "2015"]
    q0 = [r for r in rows if r["rpt_dt"] < "2015-04-01"]
    q1 = [r for r in rows if r["rpt_dt"] >= "2015-04-01"]
    recs = quarter_feed(spark, q0, 1) + quarter_feed(spark, q1, 2, ("2015-04-01", "2015-06-30"), start_id=50)
    feed = feed_frame(spark, recs)
    base = fact_rows(spark, GOLDEN[5:6])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    loads.write_fact_table(base, a)
    loads.write_fact_table(base, b)
    loads.backfill_from_feed(spark, feed, "2015-01-03", "2015-06-03", str(tmp_path / "la"), a)
    loads.ingest_quarter(spark, feed, "2015-01-03", str(tmp_path / "lb"), b)
    loads.ingest_quarter(spark, feed, "2015-04-03", str(tmp_path / "lb"), b)
    assert key_rows(loads.read_fact_table(spark, a)) == key_rows(loads.read_fact_table(spark, b))


def staged_batch(rows):
    return [csv_line(text_values(r)) for r in rows]


def test_load_staged_csv_appends_and_doubles(spark, tmp_path):
    fact_path = str(tmp_path / "fact")
    loads.write_fact_table(fact_rows(spark, GOLDEN[5:6]), fact_path)
    lines = staged_frame(
        spark,
        [
            ("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:2])),
            ("crime_data/2015|0.csv", 1, "2015-04-03T01:00:01", staged_batch(GOLDEN[2:3])),
            ("crime_data/2015|0.csv", 1, "2015-04-04T01:00:00", staged_batch(GOLDEN[2:3] + GOLDEN[4:5])),
        ],
    )
    out = loads.load_staged_csv(spark, lines, "crime_data/2015|0.csv", fact_path)
    assert out.count() == 5
    out = loads.load_staged_csv(spark, lines, "crime_data/2015|0.csv", fact_path)
    assert out.count() == 9


def test_staged_ragged_line_fails_and_leaves_table(spark, tmp_path):
    fact_path = str(tmp_path / "fact")
    loads.write_fact_table(fact_rows(spark, GOLDEN[5:6]), fact_path)
    good = staged_batch(GOLDEN[:1])
    ragged = good[0] + ",extra"
    lines = staged_frame(spark, [("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", good + [ragged])])
    with pytest.raises(loads.LoadError):
        loads.load_staged_csv(spark, lines, "crime_data/2015|0.csv", fact_path)
    with pytest.raises(loads.LoadError):
        loads.backfill_quarters(spark, lines, "2015-01-01", "2015-03-31", str(tmp_path / "new"), str(tmp_path / "refused"))
    assert loads.read_fact_table(spark, fact_path).count() == 1


def test_backfill_quarters_replaces_only_range_and_repeats(spark, tmp_path):
    fact_path = str(tmp_path / "fact")
    lines = staged_frame(
        spark,
        [
            ("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:3])),
            ("crime_data/2015|1.csv", 0, "2015-07-03T01:00:00", staged_batch(GOLDEN[3:4])),
            ("crime_data/2016|0.csv", 0, "2016-04-03T01:00:00", staged_batch(GOLDEN[5:6])),
        ],
    )
    out = loads.backfill_quarters(spark, lines, "2015-01-01", "2015-06-30", fact_path, str(tmp_path / "refused"))
    first = key_rows(out)
    assert sorted(r.cmplnt_num for r in out.collect()) == ["1", "1", "2", "3"]
    again = loads.backfill_quarters(spark, lines, "2015-01-01", "2015-06-30", fact_path, str(tmp_path / "refused"))
    assert key_rows(again) == first
    loads.backfill_quarters(spark, lines, "2016-01-01", "2016-03-31", fact_path, str(tmp_path / "refused"))
    assert loads.read_fact_table(spark, fact_path).count() == 5


def test_backfill_refuses_only_the_quarter_with_a_bad_line(spark, tmp_path):
    # The ragged line is made up for the test.
    fact, refused = str(tmp_path / "fact"), str(tmp_path / "refused")
    old = ("crime_data/2015|1.csv", 0, "2015-07-01T01:00:00", staged_batch(GOLDEN[3:4]))
    loads.backfill_quarters(spark, staged_frame(spark, [old]), "2015-04-01", "2015-06-30", fact, refused)
    good = ("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:3]))
    bad = ("crime_data/2015|1.csv", 0, "2015-07-03T01:00:00", [*staged_batch(GOLDEN[3:4]), "too,short"])
    out = loads.backfill_quarters(spark, staged_frame(spark, [good, bad]), "2015-01-01", "2015-06-30", fact, refused)
    assert out.count() == 3
    assert [(r.batch_name, r.line_no) for r in spark.read.parquet(refused).collect()] == [("crime_data/2015|1.csv", 2)]
    # The refused quarter keeps what it held.
    assert sorted(r.cmplnt_num for r in loads.read_fact_table(spark, fact).collect()) == ["1", "1", "2", "3"]


def test_quarantine_again_leaves_no_old_rows(spark, tmp_path):
    # The ragged line is made up for the test.
    clean, out = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    first = ("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:2]))
    loads.quarantine_staged_lines(staged_frame(spark, [first]), clean, out)
    assert spark.read.parquet(clean).count() == 2
    again = ("crime_data/2015|0.csv", 0, "2015-04-04T01:00:00", ["too,short"])
    loads.quarantine_staged_lines(staged_frame(spark, [first, again]), clean, out)
    assert spark.read.parquet(clean).count() == 0 and spark.read.parquet(out).count() == 1


def test_landing_a_file_again_without_data_leaves_no_old_rows(spark, tmp_path):
    kind = "file_name string, line_no int, line string"
    head = ("raw/a [1].csv", 0, "x,y")
    lake.land_raw_csv(spark, spark.createDataFrame([head, ("raw/a [1].csv", 1, "1,2"), ("raw/b.csv", 0, "x,y"), ("raw/b.csv", 1, "3,4")], kind), str(tmp_path / "t"))
    left = lake.land_raw_csv(spark, spark.createDataFrame([head], kind), str(tmp_path / "t"))
    assert [tuple(r) for r in left.collect()] == [("3", "4", "raw/b.csv")]


def test_header_binds_by_position(spark):
    lines = staged_frame(spark, [("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:1]))])
    renamed = lines.withColumn("line", F.when(F.col("line_no") == 0, F.upper("line")).otherwise(F.col("line")))
    report = header_mismatch_report(renamed, NAMES).collect()
    assert len(report) == 1 and report[0].differing_positions == list(range(1, 22))


def test_stage_round_trip_keeps_text(spark, tmp_path):
    # Made-up awkward text: outer spaces, commas, doubled quotes, leading zeros, accents.
    rows = [
        dict(GOLDEN[0], pd_desc='  CLASS "B", OTHER  ', pd_cd="007", boro_nm="Zoë", rpt_dt="2015-03-08 02:30:00"),
        dict(GOLDEN[2], pd_desc="", prem_typ_desc="  STREET"),
    ]
    fact = fact_rows(spark, rows)
    back = lake.stage_quarter_csv(spark, fact, str(tmp_path / "lake"))
    got = {r.cmplnt_num: r for r in back.collect()}
    assert got["1"].pd_desc == '  CLASS "B", OTHER  ' and got["1"].pd_cd == "007" and got["1"].boro_nm == "Zoë"
    assert got["1"].rpt_dt == dt.datetime(2015, 3, 8, 2, 30)
    assert got["2"].pd_desc is None and got["2"].prem_typ_desc == "  STREET"
    assert back.where("report_year = 2015 AND report_quarter = 0").count() == 2


def test_quarantine_sets_bad_records_aside_once(spark, tmp_path):
    fact_path, lake_path, rejects = str(tmp_path / "fact"), str(tmp_path / "lake"), str(tmp_path / "rejects")
    loads.write_fact_table(fact_rows(spark, GOLDEN[5:6]), fact_path)
    recs = quarter_feed(spark, GOLDEN[:3])
    # Made-up bad records: a truncated object and an hour past 23.
    recs.append({"fetch_id": 90, "request_id": 1, "record": '{"cmplnt_num": "x", '})
    recs.append({"fetch_id": 91, "request_id": 1, "record": '{"cmplnt_num": "y", "rpt_dt": "2015-02-01", "cmplnt_fr_tm": "25:00:00"}'})
    feed = feed_frame(spark, recs)
    for _ in range(2):
        out = loads.ingest_quarter_quarantine(spark, feed, "2015-01-03", lake_path, fact_path, rejects)
        assert sorted(r.cmplnt_num for r in out.collect()) == ["1", "2"]
    got = sorted((r.fetch_id, r.reason, r.bad_column) for r in spark.read.parquet(rejects).collect())
    assert got == [(90, "not_object", None), (91, "bad_value", "cmplnt_fr_tm")]


def test_batch_keeps_line_ends_and_loads_by_path(spark, tmp_path):
    fact_path, lake_path = str(tmp_path / "fact"), tmp_path / "crime_data"
    # Made-up text with every kind of line end, inside and at the borders.
    texts = ["one\ntwo", "one\r\ntwo", "one\rtwo", "\nboth\n", 'a "quoted"\nline, with comma']
    rows = [dict(GOLDEN[0], cmplnt_num=str(k), pd_desc=t) for k, t in enumerate(texts)]
    out = loads.ingest_quarter(spark, feed_frame(spark, quarter_feed(spark, rows)), "2015-01-03", str(lake_path), fact_path)
    assert [r.pd_desc for r in out.orderBy("cmplnt_num").collect()] == texts
    batch = lake_path / "2015|0.csv"
    assert next(batch.glob("part-*")).read_text().startswith(",".join(NAMES))
    loads.load_batches(spark, [str(batch)], fact_path, "append")
    assert loads.read_fact_table(spark, fact_path).count() == 2 * len(texts)


def test_lines_of_other_batches_stay_in_the_clean_table(spark, tmp_path):
    lines = staged_frame(spark, [("crime_data/extra.csv", 0, "2015-04-03T01:00:00", staged_batch(GOLDEN[:2]))])
    loads.quarantine_staged_lines(lines, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "clean")).count() == 2


def test_raw_files_land_by_path(spark, tmp_path):
    (tmp_path / "rides.csv").write_text('ref,note\n007," a, b"\n8,\n')
    got = lake.land_csv_files(spark, str(tmp_path / "rides.csv"), str(tmp_path / "landed"))
    assert sorted(map(tuple, got.collect()), key=str) == [("007", " a, b", "rides.csv"), ("8", None, "rides.csv")]
