"""Revisions, withdrawals and rebuilds: a second run changes nothing, and every layer agrees."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from blotter.operators.near_repeats import near_repeat_pairs
from blotter.operators.summaries import daily_precinct_summary
from blotter.plans import loads
from blotter.plans.trips import load_trip_files
from blotter.plans.warehouse import rebuild_warehouse_from_feed

from .rows import GOLDEN, NAMES, feed_frame, record_text, text_values


def record(row: dict, **given) -> dict:
    return {"record": record_text(dict(zip(NAMES, text_values(row)))), **given}


def rows_of(df) -> list[str]:
    return sorted(str(tuple(r)) for r in df.collect())


def test_warehouse_refuses_one_quarter_and_repeats(spark, tmp_path):
    # The impossible date is made up for the test.
    asked = {"request_id": 2, "where_from": "2015-04-01", "where_to": "2015-06-30"}
    feed = feed_frame(spark, [record(GOLDEN[0]), record(GOLDEN[0]), record(GOLDEN[2]), record(GOLDEN[3], **asked), {"record": '{"rpt_dt": "2015-04-31"}', **asked}])
    run = lambda: rebuild_warehouse_from_feed(spark, feed, str(tmp_path / "lake"), "made_up_warehouse", str(tmp_path / "tables"))
    first = rows_of(run())
    assert len(first) == 1 and first[0].endswith("'5', 'THEFT', 2)")
    assert rows_of(run()) == first
    assert [(r.report_quarter, r.bad_column) for r in spark.table("made_up_warehouse.refused_records").collect()] == [(1, "rpt_dt")]
    assert spark.table("made_up_warehouse.complaints").count() == 2
    spark.sql("DROP DATABASE made_up_warehouse CASCADE")


def test_near_repeats_at_a_busy_point_and_within_one_number(spark):
    # Made-up incidents: four numbers at one point on one day, one of them twice within a week.
    day = lambda n: dt.datetime(2015, 1, 1) + dt.timedelta(n)
    data = [(str(k), "101", day(0), 999, 999) for k in range(4)] + [("0", "101", day(6), 999, 999), ("9", "101", day(27), 1001, -1), ("8", "102", day(0), 999, 999), ("7", None, day(0), 999, 999)]
    fact = spark.createDataFrame(data + data, "cmplnt_num string, ky_cd string, cmplnt_fr_dt timestamp_ntz, x_coord_cd long, y_coord_cd long")
    got = {(r.ky_cd, r.distance_band, r.week): r.pairs for r in near_repeat_pairs(fact).collect()}
    assert got == {("101", 0, 0): 6 + 3}
    near = fact.withColumn("y_coord_cd", F.when(F.col("cmplnt_num") == "9", 1500).otherwise(F.col("y_coord_cd")))
    assert {(r.distance_band, r.week): r.pairs for r in near_repeat_pairs(near).collect()} == {(0, 0): 9, (2, 3): 5}


def test_near_repeats_equal_a_comparison_of_all_pairs(spark):
    # Made-up incidents around the borders of cells and time blocks, some numbers with several.
    draw = random.Random(7)
    place = lambda: draw.choice((-2000, -1000, 0, 1000, 2000, 4000)) + draw.choice((-1, 0, 1, 499, 500, 501))
    data = [(str(draw.randrange(200)), "101", draw.randrange(120), place(), place()) for _ in range(300)]
    fact = spark.createDataFrame([(n, k, dt.datetime(2015, 1, 1) + dt.timedelta(d), x, y) for n, k, d, x, y in data], "cmplnt_num string, ky_cd string, cmplnt_fr_dt timestamp_ntz, x_coord_cd long, y_coord_cd long")
    want = Counter()
    for a, b in itertools.combinations(sorted(set(data)), 2):
        square, apart = (a[3] - b[3]) ** 2 + (a[4] - b[4]) ** 2, abs(a[2] - b[2])
        if a[0] != b[0] and square <= 1000**2 and apart <= 27:
            want[0 if not square else 1 if square <= 500**2 else 2, apart // 7] += 1
    assert {(r.distance_band, r.week): r.pairs for r in near_repeat_pairs(fact).collect()} == want


def test_trip_files_load_again_without_leftovers(spark, tmp_path):
    # Made-up trips: a quoted note, a short line, a bad date, a repeated header and too many fields.
    folder, trips, rejects = tmp_path / "in", str(tmp_path / "trips"), str(tmp_path / "rejects")
    (folder / "jan +1").mkdir(parents=True)
    head = "ref,from,to,n,km,fare,pay,a,b,note"
    good = 'T1,2021-01-02 03:04:05,2021-01-02 03:14:05,2,1.5,7,1,Z1,Z2," said ""no"", left "'
    (folder / "jan +1" / "a.csv").write_text("\n".join([head, good, "T2,2021-01-02 03:04:05", "T3,2021-01-02T03:04:05", head, good + ",x"]) + "\n")
    (folder / "b.csv").write_text(f"{head}\n{good}\n")
    rows = load_trip_files(spark, str(folder), trips, rejects).collect()
    assert sorted((r.trip_ref, r.riders, r.note, r.source_file) for r in rows if r.source_file != "b.csv") == [("T1", 2, ' said "no", left ', "jan +1/a.csv"), ("T2", None, None, "jan +1/a.csv")]
    assert sorted(r.reason for r in spark.read.parquet(rejects).collect()) == ["bad_value", "bad_value", "field_count"]
    (folder / "jan +1" / "a.csv").write_text(f"{head}\n")
    assert [r.source_file for r in load_trip_files(spark, str(folder), trips, rejects).collect()] == ["b.csv"]
    assert spark.read.parquet(rejects).count() == 0
