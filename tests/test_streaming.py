"""Streaming jobs over arriving files: restarts, late rows, copies and revisions."""

from __future__ import annotations

import datetime as dt

from blotter.streaming import feed_streams as ST

from .rows import GOLDEN, NAMES, csv_line, feed_frame, record_text, staged_frame, text_values


def add_file(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def test_incremental_ingest_survives_restarts(spark, tmp_path):
    src, out, rej, ck = (str(tmp_path / n) for n in ("src", "fact", "rejects", "ck"))
    def lines(rows):
        return [csv_line(text_values(r)) for r in rows]

    first = staged_frame(spark, [("crime_data/2015|0.csv", 0, "2015-04-03T01:00:00", lines(GOLDEN[:2]))])
    add_file(first, src, "a")
    ST.incremental_ingest_query(stream(spark, src, first.schema), out, rej, ck)
    assert ST.read_incremental_fact(spark, out).count() == 2
    # A restart with no new files adds nothing.
    ST.incremental_ingest_query(stream(spark, src, first.schema), out, rej, ck)
    assert ST.read_incremental_fact(spark, out).count() == 2
    # A restaged chunk is a new file and loads too; a ragged line goes to the rejects.
    second = staged_frame(
        spark, [("crime_data/2015|0.csv", 0, "2015-04-04T01:00:00", lines(GOLDEN[2:3]) + [lines(GOLDEN[3:4])[0] + ",x"])]
    )
    add_file(second, src, "b")
    ST.incremental_ingest_query(stream(spark, src, first.schema), out, rej, ck)
    fact = ST.read_incremental_fact(spark, out)
    assert fact.count() == 3
    assert sorted(r.cmplnt_num for r in fact.collect()) == ["1", "1", "2"]
    assert spark.read.parquet(rej).count() == 1


def feed_records(rows, request_id, start, fetched):
    return [
        {"fetch_id": start + i, "request_id": request_id, "fetched_at": fetched + dt.timedelta(minutes=i), "record": record_text(dict(zip(NAMES, text_values(r))))}
        for i, r in enumerate(rows)
    ]


def test_feed_streams_are_order_independent(spark, tmp_path):
    src = str(tmp_path / "src")
    t0 = dt.datetime(2020, 4, 3, 10, 0)
    early = feed_records(GOLDEN[:3], 1, 0, t0)
    # A page-overlap copy of the first record, fetched later, arrives first.
    copy = dict(early[0], fetch_id=100, fetched_at=t0 + dt.timedelta(hours=2))
    revised = feed_records([dict(GOLDEN[2], ofns_desc="ROBBERY")], 2, 200, t0 + dt.timedelta(days=1))
    bad = [{"fetch_id": 300, "request_id": 2, "fetched_at": t0, "record": '{"cmplnt_num": "9", "rpt_dt": "2015-02-30"}'}]
    batches = [[copy] + bad, early[1:], revised + early[:1]]
    schema = feed_frame(spark, early).schema
    outs = {n: str(tmp_path / n) for n in ("ingest", "rejects", "first", "volume", "counts")}
    for i, batch in enumerate(batches):
        add_file(feed_frame(spark, batch), src, f"part{i}")
        ST.feed_ingest_query(stream(spark, src, schema), outs["ingest"], outs["rejects"], str(tmp_path / "ck_ingest"))
        ST.first_seen_query(stream(spark, src, schema), outs["first"], str(tmp_path / "ck_first"))
        ST.fetch_volume_query(stream(spark, src, schema), outs["volume"], str(tmp_path / "ck_volume"))
        ST.precinct_counts_query(stream(spark, src, schema), outs["counts"], str(tmp_path / "ck_counts"))
    ingest = ST.read_feed_ingest(spark, outs["ingest"]).collect()
    # Complaint 1 is one record text within request 1 (three copies); its earliest fetch is kept.
    assert len(ingest) == 3
    one = [r for r in ingest if r.cmplnt_num == "1" and r.request_id == 1]
    assert len(one) == 1 and one[0].fetched_at == t0
    assert spark.read.parquet(outs["rejects"]).count() == 1
    first = {r.cmplnt_num: r for r in ST.read_first_seen(spark, outs["first"]).collect()}
    assert first["1"].fetch_id == 0 and first["2"].fetch_id == 2 and set(first) == {"1", "2", "9"}
    counts = {(r.precinct, r.category): r.crime_count for r in ST.read_precinct_counts(spark, outs["counts"]).collect()}
    assert counts == {("5", "THEFT"): 1, ("5", "ROBBERY"): 1}
    volume = ST.read_fetch_volume(spark, outs["volume"]).collect()
    assert sum(r.records for r in volume) == 6


def test_live_counts_follow_revisions(spark, tmp_path):
    src, counts, ck = (str(tmp_path / n) for n in ("src", "counts", "ck"))
    t0 = dt.datetime(2020, 4, 3, 10, 0)
    first = dict(GOLDEN[0], cmplnt_fr_dt=dt.datetime(1016, 1, 2), ofns_desc="THEFT")
    versions = [(first, 0), (dict(first, ofns_desc="ROBBERY"), 2), (dict(first, ofns_desc="ARSON"), 1), (dict(first, ofns_desc="THEFT"), 3)]
    seen = []
    for k, (row, day) in enumerate(versions):
        batch = feed_frame(spark, feed_records([row], k, k, t0 + dt.timedelta(days=day)))
        add_file(batch, src, f"part{k}")
        ST.precinct_counts_query(stream(spark, src, batch.schema), counts, ck)
        seen.append([(r.crime_date.year, r.category, r.crime_count) for r in ST.read_precinct_counts(spark, counts).collect()])
    # The third delivery was fetched before the second, so it changes nothing.
    assert seen == [[(1016, c, 1)] for c in ("THEFT", "ROBBERY", "ROBBERY", "THEFT")]


def test_incremental_ingest_of_lake_files(spark, tmp_path):
    from blotter.plans import lake
    from blotter.streaming.staged_files import incremental_ingest_files

    from .rows import fact_rows

    lake_dir, out, rej, ck = (str(tmp_path / n) for n in ("lake", "fact", "rejects", "ck"))
    q0 = fact_rows(spark, GOLDEN[:3])
    lake.stage_quarter_csv(spark, q0, lake_dir).count()
    incremental_ingest_files(spark, lake_dir, out, rej, ck)
    assert ST.read_incremental_fact(spark, out).count() == 3
    incremental_ingest_files(spark, lake_dir, out, rej, ck)
    assert ST.read_incremental_fact(spark, out).count() == 3
    q1 = fact_rows(spark, GOLDEN[3:4])
    lake.stage_quarter_csv(spark, q1, lake_dir).count()
    incremental_ingest_files(spark, lake_dir, out, rej, ck)
    fact = ST.read_incremental_fact(spark, out)
    assert sorted(r.cmplnt_num for r in fact.collect()) == ["1", "1", "2", "3"]
    assert {r.batch_name for r in fact.collect()} == {"crime_data/2015|0.csv", "crime_data/2015|1.csv"}
