"""The paged source on a file-backed endpoint: page sizes, empty ranges and short pages."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from blotter.sources import paged_api as P


def write_endpoint(folder, n: int) -> str:
    folder.mkdir()
    with open(folder / "records.json", "w", encoding="utf-8") as fh:
        for i in range(n):
            # Made-up records; every other one omits its null offence key.
            rec = {"cmplnt_num": str(i), "rpt_dt": f"2015-01-{i % 28 + 1:02d}T00:00:00.000"}
            if i % 2:
                rec["ofns_desc"] = "THEFT"
            fh.write(json.dumps(rec) + "\n")
        fh.write(json.dumps({"cmplnt_num": "late", "rpt_dt": "2016-01-01T00:00:00.000"}) + "\n")
    return str(folder)


@pytest.mark.parametrize("n", [0, 4, 5])
@pytest.mark.parametrize("page_size", [2, 3, 100])
def test_page_sizes_give_the_same_rows(spark, tmp_path, n, page_size):
    endpoint = write_endpoint(tmp_path / "ep", n)
    df = P.source_paged_api(spark, endpoint, "2015-01-01", "2015-12-31", page_size=page_size)
    rows = sorted((r.cmplnt_num, r.ofns_desc) for r in df.collect())
    assert rows == sorted((str(i), "THEFT" if i % 2 else None) for i in range(n))
    assert df.rdd.getNumPartitions() == max(1, -(-n // page_size)) or n == 0


def test_partition_cap(spark, tmp_path):
    endpoint = write_endpoint(tmp_path / "ep", 9)
    df = P.source_paged_api(spark, endpoint, "2015-01-01", "2015-12-31", page_size=1, max_partitions=3)
    assert df.rdd.getNumPartitions() == 3 and df.count() == 9


def test_many_small_pages_share_tasks(tmp_path):
    endpoint = write_endpoint(tmp_path / "ep", 300)
    reader = P.PagesReader({"endpoint": endpoint, "start": "2015-01-01", "end": "2015-12-31", "page_size": "2"}, P.ComplaintPages({"columns": "cmplnt_num"}).schema())
    parts = reader.partitions()
    assert len(parts) == 38 and {len(p.pages) for p in parts} == {4, 2}
    assert [n for p in parts for (n,) in reader.read(p)] == [str(i) for i in range(300)]


class Shrinking(P.FileTransport):
    def page(self, *args):
        return super().page(*args)[:-1]


def test_short_page_fails(tmp_path):
    endpoint = write_endpoint(tmp_path / "ep", 5)
    reader = P.PagesReader({"endpoint": endpoint, "start": "2015-01-01", "end": "2015-12-31", "page_size": "2"}, P.ComplaintPages({}).schema())
    parts = reader.partitions()
    transport = Shrinking(endpoint)
    original = P.transport_for
    P.transport_for = lambda e, t=None: transport
    try:
        with pytest.raises(RuntimeError, match="planned"):
            list(reader.read(parts[0]))
    finally:
        P.transport_for = original


def test_a_page_opens_only_its_own_file(tmp_path):
    endpoint = write_endpoint(tmp_path / "ep", 5)
    (tmp_path / "ep" / "second.json").write_text('{"cmplnt_num": "x", "rpt_dt": "2015-02-01"}\n', encoding="utf-8")
    reader = P.PagesReader({"endpoint": endpoint, "start": "2015-01-01", "end": "2015-12-31", "page_size": "3"}, P.ComplaintPages({"columns": "cmplnt_num"}).schema())
    parts = reader.partitions()
    (tmp_path / "ep" / "records.json").write_text("deliberately no record", encoding="utf-8")
    assert [[n for _, _, n in p.pages] for p in parts] == [[3], [2], [1]]
    assert list(reader.read(parts[2])) == [("x",)]


def test_workers_need_no_installed_copy(tmp_path):
    """A process that cannot import the library loads the source and reads its schema."""
    (tmp_path / "source.pickle").write_bytes(cloudpickle.dumps(P.ComplaintPages))
    load = "import pickle; print(len(pickle.load(open('source.pickle', 'rb'))({}).schema().fields))"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p.endswith("site-packages"))}
    done = subprocess.run([sys.executable, "-c", load], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.stdout.strip() == "21", done.stderr
