"""Read a paged open-data endpoint in parallel, one Spark partition per page or per stretch of small pages.

The source evaluates the report-date range itself and pages by limit and
offset. Planning asks the endpoint once for the number of matching records in
each of its places (a service has one, a folder one per file), so every page is
known up front and fetched by a task on an executor, from its own place only.
Where small pages are many, a task fetches several, since starting a task takes
longer than fetching a small page. Each page requests a stable order, and a page shorter than planned fails
the read instead of silently losing rows. The number of partitions can be
capped to respect the service's rate limit.

Transports are pluggable: ``HttpTransport`` speaks the open-data query
parameters (``$where``, ``$order``, ``$limit``, ``$offset``, ``$select``);
``IndexedTransport`` reads pages that :mod:`blotter.sources.page_index` has laid out, planning from
their index alone; ``FileTransport`` serves a few JSON-lines files without an index.
Values arrive as text; type them with :func:`blotter.operators.relational.cast_contract`.

Use::

    spark.dataSource.register(ComplaintPages)
    spark.read.format("complaint_pages").option("endpoint", url_or_folder)
        .option("start", "2015-01-01").option("end", "2015-03-31").load()
"""

from __future__ import annotations

import datetime
import io
import itertools
import json
import math
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import compute
from pyarrow.compute import Expression, field
from pyarrow.dataset import dataset
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyarrow.parquet import ParquetFile
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

from blotter.contract import DEFAULT_CONTRACT

# Reader classes run on executors; ship them by value so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_PAGE_SIZE = 500_000
#: Up to so many pages have a task each. Tasks share out more pages than that, up to so many records a task.
SINGLE_PAGES, TASK_RECORDS = 48, 50_000
#: Plain names, since what the reader refers to travels with it.
DEFAULT_COLUMNS = list(DEFAULT_CONTRACT.names)
DATE_COLUMN = "rpt_dt"
#: Folders of an indexed endpoint: the pages, and the index that says where each one starts.
PAGES, INDEX = "pages", "index"


class FileTransport:
    """Records kept as JSON-lines files in a folder that all executors see; the range is applied to the date text."""

    def __init__(self, folder: str, date_column: str = DATE_COLUMN):
        self.folder = folder
        self.date_column = date_column

    def _matching(self, path: str, start: str, end: str) -> Iterator[dict]:
        """The file's records in the range, in the order of its lines."""
        files, _ = FileSystem.from_uri(self.folder)
        with io.TextIOWrapper(files.open_input_stream(path), encoding="utf-8") as lines:
            for line in lines:
                if line.strip():
                    rec = json.loads(line)
                    day = str(rec.get(self.date_column, ""))[:10]
                    if day and start <= day <= end:
                        yield rec

    def counts(self, start: str, end: str) -> dict[str, int]:
        files, folder = FileSystem.from_uri(self.folder)
        found = [f for f in files.get_file_info(FileSelector(folder)) if f.is_file and not f.base_name.startswith(("_", "."))]
        return {f.path: sum(1 for _ in self._matching(f.path, start, end)) for f in sorted(found, key=lambda f: f.path)}

    def page(self, place: str, start: str, end: str, offset: int, limit: int, columns: list[str]) -> list[dict]:
        return list(itertools.islice(self._matching(place, start, end), offset, offset + limit))


class IndexedTransport:
    """Records laid out in pages with an index beside them; a range holds all requests that lie within it."""

    def __init__(self, folder: str):
        self.folder = folder
        #: The group of packed records read last, since the next page often goes on in it.
        self.group: tuple[tuple | None, pa.ChunkedArray | None] = (None, None)

    @staticmethod
    def serves(folder: str) -> bool:
        files, path = FileSystem.from_uri(folder)
        return files.get_file_info(f"{path}/{INDEX}").type == FileType.Directory

    def _index(self, columns: list[str], rows: Expression | None = None) -> pa.Table:
        files, path = FileSystem.from_uri(self.folder)
        return dataset(f"{path}/{INDEX}", filesystem=files, format="parquet").to_table(columns=columns, filter=rows)

    def last_date(self) -> str | None:
        return compute.max(self._index(["where_to"]).column("where_to")).as_py()

    def counts(self, start: str, end: str) -> dict[tuple, int]:
        """Records of each page in the range; a page's place lists its stretches as (file number, first byte, bytes), for packed records in rows."""
        within = (field("where_from") >= start) & (field("where_to") <= end)
        columns = ["where_from", "where_to", "page_offset", "part", "start", "bytes", "records"]
        pages = {}
        for row in sorted(tuple(r[c] for c in columns) for r in self._index(columns, within).to_pylist()):
            pages.setdefault(row[:3], []).append(row[3:])
        return {tuple(piece[:3] for piece in pieces): sum(piece[3] for piece in pieces) for pieces in pages.values()}

    def page(self, place: tuple, start: str, end: str, offset: int, limit: int, columns: list[str]) -> list[dict]:
        files, path = FileSystem.from_uri(self.folder)
        records = []
        for part, first, size in place:
            found = files.get_file_info(FileSelector(f"{path}/{PAGES}/part={part}"))
            (name,) = [f.path for f in found if f.is_file and not f.base_name.startswith(("_", "."))]
            if name.endswith(".parquet"):
                records += [json.loads(text) for text in self._packed(files, name, first, first + size)]
                continue
            with files.open_input_file(name) as stored:
                records += [json.loads(line) for line in stored.read_at(size, first).split(b"\n") if line]
        return records[offset : offset + limit]

    def _packed(self, files: FileSystem, name: str, first: int, end: int) -> Iterator[str]:
        """The texts of some rows of a file; groups of rows that hold none of them are not read."""
        with ParquetFile(name, filesystem=files) as stored:
            begin = 0
            for k in range(stored.num_row_groups):
                n = stored.metadata.row_group(k).num_rows
                if begin < end and first < begin + n:
                    if self.group[0] != (name, k):
                        self.group = (name, k), stored.read_row_group(k, columns=["record"]).column("record")
                    low = max(first - begin, 0)
                    yield from self.group[1].slice(low, min(end - begin, n) - low).to_pylist()
                begin += n


class HttpTransport:
    """An open-data HTTP endpoint answering SoQL query parameters with JSON arrays."""

    def __init__(self, url: str, token: str | None = None, date_column: str = DATE_COLUMN, timeout: float = 300):
        self.url = url
        self.token = token
        self.date_column = date_column
        self.timeout = timeout

    def _get(self, params: dict) -> list:
        req = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}")
        if self.token:
            req.add_header("X-App-Token", self.token)
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def _where(self, start: str, end: str) -> str:
        return f"{self.date_column} between '{start}' and '{end}'"

    def last_date(self) -> str | None:
        rows = self._get({"$select": f"max({self.date_column}) AS last"})
        return rows[0]["last"][:10] if rows and rows[0].get("last") else None

    def counts(self, start: str, end: str) -> dict[str, int]:
        rows = self._get({"$select": "count(*) AS n", "$where": self._where(start, end)})
        return {self.url: int(rows[0]["n"]) if rows else 0}

    def page(self, place: str, start: str, end: str, offset: int, limit: int, columns: list[str]) -> list[dict]:
        return self._get(
            {
                "$where": self._where(start, end),
                "$order": ":id",
                "$limit": limit,
                "$offset": offset,
                "$select": ",".join(columns),
            }
        )


def transport_for(endpoint: str, token: str | None = None):
    if endpoint.startswith("http://") or endpoint.startswith("https://"):
        return HttpTransport(endpoint, token)
    return IndexedTransport(endpoint) if IndexedTransport.serves(endpoint) else FileTransport(endpoint)


class Pages(InputPartition):
    """Pages that one task fetches, each with its place, offset and number of records."""

    def __init__(self, pages: list[tuple[str, int, int]], start: str, end: str):
        self.pages, self.start, self.end = pages, start, end


class PageFetcher:
    """Plans and fetches the pages of a range of report dates."""

    def __init__(self, options: dict, schema: StructType):
        self.endpoint = options["endpoint"]
        self.token = options.get("token")
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.max_partitions = int(options.get("max_partitions", 0)) or None
        self.columns = [f.name for f in schema.fields]

    def planned(self, start: str, end: str) -> list[Pages]:
        counts = transport_for(self.endpoint, self.token).counts(start, end)
        pages = [(place, at, min(self.page_size, n - at)) for place, n in counts.items() for at in range(0, n, self.page_size)]
        if self.max_partitions:
            each = math.ceil(len(pages) / self.max_partitions)
        else:
            each = min(math.ceil(len(pages) / SINGLE_PAGES), TASK_RECORDS // self.page_size)
        each = max(each, 1)
        return [Pages(pages[k : k + each], start, end) for k in range(0, len(pages), each)]

    def fetched(self, partition: Pages | None) -> Iterator[tuple]:
        if partition is None:
            # An empty range plans no pages; Spark still runs one empty read.
            return
        transport = transport_for(self.endpoint, self.token)
        for place, offset, limit in partition.pages:
            records = transport.page(place, partition.start, partition.end, offset, limit, self.columns)
            if len(records) < limit:
                raise RuntimeError(
                    f"page at offset {offset} of {place} returned {len(records)} records, {limit} were planned; the source changed"
                )
            for rec in records:
                yield tuple(_text(rec.get(c)) for c in self.columns)


class PagesReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.pages = PageFetcher(options, schema)
        self.start, self.end = options["start"], options["end"]

    def partitions(self):
        return self.pages.planned(self.start, self.end)

    def read(self, partition: Pages | None):
        return self.pages.fetched(partition)


class DatesReader(DataSourceStreamReader):
    """Follows the source by report date: a position is the last date whose records were fetched."""

    def __init__(self, options: dict, schema: StructType):
        self.pages = PageFetcher(options, schema)
        self.first = options.get("start", "0001-01-01")

    def initialOffset(self):
        return {"after": str(datetime.date.fromisoformat(self.first) - datetime.timedelta(1)) if self.first > "0001-01-01" else self.first}

    def latestOffset(self):
        last = transport_for(self.pages.endpoint, self.pages.token).last_date()
        return {"after": last} if last else self.initialOffset()

    def partitions(self, start: dict, end: dict):
        if end["after"] <= start["after"]:
            return []
        after = datetime.date.fromisoformat(start["after"]) + datetime.timedelta(1)
        # The last date counts to its end, so a report in the evening belongs to its day.
        return self.pages.planned(str(after), f"{end['after']}T23:59:59.999")

    def read(self, partition: Pages | None):
        return self.pages.fetched(partition)


def _text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return str(v)


class ComplaintPages(DataSource):
    """Data source ``complaint_pages``: records of a report-date range, read page by page."""

    @classmethod
    def name(cls):
        return "complaint_pages"

    def schema(self):
        names = self.options.get("columns")
        cols = names.split(",") if names else DEFAULT_COLUMNS
        return StructType([StructField(c, StringType(), True) for c in cols])

    def reader(self, schema: StructType):
        return PagesReader(self.options, schema)

    def streamReader(self, schema: StructType):
        return DatesReader(self.options, schema)


def source_paged_api(spark, endpoint: str, start: str, end: str, page_size: int = DEFAULT_PAGE_SIZE, **options):
    """All-text records with report dates in [start, end] (bare dates, closed), fetched page by page in parallel."""
    spark.dataSource.register(ComplaintPages)
    reader = (
        spark.read.format("complaint_pages")
        .option("endpoint", endpoint)
        .option("start", str(start))
        .option("end", str(end))
        .option("page_size", str(page_size))
    )
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def follow_paged_api(spark, endpoint: str, **options):
    """All-text records of the source as a stream by report date; its checkpoint keeps the last date fetched."""
    spark.dataSource.register(ComplaintPages)
    return spark.readStream.format("complaint_pages").options(endpoint=endpoint, **options).load()
