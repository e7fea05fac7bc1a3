"""A Python data source that reads a paged JSON API by offset ranges, in parallel.

A batch read takes everything there is; a stream goes on where it ended the last time.  For a
batch, the driver fetches the first page only to learn the page size and the total; each input
partition then fetches a disjoint range of offsets, so no page is read twice or skipped
whatever the number of partitions.  Pages are fetched with ``urllib`` (``http(s)://`` or
``file://``), or, where a store keeps a folder per page, read with pyarrow's filesystem layer (local, HDFS or object stores).
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType, TimestampType


#: Partitions that a read has at most, unless the pages of each are given: starting a task takes as long as several pages.
MOST_PARTITIONS = 256


def fetch_page(url: str) -> dict:
    """Fetch one page: an HTTP(S)/file URL, or a folder holding one text file."""
    if url.startswith(("http://", "https://")):
        with urllib.request.urlopen(url, timeout=60) as response:
            return json.loads(response.read().decode("utf-8"))
    from pyarrow import fs as pafs

    filesystem, path = pafs.FileSystem.from_uri(url if "://" in url else f"file://{url}")
    info = filesystem.get_file_info(path)
    if info.type == pafs.FileType.Directory:
        files = [f for f in filesystem.get_file_info(pafs.FileSelector(path))
                 if f.is_file and not f.base_name.startswith(("_", "."))]
        if len(files) != 1:
            raise ValueError(f"expected one page file under {url}, found {len(files)}")
        path = files[0].path
    with filesystem.open_input_stream(path) as stream:
        return json.loads(stream.read().decode("utf-8"))


def fetch_with_retries(url: str, max_tries: int = 3, wait_seconds: float = 2.0) -> dict:
    """``fetch_page`` retried on any error, waiting a little longer after each failure."""
    for attempt in range(max_tries):
        try:
            return fetch_page(url)
        except Exception:  # a failed fetch is retried; the last failure fails the task
            if attempt + 1 == max_tries:
                raise
            time.sleep(wait_seconds * (attempt + 1))
    raise ValueError("max_tries must be at least 1")


def _dig(doc: dict, dotted: str):
    for part in dotted.split("."):
        doc = doc[part]
    return doc


class _OffsetRange(InputPartition):
    """Pages to fetch, and which of their records count: from ``start`` up to ``end``."""

    def __init__(self, offsets: Sequence[int], start: int = 0, end: int | None = None):
        self.offsets, self.start, self.end = offsets, start, end


class _PagedReader:
    def __init__(self, options: dict, schema: StructType):
        self.url = options["url"]
        self.count_url = options.get("count_url", self.url.format(offset=0))
        self.records_path = options.get("records_path", "result.records")
        self.pages_per_partition = int(options.get("pages_per_partition", "0"))
        self.max_tries = int(options.get("max_tries", "3"))
        self.schema = schema

    def sizes(self) -> tuple[int, int]:
        """Records on a page, and records that the source holds now."""
        result = fetch_with_retries(self.count_url, self.max_tries)["result"]
        return int(result["limit"]), int(result["total"])

    def split(self, limit: int, start: int, end: int) -> list[_OffsetRange]:
        """The pages with records from ``start`` up to ``end``: so many to a partition as asked for, or else four or more."""
        offsets = range(start // limit * limit, end, limit)
        step = self.pages_per_partition or max(4, -(-len(offsets) // MOST_PARTITIONS))
        return [_OffsetRange(offsets[i:i + step], start, end) for i in range(0, len(offsets), step)]

    def read(self, partition: _OffsetRange) -> Iterator:
        """One Arrow record batch per page (no per-row conversion into Spark)."""
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(self.schema)
        stamps = [f.name for f in self.schema.fields if isinstance(f.dataType, TimestampType)]
        for offset in partition.offsets:
            records = _dig(fetch_with_retries(self.url.format(offset=offset), self.max_tries), self.records_path)
            records = records[max(partition.start - offset, 0):None if partition.end is None else partition.end - offset]
            for record in records:
                for name in stamps:
                    if record.get(name) is not None:
                        record[name] = dt.datetime.fromisoformat(record[name])
            yield pa.RecordBatch.from_pylist(records, schema=arrow_schema)


class PagedJsonReader(_PagedReader, DataSourceReader):
    def partitions(self):
        limit, total = self.sizes()
        return self.split(limit, 0, total) or [_OffsetRange([0])]


class PagedJsonStreamReader(_PagedReader, DataSourceStreamReader):
    """Counts records from the start of the source; new ones must be added at its end.

    Pages read in full are not fetched again.  One that was partly filled is, for the records added since.
    """

    def initialOffset(self) -> dict:
        return {"records": 0}

    def latestOffset(self) -> dict:
        return {"records": self.sizes()[1]}

    def partitions(self, start: dict, end: dict):
        return self.split(self.sizes()[0], start["records"], end["records"])


class PagedJsonSource(DataSource):
    """``spark.read.format("paged_json").schema(s).option("url", ".../offset={offset}")``."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self):
        raise ValueError("paged_json needs an explicit schema")

    def reader(self, schema: StructType) -> DataSourceReader:
        return PagedJsonReader(self.options, schema)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return PagedJsonStreamReader(self.options, schema)


def read_paged(spark: SparkSession, url_template: str, schema: StructType | str,
               pages_per_partition: int | None = None):
    """Read every record of a paged JSON API; ``url_template`` holds ``{offset}``."""
    spark.dataSource.register(PagedJsonSource)
    return (spark.read.format("paged_json").schema(schema).option("url", url_template)
            .option("pages_per_partition", str(pages_per_partition or 0)).load())


def stream_paged(spark: SparkSession, url_template: str, count_url: str, schema: StructType | str, pages_per_partition: int | None = None):
    """A stream of the records added to a paged JSON API since the last run.

    ``count_url`` answers with ``result.limit`` and ``result.total`` alone, so that no page is fetched to learn them.
    """
    spark.dataSource.register(PagedJsonSource)
    return (spark.readStream.format("paged_json").schema(schema).option("url", url_template).option("count_url", count_url)
            .option("pages_per_partition", str(pages_per_partition or 0)).load())
