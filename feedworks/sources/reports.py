"""A Python data source for paged country reports that filters where the reports are kept.

The service keeps its records in pages (folders ``page=<n>``) in the order of ``Last_Update``, and beside them
an ``index`` with each page's least and greatest ``Last_Update`` and its regions.  Filters on the time and the
region go to the source: pages that cannot match are never fetched, and of the others only matching records and
the fields asked for are sent.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual,
                                    InputPartition, IsNotNull, LessThan, LessThanOrEqual)
from pyspark.sql.types import StructType

ATTRIBUTES = {"Country_Region": "string", "Last_Update": "long", "Confirmed": "long", "Deaths": "long", "Recovered": "long",
              "Active": "long", "Mortality_Rate": "double"}
TIME, REGION = "Last_Update", "region"
_COMPARED = {EqualTo: operator.eq, GreaterThan: operator.gt, GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le}
DAY_MILLISECONDS = 86_400_000


class _Pages(InputPartition):
    def __init__(self, pages: list[int]):
        self.pages = pages


class ReportPagesReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.root, self.schema = options["path"].rstrip("/"), schema
        self.fields = set(options["fields"].split(",")) if options.get("fields") else set(schema.names)
        self.pages_per_partition = int(options.get("pages_per_partition", "8"))
        self.pushed: list[tuple[str, type, object]] = []
        self.asked = False

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self.asked = True
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column == TIME and type(f) in _COMPARED or column == REGION and isinstance(f, EqualTo):
                self.pushed.append((column, type(f), f.value))
            elif column not in (TIME, REGION) or not isinstance(f, IsNotNull):  # a comparison implies a value
                self.fields.add(column)
                yield f

    def _open(self, name: str):
        from pyarrow import dataset, fs

        filesystem, path = fs.FileSystem.from_uri(self.root if "://" in self.root else f"file://{self.root}")
        return dataset.dataset(f"{path}/{name}", filesystem=filesystem, format="parquet")

    def _may_hold(self, page: dict) -> bool:
        """Whether a page with this index entry can hold a match."""
        for column, kind, value in self.pushed:
            if column == REGION:
                possible = value in page["regions"]
            elif page["last"] is None:
                possible = False
            elif kind is EqualTo:
                possible = page["first"] <= value <= page["last"]
            else:
                possible = _COMPARED[kind](page["last" if kind in (GreaterThan, GreaterThanOrEqual) else "first"], value)
            if not possible:
                return False
        return True

    def partitions(self):
        pages = sorted(entry["page"] for batch in self._open("index").to_batches() for entry in batch.to_pylist() if self._may_hold(entry))
        step = self.pages_per_partition
        return [_Pages(pages[i:i + step]) for i in range(0, len(pages), step)] or [_Pages([])]

    def read(self, partition: _Pages) -> Iterator:
        import pyarrow as pa
        from pyarrow import compute
        from pyspark.sql.pandas.types import to_arrow_schema

        schema = to_arrow_schema(self.schema)
        sent = [name for name in schema.names if name in self.fields or not self.asked]
        wanted = None
        for column, kind, value in self.pushed:
            test = _COMPARED[kind](compute.field(column), value)
            wanted = test if wanted is None else wanted & test
        for page in partition.pages:
            for batch in self._open(f"page={page}").to_batches(columns=sent, filter=wanted):
                columns = [batch.column(f.name).cast(f.type) if f.name in sent else pa.nulls(len(batch), f.type) for f in schema]
                yield pa.record_batch(columns, schema=schema)


class ReportPagesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "country_reports"

    def schema(self) -> str:
        return f"response_id long, position int, {REGION} string, " + ", ".join(f"{name} {kind}" for name, kind in ATTRIBUTES.items())

    def reader(self, schema: StructType) -> DataSourceReader:
        return ReportPagesReader(self.options, schema)


def country_reports(spark: SparkSession, root: str, since: str | None = "2021-01-01", until: str | None = None,
                    region: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """Reports of the UTC days from ``since`` to ``until``, both included, and of one region if given.

    Regions match after trimming spaces and upper-casing.  Returns response_id, position and the chosen attributes
    (all by default).  A report without ``Last_Update`` never matches a period; other columns are not sent.
    """
    fields = list(fields or ATTRIBUTES)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ReportPagesSource)
    columns = ["response_id", "position", *fields]
    found = spark.read.format("country_reports").option("fields", ",".join(columns)).load(root)
    midnight = lambda day: F.unix_date(F.lit(day).cast("date")).cast("long") * DAY_MILLISECONDS
    found = found.where(F.col(TIME) >= (midnight(since) if since else -2**62))
    if until:
        found = found.where(F.col(TIME) < midnight(until) + DAY_MILLISECONDS)
    if region is not None:
        found = found.where(F.col(REGION) == F.upper(F.trim(F.lit(region))))
    return found.select(columns)
