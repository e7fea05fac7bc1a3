"""Write records as paged API envelope documents, one JSON document per page.

Records are ordered by a key with the distributed position operator, cut into pages of at
most ``page_size``, and each page becomes one envelope whose ``result.records`` holds its
records.  A file holds many envelopes, one to a line.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               TimestampType)

from feedworks.operators.ordering import with_positions

# Microsecond timestamps with offset, so a round trip loses nothing.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": JSON_TIMESTAMP_FORMAT}


def _field_type(data_type) -> str:
    if isinstance(data_type, (LongType, IntegerType)):
        return "int"
    if isinstance(data_type, DoubleType):
        return "numeric"
    if isinstance(data_type, BooleanType):
        return "bool"
    if isinstance(data_type, TimestampType):
        return "timestamp"
    if isinstance(data_type, DateType):
        return "date"
    return "text"


def envelope_pages(df: DataFrame, order: str, page_size: int, resource_id: str,
                   endpoint: str = "/api/action/datastore_search") -> DataFrame:
    """(offset, value): one envelope JSON document per page of ``df`` ordered by ``order``."""
    cols = df.columns
    positioned = with_positions(df, [order])
    total: Column = positioned.select(F.count(F.lit(1))).scalar()
    paged = positioned.withColumn("offset", (F.floor(F.col("position") / page_size) * page_size).cast("long"))
    pages = paged.groupBy("offset").agg(F.sort_array(F.collect_list(F.struct("position", *cols))).alias("_r"))
    records = F.transform("_r", lambda r: F.struct(*[r[c].alias(c) for c in cols]))
    fields = F.array(*[F.struct(F.lit(f.name).alias("id"), F.lit(_field_type(f.dataType)).alias("type"))
                       for f in df.schema.fields])
    next_offset = F.col("offset") + page_size
    links = F.struct(
        F.when(next_offset < total, F.format_string(f"{endpoint}?offset=%d&resource_id={resource_id}",
                                                    next_offset)).alias("next"),
        F.lit(f"{endpoint}?resource_id={resource_id}").alias("start"))
    result = F.struct(links.alias("_links"), fields.alias("fields"), F.lit(True).alias("include_total"),
                      F.lit(page_size).cast("bigint").alias("limit"), F.col("offset").alias("offset"),
                      records.alias("records"), F.lit("objects").alias("records_format"),
                      F.lit(resource_id).alias("resource_id"), total.alias("total"))
    envelope = F.struct(F.lit(endpoint).alias("help"), F.lit(True).alias("success"), result.alias("result"))
    return pages.select("offset", F.to_json(envelope, JSON_OPTIONS).alias("value"))


def write_envelopes(df: DataFrame, path: str, order: str, page_size: int, resource_id: str) -> None:
    """Write the envelopes as lines of gzip files under ``path``, which must not exist.

    Every record repeats the column names, so the files are a small part of the text's size.
    """
    envelope_pages(df, order, page_size, resource_id).select("value").write.mode("errorifexists").text(path, compression="gzip")


def write_page_files(pages: DataFrame, path: str) -> None:
    """Write each (offset, value) page as one file ``<path>/offset=<offset>``, as a paged source serves them.

    Tasks put the files in place themselves, each under its final name once it is whole.  A partitioned
    write would give every page a folder, and move them all one after another at the end.
    """
    from pyarrow import fs

    def put(rows: Iterator[Row]) -> None:
        filesystem, folder = fs.FileSystem.from_uri(path)
        for row in rows:
            part = f"{folder}/_{uuid.uuid4().hex}"
            with filesystem.open_output_stream(part) as stream:
                stream.write(row["value"].encode("utf-8"))
            filesystem.move(part, f"{folder}/offset={row['offset']}")

    filesystem, folder = fs.FileSystem.from_uri(path)
    filesystem.create_dir(folder)
    pages.select("offset", "value").foreachPartition(put)
