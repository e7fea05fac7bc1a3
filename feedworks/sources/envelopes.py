"""Read API envelope documents and unnest their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.sinks.envelopes import JSON_TIMESTAMP_FORMAT


def envelope_schema(record_schema: StructType) -> str:
    """DDL of an envelope document whose records have ``record_schema``."""
    record = record_schema.simpleString()
    return ("help string, success boolean, result struct<_links: struct<next: string, start: string>, "
            "fields: array<struct<id: string, type: string>>, include_total: boolean, limit: bigint, "
            f"offset: bigint, records: array<{record}>, records_format: string, resource_id: string, "
            "total: bigint>")


def read_envelope(spark: SparkSession, path: str, record_schema: StructType,
                  records_path: str = "result.records") -> DataFrame:
    """One row per element of each envelope's records array (files read in parallel)."""
    docs = (spark.read.schema(envelope_schema(record_schema))
            .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    return docs.select(F.inline(records_path))
