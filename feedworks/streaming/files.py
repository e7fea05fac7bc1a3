"""File streams: read new files as micro-batches and hand each batch to a function."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None,
                 file_format: str = "parquet") -> DataFrame:
    """A streaming DataFrame over the files arriving under ``path`` (each file read once)."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def run_each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Apply ``fn(batch, batch_id)`` to every batch available now, then stop.

    Progress is kept in ``checkpoint_dir``: a restart continues after the last committed
    batch, and a batch interrupted before its commit is offered again with the same id, so
    ``fn`` must give the same result when re-run for an id.
    """
    query = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
