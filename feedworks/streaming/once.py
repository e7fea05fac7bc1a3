"""Store every record of a stream exactly once, whatever is delivered again.

Spark's state store remembers the keys seen, so a batch never reads the stored table.  Every attempt
at a batch writes a version folder of its own, numbered by the batch, and one complete folder of each
number is read.  A batch run again after a restart starts from the same state and gives the same rows, so
it does not matter which attempt that is; it must run in full, or its keys would not be remembered.  The table and the stream's checkpoint belong together: keys are known from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedworks.sinks.versioned import VersionedStore
from feedworks.sources.paged import stream_paged
from feedworks.streaming.files import run_each_batch


def write_attempt(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Store one attempt at a batch in a folder of its own."""
    VersionedStore(spark, table_path).write(batch, number=batch_id)


def stored_batches(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches."""
    folders = dict(VersionedStore(spark, table_path).complete_versions())  # one folder for each batch
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def store_once(stream: DataFrame, key: str, table_path: str, checkpoint_dir: str,
               repeats_within: tuple[str, str] | None = None) -> DataFrame:
    """Add what ``stream`` holds now to the table, one row for each ``key``, and return the table.

    The state holds every key ever seen.  Where repeats come soon, ``repeats_within`` (a timestamp column and a
    span such as "7 days") lets keys be forgotten after that span; rows much older than the newest are then dropped.
    """
    spark = stream.sparkSession
    if repeats_within:
        once = stream.withWatermark(*repeats_within).dropDuplicatesWithinWatermark([key])
    else:
        once = stream.dropDuplicates([key])
    run_each_batch(once, lambda batch, batch_id: write_attempt(spark, batch, batch_id, table_path), checkpoint_dir)
    return stored_batches(spark, table_path, stream.schema)


def sync_feed(spark: SparkSession, url_template: str, count_url: str, schema: StructType, key: str,
              table_path: str, checkpoint_dir: str) -> DataFrame:
    """Fetch what a paged feed has gained since the last run, add it to the stored table, and return the table."""
    return store_once(stream_paged(spark, url_template, count_url, schema), key, table_path, checkpoint_dir)
