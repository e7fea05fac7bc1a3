"""Load status updates arriving as files into a table, each update exactly once.

The stream's checkpoint records which files were consumed and which updates were seen, so a restart neither
loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedworks.streaming.files import stream_files
from feedworks.streaming.once import store_once


def load_status_stream(spark: SparkSession, input_dir: str, schema: StructType, table_path: str,
                       checkpoint_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Consume every file available now, ``max_files_per_trigger`` files per batch (all when
    None); return the loaded table."""
    return store_once(stream_files(spark, input_dir, schema, max_files_per_trigger), "status_id", table_path, checkpoint_dir)
