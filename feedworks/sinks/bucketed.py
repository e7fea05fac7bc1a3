"""Tables stored in buckets by a key, so that joins on that key need no shuffle.

The files stay in their folder; the session's catalog only knows how they are dealt.  A later
session opens the same folder with ``read_bucketed``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _table_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:32]}"


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` in the new folder ``path``, one file for each of ``buckets`` hash ranges of ``key``.

    Tables that are joined need equal numbers of buckets.  A bucket is read by one task, so a key
    with a large share of the rows makes one long task; a join that shuffles can split such a key.
    """
    dealt = df.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(_table_name(path))
    return df.sparkSession.table(_table_name(path))


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """The table under ``path``, with the ``key`` and number of ``buckets`` it was written with."""
    name = _table_name(path)
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(name)
