"""A document store kept as versions of ``(key..., body...)`` rows.

Writes replace whole documents by key; the newest write of a key wins.  Every upsert
produces a new version, so readers of the previous version are never disturbed and a rerun
of the same changes gives the same documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.sinks.versioned import VersionedStore


def latest_by_key(changes: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (partial aggregation, no sort)."""
    cols = changes.columns
    return (changes.groupBy(*key)
            .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_d"))
            .select("_d.*"))


def upsert_documents(spark: SparkSession, changes: DataFrame, root: str, key: list[str],
                     order: list[str] | None = None) -> DataFrame:
    """Apply ``changes`` to the store at ``root`` and return the new current documents.

    With ``order`` the newest change per key wins, both among the changes and against the
    stored documents; without it a change always replaces the stored document.
    """
    store = VersionedStore(spark, root)
    current = store.read()
    if order:
        merged = changes if current is None else current.unionByName(changes)
        merged = latest_by_key(merged, key, order)
    else:
        merged = changes
        if current is not None:
            merged = current.join(changes.select(*key).distinct(), key, "left_anti").unionByName(changes)
    path = store.write(merged)
    return spark.read.parquet(path)
