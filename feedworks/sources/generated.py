"""Generated tables for load tests: rows of an index, a bounded integer and a lowercase text.

Values are hashed from (seed, row index), so the same call yields the same table however
Spark partitions it, and every executor generates its own share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def generate_rows(spark: SparkSession, n: int, lo: int = -100, hi: int = 100, width: int = 1000,
                  seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n`` rows of (``idx``, ``value`` in [lo, hi], ``text`` of ``width`` letters a-z)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    value = F.lit(lo) + F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(hi - lo + 1))
    letters = F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.char(F.lit(97) + F.pmod(F.xxhash64(F.lit(seed), F.col("id"), i), F.lit(26))))
    return ids.select(F.col("id").alias("idx"), value.cast("int").alias("value"),
                      F.array_join(letters, "").alias("text"))
