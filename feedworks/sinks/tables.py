"""Keyed tables kept as Parquet folders, and SQL statements over temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedworks.sinks.versioned import write_version


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) filesystem."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def insert_new_keys(spark: SparkSession, df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Create the table if absent, then append the rows whose key it does not hold yet.

    A rerun with the same input appends nothing.  Returns the table as stored.
    """
    if not path_exists(spark, path):
        df.limit(0).write.parquet(path)
    existing = spark.read.parquet(path).select(*key)
    df.join(existing, key, "left_anti").write.mode("append").parquet(path)
    return spark.read.parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table with exactly ``df``: a new version folder becomes the current one."""
    return write_version(spark, df, path)


def run_sql(spark: SparkSession, statements: list[str], views: dict[str, DataFrame]) -> DataFrame:
    """Register ``views`` as temporary views and run the statements in order; return the last."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    result = None
    for statement in statements:
        result = spark.sql(statement)
    return result
