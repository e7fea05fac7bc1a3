"""Stored input tables, one Parquet dataset per table under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "city_reports", "city_population", "travel_status", "country_feed", "site_pages",
    "crawl_seeds", "feed_lines", "staff", "branches", "housing", "catalog_docs",
]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
