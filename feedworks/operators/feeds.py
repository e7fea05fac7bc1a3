"""Crawler export lines: JSON-lines files and JSON-array files written one object per line.

A line that is empty, ``[`` or ``]`` is layout, not data.  Every other line, after dropping
one trailing comma (array files separate objects with commas), must be one JSON object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import parse_object, string_array_field, string_field
from feedworks.sinks.versioned import VersionedStore

LAYOUT_LINES = ["", "[", "]"]
LISTING_FIELDS = ["model", "price", "all_info", "engine", "mileage", "gears", "color"]
LISTING_TEXT_FIELDS = ["model", "price", "engine", "mileage", "gears", "color"]


def export_objects(lines: DataFrame, spider: str | None = None, line_col: str = "line") -> DataFrame:
    """Data lines of the exports with ``text`` (comma dropped), ``body`` (variant) and ``parsed``."""
    if spider is not None:
        lines = lines.filter(F.col("spider") == F.lit(spider))
    data = lines.filter(~F.col(line_col).isin(LAYOUT_LINES))
    text = F.regexp_replace(F.col(line_col), r",\z", "")
    # exploding one body keeps the optimizer from parsing the line again for every field and filter
    bodies = data.withColumn("text", text).select("*", F.explode_outer(F.array(parse_object("text"))).alias("body"))
    return bodies.withColumn("parsed", F.col("body").isNotNull())


def quarantine_unparsed(objects: DataFrame, path: str) -> None:
    """Write the lines that are not one JSON object, with their file and line number, as the
    newest version of the quarantine folder."""
    bad = objects.filter(~F.col("parsed")).select("line_id", "export_file", "line_no", "line")
    VersionedStore(objects.sparkSession, path).write(bad)


def listing_rows(objects: DataFrame, keys: tuple[str, ...] = ("line_id", "export_file")) -> DataFrame:
    """Parsed listing objects as typed rows; the key ``all info`` becomes ``all_info``."""
    parsed = objects.filter("parsed")
    return parsed.select(
        *keys,
        *[string_field("body", f).alias(f) for f in ["model", "price"]],
        string_array_field("body", "all info").alias("all_info"),
        *[string_field("body", f).alias(f) for f in ["engine", "mileage", "gears", "color"]])


def quote_rows(objects: DataFrame, keys: tuple[str, ...] = ("line_id", "export_file")) -> DataFrame:
    """Parsed quote objects as ``keys``, author and text; non-string values become null."""
    return objects.filter("parsed").select(
        *keys, string_field("body", "author").alias("author"),
        string_field("body", "text").alias("text"))
