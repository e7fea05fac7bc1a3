"""Import of crawler export files from a folder: each file once, whatever fails or runs again."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.feeds import export_objects, listing_rows, quote_rows
from feedworks.sinks.versioned import VersionedStore, write_version

FILE = ("spider", "export_file")


def import_exports(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load the files ``<folder>/spider=<s>/export_file=<f>/*`` that no earlier run has loaded.

    Quotes and listings go to their tables, and lines that are not one JSON object to ``rejected``,
    with the file's name.  A file counts as loaded once the load record is written, which comes
    last; rows of a run that failed before are never read.  Returns the load record of all
    files: spider, export_file, n_records, n_rejected.
    """
    loads = VersionedStore(spark, f"{out_root}/loads")
    before = loads.read()
    lines = spark.read.schema("line string, spider string, export_file string").option("lineSep", "\n").text(folder)
    if before is not None:
        lines = lines.join(before.select(*FILE), list(FILE), "left_anti")
    run = uuid.uuid4().hex
    objects = export_objects(lines)
    written = []
    for name, rows in {
        "quotes": quote_rows(objects.where("spider = 'quotes'"), FILE),
        "listings": listing_rows(objects.where("spider = 'motorcycles'"), FILE),
        "rejected": objects.where("not parsed").select(*FILE, "line"),
    }.items():
        path = f"{out_root}/{name}/run={run}"
        rows.write.parquet(path)
        written.append(spark.read.schema(rows.schema).parquet(path).select(*FILE, F.lit(name != "rejected").alias("parsed")))
    # the stored rows are counted, so only files of spiders without a table are parsed for it
    written.append(objects.where("coalesce(spider, '') not in ('quotes', 'motorcycles') and parsed").select(*FILE, "parsed"))
    counts = reduce(DataFrame.union, written).groupBy(*FILE).agg(
        F.count_if("parsed").alias("n_records"), F.count_if(~F.col("parsed")).alias("n_rejected"))
    files = lines.select(*FILE).distinct().join(counts, list(FILE), "left").na.fill(0).withColumn("run", F.lit(run))
    record = write_version(spark, files if before is None else before.unionByName(files), f"{out_root}/loads")
    return record.drop("run")


def imported(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The rows of ``quotes``, ``listings`` or ``rejected`` from every finished run."""
    runs = VersionedStore(spark, f"{out_root}/loads").read().select("run").distinct()
    return spark.read.parquet(f"{out_root}/{name}").join(runs, "run", "left_semi").drop("run")
