"""Helpers shared by the text operators: stored intermediates, size-checked joins, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.session import work_dir

#: Rows of a few numbers each that may be sent to every executor: under 64 MB.
BROADCAST_ROWS = 2_000_000
#: Bytes of rows that are handed to Python at once.
BATCH_BYTES = 2 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor never
    forces the steps before it to run again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``docs.mapInArrow(run, schema)`` with batches of about ``BATCH_BYTES``, or of one longer row.

    Spark's own limit is a number of rows.  Thousands of long texts, and what is made of them, would
    stand in memory several times: in the buffers of the executor and in its Python workers.  Spark
    takes the limit from the session when the result is computed, so it stays set; a lower one is kept.
    """
    conf = docs.sparkSession.conf
    limit = docs.sparkSession._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(conf.get(_BATCH_SETTING))
    if not 0 < limit <= BATCH_BYTES:
        conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return docs.mapInArrow(run, schema)


def sized(small: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``rows`` rows, else left to a shuffle join.

    The rows are counted first, so only pass stored or cheap tables of narrow rows.
    """
    return F.broadcast(small) if small.limit(rows + 1).count() <= rows else small


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a long, b long).

    Returns (id, component): every linked id with the smallest id it can reach.  Each pass
    hooks every node to its least neighbour in a hashed order and contracts the links, which
    leaves at most a fixed share of the nodes on average, so the passes grow with the
    logarithm of the longest chain.  Links and labels stay distributed; a hub with many links
    is reduced by an aggregate that combines before the shuffle.
    """
    order = lambda c: F.xxhash64(c)  # one to one on longs, so no two nodes tie
    edges = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = edges.select(F.col("a").alias("id")).union(edges.select("b")).distinct().withColumn("root", F.col("id"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        hooks = stored(both.groupBy("a").agg(F.min_by("b", order(F.col("b"))).alias("b")).where(
            order(F.col("b")) < order(F.col("a"))).toDF("node", "to"), "hooks")
        hooked = lambda df, name: df.join(hooks, df[name] == hooks["node"], "left").withColumn(
            name, F.coalesce("to", name)).drop("node", "to")
        labels = hooked(labels, "root")
        edges = stored(hooked(hooked(edges, "a"), "b").where("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    least = labels.groupBy("root").agg(F.min("id").alias("component"))
    return stored(labels.join(least, "root").select("id", "component"), "components")
