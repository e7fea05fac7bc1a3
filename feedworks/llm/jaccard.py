"""Documents whose word n-gram sets are nearly equal, found by a prefix-filtered set join.

Two sets link when their Jaccard similarity reaches a threshold.  Every set is put in one
global order, rare n-grams first; two sets that link must then share an n-gram in their short
prefixes.  Documents meet on prefix n-grams, and a meeting is dropped when the set sizes
(length filter), the places of the first shared n-gram (positional filter) or the spread of the
rest over hash ranges (suffix filter) rule the threshold out.  What is left is verified once
per pair on the full sets.

Groups of near copies can hold a large share of the rows, so not every meeting is looked at.
Documents of equal sets are one node from the start.  Then all documents with a prefix n-gram
are compared with the most central of them (the one with fewest rarer n-grams).  Only meetings
between documents that are still in different components follow, and each of those has one end
outside the central document's component.  No pair that could join two components is left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.bytestext import mix, shingle_sets
from feedworks.llm.shared import components, map_texts, sized, stored

#: Cells into which n-gram frequencies are counted.
CELLS = 1 << 20
#: Hash ranges of the suffix filter.
RANGES = 256


def _cells(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(CELLS - 1)).view(np.int64)


def _measured(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, dtype=np.int64)
        names = ["doc_id", "n_shingles", "digest", "cells", "counts"]
        for batch in batches:
            counts, digests = [], []
            for grams in shingle_sets(batch.column("text"), size):
                counts.append(len(grams))
                digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None)
                np.add.at(cells, _cells(grams), 1)
            none = pa.nulls(len(counts), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), none, none], names=names)
        for used in np.array_split(np.flatnonzero(cells), 64):
            yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()),
                                   pa.array([used], pa.list_(pa.int64())), pa.array([cells[used]], pa.list_(pa.int64()))], names=names)
    return run


def _prefixes(size: int, percent: int, frequency):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequency.value
        for batch in batches:
            prefixes, ranges = [], []
            for grams in shingle_sets(batch.column("text"), size):
                n = len(grams)
                keep = n + (-percent * n // 100) + 1 if n else 0  # a partner shares percent / 100 of the set at least
                order = np.argsort(known[_cells(grams)], kind="stable")[:keep]  # ties by hash, as the set is sorted
                prefixes.append(grams[order].view(np.int64))
                ranges.append(np.minimum(np.bincount((mix(grams) >> np.uint64(56)).astype(np.int64), minlength=RANGES), 127))
            yield pa.record_batch([batch.column("doc_id"), pa.array(prefixes, pa.list_(pa.int64())),
                                   pa.array(ranges, pa.list_(pa.int8()))], names=["node", "prefix", "ranges"])
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [grams.view(np.int64) for grams in shingle_sets(batch.column("text"), size)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "grams"])
    return run


def _may_link(percent: int, a: str, b: str) -> str:
    """Length and positional filter for sets of n_a and n_b n-grams that meet at places at_a and at_b.

    The place is judged as if no earlier n-gram were shared.  That holds for the first one that two
    sets share, so a pair that links always passes there.
    """
    n_a, at_a, n_b, at_b = (x + y for y in (a, b) for x in ("n", "at"))
    return (f"100 * least({n_a}, {n_b}) >= {percent} * greatest({n_a}, {n_b}) and "
            f"{100 + percent} * least({n_a} - {at_a}, {n_b} - {at_b}) >= {percent} * ({n_a} + {n_b})")


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) that link."""
    ranges = nodes.select("node", "n", "ranges")
    apart = F.expr("aggregate(zip_with(r_a, r_b, (x, y) -> abs(int(x) - int(y))), 0, (s, x) -> s + x)")
    allowed = F.expr(f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent})")
    near = pairs.distinct().join(ranges.toDF("a", "n_a", "r_a"), "a").join(ranges.toDF("b", "n_b", "r_b"), "b")
    near = stored(near.where(apart <= allowed).select("a", "b"), "pairs")
    wanted = stored(near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct(), "pair-ends")
    sets = map_texts(docs.join(sized(wanted), "doc_id", "left_semi"), _sets(size), "node long, grams array<long>")
    both = near.join(sets.toDF("a", "g_a"), "a").join(sets.toDF("b", "g_b"), "b")
    shared = F.size(F.array_intersect("g_a", "g_b"))
    return both.where(100 * shared >= percent * (F.size("g_a") + F.size("g_b") - shared)).select("a", "b")


def jaccard_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (doc_id long, text string) that links chain together.

    Words are runs of characters other than the space and tab to carriage return, compared
    without regard to the case of A-Z.  A document's set holds its distinct ``size``-word
    n-grams, or its whole word sequence if that is shorter.  Two documents link when the Jaccard
    similarity of their sets is at least ``percent`` / 100.  Returns one row per document:
    doc_id, n_shingles (the set's size) and component_id (the least doc_id it reaches by links,
    its own included).  A null, empty or blank text has an empty set and links with nothing.
    Rows that share a doc_id count as one node; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    measured = stored(map_texts(docs, _measured(size), "doc_id long, n_shingles long, digest binary, cells array<long>, counts array<long>"),
                      "set-sizes")
    counts = measured.where("cells is not null").select(F.explode(F.arrays_zip("cells", "counts")).alias("c"))
    counts = counts.groupBy("c.cells").agg(F.sum("c.counts").alias("n")).toArrow()  # CELLS rows at most, whatever the input's size
    frequency = np.zeros(CELLS, dtype=np.int64)
    frequency[counts["cells"].to_numpy()] = counts["n"].to_numpy()
    sizes = measured.where("cells is null").select("doc_id", "n_shingles", "digest")
    copies = stored(sizes.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.max("n_shingles").alias("n")), "copies")

    nodes = map_texts(docs, _prefixes(size, percent, spark.sparkContext.broadcast(frequency)),
                      "node long, prefix array<long>, ranges array<tinyint>")
    nodes = stored(nodes.join(copies.select("node", "n"), "node"), "prefixes")
    entries = nodes.select("node", "n", F.posexplode("prefix").alias("at", "gram"))
    order = F.expr("at * 1099511627776L + (node & 1099511627775L)")
    centres = entries.groupBy("gram").agg(
        F.min_by("node", order).alias("centre"), F.min_by("n", order).alias("n_c"), F.min_by("at", order).alias("at_c"),
        F.count("*").alias("met")).where("met > 1").drop("met")
    met = stored(entries.join(centres, "gram"), "met")
    first = met.where("node != centre").where(_may_link(percent, "", "_c")).select(F.col("node").alias("a"), F.col("centre").alias("b"))
    links = stored(_verified(first, nodes, docs, size, percent), "centre-links")

    # What is left can only join two components, so one end lies outside the centre's component.
    joined = components(spark, links)
    of = lambda node, name: joined.select(F.col("id").alias(node), F.col("component").alias(name))
    placed = stored(met.join(of("node", "c"), "node", "left").join(of("centre", "c_c"), "centre", "left").select(
        "gram", "node", "n", "at", "centre", F.coalesce("c", "node").alias("c"), F.coalesce("c_c", "centre").alias("c_c")), "placed")
    outside = placed.where("c != c_c").select("gram", *[F.col(x).alias(f"{x}_a") for x in ("node", "n", "at", "c")])
    rest = outside.join(placed, "gram").where("c_a != c and node != centre and (c = c_c or node_a < node)").where(
        _may_link(percent, "", "_a")).select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b"))
    rest = stored(_verified(rest, nodes, docs, size, percent), "other-links")
    grouped = components(spark, links.union(rest))

    classes = copies.join(grouped, copies["node"] == grouped["id"], "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return sizes.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
