"""Centroid clustering of whole-number vectors, with Orchard's search for the nearest centroid.

Every centroid lists the others by their distance from it.  A vector starts at one centroid and goes
down that list; where it meets a closer centroid it jumps to the closer one's list.  A centroid more
than twice as far from the current one as the vector is cannot be nearer, so there the search ends.
All sums and distances are exact integers, so the outcome does not depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.shared import stored

#: Components are held within this bound either way; squared distances of up to 512 components then fit 64 bits.
LARGEST = 1 << 26


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest centroid and its squared distance; ties go to the smaller number.

    All vectors of a batch take their next step together.
    """
    n, k = len(vectors), len(centroids)
    gaps = np.array([_distances(centroids, c) for c in centroids])
    lists = np.argsort(gaps, axis=1, kind="stable")
    quarters = -(-np.take_along_axis(gaps, lists, axis=1) // 4)  # more than twice as far: four times the square
    own, place = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    best = _distances(vectors, centroids[own])
    seen = np.zeros((n, k), dtype=bool)
    seen[:, 0] = True
    going = np.arange(n)
    while len(going := going[place[going] < k]):
        going = going[quarters[own[going], place[going]] <= best[going]]
        other = lists[own[going], place[going]]
        place[going] += 1
        new = ~seen[going, other]
        rows, other = going[new], other[new]
        seen[rows, other] = True
        distance = _distances(vectors[rows], centroids[other])
        closer = (distance < best[rows]) | (distance == best[rows]) & (other < own[rows])
        rows = rows[closer]
        own[rows], best[rows], place[rows] = other[closer], distance[closer], 0
    return own, best


def _rows(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _sums(centroids: np.ndarray):
    """What a task's vectors add to each centroid: their number and componentwise sums."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            vectors = _rows(batch, centroids.shape[1])
            own, _ = nearest_centroids(vectors, centroids)
            np.add.at(totals, own, vectors)
            counts += np.bincount(own, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))],
                              names=["cluster", "n", "total"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = nearest_centroids(_rows(batch, centroids.shape[1]), centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])
    return run


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """vec_id and floor(scale * x) of every component, for vectors of ``size`` finite components."""
    sound = f"size(embedding) = {size} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = f"transform(embedding, x -> int(floor(greatest(least({scale} * double(x), {LARGEST}D), -{LARGEST}D))))"
    return vectors.where(sound).select(F.col("vec_id").cast("long"), F.expr(whole).alias("vector"))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Cluster the vectors (vec_id long, embedding array<float>) around ``clusters`` centroids.

    Vectors with another number of components than ``size``, or with a null or non-finite one, are left
    out.  Components count as floor(scale * x), within +-LARGEST.  The first centroids are the vectors
    whose ids have the least SHA-256 of "seed:id"; each round then moves every centroid with vectors to
    the floor of their mean.  Returns one row per vector kept, repeated ones too: vec_id, cluster (from
    0), distance (squared, to its centroid), cluster_inertia and inertia (distances summed over the
    cluster and over all, at most 2^63 - 1) and centroid_sha256, the hash of the centroid's components
    joined by commas.  With fewer vectors than clusters each starts one; without any there are no rows.
    Other columns are ignored.  The driver holds the centroids and their sums, never vectors.
    """
    kept = stored(whole_vectors(vectors, size, scale), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    starts = [r["vector"] for r in kept.orderBy(order, "vector").limit(clusters).collect()]
    centroids = np.array(starts, dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if starts else 0):
        parts = kept.select("vector").mapInArrow(_sums(centroids), "cluster long, n long, total array<long>")
        sums = parts.select("cluster", "n", F.posexplode("total").alias("at", "part")).groupBy("cluster", "at").agg(
            F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        for cluster, at, n, total in sums.collect():
            centroids[cluster, at] = int(total) // n
    if not starts:
        centroids = np.zeros((1, size), dtype=np.int64)
    found = stored(kept.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters")
    spread = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    most = 2**63 - 1
    about = [(c, min(total, most), min(sum(spread.values()), most), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
             for c, total in spread.items()]
    about = kept.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
