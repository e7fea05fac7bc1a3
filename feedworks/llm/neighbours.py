"""Nearest vectors by inner product, searched on randomly rotated one-bit codes.

A vector is stored as the signs of its randomly rotated components, its length, and how well the
signs stand for it.  These give an unbiased estimate of its inner product with a query and a
bound on the error.  Only vectors whose upper bound reaches the k-th best lower bound are
measured on the original components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.shared import stored

#: Vectors and queries packed into one row; a search task holds one block of each at a time.
VECTOR_BLOCK, QUERY_BLOCK = 4096, 512
#: Width of the error bound: the estimate leaves it for about one pair in a thousand.
CONFIDENCE = 2.2


@lru_cache(maxsize=4)
def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0].astype(np.float32)


def _packed(rows: int):
    """Blocks (size, first, ids, vectors) of up to ``rows`` vectors of equal size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def block(size: int, full: list) -> pa.RecordBatch:
            ids = np.concatenate([i for i, _ in full])
            return pa.record_batch([pa.array([size]), pa.array([int(ids[0])]), pa.array([ids.tobytes()]),
                                    pa.array([np.concatenate([v for _, v in full]).tobytes()])], names=["size", "first", "ids", "vectors"])

        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(zero_copy_only=False), batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy(zero_copy_only=False)
            begins = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                for at in range(0, len(own), rows):
                    part = own[at:at + rows]
                    held.setdefault(size, []).append((ids[part], flat[begins[part][:, None] + np.arange(size)]))
                    if sum(len(i) for i, _ in held[size]) >= rows:
                        yield block(size, held.pop(size))
        for size, full in held.items():
            yield block(size, full)
    return run


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the packed signs, and for each vector its length and the signs' inner product with it."""
    for batch in batches:
        codes, scalars = [], []
        for size, raw in zip(batch.column("size").to_pylist(), batch.column("vectors").to_pylist()):
            vectors = np.frombuffer(raw, dtype=np.float32).reshape(-1, size)
            length = np.linalg.norm(vectors.astype(np.float64), axis=1)
            turned = (vectors / length[:, None]).astype(np.float32) @ _rotation(size)
            codes.append(np.packbits(turned > 0, axis=1).tobytes())
            scalars.append(np.stack([length, np.abs(turned).sum(axis=1) / np.sqrt(size)]).tobytes())
        yield pa.record_batch([*batch.columns, pa.array(codes, pa.binary()), pa.array(scalars, pa.binary())],
                              names=[*batch.schema.names, "codes", "scalars"])


def _search(k: int):
    def pair(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        size = row["size"]
        ids, asked = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["q_ids"], dtype=np.int64)
        vectors = np.frombuffer(row["vectors"], dtype=np.float32).reshape(-1, size)
        queries = np.frombuffer(row["q_vectors"], dtype=np.float32).reshape(-1, size)
        length, fit = np.frombuffer(row["scalars"], dtype=np.float64).reshape(2, -1).astype(np.float32)
        bits = np.unpackbits(np.frombuffer(row["codes"], dtype=np.uint8).reshape(len(ids), -1), axis=1, count=size)
        signs = (bits.astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
        estimates = (queries @ _rotation(size)) @ signs.T * (length / fit)
        slack = CONFIDENCE * length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1))
        for asked_id, query, estimate in zip(asked, queries.astype(np.float64), estimates):
            error = slack * np.float32(np.linalg.norm(query)) + 1e-6
            lower = np.where(ids == asked_id, -np.inf, estimate - error)
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            close = np.flatnonzero((estimate + error >= least) & (ids != asked_id))
            score = (vectors[close].astype(np.float64) * query).sum(axis=1)
            best = np.lexsort((ids[close], -score))[:k]
            yield np.full(len(best), asked_id), ids[close][best], score[best]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found = list(pair(batch.slice(at, 1).to_pylist()[0]))
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], names=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearest first.

    Both tables hold vec_id long (unique) and embedding array<float>; a query is never its own
    neighbour, and meets vectors of its own size only.  Vectors that are null, zero or hold a null
    or non-finite component take no part on either side.  Returns query_id, rank (from 1), vec_id
    and score, the inner product in double precision; ties go to the smaller vec_id.  A query
    without candidates has no rows; other columns are ignored.

    Of equal vectors only the k + 1 smallest ids can be among any query's neighbours, so a vector
    that fills a large share of the table is cut to those before the search.  Queries are a set
    that the caller states; in blocks, they visit every part of the codes.
    """
    sound = F.expr("vec_id is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity') and not isnan(x)) "
                   "and exists(embedding, x -> x != 0)")
    take = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(sound)
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = take(vectors).withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy")
    distinct = stored(distinct, "distinct-vectors")
    distinct = distinct.coalesce(distinct.count() // VECTOR_BLOCK + 1)  # full blocks, however the table was dealt out
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = "size long, first long, ids binary, vectors binary"
    codes = distinct.mapInArrow(_packed(VECTOR_BLOCK), block).mapInArrow(_encoded, f"{block}, codes binary, scalars binary")
    codes = codes.withColumn("part", F.pmod(F.xxhash64("first"), F.lit(parts)))
    asked = take(queries).mapInArrow(_packed(QUERY_BLOCK), block).select(
        "size", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"), F.explode(F.expr(f"sequence(0L, {parts - 1}L)")).alias("part"))
    found = codes.join(asked, ["size", "part"]).mapInArrow(_search(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
