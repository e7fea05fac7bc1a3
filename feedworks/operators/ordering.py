"""Positions and neighbours in a global or per-key order, without a single-task window.

A window ordered over a whole table (or over one huge key) runs in one task.  Here rows are
range-partitioned on (key, order), so even one hot key spreads over many partitions; each
partition numbers its rows locally, and a small table of per-partition counts turns local
numbers into positions.  The partition assignment is pinned by a reliable checkpoint, so a
lost executor recomputes the same numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.sizing import parse_bytes, partitions_for
from feedworks.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def range_partition_count(df: DataFrame) -> int:
    """Partitions for a range shuffle of ``df``: about the advisory partition size each (from
    the optimizer's size estimate), never fewer than the session's shuffle partitions.  A
    range shuffle with an explicit count is not coalesced later, so it is sized here from the
    data rather than left at a fixed number."""
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target = parse_bytes(spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB"))
    return partitions_for(df, target, floor)


def with_positions(df: DataFrame, order: list[str], by: list[str] | None = None,
                   out: str = "position") -> DataFrame:
    """Add ``out``: the zero-based rank of each row by ``order`` within its ``by`` group.

    Ties in ``order`` get distinct, arbitrary positions; pass a unique tiebreaker to make
    them deterministic.
    """
    by = list(by or [])
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = by + list(order)
    n_parts = range_partition_count(df)
    ranged = (df.repartitionByRange(n_parts, *[F.col(k).asc_nulls_first() for k in keys])
              .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    ranged = ranged.withColumn("_part", part).withColumn(
        "_local", F.col("_rid") - F.shiftleft(part, _LOCAL_BITS))
    counts = ranged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in ["_part", *by]], "_first", "_before")
    cond = reduce(lambda a, b: a & b,
                  [ranged["_part"] == offsets["_o__part"]] +
                  [ranged[c].eqNullSafe(offsets[f"_o_{c}"]) for c in by])
    joined = ranged.join(offsets, cond, "inner")
    result = joined.withColumn(out, F.col("_before") + F.col("_local") - F.col("_first"))
    return result.drop("_rid", "_part", "_local", "_first", "_before",
                       *[c for c in joined.columns if c.startswith("_o_")])


def with_previous(df: DataFrame, position: str, cols: list[str], by: list[str] | None = None,
                  prefix: str = "prev_") -> DataFrame:
    """Attach the ``cols`` of the row one position earlier (null for the first row).

    An equi-join on (by, position - 1): distributed, with no window over the whole table.
    """
    by = list(by or [])
    prev = df.select(*[F.col(c).alias(f"_k_{c}") for c in by],
                     (F.col(position) + 1).alias("_k_pos"),
                     *[F.col(c).alias(prefix + c) for c in cols])
    cond = reduce(lambda a, b: a & b,
                  [df[position] == prev["_k_pos"]] + [df[c].eqNullSafe(prev[f"_k_{c}"]) for c in by])
    joined = df.join(prev, cond, "left")
    return joined.drop("_k_pos", *[f"_k_{c}" for c in by])
