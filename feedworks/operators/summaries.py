"""Summaries of values that can be merged later: count, range, and a sketch of their order.

The sketch (KLL) holds a bounded sample of values; a quantile read from merged sketches is one of
the values, with a rank error that stays the same however many are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch: ranks are off by about 0.3 % of the values at most, and up to about as many values are kept exactly.
SKETCH_SIZE = 1000
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def value_summaries(values: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One summary of the non-null values for each of ``keys``: n, min, max and sketch (null without values)."""
    return values.groupBy(*keys).agg(
        F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.expr(f"kll_sketch_agg_bigint({value}, {SKETCH_SIZE}) filter (where {value} is not null)").alias("sketch"))


def merged_quartiles(summaries: DataFrame, keys: list[str]) -> DataFrame:
    """n, min, q1, median, q3 and max over all summaries of each of ``keys``; null but for n without values."""
    merged = summaries.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("min").alias("min"), F.max("max").alias("max"),
                                          F.expr("kll_merge_agg_bigint(sketch) filter (where n > 0)").alias("sketch"))
    at = lambda p: F.when(F.col("n") > 0, F.expr(f"kll_sketch_get_quantile_bigint(sketch, {p}D)"))
    return merged.select(*keys, "n", "min", *[at(p).alias(name) for name, p in QUARTILES.items()], "max")
