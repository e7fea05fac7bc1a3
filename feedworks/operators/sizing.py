"""Partition counts sized from the optimizer's estimate of a plan's output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def parse_bytes(text: str) -> int:
    """Bytes of a Spark size setting such as ``64MB`` or ``128m``."""
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    text = text.strip().lower()
    digits = "".join(ch for ch in text if ch.isdigit())
    unit = text[len(digits):].strip() or "b"
    return int(digits) * units.get(unit, 1)


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``, at most the size of its inputs together.

    None if the size of an input is unknown: Spark then stands in a default of many exabytes.
    """
    unknown = df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    inputs = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return None if max(inputs) >= unknown else min(int(str(plan.stats().sizeInBytes())), sum(inputs))


def partitions_for(df: DataFrame, bytes_per_partition: int, floor: int) -> int:
    """Enough partitions for ``bytes_per_partition`` each, never fewer than ``floor``."""
    estimate = estimated_bytes(df)
    if estimate is None:
        return floor
    return max(floor, -(-estimate // bytes_per_partition))
