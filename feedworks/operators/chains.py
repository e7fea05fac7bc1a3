"""Chains of single links, such as employee to supervisor, followed to their end.

Every round doubles how far each node has looked, so the number of rounds grows with the
logarithm of the longest chain.  Rounds are checkpointed and keep one row per node.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow ``nodes`` (id, up, end) from each node to the first one with an ``end``.

    ``end`` (any type) marks the nodes where chains stop; every other node's ``up`` is a node.
    Returns (id, top, levels, end) with the last node reached, the steps to it and its ``end``,
    which stays null where the chain runs into a cycle without one.
    """
    stops = F.col("end").isNotNull()
    state = nodes.select("id", F.when(stops, F.col("id")).otherwise(F.col("up")).alias("top"),
                         F.when(stops, 0).otherwise(1).alias("levels"), "end").checkpoint()
    open_before = state.where(~stops).count()
    while open_before:
        ahead = state.select(F.col("id").alias("at"), F.col("top").alias("next"), F.col("levels").alias("more"), F.col("end").alias("found"))
        moved = state.where(~stops).join(ahead, F.col("top") == F.col("at")).select(
            "id", F.col("next").alias("top"), (F.col("levels") + F.col("more")).alias("levels"), F.col("found").alias("end"))
        state = state.where(stops).union(moved).checkpoint()
        still_open = state.where(~stops).count()
        if still_open == open_before:
            break
        open_before = still_open
    return state


def cycle_members(nodes: DataFrame) -> DataFrame:
    """(id, cycle_id) of the nodes on cycles, named by their smallest id.

    All ``nodes`` (id, up) must lead into a cycle.  The nodes still reached after enough steps are
    those on cycles; it is enough once neither they nor the smallest id seen on the way change.
    """
    state = nodes.select("id", F.col("up").alias("far"), F.col("id").alias("low"))
    reached = None
    while True:
        ahead = state.select(F.col("id").alias("at"), F.col("far").alias("next"), F.col("low").alias("next_low"))
        state = state.join(ahead, F.col("far") == F.col("at")).select(
            "id", F.col("next").alias("far"), F.least("low", "next_low").alias("low"), (F.col("next_low") < F.col("low")).alias("lower")).checkpoint()
        found = state.select(F.col("far").alias("id")).distinct()
        now = found.count()
        if now == reached and state.where("lower").isEmpty():
            return state.join(found, "id", "left_semi").select("id", F.col("low").alias("cycle_id"))
        reached = now


def follow_into_cycles(nodes: DataFrame, cycle_ends: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``follow_chains``, with chains that run into a cycle stopped at their first node on it.

    ``cycle_ends`` turns the members of all cycles (id, cycle_id) into their ends (id, end).
    """
    lines = follow_chains(nodes)
    circling = nodes.join(lines.where("end is null"), "id", "left_semi").select("id", "up").checkpoint()
    if circling.isEmpty():
        return lines
    return lines.where("end is not null").union(follow_chains(circling.join(cycle_ends(cycle_members(circling)), "id", "left")))
