"""Chat transcripts with linked tool calls, as one canonical JSON text for each message.

Results are joined to their calls by identifier, calls are put after those whose results they use,
arguments are checked against the tools' schemas, and every message is written with sorted keys and
no spare space.  A long conversation is never gathered: each message stays a row of its own.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.llm.shared import stored

#: JSON schema types and the Python types that json.loads gives for them.
TYPES = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}


def schema_fault(value, schema: dict, at: str = "$") -> str | None:
    """The first way in which ``value`` breaks ``schema`` (type, enum, required, properties, items), if any."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not one of the values allowed"
    if isinstance(value, dict):
        own = schema.get("properties", {})
        if missing := sorted(set(schema.get("required", [])) - value.keys()):
            return f"{at}.{missing[0]}: missing"
        if schema.get("additionalProperties") is False and (more := sorted(value.keys() - own.keys())):
            return f"{at}.{more[0]}: unknown"
        return next((fault for k in sorted(own.keys() & value.keys()) if (fault := schema_fault(value[k], own[k], f"{at}.{k}"))), None)
    if isinstance(value, list) and "items" in schema:
        return next((fault for i, v in enumerate(value) if (fault := schema_fault(v, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value) -> str:
    """JSON with sorted keys, no spare space, and characters as they are, but for halves of a pair, which stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def _no_number(name: str):
    raise ValueError(f"{name} is not JSON")


def read_arguments(text: str | None) -> tuple[object, str | None]:
    """The value of a JSON text; or the text itself and why it cannot be read or written again."""
    try:
        value = json.loads(text or "", parse_constant=_no_number)
        canonical(value)
        return value, None
    except ValueError:
        return text, "arguments are not JSON"
    except RecursionError:
        return text, "arguments are nested too deeply"


def call_levels(calls: DataFrame) -> DataFrame:
    """Order calls (conv_id, call_id, needs array<string>) so that each follows those it needs.

    Returns conv_id, call_id and level: 0 for a call that needs none of the others, else one more
    than the highest level among those it needs.  Calls on a cycle, or behind one, are left out.
    There is a pass for each level, so passes follow the longest chain of calls.
    """
    key = ["conv_id", "call_id"]
    waiting = stored(calls.select(key).distinct(), "calls-waiting")
    needs = calls.select(*key, F.explode("needs").alias("need")).distinct()
    needs = stored(needs.join(waiting.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"]), "calls-needed")
    levels = []
    while not (ready := stored(waiting.join(needs, key, "left_anti"), "calls-ready")).isEmpty():
        levels.append(ready.withColumn("level", F.lit(len(levels))))
        waiting = stored(waiting.join(ready, key, "left_anti"), "calls-waiting")
        needs = stored(needs.join(ready.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"), "calls-needed")
    placed = waiting.withColumn("level", F.lit(0)).limit(0)
    for level in levels:
        placed = placed.union(level)
    return placed


def _messages(schemas: dict[str, dict]):
    def fault(row: dict) -> str | None:
        if row["part"] == 2 and row["name"] is None:
            return "result without a call"
        if row["part"] != 1:
            return None
        if row["level"] is None:
            return "call on a cycle"
        if row["name"] not in schemas:
            return "unknown tool"
        value, found = read_arguments(row["content"])
        found = found or schema_fault(value, schemas[row["name"]])
        return found or (None if row["answered"] else "call without a result")

    def message(row: dict) -> dict:
        if row["part"] == 0:
            return {"role": row["role"], "content": row["content"]}
        if row["part"] == 2:
            return {"role": "tool", "tool_call_id": row["call_id"], "content": row["content"]}
        return {"role": "assistant", "tool_call": {"id": row["call_id"], "name": row["name"], "arguments": read_arguments(row["content"])[0]}}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.record_batch([batch.column(c) for c in ("conv_id", "turn", "level", "call_id", "part")] +
                                  [pa.array([canonical(message(r)) for r in rows], pa.string()), pa.array([fault(r) for r in rows], pa.string())],
                                  names=["conv_id", "turn", "level", "call_id", "part", "message", "fault"])
    return run


def chat_messages(turns: DataFrame, calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Write chats with their tool calls as one canonical JSON text for each message.

    ``turns``: conv_id, turn, role, text.  ``calls``: conv_id, turn (that makes the call), call_id,
    name, arguments (JSON text), needs (ids of calls in the conversation whose results it uses).
    ``results``: conv_id, call_id, content.  ``schemas``: the JSON schema of each tool's arguments.

    Returns conv_id, turn, level, call_id, part (0 text, 1 call, 2 result), message and fault.  A
    conversation reads in order of turn, level, call_id and part, nulls first: a turn's text, then its
    calls, each followed by its result.  ``fault`` says what is wrong with a call or result (arguments
    against the schema, an unknown tool, a missing partner, a cycle) and is null for sound ones.
    A call on a cycle has no level; a result without a call has neither turn nor level.  Ids are
    unique in a conversation; of repeated calls or results with one id, every pair is written.
    Rows with a null conv_id or call_id find no partner.
    """
    calls = calls.select("conv_id", "turn", "call_id", "name", "arguments", "needs")
    results = results.select("conv_id", "call_id", "content")
    key = ["conv_id", "call_id"]
    placed = calls.join(call_levels(calls), key, "left")
    answered = results.select(key).distinct().withColumn("answered", F.lit(True))
    none = lambda kind: F.lit(None).cast(kind)
    texts = turns.select("conv_id", F.col("turn").cast("long"), none("int").alias("level"), none("string").alias("call_id"), F.lit(0).alias("part"),
                         "role", F.col("text").alias("content"), none("string").alias("name"), F.lit(True).alias("answered"))
    asked = placed.join(answered, key, "left").select("conv_id", F.col("turn").cast("long"), "level", "call_id", F.lit(1), F.lit("assistant"),
                                                      "arguments", "name", F.coalesce("answered", F.lit(False)))
    told = results.join(placed.select(*key, "turn", "level", F.coalesce("name", F.lit("")).alias("name")), key, "left").select(
        "conv_id", F.col("turn").cast("long"), "level", "call_id", F.lit(2), F.lit("tool"), "content", "name", F.lit(True))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return texts.union(asked).union(told).mapInArrow(
        _messages(schemas), f"conv_id {kind}, turn long, level int, call_id string, part int, message string, fault string")
