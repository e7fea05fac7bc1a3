"""Schema-driven casts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, MapType, StringType,
                               StructType, TimestampNTZType, TimestampType)

KEPT_TYPES = (TimestampType, TimestampNTZType, LongType, IntegerType, DoubleType)


def normalize_types(df: DataFrame) -> DataFrame:
    """Keep timestamp, bigint, int and double columns; cast every other column to text.

    Dates become ``YYYY-MM-DD``; doubles are never narrowed.
    """
    return df.select(*[
        F.col(f.name) if isinstance(f.dataType, KEPT_TYPES) else F.col(f.name).cast("string").alias(f.name)
        for f in df.schema.fields])


def conform_to_schema(df: DataFrame, schema: StructType, space_matches_underscore: bool = True) -> DataFrame:
    """One ``select`` that shapes ``df`` to ``schema`` for loading into a table.

    Columns match by exact name, else (optionally) with ``_`` in the target standing for a
    space in the source; a missing column becomes a typed null; extra columns are dropped.
    Arrays and structs bound for a text column are JSON-encoded rather than lost; a value that
    does not convert to the target type becomes null instead of failing the load.
    """
    by_name = {f.name: f for f in df.schema.fields}
    out = []
    for target in schema.fields:
        source = by_name.get(target.name)
        if source is None and space_matches_underscore:
            source = by_name.get(target.name.replace("_", " "))
        if source is None:
            out.append(F.lit(None).cast(target.dataType).alias(target.name))
        elif isinstance(target.dataType, StringType) and isinstance(source.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(F.col(f"`{source.name}`")).alias(target.name))
        else:
            out.append(F.col(f"`{source.name}`").try_cast(target.dataType).alias(target.name))
    return df.select(*out)
