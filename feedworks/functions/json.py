"""JSON helpers over variant values: type checks, typed field access, first fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_path(key: str) -> str:
    """A variant path selecting one object key (keys may hold spaces)."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def variant_type(v) -> Column:
    """Type name of a variant value: OBJECT..., ARRAY..., STRING, BIGINT, VOID (JSON null), ..."""
    return F.schema_of_variant(_col(v))


def is_object(v) -> Column:
    """True when the variant holds a JSON object (false for null, arrays and scalars)."""
    return F.coalesce(variant_type(v).startswith("OBJECT"), F.lit(False))


def parse_object(text) -> Column:
    """The variant of a text that is exactly one JSON object, else null.

    The parser stops at the end of the first value, so the text is also tried inside an array and
    as a member: a second value or stray text after the object breaks at least one of them.  An
    object that repeats a key is ambiguous and counts as not parsed.
    """
    text = _col(text)
    body = F.try_parse_json(text)
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull())
    return F.when(is_object(body) & alone, body)


def field(v, key: str) -> Column:
    """The raw variant under ``key`` (null when missing)."""
    return F.try_variant_get(_col(v), key_path(key), "variant")


def string_field(v, key: str) -> Column:
    """The decoded string under ``key``; null when missing, JSON null or not a string."""
    value = field(v, key)
    return F.when(variant_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def string_array_field(v, key: str) -> Column:
    """The array under ``key`` as array<string>; null when missing or not an array."""
    value = field(v, key)
    return F.when(variant_type(value).startswith("ARRAY"), F.try_variant_get(value, "$", "array<string>"))


def json_text(v) -> Column:
    """Decoded text for a string, compact JSON for anything else, null for JSON null."""
    v = _col(v)
    t = variant_type(v)
    return (F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .when(t == "VOID", F.lit(None).cast("string"))
            .otherwise(F.to_json(v)))
