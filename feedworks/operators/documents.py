"""Document bodies (JSON text): typed parsing, leaf flattening, term matching, lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.json import field, is_object, parse_object, string_field, variant_type

PRODUCT_COLUMNS = ["name", "description", "status", "tags", "price", "quantity", "categories"]
TOKEN_SPLIT = r"[^\p{L}\p{Nd}]+"


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def product_fields(source: Column | str) -> list[Column]:
    """Product fields parsed from a JSON body; a missing or wrongly typed field is null.

    A body that is not a JSON object gives all fields null.
    """
    body = parse_object(source)
    price, quantity, categories = field(body, "price"), field(body, "quantity"), field(body, "categories")
    qt = variant_type(quantity)
    cat_items = F.try_variant_get(categories, "$", "array<variant>")
    return [
        *[string_field(body, f).alias(f) for f in ["name", "description", "status", "tags"]],
        F.when(_is_number(variant_type(price)), F.try_variant_get(price, "$", "double")).alias("price"),
        F.when(qt.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(quantity, "$", "int")).alias("quantity"),
        F.when(variant_type(categories).startswith("ARRAY"), F.transform(
            cat_items, lambda e: F.when(is_object(e), F.struct(string_field(e, "name").alias("name")))
        )).alias("categories"),
    ]


def number_field(source: Column | str, key: str) -> Column:
    """The number under ``key`` of a JSON body as a double; null when missing or not a number."""
    value = field(parse_object(source), key)
    return F.when(_is_number(variant_type(value)), F.try_variant_get(value, "$", "double"))


def school_fields(source: Column | str) -> list[Column]:
    """School fields parsed from a JSON body; a missing or wrongly typed field is null on its own.

    ``location`` must be two numbers, ``tags`` strings only, and ``rating`` a text of digits with
    at most one point between them.
    """
    body = parse_object(source)
    fees, rating = field(body, "fees"), string_field(body, "rating")
    items = lambda key: F.when(variant_type(field(body, key)).startswith("ARRAY"), F.try_variant_get(field(body, key), "$", "array<variant>"))
    typed = lambda key, test: F.coalesce(F.forall(items(key), lambda v: F.coalesce(test(variant_type(v)), F.lit(False))), F.lit(False))
    numbers = lambda i: F.when(typed("location", _is_number) & (F.size(items("location")) == 2),
                               F.try_variant_get(field(body, "location"), f"$[{i}]", "double"))
    return [
        *[string_field(body, f).alias(f) for f in ["name", "description", "street", "city", "state", "zip"]],
        numbers(0).alias("latitude"), numbers(1).alias("longitude"),
        F.when(_is_number(variant_type(fees)), F.try_variant_get(fees, "$", "double")).alias("fees"),
        F.when(typed("tags", lambda t: t == "STRING"), F.try_variant_get(field(body, "tags"), "$", "array<string>")).alias("tags"),
        F.when(rating.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), rating.cast("double")).alias("rating"),
    ]


def glob_regex(pattern: str) -> str:
    """A Java regex for a name pattern where ``*`` matches any run and all else is literal."""
    literal = lambda c: "\\" + c if c.isascii() and not c.isalnum() else c
    return r"(?s)\A" + "".join(".*" if c == "*" else literal(c) for c in pattern) + r"\z"


def document_leaves(docs: DataFrame, keys: list[str], body: str = "source") -> DataFrame:
    """One row per leaf of each JSON body: ``keys``, ``path``, ``leaf`` (variant), ``leaf_type``.

    Paths join object keys with ``.`` and mark array elements ``[i]``.  Each level is one
    explode of the containers found at the level above; the loop ends when no container is
    left, and every level is checkpointed so the plan never grows with the depth.
    """
    frontier = docs.select(*keys, F.lit("").alias("path"), F.try_parse_json(body).alias("v"))
    frontier = frontier.filter(F.col("v").isNotNull()).withColumn("t", variant_type("v")).checkpoint()
    leaves = []
    while True:
        is_container = F.col("t").startswith("OBJECT") | F.col("t").startswith("ARRAY")
        leaves.append(frontier.filter(~is_container))
        members = F.transform(F.map_entries(F.try_variant_get("v", "$", "map<string,variant>")), lambda e: F.struct(
            F.when(F.col("path") == "", e["key"]).otherwise(F.concat_ws(".", "path", e["key"])).alias("path"), e["value"].alias("v")))
        items = F.transform(F.try_variant_get("v", "$", "array<variant>"), lambda v, i: F.struct(
            F.concat("path", F.lit("["), i.cast("string"), F.lit("]")).alias("path"), v.alias("v")))
        found = frontier.filter(is_container).select(*keys, F.explode(F.when(F.col("t").startswith("OBJECT"), members).otherwise(items)).alias("c"))
        children = found.select(*keys, "c.path", "c.v")
        children = children.withColumn("t", variant_type("v")).checkpoint()
        if children.isEmpty():
            break
        frontier = children
    result = reduce(DataFrame.unionByName, leaves)
    return result.select(*keys, "path", F.col("v").alias("leaf"), F.col("t").alias("leaf_type"))


def term_matches(leaves: DataFrame, keys: list[str], terms: list[str]) -> DataFrame:
    """Per document, the sorted distinct terms equal to a token of any of its string leaves."""
    wanted = F.array(*[F.lit(t.lower()) for t in dict.fromkeys(terms)])
    strings = leaves.filter(F.col("leaf_type") == "STRING").select(
        *keys, F.split(F.lower(F.try_variant_get("leaf", "$", "string")), TOKEN_SPLIT).alias("tokens"))
    hits = strings.select(*keys, F.explode(F.array_intersect("tokens", wanted)).alias("term"))
    return hits.groupBy(*keys).agg(F.array_sort(F.collect_set("term")).alias("matched"))


def leaf_json(leaf: Column | str) -> Column:
    """The leaf as JSON text: strings quoted, ``null`` for JSON null."""
    return F.to_json(F.col(leaf) if isinstance(leaf, str) else leaf)


def glob_filter(col: str, pattern: str) -> Column:
    """Rows whose ``col`` matches the name pattern (``*`` is any run, all else literal)."""
    return F.col(col).rlike(glob_regex(pattern))


