"""Document-store jobs over the change log: upsert, lookups, search, union, flattening, parsing.

The current documents are, per (collection, doc_id), the change with the highest version,
ties broken by the highest change_id; write times decide nothing.  The ``*_SQL`` constants
are reference SQL (DuckDB dialect) for the job of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.json import string_field
from feedworks.operators.documents import (document_leaves, glob_filter, leaf_json, number_field,
                                           product_fields, school_fields, term_matches)
from feedworks.operators.search import index_terms, ranked_matches
from feedworks.session import work_dir
from feedworks.sinks.documents import latest_by_key, upsert_documents
from feedworks.sinks.versioned import read_current, write_sorted, write_version
from feedworks.sources.tables import read_table

KEY = ["collection", "doc_id"]
ORDER = ["version", "change_id"]
CHANGE_COLUMNS = ["collection", "doc_id", "version", "source", "written_at", "change_id"]

_CURRENT = """cur AS (SELECT * FROM catalog_docs
  QUALIFY row_number() OVER (PARTITION BY collection, doc_id ORDER BY version DESC, change_id DESC) = 1)"""


def _typed(src: str, key: str, kind: str) -> str:
    path = f"$.{key}"
    if kind == "str":
        return f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN {src}->>'{path}' END"
    if kind == "double":
        return (f"CASE WHEN json_type({src}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract({src}, '{path}') AS DOUBLE) END")
    return (f"CASE WHEN json_type({src}, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({src}, '{path}') AS INTEGER) END")


def _product_sql(src: str) -> str:
    body = f"CASE WHEN json_valid({src}) AND json_type({src}) = 'OBJECT' THEN {src} END"
    return (", ".join(f"{_typed('b', f, 'str')} AS {f}" for f in ["name", "description", "status", "tags"])
            + f", {_typed('b', 'price', 'double')} AS price, {_typed('b', 'quantity', 'int')} AS quantity, "
            + "CASE WHEN json_type(b, '$.categories') = 'ARRAY' THEN list_transform("
            + "CAST(json_extract(b, '$.categories') AS JSON[]), "
            + "lambda e: CASE WHEN json_type(e) = 'OBJECT' THEN {'name': CASE WHEN json_type(e, '$.name') = 'VARCHAR' "
            + "THEN e->>'$.name' END} END) END AS categories"), body


_PRODUCT_COLS, _BODY = _product_sql("source")

CATALOG_UPSERT_SQL = f"WITH {_CURRENT}\nSELECT collection, doc_id, version, source, written_at, change_id FROM cur"

CATALOG_DOCS_BY_ID_SQL = f"""WITH {_CURRENT}
SELECT doc_id, collection, source FROM cur WHERE doc_id IN (SELECT doc_id FROM catalog_docs WHERE doc_id LIKE '%k')"""

CATALOG_DESCRIPTION_CONTAINS_SQL = f"""WITH {_CURRENT}
SELECT collection, doc_id FROM (SELECT collection, doc_id, {_BODY} AS b FROM cur)
WHERE contains({_typed('b', 'description', 'str')}, 'premium')"""

CATALOG_BODY_PARSE_SQL = f"""SELECT change_id, collection, doc_id, {_PRODUCT_COLS}
FROM (SELECT *, {_BODY} AS b FROM catalog_docs)"""

CATALOG_COLLECTIONS_UNION_SQL = f"""WITH {_CURRENT}
SELECT collection, doc_id, {_PRODUCT_COLS}
FROM (SELECT *, {_BODY} AS b FROM cur) WHERE collection LIKE 'products%'"""


CATALOG_VERSION_GAPS_SQL = """WITH per AS (
  SELECT collection, doc_id, version, count(DISTINCT source) AS bodies FROM catalog_docs
  GROUP BY collection, doc_id, version),
doc AS (SELECT collection, doc_id, count(*) AS n_versions, max(version) AS max_version,
               list_sort(list(version) FILTER (WHERE bodies > 1)) AS conflicting_versions
        FROM per GROUP BY collection, doc_id)
SELECT collection, doc_id, n_versions, max_version, max_version - n_versions AS n_missing,
       coalesce(conflicting_versions, []) AS conflicting_versions
FROM doc WHERE max_version <> n_versions OR len(coalesce(conflicting_versions, [])) > 0"""


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_docs")


def current_documents(changes: DataFrame) -> DataFrame:
    """The newest version of each document (partial aggregation per key, no global sort)."""
    return latest_by_key(changes.select(*CHANGE_COLUMNS), KEY, ORDER)


def catalog_upsert(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Apply the change log to the store as a new version and return the current documents.

    Applying it again, or to an earlier result as the base, gives the same documents.
    """
    root = store_root or work_dir(spark, "catalog_upsert")
    return upsert_documents(spark, _changes(spark, tables_dir).select(*CHANGE_COLUMNS), root, KEY, ORDER)


def catalog_docs_by_id(spark: SparkSession, tables_dir: str, ids: list[str] | DataFrame | None = None) -> DataFrame:
    """Current bodies of the requested ids (by default every id ending in ``k``)."""
    changes = _changes(spark, tables_dir)
    if ids is None:
        wanted = changes.select("doc_id").filter(F.col("doc_id").endswith("k"))
    elif isinstance(ids, DataFrame):
        wanted = ids.select("doc_id")
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "doc_id string")
    asked = changes.join(wanted.distinct(), "doc_id", "left_semi")  # before the versions are compared, so few bodies move
    return current_documents(asked).select("doc_id", "collection", "source")


def catalog_term_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Current documents where a term equals a token of any string value, nested ones included."""
    terms = terms or ["waterproof", "café"]
    leaves = document_leaves(current_documents(_changes(spark, tables_dir)), KEY)
    return term_matches(leaves, KEY, terms)


def index_catalog(spark: SparkSession, tables_dir: str, index_root: str) -> None:
    """Store the search index of the current documents as a new version."""
    current = current_documents(_changes(spark, tables_dir))
    write_sorted(spark, index_terms(current, KEY), index_root, ["term", *KEY], "term", partition_by=["kind"])


def search_catalog(spark: SparkSession, index_root: str, terms: list[str]) -> DataFrame:
    """Documents that hold any of ``terms`` with their relevance, from the stored index alone."""
    return ranked_matches(read_current(spark, index_root), KEY, terms)


def catalog_ranked_search(spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
                          index_root: str | None = None) -> DataFrame:
    """Index the current documents, then score those that hold any of the terms."""
    root = index_root or work_dir(spark, "catalog_index")
    index_catalog(spark, tables_dir, root)
    return search_catalog(spark, root, terms or ["waterproof", "café"])


def store_catalog_by_id(spark: SparkSession, tables_dir: str, store_root: str) -> None:
    """Store the current documents in the order of their ids, for lookups that read little."""
    write_sorted(spark, current_documents(_changes(spark, tables_dir)), store_root, ["doc_id", "collection"], "doc_id")


def stored_documents(spark: SparkSession, store_root: str, ids: list[str]) -> DataFrame:
    """Current bodies of the documents with these ids; the scan skips what cannot hold them."""
    wanted = F.col("doc_id").isin(list(dict.fromkeys(ids)))
    return read_current(spark, store_root).where(wanted).select("doc_id", "collection", "source")


CATALOG_EDGE_DOCUMENTS_SQL = f"""WITH {_CURRENT}
SELECT doc_id, collection, source FROM cur
WHERE doc_id IN (SELECT min(doc_id) FROM catalog_docs GROUP BY collection UNION SELECT max(doc_id) FROM catalog_docs GROUP BY collection)"""


def catalog_edge_documents(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The documents whose ids come first and last in any collection, looked up in a store kept by id."""
    root = store_root or work_dir(spark, "catalog_by_id")
    store_catalog_by_id(spark, tables_dir, root)
    edges = read_current(spark, root).groupBy("collection").agg(F.min("doc_id"), F.max("doc_id")).collect()
    return stored_documents(spark, root, [i for _, *ends in edges for i in ends])


CATALOG_FACET_COUNTS_SQL = f"""WITH {_CURRENT},
doc AS (SELECT doc_id, b, {_typed("b", "price", "double")} AS price,
               CASE WHEN json_type(b, '$.quantity') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(b->>'$.quantity' AS DOUBLE) END AS quantity
        FROM (SELECT doc_id, {_BODY} AS b FROM cur WHERE collection = 'products')),
facets AS (
  SELECT doc_id, 'status' AS facet, {_typed("b", "status", "str")} AS value FROM doc
  UNION ALL SELECT doc_id, 'tag', unnest(string_split({_typed("b", "tags", "str")}, ',')) FROM doc
  UNION ALL SELECT doc_id, 'category', CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e->>'$.name' END
            FROM (SELECT doc_id, unnest(CAST(json_extract(b, '$.categories') AS JSON[])) AS e FROM doc WHERE json_type(b, '$.categories') = 'ARRAY')),
once AS (SELECT DISTINCT doc_id, facet, lower(regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS value FROM facets)
SELECT facet, value, count(*) AS n_products, count(*) FILTER (WHERE quantity > 0) AS n_in_stock, min(price) AS min_price, max(price) AS max_price
FROM once JOIN doc USING (doc_id) WHERE value <> '' GROUP BY facet, value"""


def catalog_facet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, tag and status of the current products: how many there are, how many in stock, and their prices.

    Each body is parsed once, and a product gives one row for each different value, which combine before the shuffle.
    """
    products = current_documents(_changes(spark, tables_dir).where("collection = 'products'"))
    typed = products.select(F.explode_outer(F.array(F.struct(*product_fields("source"), number_field("source", "quantity").alias("stock")))).alias("p"))
    clean = lambda values: F.array_distinct(F.transform(values, lambda v: F.lower(F.regexp_replace(v, r"\A\s+|\s+\z", ""))))
    facets = {"category": F.transform("p.categories", lambda c: c["name"]), "tag": F.split("p.tags", ","), "status": F.array("p.status")}

    def named(facet: str, found: Column) -> Column:
        return F.transform(F.coalesce(clean(found), F.array().cast("array<string>")),
                           lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))

    values = F.flatten(F.array(*[named(facet, found) for facet, found in facets.items()]))
    rows = typed.select(F.explode(values).alias("v"), "p.price", "p.stock").select("v.*", "price", "stock").where("length(value) > 0")
    return rows.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n_products"), F.count_if(F.col("stock") > 0).alias("n_in_stock"),
                                              F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def catalog_collections_union(spark: SparkSession, tables_dir: str, pattern: str = "products*") -> DataFrame:
    """Current documents of every collection matching ``pattern``, parsed as products."""
    chosen = _changes(spark, tables_dir).filter(glob_filter("collection", pattern))
    return current_documents(chosen).select(*KEY, *product_fields("source"))


def catalog_leaf_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every leaf of every current body as (path, JSON value)."""
    leaves = document_leaves(current_documents(_changes(spark, tables_dir)), KEY)
    return leaves.select(*KEY, "path", leaf_json("leaf").alias("value"))


def catalog_body_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change-log body parsed under the product schema."""
    return _changes(spark, tables_dir).select("change_id", *KEY, *product_fields("source"))


def catalog_description_contains(spark: SparkSession, tables_dir: str, text: str = "premium") -> DataFrame:
    """Current documents whose description string contains ``text`` (case-sensitive)."""
    current = current_documents(_changes(spark, tables_dir))
    description = string_field(F.try_parse_json("source"), "description")
    return current.filter(F.coalesce(description.contains(text), F.lit(False))).select(*KEY)



def catalog_version_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose version numbers skip some (1..max not all present) or repeat one with a
    different body: what a retried or lost write leaves in the change log.

    Two aggregates with map-side combining: per (document, version), then per document; a
    document's row carries only its conflicting version numbers.
    """
    per_version = _changes(spark, tables_dir).groupBy(*KEY, "version").agg(
        F.count_distinct("source").alias("bodies"))
    per_doc = per_version.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_versions"), F.max("version").alias("max_version"),
        F.array_sort(F.collect_list(F.when(F.col("bodies") > 1, F.col("version")))).alias("conflicting_versions"))
    flagged = (F.col("max_version") != F.col("n_versions")) | (F.size("conflicting_versions") > 0)
    return per_doc.filter(flagged).select(
        *KEY, "n_versions", "max_version", (F.col("max_version") - F.col("n_versions")).alias("n_missing"),
        "conflicting_versions")


_SCHOOL_TEXTS = ["name", "description", "street", "city", "state", "zip"]
_LOCATION = """CASE WHEN json_type(b, '$.location') = 'ARRAY' AND json_array_length(b, '$.location') = 2
  AND json_type(b, '$.location[0]') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(b, '$.location[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  THEN CAST(json_extract(b, '$.location[{}]') AS DOUBLE) END"""

SCHOOL_DIRECTORY_LOAD_SQL = f"""WITH {_CURRENT}
SELECT doc_id, {", ".join(_typed("b", f, "str") + " AS " + f for f in _SCHOOL_TEXTS)},
  {_LOCATION.format(0)} AS latitude, {_LOCATION.format(1)} AS longitude, {_typed("b", "fees", "double")} AS fees,
  CASE WHEN json_type(b, '$.tags') = 'ARRAY' AND len(list_filter(CAST(json_extract(b, '$.tags') AS JSON[]), lambda t: json_type(t) <> 'VARCHAR')) = 0
       THEN CAST(json_extract(b, '$.tags') AS VARCHAR[]) END AS tags,
  CASE WHEN regexp_full_match({_typed("b", "rating", "str")}, '[0-9]+([.][0-9]+)?') THEN CAST(b->>'$.rating' AS DOUBLE) END AS rating
FROM (SELECT doc_id, {_BODY} AS b FROM cur WHERE collection = 'schools')"""


def school_directory_load(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the current school documents into a typed directory table and return it."""
    root = out_root or work_dir(spark, "school_directory_load")
    current = current_documents(_changes(spark, tables_dir).where("collection = 'schools'"))
    return write_version(spark, current.select("doc_id", *school_fields("source")), root)
