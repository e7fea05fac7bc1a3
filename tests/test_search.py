"""Ranked search, lookups by id and facets against plain Python and SQL over the same documents."""

import json
import math
import re

import pytest

from feedworks.operators.search import index_terms, ranked_matches
from feedworks.plans import catalog
from tests.rows import diff, duckdb_connection, duckdb_rows, spark_rows
from tests.test_documents import _current, _leaves


def _scores(docs, terms):
    """Relevance by counting every token of every document."""
    tokens = {}
    for key, source in docs.items():
        try:
            body = json.loads(source)
        except (TypeError, ValueError):
            body = None
        values = [v for _, v in _leaves(body) if isinstance(v, str)] if isinstance(body, dict) else []
        tokens[key] = [t for v in values for t in re.findall(r"[^\W_]+", v.lower())]
    mean = sum(map(len, tokens.values())) / len(tokens)
    scores = {}
    for term in {t.lower() for t in terms}:
        n = sum(term in t for t in tokens.values())
        for key, own in tokens.items():
            if f := own.count(term):
                weight = math.log(1 + (len(tokens) - n + 0.5) / (n + 0.5))
                scores[key] = scores.get(key, 0) + weight * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(own) / mean))
    return scores


def _found(df):
    return {tuple(r)[:-1]: r["score"] for r in df.collect()}


def test_scores_equal_a_full_count_and_come_from_the_index(spark, sf001, tmp_path):
    docs = {key: row["source"] for key, row in _current(spark, sf001).items()}
    root = str(tmp_path / "index")
    assert _found(catalog.catalog_ranked_search(spark, sf001, index_root=root)) == pytest.approx(_scores(docs, ["waterproof", "café"]))
    for terms in (["Waterproof", "waterproof"], ["steel", "the", "nowhere"], ["nowhere"]):
        later = catalog.search_catalog(spark, root, terms)
        assert _found(later) == pytest.approx(_scores(docs, terms))
        assert "catalog_docs" not in later._jdf.queryExecution().toString()


def test_index_of_odd_bodies(spark):
    bodies = ['{"a":"x \\"y\\" z\\n\\u00e9t\\u00e9","key":{"x":["X",1,{"b":"x:"}]}}', '["x"]', "x", None, "{}", '{"a":"x"} x', '{"k":"\\\\u0041 b\\\\"}']
    docs = spark.createDataFrame(list(enumerate(bodies)), "id int, source string")
    index = index_terms(docs, ["id"]).cache()
    assert {(r["id"], r["term"], r["occurrences"], r["tokens"]) for r in index.where("kind = 'posting'").collect()} == {
        (0, "x", 3, 6), (0, "y", 1, 6), (0, "z", 1, 6), (0, "été", 1, 6), (6, "u0041", 1, 2), (6, "b", 1, 2)}
    assert [tuple(r) for r in index.where("kind = 'corpus'").select("occurrences", "tokens").collect()] == [(7, 8)]
    assert ranked_matches(index_terms(docs.limit(0), ["id"]), ["id"], ["x"]).collect() == []


def _rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


def test_lookup_by_id_skips_most_of_the_store(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(40_000).selectExpr("id as change_id", "'products' as collection", "sha2(cast(id as string), 256) as doc_id", "1L as version",
                                   "'{}' as source", "timestamp'2021-01-01' as written_at").write.parquet(f"{folder}/catalog_docs.parquet")
    catalog.store_catalog_by_id(spark, folder, f"{folder}/store")
    wanted = [r["doc_id"] for r in spark.read.parquet(f"{folder}/catalog_docs.parquet").where("change_id in (7, 30000)").collect()]
    found = catalog.stored_documents(spark, f"{folder}/store", [*wanted, wanted[0], "missing"])
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(wanted)
    assert 2 <= _rows_scanned(found) <= 4_000
    assert catalog.stored_documents(spark, f"{folder}/store", []).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_facets_and_edges_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb_connection(tables)
    for job, sql in ((catalog.catalog_facet_counts, catalog.CATALOG_FACET_COUNTS_SQL), (catalog.catalog_edge_documents, catalog.CATALOG_EDGE_DOCUMENTS_SQL)):
        want, got = duckdb_rows(con, sql), spark_rows(job(spark, tables))
        assert got == want and got, diff(want, got)
