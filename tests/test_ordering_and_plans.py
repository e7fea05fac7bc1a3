"""Distributed positions equal a plain row_number; plans avoid cartesian products."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks.operators.ordering import with_positions, with_previous
from feedworks.operators.panel import latest_snapshot
from feedworks.plans import catalog, city, feeds, staff, status


def test_positions_match_row_number_with_a_hot_key(spark):
    df = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("k"),
        ((F.col("id") * 7919) % 5003).alias("o"))
    got = {(r["k"], r["o"]): r["position"] for r in with_positions(df, ["o"], by=["k"]).collect()}
    want = {(r["k"], r["o"]): r["p"] for r in df.select(
        "k", "o", (F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1).alias("p")).collect()}
    assert got == want


def test_global_positions_and_previous(spark):
    df = spark.range(1000).select(((F.col("id") * 37) % 1000).alias("o")).repartition(5)
    positioned = with_positions(df, ["o"])
    assert sorted((r["o"], r["position"]) for r in positioned.collect()) == [(i, i) for i in range(1000)]
    prev = {r["o"]: r["prev_o"] for r in with_previous(positioned, "position", ["o"]).collect()}
    assert prev[0] is None and all(prev[i] == i - 1 for i in range(1, 1000))


@pytest.mark.parametrize("job", [city.daily_city_report, city.vaccination_coverage_report,
                                 city.city_series_publish, staff.staff_manager_pairs,
                                 staff.staff_orphan_nulling, feeds.listing_price_range,
                                 catalog.catalog_docs_by_id, city.top_cities_by_cases])
def test_no_cartesian_product(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = city.city_rows_for_code(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(City_Code), EqualTo(City_Code,5000)]" in plan
    plan = city.report_day_shift(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Date:string>" in plan


def test_filters_run_before_rows_move(spark, sf001):
    snapshot = latest_snapshot(spark.read.parquet(f"{sf001}/city_reports.parquet"))
    assert re.search(r"\(Date#\d+ = scalar-subquery", snapshot._jdf.queryExecution().optimizedPlan().toString())
    plan = catalog.catalog_collections_union(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")
    plan = catalog.catalog_docs_by_id(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi")


def _plan_nodes(df):
    import json

    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


BOUNDED_INPUTS = ("TakeOrderedAndProjectExec", "CollectLimitExec", "GlobalLimitExec")
PASS_THROUGH = ("ProjectExec", "SortExec", "ShuffleExchangeExec", "WholeStageCodegenExec", "InputAdapter")


def _unbounded_global_windows(nodes):
    """Windows without a partition key whose input is not a limit or a per-partition count."""
    found = []
    for i, node in enumerate(nodes):
        if not node["class"].endswith("WindowExec") or node.get("partitionSpec"):
            continue
        j = i + 1
        while j < len(nodes) and nodes[j]["class"].split(".")[-1] in PASS_THROUGH:
            j += 1
        child = nodes[j]["class"].split(".")[-1] if j < len(nodes) else ""
        counts_per_partition = "Aggregate" in child and "_part" in json_text(nodes[j])
        if child not in BOUNDED_INPUTS and not counts_per_partition:
            found.append(child)
    return found


def json_text(node):
    import json

    return json.dumps(node.get("groupingExpressions", ""))


JVM_ONLY_JOBS = [city.daily_city_report, city.city_series_publish, city.city_metric_series_publish,
                 city.city_cases_graphs, city.city_run_starts, city.city_row_positions, city.city_series_one,
                 city.top_cities_by_cases, city.snapshot_json_rows, city.city_counter_quartiles,
                 staff.table_export_to_documents, staff.staff_duplicate_ids, feeds.listing_normalize,
                 feeds.feed_first_field, catalog.catalog_term_search, catalog.catalog_leaf_paths,
                 catalog.catalog_collections_union, status.destination_status_spells,
                 status.destination_status_changes, city.city_daily_increments]


@pytest.mark.parametrize("job", JVM_ONLY_JOBS, ids=[j.__name__ for j in JVM_ONLY_JOBS])
def test_plans_stay_distributed_and_jvm_side(spark, sf001, job):
    nodes = _plan_nodes(job(spark, sf001))
    classes = {n["class"].split(".")[-1] for n in nodes}
    assert not classes & {"CartesianProductExec", "BroadcastNestedLoopJoinExec"}
    assert not classes & {"BatchEvalPythonExec", "ArrowEvalPythonExec", "MapInPandasExec"}
    assert _unbounded_global_windows(nodes) == []


def test_window_check_flags_a_global_window(spark, sf001):
    df = spark.read.parquet(f"{sf001}/city_reports.parquet")
    flagged = df.withColumn("n", F.row_number().over(Window.orderBy("_id")))
    assert _unbounded_global_windows(_plan_nodes(flagged)) != []
