"""Panel operators on a small invented feed with suppressed, zero and missing cells."""

import pytest
from pyspark.sql import functions as F

from feedworks.operators.panel import (COUNTERS, DAY, active_records, chartable, latest_snapshot,
                                       metric_cells, suppressed_totals)
from feedworks.functions.cells import counter_value, is_chartable, parse_counter, report_date
from feedworks.plans import city

SCHEMA = ("_id bigint, City_Name string, City_Code string, Date string, Cumulative_verified_cases string, "
          "Cumulated_recovered string, Cumulated_deaths string, Cumulated_number_of_tests string, "
          "Cumulated_number_of_diagnostic_tests string, Cumulated_vaccinated string, fetched_at timestamp")

# (id, city, date, cases, deaths); other counters absent
ROWS = [
    (1, "A", "2021-01-01", "0", "0"),
    (2, "A", "2021-01-02", "<15", "0"),
    (3, "A", "2021-01-03", "20", "<15"),
    (4, "B", "2021-01-02", "30", "15"),
    (5, "C", "2021-01-02", "99", "0"),
    (6, "B", "2021-01-03", "40", None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("panel")
    rows = [(i, c, c, d, cases, None, deaths, None, None, None, None) for i, c, d, cases, deaths in ROWS]
    # an exact repeat, a late correction with a lower id than a later row, and a bad date
    rows.append(rows[0])
    rows.append((7, "C", "C", "2021-02-30", "5", None, "5", None, None, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/city_reports.parquet")
    return str(root)


def ids(df):
    return sorted(r["_id"] for r in df.select("_id").collect())


def reports(spark, tables):
    return spark.read.parquet(f"{tables}/city_reports.parquet")


def test_latest_snapshot_keeps_latest_day_only(spark, tables):
    assert ids(latest_snapshot(reports(spark, tables))) == [3, 6]


def test_latest_per_city_keeps_every_city(spark, tables):
    assert ids(city.city_latest_per_city(spark, tables)) == [3, 5, 6]


def test_first_per_city(spark, tables):
    assert ids(city.city_first_per_city(spark, tables)) == [1, 4, 5]


def test_run_starts(spark, tables):
    assert ids(city.city_run_starts(spark, tables)) == [1, 4, 5, 6, 7]


def test_totals_on_snapshot(spark, tables):
    totals = {r["metric"]: r for r in city.daily_city_report(spark, tables).collect()}
    assert (totals["Cumulative_verified_cases"]["total"], totals["Cumulative_verified_cases"]["n_suppressed"]) == (60, 0)
    assert (totals["Cumulated_deaths"]["total"], totals["Cumulated_deaths"]["n_suppressed"]) == (0, 1)
    assert totals["Cumulated_vaccinated"]["total"] == 0
    assert {r["last_update"] for r in totals.values()} == {"2021-01-03"}


def test_series_drop_a_day_when_any_metric_is_suppressed(spark, tables):
    kept = chartable(active_records(reports(spark, tables)), ["Cumulative_verified_cases", "Cumulated_deaths"])
    assert ids(kept) == [1, 4]


def test_metric_series_drop_only_that_metric(spark, tables):
    records = active_records(reports(spark, tables))
    cells = metric_cells(records, ["Cumulative_verified_cases", "Cumulated_deaths"], ["_id", "City_Code"])
    kept = cells.filter(is_chartable("cell"))
    by_metric = {}
    for r in kept.collect():
        by_metric.setdefault(r["metric"], []).append(r["_id"])
    assert sorted(by_metric["Cumulative_verified_cases"]) == [1, 3, 4, 6]
    assert sorted(by_metric["Cumulated_deaths"]) == [1, 2, 4]


def test_counter_cells_keep_three_states(spark):
    cells = ["12", "<15", " 12", "-3", "1.0", "", None, "12\n", "0"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [(r["v"], r["p"]["value"], r["p"]["suppressed"])
           for r in df.select(counter_value("c").alias("v"), parse_counter("c").alias("p")).collect()]
    assert got == [(12, 12, False), (None, None, True), (None, None, False), (None, None, False),
                   (None, None, False), (None, None, False), (None, None, False), (None, None, False),
                   (0, 0, False)]


def test_report_date_rejects_invalid_days(spark):
    df = spark.createDataFrame([("2021-02-28",), ("2021-02-29",), ("2020-02-29",), ("2021-2-3",), (None,)], "d string")
    got = [r[0] for r in df.select(report_date("d").cast("string")).collect()]
    assert got == ["2021-02-28", None, "2020-02-29", None, None]


def test_totals_of_empty_snapshot_are_zero(spark):
    empty = spark.createDataFrame([], SCHEMA).withColumn(DAY, F.lit(None).cast("date"))
    rows = suppressed_totals(empty).collect()
    assert [r["metric"] for r in rows] == COUNTERS
    assert {(r["total"], r["n_suppressed"]) for r in rows} == {(0, 0)}


def test_publish_keeps_other_branches(spark, tables, tmp_path):
    from feedworks.sinks.publish import publish_branches, read_tree, to_entries
    root = str(tmp_path / "tree")
    other = spark.createDataFrame([("x", 1)], "k string, v int")
    publish_branches(spark, to_entries(other, "other", "k", ["v"]), root)
    city.daily_city_report(spark, tables, publish_root=root)
    city.daily_city_report(spark, tables, publish_root=root)
    branches = {r["branch"]: r["n"] for r in read_tree(spark, root).groupBy("branch").agg(F.count("*").alias("n")).collect()}
    assert branches == {"other": 1, "cities": 2, "totals": 6}
