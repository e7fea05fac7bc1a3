"""Sources that fetch only what is asked for: a growing paged feed, and filtered country reports."""

import json
import os

from pyspark.sql import functions as F

from feedworks.sinks.envelopes import envelope_pages, write_page_files
from feedworks.sources.paged import MOST_PARTITIONS, PagedJsonReader, read_paged
from feedworks.sources.reports import country_reports
from feedworks.streaming.once import sync_feed
from tests.rows import spark_rows

SCHEMA = "_id long, name string, at timestamp"


def _serve(folder, records, limit):
    """Pages of made-up records as files, and the counts beside them."""
    for offset in range(0, len(records), limit):
        (folder / f"{offset}.json").write_text(json.dumps({"result": {"limit": limit, "records": records[offset:offset + limit]}}))
    (folder / "count.json").write_text(json.dumps({"result": {"limit": limit, "total": len(records)}}))


def _sync(spark, folder, state):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sync_feed(spark, f"{folder}/{{offset}}.json", f"{folder}/count.json", schema, "_id", f"{state}/table", f"{state}/checkpoint")


def test_a_long_feed_has_no_more_partitions_but_longer_ones():
    reader = PagedJsonReader({"url": "file:///made-up/{offset}"}, None)
    for total in (1, 2_000, 2_001, 120_000_001):
        parts = reader.split(500, 0, total)
        assert len(parts) <= MOST_PARTITIONS
        assert [o for p in parts for o in p.offsets] == list(range(0, total, 500))


def test_feed_goes_on_where_it_ended(spark, tmp_path):
    records = [{"_id": k // 2, "name": f" é{k // 2}" if k % 3 else None, "at": "2021-01-01T00:00:00.000001+00:00"} for k in range(60)]
    records = [records[k // 2 * 2] for k in range(60)]  # every record comes twice in a row
    for run, (n, limit, first_page) in enumerate([(25, 10, 0), (25, 10, 20), (60, 10, 20), (60, 7, 56)]):
        folder = tmp_path / f"run{run}"
        folder.mkdir()
        _serve(folder, records[:n], limit)
        for page in range(0, first_page, limit):  # a page that an earlier run has stored must not be fetched again
            (folder / f"{page}.json").write_text("gone")
        got = _sync(spark, folder, tmp_path)
        assert sorted(r["_id"] for r in got.collect()) == list(range((n + 1) // 2))
    want = {r["_id"]: r["name"] for r in records}
    assert {r["_id"]: r["name"] for r in got.collect()} == want


def _pages(spark, folder):
    """Four pages of made-up reports, ten days each, and their index."""
    rows = [(k, 0, [" Peru", "chad ", "MALI", None][k % 4 if k < 30 else 3], 86_400_000 * k if k != 5 else None, k, None, 1, 2, 0.5) for k in range(40)]
    names = "response_id long, position int, Country_Region string, Last_Update long, Confirmed long, Deaths long, Recovered long, Active long, Mortality_Rate double"
    reports = spark.createDataFrame(rows, names).withColumn("region", F.upper(F.trim("Country_Region"))).withColumn("page", F.expr("int(response_id div 10)"))
    reports.write.partitionBy("page").parquet(f"{folder}/pages")
    reports.groupBy("page").agg(F.min("Last_Update").alias("first"), F.max("Last_Update").alias("last"), F.collect_set("region").alias("regions")).write.parquet(f"{folder}/pages/index")
    return f"{folder}/pages", reports


def test_reports_are_filtered_at_the_source(spark, tmp_path):
    root, reports = _pages(spark, tmp_path)
    ids = lambda df: sorted(r["response_id"] for r in df.collect())
    assert ids(country_reports(spark, root, None)) == [k for k in range(40) if k != 5]
    assert spark_rows(country_reports(spark, root, None)) == spark_rows(reports.drop("region", "page").where("Last_Update is not null"))
    assert ids(country_reports(spark, root, "1970-01-13", "1970-01-15")) == [12, 13, 14]
    assert ids(country_reports(spark, root, None, region=" Mali ")) == [k for k in range(30) if k % 4 == 2]
    assert ids(country_reports(spark, root, "2000-01-01")) == []
    few = country_reports(spark, root, "1970-01-13", "1970-01-15", "chad", ["Confirmed", "Deaths"])
    assert [tuple(r) for r in few.collect()] == [(13, 0, 13, None)]
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan and "Last_Update >=" not in plan, plan
    assert few.rdd.getNumPartitions() == 1


def test_pages_that_cannot_match_are_not_fetched(spark, tmp_path):
    root, _ = _pages(spark, tmp_path)
    for page in (0, 2, 3):
        for file in (tmp_path / "pages" / f"page={page}").glob("*.parquet"):
            file.write_bytes(b"unreadable")
    assert country_reports(spark, root, "1970-01-13", "1970-01-15").count() == 3


def test_pages_are_written_as_one_file_each_and_read_back_whole(spark, tmp_path):
    rows = [(i, f"שם {i % 7}") for i in range(23)]
    pages = envelope_pages(spark.createDataFrame(rows, "id long, name string"), "id", 5, "made_up")
    write_page_files(pages, f"file://{tmp_path}/pages")
    assert sorted(os.listdir(tmp_path / "pages")) == sorted(f"offset={o}" for o in range(0, 23, 5))
    assert all((tmp_path / "pages" / name).is_file() for name in os.listdir(tmp_path / "pages"))
    found = read_paged(spark, f"file://{tmp_path}/pages/offset={{offset}}", "id long, name string")
    assert sorted(map(tuple, found.collect())) == rows
