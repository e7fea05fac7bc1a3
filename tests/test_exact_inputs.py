"""Odd inputs that must neither lose nor repeat anything.  All rows are made up for the tests."""

import json

from pyspark.sql import functions as F

from feedworks.functions.json import parse_object
from feedworks.operators.documents import document_leaves, glob_filter
from feedworks.plans.feeds import normalize_listings
from feedworks.plans.staff import keyed_load
from feedworks.sinks.delivery import FolderReceiver, deliver_rows
from feedworks.streaming.status_load import load_status_stream


def test_only_a_single_json_object_parses(spark):
    good = ['{"a":1}', ' {"a": "}{"} ', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},', '{"a":1},{"b":2}', '{"a":1},"b":2', "[1]", "1", "", '{"a":1', None]
    df = spark.createDataFrame([(t,) for t in good + bad], "text string")
    parsed = [r[0] for r in df.where(parse_object("text").isNotNull()).collect()]
    assert sorted(parsed) == sorted(good)


def test_a_leaf_below_seventy_levels_is_found(spark):
    body = '{"a":' * 70 + '"deep"' + "}" * 70
    rows = document_leaves(spark.createDataFrame([("d", body)], "doc_id string, source string"), ["doc_id"]).collect()
    assert [r["path"] for r in rows] == [".".join("a" * 70)]


def test_a_star_matches_line_breaks_and_all_else_is_literal(spark):
    df = spark.createDataFrame([("a\nb",), ("a.\\Eb",), ("axb",)], "name string")
    assert df.where(glob_filter("name", "a*b")).count() == 3
    assert [r[0] for r in df.where(glob_filter("name", "a.\\E*")).collect()] == ["a.\\Eb"]


def test_listing_parts_are_read_on_their_own(spark):
    df = spark.createDataFrame([(1, "2009'", "₪1,000", "", "", " ", " ")],
                               "line_id long, model string, price string, engine string, mileage string, gears string, color string")
    row = normalize_listings(df).first()
    assert (row["year"], row["make"], row["price"], row["gears"], row["color"]) == (2009, None, 1000, None, None)


def test_a_changed_row_goes_to_quarantine(spark, tmp_path):
    load = lambda rows, q: keyed_load(spark, spark.createDataFrame(rows, "id long, name string"), "id", f"{tmp_path}/t", f"{tmp_path}/{q}")
    load([(1, "a"), (2, None)], "q1")
    assert sorted(load([(1, "b"), (2, None), (3, "c")], "q2").collect()) == [(1, "a"), (2, None), (3, "c")]
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/q2").collect() == [(1, "b")]


def test_a_new_run_with_other_partitions_delivers_nothing_twice(spark, tmp_path):
    rows = spark.range(40).select("id", F.concat(F.lit("n"), "id").alias("name"))
    for partitions in (4, 3):
        deliver_rows(rows.repartition(partitions), FolderReceiver(f"file://{tmp_path}"), batch_size=7)
    got = [json.loads(line)["id"] for file in tmp_path.glob("*.json") for line in file.read_text().splitlines()]
    assert sorted(got) == list(range(40))


def test_a_crashed_batch_neither_blocks_nor_repeats(spark, tmp_path):
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "status_id long, name string")
    table = f"{tmp_path}/table"
    batch.write.parquet(f"{table}/v=000000-crashed")
    (tmp_path / "table/v=000000-crashed/_SUCCESS").unlink()
    for delivery in ("a", "a", "b"):  # the first again changes nothing, the second holds the same updates
        batch.write.mode("ignore").parquet(f"{tmp_path}/input/{delivery}")
        stored = load_status_stream(spark, f"{tmp_path}/input/*", batch.schema, table, f"{tmp_path}/checkpoint")
        assert sorted(stored.collect()) == [(1, "a"), (2, "b")]
