"""Delivery retries, keyed loads, envelopes, the paged source and CSV round trips."""

import pytest
from pyspark.sql import functions as F

from feedworks.sinks.delivery import FolderReceiver, deliver_rows
from feedworks.sinks.envelopes import envelope_pages, write_envelopes
from feedworks.sinks.tables import insert_new_keys
from feedworks.sources.envelopes import read_envelope
from feedworks.sources.paged import read_paged
from tests.rows import spark_rows


class FlakyReceiver:
    """Fails the first tries of every batch (a made-up unreliable receiver for the test)."""

    def __init__(self, root, failures, status=503):
        self.inner = FolderReceiver(root)
        self.failures = failures
        self.status = status
        self.seen = {}

    def __call__(self, key, rows):
        self.seen[key] = self.seen.get(key, 0) + 1
        if self.seen[key] <= self.failures:
            return self.status
        return self.inner(key, rows)


def _rows(spark, n=250):
    return spark.range(n).select(F.col("id"), (F.col("id") % 7).cast("string").alias("v")).repartition(3)


def test_delivery_retries_then_holds_each_row_once(spark, tmp_path):
    root = str(tmp_path / "receiver")
    df = _rows(spark)
    deliver_rows(df, FlakyReceiver(root, failures=2), batch_size=40, max_tries=3, wait_seconds=0)
    deliver_rows(df, FolderReceiver(root), batch_size=40, max_tries=1, wait_seconds=0)  # a re-run
    back = spark.read.schema("id bigint, v string").json(root)
    assert spark_rows(back) == spark_rows(df)


def test_delivery_fails_after_max_tries(spark, tmp_path):
    with pytest.raises(Exception):
        deliver_rows(_rows(spark, 10), FlakyReceiver(str(tmp_path / "r"), failures=5), batch_size=5,
                     max_tries=2, wait_seconds=0)


def test_insert_new_keys_is_rerunnable(spark, tmp_path):
    path = str(tmp_path / "t")
    df = _rows(spark, 20)
    insert_new_keys(spark, df, path, ["id"])
    again = insert_new_keys(spark, df, path, ["id"])
    assert again.count() == 20


@pytest.mark.parametrize("page_size,per_partition", [(7, 1), (50, 3), (1000, 2)])
def test_envelopes_and_paged_reader_round_trip(spark, tmp_path, page_size, per_partition):
    df = spark.createDataFrame(
        [(i % 37, f"name {i} 'q' שלום" if i % 5 else None, "<15" if i % 3 else "7") for i in range(120)],
        "_id bigint, name string, cell string")  # repeated ids on purpose
    root = str(tmp_path / f"pages{page_size}")
    write_envelopes(df, root, "_id", page_size, "test")
    assert spark_rows(read_envelope(spark, root, df.schema)) == spark_rows(df)
    envelope_pages(df, "_id", page_size, "test").write.partitionBy("offset").text(f"{root}-by-offset")
    paged = read_paged(spark, root + "-by-offset/offset={offset}", df.schema, pages_per_partition=per_partition)
    assert spark_rows(paged) == spark_rows(df)


def test_stored_envelopes_are_small(spark, tmp_path):
    df = spark.range(5000).select(F.col("id").alias("a_column_with_a_long_name"), F.lit(None).cast("string").alias("another_long_column_name"))
    write_envelopes(df, f"{tmp_path}/pages", "a_column_with_a_long_name", 1000, "test")
    assert sum(f.stat().st_size for f in (tmp_path / "pages").glob("part-*")) < 20 * 5000
    assert spark_rows(read_envelope(spark, f"{tmp_path}/pages", df.schema)) == spark_rows(df)


def test_conform_to_schema(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from feedworks.functions.types import conform_to_schema

    df = spark.createDataFrame([("m", ["a", "b"], "5", "x"), ("k", None, "5 cc", "y")],
                               "model string, `all info` array<string>, n string, extra string")
    target = StructType([StructField("model", StringType()), StructField("all_info", StringType()),
                         StructField("n", IntegerType()), StructField("color", StringType())])
    rows = sorted(tuple(r) for r in conform_to_schema(df, target).collect())
    assert rows == [("k", None, None, None), ("m", '["a","b"]', 5, None)]
