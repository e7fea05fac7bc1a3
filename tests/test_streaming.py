"""Streams equal batch results, across a stop and restart from the checkpoint."""

import pytest
from pyspark.sql import functions as F

from feedworks.operators.panel import SOURCE_COLUMNS
from feedworks.plans import city
from feedworks.streaming.refresh import refresh_city_report
from feedworks.streaming.status_load import load_status_stream
from tests.rows import spark_rows


def _split(df, key, n, salt):
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(n))
    return [df.filter(bucket == i) for i in range(n)]


def test_refresh_equals_batch_report_after_restart(spark, sf001, tmp_path):
    reports = spark.read.parquet(f"{sf001}/city_reports.parquet").select(*SOURCE_COLUMNS)
    parts = _split(reports, "_id", 4, salt=3)
    root = str(tmp_path)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(f"{root}/input/f{i}")
    args = (f"{root}/input/*", reports.schema, f"{root}/state", f"{root}/published", f"{root}/ckpt")
    refresh_city_report(spark, *args, max_files_per_trigger=1)
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(f"{root}/input/f{i}")
    got = refresh_city_report(spark, *args)
    refresh_city_report(spark, *args)  # nothing new: the result stays the same
    assert spark_rows(got) == spark_rows(city.daily_city_report(spark, sf001))


def test_status_load_once_across_restart(spark, sf001, tmp_path):
    status = spark.read.parquet(f"{sf001}/travel_status.parquet")
    parts = _split(status, "status_id", 3, salt=5)
    root = str(tmp_path)
    parts[0].write.parquet(f"{root}/input/a")
    args = (f"{root}/input/*", status.schema, f"{root}/table", f"{root}/ckpt")
    load_status_stream(spark, *args)
    parts[1].write.parquet(f"{root}/input/b")
    parts[2].unionByName(parts[0]).write.parquet(f"{root}/input/c")  # some updates delivered again
    got = load_status_stream(spark, *args)
    assert spark_rows(got) == spark_rows(status.distinct())


def test_status_batch_written_once_when_retried(spark, sf001, tmp_path, monkeypatch):
    from feedworks.streaming import once

    status = spark.read.parquet(f"{sf001}/travel_status.parquet")
    root = str(tmp_path)
    status.write.parquet(f"{root}/input/a")
    args = (f"{root}/input/*", status.schema, f"{root}/table", f"{root}/ckpt", None)
    write = once.write_attempt

    def write_and_stop(*batch):
        write(*batch)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(once, "write_attempt", write_and_stop)
    with pytest.raises(Exception, match="stopped after the write"):
        load_status_stream(spark, *args)
    monkeypatch.setattr(once, "write_attempt", write)
    load_status_stream(spark, *args)  # the same batch retried
    status.write.parquet(f"{root}/input/b")  # every update delivered again later
    got = load_status_stream(spark, *args)
    assert spark_rows(got) == spark_rows(status.distinct())
    versions = once.VersionedStore(spark, f"{root}/table").complete_versions()
    assert [(n, spark.read.parquet(folder).count()) for n, folder in versions] == [(0, got.count()), (0, got.count()), (1, 0)]


def test_repeats_within_a_span_are_stored_once(spark, tmp_path):
    from feedworks.streaming.files import stream_files
    from feedworks.streaming.once import store_once

    root, schema = str(tmp_path), "id long, at timestamp"
    for k, day in enumerate(["2021-01-01", "2021-01-02", "2021-01-02"]):
        spark.sql(f"SELECT id, timestamp'{day}' AS at FROM range({k}, 5)").write.parquet(f"{root}/input/{k}")
        got = store_once(stream_files(spark, f"{root}/input/*", schema), "id", f"{root}/table", f"{root}/ckpt", ("at", "7 days"))
    assert sorted(r["id"] for r in got.collect()) == [0, 1, 2, 3, 4]


def test_only_large_months_are_dealt_to_several_tasks(spark, tmp_path, monkeypatch):
    from feedworks.streaming import refresh

    monkeypatch.setattr(refresh, "TASK_ROWS", 50)
    rows = spark.sql("""SELECT id AS _id, concat('c', id) AS City_Name, string(id) AS City_Code,
                        if(id < 5, '2021-01-01', '2021-02-01') AS Date, timestamp'2021-03-01' AS fetched_at FROM range(200)""")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit("1").alias(c) for c in SOURCE_COLUMNS])
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would join shares as small as these again
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        refresh.merge_into_state(spark, rows.where("_id % 2 = 0"), 0, str(tmp_path))
        refresh.merge_into_state(spark, rows, 1, str(tmp_path))
    finally:
        spark.conf.set(merging, before)
    files = lambda month: len(list(tmp_path.glob(f"v=000002-*/{refresh.PART}={month}/*.parquet")))
    assert files("2021-01") == 1 and 1 < files("2021-02") <= 6
    state = refresh.read_months(spark, refresh.current_months(spark, str(tmp_path)))
    assert sorted(r["_id"] for r in state.select("_id").collect()) == list(range(200))
