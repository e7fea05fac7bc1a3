"""Side outputs the jobs promise: quarantines, orphan lists, replaced tables, stored documents."""

from pyspark.sql import functions as F

from feedworks.plans import city, feeds, staff
from feedworks.sinks.publish import read_tree
from feedworks.sinks.versioned import read_current


def test_ingest_lands_raw_and_quarantines_bad_dates(spark, sf001, tmp_path):
    root = str(tmp_path)
    typed = city.city_records_ingest(spark, sf001, out_root=root)
    raw = read_current(spark, f"{root}/raw")
    source = spark.read.parquet(f"{sf001}/city_reports.parquet")
    assert raw.count() == source.count()
    quarantined = read_current(spark, f"{root}/quarantine")
    n_typed = typed.count()
    assert n_typed + quarantined.count() == source.select("_id").distinct().count()
    city.city_records_ingest(spark, sf001, out_root=root)  # a rerun replaces, never appends
    assert read_current(spark, f"{root}/typed").count() == n_typed


def test_orphans_are_listed(spark, sf001, tmp_path):
    root = str(tmp_path)
    fixed = staff.staff_orphan_nulling(spark, sf001, out_root=root)
    orphans = read_current(spark, f"{root}/orphans")
    source = spark.read.parquet(f"{sf001}/staff.parquet")
    nulled_branch = source.filter(F.col("branch_id").isNotNull()).count() - fixed.filter(F.col("branch_id").isNotNull()).count()
    nulled_super = source.filter(F.col("super_id").isNotNull()).count() - fixed.filter(F.col("super_id").isNotNull()).count()
    got = {r["column"]: r["n"] for r in orphans.groupBy("column").agg(F.count("*").alias("n")).collect()}
    assert got.get("branch_id", 0) == nulled_branch and got.get("super_id", 0) == nulled_super


def test_keyed_load_quarantines_conflicts_and_reruns(spark, sf001, tmp_path):
    root = str(tmp_path)
    loaded = staff.staff_table_load(spark, sf001, out_root=root)
    n = loaded.count()
    assert loaded.select("emp_id").distinct().count() == n
    conflicts = read_current(spark, f"{root}/quarantine/staff").select("emp_id").distinct()
    assert loaded.join(conflicts, "emp_id").count() == 0
    assert staff.staff_table_load(spark, sf001, out_root=root).count() == n
    assert spark.read.parquet(f"{root}/branches").count() == spark.read.parquet(f"{sf001}/branches.parquet").count()


def test_feed_jobs_quarantine_and_store_documents(spark, sf001, tmp_path):
    root = str(tmp_path / "q")
    feeds.quote_feed_author_counts(spark, sf001, out_root=root)
    bad = read_current(spark, f"{root}/quarantine")
    assert set(bad.columns) == {"line_id", "export_file", "line_no", "line"}
    assert read_tree(spark, f"{root}/documents").select("branch").distinct().count() == 1
    root = str(tmp_path / "m")
    counts = feeds.motorcycle_feed_counts(spark, sf001, out_root=root)
    branches = {r[0] for r in read_tree(spark, f"{root}/documents").select("branch").distinct().collect()}
    assert branches == {"listing_year_counts", "listing_model_counts"}
    assert {r[0] for r in counts.select("kind").distinct().collect()} == {"year", "model"}


def test_feed_export_holds_each_listing_once(spark, sf001, tmp_path):
    back = feeds.listing_feed_export(spark, sf001, out_root=str(tmp_path))
    assert back.count() == back.select("line_id").distinct().count()


def test_listing_duplicates_on_invented_exports(spark, tmp_path):
    # made-up export lines: one listing in two files (and twice in one), one listing once
    a = '{"model": "2009\' Quenda", "price": "₪1,000", "all info": ["x"], "engine": null, "mileage": null, "gears": null, "color": null}'
    b = '{"model": "2010\' Varnok", "price": "₪2,000"}'
    lines = [(1, "motorcycles", "m_1.jl", 1, a), (2, "motorcycles", "m_1.jl", 2, a), (3, "motorcycles", "m_2.json", 1, "["),
             (4, "motorcycles", "m_2.json", 2, a + ","), (5, "motorcycles", "m_2.json", 3, b), (6, "motorcycles", "m_2.json", 4, "]")]
    spark.createDataFrame(lines, "line_id bigint, spider string, export_file string, line_no int, line string") \
        .write.parquet(str(tmp_path / "feed_lines.parquet"))
    rows = feeds.listing_feed_duplicates(spark, str(tmp_path)).collect()
    assert [(r["model"], r["n_copies"], r["n_files"], r["first_file"], r["last_file"]) for r in rows] == \
        [("2009' Quenda", 3, 2, "m_1.jl", "m_2.json")]


def test_quote_duplicates_on_invented_exports(spark, tmp_path):
    # made-up export lines: one quote in two files, an escaped and a raw copy of the same text
    q = '{"author": "Ada", "text": "\\u201cHi\\u201d"}'
    raw = '{"author": "Ada", "text": "“Hi”"}'
    lines = [(1, "quotes", "q_1.jl", 1, q), (2, "quotes", "q_2.jl", 1, raw), (3, "quotes", "q_2.jl", 2, '{"author": "Bo", "text": "x"}')]
    spark.createDataFrame(lines, "line_id bigint, spider string, export_file string, line_no int, line string") \
        .write.parquet(str(tmp_path / "feed_lines.parquet"))
    rows = feeds.quote_feed_duplicates(spark, str(tmp_path)).collect()
    assert [(r["author"], r["text"], r["n_copies"], r["n_files"]) for r in rows] == [("Ada", "“Hi”", 2, 2)]
