"""Property tests: results do not depend on partitioning, and cell parsing matches Python."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedworks.functions.cells import counter_value, is_suppressed
from feedworks.operators.ordering import with_positions

CELL_TEXT = st.one_of(st.none(), st.sampled_from(["<15", " <15", "0", "007", "-3", "1.0", "", " 12", "12 ", "٣"]),
                      st.from_regex(r"\A[0-9]{1,12}\Z"), st.text(max_size=6))


def python_value(cell):
    if cell is not None and cell and all("0" <= ch <= "9" for ch in cell):
        return int(cell)
    return None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(CELL_TEXT, min_size=1, max_size=40))
def test_counter_cells_match_python(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = sorted((r["i"], r["v"], r["s"]) for r in df.select(
        "i", counter_value("c").alias("v"), is_suppressed("c").alias("s")).collect())
    assert got == [(i, python_value(c), c == "<15") for i, c in enumerate(cells)]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.sampled_from(["a", "b", "hot", "hot", "hot"]), min_size=1, max_size=120),
       partitions=st.integers(min_value=1, max_value=7))
def test_positions_ignore_partitioning(spark, keys, partitions):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, o int").repartition(partitions)
    got = {(r["k"], r["o"]): r["position"] for r in with_positions(df, ["o"], by=["k"]).collect()}
    want = {(r["k"], r["o"]): r["p"] for r in df.select(
        "k", "o", (F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1).alias("p")).collect()}
    assert got == want


FEED_SCHEMA = ("_id bigint, City_Name string, City_Code string, Date string, Cumulative_verified_cases string, "
               "Cumulated_recovered string, Cumulated_deaths string, Cumulated_number_of_tests string, "
               "Cumulated_number_of_diagnostic_tests string, Cumulated_vaccinated string, fetched_at timestamp")


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(assignment=st.lists(st.integers(min_value=0, max_value=2), min_size=14, max_size=14),
       order=st.permutations([0, 1, 2]))
def test_stream_refresh_equals_batch_for_any_split(spark, tmp_path_factory, assignment, order):
    import datetime as dt

    from feedworks.plans import city
    from feedworks.streaming.refresh import refresh_city_report
    from tests.rows import spark_rows

    root = tmp_path_factory.mktemp("split")
    when = dt.datetime(2021, 1, 5)
    cells = ["5", "<15", None, "7", "", "12", "0"]
    # a small made-up feed: late corrections (higher _id, same city and day), repeats, a bad date
    rows = [(i, f"c{i % 3}", f"{i % 3}", f"2021-01-0{1 + i % 4}" if i != 13 else "2021-01-32",
             cells[i % 7], None, cells[(i + 3) % 7], None, None, cells[(i + 5) % 7], when) for i in range(13)]
    rows.append(rows[4])
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    files = [[r for r, a in zip(rows, assignment) if a == k] for k in range(3)]
    args = (str(root / "input" / "*"), feed.schema, str(root / "state"), str(root / "pub"), str(root / "ckpt"))
    got = None
    for k in order:  # files arrive in any order, with a restart after each
        spark.createDataFrame(files[k], FEED_SCHEMA).write.parquet(str(root / "input" / f"f{k}"))
        got = refresh_city_report(spark, *args)
    (root / "tables").mkdir()
    feed.write.parquet(str(root / "tables" / "city_reports.parquet"))
    assert spark_rows(got) == spark_rows(city.daily_city_report(spark, str(root / "tables")))
