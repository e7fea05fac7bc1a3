"""Jobs over the whole history of the city panel: forecasts, past daily reports, national curves.

The ``*_SQL`` constants are reference SQL (DuckDB dialect) for the job of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.cells import counter_value, is_suppressed, share
from feedworks.operators.panel import COUNTERS, DAY, day_records, latest_day, metric_cells, with_report_day
from feedworks.operators.summaries import merged_quartiles, value_summaries
from feedworks.plans.city import RECORDS_SQL, number_sql
from feedworks.session import work_dir
from feedworks.sinks.documents import upsert_documents
from feedworks.sinks.publish import publish_branches, to_entries
from feedworks.sinks.versioned import read_current
from feedworks.sources.tables import read_table

#: Columns of the national curves and the counters they add up.
CURVES = {"cases": "Cumulative_verified_cases", "deaths": "Cumulated_deaths", "vaccinated": "Cumulated_vaccinated"}

CITY_CASE_FORECAST_SQL = f"""WITH {RECORDS_SQL},
points AS (SELECT City_Code, d - (SELECT max(d) FROM valid) AS x, {number_sql('Cumulative_verified_cases')} AS y
           FROM rec WHERE d > (SELECT max(d) FROM valid) - 14)
SELECT City_Code, CAST(count(*) AS INTEGER) AS n_days, (SELECT max(d) FROM valid) + 7 AS forecast_date,
       regr_intercept(y, x) + 7 * regr_slope(y, x) AS forecast
FROM points WHERE y IS NOT NULL GROUP BY City_Code HAVING count(*) > 1"""

CITY_REPORT_HISTORY_SQL = f"""WITH {RECORDS_SQL},
first AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY City_Code, d ORDER BY _id) = 1)
""" + "\nUNION ALL\n".join(
    f"""SELECT r.d AS report_date, '{c}' AS metric, count(*) AS n_cities,
  CAST(coalesce(sum({number_sql('r.' + c)}), 0) AS BIGINT) AS total, count(*) FILTER (WHERE r.{c} = '<15') AS n_suppressed,
  CAST(coalesce(sum({number_sql('f.' + c)}), 0) AS BIGINT) AS first_total
FROM rec r JOIN first f ON r.d = f.d AND r.City_Code IS NOT DISTINCT FROM f.City_Code GROUP BY r.d""" for c in COUNTERS)

NATIONAL_CURVES_SQL = f"""WITH {RECORDS_SQL},
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM valid),
cells AS (""" + " UNION ALL ".join(
    f"SELECT '{k}' AS curve, City_Code, d, {number_sql(c)} AS v FROM rec WHERE {number_sql(c)} IS NOT NULL" for k, c in CURVES.items()) + """),
known AS (SELECT day, curve, City_Code, arg_max(v, d) AS v FROM days JOIN cells ON d <= day GROUP BY day, curve, City_Code),
sums AS (SELECT day, """ + ", ".join(
    f"CAST(coalesce(sum(v) FILTER (WHERE curve = '{k}'), 0) AS BIGINT) AS {k}" for k in CURVES) + """
  FROM days LEFT JOIN known USING (day) GROUP BY day)
SELECT *, CASE WHEN cases <> 0 THEN deaths / cases::DOUBLE END AS deadliness FROM sums"""

CITY_FORECAST_BACKTEST_SQL = f"""WITH {RECORDS_SQL},
points AS (SELECT City_Code, CAST(d AS DATE) AS d, date_diff('day', DATE '2000-01-01', CAST(d AS DATE)) AS x,
                  {number_sql('Cumulative_verified_cases')} AS y FROM rec),
tested AS (SELECT b.City_Code, b.y, regr_intercept(a.y, a.x - b.x) AS forecast
           FROM points a JOIN points b ON a.City_Code IS NOT DISTINCT FROM b.City_Code AND a.x BETWEEN b.x - 20 AND b.x - 7
           WHERE a.y IS NOT NULL AND b.y IS NOT NULL GROUP BY b.City_Code, b.x, b.y HAVING count(*) > 1),
errors AS (SELECT City_Code, CASE WHEN abs(forecast - y) < 0.000001 THEN 0 ELSE forecast - y END AS e FROM tested)
SELECT City_Code, count(*) AS n_forecasts, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM errors GROUP BY City_Code"""


def _valid_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_report_day(read_table(spark, tables_dir, "city_reports"))


def city_case_forecast(spark: SparkSession, tables_dir: str, window: int = 14, ahead: int = 7) -> DataFrame:
    """Each city's verified cases ``ahead`` days after the last report day, on the least-squares
    line through its numeric records of the last ``window`` days; a city needs two of them."""
    valid = _valid_reports(spark, tables_dir)
    last = latest_day(valid)
    records = day_records(valid.filter(F.col(DAY) > F.date_sub(last, window)))
    points = records.select("City_Code", F.date_diff(F.col(DAY), last).alias("x"), counter_value("Cumulative_verified_cases").alias("y"))
    lines = points.filter("y is not null").groupBy("City_Code").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("level"))
    return lines.filter("n_days > 1").select(
        "City_Code", "n_days", F.date_add(last, ahead).alias("forecast_date"), (F.col("level") + ahead * F.col("slope")).alias("forecast"))


def city_forecast_backtest(spark: SparkSession, tables_dir: str, window: int = 14, ahead: int = 7) -> DataFrame:
    """How far off the forecast would have been in the past, for each city.

    Each numeric record is compared with the line through those of the ``window`` days that ended ``ahead`` days
    before it.  The line follows from five whole-number sums, which slide along a city's days (one row each).
    """
    records = day_records(_valid_reports(spark, tables_dir))
    points = records.select("City_Code", F.unix_date(DAY).cast("long").alias("x"), counter_value("Cumulative_verified_cases").alias("y")).where("y is not null")
    earlier = Window.partitionBy("City_Code").orderBy("x").rangeBetween(1 - ahead - window, -ahead)
    first_day = F.min("x").over(Window.partitionBy("City_Code"))
    placed = points.withColumn("x", F.col("x") - first_day)  # small numbers keep the sums exact
    sums = placed.select("City_Code", "x", "y", F.count(F.lit(1)).over(earlier).alias("n"), *[
        F.sum(F.expr(e)).over(earlier).alias(name) for name, e in {"sx": "x", "sy": "y", "sxx": "x * x", "sxy": "x * y"}.items()]).where("n > 1")
    slope = F.expr("(n * sxy - sx * sy) / (n * sxx - sx * sx)")
    error = (F.col("sy") - slope * F.col("sx")) / F.col("n") + slope * F.col("x") - F.col("y")
    tested = sums.select("City_Code", F.when(F.abs(error) < 1e-6, 0.0).otherwise(error).alias("error"))
    return tested.groupBy("City_Code").agg(F.count(F.lit(1)).alias("n_forecasts"), F.avg(F.abs("error")).alias("mae"),
                                           F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"))


def renew_summaries(spark: SparkSession, tables_dir: str, store_root: str, days: list[str] | None = None) -> None:
    """Summarize each counter of each day (ISO text; all by default) and put the summaries in place of the stored ones."""
    reports = read_table(spark, tables_dir, "city_reports")
    if days is not None:
        reports = reports.where(F.col("Date").isin(days))
    summaries = value_summaries(metric_cells(day_records(with_report_day(reports)), keep=[DAY]).select(
        DAY, "metric", counter_value("cell").alias("value")), [DAY, "metric"])
    upsert_documents(spark, summaries, store_root, [DAY, "metric"])


def period_quartiles(spark: SparkSession, store_root: str, periods: list[tuple[str, str]] | None = None) -> DataFrame:
    """Count, range and quartiles of each counter over ``periods`` (first and last day), from stored summaries alone.

    By default, every calendar month with a record is a period.
    """
    stored = read_current(spark, store_root)
    if periods is None:
        spans = stored.select(F.trunc(DAY, "month").alias("period_start")).distinct().withColumn("period_end", F.last_day("period_start"))
    else:
        spans = spark.createDataFrame(periods, "a string, b string").distinct().selectExpr("date(a) as period_start", "date(b) as period_end")
    days = spans.withColumn(DAY, F.explode(F.sequence("period_start", "period_end"))).withColumn("metric", F.explode(F.lit(COUNTERS)))
    return merged_quartiles(days.join(stored, [DAY, "metric"], "left"), ["period_start", "period_end", "metric"]).drop("period_end")


def city_period_quartiles(spark: SparkSession, tables_dir: str, periods: list[tuple[str, str]] | None = None,
                          store_root: str | None = None) -> DataFrame:
    """Summarize every day, then answer the periods from the summaries."""
    root = store_root or work_dir(spark, "city_day_summaries")
    renew_summaries(spark, tables_dir, root)
    return period_quartiles(spark, root, periods)


def city_report_history(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """The daily report of every report day: totals as corrected since and as first reported.

    Each day is published as the branch ``history/<day>``, so running again replaces days.
    """
    root = publish_root or work_dir(spark, "city_report_history")
    cells = F.struct(*COUNTERS)
    records = _valid_reports(spark, tables_dir).groupBy("City_Code", DAY).agg(
        F.max_by(cells, "_id").alias("now"), F.min_by(cells, "_id").alias("first"))
    total = lambda c: F.coalesce(F.sum(counter_value(F.col(c))), F.lit(0).cast("long"))
    days = records.groupBy(DAY).agg(F.count(F.lit(1)).alias("n_cities"), *[F.struct(
        F.lit(c).alias("metric"), total(f"now.{c}").alias("total"), F.count_if(is_suppressed(f"now.{c}")).alias("n_suppressed"),
        total(f"first.{c}").alias("first_total")).alias(c) for c in COUNTERS])
    history = days.select(DAY, "n_cities", F.explode(F.array(*COUNTERS)).alias("m")).select(
        DAY, "m.metric", "n_cities", "m.total", "m.n_suppressed", "m.first_total").checkpoint()
    publish_branches(spark, to_entries(history, F.concat(F.lit("history/"), F.col(DAY)), "metric", history.columns), root)
    return history


def national_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National cases, deaths, vaccinated and deadliness for every calendar day.

    A city counts with its last known value, also on days without a report.  Each numeric record
    therefore adds its change since the city's previous one to its day, and a running sum over
    the days, one short row each, gives the curves.
    """
    valid = _valid_reports(spark, tables_dir)
    records = day_records(valid).select("City_Code", DAY, *[counter_value(c).alias(k) for k, c in CURVES.items()])
    before = Window.partitionBy("City_Code").orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)
    changes = records.select(DAY, *[
        (F.col(k) - F.coalesce(F.last(k, ignorenulls=True).over(before), F.lit(0))).alias(k) for k in CURVES])
    by_day = changes.groupBy(DAY).agg(*[F.sum(k).alias(k) for k in CURVES])
    days = valid.agg(F.min(DAY).alias("a"), F.max(DAY).alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    curves = days.join(by_day, days["day"] == by_day[DAY], "left").select(
        "day", *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).cast("long").alias(k) for k in CURVES])
    return curves.withColumn("deadliness", share("deaths", "cases"))
