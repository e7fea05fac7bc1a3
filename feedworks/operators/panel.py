"""Operators over the city panel: one row per city and report day, six cumulative counters.

The feed repeats rows (same ``_id``) and sends late corrections (a new ``_id`` for a city
and day already reported).  A city's record for a day is its row with the highest ``_id``.
All reductions below are aggregates with map-side partial aggregation, so the city that
holds a large share of the rows is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.cells import (counter_value, is_chartable, is_suppressed,
                                       report_date)

COUNTERS = [
    "Cumulative_verified_cases", "Cumulated_recovered", "Cumulated_deaths",
    "Cumulated_number_of_tests", "Cumulated_number_of_diagnostic_tests", "Cumulated_vaccinated",
]
RECORD_COLUMNS = ["_id", "City_Name", "City_Code", "Date", *COUNTERS]
SOURCE_COLUMNS = [*RECORD_COLUMNS, "fetched_at"]
DAY = "report_date"


def with_report_day(df: DataFrame, date_col: str = "Date", out: str = DAY) -> DataFrame:
    """Keep rows whose date text is a valid ``YYYY-MM-DD`` day, parsed into ``out``."""
    return df.withColumn(out, report_date(date_col)).filter(F.col(out).isNotNull())


def day_records(df: DataFrame, key: list[str] | None = None, day: str = DAY,
                order: str = "_id") -> DataFrame:
    """One row per (key, day): the row with the highest ``order`` value."""
    key = key or ["City_Code"]
    cols = df.columns
    return (df.groupBy(*key, day)
            .agg(F.max_by(F.struct(*cols), order).alias("_r"))
            .select("_r.*"))


def latest_day(df: DataFrame, day: str = DAY) -> Column:
    """The greatest day, as a scalar subquery evaluated once."""
    return df.select(F.max(day)).scalar()


def latest_snapshot(df: DataFrame, day: str = DAY, key: list[str] | None = None, today=None) -> DataFrame:
    """Records of the latest day over valid rows; a city without one is absent.

    With ``today`` (text or date) later days are left out, which gives the snapshot as of then.
    The day filter runs before the per-city reduction, so only one day's rows shuffle.  Where the
    day comes from the ``Date`` text, the plain text is compared, which the scan can do.
    """
    valid = with_report_day(df) if day not in df.columns else df
    if today is not None:
        valid = valid.filter(F.col(day) <= F.lit(today).cast("date"))
    if day in df.columns:
        newest = F.col(day) == latest_day(valid, day)
    else:
        newest = F.col("Date") == valid.select(F.date_format(F.max(day), "yyyy-MM-dd")).scalar()
    return day_records(valid.filter(newest), key=key, day=day)


def active_records(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """All day records of the cities that have a record on the latest day."""
    key = key or ["City_Code"]
    valid = with_report_day(df)
    records = day_records(valid, key=key)
    active = valid.filter(F.col(DAY) == latest_day(valid)).select(*key).distinct()
    return records.join(active, key, "left_semi")


def suppressed_totals(snapshot: DataFrame, metrics: list[str] | None = None,
                      day: str = DAY) -> DataFrame:
    """Per metric: sum of numeric cells (0 when none), count of suppressed cells, and the day.

    One aggregate pass over the snapshot, then a six-row unpivot.
    """
    metrics = metrics or COUNTERS
    aggs = []
    for i, m in enumerate(metrics):
        aggs.append(F.coalesce(F.sum(counter_value(m)), F.lit(0).cast("bigint")).alias(f"_t{i}"))
        aggs.append(F.count_if(is_suppressed(m)).alias(f"_s{i}"))
    totals = snapshot.agg(*aggs, F.max(day).alias("_day"))
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_t{i}").alias("total"),
                              F.col(f"_s{i}").alias("n_suppressed")) for i, m in enumerate(metrics)])
    return totals.select(F.inline(rows), F.date_format("_day", "yyyy-MM-dd").alias("last_update"))


def chartable(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed cells are all present and none is suppressed."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_chartable(c)
    return df.filter(cond)


def series_positions(df: DataFrame, by: list[str], day: str = DAY) -> DataFrame:
    """Zero-based position by day and the last day, per series.

    After ``day_records`` a series holds at most one row per day, so its size is bounded by
    the number of report days, and a per-series window is safe.
    """
    w = Window.partitionBy(*by)
    return (df.withColumn("position", (F.row_number().over(w.orderBy(day)) - 1).cast("int"))
              .withColumn("last_update", F.max(day).over(w)))


def metric_cells(df: DataFrame, metrics: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Unpivot counter columns to (metric, cell) rows, keeping ``keep`` columns."""
    metrics = metrics or COUNTERS
    keep = keep or []
    return df.unpivot(keep, metrics, "metric", "cell")
