"""The morning run: everything the public page shows, rebuilt and published as one version.

``MORNING_PUBLISH_SQL`` is reference SQL (DuckDB dialect) for the summary that the run returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.cells import report_date
from feedworks.operators.panel import (COUNTERS, DAY, RECORD_COLUMNS, active_records, chartable, latest_snapshot,
                                       series_positions, suppressed_totals)
from feedworks.plans.city import ACTIVE_SQL, ALL_CHARTABLE_SQL, series_payload
from feedworks.plans.status import ATTRIBUTE_FIELDS, latest_by, latest_country_reports
from feedworks.session import work_dir
from feedworks.sinks.publish import publish_branches, read_tree, to_entries
from feedworks.sources.tables import read_table

BRANCHES = ["destinations", "cities", "totals", "countries", "graphs"]

MORNING_PUBLISH_SQL = f"""WITH {ACTIVE_SQL},
drawn AS (SELECT * FROM active WHERE {ALL_CHARTABLE_SQL}),
updates AS (SELECT destination, CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE) AS u FROM travel_status
  WHERE regexp_full_match(update_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(update_date, '%Y-%m-%d') IS NOT NULL),
reports AS (SELECT upper(trim(a.Country_Region, ' ')) AS region, a.Last_Update AS ms
  FROM (SELECT unnest(features).attributes AS a FROM country_feed) WHERE a.Country_Region IS NOT NULL AND a.Last_Update IS NOT NULL)
SELECT 'destinations' AS branch, count(DISTINCT destination) AS n_entries, max(u) AS last_update
  FROM updates WHERE u = (SELECT max(u) FROM updates)
UNION ALL SELECT 'cities', count(*), max(d) FROM snap
UNION ALL SELECT 'totals', {len(COUNTERS)}, max(d) FROM snap
UNION ALL SELECT 'countries', count(DISTINCT region), CAST(epoch_ms(max(ms)) AS DATE) FROM reports
UNION ALL SELECT 'graphs', count(DISTINCT City_Code), max(d) FROM drawn"""


def morning_entries(reports: DataFrame, status: DataFrame, feed: DataFrame) -> DataFrame:
    """Entries of the five branches; every payload says in ``last_update`` how recent it is."""
    updates = status.withColumn("last_update", report_date("update_date")).where("last_update is not null and destination is not null")
    newest_day = updates.where(F.col("last_update") == updates.select(F.max("last_update")).scalar())
    destinations = latest_by(newest_day, ["destination"], "status_id", ["country_status", "last_update"])
    snapshot = latest_snapshot(reports).withColumn("last_update", F.col(DAY)).checkpoint()
    countries = latest_country_reports(feed).withColumn(
        "last_update", F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("Last_Update") / 86_400_000).cast("int")).alias("day"))
    series = series_positions(chartable(active_records(reports), COUNTERS), ["City_Code"])
    graphs = series_payload(series.withColumn("day", F.col(DAY)), ["City_Code"], ["day", *COUNTERS])
    return reduce(DataFrame.union, [
        to_entries(destinations, "destinations", "destination", ["country_status", "last_update"]),
        to_entries(snapshot, "cities", "City_Code", [*RECORD_COLUMNS, "last_update"]),
        to_entries(suppressed_totals(snapshot), "totals", "metric", ["total", "n_suppressed", "last_update"]),
        to_entries(countries, "countries", "region", [*ATTRIBUTE_FIELDS[2:], "last_update"]),
        to_entries(graphs, "graphs", "City_Code", ["day", *COUNTERS, "last_update"])])


def morning_publish(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Publish all five branches in one version; return each one's entries and latest date.

    A failed run leaves the previous version in place, and branches of other jobs are kept.
    """
    root = publish_root or work_dir(spark, "morning_publish")
    entries = morning_entries(*[read_table(spark, tables_dir, t) for t in ("city_reports", "travel_status", "country_feed")])
    publish_branches(spark, entries, root, BRANCHES)
    found = read_tree(spark, root).where(F.col("branch").isin(BRANCHES)).groupBy("branch").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.get_json_object("payload", "$.last_update")).cast("date").alias("last_update"))
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, BRANCHES))).alias("branch"))
    return names.join(found, "branch", "left").select("branch", F.coalesce("n", F.lit(0)).alias("n_entries"), "last_update")
