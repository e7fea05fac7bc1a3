"""Travel-status lookups and stored country-service responses.

The ``*_SQL`` constants are reference SQL (DuckDB dialect) for the job of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.cells import report_date
from feedworks.operators.ordering import with_positions, with_previous
from feedworks.session import work_dir
from feedworks.sinks.publish import publish_branches, read_branch, to_entries
from feedworks.sources.tables import read_table

STATUS_COLUMNS = ["status_id", "destination", "country_status", "update_date", "published_at"]
ATTRIBUTE_FIELDS = ["Country_Region", "Last_Update", "Confirmed", "Deaths", "Recovered", "Active",
                    "Mortality_Rate"]

DESTINATION_LATEST_STATUS_SQL = """SELECT destination, arg_max(country_status, status_id) AS country_status,
       arg_max(update_date, status_id) AS update_date FROM travel_status GROUP BY destination"""

DESTINATION_STATUS_REPORT_SQL = """WITH valid AS (
  SELECT * FROM travel_status WHERE regexp_full_match(update_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(update_date, '%Y-%m-%d') IS NOT NULL),
day AS (SELECT * FROM valid WHERE CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE) =
        (SELECT max(CAST(try_strptime(update_date, '%Y-%m-%d') AS DATE)) FROM valid))
SELECT destination, arg_max(country_status, status_id) AS country_status, max(update_date) AS update_date
FROM day GROUP BY destination"""

COUNTRY_LAST_REPORT_SQL = """SELECT response_id, CAST(len(features) AS INTEGER) AS n_features,
  features[-1].attributes.Country_Region AS Country_Region, features[-1].attributes.Last_Update AS Last_Update,
  features[-1].attributes.Confirmed AS Confirmed, features[-1].attributes.Deaths AS Deaths,
  features[-1].attributes.Recovered AS Recovered, features[-1].attributes.Active AS Active,
  features[-1].attributes.Mortality_Rate AS Mortality_Rate FROM country_feed"""

COUNTRY_LATEST_ATTRIBUTES_SQL = """SELECT response_id, where_clause,
  features[1].attributes.Country_Region AS Country_Region, features[1].attributes.Last_Update AS Last_Update,
  features[1].attributes.Confirmed AS Confirmed, features[1].attributes.Deaths AS Deaths,
  features[1].attributes.Recovered AS Recovered, features[1].attributes.Active AS Active,
  features[1].attributes.Mortality_Rate AS Mortality_Rate FROM country_feed WHERE len(features) > 0"""


DESTINATION_STATUS_CHANGES_SQL = """WITH one AS (SELECT DISTINCT * FROM travel_status),
seq AS (SELECT *, lower(trim(country_status)) AS norm,
               lag(lower(trim(country_status))) OVER (PARTITION BY destination ORDER BY status_id) AS prev,
               row_number() OVER (PARTITION BY destination ORDER BY status_id) - 1 AS position
        FROM one)
SELECT destination, status_id, position, norm AS status, prev AS previous_status, update_date
FROM seq WHERE position = 0 OR prev IS DISTINCT FROM norm"""


DESTINATION_STATUS_SPELLS_SQL = """WITH one AS (SELECT DISTINCT * FROM travel_status),
seq AS (SELECT *, lower(trim(country_status)) AS norm,
               row_number() OVER (PARTITION BY destination ORDER BY status_id) - 1 AS position FROM one),
flag AS (SELECT *, CASE WHEN position = 0 OR lag(norm) OVER (PARTITION BY destination ORDER BY status_id)
                             IS DISTINCT FROM norm THEN 1 ELSE 0 END AS starts FROM seq),
spell AS (SELECT *, sum(starts) OVER (PARTITION BY destination ORDER BY status_id) - 1 AS spell FROM flag)
SELECT destination, spell, min(norm) AS status, count(*) AS n_updates,
       arg_min(update_date, status_id) AS first_update, arg_max(update_date, status_id) AS last_update
FROM spell GROUP BY destination, spell"""


def latest_by(df: DataFrame, key: list[str], order: str, values: list[str]) -> DataFrame:
    """Per key, ``values`` of the row with the greatest ``order`` (the last one wins)."""
    return (df.groupBy(*key).agg(F.max_by(F.struct(*values), order).alias("_v"))
            .select(*key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def destination_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's status and date from its update with the highest status_id."""
    status = read_table(spark, tables_dir, "travel_status")
    return latest_by(status, ["destination"], "status_id", ["country_status", "update_date"])


def destination_status_report(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Status of each destination updated on the latest update day, published as a lookup."""
    root = publish_root or work_dir(spark, "destination_status_report")
    status = read_table(spark, tables_dir, "travel_status").withColumn("_day", report_date("update_date"))
    valid = status.filter(F.col("_day").isNotNull())
    day = valid.filter(F.col("_day") == valid.select(F.max("_day")).scalar())
    others = [c for c in STATUS_COLUMNS if c != "destination"]
    report = latest_by(day, ["destination"], "status_id", others).select(
        "destination", "country_status", "update_date",
        F.struct(*[F.col(c) for c in STATUS_COLUMNS]).alias("row"))
    publish_branches(spark, to_entries(report, "destination_status", "destination",
                                       ["country_status", "update_date", "row"]), root)
    return read_branch(spark, root, "destination_status",
                       "country_status string, update_date string").select(
        F.col("entry").alias("destination"), "country_status", "update_date")


def _attributes(element) -> list:
    return [element[f].alias(f) for f in ATTRIBUTE_FIELDS]


def country_last_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last feature of each stored response (all fields null for an empty list)."""
    feed = read_table(spark, tables_dir, "country_feed")
    last = F.try_element_at("features", F.lit(-1)).getField("attributes")
    return feed.select("response_id", F.size("features").cast("int").alias("n_features"),
                       *[last.getField(f).alias(f) for f in ATTRIBUTE_FIELDS])


def country_latest_attributes(spark: SparkSession, tables_dir: str, fields: list[str] | None = None,
                              where: list[str] | str | None = None,
                              publish_root: str | None = None) -> DataFrame:
    """The first feature's requested attributes of each non-empty response.

    ``where`` keeps only responses to the given filter text(s); by default every response.
    The rows are published under one branch and returned as read back.
    """
    root = publish_root or work_dir(spark, "country_latest_attributes")
    fields = fields or ATTRIBUTE_FIELDS
    feed = read_table(spark, tables_dir, "country_feed").filter(F.size("features") > 0)
    if where is not None:
        feed = feed.filter(F.col("where_clause").isin([where] if isinstance(where, str) else list(where)))
    first = F.element_at("features", 1).getField("attributes")
    rows = feed.select("response_id", "where_clause", *[first.getField(f).alias(f) for f in fields])
    publish_branches(spark, to_entries(rows, "country_attributes", "response_id",
                                       ["response_id", "where_clause", *fields]), root)
    return read_branch(spark, root, "country_attributes", rows.schema).drop("entry")


def destination_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's status changes in arrival order: its first update, then every
    update whose status (trimmed, lower-cased) differs from the one just before it.

    Positions come from the distributed ordering operator, so a destination with a very
    long history is still numbered across many tasks.
    """
    status = read_table(spark, tables_dir, "travel_status").distinct()
    status = status.withColumn("status", F.lower(F.trim("country_status")))
    positioned = with_positions(status, ["status_id"], by=["destination"])
    paired = with_previous(positioned, "position", ["status"], by=["destination"])
    changed = (F.col("position") == 0) | ~F.col("status").eqNullSafe(F.col("prev_status"))
    return paired.filter(changed).select("destination", "status_id", "position", "status",
                                         F.col("prev_status").alias("previous_status"), "update_date")


def destination_status_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per destination, each spell of consecutive updates (by arrival) with the same status
    (trimmed, lower-cased): its number, status, update count and first and last update dates.

    The table grows with the destinations, not with the updates of one, so one shuffle by
    destination and a sorted pass over its updates do.
    """
    status = read_table(spark, tables_dir, "travel_status").distinct().withColumn("status", F.lower(F.trim("country_status")))
    in_order = Window.partitionBy("destination").orderBy("status_id")
    starts = (F.row_number().over(in_order) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(in_order))
    spells = status.withColumn("starts", starts.cast("long")).withColumn("spell", F.sum("starts").over(in_order) - 1)
    return spells.groupBy("destination", "spell").agg(
        F.min("status").alias("status"), F.count(F.lit(1)).alias("n_updates"),
        F.min_by("update_date", "status_id").alias("first_update"), F.max_by("update_date", "status_id").alias("last_update"))


COUNTRY_REGION_SERIES_SQL = """WITH reports AS (
  SELECT upper(trim(f.attributes.Country_Region)) AS region, f.attributes.Last_Update AS Last_Update,
         f.attributes.Confirmed AS Confirmed, f.attributes.Deaths AS Deaths, fetched_at, response_id, i
  FROM (SELECT *, unnest(features) AS f, generate_subscripts(features, 1) AS i FROM country_feed)),
one AS (
  SELECT *, Last_Update // 86400000 AS day FROM reports WHERE region IS NOT NULL AND Last_Update IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region, Last_Update ORDER BY fetched_at DESC, response_id DESC, i DESC) = 1)
SELECT region, Last_Update, CAST(row_number() OVER (PARTITION BY region ORDER BY Last_Update) - 1 AS INTEGER) AS position,
       Confirmed, Deaths,
       Confirmed - (SELECT Confirmed FROM one b WHERE b.region = a.region AND b.day < a.day ORDER BY b.Last_Update DESC LIMIT 1) AS new_confirmed,
       Deaths - (SELECT Deaths FROM one b WHERE b.region = a.region AND b.day < a.day ORDER BY b.Last_Update DESC LIMIT 1) AS new_deaths
FROM one a"""


def country_region_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored report of each country region in time order, with the change since an earlier day.

    Responses overlap, so a report that came several times is taken from the latest response.
    """
    found = read_table(spark, tables_dir, "country_feed").select("fetched_at", "response_id", F.posexplode("features").alias("i", "f"))
    reports = found.select(F.upper(F.trim("f.attributes.Country_Region")).alias("region"), "f.attributes.Last_Update",
                           F.struct("fetched_at", "response_id", "i", "f.attributes.Confirmed", "f.attributes.Deaths").alias("r"))
    reports = reports.where("region is not null and Last_Update is not null").groupBy("region", "Last_Update").agg(F.max("r").alias("r"))
    by_day = Window.partitionBy("region").orderBy(F.floor(F.col("Last_Update") / 86_400_000)).rangeBetween(Window.unboundedPreceding, -1)
    before = F.max(F.struct("Last_Update", "r.Confirmed", "r.Deaths")).over(by_day)
    position = F.row_number().over(Window.partitionBy("region").orderBy("Last_Update")) - 1
    return reports.withColumn("before", before).select(
        "region", "Last_Update", position.alias("position"), "r.Confirmed", "r.Deaths",
        (F.col("r.Confirmed") - F.col("before.Confirmed")).alias("new_confirmed"),
        (F.col("r.Deaths") - F.col("before.Deaths")).alias("new_deaths"))


_LATEST_COUNTRY = """latest AS (
  SELECT upper(trim(f.attributes.Country_Region, ' ')) AS region, f.attributes AS a
  FROM (SELECT *, unnest(features) AS f, generate_subscripts(features, 1) AS i FROM country_feed)
  WHERE f.attributes.Country_Region IS NOT NULL AND f.attributes.Last_Update IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY upper(trim(f.attributes.Country_Region, ' ')) ORDER BY f.attributes.Last_Update DESC, fetched_at DESC, response_id DESC, i DESC) = 1)"""

DESTINATION_COUNTRY_REPORT_SQL = f"""WITH {_LATEST_COUNTRY},
places AS (SELECT upper(trim(destination, ' ')) AS destination, country_status, update_date FROM travel_status
  QUALIFY row_number() OVER (PARTITION BY upper(trim(destination, ' ')) ORDER BY status_id DESC) = 1)
SELECT p.*, a.Last_Update, a.Confirmed, a.Deaths, a.Recovered, a.Active, a.Mortality_Rate
FROM places p LEFT JOIN latest ON destination = region"""


def latest_country_reports(feed: DataFrame) -> DataFrame:
    """The newest stored report of each country region (trimmed, upper-cased) in any response."""
    found = feed.select("fetched_at", "response_id", F.posexplode("features").alias("i", "f")).select("*", "f.attributes.*")
    found = found.where("Country_Region is not null and Last_Update is not null")
    newest = F.max_by(F.struct(*ATTRIBUTE_FIELDS[1:]), F.struct("Last_Update", "fetched_at", "response_id", "i"))
    return found.groupBy(F.upper(F.trim("Country_Region")).alias("region")).agg(newest.alias("r")).select("region", "r.*")


def destination_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each destination's latest status beside its country's latest case numbers, matched by name."""
    status = read_table(spark, tables_dir, "travel_status").withColumn("destination", F.upper(F.trim("destination")))
    places = latest_by(status, ["destination"], "status_id", ["country_status", "update_date"])
    countries = latest_country_reports(read_table(spark, tables_dir, "country_feed"))
    return places.join(countries, F.col("destination") == F.col("region"), "left").drop("region")


STATUS_UPDATE_CASES_SQL = """WITH reports AS (
  SELECT upper(trim(f.attributes.Country_Region)) AS region, f.attributes.Last_Update AS ms, fetched_at, response_id, i,
         f.attributes.Confirmed AS confirmed, f.attributes.Deaths AS deaths
  FROM (SELECT response_id, fetched_at, features[i] AS f, i
        FROM (SELECT *, unnest(generate_series(1, len(features))) AS i FROM country_feed))
  WHERE f.attributes.Country_Region IS NOT NULL AND f.attributes.Last_Update IS NOT NULL),
one AS (SELECT DISTINCT ON (region, ms) * FROM reports ORDER BY region, ms, fetched_at DESC, response_id DESC, i DESC),
updates AS (SELECT DISTINCT ON (status_id) *, upper(trim(destination)) AS region, epoch_us(published_at) AS t FROM travel_status)
SELECT u.status_id, u.destination, u.country_status, u.update_date, a.ms AS Last_Update, a.confirmed AS Confirmed, a.deaths AS Deaths,
       a.confirmed - b.confirmed AS new_confirmed
FROM updates u LEFT JOIN one a ON a.region = u.region AND a.ms = (SELECT max(ms) FROM one o WHERE o.region = u.region AND o.ms * 1000 <= u.t)
LEFT JOIN one b ON b.region = u.region AND b.ms = (SELECT max(ms) FROM one o WHERE o.region = u.region AND o.ms * 1000 <= u.t - 14 * 86400000000)"""


def status_update_cases(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Every status update beside its country's case numbers when it was published, and their rise over ``days``.

    An as-of join: updates ask at two times, and in the order of time each takes the last report before it.
    Reports shrink to one for each region and time first, so no region brings more rows than it had reports.
    """
    key = lambda c: F.upper(F.trim(c))
    features = read_table(spark, tables_dir, "country_feed").select("response_id", "fetched_at", F.posexplode("features").alias("place", "f"))
    numbers = F.struct("f.attributes.Last_Update", "f.attributes.Confirmed", "f.attributes.Deaths")
    reports = features.groupBy(key("f.attributes.Country_Region").alias("region"), (F.col("f.attributes.Last_Update") * 1000).alias("at")).agg(
        F.max_by(numbers, F.struct("fetched_at", "response_id", "place")).alias("report")).where("region is not null and at is not null")
    updates = read_table(spark, tables_dir, "travel_status").dropDuplicates(["status_id"])
    asked = updates.where("published_at is not null and destination is not null").select(
        key("destination").alias("region"), F.unix_micros("published_at").alias("t"), "status_id", F.explode(F.array(F.lit(0), F.lit(days))).alias("back"))
    asked = asked.select("region", (F.col("t") - F.col("back").cast("long") * 86_400_000_000).alias("at"), "status_id", "back")
    both = reports.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("region").orderBy("at", F.col("status_id").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = both.withColumn("report", F.last("report", ignorenulls=True).over(so_far)).where("status_id is not null")
    found = known.groupBy("status_id").agg(F.max_by("report", -F.col("back")).alias("now"), F.max_by("report", "back").alias("before"))
    return updates.join(found, "status_id", "left").select(
        "status_id", "destination", "country_status", "update_date", "now.Last_Update", "now.Confirmed", "now.Deaths",
        (F.col("now.Confirmed") - F.col("before.Confirmed")).alias("new_confirmed"))
