"""Jobs over the city panel: daily report, coverage, chart series, snapshots and profiles.

The ``*_SQL`` constants are reference SQL (DuckDB dialect, over views named as the input
tables) stating what the job of the same name returns with default parameters; the tests
run both and compare the rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedworks.functions.cells import (counter_value, day_key, is_chartable, parse_counter,
                                       report_date, share)
from feedworks.operators.ordering import with_positions, with_previous
from feedworks.operators.panel import (COUNTERS, DAY, RECORD_COLUMNS, SOURCE_COLUMNS,
                                       active_records, chartable, day_records, latest_snapshot,
                                       series_positions, suppressed_totals, with_report_day)
from feedworks.session import work_dir
from feedworks.sinks.envelopes import write_envelopes
from feedworks.sinks.files import write_csv
from feedworks.sinks.publish import publish_branches, read_branch, to_entries
from feedworks.sinks.versioned import write_version
from feedworks.sources.envelopes import read_envelope
from feedworks.sources.files import read_int_csv
from feedworks.sources.tables import INPUT_TABLES, read_table

# Valid report days, one record per city and day (highest _id), and the latest-day snapshot.
VALID_SQL = """valid AS (
  SELECT *, CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) AS d FROM city_reports
  WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL)"""
RECORDS_SQL = VALID_SQL + """,
rec AS (SELECT * FROM valid
        QUALIFY row_number() OVER (PARTITION BY City_Code, d ORDER BY _id DESC) = 1)"""
_SNAPSHOT = RECORDS_SQL + """,
snap AS (SELECT * FROM rec WHERE d = (SELECT max(d) FROM valid))"""
ACTIVE_SQL = _SNAPSHOT + """,
active AS (SELECT * FROM rec WHERE City_Code IN (SELECT City_Code FROM snap))"""


def number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"


def _chartable(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '<15')"


DAILY_CITY_REPORT_SQL = f"WITH {_SNAPSHOT}\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, CAST(coalesce(sum({number_sql(m)}), 0) AS BIGINT) AS total, "
    f"CAST(count(*) FILTER (WHERE {m} = '<15') AS BIGINT) AS n_suppressed, "
    f"strftime(max(d), '%Y-%m-%d') AS last_update FROM snap" for m in COUNTERS)

VACCINATION_COVERAGE_SQL = f"""WITH {_SNAPSHOT}
SELECT s.City_Code, s.City_Name, p.city_code AS population_city_code, {number_sql('s.Cumulated_vaccinated')} AS vaccinated,
       p.pop_total AS population,
       CASE WHEN p.pop_total <> 0 THEN {number_sql('s.Cumulated_vaccinated')} / p.pop_total::DOUBLE END AS vaccinated_share,
       CASE WHEN p.pop_total <> 0 THEN p.pop_group_a / p.pop_total::DOUBLE END AS group_a_share
FROM snap s JOIN city_population p ON s.City_Name = p.city_name"""

ALL_CHARTABLE_SQL = " AND ".join(_chartable(c) for c in COUNTERS)
CITY_SERIES_SQL = f"""WITH {ACTIVE_SQL},
kept AS (SELECT * FROM active WHERE {ALL_CHARTABLE_SQL})
SELECT City_Code, City_Name, d AS Date,
       CAST(row_number() OVER (PARTITION BY City_Code ORDER BY d) - 1 AS INTEGER) AS position,
       {", ".join(f"{number_sql(c)} AS {c}" for c in COUNTERS)},
       max(d) OVER (PARTITION BY City_Code) AS last_update
FROM kept"""

CITY_METRIC_SERIES_SQL = f"""WITH {ACTIVE_SQL},
cells AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, City_Code, d, {m} AS cell FROM active" for m in COUNTERS)}),
kept AS (SELECT * FROM cells WHERE {_chartable('cell')})
SELECT metric, City_Code, d AS Date,
       CAST(row_number() OVER (PARTITION BY metric, City_Code ORDER BY d) - 1 AS INTEGER) AS position,
       {number_sql('cell')} AS value, max(d) OVER (PARTITION BY metric, City_Code) AS last_update
FROM kept"""

CITY_CASES_GRAPHS_SQL = f"""WITH {_SNAPSHOT},
kept AS (SELECT * FROM rec WHERE City_Name IN (SELECT City_Name FROM snap)
         AND {_chartable('Cumulative_verified_cases')})
SELECT City_Name, City_Code, d AS Date, {number_sql('Cumulative_verified_cases')} AS cases,
       max(d) OVER (PARTITION BY City_Name) AS last_update
FROM kept"""

CITY_RECORDS_INGEST_SQL = f"""WITH {VALID_SQL}, one AS (SELECT DISTINCT * FROM valid)
SELECT _id, City_Name, City_Code, d AS report_date,
       {", ".join(f"{{'value': {number_sql(c)}, 'suppressed': coalesce({c} = '<15', false)}} AS {c}" for c in COUNTERS)},
       fetched_at
FROM one"""

_RECORD_LIST = ", ".join(RECORD_COLUMNS)
CITY_ENVELOPE_ROUNDTRIP_SQL = f"SELECT {_RECORD_LIST} FROM city_reports"
CITY_PAGES_READ_SQL = "SELECT * FROM city_reports"

CITY_LATEST_PER_CITY_SQL = f"""WITH {VALID_SQL}
SELECT * EXCLUDE (d) FROM valid
QUALIFY row_number() OVER (PARTITION BY City_Code ORDER BY d DESC, _id DESC) = 1"""

CITY_FIRST_PER_CITY_SQL = f"""WITH {VALID_SQL}
SELECT * EXCLUDE (d) FROM valid
QUALIFY row_number() OVER (PARTITION BY City_Code ORDER BY d, _id) = 1"""

CITY_RUN_STARTS_SQL = """WITH one AS (SELECT DISTINCT _id, City_Code, Date FROM city_reports),
pos AS (SELECT *, row_number() OVER (ORDER BY _id) - 1 AS position,
               lag(City_Code) OVER (ORDER BY _id) AS prev FROM one)
SELECT _id, City_Code, Date, position FROM pos WHERE prev IS NULL OR prev <> City_Code"""

CITY_ROW_POSITIONS_SQL = """WITH one AS (SELECT DISTINCT _id, City_Code, Date FROM city_reports)
SELECT _id, City_Code, Date,
       row_number() OVER (PARTITION BY City_Code ORDER BY Date, _id) - 1 AS position FROM one"""

CITY_SERIES_ONE_SQL = f"""WITH {RECORDS_SQL},
kept AS (SELECT * FROM rec WHERE City_Code = '5000' AND {_chartable('Cumulated_deaths')})
SELECT d AS Date, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS position,
       {number_sql('Cumulated_deaths')} AS value, max(d) OVER () AS last_update FROM kept"""

CITY_ROWS_UNSUPPRESSED_SQL = f"""SELECT * FROM city_reports WHERE
  {_chartable('Cumulative_verified_cases')} AND {_chartable('Cumulated_deaths')} AND {_chartable('Cumulated_vaccinated')}"""

CITY_ROWS_FOR_CODE_SQL = "SELECT * FROM city_reports WHERE City_Code = '5000'"

CITY_ROWS_SINCE_SQL = """SELECT * FROM city_reports
WHERE regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) >= DATE '2021-06-01'"""

CITY_COUNTER_DESCRIBE_SQL = "WITH one AS (SELECT DISTINCT * FROM city_reports)\n" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS metric, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max "
    f"FROM (SELECT {number_sql(m)} AS v FROM one)" for m in COUNTERS)

CITY_DUPLICATE_IDS_SQL = "SELECT _id, count(*) AS n_rows FROM city_reports GROUP BY _id HAVING count(*) > 1"

CITY_REPORTS_DISTINCT_SQL = "SELECT DISTINCT * FROM city_reports"

TOP_CITIES_BY_CASES_SQL = f"""WITH {_SNAPSHOT}
SELECT CAST(row_number() OVER (ORDER BY {number_sql('Cumulative_verified_cases')} DESC NULLS LAST, City_Code) AS INTEGER) AS place,
       City_Code, City_Name, {number_sql('Cumulative_verified_cases')} AS cases
FROM snap ORDER BY place LIMIT 3"""

SNAPSHOT_CELLS_LONG_SQL = f"WITH {_SNAPSHOT}\n" + "\nUNION ALL\n".join(
    f"SELECT City_Code, '{m}' AS metric, {m} AS cell FROM snap" for m in COUNTERS)

REPORT_DAY_SHIFT_SQL = f"""WITH {VALID_SQL}
SELECT DISTINCT Date, strftime(d - INTERVAL 1 DAY, '%Y-%m-%d') AS day_key FROM valid"""

CITY_NAME_UNION_SQL = """SELECT City_Name AS name FROM city_reports
UNION SELECT city_name FROM city_population"""

CITY_COLUMNS_PROJECT_SQL = """SELECT City_Name AS city, Date AS day, Cumulated_deaths AS deaths,
       Cumulative_verified_cases AS cases, Cumulated_vaccinated AS vaccinated FROM city_reports"""

_RATE_COUNTERS = {"cases": "Cumulative_verified_cases", "deaths": "Cumulated_deaths",
                  "vaccinated": "Cumulated_vaccinated"}
CITY_PER_CAPITA_RATES_SQL = f"""WITH {_SNAPSHOT}
SELECT s.City_Code, s.City_Name, p.pop_total AS population,
       {", ".join(f"CASE WHEN p.pop_total > 0 THEN {number_sql('s.' + c)} * 100000.0 / p.pop_total END AS {k}_per_100k"
                  for k, c in _RATE_COUNTERS.items())}
FROM snap s JOIN city_population p ON TRY_CAST(s.City_Code AS BIGINT) = p.city_code"""

_INCREMENT_METRICS = ["Cumulative_verified_cases", "Cumulated_deaths"]
CITY_DAILY_INCREMENTS_SQL = f"""WITH {RECORDS_SQL},
cells AS ({" UNION ALL ".join(f"SELECT '{m}' AS metric, City_Code, d, {number_sql(m)} AS value FROM rec" for m in _INCREMENT_METRICS)}),
kept AS (SELECT * FROM cells WHERE value IS NOT NULL),
seq AS (SELECT *, lag(value) OVER w AS prev_value, lag(d) OVER w AS prev_d FROM kept
        WINDOW w AS (PARTITION BY metric, City_Code ORDER BY d))
SELECT metric, City_Code, d AS Date, value, prev_d AS previous_date, value - prev_value AS increment FROM seq"""

CITY_NAME_VARIANTS_SQL = """WITH names AS (
  SELECT City_Code, City_Name AS name, 'feed' AS source, count(*) AS n_rows FROM city_reports
  GROUP BY City_Code, City_Name
  UNION ALL
  SELECT f.City_Code, p.city_name, 'population', 1 FROM city_population p
  JOIN (SELECT DISTINCT City_Code FROM city_reports) f ON TRY_CAST(f.City_Code AS BIGINT) = p.city_code),
multi AS (SELECT City_Code FROM names GROUP BY City_Code HAVING count(DISTINCT name) > 1)
SELECT n.* FROM names n JOIN multi m USING (City_Code)"""

SNAPSHOT_JSON_ROWS_SQL = f"""WITH {_SNAPSHOT}
SELECT City_Code, [{", ".join(f"CAST({c} AS VARCHAR)" for c in RECORD_COLUMNS)}] AS cells,
       CAST(to_json(struct_pack({", ".join(f"{c} := {c}" for c in RECORD_COLUMNS)})) AS VARCHAR) AS json
FROM snap"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}" for t in INPUT_TABLES)

POPULATION_LONG_FORM_SQL = "\nUNION ALL\n".join(
    f"SELECT city_code, '{c}' AS series, {c} AS value FROM city_population"
    for c in ["pop_total", "pop_group_a", "pop_group_b", "pop_group_c"])


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "city_reports")


TOTALS_SCHEMA = "metric string, total bigint, n_suppressed bigint, last_update string"


def daily_city_report(spark: SparkSession, tables_dir: str, publish_root: str | None = None, today=None) -> DataFrame:
    """Latest-day totals per counter, published with the per-city snapshot; as of ``today`` if given.

    Publishes branch ``cities`` (one entry per snapshot record, keyed by city code) and
    branch ``totals`` (one entry per counter); other branches of the tree are kept.
    Returns the totals as read back from the published tree.
    """
    root = publish_root or work_dir(spark, "daily_city_report")
    snapshot = latest_snapshot(_reports(spark, tables_dir), today=today).checkpoint()
    totals = suppressed_totals(snapshot)
    entries = to_entries(snapshot, "cities", "City_Code", RECORD_COLUMNS).unionByName(
        to_entries(totals, "totals", "metric", ["metric", "total", "n_suppressed", "last_update"]))
    publish_branches(spark, entries, root)
    return read_branch(spark, root, "totals", TOTALS_SCHEMA).drop("entry")


def vaccination_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot joined to population by exact city name, with population shares."""
    snapshot = latest_snapshot(_reports(spark, tables_dir))
    population = read_table(spark, tables_dir, "city_population")
    joined = snapshot.join(population, snapshot["City_Name"] == population["city_name"], "inner")
    vaccinated = counter_value("Cumulated_vaccinated")
    return joined.select(
        snapshot["City_Code"], snapshot["City_Name"], population["city_code"].alias("population_city_code"),
        vaccinated.alias("vaccinated"),
        F.col("pop_total").alias("population"),
        share(vaccinated, "pop_total").alias("vaccinated_share"),
        share("pop_group_a", "pop_total").alias("group_a_share"))


def series_payload(df: DataFrame, by: list[str], fields: list[str]) -> DataFrame:
    """Pack each series into date-ordered parallel arrays (bounded by the number of days)."""
    packed = df.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct("position", *fields))).alias("_s"),
        F.max("last_update").alias("last_update"))
    return packed.select(*by, *[F.col(f"_s.{f}").alias(f) for f in fields], "last_update")


def city_series_publish(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Per active city, its days where no counter is suppressed or missing, ordered by date.

    Publishes one branch per city (``series/<code>``) holding parallel arrays and the last
    date; returns the long form, one row per kept record.
    """
    root = publish_root or work_dir(spark, "city_series_publish")
    kept = chartable(active_records(_reports(spark, tables_dir)), COUNTERS)
    series = series_positions(kept, ["City_Code"]).select(
        "City_Code", "City_Name", F.col(DAY).alias("Date"), "position",
        *[counter_value(c).alias(c) for c in COUNTERS], "last_update").checkpoint()
    packed = series_payload(series, ["City_Code"], ["Date", *COUNTERS])
    entries = to_entries(packed, F.concat(F.lit("series/"), F.col("City_Code")), "City_Code",
                         ["Date", *COUNTERS, "last_update"])
    publish_branches(spark, entries, root)
    return series


def city_metric_series_publish(spark: SparkSession, tables_dir: str,
                               publish_root: str | None = None) -> DataFrame:
    """Per counter and active city, the days where that counter is present and not suppressed."""
    root = publish_root or work_dir(spark, "city_metric_series_publish")
    records = active_records(_reports(spark, tables_dir))
    cells = records.unpivot(["City_Code", DAY], COUNTERS, "metric", "cell")
    kept = cells.filter(is_chartable("cell"))
    series = series_positions(kept, ["metric", "City_Code"]).select(
        "metric", "City_Code", F.col(DAY).alias("Date"), "position",
        counter_value("cell").alias("value"), "last_update").checkpoint()
    packed = series_payload(series, ["metric", "City_Code"], ["Date", "value"])
    entries = to_entries(packed, F.concat_ws("/", F.lit("series"), "metric", "City_Code"),
                         "City_Code", ["Date", "value", "last_update"])
    publish_branches(spark, entries, root)
    return series


def city_cases_graphs(spark: SparkSession, tables_dir: str, publish_root: str | None = None) -> DataFrame:
    """Case counts by city name for every name in the latest snapshot, suppressed days removed."""
    root = publish_root or work_dir(spark, "city_cases_graphs")
    valid = with_report_day(_reports(spark, tables_dir))
    names = latest_snapshot(valid).select("City_Name").distinct()
    kept = (day_records(valid).join(names, "City_Name", "left_semi")
            .filter(is_chartable("Cumulative_verified_cases")))
    graphs = kept.select(
        "City_Name", "City_Code", F.col(DAY).alias("Date"),
        counter_value("Cumulative_verified_cases").alias("cases"),
        F.max(DAY).over(Window.partitionBy("City_Name")).alias("last_update")).checkpoint()
    packed = graphs.groupBy("City_Name").agg(
        F.sort_array(F.collect_list(F.struct("Date", "City_Code", "cases"))).alias("_s"),
        F.max("last_update").alias("last_update"))
    entries = to_entries(packed.select("City_Name", F.col("_s.Date").alias("Date"),
                                       F.col("_s.City_Code").alias("City_Code"),
                                       F.col("_s.cases").alias("cases"), "last_update"),
                         "graphs", "City_Name", ["Date", "City_Code", "cases", "last_update"])
    publish_branches(spark, entries, root)
    return graphs


def city_records_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the raw rows unchanged, then load the typed table; invalid dates go to quarantine.

    Versioned folders under ``out_root``: ``raw``, ``typed`` and ``quarantine``; each run
    replaces them by writing a newer version.
    """
    root = out_root or work_dir(spark, "city_records_ingest")
    landed = write_version(spark, _reports(spark, tables_dir), f"{root}/raw").dropDuplicates(["_id"])
    # feeds both the quarantine and the typed table; recomputable from the landed files
    landed = landed.withColumn(DAY, report_date("Date")).persist()
    try:
        write_version(spark, landed.filter(F.col(DAY).isNull()).drop(DAY), f"{root}/quarantine")
        typed = landed.filter(F.col(DAY).isNotNull()).select(
            "_id", "City_Name", "City_Code", DAY, *[parse_counter(c).alias(c) for c in COUNTERS], "fetched_at")
        return write_version(spark, typed, f"{root}/typed")
    finally:
        landed.unpersist()


def city_envelope_roundtrip(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                            page_size: int = 1000) -> DataFrame:
    """Wrap the records (by _id) into API envelopes of at most ``page_size`` and read them back."""
    root = out_root or work_dir(spark, "city_envelope_roundtrip")
    records = _reports(spark, tables_dir).select(*RECORD_COLUMNS)
    write_envelopes(records, root, "_id", page_size, "city_reports")
    return read_envelope(spark, root, records.schema)


INTEGER_COLUMNS = ["_id", "City_Code", *COUNTERS]

COUNTER_CSV_IMPORT_SQL = "SELECT " + ", ".join(
    f"CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(CAST({c} AS VARCHAR)) AS BIGINT) END AS {c}"
    for c in INTEGER_COLUMNS) + " FROM city_reports"


def counter_csv_import(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the counters as the space-separated CSV that other systems take, and read its integers back."""
    path = f"{out_root or work_dir(spark, 'counter_csv_import')}/counters-{uuid.uuid4().hex[:12]}"
    write_csv(_reports(spark, tables_dir).select("_id", "City_Name", *INTEGER_COLUMNS[1:]), path, sep=" ", quote="|")
    return read_int_csv(spark, path).select(*INTEGER_COLUMNS)


def city_per_capita_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-day cases, deaths and vaccinated per 100,000 residents, matched by city code.

    Codes are matched as numbers, so spelling differences in names do not lose a city; a
    rate is null when its cell is not numeric or the population is missing or 0.
    """
    snapshot = latest_snapshot(_reports(spark, tables_dir))
    population = read_table(spark, tables_dir, "city_population").select("city_code", "pop_total")
    joined = snapshot.join(population, snapshot["City_Code"].try_cast("bigint") == population["city_code"])
    rates = [F.when(F.col("pop_total") > 0, counter_value(c) * 100000.0 / F.col("pop_total")).alias(f"{k}_per_100k")
             for k, c in _RATE_COUNTERS.items()]
    return joined.select(snapshot["City_Code"], snapshot["City_Name"], F.col("pop_total").alias("population"), *rates)


def city_daily_increments(spark: SparkSession, tables_dir: str,
                          metrics: list[str] | None = None) -> DataFrame:
    """New cases and deaths per city and report day: each numeric cumulative value minus the
    city's previous numeric value of that counter (null for its first one).

    Suppressed and junk cells are left out rather than read as zero, so an increment may span
    several days; ``previous_date`` says from which day.  The window runs per city and counter
    over deduplicated day records, so a group holds at most one row per report day.
    """
    metrics = metrics or _INCREMENT_METRICS
    records = day_records(with_report_day(_reports(spark, tables_dir)))
    cells = records.unpivot(["City_Code", DAY], metrics, "metric", "cell")
    kept = cells.select("metric", "City_Code", DAY, counter_value("cell").alias("value")).filter(
        F.col("value").isNotNull())
    w = Window.partitionBy("metric", "City_Code").orderBy(DAY)
    return kept.select("metric", "City_Code", F.col(DAY).alias("Date"), "value",
                       F.lag(DAY).over(w).alias("previous_date"),
                       (F.col("value") - F.lag("value").over(w)).alias("increment"))


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City codes written with more than one name, across reports or against the population
    table (matched by numeric code): each spelling, where it comes from and its row count.

    These are the names the exact-name population join misses.  Names are counted per code
    with map-side combining; only codes with two or more spellings are kept.
    """
    reports = _reports(spark, tables_dir)
    feed = reports.groupBy("City_Code", F.col("City_Name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows")).withColumn("source", F.lit("feed"))
    codes = reports.select("City_Code").distinct()
    population = read_table(spark, tables_dir, "city_population")
    listed = codes.join(population, codes["City_Code"].try_cast("bigint") == population["city_code"]).select(
        codes["City_Code"], F.col("city_name").alias("name"), F.lit(1).cast("bigint").alias("n_rows"),
        F.lit("population").alias("source"))
    names = feed.unionByName(listed)
    multi = names.groupBy("City_Code").agg(F.count_distinct("name").alias("_k")).filter(F.col("_k") > 1)
    return names.join(multi.select("City_Code"), "City_Code", "left_semi").select(
        "City_Code", "name", "source", "n_rows")


def city_latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's newest record by (date, _id), whatever day it is."""
    valid = with_report_day(_reports(spark, tables_dir))
    return (valid.groupBy("City_Code")
            .agg(F.max_by(F.struct(*SOURCE_COLUMNS), F.struct(DAY, "_id")).alias("_r"))
            .select("_r.*"))


def city_first_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's first record by (date, _id): the start of its history."""
    valid = with_report_day(_reports(spark, tables_dir))
    return (valid.groupBy("City_Code")
            .agg(F.min_by(F.struct(*SOURCE_COLUMNS), F.struct(DAY, "_id")).alias("_r"))
            .select("_r.*"))


def city_run_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, in _id order, whose city differs from the row just before them."""
    rows = _reports(spark, tables_dir).select("_id", "City_Code", "Date").dropDuplicates(["_id"])
    positioned = with_positions(rows, ["_id"])
    paired = with_previous(positioned, "position", ["City_Code"])
    return (paired.filter(~F.col("City_Code").eqNullSafe(F.col("prev_City_Code")))
            .select("_id", "City_Code", "Date", "position"))


def city_row_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-based position of each distinct row within its city, by (Date text, _id)."""
    rows = _reports(spark, tables_dir).select("_id", "City_Code", "Date").dropDuplicates(["_id"])
    return with_positions(rows, ["Date", "_id"], by=["City_Code"]).select(
        "_id", "City_Code", "Date", "position")


def city_series_one(spark: SparkSession, tables_dir: str, code: str = "5000",
                    metric: str = "Cumulated_deaths") -> DataFrame:
    """One city's series of one counter without suppressed or missing days."""
    rows = _reports(spark, tables_dir).filter(F.col("City_Code") == F.lit(code))
    kept = day_records(with_report_day(rows)).filter(is_chartable(metric))
    return series_positions(kept, ["City_Code"]).select(
        F.col(DAY).alias("Date"), "position", counter_value(metric).alias("value"), "last_update")


def city_rows_unsuppressed(spark: SparkSession, tables_dir: str,
                           columns: list[str] | None = None) -> DataFrame:
    """Rows whose chosen counters are all present and none is suppressed."""
    columns = columns or ["Cumulative_verified_cases", "Cumulated_deaths", "Cumulated_vaccinated"]
    return chartable(_reports(spark, tables_dir), columns)


def city_rows_for_code(spark: SparkSession, tables_dir: str, code: str = "5000") -> DataFrame:
    """All rows of one city code, compared as exact text (pushed to the scan)."""
    return _reports(spark, tables_dir).filter(F.col("City_Code") == F.lit(code))


def city_rows_since(spark: SparkSession, tables_dir: str, day="2021-06-01") -> DataFrame:
    """Rows dated on or after ``day`` (text or date), compared as calendar dates.

    Valid dates sort as text as they do as dates, so the text is compared too: at the scan.
    """
    recent = _reports(spark, tables_dir).filter(F.col("Date") >= F.lit(str(day)))
    return recent.filter(report_date("Date") >= F.lit(day).cast("date"))


def city_counter_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each counter over its numeric cells."""
    rows = _reports(spark, tables_dir).dropDuplicates(["_id"])
    aggs = []
    for i, m in enumerate(COUNTERS):
        v = counter_value(m)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"),
                 F.stddev_samp(v).alias(f"sd{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    stats = rows.agg(*aggs)
    rows_out = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"n{i}").alias("n"),
                                  F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                                  F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
                         for i, m in enumerate(COUNTERS)])
    return stats.select(F.inline(rows_out))


def city_counter_quartiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error at most n/accuracy) with exact count, min and max.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no task holds a column.
    """
    rows = _reports(spark, tables_dir).dropDuplicates(["_id"])
    aggs = []
    for i, m in enumerate(COUNTERS):
        v = counter_value(m)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    stats = rows.agg(*aggs)
    rows_out = F.array(*[F.struct(
        F.lit(m).alias("metric"), F.col(f"n{i}").alias("n"), F.col(f"min{i}").alias("min"),
        F.col(f"q{i}")[0].alias("q1"), F.col(f"q{i}")[1].alias("median"), F.col(f"q{i}")[2].alias("q3"),
        F.col(f"max{i}").alias("max")) for i, m in enumerate(COUNTERS)])
    return stats.select(F.inline(rows_out))


def city_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids held by two or more rows, with their row counts."""
    return (_reports(spark, tables_dir).groupBy("_id").agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("n_rows") > 1))


def city_reports_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of the feed (nulls equal to nulls)."""
    return _reports(spark, tables_dir).distinct()


def top_cities_by_cases(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """First ``n`` snapshot records by verified cases (non-numeric last), ties by code.

    ``orderBy().limit()`` plans as a per-partition top-k; the window numbers at most n rows.
    """
    snapshot = latest_snapshot(_reports(spark, tables_dir))
    cases = counter_value("Cumulative_verified_cases")
    order = [F.col("cases").desc_nulls_last(), F.col("City_Code").asc()]
    top = snapshot.select("City_Code", "City_Name", cases.alias("cases")).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("place"),
                      "City_Code", "City_Name", "cases")


def snapshot_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records as positional text cells and one JSON object each (nulls written)."""
    snapshot = latest_snapshot(_reports(spark, tables_dir))
    return snapshot.select(
        "City_Code",
        F.array(*[F.col(c).cast("string") for c in RECORD_COLUMNS]).alias("cells"),
        F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"}).alias("json"))


def snapshot_column_names() -> list[str]:
    """Column names that accompany the positional cells of ``snapshot_json_rows``."""
    return list(RECORD_COLUMNS)


def snapshot_cells_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records turned into maps of counter cells, one row per city and counter."""
    snapshot = latest_snapshot(_reports(spark, tables_dir))
    cells = F.create_map(*[x for m in COUNTERS for x in (F.lit(m), F.col(m))])
    return snapshot.select("City_Code", F.explode(cells).alias("metric", "cell"))


def report_day_shift(spark: SparkSession, tables_dir: str, days_back: int = 1) -> DataFrame:
    """Each valid report date and the ISO day ``days_back`` days before it."""
    valid = with_report_day(_reports(spark, tables_dir).select("Date"))
    return valid.select("Date", day_key(DAY, days_back).alias("day_key")).distinct()


def city_name_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct city-name spelling of the feed and the population table."""
    feed = _reports(spark, tables_dir).select(F.col("City_Name").alias("name"))
    population = read_table(spark, tables_dir, "city_population").select(F.col("city_name").alias("name"))
    return feed.union(population).distinct()


def city_columns_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, date and three counters, renamed, taken before the population join."""
    return _reports(spark, tables_dir).select(
        F.col("City_Name").alias("city"), F.col("Date").alias("day"),
        F.col("Cumulated_deaths").alias("deaths"), F.col("Cumulative_verified_cases").alias("cases"),
        F.col("Cumulated_vaccinated").alias("vaccinated"))


def population_long_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population counts unstacked: one row per locality and count column."""
    population = read_table(spark, tables_dir, "city_population")
    return population.unpivot(["city_code"], ["pop_total", "pop_group_a", "pop_group_b", "pop_group_c"],
                              "series", "value")


def table_row_counts(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Stored row count of every input table (Parquet footers; no column is read)."""
    counts = [read_table(spark, tables_dir, t).groupBy().count()
              .select(F.lit(t).alias("table_name"), F.col("count").alias("n_rows"))
              for t in (tables or INPUT_TABLES)]
    return reduce(DataFrame.unionByName, counts)
