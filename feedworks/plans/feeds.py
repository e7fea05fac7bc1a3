"""Crawler export jobs: parse quote and listing exports, count, normalize, classify, re-export.

The ``*_SQL`` constants are reference SQL (DuckDB dialect) for the job of the same name.
"""

from __future__ import annotations

import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.cells import first_token, share, strip_quotes, strip_spaces
from feedworks.functions.json import json_text, string_field
from feedworks.operators.feeds import (LISTING_FIELDS, LISTING_TEXT_FIELDS, export_objects,
                                       listing_rows, quarantine_unparsed, quote_rows)
from feedworks.session import work_dir
from feedworks.sinks.files import write_json_feed
from feedworks.sinks.models import load_model, save_model
from feedworks.sinks.publish import publish_branches, read_branch, to_entries
from feedworks.sinks.tables import replace_table
from feedworks.sources.tables import read_table

LISTING_SCHEMA = ("line_id bigint, model string, price string, all_info array<string>, engine string, "
                  "mileage string, gears string, color string")
FUEL_WORDS = ["Petrol", "Electric", "Diesel"]
GEAR_WORDS = ["Manual", "Automatic"]

# Parsed export objects in DuckDB: layout lines skipped, one trailing comma dropped.
_OBJECTS = """objs AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM (
    SELECT *, regexp_replace(line, ',$', '') AS t FROM feed_lines
    WHERE spider = '{spider}' AND line NOT IN ('', '[', ']')))"""


def _str(key: str) -> str:
    path = f'$."{key}"'
    return f"CASE WHEN json_type(t, '{path}') = 'VARCHAR' THEN t->>'{path}' END"


_LISTINGS = "WITH " + _OBJECTS.format(spider="motorcycles") + f""",
listings AS (SELECT line_id, export_file, {_str('model')} AS model, {_str('price')} AS price,
  CASE WHEN json_type(t, '$."all info"') = 'ARRAY' THEN CAST(json_extract(t, '$."all info"') AS VARCHAR[]) END AS all_info,
  {_str('engine')} AS engine, {_str('mileage')} AS mileage, {_str('gears')} AS gears, {_str('color')} AS color
  FROM objs WHERE ok)"""
_QUOTES = "WITH " + _OBJECTS.format(spider="quotes") + f""",
quotes AS (SELECT line_id, {_str('author')} AS author, {_str('text')} AS text, line FROM objs WHERE ok)"""

QUOTE_FEED_PARSE_SQL = "WITH " + _OBJECTS.format(spider="quotes") + f"""
SELECT line_id, CASE WHEN ok THEN {_str('author')} END AS author, CASE WHEN ok THEN {_str('text')} END AS text,
       CASE WHEN NOT ok THEN line END AS corrupt FROM objs"""

QUOTE_FEED_AUTHOR_COUNTS_SQL = _QUOTES + """
SELECT split_part(author, ' ', 1) AS first_author_name, CAST(count(*) AS INTEGER) AS quotes_count
FROM quotes WHERE author IS NOT NULL AND author <> '' GROUP BY 1"""

QUOTE_TEXT_STRIP_SQL = _QUOTES + """
SELECT line_id, replace(replace(text, '''', ''), '"', '') AS text_clean FROM quotes WHERE text IS NOT NULL"""

QUOTE_WORD_COUNTS_SQL = """SELECT n.needle, count(f.line) AS n_lines
FROM (VALUES ('hope'), ('time'), ('אור')) n(needle)
LEFT JOIN feed_lines f ON f.spider = 'quotes' AND contains(f.line, n.needle) GROUP BY n.needle"""

FEED_FILE_LINE_COUNTS_SQL = """SELECT export_file, spider, count(*) AS n_lines,
  count(*) FILTER (WHERE length(line) = 0) AS n_empty FROM feed_lines GROUP BY export_file, spider"""

LISTING_FEED_PARSE_SQL = _LISTINGS + "\nSELECT * FROM listings"

LISTING_ROWS_COMPLETE_SQL = _LISTINGS + """
SELECT line_id, model, price, all_info, engine, mileage, gears, color FROM listings
WHERE model IS NOT NULL AND price IS NOT NULL AND all_info IS NOT NULL AND engine IS NOT NULL
  AND mileage IS NOT NULL AND gears IS NOT NULL AND color IS NOT NULL"""

LISTING_FEED_EXPORT_SQL = _LISTINGS + "\nSELECT line_id, model, price, all_info, engine, mileage, gears, color FROM listings"

LISTING_FIELD_VALUE_COUNTS_SQL = _LISTINGS + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS field, {f} AS value, count(*) AS n FROM listings WHERE {f} IS NOT NULL AND {f} <> '' GROUP BY {f}"
    for f in LISTING_TEXT_FIELDS)

MOTORCYCLE_FEED_COUNTS_SQL = _LISTINGS + """
SELECT 'year' AS kind, split_part(model, ' ', 1) AS value, count(*) AS n FROM listings
WHERE model IS NOT NULL AND model <> '' GROUP BY 2
UNION ALL
SELECT 'model', model, count(*) FROM listings WHERE model IS NOT NULL AND model <> '' GROUP BY 2"""

_TRIM = "regexp_replace({c}, '^[\\s\\x{{a0}}]+|[\\s\\x{{a0}}]+$', '', 'g')"

LISTING_OPTION_CLASSIFY_SQL = _LISTINGS + f""",
opts AS (SELECT line_id, CAST(o.i - 1 AS INTEGER) AS position, all_info[o.i] AS text
         FROM listings, range(1, len(all_info) + 1) o(i) WHERE all_info IS NOT NULL),
t AS (SELECT *, {_TRIM.format(c='text')} AS tt FROM opts)
SELECT line_id, position, text,
  CASE WHEN regexp_matches(tt, '[0-9] cc') OR tt IN ('Petrol', 'Electric', 'Diesel') THEN 'engine'
       WHEN regexp_full_match(tt, '[0-9]+ km') THEN 'mileage'
       WHEN tt IN ('Manual', 'Automatic') THEN 'gears' ELSE 'color' END AS field FROM t"""

_NORMALIZED = _LISTINGS + f""",
norm AS (SELECT line_id,
  CASE WHEN regexp_matches(model, '^[0-9]+''\\s*\\S') THEN TRY_CAST(regexp_extract(model, '^([0-9]+)''', 1) AS INTEGER) END AS year,
  CASE WHEN regexp_matches(model, '^[0-9]+''\\s*\\S') THEN regexp_extract(model, '^[0-9]+''\\s*(\\S+)', 1) END AS make,
  CASE WHEN regexp_matches(model, '^[0-9]+''\\s*\\S') THEN nullif(trim(regexp_extract(model, '^[0-9]+''\\s*\\S+(.*)$', 1)), '') END AS model_name,
  CASE WHEN regexp_full_match(price, '₪?[0-9][0-9,]*') THEN TRY_CAST(replace(replace(price, '₪', ''), ',', '') AS INTEGER) END AS price,
  TRY_CAST(nullif(regexp_extract(engine, '([0-9]+) cc', 1), '') AS INTEGER) AS engine_cc,
  nullif(regexp_extract(engine, '(Petrol|Electric|Diesel)', 1), '') AS fuel,
  TRY_CAST(nullif(regexp_extract(mileage, '([0-9]+) km', 1), '') AS INTEGER) AS mileage_km,
  {_TRIM.format(c='gears')} AS gears, {_TRIM.format(c='color')} AS color
  FROM listings)"""

LISTING_NORMALIZE_SQL = _NORMALIZED + "\nSELECT * FROM norm"

LISTING_PRICE_RANGE_SQL = _NORMALIZED + """
SELECT make, model_name, min(price) AS min_price, max(price) AS max_price, count(*) AS n
FROM norm WHERE make IS NOT NULL AND price IS NOT NULL GROUP BY make, model_name"""


FEED_FIRST_FIELD_SQL = """WITH objs AS (
  SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM (
    SELECT *, regexp_replace(line, ',$', '') AS t FROM feed_lines WHERE line NOT IN ('', '[', ']'))),
k AS (SELECT line_id, t, json_keys(t)[1] AS first_key FROM objs WHERE ok),
p AS (SELECT *, '$."' || first_key || '"' AS path FROM k WHERE first_key IS NOT NULL AND first_key <> '')
SELECT line_id, first_key,
  CASE WHEN json_type(t, path) = 'VARCHAR' THEN t->>path WHEN json_type(t, path) = 'NULL' THEN NULL
       ELSE CAST(json_extract(t, path) AS VARCHAR) END AS first_value FROM p"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing_rows(export_objects(_lines(spark, tables_dir), "motorcycles"))


def quote_feed_parse(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quote lines under an explicit schema; lines that are not one object kept in ``corrupt``."""
    root = out_root or work_dir(spark, "quote_feed_parse")
    objects = export_objects(_lines(spark, tables_dir), "quotes")
    quarantine_unparsed(objects, f"{root}/quarantine")
    return objects.select(
        "line_id",
        F.when(F.col("parsed"), string_field("body", "author")).alias("author"),
        F.when(F.col("parsed"), string_field("body", "text")).alias("text"),
        F.when(~F.col("parsed"), F.col("line")).alias("corrupt"))


def count_first_names(quotes: DataFrame, author_col: str = "author") -> DataFrame:
    """Quotes per author first name (text before the first space); empty authors skipped."""
    authors = quotes.filter(F.col(author_col).isNotNull() & (F.length(author_col) > 0))
    return (authors.groupBy(first_token(author_col).alias("first_author_name"))
            .agg(F.count(F.lit(1)).cast("int").alias("quotes_count")))


def quote_feed_author_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Quotes per author first name: stored as one document, then copied into a table."""
    root = out_root or work_dir(spark, "quote_feed_author_counts")
    objects = export_objects(_lines(spark, tables_dir), "quotes")
    quarantine_unparsed(objects, f"{root}/quarantine")
    counts = count_first_names(quote_rows(objects))
    publish_branches(spark, to_entries(counts, "quote_author_counts", "first_author_name",
                                       ["quotes_count"]), f"{root}/documents")
    stored = read_branch(spark, f"{root}/documents", "quote_author_counts", "quotes_count int").select(
        F.col("entry").alias("first_author_name"), "quotes_count")
    return replace_table(spark, stored, f"{root}/table")


def kind_counts(df: DataFrame, col: str = "model") -> tuple[DataFrame, DataFrame]:
    """Counts by year token (text before the first space) and by whole value; empties skipped."""
    present = df.filter(F.col(col).isNotNull() & (F.length(col) > 0))
    years = present.groupBy(first_token(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    models = present.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return (years.select(F.lit("year").alias("kind"), "value", "n"),
            models.select(F.lit("model").alias("kind"), "value", "n"))


def motorcycle_feed_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Listings per year token and per model, stored as two separate documents."""
    root = out_root or work_dir(spark, "motorcycle_feed_counts")
    objects = export_objects(_lines(spark, tables_dir), "motorcycles")
    quarantine_unparsed(objects, f"{root}/quarantine")
    years, models = kind_counts(listing_rows(objects))
    docs = f"{root}/documents"
    publish_branches(spark, to_entries(years, "listing_year_counts", "value", ["kind", "value", "n"]), docs)
    publish_branches(spark, to_entries(models, "listing_model_counts", "value", ["kind", "value", "n"]), docs)
    schema = "kind string, value string, n bigint"
    return read_branch(spark, docs, "listing_year_counts", schema).unionByName(
        read_branch(spark, docs, "listing_model_counts", schema)).drop("entry")


def listing_feed_parse(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Listing exports (JSON lines and split JSON arrays alike) as typed rows."""
    root = out_root or work_dir(spark, "listing_feed_parse")
    objects = export_objects(_lines(spark, tables_dir), "motorcycles")
    quarantine_unparsed(objects, f"{root}/quarantine")
    return listing_rows(objects)


def feed_file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per export file, layout and empty lines included, and the empty ones."""
    return _lines(spark, tables_dir).groupBy("export_file", "spider").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.length("line") == 0).alias("n_empty"))


def feed_first_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and value of each exported object's first field, in text order."""
    objects = export_objects(_lines(spark, tables_dir)).filter("parsed")
    keyed = objects.withColumn("first_key", F.get(F.json_object_keys("text"), 0))
    keyed = keyed.filter(F.col("first_key").isNotNull() & (F.length("first_key") > 0))
    return keyed.select("line_id", "first_key", json_text(
        F.try_variant_get(F.col("body"), "$", "map<string,variant>")[F.col("first_key")]).alias("first_value"))


def listing_line_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed listing object as (key, value) rows, one per entry."""
    objects = export_objects(_lines(spark, tables_dir), "motorcycles").filter("parsed")
    entries = objects.select("line_id", F.explode(
        F.try_variant_get("body", "$", "map<string,variant>")).alias("key", "v"))
    return entries.select("line_id", "key", json_text("v").alias("value"))


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Typed year, make, model name, price, engine size, fuel, mileage, gears and colour."""
    def text(c):
        return F.when(F.length(c) > 0, c)

    def digits(c, pattern):
        found = F.regexp_extract(c, pattern, 1)
        return F.when(found != "", found.try_cast("int"))

    price_ok = F.col("price").rlike(r"\A₪?[0-9][0-9,]*\z")
    rest = F.trim(F.regexp_extract("model", r"\A[0-9]+'\s*\S+(.*)\z", 1))
    fuel = F.regexp_extract("engine", r"(Petrol|Electric|Diesel)", 1)
    return listings.select(
        "line_id",
        digits("model", r"\A([0-9]+)'").alias("year"),
        text(F.regexp_extract("model", r"\A[0-9]+'\s*(\S+)", 1)).alias("make"),
        text(rest).alias("model_name"),
        F.when(price_ok, F.regexp_replace("price", "[₪,]", "").try_cast("int")).alias("price"),
        digits("engine", r"([0-9]+) cc").alias("engine_cc"),
        F.when(fuel != "", fuel).alias("fuel"),
        digits("mileage", r"([0-9]+) km").alias("mileage_km"),
        text(strip_spaces("gears")).alias("gears"), text(strip_spaces("color")).alias("color"))


def listing_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every parsed listing export line."""
    return normalize_listings(_listings(spark, tables_dir))


def listing_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest and highest asking price and listing count per make and model."""
    typed = normalize_listings(_listings(spark, tables_dir))
    priced = typed.filter(F.col("make").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("make", "model_name").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("n"))


def listing_price_by_year(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Lowest, approximate median and highest asking price per model year.

    The median is ``percentile_approx`` (rank error at most n / accuracy): a mergeable sketch
    per partition, so a popular year never gathers all its prices in one task.
    """
    typed = normalize_listings(_listings(spark, tables_dir))
    priced = typed.filter(F.col("year").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("year").agg(
        F.min("price").alias("min_price"), F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
        F.max("price").alias("max_price"), F.count(F.lit(1)).alias("n"))


LISTING_FEED_DUPLICATES_SQL = _LISTINGS + """
SELECT model, price, all_info, engine, mileage, gears, color, count(*) AS n_copies,
       count(DISTINCT export_file) AS n_files, min(export_file) AS first_file, max(export_file) AS last_file
FROM listings GROUP BY ALL HAVING count(*) > 1"""


def listing_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings exported more than once (same seven fields, nulls equal): how many copies, in
    how many export files, and the first and last of those files by name.

    One aggregate keyed by the listing; no group is gathered into a list, so a listing
    re-exported in every file still costs one combined row per map task.
    """
    listings = _listings(spark, tables_dir)
    return (listings.groupBy(*LISTING_FIELDS)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("export_file").alias("n_files"),
                 F.min("export_file").alias("first_file"), F.max("export_file").alias("last_file"))
            .filter(F.col("n_copies") > 1))


QUOTE_FEED_DUPLICATES_SQL = _QUOTES.replace("SELECT line_id, ", "SELECT line_id, export_file, ") + """
SELECT author, text, count(*) AS n_copies, count(DISTINCT export_file) AS n_files,
       min(export_file) AS first_file, max(export_file) AS last_file
FROM quotes GROUP BY author, text HAVING count(*) > 1"""


def quote_feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes exported more than once (same author and text, nulls equal): copies, export
    files, and the first and last of those files by name."""
    quotes = quote_rows(export_objects(_lines(spark, tables_dir), "quotes"))
    return (quotes.groupBy("author", "text")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.count_distinct("export_file").alias("n_files"),
                 F.min("export_file").alias("first_file"), F.max("export_file").alias("last_file"))
            .filter(F.col("n_copies") > 1))


def classify_option(text) -> F.Column:
    """The field an option text belongs to, by the first matching rule."""
    t = strip_spaces(text)
    return (F.when(t.rlike(r"[0-9] cc") | t.isin(FUEL_WORDS), F.lit("engine"))
            .when(t.rlike(r"\A[0-9]+ km\z"), F.lit("mileage"))
            .when(t.isin(GEAR_WORDS), F.lit("gears"))
            .otherwise(F.lit("color")))


def listing_option_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each option text of each listing with the field it belongs to."""
    options = _listings(spark, tables_dir).select("line_id", F.posexplode("all_info").alias("position", "text"))
    return options.select("line_id", F.col("position").cast("int"), "text", classify_option(F.col("text")).alias("field"))


def listing_field_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per value of every text field, in one pass over an unpivot."""
    cells = _listings(spark, tables_dir).unpivot(["line_id"], LISTING_TEXT_FIELDS, "field", "value")
    present = cells.filter(F.col("value").isNotNull() & (F.length("value") > 0))
    return present.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def listing_rows_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings with all seven fields present (an empty string counts as present)."""
    return _listings(spark, tables_dir).dropna(how="any", subset=LISTING_FIELDS).select("line_id", *LISTING_FIELDS)


def listing_feed_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write listings as JSON lines (overwrite, append, overwrite) and read the folder back."""
    # the feed folder is made by this run, so its own overwrites never touch older data
    feed = f"{out_root or work_dir(spark, 'listing_feed_export')}/feed-{uuid.uuid4().hex[:12]}"
    listings = _listings(spark, tables_dir).select("line_id", *LISTING_FIELDS).checkpoint()
    write_json_feed(listings, feed, mode="overwrite")
    write_json_feed(listings, feed, mode="append")
    write_json_feed(listings, feed, mode="overwrite")
    return spark.read.schema(LISTING_SCHEMA).json(feed)


def quote_text_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote texts with straight quote characters removed."""
    quotes = quote_rows(export_objects(_lines(spark, tables_dir), "quotes"))
    return quotes.filter(F.col("text").isNotNull()).select("line_id", strip_quotes("text").alias("text_clean"))


def quote_word_counts(spark: SparkSession, tables_dir: str, needles: list[str] | None = None) -> DataFrame:
    """Quote export lines containing each needle (case-sensitive), all needles in one pass."""
    needles = needles or ["hope", "time", "אור"]
    lines = _lines(spark, tables_dir).filter(F.col("spider") == "quotes")
    counts = lines.agg(*[F.count_if(F.col("line").contains(n)).alias(f"n{i}") for i, n in enumerate(needles)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("needle"), F.col(f"n{i}").alias("n_lines")) for i, n in enumerate(needles)])))


PRICE_FACTORS = ["year", "engine_cc", "mileage_km"]


def fit_listing_prices(listings: DataFrame) -> PipelineModel:
    """Price by least squares as a constant for each make and a coefficient for each of PRICE_FACTORS (up to 4,000 makes)."""
    return Pipeline(stages=[
        StringIndexer(inputCol="make", outputCol="make_no", handleInvalid="keep"),  # a make without a price gets no constant
        OneHotEncoder(inputCols=["make_no"], outputCols=["make_is"]),
        VectorAssembler(inputCols=["make_is", *PRICE_FACTORS], outputCol="factors"),
        LinearRegression(featuresCol="factors", labelCol="price", predictionCol="expected", fitIntercept=False, solver="normal"),
    ]).fit(listings.where("price is not null"))


def estimate_prices(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Expected price of each listing, and its own price as a share of it; null for a make the model has not seen."""
    known = F.col("make_no") < len(model.stages[0].labels)
    found = model.transform(listings).select("line_id", "price", F.when(known, F.col("expected")).alias("expected_price"))
    return found.withColumn("price_ratio", share("price", "expected_price"))


def _priceable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_listings(_listings(spark, tables_dir)).dropna(subset=["make", *PRICE_FACTORS])


def listing_price_estimate(spark: SparkSession, tables_dir: str, models_root: str | None = None) -> DataFrame:
    """Fit the price model, store it as a new version, and estimate every listing from the stored model."""
    root = models_root or work_dir(spark, "listing_price_models")
    save_model(spark, fit_listing_prices(_priceable(spark, tables_dir)), root)
    return listing_price_from_stored(spark, tables_dir, root)


def listing_price_from_stored(spark: SparkSession, tables_dir: str, models_root: str, version: int | None = None) -> DataFrame:
    """Estimate every listing from a stored model (the newest by default), without a new fit."""
    return estimate_prices(_priceable(spark, tables_dir), load_model(spark, models_root, version))
