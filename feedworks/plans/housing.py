"""Census-tract jobs: reproducible split, least-squares fit, scores, predictions, CSV round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.ml import assemble_features, fit_linear, regression_scores, split_side
from feedworks.session import work_dir
from feedworks.sources.files import read_csv
from feedworks.sinks.files import write_csv
from feedworks.sources.tables import read_table

FEATURES = ["crime_rate", "zoned_share", "industry_share", "river_side", "nox_level", "rooms",
            "old_share", "job_distance", "highway_access", "tax_rate", "pupil_teacher",
            "park_share", "low_income_share"]
LABEL = "medv"

HOUSING_SPLIT_SQL = """SELECT DISTINCT tract_id,
  CASE WHEN tract_id % 10 IN (0, 1, 2) THEN 'test' ELSE 'train' END AS side FROM housing"""

HOUSING_CSV_LOAD_SQL = "SELECT * FROM housing"

HOUSING_FEATURE_SUMMARY_SQL = "WITH one AS (SELECT DISTINCT * FROM housing)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM one" for c in [*FEATURES, "medv"])


def housing_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tract and its side, decided by the tract id alone."""
    housing = read_table(spark, tables_dir, "housing")
    return housing.select("tract_id", split_side("tract_id").alias("side")).distinct()


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    housing = (read_table(spark, tables_dir, "housing").dropDuplicates(["tract_id"])
               .dropna(how="any", subset=[*FEATURES, LABEL]))
    data = assemble_features(housing, FEATURES).withColumn("side", split_side("tract_id"))
    return data.filter(F.col("side") == "train"), data.filter(F.col("side") == "test")


def house_price_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the training tracts; one row with the model and its scores on the test tracts."""
    train, test = _sides(spark, tables_dir)
    model = fit_linear(train, LABEL)
    scores = regression_scores(model.transform(test), LABEL)
    n_train = train.select(F.count(F.lit(1))).scalar()
    return scores.select(
        n_train.alias("n_train"), F.col("n").alias("n_test"),
        F.lit(float(model.intercept)).alias("intercept"),
        F.array(*[F.lit(float(c)) for c in model.coefficients.toArray()]).alias("coefficients"),
        "mae", "rmse", "r2")


def house_price_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted value of each test tract from the fit on the training tracts."""
    train, test = _sides(spark, tables_dir)
    model = fit_linear(train, LABEL)
    return model.transform(test).select("tract_id", LABEL, "prediction")


def housing_csv_load(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write housing as CSV with a header, read it back with inferred types, cast to the source."""
    root = out_root or work_dir(spark, "housing_csv_load")
    housing = read_table(spark, tables_dir, "housing")
    write_csv(housing, root, header=True)
    back = read_csv(spark, root, header=True, infer_schema=True)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in housing.schema.fields])


def housing_feature_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every feature and the label over
    distinct tracts, nulls left out: one aggregate pass, then an unpivot of 14 rows."""
    housing = read_table(spark, tables_dir, "housing").dropDuplicates(["tract_id"])
    columns = [*FEATURES, LABEL]
    stats = housing.agg(*[agg(c).alias(f"{name}{i}") for i, c in enumerate(columns)
                          for name, agg in [("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp),
                                            ("min", F.min), ("max", F.max)]])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
                              F.col(f"sd{i}").alias("stddev"), F.col(f"min{i}").alias("min"),
                              F.col(f"max{i}").alias("max")) for i, c in enumerate(columns)])
    return stats.select(F.inline(rows))
