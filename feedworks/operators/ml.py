"""Least-squares regression with Spark ML: features, reproducible split, fit, scores."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack the feature columns into one vector column."""
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="error").transform(df)


def split_side(key: str, test_residues: tuple[int, ...] = (0, 1, 2), modulus: int = 10) -> Column:
    """``test`` or ``train`` from the key alone, so the split ignores partitioning and order."""
    return F.when(F.pmod(F.col(key), F.lit(modulus)).isin(list(test_residues)), F.lit("test")).otherwise(F.lit("train"))


def fit_linear(train: DataFrame, label: str, features: str = "features") -> LinearRegressionModel:
    """Ordinary least squares with an intercept and no penalty (normal equations)."""
    return LinearRegression(featuresCol=features, labelCol=label, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, solver="normal").fit(train)


def regression_scores(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """MAE, RMSE and R² (about the mean of the scored rows) in one aggregate pass."""
    err = F.col(prediction) - F.col(label)
    stats = predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                            F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                            F.sum(F.col(label)).alias("s1"), F.sum(F.col(label) * F.col(label)).alias("s2"))
    sst = F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")
    return stats.select("n", "mae", F.sqrt("mse").alias("rmse"), (F.lit(1.0) - F.col("sse") / sst).alias("r2"))
