"""File readers: text lines, JSON lines, JSON arrays and CSV, all split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line (column ``value``), local or any Hadoop filesystem."""
    return spark.read.text(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str,
                    corrupt_column: str = "corrupt") -> DataFrame:
    """One JSON object per line under an explicit schema; unparseable lines kept raw."""
    schema_text = schema if isinstance(schema, str) else schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return (spark.read.schema(f"{schema_text}, {corrupt_column} string")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
            .json(path))


def read_json_array(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Files each holding one top-level JSON array; files are read in parallel."""
    return spark.read.schema(schema).option("multiLine", "true").json(path)


def read_csv(spark: SparkSession, path: str, header: bool = True, schema: StructType | str | None = None,
             infer_schema: bool = False, sep: str = ",", quote: str = '"') -> DataFrame:
    """CSV with spaces preserved; an empty cell reads as null, and cells may hold line breaks."""
    reader = (spark.read.option("header", header).option("sep", sep).option("quote", quote)
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("nullValue", "").option("escape", quote).option("multiLine", "true"))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def read_int_csv(spark: SparkSession, path: str, sep: str = " ", quote: str = "|") -> DataFrame:
    """Integer CSV with a header line; a cell that is not an integer becomes null in place."""
    raw = read_csv(spark, path, header=True, sep=sep, quote=quote)
    return raw.select(*[F.when(F.col(c).rlike(r"\A *[+-]?[0-9]+ *\z"), F.trim(F.col(c)).try_cast("bigint")).alias(c) for c in raw.columns])
