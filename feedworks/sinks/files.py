"""File writers: CSV and JSON-lines feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: Rows of one CSV file: a file whose cells hold line breaks is read by one task.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", quote: str = '"',
              mode: str = "errorifexists") -> None:
    """CSV keeping spaces; nulls are written as empty cells, and quotes inside a cell twice."""
    (df.write.mode(mode).option("header", header).option("sep", sep).option("quote", quote)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("nullValue", "").option("emptyValue", "")
     .option("escape", quote).option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path))


def write_json_feed(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines, overwriting or appending; null fields are written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
