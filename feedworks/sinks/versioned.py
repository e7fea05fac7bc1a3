"""A dataset kept as numbered, immutable version folders.

Each write goes to a new folder ``v=<n>-<tag>`` next to the previous ones; a version counts
once Spark's job commit has written its ``_SUCCESS`` marker.  Nothing is ever deleted:
readers of an older version are never disturbed, a failed or retried write leaves at most an
incomplete folder that readers ignore, and "replacing" a dataset means writing a newer
version.

A dataset partitioned by a column can also be replaced in part: a version then holds only the
parts it replaces, and a part's current rows are its copy in the newest version that has one.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def fs_path(self, path):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path) if isinstance(path, str) else path
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def complete_versions(self) -> list[tuple[int, str]]:
        """(number, folder) of every complete version, oldest first."""
        fs, root = self.fs_path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith("v=")):
                continue
            number = name[2:].split("-", 1)[0]
            marker = self.spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if number.isdigit() and fs.exists(marker):
                found.append((int(number), f"{self.root}/{name}"))
        return sorted(found)

    def current_path(self, before: int | None = None) -> str | None:
        """Folder of the newest complete version (numbered below ``before`` when given)."""
        found = [v for v in self.complete_versions() if before is None or v[0] < before]
        return found[-1][1] if found else None

    def read(self, before: int | None = None) -> DataFrame | None:
        path = self.current_path(before)
        return self.spark.read.parquet(path) if path else None

    def current_parts(self, column: str, before: int | None = None, wanted: set[str] | None = None) -> dict[str, str]:
        """Value of the partition ``column`` -> folder of its current rows.

        With ``wanted`` only those values count, and the search ends at the version that completes them.
        """
        found: dict[str, str] = {}
        for number, folder in reversed(self.complete_versions()):
            if before is not None and number >= before:
                continue
            if wanted is not None and wanted <= found.keys():
                break
            fs, path = self.fs_path(folder)
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                value = unquote(name[len(column) + 1:])
                if status.isDirectory() and name.startswith(f"{column}=") and (wanted is None or value in wanted):
                    found.setdefault(value, f"{folder}/{name}")
        return found

    def read_parts(self, parts: dict[str, str], schema: str) -> DataFrame | None:
        """The rows of ``parts``: one scan per version folder that holds any of them."""
        by_folder: dict[str, list[str]] = {}
        for path in parts.values():
            by_folder.setdefault(path.rsplit("/", 1)[0], []).append(path)
        scans = [self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
                 for folder, paths in sorted(by_folder.items())]
        return reduce(DataFrame.unionByName, scans) if scans else None

    def has_version(self, number: int) -> bool:
        return any(n == number for n, _ in self.complete_versions())

    def write(self, df: DataFrame, number: int | None = None,
              partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> str:
        """Write ``df`` as a new version (next number by default) and return its folder."""
        if number is None:
            found = self.complete_versions()
            number = (found[-1][0] if found else 0) + 1
        path = f"{self.root}/v={number:06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def write_sorted(spark: SparkSession, df: DataFrame, root: str, keys: list[str], lookup: str,
                 partition_by: list[str] | None = None) -> str:
    """Write ``df`` in the order of ``keys`` as a new version, for reads by single values of ``lookup``.

    Rows lie together by key over all files, so the least and greatest value of a file, row group
    or page rule most of them out, and a bloom filter rules out row groups in between.
    """
    keys = [*(partition_by or []), *keys]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    options = {f"parquet.bloom.filter.enabled#{lookup}": "true", "parquet.page.row.count.limit": "1000"}
    return VersionedStore(spark, root).write(ordered, partition_by=partition_by, options=options)


def write_version(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the newest version under ``root`` and return it as stored."""
    return spark.read.parquet(VersionedStore(spark, root).write(df))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version under ``root``."""
    current = VersionedStore(spark, root).read()
    if current is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return current
