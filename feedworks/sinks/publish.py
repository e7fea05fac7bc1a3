"""A published tree of named branches, as a live reporting store keeps it.

The tree is a versioned dataset of ``(branch, entry, payload)`` rows, ``payload`` being one
JSON document.  Publishing replaces the named branches whole and keeps every other branch.
Each publish writes a new version, so readers never see a half-replaced tree.

The part of a branch's name before its first slash is its section, so ``series/7`` lies in
``series``.  A version holds only the sections it touches; all others stay where they are.
Sections are folders, so keep them few and put what the data names behind the slash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.session import checkpoint_root
from feedworks.sinks.versioned import VersionedStore

ENTRY_COLUMNS = ["branch", "entry", "payload"]
SECTION = "section"
TREE_SCHEMA = f"branch string, entry string, payload string, {SECTION} string"
#: Section of branches without a name, or whose name begins with a slash.
UNNAMED = "/"


def _section(branch: str) -> str:
    return branch.split("/", 1)[0] or UNNAMED


def to_entries(df: DataFrame, branch: Column | str, entry: Column | str, payload_cols: list[str]) -> DataFrame:
    """Shape rows as branch entries; nulls are written as JSON null, not dropped."""
    b = F.lit(branch) if isinstance(branch, str) else branch
    e = F.col(entry) if isinstance(entry, str) else entry
    return df.select(
        b.cast("string").alias("branch"),
        e.cast("string").alias("entry"),
        F.to_json(F.struct(*payload_cols), {"ignoreNullFields": "false"}).alias("payload"),
    )


def publish_branches(spark: SparkSession, entries: DataFrame, root: str, branches: list[str] | None = None) -> str:
    """Replace ``branches`` (by default those present in ``entries``) whole; keep all others.

    Given ``branches`` must name every branch of ``entries``; one without entries becomes empty.
    """
    store = VersionedStore(spark, root)
    name = F.nullif(F.substring_index("branch", "/", 1), F.lit(""))
    merged = entries.select(*ENTRY_COLUMNS).withColumn(SECTION, F.coalesce(name, F.lit(UNNAMED)))
    if branches is not None:
        touched = {_section(b) for b in branches}
        stray = F.raise_error(F.concat(F.lit("entries of a branch that is not replaced: "), F.coalesce("branch", F.lit("null"))))
        merged = merged.withColumn("branch", F.when(F.col("branch").isin(branches), F.col("branch")).otherwise(stray.cast("string")))
        # a row without values keeps the folder of a section that has become empty
        merged = merged.unionByName(spark.createDataFrame([(None, None, None, s) for s in sorted(touched)], TREE_SCHEMA))
    elif store.complete_versions():
        checkpoint_root(spark)
        merged = merged.checkpoint()  # the entries are read three times below
        touched = {r[SECTION] for r in merged.select(SECTION).distinct().collect()}
    else:
        touched = set()
    current = store.read_parts(store.current_parts(SECTION, wanted=touched), TREE_SCHEMA)
    if current is not None:
        current = current.where(F.coalesce(*ENTRY_COLUMNS).isNotNull())
        if branches is None:
            replaced = merged.select(F.col("branch").alias("replaced")).distinct()
            kept = current.join(replaced, F.col("branch").eqNullSafe(F.col("replaced")), "left_anti")
        else:
            kept = current.where(~F.coalesce(F.col("branch").isin(branches), F.lit(False)))
        merged = kept.unionByName(merged)
    return store.write(merged, partition_by=[SECTION])


def read_tree(spark: SparkSession, root: str, sections: set[str] | None = None) -> DataFrame:
    """All entries of the current published tree, or those of some of its sections."""
    store = VersionedStore(spark, root)
    if not store.complete_versions():
        raise FileNotFoundError(f"nothing published under {root}")
    current = store.read_parts(store.current_parts(SECTION, wanted=sections), TREE_SCHEMA)
    if current is None:
        current = spark.createDataFrame([], TREE_SCHEMA)
    return current.where(F.coalesce(*ENTRY_COLUMNS).isNotNull()).select(*ENTRY_COLUMNS)


def read_branch(spark: SparkSession, root: str, branch: str, schema: StructType | str) -> DataFrame:
    """Entries of one branch with their payload decoded under ``schema``."""
    tree = read_tree(spark, root, {_section(branch)})
    return (tree.filter(F.col("branch") == branch)
            .select("entry", F.from_json("payload", schema).alias("p"))
            .select("entry", "p.*"))
