"""Keep the daily city report current from city records arriving as files.

Each micro-batch is merged into the current records (one row per city and report day, the
row with the highest ``_id``), so replays, repeats and late corrections for old days all
converge to the same state.  State is kept by report month: a batch writes a new folder
(numbered by the batch) holding only the months it touches, and a month's current data is
its copy in the newest complete batch folder.  A batch that already has its folder (a re-run
after a restart) is not merged twice, and nothing is deleted.  After the merge the latest
day's snapshot and totals are republished, reading only the latest month.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedworks.operators.panel import DAY, RECORD_COLUMNS, SOURCE_COLUMNS, day_records, suppressed_totals, with_report_day
from feedworks.sinks.publish import publish_branches, read_branch, to_entries
from feedworks.sinks.versioned import VersionedStore
from feedworks.streaming.files import run_each_batch, stream_files

TOTALS_SCHEMA = "metric string, total bigint, n_suppressed bigint, last_update string"
PART = "report_month"
#: Records of one month that a task writes; beyond that the month's cities are dealt to more tasks by a hash.
TASK_ROWS = 500_000
#: Branches of the published tree that every batch replaces.
BRANCHES = ["cities", "totals"]
STATE_SCHEMA = ("_id bigint, City_Name string, City_Code string, Date string, Cumulative_verified_cases string, "
                "Cumulated_recovered string, Cumulated_deaths string, Cumulated_number_of_tests string, "
                "Cumulated_number_of_diagnostic_tests string, Cumulated_vaccinated string, fetched_at timestamp, "
                f"{DAY} date, {PART} string")


def current_months(spark: SparkSession, state_root: str, before: int | None = None) -> dict[str, str]:
    """Month -> folder of its current records, from the newest complete batch holding it."""
    return VersionedStore(spark, state_root).current_parts(PART, before)


def read_months(spark: SparkSession, months: dict[str, str]) -> DataFrame | None:
    """The given months' records: one scan per batch folder that holds any of them."""
    return VersionedStore(spark, "").read_parts(months, STATE_SCHEMA)


def _share(rows: dict[str, int]) -> Column:
    """Which of its month's tasks writes a record, for months of so many ``rows``."""
    large = {month: n // TASK_ROWS + 1 for month, n in rows.items() if n >= TASK_ROWS}
    if not large:
        return F.lit(0)
    tasks = F.create_map(*[F.lit(x) for item in large.items() for x in item])[F.col(PART)]
    return F.pmod(F.xxhash64("City_Code"), F.coalesce(tasks, F.lit(1)))


def merge_into_state(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Merge the batch into the months it touches, written as batch folder ``batch_id + 1``."""
    store = VersionedStore(spark, state_root)
    if store.has_version(batch_id + 1):
        return
    incoming = with_report_day(batch.select(*SOURCE_COLUMNS))
    incoming = incoming.withColumn(PART, F.date_format(DAY, "yyyy-MM"))
    # at most one row per month of the reporting span reaches the driver
    rows = Counter(dict(incoming.groupBy(PART).count().collect()))
    if not rows:
        return
    current = current_months(spark, state_root, before=batch_id + 1)
    base = read_months(spark, {m: p for m, p in current.items() if m in rows})
    candidates = incoming
    if base is not None:
        candidates = base.select(*incoming.columns).unionByName(incoming)
        rows.update(dict(base.groupBy(PART).count().collect()))
    store.write(day_records(candidates).repartition(PART, _share(rows)), number=batch_id + 1, partition_by=[PART])


def publish_report(spark: SparkSession, state_root: str, publish_root: str) -> None:
    """Republish the latest day's per-city snapshot and the totals from the current records."""
    months = current_months(spark, state_root)
    if not months:
        return
    last_month = max(months)
    state = read_months(spark, {last_month: months[last_month]})
    snapshot = state.filter(F.col(DAY) == state.select(F.max(DAY)).scalar())
    entries = to_entries(snapshot, "cities", "City_Code", RECORD_COLUMNS).unionByName(
        to_entries(suppressed_totals(snapshot), "totals", "metric",
                   ["metric", "total", "n_suppressed", "last_update"]))
    publish_branches(spark, entries, publish_root, BRANCHES)


def refresh_city_report(spark: SparkSession, input_dir: str, schema: StructType, state_root: str,
                        publish_root: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now (in batches of ``max_files_per_trigger`` files, or
    all at once), then return the published totals."""
    stream = stream_files(spark, input_dir, schema, max_files_per_trigger)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        merge_into_state(spark, batch, batch_id, state_root)
        publish_report(spark, state_root, publish_root)

    run_each_batch(stream, on_batch, checkpoint_dir)
    return read_branch(spark, publish_root, "totals", TOTALS_SCHEMA).drop("entry")
