"""Company tables: keyed loads, key checks, foreign keys, lookups, SQL reports, exports.

The ``*_SQL`` constants are reference SQL (DuckDB dialect) for the job of the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.functions.types import normalize_types
from feedworks.operators.chains import follow_into_cycles
from feedworks.operators.ordering import with_positions
from feedworks.session import work_dir
from feedworks.sinks.bucketed import write_bucketed
from feedworks.sinks.delivery import FolderReceiver, deliver_rows
from feedworks.sinks.documents import upsert_documents
from feedworks.sinks.tables import insert_new_keys, path_exists, run_sql
from feedworks.sinks.versioned import write_version
from feedworks.sources.tables import read_table

STAFF_COLUMNS = ["emp_id", "first_name", "last_name", "birth_day", "sex", "salary", "super_id", "branch_id"]
STAFF_SCHEMA = ("emp_id bigint, first_name string, last_name string, birth_day date, sex string, "
                "salary int, super_id bigint, branch_id int")

STAFF_TABLE_LOAD_SQL = """WITH one AS (SELECT DISTINCT * FROM staff)
SELECT * FROM one WHERE emp_id IN (SELECT emp_id FROM one GROUP BY emp_id HAVING count(*) = 1)"""

STAFF_DUPLICATE_IDS_SQL = """SELECT emp_id, count(*) AS n_rows,
  count(DISTINCT (first_name, last_name, birth_day, sex, salary, super_id, branch_id)) AS n_versions
FROM staff GROUP BY emp_id HAVING count(*) > 1"""

STAFF_ORPHAN_NULLING_SQL = """SELECT emp_id, first_name, last_name, birth_day, sex, salary,
  CASE WHEN super_id IN (SELECT emp_id FROM staff) THEN super_id END AS super_id,
  CASE WHEN branch_id IN (SELECT branch_id FROM branches) THEN branch_id END AS branch_id
FROM staff"""

STAFF_BRANCH_LOOKUP_SQL = """SELECT s.emp_id, s.branch_id, b.branch_name
FROM staff s LEFT JOIN branches b ON s.branch_id = b.branch_id"""

STAFF_MANAGER_PAIRS_SQL = """SELECT e.emp_id, e.super_id, e.first_name AS emp_name, s.first_name AS super_name
FROM staff e JOIN staff s ON e.super_id = s.emp_id"""

STAFF_PAID_ABOVE_SUPERVISOR_SQL = """SELECT DISTINCT e.emp_id, e.super_id, e.salary, s.salary AS super_salary
FROM staff e JOIN staff s ON e.super_id = s.emp_id WHERE e.salary > s.salary"""

STAFF_FILTERED_SCAN_SQL = "SELECT * FROM staff WHERE salary > 80000 AND sex = 'F'"

STAFF_BRANCH_SQL_REPORT_SQL = """SELECT b.branch_id, b.branch_name, count(s.emp_id) AS n_rows,
  CAST(sum(s.salary) AS BIGINT) AS total_salary
FROM branches b LEFT JOIN staff s ON s.branch_id = b.branch_id
GROUP BY b.branch_id, b.branch_name"""

STAFF_SALARY_SUM_SQL = "SELECT CAST(0 + coalesce(sum(salary), 0) AS BIGINT) AS total FROM staff"

STAFF_TYPES_NORMALIZE_SQL = """SELECT emp_id, first_name, last_name, strftime(birth_day, '%Y-%m-%d') AS birth_day,
  sex, salary, super_id, branch_id FROM staff"""

STAFF_ROWS_DELIVERY_SQL = "SELECT DISTINCT * FROM staff"

TABLE_EXPORT_TO_DOCUMENTS_SQL = """WITH one AS (SELECT DISTINCT * FROM staff WHERE branch_id = 2),
num AS (SELECT *, CAST(row_number() OVER (ORDER BY emp_id NULLS FIRST, first_name NULLS FIRST,
          last_name NULLS FIRST, birth_day NULLS FIRST, sex NULLS FIRST, salary NULLS FIRST,
          super_id NULLS FIRST, branch_id NULLS FIRST) - 1 AS INTEGER) AS row_no FROM one),
cells AS (
  SELECT row_no, 0 AS item_no, 'emp_id' AS column_name, CAST(emp_id AS VARCHAR) AS value FROM num
  UNION ALL SELECT row_no, 1, 'first_name', first_name FROM num
  UNION ALL SELECT row_no, 2, 'last_name', last_name FROM num
  UNION ALL SELECT row_no, 3, 'birth_day', strftime(birth_day, '%Y-%m-%d') FROM num
  UNION ALL SELECT row_no, 4, 'sex', sex FROM num
  UNION ALL SELECT row_no, 5, 'salary', CAST(salary AS VARCHAR) FROM num
  UNION ALL SELECT row_no, 6, 'super_id', CAST(super_id AS VARCHAR) FROM num
  UNION ALL SELECT row_no, 7, 'branch_id', CAST(branch_id AS VARCHAR) FROM num)
SELECT 'staff row ' || row_no || ' item ' || item_no AS doc_id, row_no, CAST(item_no AS INTEGER) AS item_no,
       column_name, value FROM cells"""


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff")


def _branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "branches")


def keyed_load(spark: SparkSession, df: DataFrame, key: str, table_path: str,
               quarantine_path: str) -> DataFrame:
    """Load ``df`` into a table keyed by ``key``.

    Exact repeats collapse; a key held by two or more different rows breaks the key, so all
    of its rows go to quarantine and none is loaded.  A row already in the table is skipped; one
    that differs from the stored row of its key goes to quarantine, and the stored row stays.
    """
    distinct = df.distinct()
    broken = distinct.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if path_exists(spark, table_path):
        stored = spark.read.parquet(table_path)
        changed = distinct.join(stored.select(key), key, "left_semi").select(stored.columns).exceptAll(stored)
        broken = broken.union(changed.select(key)).distinct()
    write_version(spark, df.join(broken, key, "left_semi"), quarantine_path)
    return insert_new_keys(spark, distinct.join(broken, key, "left_anti"), table_path, [key])


def staff_table_load(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load staff keyed by emp_id and branches keyed by branch_id; return the staff table."""
    root = out_root or work_dir(spark, "staff_table_load")
    keyed_load(spark, _branches(spark, tables_dir), "branch_id", f"{root}/branches",
               f"{root}/quarantine/branches")
    return keyed_load(spark, _staff(spark, tables_dir), "emp_id", f"{root}/staff",
                      f"{root}/quarantine/staff")


def staff_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids held by two or more rows, with the number of distinct versions among them."""
    staff = _staff(spark, tables_dir)
    others = [c for c in STAFF_COLUMNS if c != "emp_id"]
    return (staff.groupBy("emp_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.struct(*others)).alias("n_versions"))
            .filter(F.col("n_rows") > 1))


def null_orphans(child: DataFrame, fk: str, parent_keys: DataFrame, out_name: str | None = None) -> DataFrame:
    """Set ``fk`` to null where ``parent_keys`` (one column) lacks its value (ON DELETE SET NULL).

    Adds boolean column ``out_name`` (default ``<fk>_orphan``) marking the nulled rows.
    """
    flag = out_name or f"{fk}_orphan"
    keys = parent_keys.distinct().select(F.col(parent_keys.columns[0]).alias("_pk"), F.lit(True).alias("_hit"))
    joined = child.join(keys, child[fk] == keys["_pk"], "left")
    orphan = F.col(fk).isNotNull() & F.col("_hit").isNull()
    return (joined.withColumn(flag, orphan)
            .withColumn(fk, F.when(~F.col(flag), F.col(fk)))
            .drop("_pk", "_hit"))


def staff_orphan_nulling(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Staff with branch and supervisor references to missing parents set to null.

    The orphans are listed under ``<out_root>/orphans`` as (emp_id, column, missing_value).
    """
    root = out_root or work_dir(spark, "staff_orphan_nulling")
    staff = _staff(spark, tables_dir)
    keyed = staff.withColumn("_branch", F.col("branch_id")).withColumn("_super", F.col("super_id"))
    fixed = null_orphans(keyed, "branch_id", _branches(spark, tables_dir).select("branch_id"))
    fixed = null_orphans(fixed, "super_id", staff.select("emp_id")).checkpoint()
    orphans = fixed.filter("branch_id_orphan").select(
        "emp_id", F.lit("branch_id").alias("column"), F.col("_branch").cast("string").alias("missing_value")
    ).unionByName(fixed.filter("super_id_orphan").select(
        "emp_id", F.lit("super_id").alias("column"), F.col("_super").cast("string").alias("missing_value")))
    write_version(spark, orphans, f"{root}/orphans")
    return fixed.select(*STAFF_COLUMNS)


def staff_branch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staff row with its branch name (null when the branch is unknown)."""
    branches = _branches(spark, tables_dir).select("branch_id", "branch_name")
    return _staff(spark, tables_dir).join(branches, "branch_id", "left").select(
        "emp_id", "branch_id", "branch_name")


def staff_manager_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee and supervisor pairs by an inner self-join on super_id = emp_id."""
    e = _staff(spark, tables_dir).alias("e")
    s = _staff(spark, tables_dir).alias("s")
    return e.join(s, F.col("e.super_id") == F.col("s.emp_id"), "inner").select(
        F.col("e.emp_id"), F.col("e.super_id"), F.col("e.first_name").alias("emp_name"),
        F.col("s.first_name").alias("super_name"))


def store_pay_lines(spark: SparkSession, tables_dir: str, root: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Salaries of employees and of supervisors, both in equal buckets by super_id, for joins that repeat."""
    staff = _staff(spark, tables_dir).where("salary is not null")
    employees = staff.where("super_id is not null").select("emp_id", "super_id", "salary").distinct()
    supervisors = staff.where("emp_id is not null").select(
        F.col("emp_id").alias("super_id"), F.col("salary").alias("super_salary")).distinct()
    return (write_bucketed(employees, f"{root}/employees", "super_id", buckets),
            write_bucketed(supervisors, f"{root}/supervisors", "super_id", buckets))


def paid_above(employees: DataFrame, supervisors: DataFrame) -> DataFrame:
    """Pairs from ``store_pay_lines`` in which the employee earns more than the supervisor."""
    pairs = employees.join(supervisors.hint("merge"), "super_id").where("salary > super_salary")
    return pairs.select("emp_id", "super_id", "salary", "super_salary")


def staff_paid_above_supervisor(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Employees who earn more than their supervisor, for a check of the pay scale.

    Where reloads left an id with several salaries, each pair of different salaries counts once.
    """
    root = out_root or work_dir(spark, "staff_paid_above_supervisor")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return paid_above(*store_pay_lines(spark, tables_dir, root, buckets))


def staff_filtered_scan(spark: SparkSession, tables_dir: str,
                        condition: str = "salary > 80000 AND sex = 'F'") -> DataFrame:
    """All columns of the rows matching a SQL condition (pushed down to the scan)."""
    return _staff(spark, tables_dir).filter(F.expr(condition))


BRANCH_REPORT_STATEMENTS = [
    """CREATE OR REPLACE TEMPORARY VIEW branch_payroll AS
       SELECT branch_id, count(*) AS n_rows, sum(salary) AS total_salary
       FROM staff WHERE branch_id IS NOT NULL GROUP BY branch_id""",
    """SELECT b.branch_id, b.branch_name, coalesce(p.n_rows, 0) AS n_rows, p.total_salary
       FROM branches b LEFT JOIN branch_payroll p ON b.branch_id = p.branch_id""",
]


def staff_branch_sql_report(spark: SparkSession, tables_dir: str,
                            statements: list[str] | None = None) -> DataFrame:
    """Head count and payroll per branch, as SQL statements run in order over views."""
    return run_sql(spark, statements or BRANCH_REPORT_STATEMENTS,
                   {"staff": _staff(spark, tables_dir), "branches": _branches(spark, tables_dir)})


def staff_salary_sum(spark: SparkSession, tables_dir: str, initial: int = 0) -> DataFrame:
    """``initial`` plus the sum of all non-null salaries (repeats kept)."""
    return _staff(spark, tables_dir).agg(
        (F.lit(initial).cast("bigint") + F.coalesce(F.sum("salary"), F.lit(0).cast("bigint"))).alias("total"))


def staff_types_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff with every column not timestamp, bigint, int or double turned into text."""
    return normalize_types(_staff(spark, tables_dir))


def staff_rows_delivery(spark: SparkSession, tables_dir: str, receiver_root: str | None = None,
                        max_tries: int = 5, wait_seconds: float = 5.0, batch_size: int = 100,
                        send=None) -> DataFrame:
    """Deliver the distinct staff rows in batches; return what the receiver holds."""
    root = receiver_root or work_dir(spark, "staff_rows_delivery")
    sender = send or FolderReceiver(root)
    deliver_rows(_staff(spark, tables_dir).distinct(), sender, batch_size=batch_size,
                 max_tries=max_tries, wait_seconds=wait_seconds)
    return spark.read.schema(STAFF_SCHEMA).json(root)


def table_to_cells(df: DataFrame, table: str, order: list[str]) -> DataFrame:
    """One row per cell: ``<table> row <r> item <i>`` with zero-based row and column positions.

    Rows are numbered by ``order`` with the distributed position operator, so no single task
    holds the table.
    """
    numbered = with_positions(df, order, out="row_no")
    names = F.array(*[F.lit(c) for c in df.columns])
    cells = F.array(*[F.col(c).cast("string") for c in df.columns])
    exploded = numbered.select(F.col("row_no").cast("int").alias("row_no"),
                               F.posexplode(cells).alias("item_no", "value"))
    return exploded.select(
        F.format_string(f"{table} row %d item %d", "row_no", "item_no").alias("doc_id"),
        "row_no", F.col("item_no").cast("int").alias("item_no"),
        F.element_at(names, F.col("item_no") + 1).alias("column_name"), "value")


def table_export_to_documents(spark: SparkSession, tables_dir: str, condition: str = "branch_id = 2",
                              store_root: str | None = None) -> DataFrame:
    """Export the distinct matching staff rows as one document per cell, upserted by doc_id."""
    root = store_root or work_dir(spark, "table_export_to_documents")
    rows = _staff(spark, tables_dir).filter(F.expr(condition)).distinct()
    docs = table_to_cells(rows, "staff", STAFF_COLUMNS)
    return upsert_documents(spark, docs, root, key=["doc_id"])


def staff_reporting_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's line of command: its levels, where it ends and why.

    A line ends at someone without a supervisor (``top``), with a supervisor who is no employee
    (``missing``) or with several (``conflict``), or runs into a ``cycle``, named by its smallest id.
    """
    links = _staff(spark, tables_dir).select("emp_id", "super_id").union(
        read_table(spark, tables_dir, "acquired_staff").select("emp_id", "super_id")).where("emp_id is not null")
    people = links.groupBy(F.col("emp_id").alias("id")).agg(F.min("super_id").alias("up"), F.max("super_id").alias("other"))
    known = people.select(F.col("id").alias("known"))
    stop = (F.when(F.col("up").isNull(), "top").when(F.col("up") != F.col("other"), "conflict").when(F.col("known").isNull(), "missing"))
    end = F.when(stop.isNotNull(), F.struct(stop.alias("outcome"), F.lit(None).cast("long").alias("cycle_id")))
    nodes = people.join(known, F.col("up") == F.col("known"), "left").select("id", "up", end.alias("end")).checkpoint()
    lines = follow_into_cycles(nodes, lambda members: members.select("id", F.struct(F.lit("cycle").alias("outcome"), "cycle_id").alias("end")))
    return lines.select(F.col("id").alias("emp_id"), "end.outcome", F.col("levels").cast("int").alias("levels"),
                        F.when(F.col("end.outcome") != "cycle", F.col("top")).alias("top_id"), "end.cycle_id")
