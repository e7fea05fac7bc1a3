"""Lines of command, file exchange and the morning run.  All rows are made up for the tests."""

from collections import defaultdict

import duckdb
import pytest

from feedworks.operators.documents import school_fields
from feedworks.operators.panel import COUNTERS, latest_snapshot
from feedworks.plans.city import counter_csv_import
from feedworks.plans.morning import BRANCHES, morning_publish
from feedworks.plans.staff import staff_reporting_depth
from feedworks.sinks.publish import publish_branches, read_tree
from feedworks.sources.exports import import_exports, imported


def line_of_command(supervisors: dict, person: int) -> tuple:
    """(outcome, levels, top_id, cycle_id), one step at a time."""
    passed = []
    while person not in passed:
        passed.append(person)
        above = supervisors[person]
        outcome = "top" if not above else "conflict" if len(above) > 1 else None if above <= supervisors.keys() else "missing"
        if outcome:
            return outcome, len(passed) - 1, person, None
        person = min(above)
    first = passed.index(person)
    return "cycle", first, None, min(passed[first:])


def expected_lines(links) -> set:
    supervisors = defaultdict(set)
    for person, above in links:
        if person is not None:
            supervisors[person] |= {above} - {None}
    supervisors = dict(supervisors)
    return {(p, *line_of_command(supervisors, p)) for p in supervisors}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lines_of_command_on_stored_tables(spark, data_root, tables):
    links = duckdb.sql(" UNION ALL ".join(
        f"SELECT emp_id, super_id FROM '{data_root}/{tables}/{t}.parquet'" for t in ("staff", "acquired_staff"))).fetchall()
    got = staff_reporting_depth(spark, f"{data_root}/{tables}").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == expected_lines(links)


def test_long_lines_and_cycles_of_command(spark, tmp_path):
    chain = [(i, i - 1) for i in range(1, 100)] + [(0, None)]
    cycle = [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300 + i, 299 + i) for i in range(1, 20)] + [(300, 203)]
    odd = [(400, 400), (401, 999), (402, 1), (402, 2), (403, 402), (None, 5), (404, None), (404, 50)]
    spark.createDataFrame(chain + odd, "emp_id long, super_id long").write.parquet(f"{tmp_path}/staff.parquet")
    spark.createDataFrame(cycle, "emp_id long, super_id long").write.parquet(f"{tmp_path}/acquired_staff.parquet")
    got = staff_reporting_depth(spark, str(tmp_path)).collect()
    assert set(map(tuple, got)) == expected_lines(chain + cycle + odd) and len(got) == 100 + 27 + 5


def test_counters_stay_in_place_whatever_a_name_holds(spark, tmp_path):
    names = ["a b", 'q"|x', "||", "line\nbreak", "back\\|slash\\", "", None, " "]
    rows = [(i, n, str(i), " 120", "-5", "+7", "<15", "120.0", None) for i, n in enumerate(names)] + [(None,) * 9]
    schema = "_id long, City_Name string, City_Code string, " + ", ".join(f"{c} string" for c in COUNTERS)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/city_reports.parquet")
    got = counter_csv_import(spark, str(tmp_path)).collect()
    want = [(i, i, 120, -5, 7, None, None, None) for i in range(len(names))] + [(None,) * 8]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_a_snapshot_as_of_an_earlier_day(spark):
    df = spark.createDataFrame([(1, "a", "2021-01-01"), (2, "a", "2021-01-02"), (3, "b", "2021-01-05"), (4, "b", "soon")],
                               "_id long, City_Code string, Date string")
    assert [r["_id"] for r in latest_snapshot(df, today="2021-01-04").collect()] == [2]
    assert [r["_id"] for r in latest_snapshot(df).collect()] == [3]


def test_the_morning_run_keeps_other_branches_and_replaces_its_own(spark, data_root, tmp_path):
    other = spark.createDataFrame([("notes", "1", "{}"), ("cities", "gone", "{}")], "branch string, entry string, payload string")
    publish_branches(spark, other, str(tmp_path))
    first = morning_publish(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    again = morning_publish(spark, f"{data_root}/sf0.001", str(tmp_path)).collect()
    tree = read_tree(spark, str(tmp_path))
    assert sorted(first) == sorted(again) and {r["branch"] for r in first} == set(BRANCHES)
    assert tree.where("branch = 'notes'").count() == 1 and tree.where("entry = 'gone'").count() == 0


def test_export_files_load_once(spark, tmp_path):
    files = {"quotes/a.jl": '{"author": "A", "text": " \\u05d0"}\n{"author": "A"\n\n{"author": "A", "text": " \\u05d0"}\n',
             "motorcycles/b.json": '[\n{"model": "M", "all info": ["x"]},\n{"model": "N"} x,\n{"model": "O"}\n]\n', "quotes/empty.json": "[\n]\n",
             "cars/d.jl": '{"a": 1}\n{"a": 2}\n{"a"\n'}  # no table for this spider

    def put(name, text):
        spider, file = name.split("/")
        folder = tmp_path / "files" / f"spider={spider}" / f"export_file={file}"
        folder.mkdir(parents=True)
        (folder / "part.txt").write_text(text)

    for name, text in files.items():
        put(name, text)
    load = lambda: sorted(map(tuple, import_exports(spark, f"{tmp_path}/files", f"{tmp_path}/out").collect()))
    want = [("cars", "d.jl", 2, 1), ("motorcycles", "b.json", 2, 1), ("quotes", "a.jl", 2, 1), ("quotes", "empty.json", 0, 0)]
    assert load() == want and load() == want
    put("quotes/c.jl", '{"author": "C"}')
    assert load() == sorted([*want, ("quotes", "c.jl", 1, 0)])
    quotes = imported(spark, f"{tmp_path}/out", "quotes").select("export_file", "author", "text").collect()
    assert sorted(map(tuple, quotes), key=str) == [("a.jl", "A", " א"), ("a.jl", "A", " א"), ("c.jl", "C", None)]
    assert imported(spark, f"{tmp_path}/out", "listings").count() == 2
    assert {r["line"] for r in imported(spark, f"{tmp_path}/out", "rejected").collect()} == {'{"author": "A"', '{"model": "N"} x,', '{"a"'}


def test_school_fields_are_read_on_their_own(spark):
    bodies = ['{"name": 1, "location": [1, 2.5], "fees": 7, "tags": ["a", "b"], "rating": "4.5"}',
              '{"name": "n", "location": [1, 2, 3], "fees": "7", "tags": ["a", 1], "rating": "4."}',
              '{"location": [1, "2"], "tags": [], "rating": 4}', '{"name": "n"} x']
    df = spark.createDataFrame([(b,) for b in bodies], "source string").select(*school_fields("source"))
    got = [tuple(r[c] for c in ("name", "latitude", "longitude", "fees", "tags", "rating")) for r in df.collect()]
    assert got == [(None, 1.0, 2.5, 7.0, ["a", "b"], 4.5), ("n", None, None, None, None, None),
                   (None, None, None, None, [], None), (None,) * 6]
