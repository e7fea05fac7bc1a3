"""File readers on small files written by the test."""

import json

from feedworks.sinks.files import write_csv
from feedworks.sources.files import read_csv, read_int_csv, read_json_array, read_json_lines, read_lines


def test_lines_and_json_lines(spark, tmp_path):
    path = tmp_path / "quotes.jl"
    rows = [{"author": "Ada", "text": "“one”"}, {"author": "Yael", "text": "שלום, 'two'"}]
    path.write_text("\n".join([json.dumps(r, ensure_ascii=i == 0) for i, r in enumerate(rows)] + ["{broken", ""]) + "\n",
                    encoding="utf-8")
    assert read_lines(spark, str(path)).count() == 4  # two objects, a broken line, a blank line
    got = read_json_lines(spark, str(path), "author string, text string").collect()
    parsed = [(r["author"], r["text"]) for r in got if r["corrupt"] is None and r["author"] is not None]
    assert parsed == [(r["author"], r["text"]) for r in rows]
    assert [r["corrupt"] for r in got if r["corrupt"] is not None] == ["{broken"]


def test_json_array_files(spark, tmp_path):
    for i in range(3):
        doc = [{"model": f"20{i}0' Make", "price": "₪1,000", "all info": ["a ", "b"]}] * (i + 1)
        (tmp_path / f"f{i}.json").write_text(json.dumps(doc, indent=1), encoding="utf-8")
    df = read_json_array(spark, str(tmp_path), "model string, price string, `all info` array<string>")
    assert df.count() == 6
    assert {tuple(r["all info"]) for r in df.collect()} == {("a ", "b")}


def test_int_csv_keeps_positions(spark, tmp_path):
    path = tmp_path / "ints.csv"
    path.write_text("a b c\n1 |2| x\n-4 5.5 6\n", encoding="utf-8")
    got = [tuple(r) for r in read_int_csv(spark, str(path)).orderBy("c").collect()]
    assert sorted(got, key=str) == sorted([(1, 2, None), (-4, None, 6)], key=str)


def test_csv_round_trip_keeps_spaces_and_nulls(spark, tmp_path):
    df = spark.createDataFrame([(" padded ", None, 1.5), ("", "x", None)], "a string, b string, c double")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), schema="a string, b string, c double")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(" padded ", None, 1.5), (None, "x", None)], key=str)


def test_generated_rows_ignore_partitioning(spark):
    from feedworks.sources.generated import generate_rows

    a = {tuple(r) for r in generate_rows(spark, 1001, width=30, seed=7, partitions=1).collect()}
    b = {tuple(r) for r in generate_rows(spark, 1001, width=30, seed=7, partitions=9).collect()}
    assert a == b and len(a) == 1001
    assert all(-100 <= v <= 100 and len(t) == 30 and t.isascii() and t.islower() for _, v, t in a)
    assert {i for i, _, _ in a} == set(range(1001))
