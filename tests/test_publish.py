"""Published trees: a publish writes the sections it touches and leaves all other branches as they are."""

import pytest

from feedworks.sinks.publish import publish_branches, read_branch, read_tree

SCHEMA = "branch string, entry string, payload string"


def _tree(spark, root):
    return sorted((tuple(r) for r in read_tree(spark, root).collect()), key=str)


def test_only_touched_sections_are_written(spark, tmp_path):
    root = str(tmp_path)
    publish = lambda rows, **named: publish_branches(spark, spark.createDataFrame(rows, SCHEMA), root, **named)
    with pytest.raises(FileNotFoundError):
        read_tree(spark, root)
    publish([("cities", "1", '{"v":1}'), ("series/1", "a", "{}"), ("series/2", "b", "{}"), ("7", "x", "{}"), (None, "n", "{}"), ("a:b c%", "y", "{}")])
    second = publish([("series/2", "c", "{}"), (None, "m", "{}"), ("a:b c%", "z", "{}")])
    assert len(list(tmp_path.glob(f"{second.rsplit('/', 1)[1]}/section=*"))) == 3
    assert _tree(spark, root) == sorted([("cities", "1", '{"v":1}'), ("series/1", "a", "{}"), ("series/2", "c", "{}"), ("7", "x", "{}"),
                                         (None, "m", "{}"), ("a:b c%", "z", "{}")], key=str)
    assert [tuple(r) for r in read_branch(spark, root, "cities", "v int").collect()] == [("1", 1)]
    assert len(read_branch(spark, root, "cities", "v int").inputFiles()) == 1

    publish([], branches=["cities", "series/1"])  # both become empty, and stay so
    publish([("7", "new", "{}")], branches=["7"])
    assert {b for b, *_ in _tree(spark, root)} == {"series/2", "7", None, "a:b c%"}
    assert read_branch(spark, root, "cities", "v int").isEmpty()
    with pytest.raises(Exception, match="not replaced: series/2"):
        publish([("series/2", "lost", "{}")], branches=["cities"])
    assert ("series/2", "c", "{}") in _tree(spark, root)


def test_an_empty_publish_gives_an_empty_tree(spark, tmp_path):
    publish_branches(spark, spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert _tree(spark, str(tmp_path)) == []
