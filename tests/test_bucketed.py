"""Joins of bucketed tables read both sides as stored, in this session and in later ones."""

import pytest

from feedworks.plans import staff
from feedworks.sinks.bucketed import _table_name, read_bucketed


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_repeated_join_has_no_exchange(spark, sf001, tmp_path, no_broadcast):
    sides = staff.store_pay_lines(spark, sf001, str(tmp_path), buckets=4)
    first = staff.paid_above(*sides)
    assert "Exchange" not in _plan(first)
    assert "Exchange" in _plan(staff.staff_manager_pairs(spark, sf001))
    expected = sorted(first.collect())
    assert expected

    for side in ("employees", "supervisors"):  # as in a session that has not seen the tables
        spark.sql(f"DROP TABLE {_table_name(f'{tmp_path}/{side}')}")
    again = staff.paid_above(*[read_bucketed(spark, f"{tmp_path}/{side}", "super_id", 4) for side in ("employees", "supervisors")])
    assert "Exchange" not in _plan(again)
    assert sorted(again.collect()) == expected
