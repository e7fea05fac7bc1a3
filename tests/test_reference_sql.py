"""Each job with reference SQL returns the same rows as DuckDB over the same tables (sf0.01)."""

import pytest

from feedworks.plans import catalog, city, status
from tests.rows import diff, duckdb_connection, duckdb_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duckdb_connection(sf001)


@pytest.fixture(scope="module")
def odd_con(data_root):
    return duckdb_connection(f"{data_root}/odd")


def test_name_variants_at_larger_scale(spark, data_root):
    """The sf0.1 tables hold names that differ by a trailing space; sf0.01 holds none."""
    sf = f"{data_root}/sf0.1"
    want = duckdb_rows(duckdb_connection(sf), city.CITY_NAME_VARIANTS_SQL)
    got = spark_rows(city.city_name_variants(spark, sf))
    assert got == want, diff(want, got)
    assert sum(want.values()) > 0
