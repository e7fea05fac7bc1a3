"""Stored models, stored day summaries, past forecasts and as-of case numbers against direct computations."""

import math

import numpy as np
import pytest

from feedworks.operators.panel import COUNTERS
from feedworks.plans import feeds, history, status
from feedworks.sinks.models import load_model
from tests.rows import diff, duckdb_connection, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duckdb_connection(tables)
    for job, sql in ((history.city_forecast_backtest, history.CITY_FORECAST_BACKTEST_SQL), (status.status_update_cases, status.STATUS_UPDATE_CASES_SQL)):
        want, got = duckdb_rows(con, sql), spark_rows(job(spark, tables))
        assert got == want and got, job.__name__ + diff(want, got)


def test_price_estimates_equal_least_squares_and_survive_in_a_store(spark, sf001, tmp_path):
    root = str(tmp_path)
    found = {r["line_id"]: r for r in feeds.listing_price_estimate(spark, sf001, root).collect()}
    rows = [r for r in feeds.listing_normalize(spark, sf001).collect() if None not in (r["make"], r["year"], r["engine_cc"], r["mileage_km"])]
    assert len(found) == len({r["line_id"] for r in rows})
    makes = sorted({r["make"] for r in rows if r["price"] is not None})
    factors = lambda r: [float(r["make"] == m) for m in makes] + [r["year"] - 2000, r["engine_cc"], r["mileage_km"]]
    priced = [r for r in rows if r["price"] is not None]
    weights = np.linalg.lstsq(np.array([factors(r) for r in priced]), np.array([r["price"] for r in priced], dtype=float), rcond=None)[0]
    for r in rows:
        expected = float(np.dot(factors(r), weights)) if r["make"] in makes else None
        assert found[r["line_id"]]["expected_price"] == (None if expected is None else pytest.approx(expected, rel=1e-6, abs=1e-3))
    again = feeds.listing_price_from_stored(spark, sf001, root, version=1)
    feeds.save_model(spark, load_model(spark, root), root)  # a later version leaves the first as it is
    assert {r["line_id"]: r for r in again.collect()} == found
    with pytest.raises(FileNotFoundError):
        load_model(spark, root, 7)


def test_unseen_makes_have_no_estimate(spark):
    rows = [(k, "A" if k % 2 else "B", 2000 + k, 100 * (k % 5), 7 * k * k, 1000 + k) for k in range(20)] + [(20, "C", 2001, 1, 1, None)]
    listings = spark.createDataFrame(rows, "line_id long, make string, year int, engine_cc int, mileage_km int, price int")
    found = {r["line_id"]: r for r in feeds.estimate_prices(listings, feeds.fit_listing_prices(listings)).collect()}
    assert found[20]["expected_price"] is None and found[3]["expected_price"] == pytest.approx(1003) and found[3]["price_ratio"] == pytest.approx(1)


def _check_quartiles(found, values):
    values = sorted(values)
    n = len(values)
    assert found["n"] == n
    if not n:
        assert found["min"] is found["q1"] is found["median"] is found["q3"] is found["max"] is None
        return
    assert (found["min"], found["max"]) == (values[0], values[-1])
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        ranks = [k for k, v in enumerate(values, 1) if v == found[name]]
        assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_quartiles_of_any_period_come_from_stored_summaries(spark, sf001, tmp_path):
    root = str(tmp_path)
    months = history.city_period_quartiles(spark, sf001, store_root=root).collect()
    records = history.day_records(history.with_report_day(spark.read.parquet(f"{sf001}/city_reports.parquet"))).collect()
    number = lambda cell: int(cell) if cell and cell.isascii() and cell.isdigit() else None
    assert len(months) == 6 * len({r["Date"][:7] for r in records})
    for found in months:
        month = found["period_start"].isoformat()[:7]
        _check_quartiles(found, [v for r in records if r["Date"][:7] == month and (v := number(r[found["metric"]])) is not None])
    spans = [("2020-12-30", "2021-01-02"), ("2020-12-30", "2021-06-30"), ("1999-01-01", "1999-01-02")]
    got = history.period_quartiles(spark, root, spans)
    assert "city_reports" not in got._jdf.queryExecution().toString()
    got = got.collect()
    assert len(got) == 6 * len(spans)
    whole = max((r for r in got if r["metric"] == COUNTERS[0]), key=lambda r: r["n"])
    _check_quartiles(whole, [v for r in records if "2020-12-30" <= r["Date"] <= "2021-06-30" and (v := number(r[COUNTERS[0]])) is not None])


def test_a_late_correction_renews_its_day_only(spark, tmp_path):
    columns = "_id long, City_Name string, City_Code string, Date string, " + ", ".join(f"{c} string" for c in COUNTERS) + ", fetched_at timestamp"
    rows = [(k, "x", str(k % 3), f"2021-01-0{k // 3 + 1}", *[str(k)] * 5, "<15", None) for k in range(6)]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/city_reports.parquet")
    root = f"{tmp_path}/store"
    history.renew_summaries(spark, str(tmp_path), root)
    spark.createDataFrame([(9, "x", "0", "2021-01-02", *["90"] * 5, "<15", None)], columns).write.mode("append").parquet(f"{tmp_path}/city_reports.parquet")
    history.renew_summaries(spark, str(tmp_path), root, ["2021-01-02"])
    found = {(str(r["period_start"]), r["metric"]): tuple(r)[2:] for r in history.period_quartiles(spark, root, [("2021-01-01", "2021-01-01"), ("2021-01-02", "2021-01-02")]).collect()}
    assert found["2021-01-01", COUNTERS[0]] == (3, 0, 0, 1, 2, 2) and found["2021-01-02", COUNTERS[0]] == (3, 4, 4, 5, 90, 90)
    assert found["2021-01-02", COUNTERS[5]] == (0, None, None, None, None, None)
