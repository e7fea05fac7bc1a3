"""Regression against NumPy least squares; approximate quartiles within their rank bound."""

import math

import numpy as np

from feedworks.plans import city, housing


def test_regression_matches_numpy(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/housing.parquet").dropDuplicates(["tract_id"]).collect()
    rows = [r for r in rows if all(r[c] is not None for c in [*housing.FEATURES, "medv"])]
    train = [r for r in rows if r["tract_id"] % 10 not in (0, 1, 2)]
    test = [r for r in rows if r["tract_id"] % 10 in (0, 1, 2)]
    x = np.array([[1.0] + [r[c] for c in housing.FEATURES] for r in train])
    y = np.array([r["medv"] for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    xt = np.array([[1.0] + [r[c] for c in housing.FEATURES] for r in test])
    yt = np.array([r["medv"] for r in test])
    pred = xt @ beta
    got = housing.house_price_regression(spark, sf001).first()
    assert (got["n_train"], got["n_test"]) == (len(train), len(test))
    assert math.isclose(got["intercept"], beta[0], rel_tol=1e-6, abs_tol=1e-6)
    assert np.allclose(got["coefficients"], beta[1:], rtol=1e-6, atol=1e-8)
    assert math.isclose(got["mae"], float(np.mean(np.abs(pred - yt))), rel_tol=1e-6)
    assert math.isclose(got["rmse"], float(np.sqrt(np.mean((pred - yt) ** 2))), rel_tol=1e-6)
    r2 = 1 - np.sum((pred - yt) ** 2) / np.sum((yt - yt.mean()) ** 2)
    assert math.isclose(got["r2"], float(r2), rel_tol=1e-6)
    predicted = {r["tract_id"]: r["prediction"] for r in housing.house_price_predict(spark, sf001).collect()}
    assert set(predicted) == {r["tract_id"] for r in test}
    for r, p in zip(test, pred):
        assert math.isclose(predicted[r["tract_id"]], p, rel_tol=1e-6, abs_tol=1e-6)


def test_quartiles_within_rank_bound(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/city_reports.parquet").dropDuplicates(["_id"]).collect()
    got = {r["metric"]: r for r in city.city_counter_quartiles(spark, sf001).collect()}
    for metric, r in got.items():
        values = sorted(int(v) for v in (row[metric] for row in rows)
                        if v is not None and v.isascii() and v.isdigit())
        n = len(values)
        assert r["n"] == n
        if n == 0:
            assert r["q1"] is None
            continue
        assert (r["min"], r["max"]) == (values[0], values[-1])
        for p, q in [(0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_price_by_year_within_rank_bound(spark, sf001):
    from feedworks.plans import feeds

    rows = feeds.normalize_listings(feeds._listings(spark, sf001)).collect()
    by_year = {}
    for r in rows:
        if r["year"] is not None and r["price"] is not None:
            by_year.setdefault(r["year"], []).append(r["price"])
    got = {r["year"]: r for r in feeds.listing_price_by_year(spark, sf001).collect()}
    assert set(got) == set(by_year)
    for year, prices in by_year.items():
        prices.sort()
        r = got[year]
        assert (r["min_price"], r["max_price"], r["n"]) == (prices[0], prices[-1], len(prices))
        target = math.ceil(0.5 * len(prices))
        ranks = [i + 1 for i, p in enumerate(prices) if p == r["median_price"]]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(prices))
