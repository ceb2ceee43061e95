"""Approximate and sampled summaries checked against exact computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of_spark
from weathervane.plans import estimates, reports
from weathervane.plans.reports import load_observations

DATASETS = ("sf0.01", "odd")


def _rank_bounds_hold(values_by_key, got, q, slack=0.01):
    for key, v in got.items():
        vals = values_by_key[key]
        n = len(vals)
        assert v in vals
        below = sum(x < v for x in vals)
        at_or_below = sum(x <= v for x in vals)
        assert below <= (q + slack) * n and at_or_below >= (q - slack) * n, (key, q, v)


@pytest.mark.parametrize("dataset", DATASETS)
def test_quantiles_by_month(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    obs = load_observations(spark, d)
    m = F.substring("date_raw", 5, 2)
    exact = (obs.filter((F.length("date_raw") >= 6) & m.between("01", "12") & F.col("temp").isNotNull())
             .groupBy(m.cast("int").alias("month")).agg(F.collect_list("temp").alias("v")).collect())
    values = {r["month"]: r["v"] for r in exact}
    got = estimates.approx_temperature_quantiles_by_month(spark, d).collect()
    assert {r["month"] for r in got} == set(values)
    for col, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        _rank_bounds_hold(values, {r["month"]: r[col] for r in got}, q)


@pytest.mark.parametrize("dataset", DATASETS)
def test_wind_median_by_station(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    exact = (load_observations(spark, d).filter(F.col("wind").isNotNull())
             .groupBy("station").agg(F.collect_list("wind").alias("v")).collect())
    values = {r["station"]: r["v"] for r in exact}
    got = estimates.approx_wind_median_by_station(spark, d).collect()
    assert {r["station"]: r["n_wind"] for r in got} == {k: len(v) for k, v in values.items()}
    _rank_bounds_hold(values, {r["station"]: r["median_wind"] for r in got}, 0.5)


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_stations_within_bound(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    obs = load_observations(spark, d)
    exact = {r["year"]: r["n"] for r in obs.groupBy(F.substring("date_raw", 1, 4).cast("int").alias("year"))
             .agg(F.count_distinct("station").alias("n")).collect()}
    got = {r["year"]: r["n_stations"] for r in estimates.approx_distinct_stations_per_year(spark, d).collect()}
    assert set(got) == set(exact)
    for y, n in exact.items():
        assert abs(got[y] - n) <= max(1, 0.05 * n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_heavy_hitters(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    counts = {r["station"]: r["count"] for r in load_observations(spark, d).groupBy("station").count().collect()}
    total = sum(counts.values())
    got = {r["station"]: r["est_rows"] for r in estimates.heavy_hitter_stations(spark, d).collect()}
    assert {s for s, c in counts.items() if c > 0.01 * total} <= set(got)
    for s, est in got.items():
        assert counts[s] > 0.009 * total and abs(est - counts[s]) <= 0.001 * total


def test_full_sample_equals_yearly_means(spark, data_root):
    d = f"{data_root}/sf0.001"
    cols = ["period", "year", "n_temp", "avg_temp", "n_prcp", "avg_prcp", "n_wind", "avg_wind"]
    full = estimates.sampled_yearly_means(spark, d, fraction=1.0).select(*cols)
    assert rows_of_spark(full) == rows_of_spark(reports.yearly_means(spark, d).select(*cols))


def test_sampled_means_use_a_fraction(spark, data_root):
    d = f"{data_root}/sf0.01"
    sampled = estimates.sampled_yearly_means(spark, d, fraction=0.2).agg(F.sum("n_temp")).first()[0]
    full = reports.yearly_means(spark, d).agg(F.sum("n_temp")).first()[0]
    assert 0.1 * full < sampled < 0.3 * full


def test_sampled_standard_errors(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = estimates.sampled_yearly_means(spark, d, fraction=0.5).collect()
    for r in rows:
        for m in ("temp", "prcp", "wind"):
            se, n = r[f"se_{m}"], r[f"n_{m}"]
            assert (se is None) == (n <= 1)
            assert se is None or se >= 0
