"""Level shifts, decomposition and the levelled network anomaly against plain versions; all series are made up."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st

from tests.conftest import rows_of_spark
from weathervane.functions import series as solvers
from weathervane.operators import current, series
from weathervane.plans import anomalies, series as plans
from weathervane.plans.reports import load_observations
from weathervane.sources import tables


def cost(values, starts):
    n = len(values)
    price = 3 * math.log(n) * np.mean(np.diff(values) ** 2) / 2
    parts = np.split(np.asarray(values, float), starts[1:])
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(starts) - 1)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(-6, 6), min_size=2, max_size=9), st.lists(st.integers(0, 8), max_size=2), st.integers(0, 40))
def test_segments_are_the_cheapest_of_all(values, jumps, height):
    values = [v + height * sum(i >= j for j in jumps) for i, v in enumerate(values)]
    found = solvers.level_shifts(np.array(values, float))
    every = [(0, *cuts) for k in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), k)]
    costs = {s: cost(values, s) for s in every}
    least = min(costs.values())
    assert cost(values, found) <= least + 1e-5
    assert len(found) == min(len(s) for s, c in costs.items() if c <= least + 1e-7)


def test_a_long_series_is_cut_at_its_jump():
    rng = np.random.default_rng(1)
    values = rng.normal(0, 3, 600) + np.where(np.arange(600) >= 333, 20, 0)
    assert solvers.level_shifts(values) == [0, 333]
    assert solvers.level_shifts(np.zeros(50)) == [0] and solvers.level_shifts(np.array([4.0])) == [0]


@pytest.mark.parametrize("months", [range(240), [*range(0, 400, 7)], [*range(30), 500, *range(700, 760)], range(24)])
def test_trend_and_season_hold_at_once(months):
    months = np.array(months) + 24000
    rng = np.random.default_rng(2)
    value = 50 + months * 0.02 + 90 * np.cos(months * np.pi / 6) + rng.normal(0, 5, len(months))
    trend, season = solvers.trend_and_season(months, value)
    for i, month in enumerate(months):
        d = np.abs(months - month)
        near = d < 60
        if near.sum() == 1:
            line = (value - season)[i]
        else:
            w = np.sqrt((1 - (d[near] / 60) ** 3) ** 3)
            x = np.column_stack([np.ones(near.sum()), months[near] - month])
            line = np.linalg.lstsq(x * w[:, None], (value - season)[near] * w, rcond=None)[0][0]
        assert trend[i] == pytest.approx(line, abs=1e-7)
    rest = value - trend
    for m in range(12):
        same = months % 12 == m
        if same.any():
            assert season[same] == pytest.approx(rest[same].mean() - rest.mean(), abs=1e-7)


def test_break_points_and_levelled_anomaly_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = plans.station_break_points(spark, folder).toPandas().sort_values(["station", "segment"])
    filled = anomalies.gap_filled_station_months(spark, folder).toPandas()
    means = filled[filled.source == "observed"].assign(month=lambda d: d.period.str[4:], year=lambda d: d.period.str[:4].astype(int))
    registry = spark.read.parquet(f"{folder}/stations.parquet").toPandas().dropna(subset=["latitude", "longitude"])
    means["anomaly"] = means.temp - means.groupby(["station", "month"]).temp.transform("mean")
    by_month = {p: dict(zip(g.station, g.anomaly)) for p, g in means.groupby("period")}
    unit = lambda r: np.array([math.cos(math.radians(r.latitude)) * math.cos(math.radians(r.longitude)),
                               math.cos(math.radians(r.latitude)) * math.sin(math.radians(r.longitude)),
                               math.sin(math.radians(r.latitude))])
    place = {r.station: unit(r) for r in registry.itertuples()}
    near = {a: [b for b in place if a != b and 6371 * math.acos(min(1, max(-1, place[a] @ place[b]))) <= 1200] for a in place}
    expected = []
    for station, rows in means.groupby("station"):
        months, values = [], []
        for r in rows.sort_values("period").itertuples():
            around = [by_month[r.period][b] for b in near.get(station, []) if b in by_month[r.period]]
            if around:
                months.append(r.period), values.append(r.anomaly - np.mean(around))
        starts = solvers.level_shifts(np.array(values))
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(values)]), 1):
            expected.append((station, i, months[a], months[b - 1], b - a, np.mean(values[a:b])))
    assert expected and len(expected) == len(found)
    for row, want in zip(found.itertuples(index=False), expected):
        assert tuple(row[:5]) == want[:5] and row.mean_difference == pytest.approx(want[5], abs=1e-6)

    # Level the month means by hand and ask for the anomaly of those.
    segments = {s: g for s, g in found.groupby("station")}

    def shift(r):
        own = segments.get(r.station)
        if own is None:
            return 0.0
        begun = own[own.first_period <= r.period]
        return own.mean_difference.iloc[-1] - (begun if len(begun) else own).mean_difference.iloc[-1 if len(begun) else 0]

    means["levelled"] = means.temp + means.apply(shift, axis=1)
    base = means[means.year.between(1991, 2020)].groupby(["station", "month"]).levelled.mean().rename("normal")
    means = means.join(base, on=["station", "month"]).dropna(subset=["normal"])
    means["anomaly"] = means.levelled - means.normal
    want = means.groupby(["year", "month"]).anomaly.mean().groupby("year").mean()
    moved = means[means.levelled != means.temp].groupby("year").station.nunique()
    got = plans.homogenised_network_anomalies(spark, folder).toPandas().set_index("year").sort_index()
    assert list(got.index) == list(want.index)
    assert got.anomaly.to_numpy() == pytest.approx(want.to_numpy(), abs=1e-6)
    assert got.n_levelled.to_dict() == {y: int(moved.get(y, 0)) for y in want.index}


def test_nearby_readings_merge_temperatures_alone(spark, data_root, monkeypatch):
    folder, given, look_up = f"{data_root}/odd", [], series.nearby_readings
    monkeypatch.setattr(series, "nearby_readings", lambda current, stations: given.append(current) or look_up(current, stations))
    found = rows_of_spark(plans.last_known_nearby_readings(spark, folder))
    assert given[0].columns == ["station", "date_raw", "temp"]
    every_column = current.current_readings(load_observations(spark, folder))
    assert found and found == rows_of_spark(look_up(every_column, tables.read_stations(spark, folder)))


def test_odd_tables_and_stations_without_neighbours(spark, data_root):
    folder = f"{data_root}/odd"
    assert plans.station_break_points(spark, folder).where("(segment = 1) <> (jump is null)").count() == 0
    parts = plans.station_seasonal_decomposition(spark, folder).toPandas()
    assert np.allclose(parts.trend + parts.season + parts.rest, parts.value)
    one = spark.createDataFrame([("a", 24000, 1.0), ("b", 24001, 2.0)], "station string, ord long, difference double")
    assert sorted(tuple(r) for r in series.break_points(one).collect()) == [
        ("a", 1, "200001", "200001", 1, 1.0, None), ("b", 1, "200002", "200002", 1, 2.0, None)]
    assert pd.DataFrame(series.break_points(one.where("false")).collect()).empty
