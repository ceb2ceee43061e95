"""Generated observations: results do not depend on how rows are ordered or split."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import lines_df
from weathervane.operators import means, trends
from weathervane.sources import observations

reading = st.one_of(st.just("-9999"), st.integers(-400, 400).map(str))
date = st.tuples(st.integers(1990, 1996), st.integers(1, 12), st.integers(1, 28)).map(
    lambda t: f"{t[0]}{t[1]:02d}{t[2]:02d}")
station = st.sampled_from(["S1", "S2", "S3"])
line = st.tuples(station, date, reading, reading, reading).map(
    lambda t: f"{t[0]},made-up,{t[1]},{t[2]},0,0,{t[3]},0,0,0,0,0,0,{t[4]}")

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _trend_rows(spark, lines, grain, partitions=None):
    df = lines_df(spark, lines)
    if partitions:
        df = df.repartition(partitions)
    obs = observations.parse_observations(df)
    t = trends.with_trends(means.period_means(obs, grain, by=["station"]), grain, by=["station"])
    return sorted(tuple(x) for x in t.select(
        "station", "period", "avg_temp", "avg_prcp", "avg_wind", "prev_period",
        "temp_trend", "prcp_trend", "wind_trend").collect())


@SETTINGS
@given(st.lists(line, min_size=1, max_size=40), st.randoms(use_true_random=False), st.sampled_from(["year", "month", "season"]))
def test_order_and_partitions_do_not_matter(spark, lines, rnd, grain):
    shuffled = list(lines)
    rnd.shuffle(shuffled)
    assert _trend_rows(spark, lines, grain) == _trend_rows(spark, shuffled, grain, partitions=5)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=30), st.integers(0, 29))
def test_all_missing_row_changes_no_mean(spark, lines, pick):
    target = lines[pick % len(lines)].split(",")
    blank = ",".join([target[0], "made-up", target[2], "-9999", "0", "0", "-9999", *["0"] * 6, "-9999"])
    before = means.period_means(observations.parse_observations(lines_df(spark, lines)), "year")
    after = means.period_means(observations.parse_observations(lines_df(spark, [*lines, blank])), "year")
    cols = ["period", "avg_temp", "avg_prcp", "avg_wind", "sum_temp", "n_temp"]
    assert _rows(before.select(*cols)) == _rows(after.select(*cols))
