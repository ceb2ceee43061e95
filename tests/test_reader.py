"""Line classification: each malformed case changes one thing in a valid line."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from weathervane.functions import periods
from weathervane.sources import observations
from tests.helpers import lines_df

VALID = "A,x,20000101,5,0,0,6,0,0,0,0,0,0,7"


def _with(field: int, value: str, base: str = VALID) -> str:
    parts = base.split(",")
    parts[field] = value
    return ",".join(parts)


CASES = [
    ("", "short_record"),
    (",".join(VALID.split(",")[:13]), "short_record"),
    (_with(13, ""), "short_record"),
    (VALID + ",,,", "data"),
    (VALID + ",extra,notes", "data"),
    (_with(2, "2000-01-01"), "skipped"),
    ('A,"x, y",20000101,5,0,0,6,0,0,0,0,0,0,7', "skipped"),
    (_with(2, ""), "skipped"),
    (_with(2, "２０００0101"), "skipped"),
    (_with(2, "200"), "short_date"),
    (_with(3, "5.0"), "bad_measure"),
    (_with(3, "2147483648"), "bad_measure"),
    (_with(3, ""), "bad_measure"),
    (_with(3, " 5"), "bad_measure"),
    (_with(6, "5 "), "bad_measure"),
    (_with(13, "x"), "bad_measure"),
    (_with(3, "+5"), "data"),
    (_with(3, "-09999"), "data"),
    ("\ufeffSTATION,NAME,DATE,TAVG,TMAX,TMIN,PRCP,SNOW,SNWD,TOBS,WDF2,WSF2,PGTM,AWND", "skipped"),
]


def test_each_case_gets_its_status(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    got = {r["line"]: r["status"] for r in observations.classify_lines(df).collect()}
    for line, status in CASES:
        assert got[line] == status, line


def test_readings_are_parsed_and_missing_marked(spark):
    rows = observations.parse_observations(lines_df(spark, [
        _with(3, "+5"), _with(3, "-09999"), _with(6, "-9999", _with(3, "-12"))])).collect()
    got = {(r["temp"], r["prcp"], r["wind"]) for r in rows}
    assert got == {(5, 6, 7), (None, 6, 7), (-12, None, 7)}


def test_rejects_keep_line_and_reason(spark):
    df = lines_df(spark, [c[0] for c in CASES])
    rej = observations.observation_rejects(df).collect()
    expected = sorted((l, s) for l, s in CASES if s not in ("data", "skipped"))
    assert sorted((r["line"], r["reason"]) for r in rej) == expected


def test_fail_mode_raises_on_first_reject(spark):
    with pytest.raises(Exception, match="rejected observation line"):
        observations.parse_observations(lines_df(spark, [VALID, _with(3, "5.0")]), on_error="fail").collect()
    ok = observations.parse_observations(lines_df(spark, [VALID]), on_error="fail").count()
    assert ok == 1


def test_grain_rejects(spark):
    obs = observations.parse_observations(lines_df(spark, [
        _with(2, "2000"), _with(2, "20001301"), _with(2, "200012")]))
    month = {r["date_raw"]: r["reason"] for r in periods.period_rejects(obs, "month").collect()}
    assert month == {"2000": "short_date", "20001301": "bad_month"}
    legacy_season = periods.with_period(obs, "season", "compat").select("period").collect()
    assert sorted(r["period"] for r in legacy_season) == ["2000Fall", "2000Winter"]
    corrected_season = periods.with_period(obs, "season").select("period").collect()
    assert [r["period"] for r in corrected_season] == ["2001Winter"]


def test_twelve_digit_dates_fall_in_their_month(spark):
    obs = observations.parse_observations(lines_df(spark, [_with(2, "199501011200")]))
    assert periods.with_period(obs, "month").select(F.col("period")).first()["period"] == "199501"


def test_null_line_is_a_short_record(spark):
    import datetime as dt

    df = spark.createDataFrame([(1, "f", 0, None, dt.datetime(2020, 1, 1))],
                               "load_id long, file_path string, byte_offset long, line string, landed_at timestamp")
    assert [r["reason"] for r in observations.observation_rejects(df).collect()] == ["short_record"]
