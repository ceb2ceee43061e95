"""Report jobs with their own inputs: text folders, other measures, and publication dates.

Station ids and readings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import lines_df
from weathervane import schema
from weathervane.functions import text
from weathervane.operators import anomalies
from weathervane.plans import reports
from weathervane.sources import observations, tables


def line(date, temp=10, prcp=0, wind=5, extra=""):
    return f"S1,X,{date},{temp},,,{prcp},,,,,{extra},,{wind}"


def test_text_folder_reports(spark):
    root = tables.fresh_output(spark, "test-text")
    lines = [line("20000115", 10), line("20011215", 20), line("2001", 40), line("20020115", 30), "broken"]
    spark.createDataFrame([(x,) for x in lines], "line string").repartition(3).write.text(f"{root}/in")
    rows = reports.text_folder_reports(spark, f"{root}/in", f"{root}/out", 2).collect()
    assert sorted((r.report, r.period) for r in rows) == [
        ("monthly", "200001"), ("monthly", "200112"), ("monthly", "200201"),
        ("seasonal", "2000Winter"), ("seasonal", "2002Winter"),
        ("yearly", "2000"), ("yearly", "2001"), ("yearly", "2002")]
    assert [r.line for r in rows if r.period == "2001"][0].startswith("2001\t ---- 3.0C -Getting Warmer than Last Year")
    with pytest.raises(FileExistsError):
        reports.text_folder_reports(spark, f"{root}/in", f"{root}/out")


def test_measures_are_parameters(spark):
    rain = schema.Measure("rain", 6, "1", "l/m2", "More than Last", "Less than Last", optional=True)
    lines = lines_df(spark, [line("20000101", "no number", 4), line("20010101", "", 9), line("20020101", prcp="")])
    out = tables.fresh_output(spark, "test-measures")
    got = {r.period: r for r in reports.report_job(lines, out, measures=(rain,)).collect()}
    assert got["2001"].line == "2001\t ---- 9.0l/m2 -More than Last Year" and got["2001"].avg_rain == 9
    assert got["2002"].avg_rain is None and got["2002"].rain_trend == "NOT COMPARED"


def test_restatements(spark):
    first = lines_df(spark, [line("20000601", 10), line("20010601", 20)], 1, dt.datetime(2002, 3, 31, 12))
    late = lines_df(spark, [line("20000602", 90)], 2, dt.datetime(2002, 4, 1, 12))
    got = {r.period: r for r in reports.restatements(observations.parse_observations(first.union(late))).collect()}
    assert got["2000"].published_line is None and got["2000"].restated and got["2000"].n_late == 2
    # Only the year before changed after publication, and with it the label.
    assert got["2001"].n_late == 0 and got["2001"].restated
    assert "Warmer" in got["2001"].published_line and "Colder" in got["2001"].current_line


def test_neighbours_across_the_date_line_and_the_pole(spark):
    places = [("a", 0.0, 179.0), ("b", 0.0, -179.0), ("c", 0.0, 150.0), ("n", 89.0, 10.0), ("m", 89.0, -170.0),
              ("x", None, 0.0)]
    table = spark.createDataFrame(places, "station string, latitude double, longitude double")
    pairs = {(r.station, r.neighbour) for r in anomalies.neighbours(table, 1200.0).collect()}
    assert pairs == {("a", "b"), ("b", "a"), ("n", "m"), ("m", "n")}


@pytest.mark.parametrize("scale, printed", [("0.01", "1.23"), ("0.1", "12.3"), ("1", "123.0"), ("0.3048", "37.4904"), ("10", "1230.0")])
def test_any_scale_gives_the_exact_mean_back(spark, scale, printed):
    measure = schema.Measure("x", 3, scale, "u", "Up from", "Down from")
    means = spark.createDataFrame([("2001", 123, "same"), ("2002", None, "same"), ("2003", -7, "same")],
                                  "period string, avg_x long, x_trend string")
    lines = means.select(text.report_line((measure,)).alias("value"))
    back = {r.period: r for r in text.parse_report_lines(lines, measures=(measure,)).collect()}
    assert [back[y].avg_x for y in ("2001", "2002", "2003")] == [123, None, -7]
    assert f" {printed}u" in back["2001"].line
