"""Hand-made observations with known means, labels and report text.

The rows cover a repeated header, per-measure missing readings, an
all-missing month, negative truncation, ties, a missing year, December and
every outcome of the wind comparison.  Station ids and values are made up
for the test.
"""

from __future__ import annotations

import pytest

from weathervane.operators import means, trends
from weathervane.plans import reports
from weathervane.sources import observations
from tests.helpers import HEADER, lines_df

GOLDEN = [
    "A,x,20000101,-15,0,0,10,0,0,0,0,0,0,30",
    "B,x,20000101,-10,0,0,-9999,0,0,0,0,0,0,31",
    "A,x,20000401,100,0,0,40,0,0,0,0,0,0,10",
    "A,x,20000701,250,0,0,40,0,0,0,0,0,0,20",
    "B,x,20000701,-9999,0,0,41,0,0,0,0,0,0,-9999",
    "A,x,20001001,100,0,0,5,0,0,0,0,0,0,20",
    "A,x,20001201,-20,0,0,30,0,0,0,0,0,0,50",
    HEADER,
    "A,x,20010101,-9999,0,0,-9999,0,0,0,0,0,0,-9999",
    "A,x,20010401,67,0,0,60,0,0,0,0,0,0,27",
    "A,x,20030701,171,0,0,3,0,0,0,0,0,0,40",
    "A,x,20040101,-3,0,0,3,0,0,0,0,0,0,4",
]


UP, DOWN, SAME, NC = "+", "-", "=", "?"


def _symbol(label: str) -> str:
    if label == "NOT COMPARED":
        return NC
    if label.startswith("Same"):
        return SAME
    if any(w in label for w in ("Warmer", "Wetter", "more windy")):
        return UP
    return DOWN


def _table(spark, grain, mode):
    obs = observations.parse_observations(lines_df(spark, GOLDEN))
    m = means.period_means(obs, grain, mode)
    t = trends.with_trends(m, grain, mode).orderBy("ord").collect()
    return [(r["period"], (r["avg_temp"], r["avg_prcp"], r["avg_wind"]),
             " ".join(_symbol(r[f"{x}_trend"]) for x in ("temp", "prcp", "wind"))) for r in t]


EXPECTED = {
    ("year", "compat"): [
        ("2000", (67, 27, 26), "? ? ?"), ("2001", (67, 60, 27), "= + ="),
        ("2003", (171, 3, 40), "+ - -"), ("2004", (-3, 3, 4), "- = +")],
    ("year", "corrected"): [
        ("2000", (67, 27, 26), "? ? ?"), ("2001", (67, 60, 27), "= + +"),
        ("2003", (171, 3, 40), "+ - +"), ("2004", (-3, 3, 4), "- = -")],
    ("month", "compat"): [
        ("20000101", (-12, 10, 30), "? ? ?"), ("20000401", (100, 40, 10), "+ + ="),
        ("20000701", (250, 40, 20), "+ = -"), ("20001001", (100, 5, 20), "- - -"),
        ("20001201", (-20, 30, 50), "- + +"), ("20010101", (0, 0, 0), "+ - -"),
        ("20010401", (67, 60, 27), "+ + +"), ("20030701", (171, 3, 40), "+ - -"),
        ("20040101", (-3, 3, 4), "- = +")],
    ("month", "corrected"): [
        ("200001", (-12, 10, 30), "? ? ?"), ("200004", (100, 40, 10), "+ + -"),
        ("200007", (250, 40, 20), "+ = +"), ("200010", (100, 5, 20), "- - ="),
        ("200012", (-20, 30, 50), "- + +"), ("200101", (None, None, None), "? ? ?"),
        ("200104", (67, 60, 27), "? ? ?"), ("200307", (171, 3, 40), "+ - +"),
        ("200401", (-3, 3, 4), "- = -")],
    ("season", "compat"): [
        ("2000Fall", (100, 5, 20), "? ? ?"), ("2000Spring", (100, 40, 10), "= + +"),
        ("2000Summer", (250, 40, 20), "+ = -"), ("2000Winter", (-15, 20, 37), "- - -"),
        ("2001Spring", (67, 60, 27), "+ + +"), ("2001Winter", (0, 0, 0), "- - -"),
        ("2003Summer", (171, 3, 40), "+ + +"), ("2004Winter", (-3, 3, 4), "- = +")],
    ("season", "corrected"): [
        ("2000Winter", (-12, 10, 30), "? ? ?"), ("2000Spring", (100, 40, 10), "+ + -"),
        ("2000Summer", (250, 40, 20), "+ = +"), ("2000Fall", (100, 5, 20), "- - ="),
        ("2001Winter", (-20, 30, 50), "- + +"), ("2001Spring", (67, 60, 27), "+ + -"),
        ("2003Summer", (171, 3, 40), "+ - +"), ("2004Winter", (-3, 3, 4), "- = -")],
}


@pytest.mark.parametrize("grain,mode", sorted(EXPECTED))
def test_means_and_labels(spark, grain, mode):
    assert _table(spark, grain, mode) == EXPECTED[(grain, mode)]


def test_legacy_yearly_report_text(spark, tmp_path):
    out = str(tmp_path / "report")
    got = reports.report_job(lines_df(spark, GOLDEN), out, "year", "compat").orderBy("period")
    lines = [r["line"] for r in got.collect()]
    assert lines == [
        "2000\t ---- 6.7C -NOT COMPARED ---- 2.7mm -NOT COMPARED ---- 26.0miles/hr - NOT COMPARED",
        "2001\t ---- 6.7C -Same Result as Last Year ---- 6.0mm -Getting Wetter than Last Year ---- "
        "27.0miles/hr - Same Result as Last Year",
        "2003\t ---- 17.1C -Getting Warmer than Last Year ---- 0.3mm -Getting Dryer than Last Year ---- "
        "40.0miles/hr - Getting less windy than Last Year",
        "2004\t ---- -0.3C -Getting Colder than Last Year ---- 0.3mm -Same Result as Last Year ---- "
        "4.0miles/hr - Getting more windy than Last Year",
    ]
    # Typed columns are recovered from the written text.
    first = got.first()
    assert (first["avg_temp"], first["avg_prcp"], first["avg_wind"]) == (67, 27, 26)


def test_report_refuses_existing_path(spark, tmp_path):
    out = str(tmp_path / "report")
    reports.report_job(lines_df(spark, GOLDEN), out, "year")
    with pytest.raises(Exception):
        reports.report_job(lines_df(spark, GOLDEN), out, "year")


def test_part_files_are_key_ordered(spark, tmp_path):
    out = str(tmp_path / "report")
    reports.report_job(lines_df(spark, GOLDEN), out, "month", num_files=3)
    parts = sorted(p for p in (tmp_path / "report").iterdir() if p.name.startswith("part-"))
    keys = [line.split("\t")[0] for p in parts for line in p.read_text().splitlines()]
    assert keys == sorted(keys) and len(keys) == 9


def test_legacy_feature_lines(spark, tmp_path):
    out = str(tmp_path / "features")
    got = reports.legacy_feature_export_job(lines_df(spark, GOLDEN), out).orderBy("period")
    assert [r["line"] for r in got.collect()] == [
        "2000\t,67,27,26", "2001\t,67,60,27", "2003\t,171,3,40", "2004\t,-3,3,4"]


def test_feature_csv_round_trip(spark, tmp_path):
    out = str(tmp_path / "features")
    got = reports.feature_export_job(lines_df(spark, GOLDEN), out).orderBy("year").collect()
    assert [tuple(r) for r in got] == [
        (2000, 67, 27, 26), (2001, 67, 60, 27), (2003, 171, 3, 40), (2004, -3, 3, 4)]
    header = next(p for p in (tmp_path / "features").iterdir() if p.name.startswith("part-")).read_text()
    assert header.splitlines()[0] == "Year,avgtemp,avgprcp,avgwind"


def test_null_means_written_as_na(spark, tmp_path):
    rows = ["A,x,19990101,-9999,0,0,5,0,0,0,0,0,0,7"]
    got = reports.feature_export_job(lines_df(spark, rows), str(tmp_path / "f")).collect()
    assert [tuple(r) for r in got] == [(1999, None, 5, 7)]
    text = reports.report_job(lines_df(spark, rows), str(tmp_path / "r")).first()["line"]
    assert text == "1999\t ---- NAC -NOT COMPARED ---- 0.5mm -NOT COMPARED ---- 7.0miles/hr - NOT COMPARED"


def test_reads_raw_text_files(spark, tmp_path):
    from weathervane.sources import files

    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join([HEADER, *GOLDEN[:7]]) + "\n")
    (folder / "b.csv").write_text("\n".join(GOLDEN[8:]) + "\n")
    lines = files.read_observation_text(spark, str(folder))
    obs = observations.parse_observations(lines)
    got = {r["period"]: (r["avg_temp"], r["avg_prcp"], r["avg_wind"])
           for r in means.period_means(obs, "year").collect()}
    assert got == {"2000": (67, 27, 26), "2001": (67, 60, 27), "2003": (171, 3, 40), "2004": (-3, 3, 4)}
    assert lines.select("load_id").distinct().count() == 2


def test_station_folders_round_trip_awkward_ids(spark, tmp_path):
    from weathervane.sources import files

    # Made-up station ids that need escaping in folder names, plus an empty one.
    ids = ["", "A/B", "x=y", "tail ", "Ünï"]
    lines = [f"{s},n,2001010{i + 1},{10 * i},0,0,-9999,0,0,0,0,0,0,5" for i, s in enumerate(ids)]
    yearly = means.period_means(observations.parse_observations(lines_df(spark, lines)), "year", by=["station"])
    out = str(tmp_path / "features")
    files.write_feature_folders(yearly, out, "station")
    got = sorted(tuple(r) for r in files.read_feature_folders(spark, out, "station").collect())
    assert got == sorted((s, 2001, 10 * i, None, 5) for i, s in enumerate(ids))
