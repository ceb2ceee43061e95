"""Feature files in their three dialects, with made-up values."""

from __future__ import annotations

from weathervane.sources import features

SCHEMA = "file_path string, line_no long, line string"

PLAIN = ["Year,avgtemp,avgprcp,avgwind", "1994,105,259,1633", "1995,NA,298,1949 ", "1996,10.5,1,2", ""]
NAMED = ['"","Year","avgtemp","avgprcp","avgwind"', '"1",1991,105,218,1892', '"2",1992,-3,NA,1700']
LEGACY = ["1975\t,151,275,1685", "1976\t,150,270", "NA\t,1,2,3", "1975\t,151,275,1685"]


def _lines(spark):
    rows = []
    for path, lines in (("p.csv", PLAIN), ("n.csv", NAMED), ("l.txt", LEGACY)):
        rows += [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def test_parsed_rows(spark):
    got = sorted(tuple(r) for r in features.parse_feature_files(_lines(spark)).collect())
    assert got == sorted([
        ("p.csv", 2, 1994, 105, 259, 1633), ("p.csv", 3, 1995, None, 298, 1949),
        ("n.csv", 2, 1991, 105, 218, 1892), ("n.csv", 3, 1992, -3, None, 1700),
        ("l.txt", 1, 1975, 151, 275, 1685), ("l.txt", 4, 1975, 151, 275, 1685),
    ])


def test_rejects(spark):
    got = sorted((r["file_path"], r["line_no"], r["reason"]) for r in features.feature_rejects(_lines(spark)).collect())
    assert got == [("l.txt", 2, "short_line"), ("l.txt", 3, "bad_year"), ("p.csv", 4, "bad_value")]


def test_summary(spark):
    got = {r["file_path"]: r for r in features.feature_file_summary(_lines(spark)).collect()}
    assert got["l.txt"]["dialect"] == "legacy" and got["l.txt"]["n_repeated_years"] == 1
    assert got["n.csv"]["dialect"] == "rownamed" and got["n.csv"]["n_na"] == 1
    assert got["p.csv"]["dialect"] == "plain" and got["p.csv"]["n_rejects"] == 1
    assert (got["p.csv"]["n_lines"], got["p.csv"]["n_rows"]) == (5, 2)
