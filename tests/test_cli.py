"""The command-line entry point runs a named query."""

from __future__ import annotations

import pytest

from tests.helpers import HEADER
from weathervane import session
from weathervane.__main__ import find_query, main


@pytest.fixture
def restored_conf(spark):
    """Put back the session settings the entry point changes."""
    before = {k: spark.conf.get(k, None) for k in session.LARGE_INPUT_CONF}
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_runs_a_query_to_parquet(spark, data_root, tmp_path, restored_conf):
    out = str(tmp_path / "yearly")
    main(["yearly_means", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("year").distinct().count() > 0


def test_unknown_query_is_refused():
    with pytest.raises(SystemExit):
        find_query("no_such_query")


def test_raw_text_to_text_report(spark, tmp_path, restored_conf):
    raw = tmp_path / "raw.csv"  # readings made up for the test
    raw.write_text("\n".join([HEADER, "S1,N,20000101,100,,,10,,,,,,,50", "S1,N,20010101,120,,,10,,,,,,,40"]))
    main(["text-report", str(raw), str(tmp_path / "report")])
    years = [r.value[:4] for r in spark.read.text(str(tmp_path / "report")).collect()]
    assert years == ["2000", "2001"]
    raw.write_text(raw.read_text() + "\nS1,N,20020101,short")
    with pytest.raises(Exception, match="short_record"):
        main(["text-report", str(raw), str(tmp_path / "failed"), "--on-error", "fail"])


@pytest.mark.parametrize("lines", [
    ["1975\t,151,275,1685", "1976\t,150,270,1700", "1977\t,250,270,1700"],
    ["Year,avgtemp,avgprcp,avgwind", "1975,151,275,1685", "1976,150,270,1700", "1977,250,270,1700"],
    ['"","Year","avgtemp","avgprcp","avgwind"', '"1",1975,151,275,1685', '"2",1976,150,270,1700',
     '"3",1977,250,270,1700'],
])
def test_clusters_feature_files_of_every_dialect(spark, tmp_path, restored_conf, lines):
    path = tmp_path / "features.csv"
    path.write_text("\n".join(lines))
    main(["cluster-features", str(path), str(tmp_path / "regimes")])
    rows = spark.read.option("header", True).csv(str(tmp_path / "regimes")).collect()
    assert {r.year: r.cluster_temp for r in rows} == {"1975": "1", "1976": "1", "1977": "2"}
    path.write_text("\n".join([*lines, "1978,1"]))
    with pytest.raises(Exception, match="short_line"):
        main(["cluster-features", str(path), str(tmp_path / "failed"), "--on-error", "fail"])
