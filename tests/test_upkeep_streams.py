"""Streams that keep their knowledge in tables, with restarts and batches run again; all lines are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from weathervane.operators import current
from weathervane.operators import means as means_op
from weathervane.sources import observations
from weathervane.streaming import landings, upkeep

LOG = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("file_path", T.StringType()),
                    T.StructField("sender", T.StringType()), T.StructField("landed_at", T.TimestampType())])


def day(n, hour=0):
    return dt.datetime(2020, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


def landed(load_id, n, station="s", date="20200105", temp="10", offset=0, hour=0):
    return (load_id, f"f{load_id}", offset, f"{station},n,{date},{temp},0,0,5,0,0,0,0,0,0,7", day(n, hour))


def drain(spark, folder, batches, start, schema=landings.LINE_SCHEMA):
    """Land each batch as one file and run the stream on it, so that every batch is a restart."""
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))
        start()


def test_current_monthly_means_take_old_readings_out(spark, tmp_path):
    batches = [
        [landed(1, 1), landed(1, 1, date="20200106", temp="20", offset=9), landed(1, 1, date="20190131", temp="-9999")],
        [landed(1, 1), landed(2, 3, temp="40")],  # a row read twice, and a revision
        [landed(3, 4, date="20200106", temp="-9999"), landed(0, 0, temp="99")],  # a missing reading, and a late old one
        [landed(4, 5, date="2020", temp="5"), landed(5, 6, station="t", temp="7")],
    ]

    def run(checkpoint, fold):
        stream = landings.landed_lines(spark, str(tmp_path / "in"), 1)
        upkeep.current_monthly_means(stream, str(tmp_path / "out"), str(tmp_path / checkpoint), fold).awaitTermination()

    drain(spark, tmp_path / "in", batches, lambda: run("first", 2))
    every = spark.createDataFrame([r for b in batches for r in b], landings.LINE_SCHEMA)
    whole = means_op.period_means(current.current_readings(observations.parse_observations(every)), "month").drop("ord")
    want = sorted(tuple(r) for r in whole.collect())
    read = lambda: sorted(tuple(r) for r in upkeep.read_current_monthly_means(spark, str(tmp_path / "out")).collect())
    assert read() == want and [r[0] for r in want] == ["201901", "202001"]
    run("second", 2)  # all batches again, over what they wrote
    assert read() == want


def test_current_monthly_means_keep_a_year_in_few_files(spark, tmp_path):
    rows = [landed(1, 1, station=f"s{i}", date=f"{2018 + i % 3}0105", offset=i) for i in range(120)]

    def run():
        stream = landings.landed_lines(spark, str(tmp_path / "in"))
        upkeep.current_monthly_means(stream, str(tmp_path / "out"), str(tmp_path / "state"), 1).awaitTermination()

    drain(spark, tmp_path / "in", [rows], run)
    for folder in ("batch=0", "upto=0"):
        years = sorted((tmp_path / "out" / "readings" / folder).glob("year=*"))
        assert [len(list(year.glob("*.parquet"))) for year in years] == [1, 1, 1]
    assert {r.n_temp for r in upkeep.read_current_monthly_means(spark, str(tmp_path / "out")).collect()} == {40}


def test_silent_stations_are_reported_once(spark, tmp_path):
    batches = [
        [landed(1, 0), landed(2, 0, station="gone"), landed(3, 0, station="exact")],
        [landed(4, 60, station="exact")],  # exactly 60 days later is in time
        [landed(5, 61), landed(6, 61, station="late")],
        [landed(7, 62), landed(8, 125, station="late")],
    ]

    def run():
        stream = landings.landed_lines(spark, str(tmp_path / "in"))
        upkeep.silent_stations(stream, str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
        seen.append(upkeep.read_silent_stations(spark, str(tmp_path / "out")).count())

    seen = []
    drain(spark, tmp_path / "in", batches, run)
    alerts = upkeep.read_silent_stations(spark, str(tmp_path / "out")).selectExpr(
        "station", "datediff(last_landed_at, date'2020-01-01') as last", "datediff(alert_at, last_landed_at) as days").collect()
    assert sorted(tuple(r) for r in alerts) == [
        ("exact", 60, 60), ("gone", 0, 60), ("late", 61, 60), ("s", 0, 60), ("s", 62, 60)]
    assert seen == [0, 0, 2, 5]  # raised while the stream runs


def test_overdue_files_whichever_stream_runs_ahead(spark, tmp_path):
    lines = [[landed(1, 1), landed(2, 9), landed(9, 9)], [landed(3, 8 + 7), landed(4, 16)], [landed(5, 40)]]
    told = [
        [(i, f"f{i}", "x", day(n)) for i, n in ((1, 2), (2, 1), (3, 8), (6, 3))],
        [(2, "f2", "x", day(1)), (4, "f4", None, day(8)), (7, "f7", "x", day(33)), (6, "f6", "x", day(3))],
        [(8, "f8", "x", day(32, 23))],
    ]

    def run():
        overdue = upkeep.overdue_files(
            spark.readStream.schema(LOG).parquet(str(tmp_path / "log")), landings.landed_lines(spark, str(tmp_path / "in")),
            str(tmp_path / "out"), str(tmp_path / "state"))
        overdue.awaitTermination()

    (tmp_path / "in").mkdir()
    drain(spark, tmp_path / "log", told[:1], run, LOG)  # announcements first
    drain(spark, tmp_path / "in", lines[:2], run)
    drain(spark, tmp_path / "log", told[1:2], run, LOG)
    drain(spark, tmp_path / "in", lines[2:], run)
    drain(spark, tmp_path / "log", told[2:], run, LOG)  # too late to be still open
    found = upkeep.read_overdue_files(spark, str(tmp_path / "out")).collect()
    assert sorted(r.load_id for r in found) == [2, 4, 6, 8]
