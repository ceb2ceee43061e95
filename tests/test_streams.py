"""Watermarked monthly means: finalised months and dropped late rows."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tests.helpers import lines_df
from weathervane.operators.climate import calendar_date
from weathervane.sources import observations, tables
from weathervane.streaming import landings


def _line(date: str, temp: int) -> str:
    return f"S1,made-up,{date},{temp},0,0,1,0,0,0,0,0,0,2"


def test_single_batch_emits_months_behind_the_watermark(spark, data_root, tmp_path):
    lines = tables.read_obs_lines(spark, f"{data_root}/sf0.001")
    landing = str(tmp_path / "landing")
    lines.write.parquet(landing)
    out = str(tmp_path / "out")
    landings.watermarked_monthly_means(
        landings.landed_lines(spark, landing), out, str(tmp_path / "ckpt"), allowance="62 days"
    ).awaitTermination()
    got = {r["period"]: (r["sum_temp"], r["n_temp"]) for r in spark.read.parquet(out).collect()}

    obs = observations.parse_observations(lines)
    day = calendar_date(F.col("date_raw"))
    monthly = (obs.filter(day.isNotNull())
               .groupBy(F.date_trunc("MONTH", day.cast("timestamp")).alias("m"))
               .agg(F.coalesce(F.sum("temp"), F.lit(0)).alias("s"), F.count("temp").alias("n")))
    newest = monthly.agg(F.max("m")).first()[0]
    watermark = newest - dt.timedelta(days=62)
    want = {r["m"].strftime("%Y%m"): (r["s"], r["n"]) for r in monthly.collect() if r["m"] < watermark}
    assert got == want


def _land(df, landing: str, seconds_ago: int) -> None:
    """Append ``df`` to the landing folder and date its new files, so arrival order is fixed."""
    before = set(os.listdir(landing)) if os.path.exists(landing) else set()
    df.coalesce(1).write.mode("append").parquet(landing)
    stamp = time.time() - seconds_ago
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (stamp, stamp))


def test_rows_behind_the_watermark_are_dropped(spark, tmp_path):
    # Spark judges rows late against the previous batch's watermark, so the
    # late reading arrives two batches after the months that finalise January.
    landing = str(tmp_path / "landing")
    early = [_line(f"2000{m:02d}15", 10 * m) for m in range(1, 7)]
    early.append(_line("29990101", 5))  # a date that can't be right doesn't close any month
    middle = [_line("20000715", 70), _line("20000815", 80)]
    late = [_line("20000120", 999), _line("20001015", 100)]
    _land(lines_df(spark, early, load_id=1, landed_at=dt.datetime(2000, 7, 1)), landing, 900)
    _land(lines_df(spark, middle, load_id=2, landed_at=dt.datetime(2000, 9, 1)), landing, 600)
    _land(lines_df(spark, late, load_id=3, landed_at=dt.datetime(2000, 11, 1)), landing, 300)
    out = str(tmp_path / "out")
    landings.watermarked_monthly_means(
        landings.landed_lines(spark, landing, max_files_per_trigger=1), out, str(tmp_path / "ckpt"),
        allowance="62 days",
    ).awaitTermination()
    got = {r["period"]: r["sum_temp"] for r in spark.read.parquet(out).collect()}
    assert got["200001"] == 10
    assert "200005" in got
    assert "200010" not in got and "299901" not in got


def test_station_months_survive_compaction(spark, tmp_path):
    landing, out, snaps, ckpt = (str(tmp_path / n) for n in ("landing", "out", "snaps", "ckpt"))
    first = [_line("20000115", 10), _line("20000215", 20)]
    later = [_line("20000120", 30), _line("20000315", 40)]
    lines_df(spark, first, load_id=1, landed_at=dt.datetime(2000, 3, 1)).write.parquet(landing)
    landings.station_monthly_means(landings.landed_lines(spark, landing), out, ckpt).awaitTermination()
    assert landings.compact_latest_per_key(spark, out, snaps, ["station", "period"]) == 0
    lines_df(spark, later, load_id=2, landed_at=dt.datetime(2000, 4, 1)).write.mode("append").parquet(landing)
    landings.station_monthly_means(landings.landed_lines(spark, landing), out, ckpt).awaitTermination()
    want = {"200001": (40, 2, 20), "200002": (20, 1, 20), "200003": (40, 1, 40)}
    for snapshots in (snaps, None):
        got = {r["period"]: (r["sum_temp"], r["n_temp"], r["avg_temp"])
               for r in landings.read_latest_per_key(spark, out, ["station", "period"], snapshots).collect()}
        assert got == want


def test_streams_read_raw_text_landings(spark, tmp_path):
    from tests.helpers import HEADER

    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    (landing / "a.csv").write_text("\n".join([HEADER, _line("20000115", 10), _line("20010115", 30)]) + "\n")
    landings.yearly_means(landings.landed_text_files(spark, str(landing)), out, ckpt).awaitTermination()
    (landing / "b.csv").write_text("\n".join([HEADER, _line("20000215", 20), "short,line"]) + "\n")
    landings.yearly_means(landings.landed_text_files(spark, str(landing)), out, ckpt).awaitTermination()
    got = {r["period"]: (r["sum_temp"], r["n_temp"]) for r in landings.read_latest_snapshot(spark, out).collect()}
    assert got == {"2000": (30, 2), "2001": (30, 1)}
