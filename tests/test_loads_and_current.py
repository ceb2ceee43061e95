"""Re-runnable loads and order-free merges of landings."""

from __future__ import annotations

import datetime as dt

from tests.helpers import lines_df
from weathervane.functions import periods
from weathervane.operators import current
from weathervane.plans import loads
from weathervane.sources import observations
from weathervane.sources.files import read_feature_csv

# Made-up readings: one station-date landed three times (original, reload, revision).
ORIGINAL = ["A,x,20000101,10,0,0,5,0,0,0,0,0,0,7", "A,x,20000102,11,0,0,6,0,0,0,0,0,0,8"]
REVISED = ["A,x,20000101,12,0,0,-9999,0,0,0,0,0,0,7"]


def _landings(spark):
    first = lines_df(spark, ORIGINAL, load_id=1, landed_at=dt.datetime(2000, 2, 1))
    reload = lines_df(spark, ORIGINAL, load_id=2, landed_at=dt.datetime(2000, 3, 1))
    revision = lines_df(spark, REVISED, load_id=3, landed_at=dt.datetime(2001, 1, 1))
    return [observations.parse_observations(x) for x in (first, reload, revision)]


def _key_rows(df):
    return sorted((r["station"], r["date_raw"], r["temp"], r["prcp"], r["wind"], r["load_id"]) for r in df.collect())


def test_loads_keep_other_batches_and_replace_their_own(spark, tmp_path):
    path = str(tmp_path / "obs")
    early = lines_df(spark, ORIGINAL + ["short,line"], load_id=1, landed_at=dt.datetime(2000, 2, 1))
    late = lines_df(spark, REVISED, load_id=2, landed_at=dt.datetime(2001, 1, 1))
    for lines in (early, late, late):
        loads.load_landings(lines, path)
    rows = loads.loaded_observations(spark, path).collect()
    assert sorted((r["load_id"], r["date_raw"], r["year"]) for r in rows) == [
        (1, "20000101", 2000), (1, "20000102", 2000), (2, "20000101", 2000)]
    assert [r["reason"] for r in loads.loaded_rejects(spark, path).collect()] == ["short_record"]
    counts = {(r["batch"], r["year"]): r["n_rows"] for r in loads.loaded_rows_by_batch(spark, path).collect()}
    assert counts == {(2000, 2000): 2, (2000, None): 1, (2001, 2000): 1}


def test_loads_without_rejects_or_without_observations(spark, tmp_path):
    clean, bad, nothing = (str(tmp_path / name) for name in ("clean", "bad", "nothing"))
    loads.load_landings(lines_df(spark, ORIGINAL), clean)
    loads.load_landings(lines_df(spark, ["short,line"]), bad)
    loads.load_landings(lines_df(spark, []), nothing)
    assert loads.loaded_rejects(spark, clean).count() == 0
    assert loads.loaded_observations(spark, bad).count() == 0
    assert loads.loaded_observations(spark, nothing).count() == 0


def test_winter_after_the_last_four_digit_year(spark):
    obs = observations.parse_observations(lines_df(spark, ["A,x,99991201,10,0,0,5,0,0,0,0,0,0,7"]))
    assert [r["period"] for r in periods.with_period(obs, "season").collect()] == ["10000Winter"]


def test_legacy_feature_file_keeps_its_first_year(spark, tmp_path):
    (tmp_path / "old.txt").write_text("1975\t,151,275,1685\n1976\t,150,270,NA\n")
    rows = read_feature_csv(spark, str(tmp_path / "old.txt")).collect()
    assert [tuple(r) for r in rows] == [(1975, 151, 275, 1685), (1976, 150, 270, None)]


def test_current_reading_is_latest_landing(spark):
    all_obs = _landings(spark)
    union = all_obs[0].unionByName(all_obs[1]).unionByName(all_obs[2])
    got = _key_rows(current.current_readings(union))
    assert got == [("A", "20000101", 12, None, 7, 3), ("A", "20000102", 11, 6, 8, 2)]


def test_merge_is_order_free_and_idempotent(spark):
    a, b, c = _landings(spark)
    cols = list(current.VERSION_COLUMNS)
    empty = a.select(*cols).limit(0)
    forward = current.merge_current(current.merge_current(current.merge_current(empty, a), b), c)
    backward = current.merge_current(current.merge_current(current.merge_current(empty, c), b), a)
    twice = current.merge_current(forward, c)
    assert _key_rows(forward) == _key_rows(backward) == _key_rows(twice)


def test_revision_changes_show_old_and_new(spark):
    union = _landings(spark)
    obs = union[0].unionByName(union[1]).unionByName(union[2])
    rows = current.revision_changes(obs).collect()
    assert [(r["date_raw"], r["old_temp"], r["new_temp"], r["old_prcp"], r["new_prcp"]) for r in rows] == [
        ("20000101", 10, 12, 5, None)]


def test_stream_of_current_readings_with_compaction(spark, tmp_path):
    from weathervane.streaming import landings

    landing, out, snaps, ckpt = (str(tmp_path / n) for n in ("landing", "out", "snaps", "ckpt"))
    first = lines_df(spark, ORIGINAL, load_id=1, landed_at=dt.datetime(2000, 2, 1))
    revision = lines_df(spark, REVISED, load_id=3, landed_at=dt.datetime(2001, 1, 1))
    reload = lines_df(spark, ORIGINAL, load_id=2, landed_at=dt.datetime(2000, 3, 1))
    first.write.parquet(landing)
    landings.current_observations(landings.landed_lines(spark, landing), out, ckpt).awaitTermination()
    assert landings.compact_current(spark, out, snaps) == 0
    for later in (revision, reload):
        later.write.mode("append").parquet(landing)
    landings.current_observations(landings.landed_lines(spark, landing, 1), out, ckpt).awaitTermination()
    want = [("A", "20000101", 12, None, 7, 3), ("A", "20000102", 11, 6, 8, 2)]
    assert _key_rows(landings.read_current(spark, out, snaps)) == want
    assert landings.compact_current(spark, out, snaps) >= 1
    assert _key_rows(landings.read_current(spark, out, snaps)) == want
    assert _key_rows(landings.read_current(spark, out)) == want
    # A merge shuffles once, and a snapshot without later batches isn't merged again.
    shuffles = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert shuffles(landings.read_current(spark, out)) == 1
    assert shuffles(landings.read_current(spark, out, snaps)) == 0


def test_both_merges_pick_the_same_reading(spark):
    """Made-up landings that tie by time, by load or by both."""
    times = [dt.datetime(2000, 2, 1), dt.datetime(2000, 2, 1), dt.datetime(2000, 1, 1)]
    rows = [("A", str(20000101 + i % 3), i, None if i % 2 else i, -i, i * 7 % 5 - 2, times[i * 7 % 5 % 3], i * 11 % 40)
            for i in range(40)]
    df = spark.createDataFrame(rows, "station string, date_raw string, temp int, prcp int, wind int, load_id long, "
                                     "landed_at timestamp, byte_offset long").repartition(4)
    merged = sorted(map(tuple, current.merge_reduced(df).collect()))
    assert merged == sorted(map(tuple, current.latest_per_key(df).collect()))
    assert merged == sorted(max((r for r in rows if r[1] == day), key=lambda r: (r[6], r[5], r[7]))
                            for day in ("20000101", "20000102", "20000103"))


def test_a_batch_is_reduced_in_one_shuffle_also_with_incomplete_rows(spark):
    """Made-up landings, some without load, landing time or offset."""
    times, loads, offsets = [None, dt.datetime(2000, 1, 1), dt.datetime(2000, 2, 1)], [None, 1, 2], [None, 10, 20]
    landings = [(t, n, o) for t in times for n in loads for o in offsets]
    pairs = [(a, b) for a in range(len(landings)) for b in range(a, len(landings))]
    # One station for each pair of landings; equal ones are a row read twice.
    rows = [(f"{a}-{b}", "20000101", i, None if i % 2 else i, -i, landings[i][1], landings[i][0], landings[i][2])
            for a, b in pairs for i in (a, b)] + [(None, None, 1, 2, 3, 1, times[1], 5)]
    df = spark.createDataFrame(rows, "station string, date_raw string, temp int, prcp int, wind int, load_id long, "
                                     "landed_at timestamp, byte_offset long").repartition(4)
    found, want = current.latest_in_batch(df), current.latest_per_key(df)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert found.columns == want.columns
    assert sorted(map(repr, found.collect())) == sorted(map(repr, want.collect()))
