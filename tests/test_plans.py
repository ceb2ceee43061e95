"""Physical plan shape: pruning, partial aggregation, no Python on the hot path."""

from __future__ import annotations

from weathervane.plans import estimates, reports, stations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_aggregates_before_the_window(spark, data_root):
    plan = _plan(reports.trend_report(reports.load_observations(spark, f"{data_root}/sf0.001"), "year"))
    assert "partial_sum" in plan
    assert plan.index("Window") < plan.index("partial_sum")  # the window sits above the aggregate
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_the_line_column(spark, data_root):
    plan = _plan(reports.yearly_means(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan


def test_each_line_is_split_once(spark, data_root):
    plan = _plan(stations.parse_observations(spark, f"{data_root}/sf0.001"))
    assert plan.count("split(") == 1


def test_station_chain_windows_see_aggregated_rows(spark, data_root):
    plan = _plan(stations.station_yearly_trends(spark, f"{data_root}/sf0.001"))
    window_at = plan.index("Window")
    assert plan.index("HashAggregate", window_at) > window_at


def test_keyed_export_has_no_shuffle(spark, data_root, tmp_path):
    from pyspark.sql import functions as F

    from weathervane.functions import text
    from weathervane.sources import observations, tables

    lines = tables.read_obs_lines(spark, f"{data_root}/sf0.001")
    classified = observations.classify_lines(lines).filter(F.col("status") == "data")
    out = classified.select(text.keyed_readings_line(
        F.col("date_raw"), [F.col("temp_token"), F.col("prcp_token"), F.col("wind_token")]).alias("line"))
    assert "Exchange" not in _plan(out)


def test_full_data_aggregates_are_hash_aggregates(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (stations.upsert_current_observations(spark, d), stations.revision_changes(spark, d),
               stations.reject_rate_by_sender(spark, d), stations.warming_streaks(spark, d),
               reports.yearly_means(spark, d)):
        assert "SortAggregate" not in _plan(df)


def test_per_load_attributes_are_reduced_before_any_sort(spark, data_root):
    plan = _plan(stations.file_quality_summary(spark, f"{data_root}/sf0.001"))
    # The only sort-based step picks one path per load, after a hash aggregate per load.
    sort_at = plan.index("SortAggregate")
    assert "HashAggregate(keys=[load_id" in plan[sort_at:]


def test_revisions_take_one_scan_and_no_join(spark, data_root):
    plan = _plan(stations.revision_changes(spark, f"{data_root}/sf0.001"))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_versions_are_counted_for_conflicting_keys_only(spark, data_root):
    plan = _plan(stations.conflicting_readings(spark, f"{data_root}/sf0.001"))
    assert plan.count("Expand") == 1 and plan.index("Expand") < plan.index("Join")  # above the join


def test_lines_are_sampled_before_parsing(spark, data_root):
    plan = _plan(estimates.sampled_yearly_means(spark, f"{data_root}/sf0.001"))
    assert plan.index("split(") < plan.index("Sample")


def test_wind_median_counts_before_it_sorts(spark, data_root):
    plan = _plan(estimates.approx_wind_median_by_station(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert plan.index("Window") < plan.index("partial_count")
