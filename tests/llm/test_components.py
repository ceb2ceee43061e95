"""Connected components of links, against a plain union of sets.  All links are made up for the tests."""

from __future__ import annotations

import random

import pytest

from weathervane.llm.components import connected_components


def graph():
    rng = random.Random(5)
    path = list(range(100, 160))
    rng.shuffle(path)
    links = list(zip(path, path[1:])) + [(1000, i) for i in range(1001, 1300)] + [(7, 1150), (7, 3), (3, 7), (3, 7)]
    links += [(rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)] + [(5, 5), (None, 8), (9, None)]
    rng.shuffle(links)
    return links


def components(links):
    of = {}
    for a, b in links:
        if None not in (a, b) and a != b:
            both = of.get(a, {a}) | of.get(b, {b})
            of.update(dict.fromkeys(both, both))
    return {node: min(nodes) for node, nodes in of.items()}


@pytest.mark.parametrize("most", [0, 1_000_000])  # without and with broadcasts
def test_components_by_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr("weathervane.llm.components.MOST_BROADCAST_ROWS", most)
    rows = connected_components(spark.createDataFrame(graph(), "a long, b long")).collect()
    assert len(rows) == len(dict(rows))
    assert dict(rows) == components(graph())
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_components_of_stars_take_few_tasks(spark):
    """Each task of a shuffle leaves files on disk, however few links there are."""
    links = spark.createDataFrame([(i % 10, i) for i in range(10, 500)], "a long, b long").coalesce(1)
    sc, coalesce = spark.sparkContext, "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    sc.setJobGroup("components-of-stars", "links of ten stars")
    try:
        assert len(connected_components(links).collect()) == 500
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(coalesce, before)
    tracker = sc.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("components-of-stars") for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert 0 < tasks <= 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
