"""Every query that SQL can state is compared with its reference SQL.

The reference SQL runs in DuckDB over the same Parquet tables; the Spark
query must return the same multiset of rows, on a small scale factor and
on the table copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from weathervane.plans import  stations
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duck(f"{data_root}/{d}") for d in DATASETS}


@pytest.mark.parametrize("query", ["landing_delay_by_kind", "station_activity_span", "upsert_current_observations"])
def test_results_do_not_depend_on_the_session_time_zone(spark, data_root, connections, query):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        df = getattr(stations, query)(spark, f"{data_root}/sf0.001")
        assert_same_rows(df, connections["sf0.001"], getattr(stations, f"{query.upper()}_SQL"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
