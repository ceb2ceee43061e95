"""Small observation tables built inside the tests.

Station ids, names and readings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

HEADER = "STATION,NAME,DATE,TEMP,F4,F5,PRCP,F7,F8,F9,F10,F11,F12,WIND"
LINE_SCHEMA = "load_id long, file_path string, byte_offset long, line string, landed_at timestamp"


def lines_df(spark, lines, load_id=1, landed_at=dt.datetime(2020, 1, 1)):
    """A landing of ``lines`` under one header, as obs_lines rows."""
    rows = [(load_id, "landing/test.csv", i * 100, line, landed_at) for i, line in enumerate([HEADER, *lines])]
    return spark.createDataFrame(rows, LINE_SCHEMA)
