"""Shared pieces of the reference SQL that states what the queries return.

The reference SQL is plain SQL over the landing tables (``obs_lines``,
``stations``, ``file_manifest``, ``feature_lines``) as DuckDB runs it.  It is
written independently of the Spark plans and is used by the tests to
check them.  ``OBSERVATIONS_CTE`` states the line-reading rules once; every
query over observations starts with it and reads the ``obs`` relation.
"""

from __future__ import annotations

from weathervane import schema

OBSERVATIONS_CTE = """
WITH line_fields AS (
    SELECT load_id, file_path, byte_offset, line, landed_at,
           string_split(rtrim(line, ','), ',') AS f
    FROM obs_lines
),
classified AS (
    SELECT load_id, file_path, byte_offset, line, landed_at,
           f[1] AS station, f[3] AS date_raw,
           f[4] AS temp_token, f[7] AS prcp_token, f[14] AS wind_token,
           CASE
             WHEN f IS NULL OR len(f) < 14 THEN 'short_record'
             WHEN NOT regexp_full_match(f[3], '[0-9]+') THEN 'skipped'
             WHEN length(f[3]) < 4 THEN 'short_date'
             WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
                   AND regexp_full_match(f[7], '[+-]?[0-9]+') AND TRY_CAST(f[7] AS INTEGER) IS NOT NULL
                   AND regexp_full_match(f[14], '[+-]?[0-9]+') AND TRY_CAST(f[14] AS INTEGER) IS NOT NULL)
               THEN 'bad_measure'
             ELSE 'data'
           END AS status
    FROM line_fields
),
obs AS (
    SELECT load_id, file_path, byte_offset, landed_at, station, date_raw,
           nullif(TRY_CAST(temp_token AS INTEGER), -9999) AS temp,
           nullif(TRY_CAST(prcp_token AS INTEGER), -9999) AS prcp,
           nullif(TRY_CAST(wind_token AS INTEGER), -9999) AS wind
    FROM classified
    WHERE status = 'data'
)
"""


def measure_sums(prefix: str = "") -> str:
    """sum_*, n_*, avg_* (truncated, null when empty) of the three measures."""
    parts = []
    for m in ("temp", "prcp", "wind"):
        parts.append(
            f"CAST(coalesce(sum({prefix}{m}), 0) AS BIGINT) AS sum_{m}, count({prefix}{m}) AS n_{m}, "
            f"CASE WHEN count({prefix}{m}) > 0 THEN CAST(sum({prefix}{m}) AS BIGINT) // count({prefix}{m}) END AS avg_{m}")
    return ",\n       ".join(parts)


def legacy_measure_sums() -> str:
    """As :func:`measure_sums`, with 0 for a measure that has no reading."""
    parts = []
    for m in ("temp", "prcp", "wind"):
        parts.append(
            f"CAST(coalesce(sum({m}), 0) AS BIGINT) AS sum_{m}, count({m}) AS n_{m}, "
            f"CASE WHEN count({m}) > 0 THEN CAST(sum({m}) AS BIGINT) // count({m}) ELSE 0 END AS avg_{m}")
    return ",\n       ".join(parts)


def trend_case(cur: str, prev: str, rise: str, fall: str, same: str) -> str:
    return (f"CASE WHEN {prev} IS NULL OR {cur} IS NULL THEN 'NOT COMPARED' "
            f"WHEN {cur} > {prev} THEN '{rise}' WHEN {cur} < {prev} THEN '{fall}' ELSE '{same}' END")


def trend_cases(unit: str, window: str, legacy: bool = False, season_legacy: bool = False) -> str:
    """temp_trend, prcp_trend, wind_trend over ``window`` (the text after OVER).

    ``unit`` is the period unit printed in the labels; ``season_legacy``
    selects the legacy seasonal wording.
    """
    grain = {v: k for k, v in schema.PERIOD_UNIT.items()}.get(unit, "season")
    t, p, w = (schema.labels(m, grain, legacy=season_legacy) for m in schema.MEASURES)
    wind_prev = "avg_prcp" if legacy else "avg_wind"
    return ",\n       ".join([
        trend_case("avg_temp", f"lag(avg_temp) OVER {window}", *t) + " AS temp_trend",
        trend_case("avg_prcp", f"lag(avg_prcp) OVER {window}", *p) + " AS prcp_trend",
        trend_case("avg_wind", f"lag({wind_prev}) OVER {window}", *w) + " AS wind_trend",
    ])


def report_line_sql() -> str:
    """The rendered report line over columns period, avg_* and *_trend."""
    def num(c: str, scale: str) -> str:
        v = f"printf('%.1f', {c} / 10.0)" if scale == "0.1" else f"printf('%.1f', {c} * 1.0)"
        return f"coalesce({v}, 'NA')"
    return ("period || chr(9) || ' ---- ' || " + num("avg_temp", "0.1") + " || 'C -' || temp_trend"
            " || ' ---- ' || " + num("avg_prcp", "0.1") + " || 'mm -' || prcp_trend"
            " || ' ---- ' || " + num("avg_wind", "1") + " || 'miles/hr - ' || wind_trend")
