"""Period keys of observations: year, month and season.

Two semantics are offered:

* ``corrected`` (default): months are ``yyyyMM`` and order by year then
  month; December belongs to the next year's Winter; seasons order in
  calendar order; months outside 01-12 are rejected at month and season
  grain.
* ``compat``: the legacy jobs' keys.  The "month" is the whole date text,
  the season key keeps December in its own year and treats any unknown month
  as Fall, and periods order by their text.

:func:`with_period` adds ``period`` (string key) and ``ord`` (the sort key
that defines "previous") plus grain-specific typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane import schema

GRAINS = ("year", "month", "season")
MODES = ("corrected", "compat")


def _check(grain: str, mode: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def year_key(date_raw: Column) -> Column:
    """First four date characters."""
    return F.substring(date_raw, 1, 4)


def month_text(date_raw: Column) -> Column:
    """Date characters 5-6."""
    return F.substring(date_raw, 5, 2)


def season_of_month(month: Column, strict: bool = True) -> Column:
    """Season name of a two-digit month; unknown months are Fall unless strict."""
    expr = None
    for season in schema.SEASONS:
        cond = month.isin(*schema.SEASON_MONTHS[season])
        expr = F.when(cond, F.lit(season)) if expr is None else expr.when(cond, F.lit(season))
    return expr if strict else expr.otherwise(F.lit("Fall"))


def season_number(season: Column) -> Column:
    """0..3 for Winter, Spring, Summer, Fall."""
    expr = None
    for i, name in enumerate(schema.SEASONS):
        cond = season == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def grain_reject(date_raw: Column, grain: str, mode: str) -> Column:
    """Reject reason of a parsed observation at ``grain``, null when usable.

    The year grain needs four digits, which the reader already checked.
    Month and season grains need six digits; ``corrected`` also needs a
    month 01-12.  The legacy monthly key uses the whole date and rejects
    nothing.
    """
    _check(grain, mode)
    if grain == "year" or (grain == "month" and mode == "compat"):
        return F.lit(None).cast("string")
    short = F.length(date_raw) < 6
    if mode == "compat":
        return F.when(short, F.lit(schema.SHORT_DATE))
    m = month_text(date_raw)
    return F.when(short, F.lit(schema.SHORT_DATE)).when(
        (m < F.lit("01")) | (m > F.lit("12")), F.lit(schema.BAD_MONTH)
    )


def period_columns(grain: str, mode: str) -> list[str]:
    """Typed columns that :func:`with_period` adds besides ``period`` and ``ord``."""
    _check(grain, mode)
    if mode == "compat":
        return []
    return {"year": ["year"], "month": ["year", "month"],
            "season": ["season_year", "season", "season_index"]}[grain]


def with_period(obs: DataFrame, grain: str = "year", mode: str = "corrected",
                date_col: str = "date_raw") -> DataFrame:
    """Observations usable at ``grain`` with their period key and order.

    Rows rejected at this grain (see :func:`grain_reject`) are left out; list
    them with :func:`period_rejects`.
    """
    _check(grain, mode)
    d = F.col(date_col)
    reject = grain_reject(d, grain, mode)
    if grain != "year" and not (grain == "month" and mode == "compat"):
        obs = obs.filter(reject.isNull())
    year_text = year_key(d)
    if mode == "compat":
        if grain == "year":
            period = year_text
        elif grain == "month":
            period = d
        else:
            period = F.concat(year_text, season_of_month(month_text(d), strict=False))
        return obs.withColumn("period", period).withColumn("ord", F.col("period"))

    year = year_text.cast("int")
    if grain == "year":
        return obs.select("*", year_text.alias("period"), year.alias("year"), year.alias("ord"))
    month = month_text(d).cast("int")
    if grain == "month":
        return obs.select(
            "*", F.substring(d, 1, 6).alias("period"), year.alias("year"),
            month.alias("month"), (year * 12 + month - 1).alias("ord"),
        )
    season = season_of_month(month_text(d))
    season_year = year + F.when(month == 12, F.lit(1)).otherwise(F.lit(0))
    return (
        obs.select("*", season.alias("season"), season_year.alias("season_year"))
        .withColumn("season_index", F.col("season_year") * 4 + season_number(F.col("season")))
        # At least four digits; the winter after December 9999 has five.
        .withColumn("period", F.concat(F.format_string("%04d", F.col("season_year")), F.col("season")))
        .withColumn("ord", F.col("season_index"))
    )


def period_rejects(obs: DataFrame, grain: str, mode: str = "corrected") -> DataFrame:
    """Parsed observations that ``grain`` cannot place, with the reason."""
    reason = grain_reject(F.col("date_raw"), grain, mode)
    return obs.withColumn("reason", reason).filter(F.col("reason").isNotNull())
