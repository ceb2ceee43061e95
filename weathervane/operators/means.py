"""Period means: sums, counts and truncated means of valid readings.

Each measure is summed and counted over its non-null readings only, so a
missing temperature never hides the same row's precipitation.  Sums are 64
bit.  The mean is the sum divided by the count, truncated toward zero
(``-25 div 2 = -12``); it is null when nothing is valid, or 0 under the
legacy rules.  Sums and counts are returned as well, so coarser periods are
rolled up from them rather than from rounded means.

Grouping runs as a partial aggregate before the shuffle, so a period or
station holding a large share of the rows (a hot key) sends only one
partial row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane import schema
from weathervane.functions import periods

MEASURE_NAMES = tuple(m.name for m in schema.MEASURES)


def truncated_mean(sum_col: str, n_col: str, zero_when_empty: bool = False) -> Column:
    """``sum div n`` (truncates toward zero); null, or 0, when ``n`` is 0."""
    mean = F.when(F.col(n_col) > 0, F.expr(f"`{sum_col}` div `{n_col}`"))
    return F.coalesce(mean, F.lit(0).cast("long")) if zero_when_empty else mean


def sum_count_aggs(measures: Sequence[str] = MEASURE_NAMES) -> list[Column]:
    """``sum_*`` (0 when nothing is valid) and ``n_*`` per measure."""
    aggs = []
    for m in measures:
        aggs.append(F.coalesce(F.sum(m), F.lit(0).cast("long")).alias(f"sum_{m}"))
        aggs.append(F.count(m).alias(f"n_{m}"))
    return aggs


def rollup_aggs(measures: Sequence[str] = MEASURE_NAMES) -> list[Column]:
    """Re-aggregate ``sum_*``/``n_*`` of finer periods into coarser ones."""
    aggs = []
    for m in measures:
        aggs.append(F.sum(f"sum_{m}").cast("long").alias(f"sum_{m}"))
        aggs.append(F.sum(f"n_{m}").cast("long").alias(f"n_{m}"))
    return aggs


def with_means(sums: DataFrame, zero_when_empty: bool = False,
               measures: Sequence[str] = MEASURE_NAMES) -> DataFrame:
    """Add ``avg_*`` next to each ``sum_*``/``n_*`` pair, in that order."""
    cols = []
    for c in sums.columns:
        if not any(c == f"{p}_{m}" for p in ("sum", "n") for m in measures):
            cols.append(F.col(c))
    for m in measures:
        cols += [F.col(f"sum_{m}"), F.col(f"n_{m}"),
                 truncated_mean(f"sum_{m}", f"n_{m}", zero_when_empty).alias(f"avg_{m}")]
    return sums.select(*cols)


def aggregate_means(obs: DataFrame, keys: Sequence[str], zero_when_empty: bool = False,
                    measures: Sequence[str] = MEASURE_NAMES) -> DataFrame:
    """Sums, counts and means of each measure per ``keys``."""
    return with_means(obs.groupBy(*keys).agg(*sum_count_aggs(measures)), zero_when_empty, measures)


def period_means(obs: DataFrame, grain: str = "year", mode: str = "corrected",
                 by: Sequence[str] = (), measures: Sequence[str] = MEASURE_NAMES) -> DataFrame:
    """Means per period (and per ``by`` columns) of parsed observations.

    Columns: ``by``, ``period``, ``ord``, the grain's typed columns, then
    ``sum_*``, ``n_*``, ``avg_*`` per measure.  Under ``compat`` a measure
    with no valid reading has mean 0 instead of null.
    """
    keyed = periods.with_period(obs, grain, mode)
    keys = [*by, "period", "ord", *periods.period_columns(grain, mode)]
    return aggregate_means(keyed, keys, zero_when_empty=(mode == "compat"), measures=measures)
