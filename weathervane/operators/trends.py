"""Trend labels: each period compared with the previous period present.

"Previous" is the nearest earlier period in ``ord`` order within the same
``by`` group (for example per station), gaps allowed.  The comparison runs
on period means, after aggregation, so a window holds one row per period and
never raw observations.  Results do not depend on how the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weathervane import schema


def trend_label(previous: Column, current: Column, rise: str, fall: str, same: str) -> Column:
    """Three-way comparison; ``NOT COMPARED`` when either side is null."""
    return (
        F.when(previous.isNull() | current.isNull(), F.lit(schema.NOT_COMPARED))
        .when(current > previous, F.lit(rise))
        .when(current < previous, F.lit(fall))
        .otherwise(F.lit(same))
    )


def with_previous(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (),
                  ord_col: str = "ord", chunk: Column | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each of ``columns``: the value on the previous row.

    With ``chunk`` (a column that never decreases along ``ord``, such as the
    year of a date key), the window runs per chunk in parallel and each
    chunk's first row takes the last row of the chunk before; the hand-over
    table has one row per chunk.  Without it, one window per ``by`` group.
    """
    if chunk is None:
        w = Window.partitionBy(*by).orderBy(ord_col)
        return df.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns])

    keyed = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*by, "_chunk").orderBy(ord_col)
    inner = keyed.select(
        "*", F.row_number().over(w_in).alias("_rn"),
        *[F.lag(c).over(w_in).alias(f"prev_{c}") for c in columns],
    )
    last = keyed.groupBy(*by, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(ord_col)).alias("_last")
    )
    w_chunks = Window.partitionBy(*by).orderBy("_chunk")
    carry = last.select(*by, "_chunk", F.lag("_last").over(w_chunks).alias("_carry"))
    cond = [inner[k].eqNullSafe(carry[k]) for k in [*by, "_chunk"]]
    joined = inner.join(carry, cond, "left").drop(*[carry[k] for k in [*by, "_chunk"]])
    fixed = [
        F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
        for c in columns
    ]
    keep = [c for c in inner.columns if c not in {"_rn", "_chunk", *[f"prev_{c}" for c in columns]}]
    return joined.select(*keep, *fixed)


def with_row_numbers(df: DataFrame, by: Sequence[str], ord_col: str, chunk: Column,
                     name: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... in ``ord_col`` order within each ``by`` group, chunk by chunk.

    ``chunk`` never decreases along ``ord_col``.  Rows are numbered within
    each chunk in parallel and shifted by the sizes of the earlier chunks
    (a table with one row per chunk), so a very large group is never
    numbered in one task.
    """
    keyed = df.withColumn("_chunk", chunk)
    inner = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy(*by, "_chunk").orderBy(ord_col)))
    sizes = keyed.groupBy(*by, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    cond = [inner[k].eqNullSafe(offsets[k]) for k in [*by, "_chunk"]]
    joined = inner.join(offsets, cond, "inner").drop(*[offsets[k] for k in [*by, "_chunk"]])
    return joined.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int")).drop("_chunk", "_rn", "_offset")


def with_trends(means: DataFrame, grain: str = "year", mode: str = "corrected",
                by: Sequence[str] = (), row_numbers: bool = False,
                chunk: Column | None = None,
                measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Add ``prev_period`` and a label per measure: ``temp_trend``, ``prcp_trend``, ``wind_trend``.

    ``corrected`` compares each measure with the same measure of the
    previous period.  ``compat`` reproduces the legacy job: wind is compared
    with the previous period's precipitation mean, and seasonal labels keep
    their irregular wording.  ``row_numbers`` adds ``row_number`` (1, 2, ...
    in period order within each ``by`` group).
    """
    legacy = mode == "compat"
    cols = ["period", *[f"avg_{m.name}" for m in measures]]
    df = with_previous(means, cols, by=by, chunk=chunk)
    labels = []
    for m in measures:
        rise, fall, same = schema.labels(m, grain, legacy=legacy)
        prev_name = "prcp" if (legacy and m.name == "wind") else m.name
        labels.append(
            trend_label(F.col(f"prev_avg_{prev_name}"), F.col(f"avg_{m.name}"), rise, fall, same)
            .alias(f"{m.name}_trend")
        )
    out = df.select(*[c for c in df.columns if not c.startswith("prev_avg_")], *labels)
    if row_numbers:
        out = out.withColumn("row_number", F.row_number().over(Window.partitionBy(*by).orderBy("ord")))
    return out
