"""Rendering report and feature lines, and reading them back.

A report line is the period key, a tab, then per measure its scaled mean
with one decimal, or as many as its scale has, and its trend label::

    2001<TAB> ---- 6.7C -Same Result as Last Year ---- 6.0mm -... ---- 27.0miles/hr - ...

Means are scaled with decimal arithmetic, so 3 tenths prints as ``0.3``
rather than a binary-float artefact.  Null means print as ``NA``.  The legacy
feature line is the year, a tab, and a comma before each unscaled mean.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane import schema

SEP = " ---- "
_NUMBER = r"(NA|-?[0-9]+\.[0-9]+)"


def _decimals(scale: str) -> int:
    """Decimals that a mean times ``scale`` needs, so that the mean can be read back; at least one."""
    return max(1, -Decimal(scale).normalize().as_tuple().exponent)


def scaled_text(mean: Column, scale: str) -> Column:
    """``mean * scale`` with every decimal of ``scale``, or ``NA`` when null."""
    places = _decimals(scale)
    scaled = (mean.cast("decimal(19,0)") * F.lit(Decimal(scale)).cast(f"decimal({places + 6},{places})")
              ).cast(f"decimal({places + 23},{places})")
    return F.coalesce(scaled.cast("string"), F.lit(schema.NULL_TEXT))


def report_line(measures: Sequence[schema.Measure] = schema.MEASURES) -> Column:
    """The text line of one report row (columns ``period``, ``avg_*`` and ``*_trend``)."""
    parts = [F.concat(F.lit(SEP), scaled_text(F.col(f"avg_{m.name}"), m.scale), F.lit(f"{m.unit}{m.joint}"),
                      F.col(f"{m.name}_trend")) for m in measures]
    return F.concat("period", F.lit("\t"), *parts)


def _unscale(text: Column, scale: str) -> Column:
    places = _decimals(scale)
    value = F.when(text != F.lit(schema.NULL_TEXT), text.cast(f"decimal({places + 23},{places})"))
    return F.round(value / F.lit(Decimal(scale)).cast(f"decimal({places + 6},{places})")).cast("long")


def parse_report_lines(lines: DataFrame, line_col: str = "value",
                       measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Typed report rows recovered from written report lines."""
    pattern = "^([^\t]*)\t" + "".join(rf"{SEP}{_NUMBER}\Q{m.unit}{m.joint}\E(.*)" for m in measures) + "$"
    line = F.col(line_col)

    def group(i: int) -> Column:
        return F.regexp_extract(line, pattern, i)

    return lines.select(
        group(1).alias("period"),
        *[_unscale(group(2 + 2 * i), m.scale).alias(f"avg_{m.name}") for i, m in enumerate(measures)],
        *[group(3 + 2 * i).alias(f"{m.name}_trend") for i, m in enumerate(measures)],
        line.alias("line"),
    )


def feature_line(period: str = "period") -> Column:
    """Legacy feature line: ``year<TAB>,temp,prcp,wind`` with plain integers."""
    return F.concat(
        F.col(period), F.lit("\t"),
        *[F.concat(F.lit(","), F.coalesce(F.col(f"avg_{m.name}").cast("string"), F.lit(schema.NULL_TEXT)))
          for m in schema.MEASURES],
    )


def keyed_readings_line(date_raw: Column, tokens: list[Column]) -> Column:
    """Year key, a tab, then raw reading tokens joined by commas."""
    return F.concat(F.substring(date_raw, 1, 4), F.lit("\t"), F.concat_ws(",", *tokens))
