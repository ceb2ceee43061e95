"""Reading landed observation lines.

A landed line is split on every comma (quotes mean nothing), trailing empty
fields are dropped, and the first matching rule decides what the line is:

1. fewer than ``MIN_FIELDS`` fields             -> reject ``short_record``
2. date field empty or not only ASCII digits    -> not data, skipped silently
   (headers, ISO dates, names whose quoted comma shifted the fields)
3. date shorter than four digits                -> reject ``short_date``
4. a measure that is not a signed 32-bit integer -> reject ``bad_measure``
5. otherwise a data row; ``-9999`` readings become null per measure.

Everything is a column expression over the scan, so the classification runs
inside whole-stage code generation right after the Parquet reader, before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weathervane import schema

LINE_COLUMNS = ("load_id", "file_path", "byte_offset", "landed_at")
REJECT_REASONS = (schema.SHORT_RECORD, schema.SHORT_DATE, schema.BAD_MEASURE)

_DIGITS = r"^[0-9]+\z"
_SIGNED_INT = r"^[+-]?[0-9]+\z"


def is_int32_token(token: Column) -> Column:
    """True when ``token`` is an optional sign and ASCII digits within 32 bits."""
    return token.rlike(_SIGNED_INT) & token.try_cast("int").isNotNull()


def _tokens(line: Column) -> Column:
    """Fields of a line with trailing empty fields dropped."""
    return F.split(F.rtrim(line, F.lit(",")), ",")


def classify_lines(lines: DataFrame, line_col: str = "line",
                   measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Add ``status`` and the parsed fields to every landed line.

    ``status`` is ``data``, ``skipped`` or a reject reason.  The raw measure
    tokens are kept (``*_token``) for exports that print them as written.
    """
    # The fields come out of a one-row generator: the optimizer cannot inline
    # a generator's output, so each line is split once, instead of once per
    # rule when the status filter is pushed below this projection.
    with_tokens = lines.select("*", F.explode(F.array(_tokens(F.col(line_col)))).alias("_f"))
    f = F.col("_f")
    date = F.get(f, schema.DATE_FIELD)
    tokens = {m.name: F.get(f, m.position) for m in measures}
    measures_ok = None
    for m in measures:
        tok = tokens[m.name]
        ok = is_int32_token(tok) | (tok == "") if m.optional else is_int32_token(tok)
        measures_ok = ok if measures_ok is None else measures_ok & ok
    status = (
        F.when(f.isNull() | (F.size(f) < schema.MIN_FIELDS), F.lit(schema.SHORT_RECORD))
        .when(~date.rlike(_DIGITS), F.lit(schema.STATUS_SKIPPED))
        .when(F.length(date) < 4, F.lit(schema.SHORT_DATE))
        .when(~measures_ok, F.lit(schema.BAD_MEASURE))
        .otherwise(F.lit(schema.STATUS_DATA))
    )
    cols = [
        status.alias("status"),
        F.get(f, schema.STATION_FIELD).alias("station"),
        date.alias("date_raw"),
    ]
    for name, tok in tokens.items():
        cols.append(tok.alias(f"{name}_token"))
    return with_tokens.select("*", *cols).drop("_f")


def mask_missing(token: Column) -> Column:
    """A validated reading token as an int, null when it is the missing marker.

    Masking is per measure, never a row filter, so a missing temperature
    keeps the same row's precipitation and wind.
    """
    value = token.try_cast("int")
    return F.when(value != F.lit(schema.MISSING_MARKER), value)


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Raise on the first rejected line.

    The check is a filter, so the optimizer cannot prune it away the way it
    could prune an unused column.
    """
    reason = F.col("status")
    message = F.concat(
        F.lit("rejected observation line ("), reason, F.lit(") at "),
        F.col("file_path"), F.coalesce(F.concat(F.lit(":"), F.col("byte_offset").cast("string")), F.lit("")),
    )
    return classified.filter(
        F.when(reason.isin(*REJECT_REASONS), F.raise_error(message)).otherwise(F.lit(True))
    )


def observations_from_classified(classified: DataFrame,
                                 measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Data rows of classified lines, with readings as nullable ints."""
    return classified.filter(F.col("status") == schema.STATUS_DATA).select(
        *LINE_COLUMNS,
        "station",
        "date_raw",
        *[mask_missing(F.col(f"{m.name}_token")).alias(m.name) for m in measures],
    )


def parse_observations(lines: DataFrame, on_error: str = "drop",
                       measures: Sequence[schema.Measure] = schema.MEASURES) -> DataFrame:
    """Observations of landed lines, with a column for each of ``measures``.

    ``on_error="drop"`` skips rejected lines (see :func:`observation_rejects`);
    ``"fail"`` raises on the first one.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    classified = classify_lines(lines, measures=measures)
    if on_error == "fail":
        classified = fail_on_reject(classified)
    return observations_from_classified(classified, measures)


def observation_rejects(lines: DataFrame) -> DataFrame:
    """Every landed line the reader rejects, with the reason."""
    return (
        classify_lines(lines)
        .filter(F.col("status").isin(*REJECT_REASONS))
        .select("load_id", "file_path", "byte_offset", "line", F.col("status").alias("reason"))
    )
