"""Reading yearly feature export files in their three dialects.

Feature files arrive as one row per text line (``file_path``, ``line_no``,
``line``) in one of three dialects:

* plain CSV:  ``Year,avgtemp,avgprcp,avgwind`` then ``1994,105,259,1633``
* row-named:  ``"","Year","avgtemp",...`` then ``"1",1991,105,218,1892``
* legacy:     no header, a tab and a comma after the year: ``1975\\t,151,275,1685``

Each line is trimmed of spaces and tabs, as is each comma-separated field.
Blank and header lines are skipped; a quoted first field is a row name and
dropped.  The next four fields are year and three means: an optional sign
and ASCII digits, or ``NA`` for a missing mean.  Anything else is a reject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weathervane import schema

_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"
_INT = r"^[+-]?[0-9]+\z"

SHORT_LINE = "short_line"
BAD_YEAR = "bad_year"
BAD_VALUE = "bad_value"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_BLANKS, "")


def classify_feature_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` (blank, header, data or a reject reason) and the typed values."""
    t = _trim(F.col("line"))
    parts = F.transform(F.split(t, ","), _trim)
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    header_names = [schema.FEATURE_HEADER[0], f'"{schema.FEATURE_HEADER[0]}"']
    is_header = first.isin(*header_names) | ((first == '""') & second.isin(*header_names))
    named = first.startswith('"') & first.endswith('"') & (F.length(first) >= 2)
    values = F.when(named, F.slice(parts, 2, 4)).otherwise(F.slice(parts, 1, 4))
    n_values = F.size(parts) - F.when(named, 1).otherwise(0)
    df = lines.select("*", values.alias("_v"), n_values.alias("_n"),
                      (t == "").alias("_blank"), is_header.alias("_header"))
    v = [F.get(F.col("_v"), i) for i in range(4)]
    year_ok = v[0].rlike(_INT) & v[0].try_cast("int").isNotNull()
    value_ok = None
    for x in v[1:]:
        ok = (x == schema.NULL_TEXT) | (x.rlike(_INT) & x.try_cast("long").isNotNull())
        value_ok = ok if value_ok is None else value_ok & ok
    kind = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("_header"), F.lit("header"))
        .when(F.col("_n") < 4, F.lit(SHORT_LINE))
        .when(~year_ok, F.lit(BAD_YEAR))
        .when(~value_ok, F.lit(BAD_VALUE))
        .otherwise(F.lit("data"))
    )
    names = ["avg_temp", "avg_prcp", "avg_wind"]
    typed = [v[0].try_cast("int").alias("year")] + [
        F.when(x != schema.NULL_TEXT, x.try_cast("long")).alias(n) for x, n in zip(v[1:], names)]
    return df.select(*lines.columns, kind.alias("kind"), *typed)


def read_feature_text(spark: SparkSession, path: str, folder_key: str | None = None) -> DataFrame:
    """Lines of feature files in any dialect, read by path.

    The text source reports no line numbers, so ``line_no`` is null.  With
    ``folder_key``, files lie in folders named ``{folder_key}={value}`` and the
    value is a column of that name.
    """
    reader = spark.read.schema(f"value string, `{folder_key}` string") if folder_key else spark.read
    # An empty value has a folder that reads as null.
    key = [F.coalesce(folder_key, F.lit("")).alias(folder_key)] if folder_key else []
    return reader.text(path).select(
        *key, F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"))


def parse_feature_files(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Typed feature rows: year and the three means, behind the columns that locate the line.

    ``on_error="drop"`` skips rejected lines (see :func:`feature_rejects`);
    ``"fail"`` raises on the first one.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    wanted = F.col("kind") == "data"
    if on_error == "fail":
        message = F.concat(F.lit("rejected feature line ("), "kind", F.lit(") in "), "file_path", F.lit(": "), "line")
        wanted = F.when(F.col("kind").isin("blank", "header", "data"), wanted).otherwise(F.raise_error(message))
    return (classify_feature_lines(lines).filter(wanted)
            .select(*[c for c in lines.columns if c != "line"], "year", "avg_temp", "avg_prcp", "avg_wind"))


def feature_rejects(lines: DataFrame) -> DataFrame:
    """Feature lines that are neither blank, header nor data, with the reason."""
    return (classify_feature_lines(lines)
            .filter(~F.col("kind").isin("blank", "header", "data"))
            .select("file_path", "line_no", "line", F.col("kind").alias("reason")))


def feature_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, parsed rows, rejects, nulls, year range, repeated years, dialect."""
    c = classify_feature_lines(lines)
    k = F.col("kind")
    is_data = k == "data"
    n_na = sum((F.col(m).isNull() & is_data).cast("int") for m in ("avg_temp", "avg_prcp", "avg_wind"))
    rownamed_header = k.eqNullSafe("header") & F.trim(F.col("line")).startswith('""')
    # Lines that aren't data share the null year.
    per_year = c.groupBy("file_path", F.when(is_data, F.col("year")).alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_data).alias("rows"),
        F.count_if(~k.isin("blank", "header", "data")).alias("rejects"),
        F.sum(n_na).alias("na"),
        F.max(F.col("line").contains("\t").cast("int")).alias("tab"),
        F.max(rownamed_header.cast("int")).alias("rownamed"),
    )
    dialect = (F.when(F.max("tab") == 1, F.lit("legacy"))
               .when(F.max("rownamed") == 1, F.lit("rownamed"))
               .otherwise(F.lit("plain")))
    return per_year.groupBy("file_path").agg(
        F.sum("lines").alias("n_lines"), F.sum("rows").alias("n_rows"), F.sum("rejects").alias("n_rejects"),
        F.sum("na").alias("n_na"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_if(F.col("rows") > 1).alias("n_repeated_years"), dialect.alias("dialect"))
