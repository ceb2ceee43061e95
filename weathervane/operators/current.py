"""Current readings, repeated landings and revisions.

A station-date can land several times: reloads (identical), double reads
(identical rows) and revisions (changed readings).  The current reading is
the one from the latest landing: latest ``landed_at``, then greater
``load_id``, then greater ``byte_offset``.  Because the winner is a maximum
over a total order, merging landings in any order, or the same landing
twice, gives the same table; the merge is an upsert that is safe to repeat.

The pick is two hash aggregates: within a load by byte offset, then across
loads by an exact fixed-width rank of (landed_at, load_id).  Both combine on
the map side before their shuffle, so copies of one station-date, however
many, are reduced in the task that read them; no sort of the observations
is needed.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ("station", "date_raw")
READINGS = ("temp", "prcp", "wind")
CURRENT_COLUMNS = (*KEY, *READINGS, "load_id", "landed_at")
VERSION_COLUMNS = (*KEY, *READINGS, "load_id", "landed_at", "byte_offset")

# Shifts that make both parts of the landing rank non-negative.
_MICROS_SINCE_YEAR_ONE = 62135596800000000
_LOAD_ID_SHIFT = 2 ** 63


def load_rank(landed_at: Column, load_id: Column) -> Column:
    """(landed_at, load_id) as one exact, order-preserving ``decimal(38,0)``.

    Microseconds since year 1 (at most 18 digits) times 10^20, plus load_id
    shifted to be non-negative (at most 20 digits).  A fixed-width key lets
    ``max_by``/``min_by`` run as hash aggregates.
    """
    micros = (F.unix_micros(landed_at).cast("decimal(19,0)")
              + F.lit(Decimal(_MICROS_SINCE_YEAR_ONE))).cast("decimal(18,0)")
    shifted = (load_id.cast("decimal(20,0)") + F.lit(Decimal(_LOAD_ID_SHIFT))).cast("decimal(20,0)")
    return (micros * F.lit(Decimal(10) ** 20) + shifted).cast("decimal(38,0)")


# How the first-landed and the newest version of a station-date are picked.
PICKS = {"old": (F.min_by, F.min), "new": (F.max_by, F.max)}


def _versions(rows: DataFrame, *versions: str) -> DataFrame:
    """The named versions of each key (see :data:`PICKS`) in one pass.

    Each has its readings, load and byte offset, in columns with its name as prefix.
    """
    per_load = rows.groupBy(*KEY, "load_id", "landed_at").agg(
        *[PICKS[v][0](r, "byte_offset").alias(f"{v}_{r}") for v in versions for r in READINGS],
        *[PICKS[v][1]("byte_offset").alias(f"{v}_byte_offset") for v in versions])
    ranked = per_load.select(
        "*", load_rank(F.col("landed_at"), F.col("load_id")).alias("_rank"),
        *[F.col(c).alias(f"{v}_{c}") for v in versions for c in ("load_id", "landed_at")])
    return ranked.groupBy(*KEY).agg(
        *[PICKS[v][0](f"{v}_{c}", "_rank").alias(f"{v}_{c}")
          for v in versions for c in VERSION_COLUMNS if c not in KEY])


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The highest-precedence row per (station, date_raw), with ``byte_offset`` kept."""
    newest = _versions(rows, "new")
    return newest.select(*KEY, *[F.col(f"new_{c}").alias(c) for c in VERSION_COLUMNS if c not in KEY])


def merge_reduced(rows: DataFrame) -> DataFrame:
    """Like :func:`latest_per_key`, for rows of which few share a station-date, as in a merge of reduced batches.

    One aggregate over a struct takes a single shuffle and no rank to compare;
    it sorts the rows of each task, where the hash aggregates have little to combine.
    """
    newest = rows.groupBy(*KEY).agg(F.max(F.struct("landed_at", "load_id", "byte_offset", *READINGS)).alias("newest"))
    return newest.select(*[c if c in KEY else F.col(f"newest.{c}") for c in VERSION_COLUMNS])


def latest_in_batch(rows: DataFrame) -> DataFrame:
    """The same rows as :func:`latest_per_key`, with one shuffle, for a landing batch of which few rows share a station-date.

    Incomplete rows count for as much as there: one without load or landing
    time comes after all others and is empty, one without offset has no readings.
    """
    dated = F.col("load_id").isNotNull() & F.col("landed_at").isNotNull()
    placed = dated & F.col("byte_offset").isNotNull()
    return merge_reduced(rows.select(
        *KEY, *[F.when(placed, F.col(c)).alias(c) for c in READINGS],
        *[F.when(dated, F.col(c)).alias(c) for c in ("load_id", "landed_at", "byte_offset")]))


def current_readings(obs: DataFrame) -> DataFrame:
    """One row per (station, date_raw): the reading of the latest landing."""
    return latest_per_key(obs).select(*CURRENT_COLUMNS)


def merge_current(current: DataFrame, landing: DataFrame) -> DataFrame:
    """Upsert observations of ``landing`` into a current table (with ``byte_offset``).

    Rows only replace rows of lower precedence, so merging the same landing
    again, or landings out of order, gives the same table.
    """
    return latest_per_key(current.select(*VERSION_COLUMNS).unionByName(landing.select(*VERSION_COLUMNS)))


def distinct_observations(obs: DataFrame) -> DataFrame:
    """Identical content collapsed, with the number of copies (null equals null)."""
    return obs.groupBy(*KEY, *READINGS).agg(F.count(F.lit(1)).alias("n_copies"))


def conflicting_readings(obs: DataFrame) -> DataFrame:
    """Station-dates landed with at least two different readings.

    Smallest and largest readings tell which station-dates conflict; versions
    and loads are counted for those alone.
    """
    landed = obs.groupBy(*KEY, *READINGS, "load_id").agg(F.count(F.lit(1)).alias("copies"))
    differs = [(F.min(r) != F.max(r)) | F.count(r).between(1, F.count(F.lit(1)) - 1) for r in READINGS]
    conflicts = (landed.groupBy(*KEY)
                 .agg(F.sum("copies").alias("n_rows"),
                      F.greatest(*differs).alias("differs"))  # any of them; unknown ones are skipped
                 .filter("differs").drop("differs"))
    return landed.join(conflicts, list(KEY)).groupBy(*KEY, "n_rows").agg(
        F.count_distinct(F.struct(*READINGS)).alias("n_versions"),
        F.count_distinct("load_id").alias("n_loads"))


def revision_changes(obs: DataFrame) -> DataFrame:
    """First-landed versus current reading, where they differ."""
    both = _versions(obs, "old", "new")
    differs = F.greatest(*[~F.col(f"old_{r}").eqNullSafe(F.col(f"new_{r}")) for r in READINGS])
    return both.filter(differs).select(
        *KEY, *[f"{version}_{r}" for r in READINGS for version in ("old", "new")], "old_landed_at", "new_landed_at")
