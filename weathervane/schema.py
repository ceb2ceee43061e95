"""Layout of landed observation lines and the wording of trend reports.

Observation lines are comma separated with no quoting rules.  Only four
positions carry data for the trend jobs: the date, and three measures that
share one missing-value marker.  Everything that depends on the layout or
on the report wording lives here so the rest of the library can stay
generic.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Field positions (0-based) in a landed observation line.
STATION_FIELD = 0
DATE_FIELD = 2
# A line needs at least this many fields once trailing empty fields are dropped.
MIN_FIELDS = 14

# Reading that stands for "not measured", per measure.
MISSING_MARKER = -9999

# Reasons a landed line is rejected, in the order the rules are checked.
SHORT_RECORD = "short_record"
SHORT_DATE = "short_date"
BAD_MEASURE = "bad_measure"
# Month and season grains additionally reject months outside 01-12.
BAD_MONTH = "bad_month"

# Line status values besides the reject reasons.
STATUS_DATA = "data"
STATUS_SKIPPED = "skipped"


@dataclass(frozen=True)
class Measure:
    """One reading carried by an observation line.

    ``position`` is its field index, ``scale`` the factor applied when a mean
    is printed, ``unit`` the suffix printed after it, and ``rise``/``fall``
    the trend wording before the period unit ("Getting Warmer than Last").
    ``joint`` stands between the unit and the label.  An empty reading of an
    ``optional`` measure is a missing one; otherwise it rejects the line.
    """

    name: str
    position: int
    scale: str
    unit: str
    rise: str
    fall: str
    joint: str = " -"
    optional: bool = False


# The three measures: temperature in tenths of a degree C, precipitation in
# tenths of a millimetre, and wind printed unscaled.
TEMP = Measure("temp", 3, "0.1", "C", "Getting Warmer than Last", "Getting Colder than Last")
PRCP = Measure("prcp", 6, "0.1", "mm", "Getting Wetter than Last", "Getting Dryer than Last")
WIND = Measure("wind", 13, "1", "miles/hr", "Getting more windy than Last", "Getting less windy than Last",
               joint=" - ")
MEASURES = (TEMP, PRCP, WIND)

# Daily highs and lows in tenths of a degree C, and gusts in tenths of a metre per second.
DAILY_EXTREMES = (
    replace(TEMP, name="tmax", position=4, optional=True),
    replace(TEMP, name="tmin", position=5, optional=True),
    replace(WIND, name="gust", position=11, scale="0.1", unit="m/s", optional=True),
)

SAME = "Same Result as Last"
NOT_COMPARED = "NOT COMPARED"
NULL_TEXT = "NA"

# Period unit printed at the end of each trend label, per grain.
PERIOD_UNIT = {"year": "Year", "month": "Month", "season": "Season"}

# Seasons: meteorological grouping of calendar months, in calendar order.
SEASONS = ("Winter", "Spring", "Summer", "Fall")
SEASON_MONTHS = {
    "Winter": ("12", "01", "02"),
    "Spring": ("03", "04", "05"),
    "Summer": ("06", "07", "08"),
    "Fall": ("09", "10", "11"),
}

# The legacy seasonal job words its labels irregularly: the temperature
# "rise" label capitalises Season, its "fall" label ends in a semicolon, and
# every other label uses a lower-case "season".
LEGACY_SEASON_LABELS = {
    "temp": ("Getting Warmer than Last Season", "Getting Colder than Last season;",
             "Same Result as Last season"),
    "prcp": ("Getting Wetter than Last season", "Getting Dryer than Last season",
             "Same Result as Last season"),
    "wind": ("Getting more windy than Last season", "Getting less windy than Last season",
             "Same Result as Last season"),
}

# Header of the yearly feature file used for clustering.
FEATURE_HEADER = ("Year", "avgtemp", "avgprcp", "avgwind")


def labels(measure: Measure, grain: str, legacy: bool = False) -> tuple[str, str, str]:
    """(rise, fall, same) labels of ``measure`` at ``grain``."""
    if legacy and grain == "season":
        return LEGACY_SEASON_LABELS[measure.name]
    unit = PERIOD_UNIT[grain]
    return (f"{measure.rise} {unit}", f"{measure.fall} {unit}", f"{SAME} {unit}")
