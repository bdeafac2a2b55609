"""Column expressions for `timestamp_ntz` values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, extract, lit, lpad, substring, weekofyear

SECONDS_PER_DAY = 86_400

# Time grains available on the dashboard: minute, hour, day and week.
MINUTE, HOUR, DAY, WEEK = GRAINS = ("Минута", "Час", "День", "Неделя")

_LABEL_FORMATS = {MINUTE: "yyyy-MM-dd HH:mm", HOUR: "yyyy-MM-dd HH", DAY: "yyyy-MM-dd"}


def load_date() -> Column:
    """Return a landed row's load date: the calendar date on which it was fetched."""
    return col("fetched_at").cast("date").alias("load_date")


def iso_week(moment: Column) -> Column:
    """Format a timestamp as ISO week-year and week, e.g. `2025-01` for 2024-12-30."""
    day = moment.cast("date")
    year = extract(lit("YEAROFWEEK"), day).cast("string")
    week = weekofyear(day).cast("string")
    return concat(lpad(year, 4, "0"), lit("-"), lpad(week, 2, "0"))


def interval_label(moment: Column, grain: str) -> Column:
    """Return the label of the time bucket containing `moment`, or null for an unknown grain.

    Labels of the same grain sort chronologically.
    """
    if grain == WEEK:
        return iso_week(moment)
    if grain in _LABEL_FORMATS:
        return substring(moment.cast("string"), 1, len(_LABEL_FORMATS[grain]))
    return lit(None).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (end - start).cast("decimal(19,6)")


def seconds_to_days(seconds: Column) -> Column:
    """Convert seconds to fractional days."""
    return seconds.cast("double") / SECONDS_PER_DAY
