"""Date and time expressions.

Calendar parts are computed from Unix seconds with integer arithmetic, so the
results are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# A release date must be written day-month-year with an English month abbreviation.
RELEASE_DATE_SHAPE = r"^[0-9]{1,2}-(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$"

SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of a Unix-seconds column (negative before 1970)."""
    days = F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(epoch_seconds: Column) -> Column:
    return F.year(utc_date(epoch_seconds))


def utc_month(epoch_seconds: Column) -> Column:
    return F.month(utc_date(epoch_seconds))


def day_name(date: Column) -> Column:
    """English weekday name of a date column."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(date.isNotNull(), F.element_at(names, F.dayofweek(date)))


def format_epoch(epoch_seconds: Column) -> Column:
    """Unix seconds as UTC text ``yyyy-MM-dd HH:mm:ss``; null stays null."""
    second_of_day = F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (second_of_day / 3600).cast("int"),
        ((second_of_day % 3600) / 60).cast("int"),
        (second_of_day % 60).cast("int"),
    )
    return F.concat(F.date_format(utc_date(epoch_seconds), "yyyy-MM-dd"), F.lit(" "), clock)


def parse_release_day(text: Column) -> Column:
    """Parse catalog release text such as ``4-Feb-1971`` into a date.

    Only one- or two-digit days, a capitalised English month abbreviation and a
    four-digit year are accepted, and the date must exist (``31-Feb-1990`` is
    null).  Anything else - empty, padded, numeric or junk - gives null.
    """
    return F.when(text.rlike(RELEASE_DATE_SHAPE), F.try_to_date(text, "d-MMM-yyyy"))


def date_to_epoch(date: Column) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to 00:00 UTC of the date."""
    return F.unix_date(date).cast("long") * F.lit(SECONDS_PER_DAY)
