"""Timezone-naive date and timestamp helpers, independent of the session time zone and locale."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_ISO_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Matches all supported formats. Only one of the three date alternatives matches and the capture
# groups of the others stay empty, so a single replacement normalizes any of them to year-month-day.
_ANY_TIMESTAMP = r"""(?xs) \A (?:
    \p{IsWhite_Space}*+
    (?: (?<y1>(?!0000)[0-9]{4}) (?<s1>[-/]) (?<m1>[0-9]{1,2}) \k<s1> (?<d1>[0-9]{1,2})
      | (?<m2>0?[0-9]|1[0-2]) (?<s2>[-/.]) (?<d2>[0-9]{1,2}) \k<s2> (?<y2>(?!0000)[0-9]{4})
      | (?<d3>[0-9]{2}) (?<s3>[-/.]) (?<m3>[0-9]{1,2}) \k<s3> (?<y3>(?!0000)[0-9]{4}) )
    (?: (?<time>[\x20T] [0-9]{1,2} : [0-9]{1,2} (?: : [0-9]{1,2} (?: \. [0-9]{1,6} )? )? )
        (?: Z | [+-] [0-9]{2} : [0-9]{2} )? )?
    \p{IsWhite_Space}*+ \z
  | .* )"""
_AS_ISO = "${y1}${y2}${y3}-${m1}${m2}${m3}-${d1}${d2}${d3}${time}"


def safe_timestamp(text: Column) -> Column:
    """Parse mixed-format timestamp strings, returning null for unparseable values.

    Dates are year-first (``2024-03-13``, ``2024/3/13``) or year-last, separated by ``/``, ``.`` or
    ``-``. Year-last dates are read month-first unless the first field exceeds 12. An optional time
    may follow a space or ``T``. A time zone offset after the time is accepted but ignored.
    """
    iso_text = F.when(text.rlike(_ISO_TIMESTAMP), text).otherwise(
        F.regexp_replace(text, _ANY_TIMESTAMP, _AS_ISO)
    )
    return iso_text.try_cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def truncate_to_month(date: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date), "month")


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    return F.when(
        year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1))
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``. It is cheaper to group by ``truncate_to_month`` and format afterwards."""
    return F.substring_index(F.to_date(date).cast("string"), "-", 2)


def month_name(month: Column) -> Column:
    """Return the English name for a month number (1-12)."""
    return F.element_at(F.lit(MONTH_NAMES), month)


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the calendar attributes of a date, keyed by column name. Monday is day 1 of the week."""
    day_of_week = F.weekday(date) + 1
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "day_of_week": day_of_week,
        "day_name": F.element_at(F.lit(DAY_NAMES), day_of_week),
        "month_name": month_name(F.month(date)),
    }
