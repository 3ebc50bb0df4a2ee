"""Wall-clock timestamp parsing and calendar features, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_csv,
    get,
    hour,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    timestamp_add,
    trim,
    when,
)

from meterwatch.settings import DEFAULTS, Settings

# English month labels; month 0 represents an unparseable timestamp.
MONTH_LABELS = "Unknown Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_YEAR = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY = r"[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?"
_DAY_FIRST_DATE = rf"([0-9]{{1,2}})([-/])([0-9]{{1,2}})\2({_YEAR})"
_ISO_DATE = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_TIMESTAMP_PATTERN = (
    rf"\A(?:{_DAY_FIRST_DATE}(?: {_TIME_OF_DAY})?|{_ISO_DATE}(?:[ T]{_TIME_OF_DAY})?)\z"
)


def parse_logged_time(text: Column) -> Column:
    """Parse a day-first (``3/2/2024 5:00``) or ISO (``2024-02-03T05:00:00``) timestamp.

    The time of day is optional. Invalid input yields null; day and month are never swapped to
    make a date valid.
    """
    trimmed = trim(text)
    year_first = regexp_replace(trimmed, rf"\A{_DAY_FIRST_DATE}", "$4-$3-$1")
    return when(trimmed.rlike(_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz"))


def parse_time_with_format(text: Column, time_format: str) -> Column:
    """Parse ``text`` as a timestamp in the given format; null if invalid.

    The format is ``fractional`` (a logged time with up to six fractional-second digits),
    ``month_first`` (``04/27/2024 9:00``), or any Spark datetime pattern.
    """
    trimmed = trim(text)
    if time_format == "fractional":
        pattern = r"\A([^:]*:[0-9]{2}:[0-9]{2})\.([0-9]{1,6})\z"
        micros = rpad(regexp_extract(trimmed, pattern, 2), 6, "0").cast("int")
        base_ts = parse_logged_time(regexp_extract(trimmed, pattern, 1))
        return timestamp_add("MICROSECOND", micros, base_ts)
    if time_format == "month_first":
        pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/"
        day_first = regexp_replace(trimmed, pattern, "$2/$1/")
        return when(trimmed.rlike(pattern), parse_logged_time(day_first))
    # from_csv is Spark's only pattern parser that tolerates malformed input and uses no time zone.
    options = {"timestampNTZFormat": time_format, "sep": "\x01"}
    return from_csv(trimmed, "ts timestamp_ntz", options)["ts"]


def hour_of_day() -> Column:
    """Return the hour of ``ts``, or 0 if it is null."""
    return expr("coalesce(hour(ts), 0)")


def month_of_year() -> Column:
    """Return the month of ``ts`` from 1 to 12, or 0 if it is null."""
    return expr("coalesce(month(ts), 0)")


def month_start() -> Column:
    """Truncate ``ts`` to the first day of its month."""
    return expr("trunc(date(ts), 'month')")


def hours_since_epoch() -> Column:
    """Return the whole hours from the Unix epoch to ``ts``, assuming 24-hour days."""
    return expr("24L * unix_date(date(ts)) + hour(ts)")


def month_label(month: Column) -> Column:
    """Map a month number to ``Jan`` through ``Dec``, or ``Unknown`` for month 0."""
    return get(lit(MONTH_LABELS), month)


def calendar_columns(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the five calendar features of ``ts`` by name. Monday is day 0; null yields zeros."""
    start_hour, end_hour = settings.business_hours
    weekday = F.weekday("ts")
    return {
        "hour": hour_of_day(),
        "day_of_week": coalesce(weekday, lit(0)),
        "month": month_of_year(),
        "is_weekend": when(weekday.isin(list(settings.weekend_days)), 1).otherwise(0),
        "is_business_hour": when(hour("ts").between(start_hour, end_hour), 1).otherwise(
            0
        ),
    }
