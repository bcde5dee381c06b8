"""Review date parsing, and UTC date arithmetic that is independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    lit,
    pmod,
    rtrim,
    substring,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

from reviewlake.functions import ColumnOrName

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

_WEEKDAYS = "Mon|Tue|Wed|Thu|Fri|Sat|Sun"
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_YEAR = "(?!0000)[0-9]{4}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SITE_TIMESTAMP_PATTERN = rf"^(?:{_WEEKDAYS}) (?:{_MONTHS}) [0-9][0-9]? {_TIME_PATTERN} [+-][0-9]{{4}} {_YEAR}\z"
_ISO_DATE_PATTERN = rf"^{_YEAR}-[0-9][0-9]-[0-9][0-9]"


def parse_date_added(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a review date into a timestamp, returning null if it cannot be parsed.

    Supports three formats: ``Tue Mar 05 23:30:00 -0800 2019`` (the weekday is not validated against the date),
    ``2019-03-07`` (midnight UTC) and ``2019-03-07T10:11:12Z``. ``formats`` lists fallback Spark datetime patterns
    to try after these; patterns without an offset use the session time zone.
    """
    text = trim(text)
    iso_text = (
        when(text.rlike(_SITE_TIMESTAMP_PATTERN), _site_timestamp_to_iso(text))
        .when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
        .when(text.rlike(rf"{_ISO_DATE_PATTERN}T{_TIME_PATTERN}Z\z"), text)
    )
    return coalesce(
        iso_text.try_cast("timestamp_ltz"),
        *[try_to_timestamp(text, lit(fmt)) for fmt in formats],
    )


def _site_timestamp_to_iso(text: Column) -> Column:
    year = substring(text, -4, 4)
    month = find_in_set(substring(text, 5, 3), lit(_MONTHS.replace("|", ","))).cast(
        "string"
    )
    day = rtrim(substring(text, 9, 2))
    time_of_day = substring(text, -19, 8)
    offset = substring(text, -10, 5)
    return concat(concat_ws("-", year, month, day), lit("T"), time_of_day, offset)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds. Subtracting timestamps directly would be affected by DST in the session time zone."""
    return unix_micros(end) - unix_micros(start)


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` from the Unix epoch to ``timestamp``, negative before the epoch."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return trunc(utc_day(timestamp), "month")


def month_number(date: ColumnOrName) -> Column:
    """Return a sequential month index that increases by one each calendar month."""
    return F.year(date) * 12 + F.month(date)
