"""Local timestamp helpers. Shop data has no time zone, so everything is `timestamp_ntz`."""

import re
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_micros,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# Numeric tokens in Spark datetime patterns, mapped to their field name and digit regex.
_NUMERIC_FIELDS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
}
_SEPARATORS = "/-.: "
_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_ISO_LOCAL_TIME = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?\z"


def parse_local_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp, returning null unless it is valid and fully matches `pattern`.

    Numeric patterns are rewritten to ISO format and cast. Unlike Spark's formatter, this enforces
    digit counts and does not shift times that fall in a daylight saving gap. Other patterns, such
    as those with month names, fall back to the formatter.
    """
    rewrite = _build_iso_rewrite(pattern)
    if rewrite is None:
        return try_to_timestamp(text, lit(pattern)).cast("timestamp_ntz")
    return regexp_replace(text, *rewrite).try_cast("timestamp_ntz")


def _build_iso_rewrite(pattern: str) -> tuple[str, str] | None:
    """Build a regex and replacement that convert `pattern` to ISO and blank out non-matches."""
    regex, groups = "", {}
    for token in (match[0] for match in re.finditer(r"([A-Za-z])\1*|.", pattern)):
        if token in _NUMERIC_FIELDS and _NUMERIC_FIELDS[token][0] not in groups:
            field, digits = _NUMERIC_FIELDS[token]
            groups[field] = f"${len(groups) + 1}"
            regex += f"({digits})"
        elif token in _SEPARATORS:
            regex += re.escape(token)
        else:
            return None
    if not {"year", "month", "day"} <= groups.keys():
        return None
    fields = {"hour": "00", "minute": "00", "second": "00"} | groups
    replacement = "{year}-{month}-{day} {hour}:{minute}:{second}".format(**fields)
    return rf"(?s)^(?:{regex}\z|.*)", replacement


def parse_iso_local_time(text: Column) -> Column:
    """Parse `yyyy-MM-ddTHH:mm` with optional seconds and fraction, returning null if invalid."""
    return when(text.rlike(_ISO_LOCAL_TIME), text.try_cast("timestamp_ntz"))


def format_iso_minute(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-ddTHH:mm`."""
    return replace(substring(timestamp.cast("string"), 1, 16), lit(" "), lit("T"))


def local_time(moment: datetime) -> Column:
    """Build a literal from a naive datetime; `lit` would apply the Python process's time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def days_until(end_date: date | Column, timestamp: Column) -> Column:
    """Count calendar days from `timestamp` to `end_date`, negative if `timestamp` is later."""
    return datediff(lit(end_date), timestamp.cast("date"))


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00."""
    return micros_between(local_time(_EPOCH), timestamp)


def ntz_to_instant(timestamp: Column) -> Column:
    """Interpret a local timestamp as UTC, since watermarks do not support `timestamp_ntz`."""
    return timestamp_micros(epoch_micros(timestamp))


def instant_to_ntz(instant: Column) -> Column:
    """Convert an instant to a `timestamp_ntz` in UTC; the inverse of `ntz_to_instant`."""
    return local_time(_EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return call_function("div", end - start, expr(_MICROSECOND))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from `start` to `end`, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return call_function("div", micros - pmod(micros, lit(1000)), lit(1000))


def bucket_index(value: Column, boundaries: Sequence[Column]) -> Column:
    """Count the ascending `boundaries` at or below `value` using binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        return when(value < boundaries[middle], search(low, middle)).otherwise(
            search(middle + 1, high)
        )

    return search(0, len(boundaries))
