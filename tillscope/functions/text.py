"""Strict parsers for numeric strings, and country name normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, trim, upper, when

_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_WHITE_SPACE = r"[\s\p{Z}\x{FEFF}]"


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as `data_type`; null on invalid input or overflow."""
    return when(text.rlike(r"^[+-]?\d++\z"), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity; null for other input, such as `1.5f` or `0x10`."""
    pattern = rf"^(?:\s*+(?:{_DECIMAL}|NaN|[+-]?Infinity)\s*+|-?Inf)\z"
    return when(text.rlike(pattern), text.try_cast("double"))


def extract_leading_decimal(text: Column) -> Column:
    """Extract the leading decimal number as a string, skipping whitespace; null if absent."""
    return nullif(regexp_extract(text, f"^{_WHITE_SPACE}*+({_DECIMAL})", 1), lit(""))


def normalize_country(country: Column) -> Column:
    """Trim and uppercase a country name, returning `UNKNOWN` if it is null or blank."""
    trimmed = trim(country)
    return when(trimmed != "", upper(trimmed)).otherwise("UNKNOWN")
