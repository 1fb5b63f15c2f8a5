"""Convert the text of a JSON value to a typed value, or to null if it cannot be converted.

Spark's built-in casts are too lenient for a warehouse: they trim spaces, truncate `2.5` to 2 and parse `2025`
as a timestamp. Each conversion therefore validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    length,
    lit,
    ltrim,
    regexp_extract,
    substring,
    when,
)

_SHORT_NUMBER_PATTERN = r"\A[+-]?\d{1,30}+(?:\.\d{0,30}+)?\z"
_NUMBER_PATTERN = r"\A([+-]?)(?=\.?\d)0*+(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))?\z"
# Exceeds the number of digits any column stores on either side of the decimal point.
_MAX_DIGITS = 30
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_OF_DAY_PATTERN = r"\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:\z|[ T]{_TIME_OF_DAY_PATTERN})){_TIMEZONE_PATTERN}?\z"
)


def _normalize_number(text: Column) -> Column:
    """Shorten a numeric string of any length or exponent without affecting rounding; null if invalid or too large."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    magnitude = (
        coalesce(exponent.try_cast("double"), lit(0))
        + length(digits)
        - length(fraction)
    )
    scientific = format_string(
        "%s0.%se%d", sign, substring(digits, 1, _MAX_DIGITS), magnitude.try_cast("int")
    )
    return (
        when(text.rlike(_SHORT_NUMBER_PATTERN), text)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when((digits == "") | (magnitude < -_MAX_DIGITS), "0")
        .when(magnitude < _MAX_DIGITS, scientific)
    )


def to_integer(text: Column) -> Column:
    """Parse a number as a 64-bit integer, rounding half away from zero; null on overflow."""
    return _normalize_number(text).try_cast("decimal(20,0)").try_cast("long")


def to_price(text: Column) -> Column:
    """Parse a price, rounding half away from zero to cents; null if it exceeds eight integer digits."""
    return _normalize_number(text).try_cast("decimal(10,2)")


def to_time(text: Column) -> Column:
    """Parse a valid date and optional time as TIMESTAMP_NTZ. Any UTC offset is dropped without shifting the time."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
