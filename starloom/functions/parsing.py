"""Strict parsing of manually entered text. Invalid values become null.

A plain cast is too lenient: it accepts ``1e3`` as money and ignores tabs around a number.
Each function therefore validates the format first. Only leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model.specs import MONEY_TYPE

# Accepted formats. Timestamps are month first: MM-dd-yyyy HH:mm:ss.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_MONEY_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A *([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) *\z"
)

# Valid year range for manually entered timestamps.
MIN_YEAR = 1900
MAX_YEAR = 2079


def parse_integer(text: Column, integer_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. The value must fit ``integer_type``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(integer_type))


def parse_money(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse a plain decimal, rounding half away from zero. The value must fit ``decimal_type``."""
    return F.when(text.rlike(_MONEY_PATTERN), text.try_cast(decimal_type))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp within the accepted year range. Seconds are required."""
    year = F.regexp_extract(text, _TIMESTAMP_PATTERN, 3)
    iso_text = F.regexp_replace(text, _TIMESTAMP_PATTERN, "$3-$1-$2 $4")
    return F.when(
        year.between(str(MIN_YEAR), str(MAX_YEAR)), iso_text.try_cast("timestamp_ntz")
    )
