"""Reading amounts that filings carry as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Java's Unicode White_Space
# plus the four information separators U+001C..U+001F.
WS_CLASS = r"\s\x{1c}-\x{1f}"

# A decimal number: optional sign, digits with an optional point and further digits
# (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PADDED_DECIMAL = rf"(?U)^[{WS_CLASS}]*({DECIMAL_PATTERN})[{WS_CLASS}]*\z"


def decimal_text(raw: Column) -> Column:
    """The number inside ``raw`` with surrounding white space removed, or NULL
    when ``raw`` is not a decimal number."""
    return F.nullif(F.regexp_extract(raw, _PADDED_DECIMAL, 1), F.lit(""))


def is_decimal(raw: Column) -> Column:
    """True when ``raw`` (not null) holds a decimal number."""
    return F.regexp_like(raw, F.lit(_PADDED_DECIMAL))


def parse_amount(raw: Column) -> Column:
    """The amount as a double; NULL when the text is absent or not a number."""
    return decimal_text(raw).try_cast("double")
