"""Parse the string fields of a filing into typed values. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    initcap,
    lit,
    replace,
    substring,
    when,
)

from joulebook.schema import NOT_AVAILABLE

# A plain cast is too permissive: it also accepts "NaN", "1d", hexadecimal and tab padding.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"


def as_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def as_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an integer with optional sign and surrounding spaces; null if it overflows ``data_type``."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def cast_text(text: Column, data_type: str) -> Column:
    """Cast text to ``string``, ``double``, ``int`` or ``bigint``."""
    if data_type == "string":
        return text
    return as_number(text) if data_type == "double" else as_integer(text, data_type)


def leading_year(period_end: Column) -> Column:
    """Extract the year from an ISO date or timestamp string."""
    return as_integer(substring(period_end, 1, 4))


def title_case(text: Column) -> Column:
    """Capitalise words at Unicode word boundaries: a hyphen ends a word, an inner apostrophe does not."""
    # Fast path: ASCII letters and spaces need no Unicode boundary analysis, which is several times slower.
    is_ascii_words = text.rlike(r"\A[A-Za-z ]*+\z")
    return when(is_ascii_words, initcap(text)).otherwise(
        initcap(collate(text, "UNICODE")).cast("string")
    )


def is_reported(text: Column, marker: str = NOT_AVAILABLE) -> Column:
    """Return true unless the text is null or equals the missing-value marker. Never returns null."""
    return coalesce(text != marker, lit(False))


def replace_text(text: Column, replacements: dict[str, str]) -> Column:
    """Replace every occurrence of each key with its value, in the order given."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
