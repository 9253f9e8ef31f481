"""Lenient numbers inside JSON payloads.

A payload field parsed as text holds either the literal text of a JSON
number, the content of a JSON string, or the raw JSON of any other value.
A field is numeric when that text is a decimal number (optionally with an
exponent); its value is truncated toward zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same without an exponent: its integer part is its truncation.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"

# JSON text whose numbers a parser may write anew: a fraction, an exponent or a negative zero.
REWRITTEN_PATTERN = r"[0-9][.eE]|-0"
# Text without numbers (whole strings included) from the end of the last match on, and the number after it.
NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def quoted_numbers(json: Column) -> Column:
    """Valid JSON with every number made a string of its own characters."""
    return F.regexp_replace(json, NEXT_NUMBER_PATTERN, '$1"$2"')


def is_numeric(text: Column) -> Column:
    """True when the text is a number (null text gives null)."""
    return text.rlike(NUMBER_PATTERN)


def truncated_long(text: Column) -> Column:
    """The number truncated toward zero as a bigint; null when it does not fit.

    Whole numbers, by far the most common, are cast as they stand. Plain
    decimals are truncated on their digits, so no rounding can creep in;
    exponent forms go through a wide decimal.
    """
    integer_part = F.regexp_extract(text, r"^(-?[0-9]+)", 1)
    via_digits = integer_part.try_cast("bigint")
    via_decimal = text.try_cast("decimal(38,18)").try_cast("bigint")
    return F.coalesce(text.try_cast("bigint"), F.when(text.rlike(PLAIN_NUMBER_PATTERN), via_digits).otherwise(via_decimal))
