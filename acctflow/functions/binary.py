"""Byte layouts of published log records.

Totals are 8-byte big-endian two's complement longs; windowed keys are the
customer's UTF-8 bytes followed by the 8-byte window start.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(b: Column) -> Column:
    """Binary as text, byte for byte (no trimming or normalisation)."""
    return b.cast("string")


def utf8_bytes(s: Column) -> Column:
    """Text as its UTF-8 bytes; null stays null."""
    return F.encode(s, "UTF-8")


def long_to_bytes(x: Column) -> Column:
    """A bigint as 8 bytes, big-endian two's complement."""
    return F.unhex(F.lpad(F.hex(x.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """8 big-endian bytes as a signed bigint; null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == 8,
                  F.conv(F.hex(b), 16, -10).cast("bigint"))


def windowed_key(customer: Column, window_start: Column) -> Column:
    """Customer bytes followed by the 8-byte window start."""
    return F.concat(utf8_bytes(customer), long_to_bytes(window_start))


def windowed_key_customer(key: Column) -> Column:
    """The customer part (all but the last 8 bytes) of a windowed key."""
    return F.when(F.octet_length(key) >= 8,
                  utf8_text(F.substring(key, F.lit(1), F.octet_length(key) - 8)))


def windowed_key_start(key: Column) -> Column:
    """The window start (last 8 bytes) of a windowed key."""
    return F.when(F.octet_length(key) >= 8,
                  bytes_to_long(F.substring(key, F.octet_length(key) - 7, F.lit(8))))
