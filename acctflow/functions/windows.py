"""Event-time helpers: tumbling windows on epoch milliseconds and UTC months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctflow.schemas import MAX_EVENT_MS, WINDOW_MS


def window_start(occurred: Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window (aligned to epoch 0) holding `occurred`."""
    return occurred - F.pmod(occurred, F.lit(size_ms))


def window_end(occurred: Column, size_ms: int = WINDOW_MS) -> Column:
    return window_start(occurred, size_ms) + F.lit(size_ms)


def valid_event_ms(occurred: Column) -> Column:
    """True when `occurred` is a representable instant (0 .. end of year 9999)."""
    return occurred.between(0, MAX_EVENT_MS)


def event_time(occurred: Column) -> Column:
    """The UTC instant `occurred` milliseconds after the epoch; null when out of range."""
    return F.when(valid_event_ms(occurred), F.timestamp_millis(occurred))


def utc_month(occurred: Column) -> Column:
    """'yyyy-MM' of the UTC calendar month holding `occurred`."""
    return F.date_format(event_time(occurred), "yyyy-MM")


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds (truncating microseconds)."""
    return F.unix_millis(ts)
