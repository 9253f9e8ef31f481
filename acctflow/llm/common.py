"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctflow.session import checkpoint_root

# White space that separates words: space and the controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"

# Largest small side (rows times row width) that a join broadcasts.
BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row.

    The optimizer may copy an expression into every place that uses it, also
    into lambdas that run once per array element. A lambda variable can't be
    copied that way.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of `text` (runs without white space), none for null."""
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACES[1:]:  # a plain replacement costs far less than splitting at a pattern
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def unused(df: DataFrame, *names: str) -> list[str]:
    """`names`, each lengthened until no column of `df` has it."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name in taken:
            name += "_"
        out.append(name)
    return out


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written to the session's shared checkpoint folder and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(small: DataFrame, row_bytes: int, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """`small` under a broadcast hint if its counted rows fit `limit`.

    Above the limit the join stays a shuffle join, whose hot keys adaptive
    execution splits. Pass a checkpointed `small`, as it is read twice.
    """
    return F.broadcast(small) if small.count() * row_bytes <= limit else small
