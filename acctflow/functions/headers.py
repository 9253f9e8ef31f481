"""Record header access."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctflow.schemas import DELIVERY_ID_HEADER


def first_header(headers: Column, name: str) -> Column:
    """Value bytes of the first header called `name`; null when absent."""
    return F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)["value"]


def delivery_id(headers: Column) -> Column:
    """The delivery identity of a record: its first `delivery_id` header value."""
    return first_header(headers, DELIVERY_ID_HEADER)
