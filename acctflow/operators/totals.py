"""Customer totals: lifetime, per tumbling window, per month, and top spenders.

All are `groupBy` + `sum` over transactions with columns customer, amount
and occurred. Spark aggregates partially in every task before the
exchange, so a hot customer costs one row per task in the shuffle.
Customers are compared byte for byte and null customers are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.windows import utc_month, window_start
from acctflow.schemas import WINDOW_MS


def _with_customer(txn: DataFrame) -> DataFrame:
    return txn.filter(F.col("customer").isNotNull())


def _total(col: str = "amount") -> Column:
    return F.sum(F.col(col).cast("bigint")).cast("bigint").alias("total")


def customer_totals(txn: DataFrame) -> DataFrame:
    """Lifetime balance per customer: (customer, total)."""
    return _with_customer(txn).groupBy("customer").agg(_total())


def window_totals(txn: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Spend per customer per tumbling event-time window; empty windows give no row."""
    return (_with_customer(txn)
            .groupBy("customer", window_start(F.col("occurred"), size_ms).alias("window_start"))
            .agg(_total())
            .select("customer", "window_start",
                    (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "total"))


def monthly_totals(txn: DataFrame) -> DataFrame:
    """Spend per customer per UTC calendar month ('yyyy-MM') of event time."""
    return (_with_customer(txn)
            .groupBy("customer", utc_month(F.col("occurred")).alias("month"))
            .agg(_total()))


def current_window_spend(txn: DataFrame, as_of: int | Column | None = None,
                         size_ms: int = WINDOW_MS) -> DataFrame:
    """Each customer's spend so far in the window holding `as_of`; 0 when none.

    `as_of` defaults to the latest event time, evaluated inside the plan as
    a scalar subquery. Rows after `as_of` never count.
    """
    t = _with_customer(txn)
    if as_of is None:
        as_of = t.agg(F.max("occurred")).scalar()
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("bigint")
    start = as_of_col - F.pmod(as_of_col, F.lit(size_ms))
    in_window = F.col("occurred").between(start, as_of_col)
    return t.groupBy("customer").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("amount").cast("bigint")).otherwise(F.lit(0))),
                   F.lit(0)).cast("bigint").alias("total"))


def top_spenders_per_window(txn: DataFrame, k: int = 10, size_ms: int = WINDOW_MS) -> DataFrame:
    """The `k` customers with the highest spend in each window.

    Ranked by total descending, then customer bytes ascending. The rank
    filter lets Spark keep only the top `k` per window in each task before
    the window exchange.
    """
    totals = window_totals(txn, size_ms)
    w = Window.partitionBy("window_start").orderBy(F.col("total").desc(), F.col("customer").asc())
    return (totals.withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= k)
                  .select("window_start", "rank", "customer", "total"))


def daily_spend(txn: DataFrame) -> DataFrame:
    """Spend and record count per customer per UTC day of event time."""
    day = F.to_date(F.timestamp_millis(F.col("occurred")))
    return (_with_customer(txn).groupBy("customer", day.alias("day"))
            .agg(_total(), F.count(F.lit(1)).alias("records")))


def activity_summary(txn: DataFrame) -> DataFrame:
    """Per customer: records, balance, first and last event time and arrival.

    Input has customer, amount, occurred and the log append `timestamp`. All
    parts combine partially in each task, so a hot customer shuffles one row
    per task.
    """
    return _with_customer(txn).groupBy("customer").agg(
        F.count(F.lit(1)).alias("records"), _total(),
        F.min("occurred").alias("first_occurred"), F.max("occurred").alias("last_occurred"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))
