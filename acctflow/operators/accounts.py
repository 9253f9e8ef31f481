"""Account care: refunds, monthly statements, merged names and corrections of published totals.

Transactions are counted log records (see `operators.dedup`); customers are
compared byte for byte and null customers are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctflow.functions.binary import bytes_to_long, long_to_bytes, utf8_bytes, utf8_text, windowed_key, windowed_key_customer, windowed_key_start
from acctflow.functions.windows import utc_month
from acctflow.operators.compaction import latest_records
from acctflow.operators.prefix import running_sum
from acctflow.operators.reports import normal_name
from acctflow.operators.totals import window_totals
from acctflow.schemas import CUSTOMER_TOTAL_TOPIC, ROLLING_TOTAL_TOPIC

DAY_MS = 24 * 60 * 60 * 1000


def match_refunds(txn: DataFrame, bucket_ms: int = DAY_MS) -> DataFrame:
    """Each refund (amount below 0) with the purchase it takes back, null when there is none.

    In order of (occurred, partition, offset) a refund takes the latest free
    purchase of the same customer, category and size. Purchases and refunds
    then pair like brackets: counting +1 and -1, a refund closes the last
    purchase that rose to the level from which it falls. On one level the two
    alternate, so the partner is simply the row before.

    Rows are compared within a day first. Only what a day leaves open, at most
    two rows a level, is compared across days, so a payment that repeats
    millions of times never lies in one task.
    """
    keys, order = ["customer", "category", "_size"], ["occurred", "partition", "offset"]
    refund = F.col("amount") < 0
    moves = txn.filter(F.col("customer").isNotNull() & (F.col("amount") != 0)).select(
        "partition", "offset", "customer", "category", "amount", "occurred",
        F.abs(F.col("amount").cast("bigint")).alias("_size"), F.when(refund, -1).otherwise(1).alias("_step"))
    day = F.floor(F.col("occurred") / F.lit(bucket_ms))
    levels = (running_sum(moves, keys, order, "_step", day, "_depth")
              .withColumn("_level", F.col("_depth") + F.when(refund, 1).otherwise(0)).withColumn("_day", day))
    place = F.struct("partition", "offset", "occurred")
    near = Window.partitionBy(*keys, "_level", "_day").orderBy(*order)
    paired = levels.select("*", F.lag(place).over(near).alias("_near"), F.lead("offset").over(near).isNull().alias("_last"))
    left_open = F.when(refund, F.col("_near").isNull()).otherwise(F.col("_last"))
    far = Window.partitionBy(*keys, "_level", F.when(~left_open, F.col("_day"))).orderBy(*order)
    matched = paired.withColumn("_purchase", F.coalesce("_near", F.lag(place).over(far)))
    return matched.filter(refund).select(
        "partition", "offset", "customer", "category", "amount", "occurred",
        *[F.col(f"_purchase.{c}").alias(f"purchase_{c}") for c in ("partition", "offset", "occurred")])


def monthly_statements(txn: DataFrame) -> DataFrame:
    """(customer, month, opening, spent, refunded, late, closing) per statement month with a transaction.

    A transaction stands on the statement of the month it occurred in, or of
    the month it arrived in if that is later; `late` counts the latter.
    """
    occurred, amount = utc_month(F.col("occurred")), F.col("amount").cast("bigint")
    month = F.greatest(occurred, F.date_format("timestamp", "yyyy-MM"))
    months = txn.filter(F.col("customer").isNotNull()).groupBy("customer", month.alias("month")).agg(
        F.sum(F.greatest(amount, F.lit(0))).alias("spent"), F.sum(F.least(amount, F.lit(0))).alias("refunded"),
        F.count_if(occurred < month).alias("late"))
    earlier = Window.partitionBy("customer").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("spent") + F.col("refunded")
    return (months.withColumn("opening", F.coalesce(F.sum(change).over(earlier), F.lit(0)))
                  .select("customer", "month", "opening", "spent", "refunded", "late", (F.col("opening") + change).alias("closing")))


def merged_names(txn: DataFrame) -> DataFrame:
    """(customer, main_name, own, total) per name of each person who goes by several.

    Names that differ only by case, surrounding white space or Unicode form
    are one person's. The main name is the most used one (ties: the first in
    byte order); its row has the person's total, the others have null.
    """
    names = txn.filter(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.sum(F.col("amount").cast("bigint")).alias("own"), F.count(F.lit(1)).alias("_n"))
    names = names.withColumn("_person", normal_name(F.col("customer")))
    people = names.groupBy("_person").agg(
        F.count(F.lit(1)).alias("_names"), F.sum("own").alias("_total"),
        F.min_by("customer", F.struct(-F.col("_n"), "customer")).alias("main_name")).filter(F.col("_names") > 1)
    return names.join(people, "_person").select(
        "customer", "main_name", "own", F.when(F.col("customer") == F.col("main_name"), F.col("_total")).alias("total"))


def total_corrections(log: DataFrame, txn: DataFrame) -> DataFrame:
    """What a compacted reader of the total logs needs to see the totals of `txn`.

    One row per topic and key whose latest value isn't the right one: topic,
    key, value (the right one, null to delete the key), partition (where the
    key's records lie, null for a new key), customer, window_start, published
    and total. Values are compared as bytes, so a damaged one is corrected too.
    """
    published = latest_records(log.filter(F.col("topic").isin(CUSTOMER_TOTAL_TOPIC, ROLLING_TOTAL_TOPIC))).select(
        "topic", "key", F.col("value").alias("_published"), "partition")
    lifetime = F.col("window_start").isNull()
    totals = (window_totals(txn)
              .select("customer", F.explode(F.array("window_start", F.lit(None).cast("bigint"))).alias("window_start"), "total")
              .groupBy("customer", "window_start").agg(F.sum("total").alias("total")))
    right = totals.select(
        F.when(lifetime, F.lit(CUSTOMER_TOTAL_TOPIC)).otherwise(F.lit(ROLLING_TOTAL_TOPIC)).alias("topic"),
        F.when(lifetime, utf8_bytes(F.col("customer"))).otherwise(windowed_key(F.col("customer"), F.col("window_start"))).alias("key"),
        long_to_bytes(F.col("total")).alias("value"))
    rolling = F.col("topic") == ROLLING_TOTAL_TOPIC
    wrong = published.join(right, ["topic", "key"], "full_outer").filter(~F.col("_published").eqNullSafe(F.col("value")))
    return wrong.select(
        "topic", "key", "value", "partition",
        F.when(rolling, windowed_key_customer(F.col("key"))).otherwise(utf8_text(F.col("key"))).alias("customer"),
        F.when(rolling, windowed_key_start(F.col("key"))).alias("window_start"),
        bytes_to_long(F.col("_published")).alias("published"), bytes_to_long(F.col("value")).alias("total"))


def key_partition(key: Column, partitions: int, *record_id: str) -> Column:
    """Log partition of a key's bytes; records without a key are spread by `record_id`."""
    return F.pmod(F.when(key.isNull(), F.xxhash64(*record_id)).otherwise(F.xxhash64(key)), F.lit(partitions)).cast("int")
