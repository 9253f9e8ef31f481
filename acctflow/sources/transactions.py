"""Typed transactions straight from a transaction log, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.functions.windows import event_time
from acctflow.operators.ingest import distinct_records, validate_log
from acctflow.schemas import TXN_PAYLOAD
from acctflow.sources.tables import read_log, stream_log


def read_transactions(spark: SparkSession, path: str, streaming: bool = False,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Accepted transactions from the earliest record, with event time.

    Columns: partition, offset, arrival, customer, amount, category,
    occurred, event_time. Rejected records are left out (see
    `operators.ingest.rejected_records`). Whole-row copies appear once; on a
    stream that takes state keyed by record id.
    """
    log = stream_log(spark, path, max_files_per_trigger) if streaming else read_log(spark, path)
    v = validate_log(log, TXN_PAYLOAD, "occurred").filter(F.col("reason").isNull())
    cols = ["topic", "partition", "offset", F.col("timestamp").alias("arrival"),
            "customer", "amount", "category", "occurred"]
    typed = v.select(*cols)
    typed = typed.dropDuplicates(["topic", "partition", "offset"]) if streaming else distinct_records(typed)
    return typed.drop("topic").withColumn("event_time", event_time(F.col("occurred")))
