"""Schemas and constants shared by every job."""

from pyspark.sql import types as T

# Columns of a raw message log, as a streaming log source delivers them.
HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])
LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
LOG_COLUMNS = [f.name for f in LOG.fields]

# The legacy core-banking extract: typed transactions in arrival order `seq`.
LEGACY_TXN = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("occurred", T.LongType()),
])

# Fields of one transaction payload; any other top-level field rejects it.
TXN_FIELDS = ("customer", "amount", "category", "occurred")
TXN_PAYLOAD = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("occurred", T.LongType()),
])

# Log names.
TRANSACTION_TOPIC = "transaction-topic"
CATEGORY_TOPIC = "category-topic"
CUSTOMER_TOTAL_TOPIC = "customer-total-topic"
ROLLING_TOTAL_TOPIC = "customer-rolling-total-topic"
ENHANCED_TOPIC = "enhanced-transaction-topic"

# Header naming one logical send; retries repeat it.
DELIVERY_ID_HEADER = "delivery_id"

# Tumbling window size in epoch milliseconds (30 days), aligned to epoch 0.
WINDOW_MS = 30 * 24 * 60 * 60 * 1000
# Latest representable event time: 9999-12-31 23:59:59.999 UTC.
MAX_EVENT_MS = 253402300799999

# Partitions of a published log.
LOG_PARTITIONS = 3
