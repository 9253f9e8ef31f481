"""Streaming jobs over the transaction and category logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctflow.functions.binary import utf8_bytes
from acctflow.functions.windows import event_time, window_start
from acctflow.operators import categories as cat
from acctflow.operators import changelog
from acctflow.operators.ingest import validate_log
from acctflow.operators.prefix import WHOLE_ROWS, time_bucket
from acctflow.operators.publish import enriched_records, log_partition, numbered, rolling_total_records, total_records
from acctflow.schemas import LOG, TXN_PAYLOAD, WINDOW_MS
from acctflow.sinks import keyed_table
from acctflow.sinks.log_folder import append_batch, append_table_batch, mark_batch, read_batches, stream_markers
from acctflow.sources.tables import few_splits, read_log, stream_log
from acctflow.streaming.delivery import by_identity, earliest_per_identity, first_deliveries

# A log to stream: the path of its files, or a streaming frame with the log columns from any source.
LogSource = str | DataFrame

# Span of arrival times whose records one task may sum up for a customer or number for a log partition.
MINUTE_MS = 60_000

# Counted batches that one micro-batch of a publishing query takes.
MAX_BATCHES = 16

RECORD_ID = ["topic", "partition", "offset"]


def finish(q: StreamingQuery) -> StreamingQuery:
    """Wait for an `availableNow` query to end and surface its failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def run_query(writer, checkpoint: str, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Process everything available now, then stop; resumes from `checkpoint`.

    With `wait=False` the query is returned running (see `finish`), so that
    several queries can run side by side. With `trigger`, arguments of
    Spark's `trigger`, it stays live until it is stopped.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    return finish(q) if wait and trigger is None else q


def _records(spark: SparkSession, log: LogSource, max_files: int | None) -> DataFrame:
    return log if isinstance(log, DataFrame) else stream_log(spark, log, max_files)


def _dealt(spark: SparkSession, log: LogSource, records: DataFrame, max_files: int | None, *by: str) -> DataFrame:
    """`records` of `log`, dealt out `by` these columns if a micro-batch may have too few splits to parse them in parallel.

    A large log of many splits is parsed where it is read, so that whole
    records aren't shuffled.
    """
    if isinstance(log, str) and not max_files and not few_splits(spark.read.schema(LOG).parquet(log)):
        return records
    return records.repartition(*by)


def _judged(log: DataFrame) -> DataFrame:
    return validate_log(log, TXN_PAYLOAD, "occurred")


def judged_stream(spark: SparkSession, log: LogSource, max_files: int | None = None) -> DataFrame:
    """The transaction log as a stream with `reason` and typed fields.

    Whole-row copies pass once (state: the ids of all records). They are judged
    alike, so they are dropped after the JSON parse, when records are small:
    their raw columns `key`, `value` and `headers` are left out.
    """
    judged = _judged(_dealt(spark, log, _records(spark, log, max_files), max_files, *RECORD_ID))
    return judged.drop("key", "value", "headers", "timestampType").dropDuplicates(RECORD_ID)


def accepted_columns(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull()).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "customer", "amount",
        "category", "occurred", event_time(F.col("occurred")).alias("event_time"))


def rejected_columns(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("arrival"), "value", "reason")


COUNTED_FIELDS = ["customer", "amount", "category", "occurred"]
COUNTED_SCHEMA = ("timestamp timestamp, partition int, offset bigint, customer string, amount int, "
                  "category string, occurred bigint")


def counted_stream(spark: SparkSession, log: LogSource, checkpoint: str,
                   sink: Callable[[DataFrame, int], None], max_files: int | None = None,
                   wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Accepted records, each delivery identity once as its earliest delivery.

    `sink(rows, batch_id)` receives each micro-batch's newly counted records
    (timestamp, partition, offset, customer, amount, category, occurred).
    The records of a small log are dealt out by identity before the JSON parse,
    and counted where they lie.
    """
    dealt = _dealt(spark, log, by_identity(_records(spark, log, max_files)), max_files, "identity")
    agg = earliest_per_identity(_judged(dealt).filter(F.col("reason").isNull()), COUNTED_FIELDS)
    return run_query(agg.writeStream.outputMode("update")
                         .foreachBatch(first_deliveries(sink, COUNTED_FIELDS)), checkpoint, wait, trigger)


def count_into(spark: SparkSession, log: LogSource, counted: str, checkpoint: str,
               max_files: int | None = None, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's counted records to the table folder `counted`, and announce the batch to its readers."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        append_table_batch(rows.sparkSession, rows, counted, batch_id)
        mark_batch(rows.sparkSession, counted, batch_id)
    return counted_stream(spark, log, checkpoint, sink, max_files, wait, trigger)


def over_counted(spark: SparkSession, counted: str, write: Callable[[DataFrame, int], None], checkpoint: str,
                 max_batches: int = MAX_BATCHES, wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """`write(rows, batch_id)` for the counted records, whole counted batches at a time, in the order of their counting.

    The stream reads the markers of the batches, so a long backlog is worked
    off in micro-batches of at most `max_batches` counted batches. Such
    micro-batches stay the same when they are repeated.
    """
    def apply(markers: DataFrame, batch_id: int) -> None:
        ids = sorted(int(r["value"]) for r in markers.collect())  # at most `max_batches`
        write(read_batches(markers.sparkSession, counted, ids, COUNTED_SCHEMA), batch_id)

    return run_query(stream_markers(spark, counted, max_batches).writeStream.foreachBatch(apply), checkpoint, wait, trigger)


# --- ingestion -------------------------------------------------------------


def read_transaction_stream(spark: SparkSession, log: LogSource, out: str, checkpoint: str,
                            max_files: int | None = None) -> StreamingQuery:
    """Typed accepted transactions into a parquet table, from the earliest record."""
    s = accepted_columns(judged_stream(spark, log, max_files))
    return run_query(s.writeStream.format("parquet").option("path", out).outputMode("append"),
                         checkpoint)


def stream_rejected_transactions(spark: SparkSession, log: LogSource, out: str, checkpoint: str,
                                 max_files: int | None = None, wait: bool = True,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Quarantine table of records failing validation, appended each micro-batch.

    Whole-row copies are all judged alike, so only the ids of rejected records are state.
    """
    judged = _judged(_dealt(spark, log, _records(spark, log, max_files), max_files, *RECORD_ID))
    s = rejected_columns(judged.filter(F.col("reason").isNotNull()).dropDuplicates(RECORD_ID))
    return run_query(s.writeStream.format("parquet").option("path", out).outputMode("append"),
                         checkpoint, wait, trigger)


def stream_drop_redeliveries(spark: SparkSession, log: LogSource, out: str, checkpoint: str,
                             max_files: int | None = None) -> StreamingQuery:
    """Raw records with each delivery identity passing once, as its earliest delivery.

    Records without a delivery id pass once per record id.
    """
    carry = ["key", "value", "headers"]
    agg = earliest_per_identity(by_identity(_records(spark, log, max_files)), carry)

    def sink(rows: DataFrame, batch_id: int) -> None:
        append_table_batch(rows.sparkSession, rows.select("key", "value", "partition", "offset", "timestamp",
                                                           "headers"), out, batch_id)

    return run_query(agg.writeStream.outputMode("update").foreachBatch(first_deliveries(sink, carry)),
                         checkpoint)


# --- current-state tables --------------------------------------------------


def _upsert_latest(table: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that writes the batch's rows as the newest of their `keys`.

    The table version is the micro-batch id, so a replayed batch is skipped.
    """
    return lambda batch, batch_id: keyed_table.upsert(batch.sparkSession, batch, table, batch_id, keys)


def _carried(added: DataFrame, table: str, keys: list[str], batch_id: int) -> DataFrame:
    """The rows of a totals table, as it stood before the micro-batch, whose keys `added` has."""
    before = keyed_table.read(added.sparkSession, table, added.schema, keys, before=batch_id, near=added)
    return before.join(added.select(*keys), keys, "left_semi")


def _counted_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The sum (`total`) and number (`_rows`) of the amounts per `keys`."""
    return rows.groupBy(*keys).agg(F.sum(F.col("amount").cast("bigint")).alias("total"), F.count("*").alias("_rows"))


def _summed(added: DataFrame, carried: DataFrame, keys: list[str]) -> DataFrame:
    return added.unionByName(carried).groupBy(*keys).agg(F.sum("total").alias("total"))


def stream_totals(spark: SparkSession, log: LogSource, table: str, checkpoint: str,
                  max_files: int | None = None) -> StreamingQuery:
    """Lifetime totals per customer as a current-state table (update mode)."""
    s = accepted_columns(judged_stream(spark, log, max_files))
    agg = (s.filter(F.col("customer").isNotNull()).groupBy("customer")
            .agg(F.sum(F.col("amount").cast("bigint")).alias("total")))
    return run_query(agg.writeStream.outputMode("update").foreachBatch(_upsert_latest(table, ["customer"])),
                         checkpoint)


def stream_window_totals(spark: SparkSession, log: LogSource, table: str, checkpoint: str,
                         lateness: str | None = None, size_ms: int = WINDOW_MS,
                         max_files: int | None = None) -> StreamingQuery:
    """Tumbling-window totals per customer as a current-state table.

    Without `lateness` nothing is dropped and window state is kept forever.
    With it, windows expire `lateness` after their end by the log's append
    time: a record that arrives later is dropped, and the window's state is
    released. A record dated after its arrival counts in its own window but
    expires with the window it arrived in, so a wrong date in the future can't
    close other windows. Such totals are rows of their own, told apart by
    `arrived_in`; see :func:`window_totals_table`.
    """
    s = accepted_columns(judged_stream(spark, log, max_files))
    s = s.filter(F.col("customer").isNotNull())
    if lateness is None:
        grouped = s.groupBy("customer", window_start(F.col("occurred"), size_ms).alias("window_start"))
        agg = grouped.agg(F.sum(F.col("amount").cast("bigint")).alias("total")).select(
            "customer", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"), "total")
    else:
        w = (s.withColumn("clock", F.least("event_time", "arrival")).withWatermark("clock", lateness)
              .groupBy("customer", window_start(F.col("occurred"), size_ms).alias("window_start"),
                       F.window("clock", f"{size_ms} milliseconds").alias("w")))
        agg = w.agg(F.sum(F.col("amount").cast("bigint")).alias("total")).select(
            "customer", "window_start", (F.col("window_start") + F.lit(size_ms)).alias("window_end"),
            F.unix_millis("w.start").alias("arrived_in"), "total")
    keys = ["customer", "window_start"] + ["arrived_in"] * (lateness is not None)
    return run_query(agg.writeStream.outputMode("update").foreachBatch(_upsert_latest(table, keys)), checkpoint)


def window_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """Current (customer, window_start, window_end, total) of a table kept with a lateness bound."""
    parts = keyed_table.read(spark, table, "customer string, window_start bigint, window_end bigint, arrived_in bigint, "
                                           "total bigint", ["customer", "window_start", "arrived_in"])
    return parts.groupBy("customer", "window_start", "window_end").agg(F.sum("total").alias("total"))


def stream_upsert_totals_table(spark: SparkSession, log: LogSource, table: str, checkpoint: str,
                               max_files: int | None = None) -> StreamingQuery:
    """Balance table merged with each micro-batch's sums of counted records.

    The table's version is the micro-batch id, so a replayed batch adds
    nothing; each delivery identity is counted once (its earliest delivery).
    """
    def merge(rows: DataFrame, batch_id: int) -> None:
        keys = ["customer"]
        added = (rows.filter(F.col("customer").isNotNull()).groupBy(*keys)
                     .agg(F.sum(F.col("amount").cast("bigint")).alias("total")).persist())
        try:
            merged = _summed(added, _carried(added, table, keys, batch_id), keys)
            keyed_table.upsert(rows.sparkSession, merged, table, batch_id, keys)
        finally:
            added.unpersist()

    return counted_stream(spark, log, checkpoint, merge, max_files)


def stream_category_table(spark: SparkSession, log: LogSource, table: str, checkpoint: str,
                          max_files: int | None = None) -> StreamingQuery:
    """Code -> label table kept current from the category log stream.

    The table keeps each code's latest update (deletes included, as markers)
    with its arrival position, so an update only replaces an older one.
    """
    upd = cat.category_updates(_records(spark, log, max_files))

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("code", "label", "is_delete", "arrival", "partition", "offset").persist()
        try:
            current = keyed_table.read(new.sparkSession, table, new.schema, ["code"], before=batch_id, near=new)
            both = current.join(new.select("code"), "code", "left_semi").unionByName(new)
            w = Window.partitionBy("code").orderBy(F.col("arrival").desc(), F.col("partition").desc(), F.col("offset").desc())
            latest = both.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
            keyed_table.upsert(new.sparkSession, latest, table, batch_id, ["code"])
        finally:
            new.unpersist()

    return run_query(upd.writeStream.foreachBatch(merge), checkpoint)


def current_category_table(spark: SparkSession, table: str) -> DataFrame:
    """Live rows (code, label) of a table kept by :func:`stream_category_table`."""
    t = keyed_table.read(spark, table, "code string, label string, is_delete boolean, arrival timestamp, "
                                       "partition int, offset bigint", ["code"])
    return t.filter(~F.col("is_delete")).select("code", "label")


# --- per-record changelogs and the published logs --------------------------


def _publish_offsets(rows: DataFrame, batch_id: int) -> DataFrame:
    """The rows of one micro-batch with the `offset` of the record that each will be published as.

    `(batch_id << 32) + n`, where n numbers the batch's records of one log
    partition in arrival order: unique within the partition, and rising
    for every key across batches. Rows are numbered before they are rendered,
    as they take less room then.
    """
    source = rows.withColumnsRenamed({"partition": "_partition", "offset": "_offset"})
    placed = source.withColumn("partition", log_partition(utf8_bytes(F.col("customer"))))
    return numbered(placed, batch_id << 32, ["timestamp", "_partition", "_offset"], time_bucket(F.col("timestamp"), MINUTE_MS))


def stream_totals_per_record(spark: SparkSession, log: LogSource, out: str, checkpoint: str,
                             by_window: bool = False, counted: bool = False,
                             publish_to: str | None = None, max_files: int | None = None, max_batches: int = MAX_BATCHES,
                             wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """One total per accepted record with a customer, in arrival order.

    Each micro-batch's rows are appended to the table folder `out`, and with
    `publish_to` also published to a compacted total log (customer key, or
    customer and window key with `by_window`). With `counted`, `log` is a
    counted-records folder (see `count_into`), in which each delivery
    identity appears once, read `max_batches` counted batches at a time.

    The totals so far are a table beside the checkpoint. A micro-batch adds
    them to its own running sums, which spread a hot customer over tasks. All
    writes are keyed by the micro-batch id, and the totals are read as they
    stood before it, so a replayed batch writes the same rows once.
    """
    keys = ["customer"] + ["window_start"] * by_window
    so_far = f"{checkpoint.rstrip('/')}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch = batch.filter(F.col("customer").isNotNull()).select("partition", "offset", "timestamp", "customer", "amount",
                                                                   "occurred").persist()
        keyed = batch.withColumn("window_start", window_start(F.col("occurred"))) if by_window else batch
        sums = _counted_sums(keyed, keys).persist()
        added, long = sums.drop("_rows"), sums.filter(F.col("_rows") > WHOLE_ROWS)
        carried = _carried(added, so_far, keys, batch_id).persist()
        changes = changelog.arrival_running_totals(batch, by_window, bucket_ms=MINUTE_MS, keep=("timestamp",), long=long,
                                                   before=carried.withColumnRenamed("total", "amount")).persist()
        try:
            append_table_batch(sp, changes, out, batch_id)
            if publish_to is not None:
                src = _publish_offsets(changes.select("partition", "offset", "timestamp", *keys, "total"), batch_id)
                recs = (rolling_total_records(src, 0, key="window", order="offset") if by_window
                        else total_records(src, 0, order="offset"))
                append_batch(sp, recs, publish_to, batch_id)
            keyed_table.upsert(sp, _summed(added, carried, keys), so_far, batch_id, keys)
        finally:
            for df in (changes, carried, sums, batch):
                df.unpersist()

    if counted:
        return over_counted(spark, log, write, checkpoint, max_batches, wait, trigger)
    accepted = judged_stream(spark, log, max_files).filter(F.col("reason").isNull())
    return run_query(accepted.writeStream.foreachBatch(write), checkpoint, wait, trigger)


def spend_limit_alerts(spark: SparkSession, counted: str, limit: int, out: str, checkpoint: str, max_batches: int = MAX_BATCHES,
                       wait: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """One alert per customer and 30-day window, for the record that first takes the spend in it above `limit`.

    Reads a counted-records folder (see `count_into`) and appends to the table
    folder `out`. The totals so far, and whether they were ever above the
    limit, are a table beside the checkpoint. It is read as it stood before
    the micro-batch, so a replayed batch gives the same alerts once.
    """
    keys = ["customer", "window_start"]
    so_far = f"{checkpoint.rstrip('/')}/totals"

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        batch = batch.filter(F.col("customer").isNotNull()).persist()
        sums = _counted_sums(batch.withColumn("window_start", window_start(F.col("occurred"))), keys).persist()
        added, long = sums.drop("_rows").withColumn("alerted", F.lit(False)), sums.filter(F.col("_rows") > WHOLE_ROWS)
        carried = _carried(added, so_far, keys, batch_id).persist()
        within = changelog.arrival_running_totals(batch, by_window=True, bucket_ms=MINUTE_MS, keep=("timestamp",), long=long,
                                                  before=carried.select(*keys, F.col("total").alias("amount")))
        above = within.filter(F.col("total") > limit).join(carried.filter("alerted").select(*keys), keys, "left_anti")
        first = F.min_by(F.struct("partition", "offset", F.col("timestamp").alias("arrival"), "total"),
                         F.struct("timestamp", "partition", "offset"))
        alerts = above.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*").persist()
        try:
            append_table_batch(sp, alerts, out, batch_id)
            raised = alerts.select(*keys, F.lit(0).cast("bigint").alias("total"), F.lit(True).alias("alerted"))
            now = added.unionByName(carried).unionByName(raised).groupBy(*keys).agg(
                F.sum("total").alias("total"), F.bool_or("alerted").alias("alerted"))
            keyed_table.upsert(sp, now, so_far, batch_id, keys)
        finally:
            for df in (alerts, carried, sums, batch):
                df.unpersist()

    return over_counted(spark, counted, write, checkpoint, max_batches, wait, trigger)


def enriched_txn_stream(spark: SparkSession, counted: str, category_path: str, log_folder: str,
                        checkpoint: str, max_batches: int = MAX_BATCHES,
                        wait: bool = True, out: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Counted records with the label in force at arrival, to the enhanced log.

    With `out`, they are also appended to that table folder under the
    positions that the records have in the transaction log.

    Reads a counted-records folder (see `count_into`). Each micro-batch
    re-reads the category log, so labels appended while the stream runs are
    seen; the as-of-arrival rule makes a replayed batch give the same rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        updates = cat.category_updates(read_log(sp, category_path, spread=False))
        named = cat.enrich_as_of_arrival(batch.withColumnRenamed("timestamp", "arrival"), updates).persist()
        try:
            if out is not None:
                append_table_batch(sp, named.select("partition", "offset", "arrival", "customer", "amount", "category",
                                                    "occurred"), out, batch_id)
            src = _publish_offsets(named.select("partition", "offset", F.col("arrival").alias("timestamp"), "customer", "amount", "category",
                                                "occurred"), batch_id)
            append_batch(sp, enriched_records(src, 0, seq="offset"), log_folder, batch_id)
        finally:
            named.unpersist()

    return over_counted(spark, counted, write, checkpoint, max_batches, wait, trigger)


def stream_enrich(spark: SparkSession, log: LogSource, category_path: str, out: str, checkpoint: str,
                  max_files: int | None = None) -> StreamingQuery:
    """Accepted transactions enriched with the category table as of each micro-batch."""
    s = accepted_columns(judged_stream(spark, log, max_files))

    def write(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        labels = cat.current_labels(cat.category_updates(read_log(sp, category_path, spread=False)))
        named = cat.enrich_categories(batch, labels).withColumn("batch_id", F.lit(batch_id))
        append_table_batch(sp, named, out, batch_id)

    return run_query(s.writeStream.foreachBatch(write), checkpoint)
