"""Log folders: append-only collections of record batches with the log schema.

Each batch is one sub-folder `batch-<id>`, committed by an atomic rename.
Writing a batch id that is already committed writes nothing, which makes
replays of a batch (a retried job or micro-batch) harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.schemas import LOG, LOG_COLUMNS
from acctflow.sinks import files


# Name of the record of sent rows inside a batch; readers of a folder skip names that start so.
SENT = "_sent"


def batch_path(folder: str, batch_id: str | int) -> str:
    return f"{folder.rstrip('/')}/batch-{batch_id}"


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All committed records of a log folder (empty when there are none)."""
    if not any(n.startswith("batch-") for n in files.list_names(spark, folder)):
        return spark.createDataFrame([], LOG)
    return (spark.read.schema(LOG).option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").parquet(folder).select(*LOG_COLUMNS))


def append_batch(spark: SparkSession, records: DataFrame, folder: str, batch_id: str | int,
                 sent: DataFrame | None = None) -> bool:
    """Append `records` (log columns) as batch `batch_id`; False if it was already there.

    `sent` is a record of what the batch holds, committed with it and hidden
    from readers of the log; see :func:`read_sent`.

    Each write task sorts its records by (log partition, offset), as a log
    stores them; the write needs no shuffle, so a large batch is written by
    as many tasks as it has partitions.
    """
    target = batch_path(folder, batch_id)
    if files.exists(spark, target):
        return False
    staged = files.staging_path(folder)
    out = records.select(*[F.col(f.name).cast(f.dataType) for f in LOG.fields])
    out.sortWithinPartitions("partition", "offset").write.parquet(staged)
    if sent is not None:
        sent.write.parquet(f"{staged}/{SENT}")
    return files.commit(spark, staged, target)


def max_offset(log: DataFrame) -> int:
    """Highest offset in a log, or -1 for an empty one (one small aggregate)."""
    v = log.agg(F.max("offset")).first()[0]
    return -1 if v is None else int(v)


def read_sent(spark: SparkSession, folder: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """The records of sent rows of all batches that have one, and the log records of all other batches."""
    batches = [f"{folder.rstrip('/')}/{n}" for n in files.list_names(spark, folder) if n.startswith("batch-")]
    with_one = [b for b in batches if files.exists(spark, f"{b}/{SENT}")]
    rest = [b for b in batches if b not in with_one]
    return (spark.read.schema(schema).parquet(*[f"{b}/{SENT}" for b in with_one]) if with_one else spark.createDataFrame([], schema),
            spark.read.schema(LOG).parquet(*rest) if rest else spark.createDataFrame([], LOG))


def append_table_batch(spark: SparkSession, rows: DataFrame, folder: str, batch_id: str | int) -> bool:
    """Append rows of any schema to a table folder as batch `batch_id`, once."""
    target = batch_path(folder, batch_id)
    if files.exists(spark, target):
        return False
    staged = files.staging_path(folder)
    rows.write.parquet(staged)
    return files.commit(spark, staged, target)


def read_table_folder(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All committed batches of a table folder (empty when there are none)."""
    if not any(n.startswith("batch-") for n in files.list_names(spark, folder)):
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("recursiveFileLookup", "true")
                 .option("pathGlobFilter", "*.parquet").parquet(folder))


def mark_batch(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Announce a committed batch to those who stream the folder's markers; again does nothing."""
    files.write_text(spark, f"{folder.rstrip('/')}/markers", f"{batch_id:012d}.txt", str(batch_id))


def stream_markers(spark: SparkSession, folder: str, per_trigger: int) -> DataFrame:
    """The ids of announced batches as a stream (`value`), in commit order, `per_trigger` at a time."""
    return spark.readStream.option("maxFilesPerTrigger", per_trigger).text(f"{folder.rstrip('/')}/markers/*.txt")


def read_batches(spark: SparkSession, folder: str, batch_ids: list[int], schema) -> DataFrame:
    """The rows of some batches of a table folder."""
    if not batch_ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(folder, b) for b in batch_ids])
