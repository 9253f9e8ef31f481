"""Batch and streaming readers.

A log is a folder (or file) of parquet with the columns of a streaming log
source. Nothing is inferred: every read passes its schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from acctflow.schemas import LEGACY_TXN, LOG, LOG_COLUMNS
from acctflow.sinks import files


def few_splits(df: DataFrame) -> bool:
    """True when a scan has fewer splits than the session has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def read_log(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """A raw message log as a batch DataFrame with the log schema.

    Payload validation is CPU-bound, so with `spread` a scan that yields
    fewer splits than the session has cores (a log of few large row groups)
    is spread before any parsing. It is spread by record id (topic,
    partition, offset), which is also what removing whole-row copies needs,
    so that later step reuses this exchange instead of adding its own.
    Large logs already have many splits and are left as they are.
    """
    df = spark.read.schema(LOG).parquet(path).select(*LOG_COLUMNS)
    if spread and few_splits(df):
        df = df.repartition(spark.sparkContext.defaultParallelism, "topic", "partition", "offset")
    return df


def read_legacy(spark: SparkSession, path: str) -> DataFrame:
    """The legacy transaction extract."""
    return spark.read.schema(LEGACY_TXN).parquet(path)


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw message log as a stream, from its earliest file.

    `path` may be a folder of log files or one parquet file; a single file is
    watched through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and files.is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder).select(*LOG_COLUMNS)
    return reader.parquet(path).select(*LOG_COLUMNS)
