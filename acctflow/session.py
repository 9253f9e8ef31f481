"""Session defaults and the shared work folder.

Jobs that write intermediate tables, streaming checkpoints or published
logs under a scratch location use :func:`work_path`, which lives under
``spark.checkpoint.dir``: the shared folder a cluster names for lineage
cuts. A local session without the setting gets a
private folder of its own; on a cluster its absence is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "acctflow",
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the settings every job relies on.

    `conf` adds or overrides Spark settings.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, as event times are UTC epoch values, and keep
    the state of streams on disk (RocksDB) instead of in the executors' heap. Its
    rows aren't counted, as that reads every key once more.

    A query stopped while it writes its first offsets leaves a stray file,
    which must not keep it from starting again.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.streaming.verifyCheckpointDirectoryEmptyOnStart", "false")
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a private folder."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="acctflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/acctflow/{name}-{uuid.uuid4().hex[:12]}"


def saved(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """`rows` written to the work folder, so that later steps don't compute them again."""
    path = work_path(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Path of one parquet table in a folder of tables."""
    return os.path.join(data_dir, f"{table}.parquet")
