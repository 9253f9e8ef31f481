"""Loading the inputs of a job from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctflow.operators.categories import category_updates, current_labels
from acctflow.operators.dedup import accepted_transactions, counted_transactions, distinct_legacy
from acctflow.session import prepare, table_path
from acctflow.sources.tables import read_legacy, read_log


def txn_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(prepare(spark), table_path(data_dir, "txn_log"))


def category_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(prepare(spark), table_path(data_dir, "category_log"), spread=False)


def total_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(prepare(spark), table_path(data_dir, "total_log"), spread=False)


def legacy(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Legacy extract rows once each (whole-row copies removed), with `seq`
    and `cols` (all columns when none are named)."""
    return distinct_legacy(read_legacy(prepare(spark), table_path(data_dir, "legacy_txn")), cols or None)


def counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log transactions every total counts: accepted, copies once, one per delivery."""
    return counted_transactions(txn_log(spark, data_dir))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted log transactions, copies once, redeliveries kept."""
    return accepted_transactions(txn_log(spark, data_dir))


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_updates(category_log(spark, data_dir))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_labels(updates(spark, data_dir))
