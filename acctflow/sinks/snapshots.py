"""Current-state tables kept as numbered, immutable versions.

A new version is written to a staging folder and renamed into place, so a
replacement of the whole table is one step for readers; the highest
committed version is the current table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acctflow.sinks import files

_VERSION = re.compile(r"^v-(\d{12})$")


def versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(m.group(1)) for n in files.list_names(spark, folder) if (m := _VERSION.match(n)))


def current_version(spark: SparkSession, folder: str) -> int | None:
    v = versions(spark, folder)
    return v[-1] if v else None


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v-{version:012d}"


def write_version(spark: SparkSession, df: DataFrame, folder: str, version: int | None = None) -> int | None:
    """Commit `df` as `version` (default: one past the current). Returns the
    version written, or None when that version already exists."""
    if version is None:
        cur = current_version(spark, folder)
        version = 0 if cur is None else cur + 1
    target = version_path(folder, version)
    if files.exists(spark, target):
        return None
    staged = files.staging_path(folder)
    df.write.parquet(staged)
    return version if files.commit(spark, staged, target) else None


def read_current(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The current version of a table, or an empty table of `schema`."""
    v = current_version(spark, folder)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, v))
