"""Folder operations through the Hadoop FileSystem of the session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside `folder` (empty when it is missing)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def staging_path(folder: str) -> str:
    """A fresh hidden folder next to the committed entries of `folder`."""
    return f"{folder.rstrip('/')}/_staging/{uuid.uuid4().hex}"


def commit(spark: SparkSession, staged: str, target: str) -> bool:
    """Rename a fully written `staged` folder to `target`; False if `target` exists."""
    fs, t = _fs(spark, target)
    if fs.exists(t):
        return False
    _, s = _fs(spark, staged)
    fs.mkdirs(t.getParent())
    return bool(fs.rename(s, t))


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Put a small text file into `folder` in one step; False if it is there already."""
    staged = staging_path(folder)
    fs, p = _fs(spark, staged)
    fs.mkdirs(p.getParent())
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return commit(spark, staged, f"{folder.rstrip('/')}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    opened = fs.open(p)
    try:
        return bytes(opened.readAllBytes()).decode()
    finally:
        opened.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the caller has written itself since it started."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
