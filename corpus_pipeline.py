"""From raw documents to sampled subwords: rules, line and document dedup, mixing, encoding.

Each stage takes (spark, docs, data_dir) and returns the documents it leaves,
with their columns; the last returns piece ids. A stage reads what the one
before has written, so a failure repeats one stage at most. Extra columns may
have any name and pass through all but the last. Null and empty texts have no
words, so the quality rules drop them; the other stages take them as empty.
Long texts are never cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import jobs, line_dedup, mixing, quality, simhash, subword
from acctflow.llm.common import unused
from acctflow.session import work_path


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number of its own for each row, written so that the numbers stay; and that column's name.

    Ids may be null or come twice, so they can't tell rows apart.
    """
    path, (row,) = work_path(spark, "numbered"), unused(docs, "_row")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, jobs.trusted_ids(spark, data_dir))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without the lines their source repeats on too many pages."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; a null id counts as the largest."""
    rows, row = _numbered(spark, docs)
    (key,) = unused(rows, "_key")
    groups = simhash.near_duplicates(rows.withColumn(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row)), key)
    first = groups.filter(F.col(key).eqNullSafe(F.col("component_id"))).select(F.col(key)[row].alias(row))
    return rows.join(first, row, "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the mix takes them."""
    rows, row = _numbered(spark, docs)
    copies, copy = unused(rows, "_copies", "_copy")
    taken = mixing.mix(rows, mixing.weights_in_turn(rows), id_col=row, draw_by=("doc_id", "text")).filter("times > 0")
    times = taken.select(row, F.sequence(F.lit(1), "times").alias(copies))
    return rows.join(times, row).withColumn(copy, F.explode(copies)).select(docs.columns)


def encode_subwords(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled piece ids per document, and the text they decode to."""
    return subword.encode_documents(docs, jobs.subword_model())


STAGES = [("quality rules", keep_good_documents), ("line dedup", drop_boilerplate_lines),
          ("near-duplicate documents", keep_one_of_each_group), ("source mixing", mix_sources),
          ("subword encoding", encode_subwords)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
