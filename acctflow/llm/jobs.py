"""The operators applied to the tables of a folder: each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.llm import (html_extract, line_dedup, mixing, packing, phrases, quality, resampling, sharding, simhash, subword, url_rules, warc,
                          winnowing)
from acctflow.session import table_path, work_path

# Sites that are allowed or blocked whatever the word rules say: host, path, verdict.
SITES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash as 16 hex digits and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and language-model verdict of every document."""
    return quality.judge_quality(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on too many pages."""
    return line_dedup.drop_boilerplate(table(spark, data_dir, "documents").select("doc_id", "source", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources, half as large again as the documents, takes from each document."""
    docs = table(spark, data_dir, "documents")
    mixed = mixing.mix(docs, mixing.weights_in_turn(docs))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, equal texts together, with each document's place in its shard."""
    placed = sharding.shard_documents(table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, winning site rule and verdict for every page's URL."""
    sites = [url_rules.site_rule(*s) for s in SITES]
    rules = sites + [url_rules.word_rule(w) for w in url_rules.UNWANTED_WORDS]
    judged = url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), rules)
    site = F.when(F.col("rule").isin([r.name for r in sites]), F.col("rule"))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("matched"))


def fingerprints_of_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of every document and of an edited copy, with how alike they are."""
    return winnowing.compare_with_next(table(spark, data_dir, "documents"))


def subword_model() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled subword segmentation of every document, and the text it decodes to."""
    return subword.encode_documents(table(spark, data_dir, "documents"), subword_model())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.extract_text(table(spark, data_dir, "pages"), html_extract.fit(spark))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written into WARC archives in the work folder, as a reader of the archives finds it."""
    files = warc.write_archives(table(spark, data_dir, "pages"), work_path(spark, "archives"))
    return warc.read_archives(spark, files, payload=False)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and the rank of those that are drawn."""
    drawn = resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def word_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.pack_documents(table(spark, data_dir, "documents"), word_tokenizer())


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases."""
    return phrases.collocations(table(spark, data_dir, "documents"))
