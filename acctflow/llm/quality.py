"""Document quality rules: counts per text and a language-model ratio.

Two multinomials over hashed grams are compared: one counted over trusted
documents, one over all documents (Xie et al., "Data Selection for Language
Models via Importance Resampling"). Grams are words, runs of punctuation and
the pairs of neighbours of both. A document's score is the mean log ratio of its
grams, so long and short texts compare. Instead of sampling by it, every
document is held against one threshold.

All expressions are built-in functions that work inside one row. Texts are
shuffled only if there are too many trusted ids to broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.column import Column as ClassicColumn

from acctflow.llm.common import SPACES, checkpointed, let, sized, words

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

BUCKETS = 1 << 20
# Memory that one trusted id takes in a broadcast table.
TRUSTED_ROW_BYTES = 32
# Memory that one group of copies takes in a broadcast table.
COPIES_ROW_BYTES = 48
# Mean log ratio below which a document is unlike the trusted ones.
MIN_SCORE = -0.25


def _paired(values: Column, step: int, join) -> Column:
    """`join(a, b)` for each element and the one `step` places after it."""
    return F.zip_with(F.slice(values, 1, F.greatest(F.size(values) - step, F.lit(0))),
                      F.slice(values, step + 1, F.size(values)), join)


def repeated_window_words(w: Column) -> Column:
    """How many words lie in windows of 8 words that occur twice or more in the array `w`."""

    def covered(at: Column) -> Column:
        """Words under the windows that start at the ascending places `at`."""
        steps = _paired(at, 1, lambda a, b: F.least(F.lit(WINDOW_WORDS), b - a))
        return F.aggregate(steps, F.lit(WINDOW_WORDS), lambda n, x: n + x)

    def places(s: Column) -> Column:
        """Starts of the windows whose hash stands beside an equal one in the sorted array `s`."""
        equal = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        twice = F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda i: equal(i, i - 1) | equal(i, i + 1))
        return F.array_sort(F.transform(twice, lambda i: F.get(s, i)["i"]))

    def counted(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(ordered, lambda s: let(places(s), covered)))

    four = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2), F.get(w, i + 3)))
    windows = let(four, lambda h: F.slice(_paired(h, 4, lambda a, b: F.xxhash64(a, b)), 1, F.size(w) - (WINDOW_WORDS - 1)))
    return F.when(F.size(w) <= WINDOW_WORDS, F.lit(0)).otherwise(let(windows, counted))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def marks(text: Column) -> Column:
    """`text` with every run of letters, digits and white space made one space."""
    return F.regexp_replace(text, r"[\p{L}\p{N}\s]+", " ")


def grams(w: Column, m: Column, buckets: int) -> Column:
    """The hash buckets of the grams of a text with the words `w` and the marks `m`; `buckets` is a power of two."""
    bucket = lambda *gram: F.hash(*gram).bitwiseAND(F.lit(buckets - 1))
    all_of = lambda runs: (F.transform(runs, lambda a: bucket(a)), _paired(runs, 1, lambda a, b: bucket(a, b)))
    return let(F.array_remove(F.split(m, " "), ""), lambda r: F.concat(*all_of(w), *all_of(r)))


def _array_literal(values: np.ndarray) -> Column:
    """`values` as one constant array of doubles.

    `lit` would send them to the JVM one by one and write each into every
    description of the plan.
    """
    jvm = SparkContext._active_spark_context._jvm
    doubles = SparkContext._gateway.new_array(jvm.double, len(values))
    jvm.java.nio.ByteBuffer.wrap(values.astype(">f8").tobytes()).asDoubleBuffer().get(doubles)
    data = jvm.org.apache.spark.sql.catalyst.expressions.UnsafeArrayData.fromPrimitiveArray(doubles)
    kind = jvm.org.apache.spark.sql.types.DataType.fromDDL("array<double>")
    literal = jvm.org.apache.spark.sql.catalyst.expressions.Literal(data, kind)
    return ClassicColumn(jvm.org.apache.spark.sql.classic.ExpressionUtils.column(literal))


def copy_keys(w: Column, names: tuple[str, ...] = ("k1", "k2", "k3")) -> Column:
    """Three numbers `k1`, `k2`, `k3`: copies of a text with the words `w` share them all, near copies nearly always one.

    Each joins an extreme hash of five words in a row with the text's rough length.
    """
    runs = F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2), F.get(w, i + 3), F.get(w, i + 4)))
    length = F.round(F.log(F.size(w) + F.lit(1.0)) * 4)
    mixed = lambda r: F.transform(r, lambda h: h.bitwiseXOR(F.lit(0x5555555555555555)))
    extreme = {"k1": F.array_min, "k2": F.array_max, "k3": lambda r: F.array_min(mixed(r))}
    return let(runs, lambda r: F.struct(*[F.xxhash64(extreme[k](r), length).alias(k) for k in names]))


def copy_groups(keys: DataFrame) -> DataFrame:
    """(k1, n, n_good) for texts with copies, from (good, k1, k2, k3) per text: the size of the largest group by any key."""
    found, names = keys, ("k1", "k2", "k3")
    for k in names:
        groups = keys.groupBy(k).agg(F.count("*").alias(f"n_{k}"), F.count_if("good").alias(f"good_{k}")).filter(f"n_{k} > 1")
        found = found.join(sized(checkpointed(groups), COPIES_ROW_BYTES), k, "left")
    most = lambda part: F.max(F.greatest(*[F.coalesce(f"{part}_{k}", F.lit(1)) for k in names]))
    return found.groupBy("k1").agg(most("n").alias("n"), most("good").alias("n_good")).filter("n > 1")


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, the log ratio of its share in trusted documents to its share in all documents.

    The trusted count and the count that the raw share would give are smoothed
    by one, so a bucket seen seldom tells little. A group of copies or near
    copies (see :func:`copy_keys`) counts as one document, so that a text isn't
    judged by how often it was copied. `trusted_ids` has the column `id_col`; its
    ids are broadcast while they are few, and else joined by id. The raw
    counts cover every document. What returns to the driver has one row per
    bucket. Without trusted text all ratios are 0.
    """
    ids = checkpointed(trusted_ids.select(F.col(id_col).alias("_trusted")).filter("_trusted is not null").distinct())
    flagged = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(
        sized(ids, TRUSTED_ROW_BYTES), F.col("_id") == F.col("_trusted"), "left")
    flagged = flagged.select("_text", F.col("_trusted").isNotNull().alias("good"))
    keys = flagged.select("good", let(words(F.col("_text")), lambda w: copy_keys(w)).alias("key")).select("good", "key.*")
    copies = checkpointed(copy_groups(checkpointed(keys)))
    text = F.coalesce("_text", F.lit(""))
    found = let(words(text), lambda w: F.struct(copy_keys(w, ("k1",))["k1"].alias("_k1"), grams(w, marks(text), buckets).alias("_grams")))
    weighed = flagged.select("good", found.alias("_found")).select("good", "_found.*").join(
        sized(copies, COPIES_ROW_BYTES), F.col("_k1") == F.col("k1"), "left")
    share = lambda n: 1 / F.greatest(F.coalesce(F.col(n), F.lit(1)), F.lit(1))
    # A plain explode adds a filter on the size of its array, for which the grams would be made twice.
    counts = (weighed.select(share("n").alias("raw"), F.when(F.col("good"), share("n_good")).otherwise(0.0).alias("good"),
                             F.explode_outer("_grams").alias("b")).filter("b is not null")
                     .groupBy("b").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good"))).toArrow()
    raw, good = np.zeros(buckets), np.zeros(buckets)
    at = counts["b"].to_numpy()
    raw[at], good[at] = counts["raw"].to_numpy(), counts["good"].to_numpy()
    if not good.any():
        return np.zeros(buckets)
    return np.log(good + 1) - np.log(raw * good.sum() / raw.sum() + 1)


def measures(text: Column, ratios: np.ndarray) -> Column:
    """A struct of a text's counts and its score, the mean of `ratios` over its grams (0 without any)."""
    weights, t = _array_literal(ratios), F.coalesce(text, F.lit(""))

    def score(g: Column) -> Column:
        total = F.aggregate(g, F.lit(0.0), lambda s, x: s + F.get(weights, x))
        return total / F.greatest(F.size(g), F.lit(1))

    def of(w: Column, m: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.char_length(F.concat_ws("", w)).cast("bigint").alias("word_chars"),
            F.char_length(F.regexp_replace(m, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
            repeated_lines(t).cast("bigint").alias("n_dup_lines"),
            repeated_window_words(w).cast("bigint").alias("n_repeat_words"),
            let(grams(w, m, len(ratios)), score).alias("score"))

    return let(words(t), lambda w: let(marks(t), lambda m: of(w, m)))


def scored(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
           min_score: float = MIN_SCORE) -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score, base_failed, kept) per row."""
    m = docs.select(F.col(id_col), measures(F.col(text_col), ratios).alias("_m")).select(id_col, "_m.*")
    return (m.withColumn("base_failed", _fails(F.col("n_words"), F.col("n_repeat_words")))
             .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score)))


def _fails(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_score: float = MIN_SCORE) -> DataFrame:
    """Counts, score and verdict per row of `docs`; see :func:`scored` for the columns.

    A text fails the base rules with fewer than 20 words, or if over 30
    percent of its words lie in repeated windows of 8 words. A text that
    passes them is kept if its score reaches `min_score`. Null and empty texts
    have no words and fail. Repeated rows get equal verdicts. Other columns
    are left out.
    """
    return scored(docs, log_ratios(docs, trusted_ids, id_col, text_col), id_col, text_col, min_score)


def keep_good(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of `docs`, with all columns, whose text :func:`judge_quality` keeps."""
    ratios = log_ratios(docs, trusted_ids, id_col, text_col)
    good = let(measures(F.col(text_col), ratios),
               lambda m: ~_fails(m["n_words"], m["n_repeat_words"]) & (m["score"] >= min_score))
    return docs.filter(good)
