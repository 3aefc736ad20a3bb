"""Quality rules: counts over words and lines, and a log-likelihood ratio.

The ratio compares two multinomials over hashed word n-grams, one of a
trusted target, one of the raw corpus. A text's score is the mean over its
n-grams of ln(P target / P raw): text made of what the target also says scores
about zero or more, text of n-grams that only the raw corpus has scores below.
All of it is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.tables import table

BUCKETS = 1 << 16
SMOOTHING = 0.5
MIN_SCORE = -0.25
#: Trusted documents that the target is learnt from, at most.
MAX_TRUSTED = 200_000
SEPARATORS = r"[\x20\x09-\x0D]+"


def with_value(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it inside array functions."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def text_words(text: Column) -> Column:
    """Runs of characters other than space and U+0009 to U+000D; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def from_place(values: Column, place: int) -> Column:
    """The array from its ``place``-th value on, counted from 1."""
    return F.slice(values, place, F.greatest(F.size(values) - place + 1, F.lit(0)))


def ngram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """Bucket of every word and of every pair of neighbours, given the words' hashes."""
    bucket = lambda h: F.pmod(h, F.lit(buckets)).cast("int")
    pairs = F.transform(from_place(hashes, 2), lambda h, i: bucket(F.xxhash64(F.get(hashes, i), h)))
    return F.concat(F.transform(hashes, bucket), pairs)


def repeated_window_words(hashes: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text, given the words' hashes.

    Each window becomes one number, its hash above its place, so that sorting
    plain numbers brings equal windows together.
    """
    def counted(size: Column) -> Column:  # a power of two above every place
        places = size - 1
        windows = F.transform(from_place(hashes, 3), lambda h, i: F.xxhash64(F.get(hashes, i), F.get(hashes, i + 1), h).bitwiseAND(-size).bitwiseOR(i.cast("long")))
        equal = lambda x, y: x.bitwiseXOR(y).between(F.lit(0), places)
        repeated = lambda ordered: F.filter(ordered, lambda x, k: equal(x, F.get(ordered, k + 1)) | equal(x, F.get(ordered, k - 1)))
        starts = F.transform(with_value(F.sort_array(windows), repeated), lambda x: x.bitwiseAND(places))
        return with_value(starts, covered)

    covered = lambda at: F.size(F.array_union(F.array_union(at, F.transform(at, lambda i: i + 1)), F.transform(at, lambda i: i + 2)))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(hashes))))
    return with_value(size, counted).cast("long")


def base_counts(text: Column, words: Column, hashes: Column) -> dict[str, Column]:
    """Counts that the rules read; see ``judge``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_window_words(hashes),
    }


def ngram_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: ln(P target / P raw) of every bucket.

    docs: doc_id, text; trusted: doc_id of the target's documents, of which
    the MAX_TRUSTED with the lowest hash of their id are used. Their ids go to
    every task, so texts stay where they are read. Every n-gram of every
    document counts for the raw corpus; the shuffle carries at most one row a
    bucket and task. The row's size depends on ``buckets`` alone.
    """
    chosen = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRUSTED)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.withColumn("target", F.lit(1))), "doc_id", "left")
    grams = marked.select("target", F.explode(with_value(word_hashes(text_words(F.col("text"))), lambda hashes: ngram_buckets(hashes, buckets))).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("target").alias("target"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").na.fill(0, ["raw", "target"])
    whole = every.agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("c"), F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))
    share = lambda n, total: (n + SMOOTHING) / (total + SMOOTHING * buckets)
    return whole.select(F.transform("c", lambda x: F.log(share(x.target, F.col("n_target")) / share(x.raw, F.col("n_raw"))).cast("float")).alias("ratios"))


def judge(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, buckets: int = BUCKETS) -> DataFrame:
    """One row per document: doc_id, counts, base_failed, score, kept.

    base_failed: under 50 words, or over half of the words in repeated
    three-word windows. kept: not base_failed and a score of at least
    ``min_score``; the score is the length-normalised log-likelihood ratio.
    A null or empty text has no words, score 0, and fails. Without any trusted
    document all ratios follow from smoothing alone.
    """
    with_ratios = docs.select("doc_id", "text", ngram_ratios(docs, trusted, buckets).scalar().alias("ratios"))
    columns = lambda words, hashes: F.struct(
        *[c.alias(k) for k, c in base_counts(F.col("text"), words, hashes).items()],
        (F.aggregate(ngram_buckets(hashes, buckets), F.lit(0.0), lambda s, b: s + F.get(F.col("ratios"), b)) / F.greatest(2 * F.size(words) - 1, F.lit(1))).alias("score"),
    )
    found = with_value(text_words(F.col("text")), lambda words: with_value(word_hashes(words), lambda hashes: columns(words, hashes)))
    counted = with_ratios.select("doc_id", F.explode(F.array(found)).alias("found")).select("doc_id", "found.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document against the documents labelled as good."""
    trusted = table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    return judge(table(spark, data_dir, "documents"), trusted)
