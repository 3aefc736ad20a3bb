"""Language identification by fusing evidence.

For each document the posterior of a language is proportional to

    P(text | language) * P(declared language | language) * prior(language)

The text likelihood is a multinomial over hashed byte trigrams. The prior is
that of the document's host, smoothed towards its address suffix, and that
towards the whole corpus. All parameters are grouped counts over every
document, taken under the declared languages as first labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.row_ids import with_own_ids
from eventide.llm.text_arrays import pieces, row_values
from eventide.llm.url_filter import host_of
from eventide.plans.tables import table

BUCKETS = 1 << 15
#: Evidence values (documents times languages) that a task holds at a time.
HELD_VALUES = 1 << 21
#: A trigram's evidence counts this much: neighbouring trigrams repeat each other's.
TEXT_WEIGHT = 0.2
DECLARED_RELIABILITY = 0.9
HOST_STRENGTH = 20.0
MIN_POSTERIOR = 0.5


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams that lie within a text and hold a letter
    or a byte above 127, and the text each belongs to. A-Z count as a-z."""
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    letter = ((lower >= 97) & (lower <= 122)) | (lower > 127)
    if len(lower) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x = lower.astype(np.uint32)
    gram = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(17)
    good = letter[:-2] | letter[1:-1] | letter[2:]
    for border in offsets[1:-1]:
        good[max(border - 2, 0) : border] = False
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:-2]
    return gram[good].astype(np.int64), text[good]


def _named(docs: DataFrame, declared: str | None, host: str | None) -> DataFrame:
    """doc_id, text, declared (lower case, region dropped), host, suffix; missing columns and nulls become empty."""
    column = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")
    tag = F.regexp_extract(F.lower(column(declared)), r"^\s*([a-z]{2,3})(?![a-z0-9])", 1)
    where = F.lower(column(host))
    return docs.select("doc_id", "text", tag.alias("declared"), where.alias("host"), F.substring_index(where, ".", -1).alias("suffix"))


def trigram_counts(named: DataFrame) -> DataFrame:
    """(declared, counts): trigram counts of all texts that declare a language, one dense row a language and task before the shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            tags = row_values(batch, "declared", 0, batch.num_rows)
            for first, end, data, offsets in pieces(batch, "text"):
                gram, text = trigram_buckets(data, offsets)
                names, of = np.unique(tags[first:end].astype(str), return_inverse=True)
                counts = np.bincount(of[text] * BUCKETS + gram, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
                for name, row in zip(names.tolist(), counts):
                    if name:
                        sums[name] = sums.get(name, 0) + row
        for name, row in sums.items():
            full = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(full)), pa.array(full.astype(np.int32)), pa.array(row[full].astype(np.int64))], ["declared", "bucket", "n"])

    return named.select("declared", "text").mapInArrow(run, "declared string, bucket int, n long").groupBy("declared", "bucket").agg(F.sum("n").alias("n"))


def host_priors(named: DataFrame, languages: list[str]) -> DataFrame:
    """(host, prior): for each host a probability of every language, from the
    host's counts and its suffix's, whose own lean on the whole corpus's."""
    counted = named.groupBy("host", "suffix", "declared").agg(F.count("*").cast("double").alias("n"))
    total = {r.declared: r.n for r in counted.groupBy("declared").agg(F.sum("n").alias("n")).collect()}
    known = sum(total[name] for name in languages)
    corpus = F.lit([(total[name] + 1) / (known + len(languages)) for name in languages])
    # one entry for each language that a host or suffix declares; the empty name stands for documents that declare none
    own = F.map_from_entries(F.collect_list(F.struct("declared", "n"))).alias("own")
    declaring = F.coalesce(F.sum(F.when(F.col("declared") != "", F.col("n"))), F.lit(0.0)).alias("declaring")
    names = F.lit(languages)

    def lean(towards: Column) -> Column:
        return F.transform(names, lambda name, i: (F.coalesce(F.try_element_at("own", name), F.lit(0.0)) + HOST_STRENGTH * F.get(towards, i)) / (F.col("declaring") + HOST_STRENGTH))

    suffix = counted.groupBy("suffix", "declared").agg(F.sum("n").alias("n")).groupBy("suffix").agg(own, declaring).select("suffix", lean(corpus).alias("towards"))
    return counted.groupBy("host", "suffix").agg(own, declaring).join(suffix, "suffix").select("host", lean(F.col("towards")).alias("prior"))


def identify(docs: DataFrame, declared: str | None = "lang", host: str | None = "source", min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """One row per document: doc_id, language, posterior, kept.

    ``declared`` and ``host`` name columns of ``docs`` or are None. kept is
    false if no language reaches ``min_posterior`` or the text has no letter
    (null and empty texts); language is then null. The known languages are
    all those declared anywhere; with none declared at all, nothing can be
    identified and nothing is kept. Each language takes 4 * BUCKETS bytes in every task's evidence table.
    """
    named = _named(docs, declared, host)
    rows = named.where("declared != ''").select("declared").distinct().collect()  # codes of two or three letters
    languages = sorted(r.declared for r in rows)
    if not languages:
        return docs.select(F.col("doc_id").cast("long"), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("posterior"), F.lit(False).alias("kept"))
    at = {name: i for i, name in enumerate(languages)}
    counts = np.full((len(languages), BUCKETS), 0.5)
    for r in trigram_counts(named.where("declared != ''")).toArrow().to_batches():  # at most BUCKETS rows a language
        counts[[at[name] for name in r.column("declared").to_pylist()], r.column("bucket").to_numpy()] += r.column("n").to_numpy()
    evidence = docs.sparkSession.sparkContext.broadcast(np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32) * np.float32(TEXT_WEIGHT))
    other = (1 - DECLARED_RELIABILITY) / max(len(languages) - 1, 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table_ = evidence.value
        most = max(1, HELD_VALUES // len(languages))
        for batch in (whole.slice(first, most) for whole in batches for first in range(0, whole.num_rows, most)):
            found = np.zeros((batch.num_rows, len(languages)))
            for i, tag in enumerate(row_values(batch, "declared", 0, batch.num_rows)):
                if tag in at:
                    found[i] = np.log(other or 1e-9)
                    found[i, at[tag]] = np.log(DECLARED_RELIABILITY)
            for first, end, data, offsets in pieces(batch, "text"):
                gram, text = trigram_buckets(data, offsets)
                for k in range(len(languages)):
                    found[first:end, k] += np.bincount(text, table_[k][gram], minlength=end - first)
            found -= found.max(axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), batch.column("host"), batch.column("letters"), pa.array(found.tolist(), pa.list_(pa.float64()))], ["doc_id", "host", "letters", "evidence"])

    # texts don't move: only their evidence meets the priors
    likely = named.select("doc_id", "text", "declared", "host", F.col("text").rlike(r"\p{L}").alias("letters")).mapInArrow(run, "doc_id long, host string, letters boolean, evidence array<double>")
    joint = likely.join(host_priors(named, languages), "host").select("doc_id", "letters", F.zip_with("evidence", "prior", lambda e, p: F.exp(e) * p).alias("joint"))
    best = joint.select("doc_id", "letters", "joint", F.array_max("joint").alias("most"))
    posterior = F.col("most") / F.aggregate("joint", F.lit(0.0), lambda s, p: s + p)
    kept = F.coalesce("letters", F.lit(False)) & (F.col("posterior") >= min_posterior)
    name = F.get(F.array(*map(F.lit, languages)), (F.array_position("joint", F.col("most")) - 1).cast("int"))
    return best.withColumn("posterior", posterior).select("doc_id", F.when(kept, name).alias("language"), "posterior", kept.alias("kept"))


def keep_identified(docs: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs`` whose language is identified, all columns kept."""
    return with_own_ids(docs, lambda rows: rows.join(identify(rows, **parameters).where("kept").select("doc_id"), "doc_id", "left_semi"))


def page_documents(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as documents: doc_id; text, without markup,
    scripts and styles; lang, as the page's markup declares it; source, the host."""
    html = F.coalesce("html", F.lit(""))
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)", " "), r"<[^>]*>|&#?\w+;", " ")
    tag = lambda pattern: F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
    declared = F.coalesce(tag(r"""(?i)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""), tag(r"""(?i)<meta\b[^>]*?content-language[^>]*?content\s*=\s*["']?([\w-]+)"""))
    return pages.select(F.col("page_id").alias("doc_id"), text.alias("text"), declared.alias("lang"), host_of(F.col("url")).alias("source"))


def identified_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup's declaration,
    its address suffix and its host: page_id, language, posterior, kept."""
    documents = page_documents(table(spark, data_dir, "pages"))
    found = with_own_ids(documents, identify).withColumnRenamed("doc_id", "page_id")
    return found.select("page_id", "language", "posterior", "kept")
