"""URL filters: host and path rules first, then boosted trees on lexical features.

The trees (``pyspark.ml``) read the address alone: lengths, depth, shares of
digits and marks, entropy, parameter counts, and how often URLs under the same
suffix occur and are bad among the labelled ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.plans.tables import table

#: (verdict, host, path start)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

#: Words that mark a host name as commercial spam when URLs are labelled.
SPAM_WORDS = ["casino", "bets", "poker", "pills", "viagra", "loans", "replica", "porn", "jackpot", "slots"]

MAX_LABELLED = 20_000
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "host_marks", "mark_ratio", "entropy", "parameters", "query_length", "suffix_share", "suffix_bad"]


def host_of(url: Column) -> Column:
    """Text between the first :// and the next / ? # or end, A-Z lower-cased; empty without ://."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule whose host is the URL's or a parent
    of it and whose path starts the URL's; null if none does."""
    by_length = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r[1] + r[2]).alias("rule"), F.lit(r[0]).alias("verdict"))) for r in by_length])


def entropy(text: Column) -> Column:
    """Shannon entropy of a text's characters in bits."""
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (url, ...) with host, path, suffix and the features of the address itself. A null url counts as empty."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    count = lambda text, pattern: F.length(F.regexp_replace(text, pattern, "")).cast("double")
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))}).withColumns(
        {
            "suffix": suffix_of(host),
            "url_length": F.length(url).cast("double"),
            "host_length": F.length(host).cast("double"),
            "path_length": F.length(path).cast("double"),
            "depth": count(path, r"[^/]+"),
            "host_parts": count(host, r"[^.]+"),
            "digit_ratio": count(url, r"[^0-9]+") / F.greatest(F.length(url), F.lit(1)),
            "host_marks": count(host, r"[^-_0-9]+"),
            "mark_ratio": count(url, r"[A-Za-z0-9]+") / F.greatest(F.length(url), F.lit(1)),
            "entropy": entropy(url),
            "parameters": count(query, r"[^=]+"),
            "query_length": F.length(query).cast("double"),
        }
    )


def with_suffix_statistics(features: DataFrame, suffixes: DataFrame, own_label: Column | None = None) -> DataFrame:
    """Adds each suffix's share of the labelled URLs and its smoothed share of
    bad ones; unseen suffixes get the defaults. ``own_label`` is taken out of a
    labelled row's statistics: what a suffix says about new URLs is what its other URLs say."""
    known = features.join(suffixes, "suffix", "left").na.fill({"suffix_share": 0.0, "suffix_urls": 0, "suffix_bad_urls": 0.0})
    urls, bad = (F.col("suffix_urls"), F.col("suffix_bad_urls")) if own_label is None else (F.col("suffix_urls") - 1, F.col("suffix_bad_urls") - own_label)
    return known.withColumn("suffix_bad", (bad + 1) / (urls + 2))


class UrlModel:
    """Boosted trees with the suffix statistics they were trained on."""

    def __init__(self, labelled: DataFrame, max_labelled: int = MAX_LABELLED, trees: int = 12, depth: int = 4):
        """labelled: url, label (1 bad, 0 good). Suffix statistics count every
        labelled URL. The trees are fitted on at most ``max_labelled`` rows of
        each label, those with the lowest hash of their url, weighted so that
        each label keeps its share of all rows. With one label or none, every URL gets probability 0."""
        known = labelled.where("label is not null").select("url", F.col("label").cast("double").alias("label"), suffix_of(host_of(F.col("url"))).alias("suffix")).distinct().checkpoint()
        times = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
        total = sum(times.values())
        self.suffixes = known.groupBy("suffix").agg((F.count("*") / F.lit(float(max(total, 1)))).alias("suffix_share"), F.count("*").alias("suffix_urls"), F.sum("label").alias("suffix_bad_urls")).checkpoint()
        self.stages: PipelineModel | None = None
        if len(times) == 2:
            used = {k: min(n, max_labelled) for k, n in times.items()}
            weight = {k: times[k] / used[k] * sum(used.values()) / total for k in times}
            sample = reduce(DataFrame.unionAll, [known.where(F.col("label") == k).orderBy(F.xxhash64("url")).limit(max_labelled).withColumn("weight", F.lit(weight[k])) for k in sorted(times)])
            assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
            rows = assembler.transform(with_suffix_statistics(lexical_features(sample), self.suffixes, F.col("label"))).select("features", "label", "weight").checkpoint()
            self.stages = PipelineModel([assembler, GBTClassifier(maxIter=trees, maxDepth=depth, seed=5, stepSize=0.3, weightCol="weight").fit(rows)])

    def bad_probability(self, urls: DataFrame) -> DataFrame:
        """``urls`` with host, path and ``bad``, the probability that the URL is a bad one."""
        features = with_suffix_statistics(lexical_features(urls), self.suffixes)
        if self.stages is None:
            return features.withColumn("bad", F.lit(0.0))
        return self.stages.transform(features).withColumn("bad", F.get(vector_to_array("probability"), F.lit(1)))


def judge_urls(pages: DataFrame, model: UrlModel, rules: list[tuple[str, str, str]] = RULES, id_col: str = "page_id") -> DataFrame:
    """One row per page: id, host, path, rule, verdict, bad.

    A rule's verdict stands; without one, URLs with a probability of at least
    one half of being bad are blocked. Null, empty and malformed URLs have an
    empty host and path, which no rule fits.
    """
    scored = model.bad_probability(pages.select(F.col(id_col), "url"))
    found = rule_for(F.col("host"), F.col("path"), rules)
    return scored.withColumn("found", found).select(id_col, "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", F.when(F.col("bad") >= 0.5, "block").otherwise("allow")).alias("verdict"), "bad")


def spam_labels(urls: DataFrame) -> DataFrame:
    """(url, label): 1 if the host name holds one of SPAM_WORDS, else 0."""
    return urls.where("url is not null").select("url", host_of(F.col("url")).rlike("|".join(SPAM_WORDS)).cast("int").alias("label"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL; the trees learn from URLs labelled by their host names."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, UrlModel(spam_labels(pages)))
