"""Aggregations that summarise events and curated tables.

All of them are single ``groupBy``/``agg`` plans that Spark combines map-side
before the shuffle, so a hot group costs one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.prefix_sums import running_totals, summed


def total_by(
    df: DataFrame,
    by: str | Column = "currency",
    value: str | Column = "amount",
    scale: int | None = None,
    name: str = "total_amount",
) -> DataFrame:
    """Sum of ``value`` per group, nulls ignored (null when all are null).

    With ``scale`` each value is first rounded half-up to that many decimals
    and summed exactly as ``DECIMAL(38, scale)``, so the total does not depend
    on the order in which partial sums are combined.
    """
    v = F.col(value) if isinstance(value, str) else value
    if scale is not None:
        v = v.cast(f"decimal(38,{scale})")
    return df.groupBy(by).agg(F.sum(v).cast(f"decimal(38,{scale})" if scale is not None else "double").alias(name))


# Statistics a profile reports per numeric column, in output order.
PROFILE_STATS = ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"]

QUARTILES = (0.25, 0.5, 0.75)


def long_values(df: DataFrame, cols: Sequence[str], **labels: str) -> DataFrame:
    """Long form (labels..., field, value) of the non-null values of ``cols``,
    cast to double."""
    pairs = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in cols])
    return df.select(*[F.lit(v).alias(k) for k, v in labels.items()], F.explode(pairs).alias("p")).select(
        *labels.keys(), "p.field", "p.value"
    ).where(F.col("value").isNotNull())


#: The first pass over the values finds ranks within one part in so many.
RANK_PARTS = 10_000


def exact_quantiles(values: DataFrame, group: Sequence[str], probs: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact quantiles of ``value`` per ``group``, interpolating linearly
    between closest ranks: one row per group with ``q0, q1, ...``.

    By selection, without sorting a group: approximate quantiles just below
    and above each wanted rank enclose it; a second pass counts the values on
    either side, keeps the nearest of them, and puts only the few between in
    order. The list of these ranges, groups x quantiles long, is sent to every task.
    """
    group = list(group)
    margin = 2 / RANK_PARTS
    ends = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)]
    rough = values.groupBy(*group).agg(F.count("*").alias("n"), F.percentile_approx("value", ends, RANK_PARTS).alias("ends"))
    wanted = F.array(*[F.struct(F.lit(i).alias("q"), F.col("ends")[2 * i].alias("least"), F.col("ends")[2 * i + 1].alias("most"), (F.lit(p) * (F.col("n") - 1)).alias("rank")) for i, p in enumerate(probs)])
    ranges = rough.select(F.struct(*group).alias("_group"), F.inline(wanted))

    near = values.withColumn("_group", F.struct(*group)).join(F.broadcast(ranges), "_group")
    side = F.when(F.col("value") < F.col("least"), -1).when(F.col("value") > F.col("most"), 1).otherwise(0)
    counts = near.groupBy("_group", "q", "least", "most", "rank", side.alias("side"), F.when(side == 0, F.col("value")).alias("_value")).agg(
        F.count("*").alias("n"), F.when(F.max(side) < 0, F.max("value")).otherwise(F.min("value")).alias("value")
    )
    width = F.col("most") - F.col("least")
    within = F.when(width > 0, F.floor((F.col("value") - F.col("least")) / width * 1000)).otherwise(0)
    sliced = counts.withColumn("_slice", F.when(F.col("side") == 0, within).otherwise(F.col("side") * 1001))
    placed = running_totals(sliced, ["_group", "q"], ["_slice"], ["value"], {"before": summed("n")})
    holds = lambda rank: rank.between(F.col("before"), F.col("before") + F.col("n") - 1)
    low, high = (F.max(F.when(holds(f("rank")), F.col("value"))) for f in (F.floor, F.ceil))
    found = placed.groupBy("_group", "q").agg(low.alias("low"), high.alias("high"), F.first("rank").alias("rank"))
    value = F.col("low") + (F.col("rank") - F.floor("rank")) * (F.col("high") - F.col("low"))
    return found.groupBy("_group").agg(*[F.max(F.when(F.col("q") == i, value)).alias(f"q{i}") for i in range(len(probs))]).select("_group.*", *[f"q{i}" for i in range(len(probs))])


def profile_values(
    values: DataFrame,
    group: Sequence[str],
    expected: Sequence[tuple],
    exact: bool = False,
    accuracy: int = 100_000,
) -> DataFrame:
    """Profile long-form ``values`` (``group`` columns and ``value``).

    One row per tuple in ``expected`` (all groups to report, in order, even
    those without values): count, mean, sample stddev, min, quartiles, max.
    ``exact`` quartiles interpolate between closest ranks; otherwise
    ``percentile_approx`` gives values present in the data whose rank error
    is at most n / ``accuracy``. The moments are one aggregation with
    map-side combine.
    """
    group = list(group)
    aggs = [
        F.count(F.lit(1)).alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    ]
    if not exact:
        aggs.append(F.percentile_approx("value", list(QUARTILES), accuracy).alias("_q"))
    moments = values.groupBy(*group).agg(*aggs)
    if exact:
        quart = exact_quantiles(values, group).select(*group, F.array("q0", "q1", "q2").alias("_q"))
        moments = moments.join(quart, group, "left")
    spark = values.sparkSession
    frame = spark.createDataFrame(
        [(*t, i) for i, t in enumerate(expected)], ", ".join([f"{g} string" for g in group] + ["_pos int"])
    )
    out = F.broadcast(frame).join(moments, group, "left")
    return out.select(
        *group,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "stddev",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def profile(df: DataFrame, cols: Sequence[str], exact: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Typed profile of numeric ``cols`` of ``df``: one row per column."""
    return profile_values(long_values(df, cols), ["field"], [(c,) for c in cols], exact, accuracy)


def observed_profile_metrics(cols: Sequence[str], accuracy: int = 100_000) -> list:
    """Aggregate expressions that profile ``cols`` inside ``DataFrame.observe``,
    so a profile of a source costs no extra pass over it."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        x = F.col(c).cast("double")
        metrics += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    return metrics


def profile_rows(metrics: dict, cols: Sequence[str]) -> list[tuple]:
    """Profile rows (field, count, mean, stddev, min, p25, p50, p75, max)
    from observed metrics."""
    rows = []
    for c in cols:
        q = metrics.get(f"{c}__q") or [None, None, None]
        rows.append(
            (c, metrics[f"{c}__count"], metrics[f"{c}__mean"], metrics[f"{c}__stddev"], metrics[f"{c}__min"], *q, metrics[f"{c}__max"])
        )
    return rows


PROFILE_SCHEMA = (
    "field string, count bigint, mean double, stddev double, min double, p25 double, p50 double, p75 double, max double"
)
