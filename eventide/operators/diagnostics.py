"""Diagnostics of raw events: versions, hot keys, repeats and late arrivals.

These reports explain what deduplication will do before it runs: how many
versions entities have, which keys are hot, which event ids are reused,
which events were redelivered, and which arrived after a newer version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.event_time import event_time, timestamp_problem
from eventide.functions.keys import domain_from_type, entity_key
from eventide.operators.prefix_sums import greatest, running_totals


def versions_per_key(df: DataFrame) -> DataFrame:
    """Rows per entity key (domain, event_type, entity_id), nulls equal."""
    return df.groupBy(*entity_key()).agg(F.count(F.lit(1)).alias("versions"))


def entity_version_counts(df: DataFrame) -> DataFrame:
    """Per domain, how many keys have exactly n versions."""
    return versions_per_key(df).groupBy("domain", "versions").agg(F.count(F.lit(1)).alias("keys"))


def busiest_entity_keys(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` keys with the most rows, with their share of all rows.

    Ties at the boundary go to domain, event_type, then id ascending, nulls
    first. The top-k runs per partition before one small merge, and the
    total is a scalar subquery, so no step gathers the data.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    top = versions_per_key(df).orderBy(
        F.col("versions").desc(),
        F.col("domain").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(),
        F.col("entity_id").asc_nulls_first(),
    ).limit(k)
    return top.select("domain", "event_type", "entity_id", "versions", (F.col("versions") / total).alias("share"))


def approx_keys_per_domain(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (event_type, entity id) pairs per domain.

    A HyperLogLog++ sketch per domain: fixed memory however large the
    domain, merged map-side. ``rsd`` is the relative standard deviation.
    """
    pair = F.struct(F.col("event_type"), F.col("data.id"))
    return df.groupBy("domain").agg(F.approx_count_distinct(pair, rsd).alias("approx_keys"))


def _fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """128 bits that stand for the values of ``columns``, fields of structs included."""
    fields = [f"{f.name}.{g}" for f in df.schema if f.name in columns and isinstance(f.dataType, T.StructType) for g in f.dataType.names]
    # hashing passes over nulls, so where they are counts as a value
    nulls = F.concat_ws("", *[F.col(c).isNull().cast("int") for c in [*columns, *fields]])
    return F.struct(F.xxhash64(F.lit(1), *columns, nulls).alias("a"), F.xxhash64(F.lit(2), *columns, nulls).alias("b"))


def reused_event_ids(df: DataFrame) -> DataFrame:
    """Event ids carried by at least two different event contents.

    Contents are compared by 128-bit fingerprints. Most ids have one content, so
    the ids whose least and greatest fingerprint differ are found first, and
    distinct values are counted for the rows of these only.
    """
    rows = df.select(
        "event_id",
        _fingerprint(df, ["timestamp", "domain", "event_type", "data"]).alias("_content"),
        _fingerprint(df, ["domain", "event_type", "data.id"]).alias("_entity"),
        F.when(F.col("source_file").isNotNull(), _fingerprint(df, ["source_file"])).alias("_file"),
    )
    reused = rows.groupBy(F.struct("event_id").alias("_id")).agg((F.min("_content") != F.max("_content")).alias("_reused")).where("_reused").select("_id")
    # a struct as the key: null ids equal each other
    return (
        rows.withColumn("_id", F.struct("event_id"))
        .join(reused, "_id", "left_semi")
        .groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_content").alias("contents"),
            F.count_distinct("_entity").alias("entities"),
            F.count_distinct("_file").alias("files"),
        )
    )


def exact_redeliveries(df: DataFrame) -> DataFrame:
    """Event contents delivered more than once, with copies and files."""
    return (
        df.groupBy("event_id", "timestamp", "domain", "event_type", "data")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("received_at").alias("first_received"),
        )
        .where(F.col("copies") > 1)
    )


def late_version_arrivals(df: DataFrame) -> DataFrame:
    """Rows that landed after a newer version of their key had landed.

    A row is late when a row of its key with strictly earlier ``received_at``
    has a strictly later event time. Rows are first reduced to the latest
    event time per (key, arrival instant); the maximum over strictly earlier
    arrivals is then a running total over days and instants, which never
    gathers a hot key's history in one task. The join back is keyed by
    (key, arrival), so a hot key's rows spread over its arrivals.
    """
    keyed = df.select(
        "event_id",
        "domain",
        "event_type",
        F.col("data.id").alias("entity_id"),
        "timestamp",
        "received_at",
        event_time().alias("_t"),
    )
    key = ["domain", "event_type", "entity_id"]
    per_arrival = keyed.groupBy(*key, "received_at").agg(F.max("_t").alias("_m"))
    per_day = per_arrival.withColumn("_day", F.to_date("received_at"))
    newer = running_totals(per_day, key, ["_day"], ["received_at"], {"newer_time": greatest("_m")})
    cond = (
        F.col("k.domain").eqNullSafe(F.col("n.domain"))
        & F.col("k.event_type").eqNullSafe(F.col("n.event_type"))
        & F.col("k.entity_id").eqNullSafe(F.col("n.entity_id"))
        & (F.col("k.received_at") == F.col("n.received_at"))
    )
    return (
        keyed.alias("k")
        .join(newer.alias("n"), cond)
        .where(F.col("k._t").isNotNull() & (F.col("n.newer_time") > F.col("k._t")))
        .select(
            "k.event_id", "k.domain", "k.event_type", "k.entity_id", "k.timestamp", "k.received_at", "n.newer_time"
        )
    )


def invalid_timestamp_events(df: DataFrame) -> DataFrame:
    """Events per (domain, problem) whose time is missing or unreadable."""
    return (
        df.select("domain", timestamp_problem("timestamp").alias("problem"))
        .where(F.col("problem").isNotNull())
        .groupBy("domain", "problem")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def null_key_events(df: DataFrame) -> DataFrame:
    """Per (domain, event_type): rows without an entity id, and how many of
    them have no payload at all."""
    return (
        df.where(F.col("data.id").isNull())
        .groupBy("domain", "event_type")
        .agg(F.count(F.lit(1)).alias("missing_id"), F.count_if(F.col("data").isNull()).alias("missing_data"))
    )


def domain_type_mismatch(df: DataFrame) -> DataFrame:
    """Rows whose domain differs from the prefix of their event type."""
    expected = domain_from_type("event_type")
    return df.select("event_id", "domain", "event_type", expected.alias("expected_domain"), "source_file").where(
        ~F.col("domain").eqNullSafe(F.col("expected_domain"))
    )


def arrival_lag_profile(df: DataFrame, probs=(0.5, 0.95)) -> DataFrame:
    """How long events take to land, per domain.

    Lag = ``received_at`` minus event time, in seconds (negative when an
    event is stamped after its file landed). Per domain (null a group): rows
    with a readable event time, rows stamped after landing, and the lag's
    minimum, exact quantiles (linear interpolation, ``exact_quantiles``,
    which never gathers a domain in one task) and maximum.
    """
    from eventide.operators.reports import exact_quantiles

    lag = (F.timestamp_diff("MICROSECOND", event_time(), F.col("received_at")) / F.lit(1_000_000.0)).alias("value")
    values = df.select("domain", lag).where(F.col("value").isNotNull())
    moments = values.groupBy("domain").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("value") < 0).alias("stamped_after_landing"),
        F.min("value").alias("min_lag_s"),
        F.max("value").alias("max_lag_s"),
    )
    quantiles = exact_quantiles(values, ["domain"], probs)
    names = [f"p{int(round(p * 100))}_lag_s" for p in probs]
    joined = moments.alias("m").join(quantiles.alias("q"), F.col("m.domain").eqNullSafe(F.col("q.domain")), "left")
    return joined.select(
        "m.domain",
        "m.events",
        "m.stamped_after_landing",
        "m.min_lag_s",
        *[F.col(f"q.q{i}").alias(n) for i, n in enumerate(names)],
        "m.max_lag_s",
    )
