"""Keep the newest version of each entity, and the rows that loses.

``keep_latest`` is the core operator of event curation. It is written as a
grouped ``max`` over a struct whose leading fields are the version order and
whose last field is the whole row: Spark combines it map-side, so each map
task ships at most one row per key, and a hot key that holds a large share
of all rows never gathers in one task.

``superseded`` is the input minus one copy of each kept row, computed with
``exceptAll``; that groups by the full row content, not by the entity key,
so it spreads a hot entity's versions over all reducers as well.

``rank_versions`` numbers every version of a key. A plain window would sort
all versions of a hot key in one task, so the numbers are running totals over
days, seconds and event ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.event_time import event_time
from eventide.functions.keys import entity_key, version_order
from eventide.operators.prefix_sums import running_totals, summed

#: Copies of one row that are numbered at a time.
COPIES = 100_000


def _keys(keys: Sequence[Column] | None) -> list[Column]:
    return list(keys) if keys is not None else entity_key()


def _order(order: Sequence[Column] | None) -> list[Column]:
    return list(order) if order is not None else version_order()


# Default dedup spec: key and newest-first order, where a name stands for an
# input column carried as is and a Column is computed. The id comes first, as rows are
# sorted by the key and few share an id, while most share their domain and type.
def default_keys() -> list:
    return [F.col("data.id"), "event_type", "domain"]


def default_order() -> list:
    return [event_time("timestamp"), "event_id", "data", "timestamp"]


def keep_latest(
    df: DataFrame,
    keys: Sequence[Column | str] | None = None,
    order: Sequence[Column | str] | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` values are greatest.

    ``order`` items compare left to right with nulls lowest; every remaining
    column breaks ties after them, so the result never depends on row
    order. Keys and order items given as column names are carried once:
    the aggregation buffer holds the order values, then the other columns,
    and key columns come from the grouping itself, so no column crosses the
    shuffle twice. The output has exactly the input's columns, plus the
    key's row count named ``count_as`` when given.
    """
    keys = list(keys) if keys is not None else default_keys()
    order = list(order) if order is not None else default_order()
    cols = df.columns
    key_names = [k for k in keys if isinstance(k, str)]
    order_names = [o for o in order if isinstance(o, str)]
    carried = [c for c in cols if c not in key_names and c not in order_names]
    fields = [F.col(o).alias(o) if isinstance(o, str) else o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carried]
    best = F.max(F.struct(*fields)).alias("_best")
    extra = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    group = [F.col(k).alias(k) if isinstance(k, str) else k.alias(f"_k{i}") for i, k in enumerate(keys)]
    grouped = df.groupBy(*group).agg(best, *extra)
    out = [F.col(c) if c in key_names else F.col(f"_best.{c}").alias(c) for c in cols]
    return grouped.select(*out, *([count_as] if count_as else []))


def superseded(
    df: DataFrame,
    keys: Sequence[Column] | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Every row except one copy of each key's kept row.

    Older versions and extra copies of the kept row stay here, so kept plus
    superseded rows equal the input as a multiset.
    """
    return df.exceptAll(keep_latest(df, keys, order))


def superseded_counts(df: DataFrame, by: Sequence[str], keys: Sequence[Column] | None = None) -> DataFrame:
    """Number of superseded rows per ``by`` group, without choosing winners.

    A key with n rows supersedes n - 1 of them whichever row wins, so this is
    two combinable aggregations: rows per key, then (rows - 1) per group.
    Groups without superseded rows are dropped. ``by`` must be part of the key.
    """
    keys = _keys(keys)
    names = [f"_k{i}" for i in range(len(keys))]
    per_key = df.groupBy(*[k.alias(n) for k, n in zip(keys, names)]).agg(F.count(F.lit(1)).alias("_n"))
    key_of = {k: n for k, n in zip(["domain", "event_type", "entity_id"], names)}
    return (
        per_key.groupBy(*[F.col(key_of.get(b, b)).alias(b) for b in by])
        .agg(F.sum(F.col("_n") - 1).alias("count"))
        .where(F.col("count") > 0)
    )


def rank_versions(
    df: DataFrame,
    keys: Sequence[Column] | None = None,
    order: Sequence[Column] | None = None,
    name: str = "row_number",
) -> DataFrame:
    """Number each key's rows 1, 2, ... newest first, without gaps.

    Rows equal in every column take consecutive numbers; they are counted
    first and numbered together. No task sorts all rows of a busy key: the
    rows before a day, before a second of the day and before the first
    characters of an event id are running totals (``running_totals``).
    """
    cols = df.columns
    keys = {f"_k{i}": c for i, c in enumerate(_keys(keys))}
    by_time = order is None
    order = {f"_o{i}": c for i, c in enumerate(_order(order))}
    distinct = df.groupBy(*cols).agg(F.count("*").alias("_n")).withColumns(keys | order)
    levels = {"_day": F.to_date("_o0"), "_time": F.col("_o0"), "_part": F.substring("_o1", 1, 2)} if by_time else {"_first": F.col("_o0")}
    before = running_totals(distinct.withColumns(levels), list(keys), list(levels), [*order, *cols], {"_before": summed("_n")}, descending=True)
    # very many copies of one row never become one array
    blocks = before.select(*cols, "_n", "_before", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES).cast("long"))).alias("_from"))
    numbers = F.sequence(F.col("_from") + 1, F.least(F.col("_from") + COPIES, "_n"))
    return blocks.select(*cols, "_before", F.explode(numbers).alias("_place")).select(*cols, (F.col("_before") + F.col("_place")).cast("int").alias(name))
