"""Running totals over the rows of a key that no single task has to hold.

A window partitioned by a key alone sorts all rows of a busy key in one task.
Here the key's rows are cut into buckets that follow each other in the order,
such as days, then seconds of a day. A window runs within each bucket; what
earlier buckets add comes from windows over the buckets' totals, level by
level, so each sort sees one bucket's rows or one level's totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Total:
    """A value to total: the column, how to aggregate it, how to join two
    totals (nulls left out), and the total of no rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    start: Column


def summed(value: str | Column) -> Total:
    return Total(F.col(value) if isinstance(value, str) else value, F.sum, lambda a, b: a + b, F.lit(0))


def greatest(value: str | Column) -> Total:
    return Total(F.col(value) if isinstance(value, str) else value, F.max, F.greatest, F.lit(None))


def _joined(a: Column, b: Column, total: Total) -> Column:
    return total.combine(F.coalesce(a, total.start), F.coalesce(b, total.start))


def _sorts(names: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(n) if descending else F.asc(n) for n in names]


def _before_buckets(buckets: DataFrame, keys: list[str], levels: list[str], totals: dict[str, Total], descending: bool) -> DataFrame:
    """One row per bucket: keys, levels, and under each total's name the total of the key's earlier buckets."""
    outer = [*keys, *levels[:-1]]
    earlier = Window.partitionBy(*outer).orderBy(*_sorts(levels[-1:], descending)).rowsBetween(Window.unboundedPreceding, -1)
    here = buckets.select(*keys, *levels, *[t.aggregate(F.col(n)).over(earlier).alias(n) for n, t in totals.items()])
    if len(levels) == 1:
        return here
    wider = buckets.groupBy(*outer).agg(*[t.aggregate(F.col(n)).alias(n) for n, t in totals.items()])
    before = _before_buckets(wider, keys, levels[:-1], totals, descending)
    before = before.select(F.struct(*outer).alias("_outer"), *[F.col(n).alias(f"_before_{n}") for n in totals])
    both = here.withColumn("_outer", F.struct(*outer)).join(before, "_outer")
    return both.select(*keys, *levels, *[_joined(F.col(n), F.col(f"_before_{n}"), t).alias(n) for n, t in totals.items()])


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Total],
    descending: bool = False,
    inclusive: bool = False,
) -> DataFrame:
    """``df`` plus one column per entry of ``totals``: the total over the rows
    of the same key that come earlier, and over the row itself if ``inclusive``.

    Rows are ordered by ``levels``, then ``order``, all ascending with nulls
    first or all descending with nulls last. ``levels`` are one or more
    columns of few rows each; together with ``order`` they should leave no
    ties, as tied rows come in any order. Null keys equal each other.
    """
    keys, levels = list(keys), list(levels)
    bucket = [*keys, *levels]
    named = {n: F.col(f"_value_{n}") for n in totals}
    valued = df.select("*", *[t.value.alias(f"_value_{n}") for n, t in totals.items()])
    sizes = valued.groupBy(*bucket).agg(*[t.aggregate(named[n]).alias(n) for n, t in totals.items()])
    before = _before_buckets(sizes, keys, levels, totals, descending)
    before = before.select(F.struct(*bucket).alias("_bucket"), *[F.col(n).alias(f"_before_{n}") for n in totals])
    # a struct as the key: nulls inside it equal each other
    within = Window.partitionBy("_bucket").orderBy(*_sorts(order, descending)).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    inside = valued.withColumn("_bucket", F.struct(*bucket)).select("*", *[t.aggregate(named[n]).over(within).alias(f"_within_{n}") for n, t in totals.items()])
    found = inside.join(before, "_bucket")
    return found.select(*df.columns, *[_joined(F.col(f"_within_{n}"), F.col(f"_before_{n}"), t).alias(n) for n, t in totals.items()])
