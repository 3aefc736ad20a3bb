"""Projections and filters over events: domain views and flattened payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_domain(df: DataFrame, domain: str, column: str = "domain") -> DataFrame:
    """Rows whose domain equals ``domain`` exactly (case-sensitive, untrimmed).

    On a table partitioned by domain this becomes a partition filter, so only
    that domain's folders are listed and read.
    """
    return df.where(F.col(column) == F.lit(domain))


def payload_fields(df: DataFrame, struct: str = "data") -> list[str]:
    return [f.name for f in df.schema[struct].dataType.fields]


def select_payload(df: DataFrame, keep: Sequence[str], struct: str = "data") -> DataFrame:
    """Chosen envelope columns, then every payload field as a column."""
    return df.select(*[F.col(c) for c in keep], *[F.col(f"{struct}.{f}").alias(f) for f in payload_fields(df, struct)])


def flatten_payload(df: DataFrame, struct: str = "data") -> DataFrame:
    """Every column except the payload, then the payload's fields.

    Refuses payload fields whose names clash with envelope columns, since the
    flat view would otherwise hold two columns of one name.
    """
    fields = payload_fields(df, struct)
    rest = [c for c in df.columns if c != struct]
    clash = sorted(set(fields) & set(rest))
    if clash:
        raise ValueError(f"payload fields clash with envelope columns: {clash}")
    return df.select(*[F.col(c) for c in rest], *[F.col(f"{struct}.{f}").alias(f) for f in fields])
