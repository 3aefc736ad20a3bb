"""Entity keys and version order.

An entity is identified by ``(domain, event_type, data.id)``. Comparison is
exact: case and spaces count, and nulls are equal to each other, so all
events without an id in one (domain, event_type) form a single entity. The
``event_id`` is *not* part of the key: producers reuse ids for unrelated
events and redeliver the same event under the same id.

Versions of an entity are ordered newest first by event time (null lowest),
then event_id, then the payload compared field by field (null lowest), with
the timestamp text as a final tie-breaker so the choice never depends on row
order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.event_time import event_time

# Names under which the entity key is grouped.
KEY_NAMES = ["domain", "event_type", "entity_id"]


def entity_id(data: str = "data") -> Column:
    """The payload's entity id; null when the payload or its id is null."""
    return F.col(f"{data}.id")


def entity_key(data: str = "data") -> list[Column]:
    """Key columns ``domain, event_type, entity_id`` for grouping."""
    return [F.col("domain"), F.col("event_type"), entity_id(data).alias("entity_id")]


def event_key(domain: str | Column = "domain", event_type: str | Column = "event_type") -> Column:
    """Domain immediately followed by event type, null when either is null.

    This is the single text key some producers group by. It merges pairs such
    as ('ab', 'c') and ('a', 'bc'), which is why deduplication here groups by
    the separate columns instead.
    """
    return F.concat(domain, event_type)


def domain_from_type(event_type: str | Column = "event_type") -> Column:
    """Text before the first '-' of an event type, or all of it if none."""
    c = F.col(event_type) if isinstance(event_type, str) else event_type
    return F.substring_index(c, "-", 1)


def version_order(data: str = "data") -> list[Column]:
    """Columns whose greatest value marks the newest version of an entity.

    Compared left to right with nulls lowest; the struct comparison of
    ``data`` follows field order with null fields lowest.
    """
    return [event_time("timestamp"), F.col("event_id"), F.col(data), F.col("timestamp")]
