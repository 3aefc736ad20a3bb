"""Column expressions over the event envelope.

Every function returns a ``Column`` built from Spark's own functions, so the
work stays inside whole-stage code generation.
"""

from eventide.functions.event_time import (
    TIMESTAMP_PATTERN,
    date_parts,
    event_date,
    event_time,
    iso_timestamp,
    timestamp_problem,
)
from eventide.functions.keys import (
    KEY_NAMES,
    domain_from_type,
    entity_id,
    entity_key,
    event_key,
    version_order,
)

__all__ = [
    "KEY_NAMES",
    "entity_key",
    "TIMESTAMP_PATTERN",
    "date_parts",
    "domain_from_type",
    "entity_id",
    "event_date",
    "event_key",
    "event_time",
    "iso_timestamp",
    "timestamp_problem",
    "version_order",
]
