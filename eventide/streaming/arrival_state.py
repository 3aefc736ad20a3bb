"""State for flagging late arrivals in a stream.

Used through ``applyInPandasWithState``: Spark hands one group of entities'
rows of a micro-batch to ``flag_late_arrivals`` with that group's state, which
holds three timestamps in microseconds per entity: the last arrival instant
seen, the newest event time seen, and the newest event time seen before that
instant. Arrivals come in landing order, so these three values decide for every
new row whether an earlier-landed version is newer. All entities of a group are
worked on together, as arrays, because a call costs far more than a row. This
module is pickled by value, so executors need only pandas, not this package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of int64 arrays: entity ids in ascending order, then their three timestamps.
STATE_SCHEMA = "entities binary"

#: No timestamp; less than all others.
NONE = np.iinfo("int64").min


def _micros(times: pd.Series) -> np.ndarray:
    return times.to_numpy("datetime64[us]").astype("int64")


def newer_before(ids: np.ndarray, arrived: np.ndarray, times: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the newest event time of its entity among rows that arrived
    at an earlier instant; and the state after these rows, ``known`` being the state before."""
    rows = len(ids)
    seen = np.isin(known[0], ids)
    entity, last, newest, before_last = known[:, seen]
    # the state counts as two earlier rows: one at the last instant, one before it
    ids, arrived, times = (
        np.concatenate(parts) for parts in ((ids, entity, entity), (arrived, last, np.full_like(last, NONE)), (times, newest, before_last))
    )
    order = np.lexsort((arrived, ids))
    ids, arrived, times = ids[order], arrived[order], times[order]
    new_entity = np.append(True, ids[1:] != ids[:-1])
    new_instant = new_entity | np.append(True, arrived[1:] != arrived[:-1])
    so_far = pd.Series(times).groupby(np.cumsum(new_entity)).cummax().to_numpy()
    first = np.maximum.accumulate(np.where(new_instant, np.arange(len(ids)), 0))
    newer = np.where(new_entity[first], NONE, so_far[first - 1])
    end = np.append(new_entity[1:], True)
    after = np.concatenate([known[:, ~seen], np.stack([ids[end], arrived[end], so_far[end], newer[end]])], axis=1)
    in_input_order = np.empty_like(newer)
    in_input_order[order] = newer
    return in_input_order[:rows], after[:, np.argsort(after[0])]


def flag_late_arrivals(key, batches, state):
    rows = pd.concat(list(batches), ignore_index=True)
    known = np.frombuffer(state.get[0], "int64").reshape(4, -1) if state.exists else np.empty((4, 0), "int64")
    times = _micros(rows["_t"])
    newer, known = newer_before(rows["_id"].to_numpy("int64"), _micros(rows["received_at"]), times, known)
    state.update((known.tobytes(),))
    is_late = (times != NONE) & (newer > times)
    late = rows[is_late].copy()
    late["entity_id"] = late["_id"].astype("Int64").mask(late["_group"] < 0)
    late["newer_time"] = newer[is_late].astype("datetime64[us]")
    yield late[["event_id", "domain", "event_type", "entity_id", "timestamp", "received_at", "newer_time"]]
