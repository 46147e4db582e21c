"""Session paths of a stream of page events, with state per day and part of its users.

Handing a group to Python costs far more than an event does, so the users of a
part share their group and state."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storelens import BUSINESS_TZ

#: Parts that the users of a day are divided into.
PARTS = 64
#: Events that the watermark hasn't passed, and the last pages of each user's session: those have
#: the session's last time and, as their step, their place in the path; events have a later step.
EVENTS = pa.schema({"user_id": pa.string(), "step": pa.int32(), "time": pa.int64(), "log_id": pa.string(), "log_type": pa.string()})


def _packed(events: pa.Table) -> bytes:
    """A table as one value of the state: far cheaper to hand over than a list for each column."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, events.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(events)
    return out.getvalue().to_pybytes()


def _walk(events: pa.Table, gap: int, max_pages: int, separator: str) -> tuple[pd.DataFrame, pa.Table]:
    """The paths at each event, and the last pages of each user's session; as ``operators.sessions.walk``, for many users at once."""
    # The order of the batch job: time, then id, a missing one first.
    order = [(c, "ascending") for c in ("user_id", "step", "time", "log_id", "log_type")]
    events = events.take(pc.sort_indices(events, sort_keys=order, null_placement="at_start")).combine_chunks()
    user, page = (events[c].chunk(0).dictionary_encode().indices.to_numpy() for c in ("user_id", "log_type"))
    times = events["time"].to_numpy()
    starts, changes = np.ones(len(times), bool), np.ones(len(times), bool)
    starts[1:] = (user[1:] != user[:-1]) | (np.diff(times) > gap)
    changes[1:] = starts[1:] | (page[1:] != page[:-1])
    # Each event's path goes from page ``first`` to page ``last`` of those that differ from the one before.
    last = np.cumsum(changes) - 1
    first = np.maximum(np.maximum.accumulate(np.where(starts, last, 0)), last - max_pages + 1)
    pages = events["log_type"].filter(pa.array(changes))
    names = pages.to_pylist()
    paths = pa.array([separator.join(names[a : b + 1]) for b, a in enumerate(first[changes].tolist())], pa.string())
    shown = np.flatnonzero((events["step"].to_numpy() == max_pages) & (last > first))
    found = pd.DataFrame({c: events[c].take(shown).to_pandas() for c in ("user_id", "log_id")} | {"path_sequence": paths.take(last[shown]).to_pandas()})
    ends = np.flatnonzero(np.append(user[1:] != user[:-1], True))
    lengths = (last - first + 1)[ends]
    steps = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    of = np.repeat(ends, lengths)
    left = [events["user_id"].take(of), pa.array(steps, pa.int32()), times[of], pa.nulls(len(of), pa.string()), pages.take(first[of] + steps)]
    return found, pa.table(left, schema=EVENTS)


def session_paths_as_they_close(
    events: DataFrame, lateness_seconds: float, gap_seconds: int = 7200, max_pages: int = 15, separator: str = " -> ", tz: str = BUSINESS_TZ
) -> DataFrame:
    """(user_id, ds, log_id, path_sequence) of page events, each user's in their order of time.

    An event waits until the watermark passes it, so that earlier ones can still
    come.  A day's state is removed once the day is over for the watermark."""
    gap = gap_seconds * 1_000_000

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ds = key[0]
        known = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        new = [pa.Table.from_pandas(frame.assign(step=max_pages), EVENTS, preserve_index=False) for frame in frames]
        events = pa.concat_tables([*known, *new]) if known or new else EVENTS.empty_table()
        watermark = state.getCurrentWatermarkMs()
        passed = pc.less_equal(events["time"], watermark * 1000)
        ready, waiting = events.filter(passed), events.filter(pc.invert(passed))
        if pc.any(pc.equal(ready["step"], max_pages)).as_py():
            found, ready = _walk(ready, gap, max_pages, separator)
            yield found.assign(ds=ds)[["user_id", "ds", "log_id", "path_sequence"]]
        over = int(datetime.combine(ds + timedelta(days=1), time(), ZoneInfo(tz)).timestamp() * 1000)
        if len(waiting) or watermark < over:
            state.update((_packed(pa.concat_tables([ready, waiting])),))
            state.setTimeoutTimestamp(pc.min(waiting["time"]).as_py() // 1000 + 1 if len(waiting) else over)
        elif state.exists:
            state.remove()

    timed = events.withWatermark("event_time", f"{int(lateness_seconds * 1000)} milliseconds")
    part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).alias("part")
    timed = timed.select("ds", part, "user_id", "log_id", "log_type", "event_time", F.unix_micros("event_time").alias("time"))
    return timed.groupBy("ds", "part").applyInPandasWithState(
        run, "user_id string, ds date, log_id string, path_sequence string", "events binary", "append", GroupStateTimeout.EventTimeTimeout
    )
