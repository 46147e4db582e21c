"""Session paths: split a user-day by inactivity gaps and emit the page path
so far on every event.

Within a session repeated consecutive pages count once; the path after an event
is the last ``max_pages`` pages up to it.  So all that later events need to know
is the time of the last event and the last pages of its session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.blocks import fold_in_blocks

HOUR = 3_600_000_000


def walk(state: list | None, times: list[int], pages: list[str], gap: int, most: int) -> tuple[list, list[list[str]]]:
    """The state (last time, last pages) after more events, and the path at each of them."""
    last, path = state or (None, [])
    paths = []
    for time, page in zip(times, pages):
        if last is None or time - last > gap:
            path = []
        if not path or path[-1] != page:
            path = [*path, page][-most:]
        last = time
        paths.append(path)
    return [last, path], paths


def session_paths(
    events: DataFrame,
    gap_seconds: int = 7200,
    max_pages: int = 15,
    page_col: str = "log_type",
    separator: str = " -> ",
) -> DataFrame:
    """(ds, user_id, log_id, event_time, path_sequence) for every event whose
    path holds at least two pages.  ``events`` needs user_id, ds, log_id,
    event_time and the page column; order is event_time, then log_id."""
    gap = gap_seconds * 1_000_000

    def summed(times, ids, pages):
        # One page more than a path holds tells whether the block's first page continues the path before.
        breaks = [k for k in range(1, len(times)) if times[k] - times[k - 1] > gap]
        start = breaks[-1] if breaks else 0
        return [times[0], bool(breaks), walk(None, times[start:], pages[start:], gap, max_pages + 1)[0]]

    def passed(state, summary):
        first, broken, (last, pages) = summary
        if state and not broken and first - state[0] <= gap:
            pages = state[1] + pages[1 if state[1][-1:] == pages[:1] else 0 :]
        return [last, pages[-max_pages:]]

    def folded(state, times, ids, pages):
        paths = walk(state, times, pages, gap, max_pages)[1]
        return [(time, id, separator.join(path)) for time, id, path in zip(times, ids, paths) if len(path) > 1]

    rows = events.select("user_id", "ds", F.unix_micros("event_time").alias("time"), "log_id", F.col(page_col).alias("page"))
    found = fold_in_blocks(
        rows, ["user_id", "ds"], F.floor(F.col("time") / HOUR), ["time", "log_id", "page"], summed, passed, folded, "time long, log_id string, path_sequence string"
    )
    return found.select("ds", "user_id", "log_id", F.timestamp_micros("time").alias("event_time"), "path_sequence")
