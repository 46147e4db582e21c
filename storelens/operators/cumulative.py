"""Day-to-date (cumulative) windows without copying rows into every window.

A day is cut into ``marks`` slices of ``step`` minutes (144 for 10
minutes).  The window ending at mark ``j`` (1..marks) holds the day's rows
whose time is strictly before ``midnight + j*step``; a row in slice ``k``
therefore belongs to windows ``j >= k + 1``.

Totals are built from per-slice sums with a running sum over at most
``marks`` rows per day.  Top-n per window uses *segments*: a key's running
total after its change in slice ``k`` holds for marks ``k+1`` up to its next
change.  Each segment is assigned to the O(log marks) dyadic blocks that
exactly cover its mark range; only the best ``n`` segments per (day, block)
survive, and a mark's winners are among the survivors of the blocks on its
path.  The result is exact for any sign of amounts, and the work after the
first aggregation is bounded per day by ``n * marks * log(marks)`` rows, no
matter how many rows or keys a day holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens import BUSINESS_TZ
from storelens.functions.times import local_clock, local_date, local_midnight


def marks_per_day(step_minutes: int) -> int:
    if (24 * 60) % step_minutes:
        raise ValueError("step must divide a day")
    return 24 * 60 // step_minutes


def with_slice(df: DataFrame, time_col: str = "event_time", step_minutes: int = 10, tz: str = BUSINESS_TZ) -> DataFrame:
    """Adds ``ds`` (local day) and ``slice`` (0-based step index within the day)."""
    clock = local_clock(time_col, tz)
    seconds = F.hour(clock) * 3600 + F.minute(clock) * 60 + F.second(clock)
    return df.withColumn("ds", local_date(time_col, tz)).withColumn(
        "slice", F.floor(seconds / (step_minutes * 60)).cast("int")
    )


def _mark_end(ds: Column, mark: Column, step_minutes: int, tz: str) -> Column:
    return F.timestamp_seconds(F.unix_seconds(local_midnight(ds, tz)) + mark * (step_minutes * 60))


def cumulative_totals(
    sliced: DataFrame, amount_col: str, step_minutes: int = 10, tz: str = BUSINESS_TZ
) -> DataFrame:
    """(ds, mark, window_start, window_end, total): one row per mark from the
    first mark after the day's first row through the day's end."""
    marks = marks_per_day(step_minutes)
    per_slice = sliced.groupBy("ds", "slice").agg(F.sum(amount_col).alias("slice_total"))
    first = per_slice.groupBy("ds").agg(F.min("slice").alias("first_slice"))
    grid = first.select(
        "ds", F.explode(F.sequence(F.col("first_slice") + 1, F.lit(marks))).alias("mark")
    )
    joined = grid.join(
        per_slice.withColumn("mark", F.col("slice") + 1).drop("slice"), ["ds", "mark"], "left"
    )
    running = Window.partitionBy("ds").orderBy("mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "ds",
        "mark",
        local_midnight("ds", tz).alias("window_start"),
        _mark_end(F.col("ds"), F.col("mark"), step_minutes, tz).alias("window_end"),
        F.sum("slice_total").over(running).alias("total"),
    )


def _dyadic_cover(lo: Column, hi: Column, levels: int) -> Column:
    """Array of (level, idx) blocks exactly covering marks [lo, hi] (0-based),
    built like a bottom-up segment tree walk."""
    empty = F.array().cast("array<struct<level:int,idx:int>>")
    init = F.struct(lo.cast("int").alias("lo"), (hi + 1).cast("int").alias("hi"), empty.alias("out"))

    def step(acc, lvl):
        a_lo, a_hi, out = acc["lo"], acc["hi"], acc["out"]
        take_lo = (a_lo < a_hi) & (a_lo % 2 == 1)
        out1 = F.when(take_lo, F.array_append(out, F.struct(lvl.alias("level"), a_lo.alias("idx")))).otherwise(out)
        lo1 = F.when(take_lo, a_lo + 1).otherwise(a_lo)
        take_hi = (lo1 < a_hi) & (a_hi % 2 == 1)
        out2 = F.when(take_hi, F.array_append(out1, F.struct(lvl.alias("level"), (a_hi - 1).alias("idx")))).otherwise(out1)
        hi1 = F.when(take_hi, a_hi - 1).otherwise(a_hi)
        return F.struct(F.shiftright(lo1, 1).alias("lo"), F.shiftright(hi1, 1).alias("hi"), out2.alias("out"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(levels)), init, step, lambda acc: acc["out"])


def cumulative_top(
    sliced: DataFrame,
    key_cols: Sequence[str],
    amount_col: str,
    n: int = 5,
    step_minutes: int = 10,
    tz: str = BUSINESS_TZ,
) -> DataFrame:
    """(ds, mark, window_end, rank, *keys, amount): the ``n`` keys with the
    largest day-to-date sums at every mark, ties by keys ascending.

    Marks are reported from the first mark after the day's first row (the
    first non-empty window) through the day's end.
    """
    marks = marks_per_day(step_minutes)
    levels = max(1, (marks - 1).bit_length())
    keys = list(key_cols)
    per_key_slice = sliced.groupBy("ds", *keys, "slice").agg(F.sum(amount_col).alias("delta"))
    by_key = Window.partitionBy("ds", *keys).orderBy("slice")
    segments = (
        per_key_slice.withColumn("amount", F.sum("delta").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_slice", F.lead("slice").over(by_key))
        # 0-based mark index m covers window end (m+1)*step; a change in slice k
        # holds from mark index k up to the mark index before the next change.
        .withColumn("lo", F.col("slice"))
        .withColumn("hi", F.coalesce(F.col("next_slice") - 1, F.lit(marks - 1)))
        .drop("delta", "next_slice")
    )
    order = [F.col("amount").desc()] + [F.col(k).asc() for k in keys]
    blocks = segments.select("*", F.explode(_dyadic_cover(F.col("lo"), F.col("hi"), levels)).alias("blk")).select(
        "ds", *keys, "amount", F.col("blk.level").alias("level"), F.col("blk.idx").alias("idx")
    )
    best_per_block = blocks.withColumn(
        "r", F.row_number().over(Window.partitionBy("ds", "level", "idx").orderBy(*order))
    ).where(F.col("r") <= n)
    width = F.expr("shiftleft(1, level)")
    expanded = best_per_block.select(
        "ds",
        *keys,
        "amount",
        F.explode(
            F.sequence(F.col("idx") * width, F.least(F.col("idx") * width + width - 1, F.lit(marks - 1)))
        ).alias("m"),
    ).where(F.col("m") <= marks - 1)
    # Every segment starts at or after its day's first slice, so marks before
    # the first non-empty window never appear.
    ranked = expanded.withColumn("rank", F.row_number().over(Window.partitionBy("ds", "m").orderBy(*order))).where(
        F.col("rank") <= n
    )
    return ranked.select(
        "ds",
        (F.col("m") + 1).alias("mark"),
        _mark_end(F.col("ds"), F.col("m") + 1, step_minutes, tz).alias("window_end"),
        F.col("rank").cast("int").alias("rank"),
        *keys,
        "amount",
    )
