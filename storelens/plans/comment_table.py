"""The shop's comment table, rebuilt from a snapshot and the log of its changes.

Each change says what one row is from its log position on: its cells, or that it
is gone.  A table that keeps the newest of these per id (``newest_row``) comes to the
same rows in whatever order, and however often, changes reach it.  Deleted rows
stay in it as marks, so that an older change can't bring them back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.session import fresh_dir
from storelens.sinks.keyed import KeyedTable, newest
from storelens.sources.changes import ACCEPTED_OPS, COMMENT_SCHEMA, CORRUPT

CELLS = ["order_id", "user_id", "user_comment", "total_amount", "ds", "ts"]
#: Merges stored rows and changes.
newest_row = newest(["id"], "seq")


def _read(changes: DataFrame) -> DataFrame:
    """Comment envelopes with the row image that counts for their kind, parsed, and its id."""
    env = changes.where(F.col("source.table") == "user_comment")
    image = F.when(F.col("op") == "d", F.col("before")).when(F.col("op").isin(ACCEPTED_OPS), F.col("after"))
    parsed = F.from_json("image", COMMENT_SCHEMA, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    env = env.withColumn("image", image).withColumn("row", parsed)
    is_object = F.col("image").rlike(r"^\s*\{[\s\S]*\}\s*$") & F.col(f"row.{CORRUPT}").isNull()
    whole = F.col("row.id").rlike(r"^-?[0-9]+$")
    return env.withColumn("id", F.when(is_object & whole, F.col("row.id").try_cast("bigint")))


def _state(deleted: Column, cells: dict[str, Column]) -> list[Column]:
    return ["id", "seq", deleted.alias("deleted"), *[cells[c].alias(c) for c in CELLS]]


def comment_states(changes: DataFrame) -> DataFrame:
    """What each change makes of its row: ``id``, ``seq``, ``deleted`` and the cells, null for a deleted row."""
    gone = F.col("op") == "d"
    cells = {c: F.when(~gone, F.col(f"row.{c}")) for c in CELLS}
    cells["ts"] = cells["ts"].try_cast("bigint")
    # The parser writes the number 1.50 as 1.5; the image has all its digits.
    written = F.regexp_extract("image", r'"total_amount"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    cells["total_amount"] = F.when(~gone & (written != ""), written).otherwise(cells["total_amount"])
    return _read(changes).where("id is not null").select(*_state(gone, cells))


def inapplicable_changes(changes: DataFrame) -> DataFrame:
    """Comment envelopes of an unknown kind or without a readable row and id, once each."""
    return _read(changes).where("id is null").select(*changes.columns).dropDuplicates(["seq"])


def comments_of(states: DataFrame) -> DataFrame:
    """The rows that are there."""
    return states.where("not deleted").select("id", *CELLS, "seq")


def current_comments(changes: DataFrame) -> DataFrame:
    """The comment table after all changes."""
    return comments_of(newest_row(comment_states(changes)))


def load_snapshot(
    table: KeyedTable, ranges: Iterable[tuple[int, int]], read: Callable[[int, int], DataFrame], position: Callable[[], int]
) -> None:
    """Copies the source's comment rows into ``table`` while the source goes on changing.

    ``read(low, high)`` returns the source's rows with ``low <= id < high``, and ``position()``
    the last log position whose change such a read is sure to see.  The position is taken
    before each range is read and stored with its rows.  Changes after it win over them, so the
    log may be followed from any position up to the first one taken, before, during
    or after the copy.  Stored rows of the range that are no older than
    the position stay; older ones that the source no longer has are marked as deleted, which
    repairs a table whose log has gaps.  A range that is copied again does no harm,
    so a stopped copy goes on with the range where it stopped."""
    for low, high in ranges:
        at = F.lit(position()).cast("long")
        rows = fresh_dir(table.spark, "snapshot")  # the source is read once
        read(low, high).write.parquet(rows)
        cells = {c: F.col(c).cast("string") for c in CELLS}
        cells["ts"] = F.col("ts").try_cast("bigint")
        found = table.spark.read.parquet(rows).withColumn("seq", at).select(*_state(F.lit(False), cells))
        stored = table.read()
        if stored is not None:
            old = stored.where((F.col("id") >= low) & (F.col("id") < high) & (F.col("seq") < at) & ~F.col("deleted"))
            missing = old.join(found.select("id"), "id", "left_anti").withColumn("seq", at)
            found = found.unionByName(missing.select(*_state(F.lit(True), {c: F.lit(None).cast(old.schema[c].dataType) for c in CELLS})))
        table.upsert(found)
