"""Shards of nearly equal size that keep equal texts together."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved

#: Equal texts share one of this many ordered groups, the atoms of the partition.
GROUP_BITS = 16
#: Documents that one task numbers at most; larger groups are numbered in parts.
PART_ROWS = 50_000


def capacity(sizes: np.ndarray, shards: int) -> int:
    """The least that the largest of ``shards`` runs of ordered groups can hold, by binary search."""
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))

    def fits(most: int) -> bool:
        at = 0
        for _ in range(shards):
            at = int(np.searchsorted(total, total[at] + most, "right")) - 1
        return at == len(sizes)

    low, high = max(int(sizes.max(initial=0)), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut ordered groups into ``shards`` runs whose largest total is least.

    A group beyond an even share gets a run of its own if the largest total allows
    it, and the other runs share what lies on its two sides.  Else each cut lies as
    near as it may to an even share.  Returns ``shards + 1`` bounds; runs may be empty.
    """
    total = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    n, low = len(sizes), capacity(sizes, shards)
    if shards > 1 and n > 1 and sizes.max() * shards > total[-1]:
        at = int(sizes.argmax())
        sides = sizes[:at], sizes[at + 1 :]
        # A side without groups takes no run, any other at least one.
        ways = [k for k in range(shards) if (k > 0) == (at > 0) and (k < shards - 1) == (at < n - 1)]
        largest = {k: max(capacity(s, m) if m else 0 for s, m in zip(sides, (k, shards - 1 - k))) for k in ways}
        k = min(largest, key=largest.get, default=None)
        if k is not None and largest[k] <= low:
            before = cuts(sides[0], k) if k else np.array([0])
            behind = cuts(sides[1], shards - 1 - k) if k < shards - 1 else np.array([0])
            return np.concatenate((before, behind + at + 1))
    first = [n]  # the earliest place of each cut that leaves the rest feasible
    for _ in range(shards):
        first.append(int(np.searchsorted(total, total[first[-1]] - low, "left")))
    first, out = first[::-1], [0]
    for k in range(1, shards):
        reach = int(np.searchsorted(total, total[out[-1]] + low, "right")) - 1
        even = total[-1] * k / shards
        near = int(np.searchsorted(total, even))
        near -= int(near > 0 and even - total[near - 1] <= total[min(near, n)] - even)
        out.append(min(max(near, first[k], out[-1]), reach))
    return np.array([*out, n])


def shard(documents: DataFrame, shards: int, id: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """One row per document: id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``overhead``.  Shards are contiguous
    in the order of a hash of the text, equal texts are never parted, and slots
    number the rows of a shard from 0 without gaps.  A null text counts as an
    empty one.  An empty table gives no rows; repeated rows each take a slot.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = saved(
        documents.select(
            F.col(id).alias("doc"),
            (F.octet_length(whole) + overhead).cast("long").alias("size"),
            F.crc32(whole.cast("binary")).alias("crc"),
            F.shiftrightunsigned(F.xxhash64(whole), 64 - GROUP_BITS).cast("int").alias("part"),
        ),
        "sizes",
    )
    groups = rows.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("n")).toPandas().sort_values("part")
    bounds = cuts(groups["size"].to_numpy(np.int64), shards)
    groups["shard"] = np.repeat(np.arange(shards), np.diff(bounds)).astype(np.int32)
    groups["first"] = groups.groupby("shard")["n"].cumsum() - groups["n"]
    groups["parts"] = -(-groups["n"] // PART_ROWS)
    plan = rows.sparkSession.createDataFrame(groups[["part", "shard", "first", "parts"]], "part int, shard int, first long, parts long")
    placed = rows.join(F.broadcast(plan), "part").withColumn("sub", F.pmod(F.xxhash64("doc", F.lit(1)), F.col("parts")))
    # Parts of a large group follow one another.
    before = placed.where("parts > 1").groupBy("part", "sub").count().selectExpr(
        "part", "sub", "coalesce(sum(count) over (partition by part order by sub rows between unbounded preceding and 1 preceding), 0) as before"
    )
    numbered = placed.selectExpr("*", "row_number() over (partition by part, sub order by doc) - 1 as at")
    numbered = numbered.join(before, ["part", "sub"], "left")
    return numbered.select(
        F.col("doc").alias(id), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("first") + F.coalesce("before", F.lit(0)) + F.col("at")).cast("long").alias("slot"),
    )
