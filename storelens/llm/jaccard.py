"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join finds every pair of texts at or above the threshold without comparing
all pairs.  Each text lists its shingles from rare to frequent and indexes only a
prefix of that list.  Rare shingles are indexed alone; frequent ones, which many
unrelated texts share, only in combinations of two, for which the prefix is
extended.  Texts that meet under an index entry are then verified on their whole
sets.

Large groups of copies never become all pairs: everybody in an entry is first
verified against one member, and only documents that this leaves in different
groups are paired further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.components import components
from storelens.llm.tables import saved, shuffle_width, small_side
from storelens.llm.words import chunks, mixed, shingle_sets

#: Counters of the shingle frequency table; its size is fixed, whatever the input.
COUNTER_BITS = 22
BLOCK_BITS = 16
OFTEN = 100
#: Bits of the fixed-size filter that picks the texts whose sets are needed.
FILTER_BITS = 26


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.75, shingle: int = 5) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Words are parted by white space, with A-Z lower-cased.  Two documents link when
    their sets of ``shingle``-word shingles have a Jaccard similarity of at least
    ``similarity``; a shorter text has its whole word sequence as its one shingle.
    ``component_id`` is the smallest id that links lead to.  A null, empty or blank
    text has no shingles, links with nothing and is its own component.  Repeated
    rows stay; other columns are not read.  Ids are integers; a document with a null
    id is compared like any other but can't name a component, so ``component_id`` is
    null where no linked document has an id.
    """
    docs = documents.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    read = saved(hashed.mapInArrow(_describe(shingle), "doc long, hash long, n long, node long, block int, counts binary"), "texts")
    nodes = read.where("block is null").select("doc", "hash", "n", "node")
    classes = _frequency_classes(read.where("block is not null"))

    width = shuffle_width(docs.sparkSession)
    entries = docs.mapInArrow(_index(shingle, similarity, classes, width), "part int, entries binary, nodes binary")
    members = saved(entries.repartition(width, "part").mapInArrow(_meet, "entry long, node long, n int"), "members")
    members = saved(members.join(members.groupBy("node").agg(F.count("*").alias("weight")), "node"), "members")

    # One text stands for all that have its set.
    named = saved(nodes.where("n > 0").groupBy("node").agg(F.min("hash").alias("hash")), "names")

    def described(some: DataFrame, column: str) -> DataFrame:
        """The profiles or the items of the given sets, read from the texts again."""
        wanted = _filter(some.join(named, "node").select("hash"))
        sets = hashed.select("hash", "text").mapInArrow(_sets(shingle, wanted, column), f"node long, {column} binary")
        return saved(sets.join(some, "node", "left_semi").dropDuplicates(["node"]), column)

    profiles = described(members.select("node").distinct(), "profile")

    # The member that most entries have is the likeliest to resemble the others.
    hubs = members.groupBy("entry").agg(F.max_by("node", F.struct("weight", "node")).alias("hub"))
    members = saved(members.join(hubs, "entry"), "members")
    first = members.where("node <> hub").select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b"))
    links = _verified(first.distinct(), profiles, described, similarity)
    groups = components(links)
    placed = members.where("n > 2").join(groups, "node", "left").select("hub", "entry", "node", F.coalesce("root", "node").alias("root"))
    apart = placed.groupBy("entry").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("entry")
    placed = saved(placed.join(apart, "entry"), "apart")
    more = _verified(_paired(placed, profiles, width, similarity), profiles, described, similarity)
    if not more.isEmpty():
        groups = components(links.unionAll(more))

    placed = saved(nodes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "placed")
    least = placed.where("n > 0").groupBy("root").agg(F.min("doc").alias("least"))
    return placed.join(least, "root", "left").select(
        F.col("doc").alias(id),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id"),
    )


def _node(found: np.ndarray) -> int:
    """Names a set of shingles by its content."""
    return int(mixed(found.sum(keepdims=True) ^ mixed(found + np.uint64(len(found))).sum(keepdims=True))[0].astype(np.int64))


def _new_sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every distinct non-empty set of this partition once."""
    seen = set()
    for batch in chunks(batches):
        for found in shingle_sets(batch.column("text"), shingle):
            if len(found) and (node := _node(found)) not in seen:
                seen.add(node)
                yield node, found


def _describe(shingle: int):
    def run(batches):
        counts, waiting, seen = np.zeros(1 << COUNTER_BITS, np.uint32), [], set()

        def add():
            np.add(counts, np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32), out=counts)
            waiting.clear()

        for batch in chunks(batches):
            n, nodes = [], []
            for found in shingle_sets(batch.column("text"), shingle):
                n.append(len(found))
                nodes.append(_node(found) if len(found) else 0)
                if len(found) and nodes[-1] not in seen:
                    seen.add(nodes[-1])
                    waiting.append((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64))
            if sum(map(len, waiting)) > len(counts):
                add()
            none = pa.nulls(len(n), pa.int32())
            yield pa.record_batch([batch.column("doc"), batch.column("hash"), pa.array(n, pa.int64()), pa.array(nodes, pa.int64()), none, pa.nulls(len(n), pa.binary())], ["doc", "hash", "n", "node", "block", "counts"])
        if waiting:
            add()
        pack = zstandard.ZstdCompressor(level=1)
        for k, part in enumerate(counts.reshape(-1, 1 << BLOCK_BITS)):
            if part.any():
                part = part.astype(np.min_scalar_type(part.max()))
                none = pa.nulls(1, pa.int64())
                yield pa.record_batch([none, none, none, none, pa.array([k], pa.int32()), pa.array([pack.compress(part.tobytes())], pa.binary())], ["doc", "hash", "n", "node", "block", "counts"])

    return run


def _frequency_classes(blocks: DataFrame):
    """A class for every counter, rising with its count; frequent shingles have ``OFTEN`` or more.

    Spark adds up the partitions' counters; the table that reaches the tasks has
    a fixed size of ``2 ** COUNTER_BITS`` bytes.
    """

    def add(batches):
        total = {}
        for batch in batches:
            for k, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                part = zstandard.ZstdDecompressor().decompress(packed)
                part = np.frombuffer(part, f"u{len(part) >> BLOCK_BITS}")
                total[k] = total[k] + part if k in total else part.astype(np.int64)
        for k, part in total.items():
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([part.tobytes()], pa.binary())], ["block", "counts"])

    spark = blocks.sparkSession
    parts = 1 << (COUNTER_BITS - BLOCK_BITS)
    summed = blocks.select("block", "counts").repartition(min(parts, shuffle_width(spark)), "block").mapInArrow(add, "block int, counts binary")
    mean = 0.0
    classes = np.zeros(1 << COUNTER_BITS, np.uint8)
    total = saved(summed, "frequencies")
    for row in total.select("counts").toLocalIterator():
        mean += float(np.frombuffer(row[0], np.int64).sum()) / len(classes)
    spread = max(mean, 1.0) ** 0.5
    for k, counts in total.toLocalIterator():
        # Counters hold about ``mean`` rare shingles each; half deviations from that order the rare ones.
        over = (np.frombuffer(counts, np.int64) - mean) / spread
        often = OFTEN + np.log2(np.maximum(over / 8, 1))
        classes[k << BLOCK_BITS : (k + 1) << BLOCK_BITS] = np.where(over > 8 + 8 / spread, often, np.clip(2 * over + 20, 0, OFTEN - 1))
    return spark.sparkContext.broadcast(classes)


def _signatures(found: np.ndarray, classes: np.ndarray, similarity: float) -> np.ndarray:
    """Index entries of one set.

    A linked set shares at least ``similarity`` of these n shingles, so in any
    common order the first n - shared + 1 of both have one in common, and with k
    more than that, k more.  Sets that fill this prefix with rare shingles index
    those alone.  Others also index pairs of frequent ones: these are dealt into k
    groups, so that of 1 + k common ones two fall into one group.  k follows the
    size class; linked sets are at most one class apart, so each takes two.
    """
    n = len(found)
    prefix = n - int(np.ceil(similarity * n - 1e-9)) + 1
    kind = classes[found >> np.uint64(64 - COUNTER_BITS)]
    order = np.argsort(kind, kind="stable")
    found, kind = found[order], kind[order]
    rare = found[kind < OFTEN]
    if len(rare) >= prefix:
        return rare[:prefix]
    often = found[len(rare) :]
    out, size = [rare], int(np.floor(np.log(n) / -np.log(similarity) + 1e-9))
    for step in (size, size + 1):
        groups = max(1, int(similarity**-step / 4))
        used = often[: max(0, prefix + groups - len(rare))]
        group = used % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        used, group = used[order], group[order]
        for apart in range(1, len(used)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            a, b = used[:-apart][same], used[apart:][same]
            out.append(mixed(np.minimum(a, b) * np.uint64(3) + mixed(np.maximum(a, b) + np.uint64(step))))
    return np.concatenate(out)


def _index(shingle: int, similarity: float, classes, width: int):
    def run(batches):
        def dealt():
            entries, nodes = np.concatenate([x for x, _ in kept]), np.repeat(np.array([x for _, x in kept], np.int64), [len(x) for x, _ in kept])
            part = (entries >> np.uint64(40)) % np.uint64(width)
            order = np.argsort(part, kind="stable")
            entries, nodes, part = entries[order], nodes[order], part[order]
            at = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
            cut = lambda x: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            return pa.record_batch([pa.array(part[at[:-1]].astype(np.int32)), cut(entries), cut(nodes)], ["part", "entries", "nodes"])

        kept, n = [], 0
        for node, found in _new_sets(batches, shingle):
            kept.append((_signatures(found, classes.value, similarity), node))
            n += len(kept[-1][0])
            if n > 1 << 20:
                yield dealt()
                kept, n = [], 0
        if kept:
            yield dealt()

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share an index entry; entries with the same members are given once."""
    entries, nodes = [], []
    for batch in batches:
        entries += [np.frombuffer(x, np.uint64) for x in batch.column("entries").to_pylist()]
        nodes += [np.frombuffer(x, np.int64) for x in batch.column("nodes").to_pylist()]
    if not entries:
        return
    entries, nodes = np.concatenate(entries), np.concatenate(nodes)
    order = np.argsort(entries, kind="stable")
    entries = entries[order]
    shared = np.zeros(len(entries), bool)
    same = entries[1:] == entries[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    entries, nodes = entries[shared], nodes[order][shared]
    order = np.lexsort((nodes, entries))
    entries, nodes = entries[order], nodes[order]
    new = np.ones(len(entries), bool)
    new[1:] = (entries[1:] != entries[:-1]) | (nodes[1:] != nodes[:-1])
    entries, nodes = entries[new], nodes[new]
    if not len(entries):
        return
    at = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
    n = np.diff(np.append(at, len(entries)))
    name = np.add.reduceat(mixed(nodes.view(np.uint64)), at) + n.astype(np.uint64)
    _, once = np.unique(name, return_index=True)
    pick = np.zeros(len(at), bool)
    pick[once] = True
    pick &= n > 1
    rows = np.repeat(pick, n)
    columns = [np.repeat(name.view(np.int64), n)[rows], nodes[rows], np.repeat(n, n)[rows].astype(np.int32)]
    for k in range(0, len(columns[0]), 1 << 16):
        yield pa.record_batch([pa.array(x[k : k + (1 << 16)]) for x in columns], ["entry", "node", "n"])


def _filter(texts: DataFrame):
    """A bitmap of fixed size that has every given text, and may let others pass."""

    def mark(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(np.unique(_slot(batch.column("hash"))))], ["slot"])

    slots = texts.mapInArrow(mark, "slot long").groupBy(F.expr("slot div 32768").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page, part in slots.toLocalIterator():
        bits[page * 4096 : page * 4096 + 4096] = np.frombuffer(part, np.uint8)
    return texts.sparkSession.sparkContext.broadcast(bits)


def _slot(hashes: pa.Array) -> np.ndarray:
    return (mixed(hashes.to_numpy().view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _sets(shingle: int, wanted, column: str):
    """The sets of wanted texts, each text once for a partition: their ``items`` as sorted 32-bit hashes, or as a ``profile`` how many start with each byte."""

    def run(batches):
        seen = set()
        for batch in batches:
            slot = _slot(batch.column("hash"))
            batch = batch.filter(pa.array((wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)))
            new = []
            for text in batch.column("hash").to_pylist():
                new.append(text not in seen)
                seen.add(text)
            batch = batch.filter(pa.array(new, pa.bool_()))
            for part in chunks(iter([batch])):
                found = [x for x in shingle_sets(part.column("text"), shingle) if len(x)]
                items = [(x >> np.uint64(32)).astype(np.uint32) for x in found]
                if column == "profile":
                    items = [np.bincount(x >> np.uint32(24), minlength=256).astype(np.uint16) for x in items]
                yield pa.record_batch([pa.array([_node(x) for x in found], pa.int64()), pa.array([x.tobytes() for x in items], pa.binary())], ["node", column])

    return run


def _verified(pairs: DataFrame, profiles: DataFrame, described, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity.

    Two sets share no more than their profiles do, which spares most pairs the
    comparison of their items; only sets that need it have their items stored.
    """

    def compared(test):
        def run(batches):
            for batch in batches:
                kept = pa.array([test(x.as_buffer(), y.as_buffer()) for x, y in zip(batch.column("x"), batch.column("y"))], pa.bool_())
                yield pa.record_batch([batch.column("a").filter(kept), batch.column("b").filter(kept)], ["a", "b"])

        return run

    def possible(x, y):
        x, y = np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)
        return _reached(int(np.minimum(x, y).sum()), int(x.sum()) + int(y.sum()), similarity)

    def equal(x, y):
        both = np.concatenate((np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)))
        both.sort()
        return _reached(int(np.count_nonzero(both[1:] == both[:-1])), len(both), similarity)

    pairs = saved(pairs, "pairs")
    for column, test in (("profile", possible), ("items", equal)):
        ends = small_side(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "ends")
        needed = profiles.join(ends, "node", "left_semi") if column == "profile" else described(ends, column)
        a = needed.select(F.col("node").alias("a"), F.col(column).alias("x"))
        b = needed.select(F.col("node").alias("b"), F.col(column).alias("y"))
        both = pairs.join(b, "b").join(a, "a").select("a", "b", "x", "y")
        pairs = saved(both.mapInArrow(compared(test), "a long, b long").distinct(), "pairs")
    return pairs


def _paired(placed: DataFrame, sets: DataFrame, width: int, similarity: float) -> DataFrame:
    """Pairs that share an entry but no group, each once for a hub, if their profiles allow a link.

    Entries with one hub have much the same members, so they are paired together.
    """

    def pairs(hub):
        known = hub["profile"].is_valid().to_numpy(zero_copy_only=False)
        nodes = hub["node"].to_numpy()
        profiles = np.frombuffer(b"".join(hub["profile"].filter(pa.array(known)).to_pylist()), np.uint16).reshape(-1, 256)
        order = np.argsort(nodes[known])
        names, profiles = nodes[known][order], profiles[order]
        totals = profiles.sum(1, dtype=np.int64)
        at = np.searchsorted(names, nodes[~known])
        roots = np.zeros(len(names), np.int64)
        roots[at] = hub["root"].filter(pa.array(~known)).to_numpy()
        entries = hub["entry"].filter(pa.array(~known)).to_numpy()
        together = np.split(at, np.flatnonzero(entries[1:] != entries[:-1]) + 1)
        step = max(1, (1 << 25) // len(names))
        for low in range(0, len(names), step):
            met = np.zeros((min(step, len(names) - low), len(names)), bool)
            for members in together:
                mine = members[(members >= low) & (members < low + step)] - low
                met[np.ix_(mine, members)] = True
            a, b = np.nonzero(met)
            keep = (a + low < b) & (roots[a + low] != roots[b])
            a, b = a[keep] + low, b[keep]
            for k in range(0, len(a), 1 << 14):
                x, y = a[k : k + (1 << 14)], b[k : k + (1 << 14)]
                shared = np.minimum(profiles[x], profiles[y]).sum(1, dtype=np.int64)
                close = shared >= similarity * (totals[x] + totals[y] - shared) - 1e-9
                yield pa.record_batch([pa.array(names[x[close]]), pa.array(names[y[close]])], ["a", "b"])

    def run(batches):
        waiting = []
        for batch in batches:
            hubs = batch.column("hub").to_numpy()
            cuts = [0, *(np.flatnonzero(hubs[1:] != hubs[:-1]) + 1).tolist(), len(hubs)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high > low:
                    if waiting and waiting[-1].column("hub")[0].as_py() != hubs[low]:
                        yield from pairs(pa.Table.from_batches(waiting).combine_chunks())
                        waiting = []
                    waiting.append(batch.slice(low, high - low))
        if waiting:
            yield from pairs(pa.Table.from_batches(waiting).combine_chunks())

    profiles = placed.select("hub", "node").distinct().join(sets, "node")
    rows = placed.unionByName(profiles, allowMissingColumns=True).repartition(width, "hub").sortWithinPartitions("hub", "entry")
    return rows.mapInArrow(run, "a long, b long").distinct()


def _reached(shared: int, total: int, similarity: float) -> bool:
    return shared >= similarity * (total - shared) - 1e-9
