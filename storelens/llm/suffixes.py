"""Long passages that occur more than once, found with suffix arrays.

Sorting every suffix of a corpus together is out of reach, so equal passages are
first brought into one place.  Each stretch of ``length`` bytes names the smallest
hash among its short grams as its anchor; equal stretches have equal anchors.  The
stretches of one anchor lie together in the text and form its context.

- Contexts that are equal as a whole are repeated as a whole.
- Contexts with the same anchor gram that differ somewhere go to one task, which
  sorts their suffixes and reads repeated stretches off adjacent common prefixes.
- Anchor grams that occur once need nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved, shuffle_width
from storelens.llm.words import _steps, chunks, mixed, text_bytes

GRAM = 40
#: Bytes of context that are sorted at a time.
BLOCK = 1 << 20
#: Contexts of one anchor gram that one task gets at most; more are split over tasks.
SPLIT = 4096
#: Bits of the fixed-size filter that picks the contexts to be sorted.
FILTER_BITS = 26


def suffix_array(text: np.ndarray, depth: int, usable: np.ndarray | None = None) -> np.ndarray:
    """Starts of the ``usable`` suffixes, by default all, ordered by their first ``depth`` bytes at least.

    Only suffixes smaller than their successors are sorted directly.  A pass over the
    buckets of first bytes, from small to large, induces the others: each suffix found
    puts the one before it next in line in its own bucket.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.zeros(n, np.int8)  # the sign of the next change after each byte; the end is smallest
    change = text[1:].astype(np.int16) - text[:-1]
    at = np.where(change != 0, np.arange(n - 1), n - 1)
    at = np.minimum.accumulate(at[::-1])[::-1]
    step[:-1] = np.where(at < n - 1, np.sign(change[np.minimum(at, n - 2)]), -1)
    step[-1] = -1
    small = step > 0
    wanted = np.ones(n, bool) if usable is None else _with_source(usable, small)
    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(small & wanted).tolist(), key=lambda i: raw[i : i + depth]), np.int64)
    bounds = np.searchsorted(text[direct], np.arange(257)) if len(direct) else np.zeros(257, np.int64)
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if wanted[-1]:
        waiting[text[-1]].append(np.array([n - 1]))
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        before = found[found > 0] - 1
        before = before[~small[before] & wanted[before]]
        first = text[before]
        own, other = before[first == byte], before[first > byte]
        if len(other):
            first = text[other]
            order = np.argsort(first, kind="stable")
            other, first = other[order], first[order]
            cut = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(other, cut):
                waiting[text[part[0]]].append(part)
        return own

    for byte in range(256):
        found = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        while len(found):
            out.append(found)
            found = induce(found, byte)
        sorted_here = direct[bounds[byte] : bounds[byte + 1]]
        if len(sorted_here):
            out.append(sorted_here)
            induce(sorted_here, byte)
    order = np.concatenate(out) if out else np.empty(0, np.int64)
    return order if usable is None else order[usable[order]]


def _with_source(usable: np.ndarray, small: np.ndarray) -> np.ndarray:
    """The usable suffixes and those behind them up to the next one that is sorted directly."""
    n = len(small)
    source = np.where(small, np.arange(n), n - 1)
    source = np.minimum.accumulate(source[::-1])[::-1]
    change = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(usable)
    change[:n] += np.bincount(at, minlength=n)
    change -= np.bincount(source[at] + 1, minlength=n + 1)
    return np.cumsum(change[:-1]) > 0


def repeated_starts(text: np.ndarray, usable: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``usable`` starts begin ``length`` bytes that also begin at another usable start."""
    order = suffix_array(text, length, usable)
    words = np.zeros(len(text) + 8, np.uint64)
    for k in range(8):
        words[: len(text) - k] |= text[k:].astype(np.uint64) << np.uint64(8 * k)
    a, b = order[:-1], order[1:]
    pair = np.arange(len(a))
    for k in [*range(0, length - 7, 8), length - 8]:
        pair = pair[words[a[pair] + k] == words[b[pair] + k]]
    found = np.zeros(len(text), bool)
    found[a[pair]] = True
    found[b[pair]] = True
    return found


def _slid(x: np.ndarray, width: int, fold) -> np.ndarray:
    """``fold`` over every ``width`` neighbours, in time that doesn't grow with ``width``."""
    n = len(x) - width + 1
    fill = -len(x) % width
    blocks = np.concatenate((x, np.full(fill, x[-1]))).reshape(-1, width)
    ahead = fold.accumulate(blocks, axis=1).ravel()
    behind = fold.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return fold(behind[:n], ahead[width - 1 : width - 1 + n])


class Anchors:
    """The contexts of texts that lie back to back.

    The stretches that start from ``first`` to ``last`` have the anchor ``gram``;
    ``whole`` is the hash of all they cover.  Those of text k are numbers
    ``bounds[k]`` to ``bounds[k + 1]``.
    """

    def __init__(self, data: np.ndarray, texts: np.ndarray, length: int):
        n = len(data) - length + 1
        if n < 1:
            self.first = self.last = np.empty(0, np.int64)
            self.gram = self.whole = np.empty(0, np.uint64)
            self.bounds = np.zeros(len(texts), np.int64)
            return
        power, inverse = _steps(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUE[data] * power[: len(data)], out=sums[1:])
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(data) - GRAM + 1])
        width = length - GRAM + 1
        least = _slid(grams, width, np.minimum)
        # A stretch's anchor is the first place of its smallest gram.
        edge = np.zeros(width - 1, np.uint64)
        places = np.flatnonzero(_slid(np.concatenate((edge, least, edge)), width, np.maximum) == grams)
        next_place = np.zeros(len(grams) + 1, np.int64)
        next_place[places + 1] = 1
        next_place = np.cumsum(next_place)
        at = next_place[:n]
        wrong = np.flatnonzero(grams[places[at]] != least)
        while len(wrong):
            at[wrong] += 1
            wrong = wrong[grams[places[at[wrong]]] != least[wrong]]
        inside = np.zeros(n + 1, np.int8)  # stretches that end in the text they start in
        starts, ends = texts[:-1], texts[1:] - length + 1
        long = ends > starts
        inside[starts[long]] += 1
        inside[ends[long]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        new = inside.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
        new[starts[long]] = True
        self.first = np.flatnonzero(new)
        stop = inside.copy()
        stop[:-1] &= new[1:] | ~inside[1:]
        self.last = np.flatnonzero(stop)
        anchor = places[at[self.first]]
        self.gram = grams[anchor]
        ends = self.last + length
        inside = (sums[ends] - sums[self.first]) * inverse[self.first]
        self.whole = mixed(inside + mixed((anchor - self.first).astype(np.uint64) + (ends - self.first).astype(np.uint64) * np.uint64(1 << 32)))
        self.bounds = np.searchsorted(self.first, texts)


_VALUE = mixed(np.arange(1, 257, dtype=np.uint64))


def without_repeats(documents: DataFrame, id: str = "doc_id", text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``spans`` and ``kept``.

    Every UTF-8 byte goes that is covered by ``length`` bytes which start anywhere else
    too, in the same document or another.  ``spans`` are the maximal removed runs as
    (start, end) in bytes, ``kept`` is the rest as binary.  All places of a passage go,
    and it is the input that decides, not what earlier removals leave.  Null and
    short texts lose nothing; a null text counts as empty.  Every row is a document of its
    own, also if its id is null or stands in other rows.  With
    ``whole_characters`` a character that goes only in part stays, so ``kept`` is UTF-8.
    """
    docs = documents.select(F.col(id).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    width = shuffle_width(docs.sparkSession)
    node = F.xxhash64("text")
    sizes = saved(docs.select("doc", node.alias("node"), F.octet_length("text").alias("n")).where(F.col("n") >= length), "lengths")
    copies = sizes.groupBy("node", "n").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"))
    copies = saved(copies, "copies")

    keyed = docs.select(node.alias("node"), "text")
    met = keyed.mapInArrow(_anchored(length, width), "part int, grams binary, wholes binary, nodes binary")
    marks = saved(met.repartition(width, "part").mapInArrow(_compared, "node long, whole long, gram long, full boolean, sort boolean, split int"), "marks")

    chosen = _filter(marks.where("sort").select("node", "whole"))
    contexts = keyed.mapInArrow(_contexts(length, chosen), "node long, whole long, context binary")
    contexts = marks.where("sort").join(contexts, ["node", "whole"]).dropDuplicates(["node", "whole"])
    contexts = contexts.withColumn("salt", F.pmod(F.xxhash64("node", "whole"), F.col("split")))
    sorted_runs = contexts.repartition(width, "gram", "salt").sortWithinPartitions("gram", "salt").mapInArrow(
        _sorted_contexts(length), "node long, whole long, starts binary, stretch long, start int"
    )
    sorted_runs = saved(sorted_runs, "repeats")
    # Stretches of split groups that were alone in their task may have a partner in another.
    rest = sorted_runs.where("stretch is not null")
    met_again = rest.groupBy("stretch").agg(F.count("*").alias("n")).where("n > 1").select("stretch")
    again = rest.join(met_again, "stretch").groupBy("node", "whole").agg(F.collect_list("start").alias("more"))

    partly = sorted_runs.where("starts is not null").select("node", "whole", "starts").join(again, ["node", "whole"], "full")
    repeats = marks.where("full").select("node", "whole", F.lit(None).cast("binary").alias("starts"), F.lit(None).cast("array<int>").alias("more"))
    repeats = repeats.unionByName(partly.join(marks.where("not full").select("node", "whole"), ["node", "whole"]))
    repeats = repeats.groupBy("node").agg(F.collect_list(F.struct("whole", "starts", "more")).alias("repeats"))
    single = copies.where("copies = 1").join(repeats, "node").select("doc", "node", F.lit(False).alias("copied"), "repeats")
    double = sizes.join(copies.where("copies > 1").select("node", "n"), ["node", "n"]).select("doc", "node", F.lit(True).alias("copied")).distinct()
    found = saved(single.unionByName(double, allowMissingColumns=True), "found").withColumnsRenamed({"doc": "of", "node": "like"})

    kind = docs.schema["doc"].dataType.simpleString()
    same = F.col("doc").eqNullSafe(F.col("of")) & (node == F.col("like"))
    cut = docs.join(found, same, "left").select("doc", "text", "copied", "repeats").mapInArrow(_cut(length, whole_characters), f"doc {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
    return cut.withColumnRenamed("doc", id)


def _new_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, Anchors]]:
    """Texts of this partition, each distinct one once: the texts' nodes, their bytes and their contexts."""
    seen = set()
    for batch in chunks(batches):
        new = []
        for node in batch.column("node").to_pylist():
            new.append(node not in seen)
            seen.add(node)
        batch = batch.filter(pa.array(new))
        data, bounds = text_bytes(batch.column("text"))
        yield batch.column("node").to_numpy(), data, Anchors(data, bounds, length)


def _anchored(length: int, width: int):
    def run(batches):
        def dealt():
            grams, wholes = (np.concatenate([x[k] for x in kept]) for k in (1, 2))
            nodes = np.concatenate([x[0] for x in kept])
            part = (grams >> np.uint64(20)) % np.uint64(width)
            order = np.argsort(part, kind="stable")
            part = part[order]
            at = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
            cut = lambda x: pa.array([x[order][a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
            return pa.record_batch([pa.array(part[at[:-1]].astype(np.int32)), cut(grams), cut(wholes), cut(nodes)], ["part", "grams", "wholes", "nodes"])

        kept, n = [], 0
        for nodes, _, anchors in _new_texts(batches, length):
            nodes = np.repeat(nodes, np.diff(anchors.bounds))
            order = np.lexsort((anchors.whole, nodes))
            # What repeats within its text is sent twice at most: that is enough to show it.
            same = (anchors.whole[order][2:] == anchors.whole[order][:-2]) & (nodes[order][2:] == nodes[order][:-2])
            once = order[np.concatenate(([True] * min(2, len(order)), ~same)).astype(bool)]
            if len(once):
                kept.append((nodes[once], anchors.gram[once], anchors.whole[once]))
                n += len(once)
            if n > 1 << 19:
                yield dealt()
                kept, n = [], 0
        if kept:
            yield dealt()

    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts whose anchor gram occurs in more than one: repeated as a whole, to be sorted, or both."""
    columns = [[], [], []]
    for batch in batches:
        for k, name in enumerate(("grams", "wholes", "nodes")):
            columns[k] += [np.frombuffer(x, np.uint64) for x in batch.column(name).to_pylist()]
    if not columns[0]:
        return
    gram, whole, node = map(np.concatenate, columns)
    order = np.lexsort((node, whole, gram))
    gram, whole, node = gram[order], whole[order], node[order]
    fresh = lambda *x: np.concatenate(([True], np.logical_or.reduce([c[1:] != c[:-1] for c in x])))
    starts = np.flatnonzero(fresh(gram, whole))
    n = np.diff(np.append(starts, len(gram)))
    full = np.repeat(n > 1, n)
    groups = np.flatnonzero(fresh(gram))
    kinds = np.add.reduceat(fresh(gram, whole).astype(np.int64), groups)
    kinds = np.repeat(kinds, np.diff(np.append(groups, len(gram))))
    lead = np.zeros(len(gram), bool)
    lead[starts] = True  # one context stands for all that equal it
    sort = lead & (kinds > 1)
    keep = (full | sort) & fresh(gram, whole, node)
    split = (1 + kinds // SPLIT).astype(np.int32)
    out = [node.view(np.int64), whole.view(np.int64), gram.view(np.int64), full, sort, split]
    out = [x[keep] for x in out]
    for k in range(0, len(out[0]), 1 << 16):
        yield pa.record_batch([pa.array(x[k : k + (1 << 16)]) for x in out], ["node", "whole", "gram", "full", "sort", "split"])


def _slot(node: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return (mixed(node.astype(np.int64).view(np.uint64) ^ mixed(whole.astype(np.int64).view(np.uint64))) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _filter(contexts: DataFrame):
    """A bitmap of fixed size that has every given context, and may let others pass."""

    def mark(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(np.unique(_slot(batch.column("node").to_numpy(), batch.column("whole").to_numpy())))], ["slot"])

    slots = contexts.mapInArrow(mark, "slot long").groupBy(F.expr("slot div 32768").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % 32768).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for page, part in slots.toLocalIterator():
        bits[page * 4096 : page * 4096 + 4096] = np.frombuffer(part, np.uint8)
    return contexts.sparkSession.sparkContext.broadcast(bits)


def _contexts(length: int, chosen):
    def run(batches):
        kept, size = [], 0
        out = lambda: pa.record_batch([pa.array([x[0] for x in kept], pa.int64()), pa.array([x[1] for x in kept], pa.int64()), pa.array([x[2] for x in kept], pa.binary())], ["node", "whole", "context"])
        for nodes, data, anchors in _new_texts(batches, length):
            nodes, wholes = np.repeat(nodes, np.diff(anchors.bounds)), anchors.whole.view(np.int64)
            slot = _slot(nodes, wholes)
            for k in np.flatnonzero(chosen.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1):
                kept.append((int(nodes[k]), int(wholes[k]), data[anchors.first[k] : anchors.last[k] + length].tobytes()))
                size += len(kept[-1][2])
            if size > BLOCK:
                yield out()
                kept, size = [], 0
        if kept:
            yield out()

    return run


def _sorted_contexts(length: int):
    """Per context a flag for each start, and the hashes of stretches that may have partners in other tasks."""

    def sorted_block(rows):
        text = np.frombuffer(b"".join(r[3] for r in rows), np.uint8)
        ends = np.cumsum([len(r[3]) for r in rows])
        usable = np.zeros(len(text), bool)
        for row, end in zip(rows, ends):
            usable[end - len(row[3]) : end - length + 1] = True
        found = repeated_starts(text, usable, length)
        flags = [found[end - len(row[3]) : end - length + 1] for row, end in zip(rows, ends)]
        some = [k for k, f in enumerate(flags) if f.any()]
        none = lambda n, kind: pa.nulls(n, kind)
        yield pa.record_batch(
            [pa.array([rows[k][0] for k in some], pa.int64()), pa.array([rows[k][1] for k in some], pa.int64()), pa.array([flags[k].tobytes() for k in some], pa.binary()), none(len(some), pa.int64()), none(len(some), pa.int32())],
            names,
        )
        for row, flag in zip(rows, flags):
            if row[4]:
                data = np.frombuffer(row[3], np.uint8)
                power, inverse = _steps(len(data) + 1)
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * power[: len(data)], dtype=np.uint64)))
                hashes = mixed((sums[length:] - sums[:-length]) * inverse[: len(data) - length + 1])
                n = len(hashes)
                yield pa.record_batch([pa.array([row[0]] * n, pa.int64()), pa.array([row[1]] * n, pa.int64()), none(n, pa.binary()), pa.array(hashes.view(np.int64)), pa.array(np.arange(n, dtype=np.int32))], names)

    names = ["node", "whole", "starts", "stretch", "start"]

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("node", "whole", "gram", "context", "split"))):
                if size > BLOCK and row[2] != rows[-1][2]:
                    yield from sorted_block([(*r[:4], r[4] > 1) for r in rows])
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield from sorted_block([(*r[:4], r[4] > 1) for r in rows])

    return run


def _cut(length: int, whole_characters: bool):
    def run(batches):
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        for batch in chunks(batches):
            sizes, spans, kept = [], [], []
            raw, bounds = text_bytes(batch.column("text"))
            for a, b, copied, repeats in zip(bounds[:-1], bounds[1:], batch.column("copied").to_pylist(), batch.column("repeats").to_pylist()):
                data = raw[a:b]
                sizes.append(len(data))
                if copied:
                    spans.append([{"start": 0, "end": len(data)}])
                    kept.append(b"")
                    continue
                if not repeats:
                    spans.append([])
                    kept.append(data.tobytes())
                    continue
                anchors, starts = Anchors(data, np.array([0, len(data)]), length), np.zeros(len(data) + 1, np.int32)
                known = {r["whole"]: r for r in repeats}
                for k, whole in enumerate(anchors.whole.view(np.int64).tolist()):
                    if r := known.get(whole):
                        first, last = anchors.first[k], anchors.last[k]
                        if r["starts"] is None and r["more"] is None:
                            starts[first : last + 1] = 1
                        else:
                            if r["starts"]:
                                starts[first : last + 1] |= np.frombuffer(r["starts"], np.uint8)
                            starts[[first + x for x in r["more"] or []]] = 1
                at = np.flatnonzero(starts)
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                if whole_characters:
                    begin = np.flatnonzero((data & 0xC0) != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, begin), np.diff(np.append(begin, len(data))))
                edge = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])])
                kept.append(data[~gone].tobytes())
            yield pa.record_batch([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], ["doc", "n_bytes", "spans", "kept"])

    return run
