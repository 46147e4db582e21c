"""Short codes for vectors: each part of a vector is named by the nearest entry of its codebook.

All arithmetic is in whole numbers, so results don't hang on the order of rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved

SCALE = 1024
#: Scaled components beyond this count as this, so that squared distances fit 64 bits.
LIMIT = 1 << 25
ENTRIES = 256
#: Vectors compared at a time.
BLOCK = 4096


class Codes(NamedTuple):
    vectors: DataFrame
    codebooks: np.ndarray  # part, entry, place


class Neighbours:
    """Finds the nearest of at most 256 entries exactly, without comparing with each.

    For each dimension the entries' coordinates are sorted, and ``masks[d, k]`` has the
    bits of the first k entries in that order.  The entries within a radius in one
    dimension are then the difference of two masks, and those within it in all
    dimensions, the only candidates, are what all differences share.
    """

    def __init__(self, entries: np.ndarray):
        n, dims = entries.shape
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0).T.copy()
        self.masks = np.zeros((dims, n + 1, 4), np.uint64)
        bits = np.zeros((n, 4), np.uint64)
        bits[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.masks[:, 1:] = np.bitwise_or.accumulate(bits[order.T], axis=1)

    def nearest(self, points: np.ndarray, guess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, the first of equally near ones, and its squared distance.

        The distance to the guessed entry is the radius to start with.
        """
        bound = ((points - self.entries[guess]) ** 2).sum(1)
        radius = np.ceil(np.sqrt(bound)).astype(np.int64) + 1
        shared = np.full((len(points), 4), ~np.uint64(0))
        for d, coordinates in enumerate(self.sorted):
            low = np.searchsorted(coordinates, points[:, d] - radius, "left")
            high = np.searchsorted(coordinates, points[:, d] + radius, "right")
            shared &= self.masks[d][low] ^ self.masks[d][high]
        flags = np.unpackbits(shared.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        point, entry = np.nonzero(flags)
        distance = ((points[point] - self.entries[entry]) ** 2).sum(1)
        starts = np.searchsorted(point, np.arange(len(points)))
        least = np.minimum.reduceat(distance, starts)
        at = np.flatnonzero(distance == least[point])
        first = at[np.searchsorted(point[at], np.arange(len(points)))]
        return entry[first], least


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of equal length as an array of part, vector and place."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _assigned(column: pa.Array, search: list[Neighbours]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors by part, and per part each vector's entry and squared distance."""
    points = _parts(column, len(search))
    found = []
    for part, neighbours in zip(points, search):
        # Entries are tried in the order of their sum: a near one makes a small radius.
        sums = neighbours.entries.sum(1)
        order = np.argsort(sums, kind="stable")
        guess = order[np.minimum(np.searchsorted(sums[order], part.sum(1)), len(order) - 1)]
        found.append(neighbours.nearest(part, guess))
    return points, np.array([f[0] for f in found]), np.array([f[1] for f in found])


def encoded_vectors(vectors: DataFrame, parts: int = 4, rounds: int = 4, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> Codes:
    """Codes of all vectors and the codebooks behind them.

    Vectors without a value or with null, infinite or undefined components are left
    out.  A component x counts as floor(1024 * x).  Each codebook starts as the parts of
    the vectors with the smallest ids and moves ``rounds`` times to the floored means of
    the parts nearest to its entries; an entry without any stays.  ``vectors`` has the
    id, ``code`` (one entry number per part), ``error`` (squared distance to the entries)
    and ``label_error``, the sum of errors over rows with the same label.  Shorter
    vectors are filled up with zeros.
    """
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("long"))
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    kept = saved(vectors.where(F.col(vector).isNotNull() & fine).select(F.col(id).alias("vec"), F.col(label).alias("label"), scaled.alias("vector")), "vectors")
    sizes = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = -(-max(sizes[1] or 0, 1) // parts) * parts
    if sizes[0] != width:
        kept = kept.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))))
    first = [row.vector for row in kept.orderBy("vec", "vector").limit(ENTRIES).select("vector").collect()]
    books = np.array(first, np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    if len(first):
        for _ in range(rounds):
            books = _moved(kept, books)
    coded = kept.mapInArrow(_encoding(books), f"vec {kept.schema['vec'].dataType.simpleString()}, label {kept.schema['label'].dataType.simpleString()}, code array<int>, error long")
    coded = saved(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    out = coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(F.col("vec").alias(id), "code", "error", "label_error")
    return Codes(out, books)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it.

    A task sends one row per entry that it used, with the sums of all places.
    """
    parts, entries, places = books.shape
    names = [f"s{k}" for k in range(places)]

    def run(batches):
        search = [Neighbours(book) for book in books]
        sums, counts = np.zeros((parts * entries, places), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                points, found, _ = _assigned(batch.column("vector").slice(at, BLOCK), search)
                for part in range(parts):
                    order = np.argsort(found[part], kind="stable")
                    chosen, start, n = np.unique(found[part][order], return_index=True, return_counts=True)
                    sums[part * entries + chosen] += np.add.reduceat(points[part][order], start, axis=0)
                    counts[part * entries + chosen] += n
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), *[pa.array(sums[used, k]) for k in range(places)]], ["entry", "n", *names])

    sent = vectors.select("vector").mapInArrow(run, "entry long, n long, " + ", ".join(f"{s} long" for s in names))
    moved = books.reshape(parts * entries, places).copy()
    for row in sent.groupBy("entry").agg(F.sum("n"), *[F.sum(s) for s in names]).collect():
        moved[row[0]] = [total // row[1] for total in row[2:]]
    return moved.reshape(books.shape)


def _encoding(books: np.ndarray):
    def run(batches):
        search = [Neighbours(book) for book in books]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                some = batch.slice(at, BLOCK)
                _, found, errors = _assigned(some.column("vector"), search)
                code = pa.FixedSizeListArray.from_arrays(pa.array(found.T.astype(np.int32).ravel()), len(books)).cast(pa.list_(pa.int32()))
                yield pa.record_batch([some.column("vec"), some.column("label"), code, pa.array(errors.sum(0))], ["vec", "label", "code", "error"])

    return run
