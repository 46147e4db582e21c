"""Vectorised hashing of words and word shingles in Arrow text columns.

A batch of texts is one run of bytes, so words are found and hashed with a few
numpy passes over that run and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)

# White space that parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # A-Z count as a-z

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _steps(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, step in enumerate((_STEP, _UNSTEP)):
            x = np.full(max(n, CHUNK_BYTES + 1), step, np.uint64)
            x[0] = 1
            _powers[k] = np.multiply.accumulate(x)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others; one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` text bytes, a longer text alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text))[1][1:]
        at = 0
        while at < batch.num_rows:
            base = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, base + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and the start of each with the end of the last."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data and bounds[-1] > bounds[0] else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def word_hashes(texts: pa.Array, between: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z lower-cased, and where each text's words start.

    ``between`` marks the bytes that part words.  The second array has one more
    entry than there are texts.
    """
    raw, bounds = text_bytes(texts)
    n = len(raw)
    if not n:
        return np.empty(0, np.uint64), np.zeros(len(bounds), np.int64)
    inside = ~between[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    starts, ends = bounds[:-1][bounds[:-1] < n], bounds[1:][bounds[1:] > 0] - 1
    first[starts], last[ends] = inside[starts], inside[ends]
    begins, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _steps(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:n], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, bounds)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(texts)
    odd = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    n = len(words) - size + 1
    if n > 0:
        sums = words[:n] * odd[0]
        for k in range(1, size):
            sums += words[k : k + n] * odd[k]
        sums = mixed(sums)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            found = np.sort(sums[a : b - size + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]
        else:
            yield mixed((words[a:b] * odd[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0]
