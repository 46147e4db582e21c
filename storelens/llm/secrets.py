"""Finds passwords, keys and tokens in texts: by fixed rules, and by a tagger learnt from what the rules find.

The tagger is a linear-chain conditional random field.  It marks each token as the
begin of a secret, as inside one or as outside, by the token's shape, the words around
it and the kind of text.  As it also learns from copies of its examples in which the
words around are hidden, it finds secrets that no rule describes.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.tables import saved
from storelens.llm.words import _BYTE, SPACES, _steps, chunks, mixed, text_bytes

#: Kind, pattern and the group that holds the secret.  Shorter values are no secrets.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
)
TAGGED = "tagged"

OUTSIDE, BEGIN, INSIDE = range(3)
_BYTES = np.arange(256)
DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
LOWER = (_BYTES >= 0x61) & (_BYTES <= 0x7A)
LATER = (_BYTES >= 0x67) & (_BYTES <= 0x7A) | (_BYTES >= 0x47) & (_BYTES <= 0x5A)  # letters that aren't hexadecimal digits
HIGH = _BYTES >= 0x80
#: Bytes that tokens are made of; any other but white space is a token of its own.
IN_WORD = DIGIT | UPPER | LOWER | HIGH | (_BYTES == 0x5F)

WORDS = 4096
SHAPES = 2048
HIDDEN = 0
#: Where the weights of each feature start: shape, shape beside the mark before, the two tokens and
#: the word before, the token after, and the kind of text beside the length of the token.
SIZES = (SHAPES, SHAPES * 8, WORDS, WORDS, WORDS, WORDS, 512)
STARTS = np.concatenate(([0], np.cumsum(SIZES)))
AROUND = slice(2, 6)


class Tagger(NamedTuple):
    emission: np.ndarray  # feature, tag
    transition: np.ndarray  # tag, next tag


class Tokens(NamedTuple):
    first: np.ndarray
    last: np.ndarray  # exclusive
    text: np.ndarray
    features: np.ndarray  # token, feature


def rule_matches(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret itself) of what the rules find, in order."""
    found = []
    for kind, (_, pattern, group, least) in enumerate(RULES):
        found += [(m.start(), kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return sorted(found)


def tokens(raw: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Tokens of texts that lie back to back, with their features."""
    n = len(raw)
    if not n:
        none = np.empty(0, np.int64)
        return Tokens(none, none, none, np.empty((0, len(SIZES)), np.int64))
    word, filled = IN_WORD[raw], ~SPACES[raw]
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    new, end = filled.copy(), filled.copy()
    new[1:] &= ~(word[1:] & word[:-1]) | edge[1:-1]
    end[:-1] &= ~(word[1:] & word[:-1]) | edge[1:-1]
    first, last = np.flatnonzero(new), np.flatnonzero(end) + 1
    text = np.searchsorted(bounds, first, "right") - 1

    def within(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(n + 1, np.int32)
        np.cumsum(flags, dtype=np.int32, out=sums[1:])
        return sums[last] - sums[first]

    size = last - first
    digits = within(DIGIT[raw])
    turns = np.zeros(n, bool)
    turns[1:] = DIGIT[raw[1:]] != DIGIT[raw[:-1]]
    turns[first] = False
    turns = np.digitize(within(turns), (1, 3, 6))
    length = np.digitize(size, (2, 4, 8, 16, 24, 40, 64))
    shape = length
    for flags in (digits > 0, within(UPPER[raw]) > 0, within(LOWER[raw]) > 0, within(LATER[raw]) > 0, within(HIGH[raw]) > 0):
        shape = shape * 2 + flags
    shape = shape * 4 + turns
    alone = (size == 1) & ~word[first]
    shape = np.where(alone, 1024 + raw[first].astype(np.int64), shape)

    power, inverse = _steps(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:n], out=sums[1:])
    name = (mixed((sums[last] - sums[first]) * inverse[first]) % np.uint64(WORDS - 2)).astype(np.int64) + 2

    def beside(values: np.ndarray, step: int) -> np.ndarray:
        """The value ``step`` tokens on, 1 beyond the text's ends."""
        out = np.ones_like(values)
        if step < 0:
            same = text[-step:] == text[:step]
            out[-step:] = np.where(same, values[:step], 1)
        else:
            same = text[step:] == text[:-step]
            out[:-step] = np.where(same, values[step:], 1)
        return out

    # The last word up to four tokens before.
    before = np.ones_like(name)
    for step in (4, 3, 2, 1):
        known = beside(np.where(alone, 0, name), -step) if len(name) > step else np.zeros_like(name)
        before = np.where(known > 1, known, before)
    mark = np.select([raw[first] == ord("="), raw[first] == ord(":"), (raw[first] == ord('"')) | (raw[first] == ord("'")), alone], [2, 3, 4, 5], 6)
    far = lambda values, step: beside(values, step) if len(values) > abs(step) else np.ones_like(values)

    # Kind of text: shares of digits and of marks, in steps.
    own = np.maximum(np.diff(np.searchsorted(text, np.arange(len(bounds)))), 1)
    share = lambda flags: np.digitize(np.bincount(text, flags, len(bounds) - 1) / own, (0.02, 0.1, 0.3))
    kind = (share(digits > 0) * 4 + share(alone))[text]
    features = np.column_stack((shape, shape * 8 + far(mark, -1), far(name, -1), far(name, -2), before, far(name, 1), kind * 32 + length * 2 + (digits > 0)))
    return Tokens(first, last, text, features + STARTS[:-1])


def learning_sample(documents: DataFrame, rows: int = 1000, width: int = 48, id: str = "doc_id", text: str = "text") -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and tags of token runs of at most ``width``: around what the rules find, and elsewhere.

    Takes at most ``rows`` runs of each of the two kinds, from as many documents with
    matches and as many of any sort: those with the smallest hashes.
    """

    def run(batches):
        for batch in chunks(batches):
            raw, bounds = text_bytes(batch.column("text"))
            found = tokens(raw, bounds)
            tags = np.zeros(len(found.first), np.int64)
            for k, text in enumerate(batch.column("text").to_pylist()):
                for _, _, end, start in rule_matches(text or ""):
                    a = bounds[k] + len(text[:start].encode())
                    b = a + len(text[start:end].encode())
                    covered = np.arange(np.searchsorted(found.first, a), np.searchsorted(found.first, b))
                    new = covered[tags[covered] == OUTSIDE]
                    tags[new] = INSIDE
                    if len(new) and new[0] == covered[0]:
                        tags[new[0]] = BEGIN
            runs = np.concatenate([np.arange(a, b, width) for a, b in zip(*(np.searchsorted(found.text, np.arange(batch.num_rows) + k) for k in (0, 1)))] or [[]]).astype(int)
            ends = np.minimum(runs + width, np.searchsorted(found.text, found.text[runs], "right")) if len(runs) else runs
            keep = [(a, b, bool(tags[a:b].any())) for a, b in zip(runs, ends)]
            order = mixed(mixed(batch.column("key").to_numpy().view(np.uint64))[found.text[runs]] + runs.astype(np.uint64) - np.searchsorted(found.text, found.text[runs]).astype(np.uint64))
            yield pa.record_batch(
                [
                    pa.array([k[2] for k in keep], pa.bool_()), pa.array((order >> np.uint64(1)).astype(np.int64)),
                    pa.array([found.features[a:b].astype(np.int32).tobytes() for a, b, _ in keep], pa.binary()),
                    pa.array([tags[a:b].astype(np.int8).tobytes() for a, b, _ in keep], pa.binary()),
                ],
                ["secret", "order", "features", "tags"],
            )

    keyed = documents.where(F.length(text) > 0).select(F.xxhash64(id, text).alias("key"), F.col(text).alias("text"))
    assigned, *others = [rule[1].pattern for rule in RULES]
    matching = F.col("text").rlike("|".join(["(?i:" + assigned + ")", *others]))
    few = keyed.where(matching).select("key").orderBy("key").limit(rows).unionAll(keyed.select("key").orderBy("key").limit(rows))
    picked = saved(keyed.join(F.broadcast(few.distinct()), "key").dropDuplicates(["key"]), "examples")
    runs = picked.mapInArrow(run, "secret boolean, order long, features binary, tags binary")
    chosen = runs.where("secret").orderBy("order").limit(rows).unionAll(runs.where("not secret").orderBy("order").limit(rows))
    return [(np.frombuffer(r.features, np.int32).reshape(-1, len(SIZES)), np.frombuffer(r.tags, np.int8)) for r in chosen.select("features", "tags").collect()]


def _summed(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_tagger(sample: list[tuple[np.ndarray, np.ndarray]], turns: int = 60, penalty: float = 1e-3) -> Tagger | None:
    """Fits the weights to the sample's tags by gradient steps with an L2 ``penalty``; None without any secret."""
    if not any(tags.any() for _, tags in sample):
        return None
    hidden = []
    for features, tags in sample:
        if tags.any():
            features = features.copy()
            features[:, AROUND] = STARTS[AROUND] + HIDDEN
            hidden.append((features, tags))
    sample = sorted(sample + hidden, key=lambda s: -len(s[1]))
    sizes = np.array([len(tags) for _, tags in sample])
    n, longest = len(sample), sizes[0]
    row = np.repeat(np.arange(n), sizes)
    place = np.concatenate([np.arange(s) for s in sizes])
    flat, tags = np.concatenate([f for f, _ in sample]), np.concatenate([t for _, t in sample]).astype(np.int64)
    used, at = np.unique(flat, return_inverse=True)
    at = at.reshape(flat.shape)
    alive = [int((sizes > t).sum()) for t in range(longest + 1)]  # runs are sorted by length
    truth = np.zeros((len(tags), 3))
    truth[np.arange(len(tags)), tags] = 1
    padded = np.zeros((n, longest + 2), np.int64)
    padded[row, place + 1] = tags
    inner = np.arange(longest + 1)[None, :] <= sizes[:, None]
    true_steps = np.bincount((padded[:, :-1] * 3 + padded[:, 1:])[inner], minlength=9).reshape(3, 3)
    theta = np.zeros((len(used) + 3, 3))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, turns + 1):
        weights, steps = theta[:-3], theta[-3:]
        scores = np.zeros((n, longest, 3))
        scores[row, place] = weights[at].sum(1)
        ahead, behind = np.empty_like(scores), np.empty_like(scores)
        ahead[:, 0] = scores[:, 0] + steps[OUTSIDE]
        for t in range(1, longest):
            k = alive[t]
            ahead[:k, t] = scores[:k, t] + _summed(ahead[:k, t - 1, :, None] + steps, 1)
        behind[np.arange(n), sizes - 1] = steps[:, OUTSIDE]
        for t in range(longest - 2, -1, -1):
            k = alive[t + 1]
            behind[:k, t] = _summed(steps + (scores[:k, t + 1] + behind[:k, t + 1])[:, None, :], 2)
        total = _summed(ahead[:, 0] + behind[:, 0], 1)
        likely = np.exp(ahead[row, place] + behind[row, place] - total[row, None])
        pairs = np.zeros((3, 3))
        for t in range(1, longest):
            k = alive[t]
            pairs += np.exp(ahead[:k, t - 1, :, None] + steps + (scores[:k, t] + behind[:k, t])[:, None, :] - total[:k, None, None]).sum(0)
        pairs[OUTSIDE] += likely[place == 0].sum(0)
        pairs[:, OUTSIDE] += likely[place == sizes[row] - 1].sum(0)
        off = likely - truth
        slope = np.empty_like(theta)
        for tag in range(3):
            slope[:-3, tag] = np.bincount(at.ravel(), np.repeat(off[:, tag], at.shape[1]), len(used))
        slope[-3:] = pairs - true_steps
        slope = slope / n + penalty * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - 0.1 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    emission = np.zeros((STARTS[-1], 3))
    emission[used] = theta[:-3]
    return Tagger(emission, theta[-3:])


def best_tags(scores: np.ndarray, text: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The likeliest tags of each text's tokens (Viterbi), from the scores of each token's tags.

    Where "outside" leads by more than any neighbours could make up for, it is certain.
    Only the runs between such tokens are searched, all at the same time.
    """
    tags = np.zeros(len(scores), np.int64)
    gain = [max(steps[a, y] + steps[y, b] - steps[a, OUTSIDE] - steps[OUTSIDE, b] for a in range(3) for b in range(3)) for y in (BEGIN, INSIDE)]
    open_ = np.flatnonzero((scores[:, BEGIN] + gain[0] >= scores[:, OUTSIDE]) | (scores[:, INSIDE] + gain[1] >= scores[:, OUTSIDE]))
    if not len(open_):
        return tags
    new = np.ones(len(open_), bool)
    new[1:] = (np.diff(open_) > 1) | (text[open_[1:]] != text[open_[:-1]])
    starts = open_[new]
    sizes = np.diff(np.append(np.flatnonzero(new), len(open_)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    came = np.zeros((len(scores), 3), np.int8)
    score = scores[starts] + steps[OUTSIDE]
    ends = np.empty(len(starts), np.int64)
    for t in range(1, sizes[0] + 1):
        k = int(np.searchsorted(-sizes, -t, "left"))  # runs longer than t
        done = slice(k, len(score))
        ends[done] = (score[done] + steps[:, OUTSIDE]).argmax(1)
        ways = score[:k, :, None] + steps
        came[starts[:k] + t] = ways.argmax(1)
        score = ways.max(1) + scores[starts[:k] + t]
    for t in range(sizes[0] - 1, -1, -1):
        k = int(np.searchsorted(-sizes, -t, "left"))
        at = starts[:k] + t
        tags[at] = ends[:k]
        ends[:k] = came[at, ends[:k]]
    return tags


def find_secrets(documents: DataFrame, tagger: Tagger | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id and ``spans``, all secrets as (kind, start, end) in characters.

    Matches of the rules come as they are; what the tagger marks is added with the kind
    ``tagged`` unless it lies within one of them.  Spans are sorted by start, then in the
    order of the rules.  Null and empty texts have none, and equal rows get equal spans.
    """
    docs = documents.select(F.col(id).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tagger and tuple(tagger))
    kinds = [rule[0] for rule in RULES] + [TAGGED]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            found = [[match[:3] for match in rule_matches(t)] for t in texts]
            if shared.value:
                emission, steps = shared.value
                raw, bounds = text_bytes(batch.column("text"))
                seen = tokens(raw, bounds)
                tags = best_tags(sum(emission[column] for column in seen.features.T), seen.text, steps) if len(seen.first) else np.empty(0, int)
                of = np.where(tags > 0, seen.text, -1)
                begin = np.flatnonzero((tags == BEGIN) | (tags == INSIDE) & (np.concatenate(([-1], of[:-1])) != of))
                for a, b in zip(begin, np.append(begin[1:], len(tags))):
                    k = seen.text[a]
                    b = a + int(np.argmin(np.append((of[a:b] == k), False)))
                    start = len(raw[bounds[k] : seen.first[a]].tobytes().decode())
                    end = start + len(raw[seen.first[a] : seen.last[b - 1]].tobytes().decode())
                    if not any(s <= start and end <= e for s, kind, e in found[k] if kind < len(RULES)):
                        found[k].append((start, len(RULES), end))
            spans = [[{"kind": kinds[kind], "start": s, "end": e} for s, kind, e in sorted(f)] for f in found]
            yield pa.record_batch([batch.column("doc"), pa.array(spans, pa.list_(span))], ["doc", "spans"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, spans array<struct<kind:string,start:int,end:int>>").withColumnRenamed("doc", id)
