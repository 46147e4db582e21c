"""Graded toxicity from the words of a text.

An ordinal regression with cumulative links: one weight per word, shared by all
grades, and an ordered threshold between each grade and the next.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import chunks, word_hashes

#: Every ASCII character but letters parts words.
BETWEEN = np.array([c < 0x80 and not chr(c).isalpha() for c in range(256)])


class SeverityModel(NamedTuple):
    terms: np.ndarray  # sorted word hashes
    weights: np.ndarray
    thresholds: np.ndarray


def _present(texts: pa.Array, terms: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct word of each text: the text's number and the word's hash, or its place in ``terms``."""
    words, bounds = word_hashes(texts, BETWEEN)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if terms is None:
        order = np.lexsort((words, text))
        text, words = text[order], words[order]
    else:
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        known = terms[at] == words
        both = np.sort(text[known] * len(terms) + at[known])
        text, words = both // len(terms), both % len(terms)
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    return text[new], words[new]


def graded_sample(documents: DataFrame, labels: DataFrame, rows: int = 10_000, grades: int = 3, id: str = "doc_id", text: str = "text", label: str = "toxic") -> tuple[np.ndarray, list[np.ndarray]]:
    """Grades and word sets of at most ``rows`` labelled documents.

    The labels only say whether a text is toxic.  Toxic texts are graded 1 to
    ``grades`` by how many of their words are typical of toxic texts, in equal shares;
    others are graded 0.  If all are toxic, their grade is 1.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).orderBy(F.xxhash64(id)).limit(rows)
    docs = documents.select(F.col(id).alias(id), F.col(text).alias("text")).join(F.broadcast(chosen.select(id, F.col(label).alias("label"))), id)

    def run(batches):
        for batch in chunks(batches):
            text, words = _present(batch.column("text"))
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.record_batch([batch.column("label").cast(pa.int32()), pa.array([words[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())], ["label", "words"])

    table = docs.select("label", "text").mapInArrow(run, "label int, words binary").toArrow()
    sets = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    toxic = table["label"].to_numpy() == 1
    if not toxic.any() or toxic.all():
        return toxic.astype(np.int64), sets
    words, at = np.unique(np.concatenate(sets), return_inverse=True)
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bad, good = np.bincount(at[toxic[of]], minlength=len(words)), np.bincount(at[~toxic[of]], minlength=len(words))
    typical = (bad >= 5) & (bad / toxic.sum() > 10 * (good + 1) / (~toxic).sum())
    hits = np.bincount(of, typical[at], len(sets))
    rank = np.argsort(np.argsort(hits[toxic], kind="stable"))
    grade = np.zeros(len(sets), np.int64)
    grade[toxic] = 1 + rank * grades // toxic.sum()
    return grade, sets


def fit_severity(grade: np.ndarray, sets: list[np.ndarray], least_texts: int = 8, turns: int = 200, penalty: float = 2e-4) -> SeverityModel:
    """Fits words that at least ``least_texts`` texts have, with an L2 ``penalty``, by gradient steps."""
    if not (grade > 0).any() or (grade > 0).all():
        # Without examples of both kinds words tell nothing.
        return SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.array([-7.0 if len(grade) and grade[0] else 7.0]))
    every, counts = np.unique(np.concatenate(sets), return_counts=True)
    terms = every[counts >= least_texts]
    if not len(terms):
        terms = every[:1]
    of = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    words = np.concatenate(sets)
    at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
    known = terms[at] == words
    of, at = of[known], at[known]
    top, n = int(grade.max()), len(sets)
    share = np.array([(grade <= k).mean() for k in range(top)])
    cuts = np.log(share / (1 - share))
    # Thresholds are a first one and positive steps, so they keep their order.
    theta = np.concatenate((np.zeros(len(terms)), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -35, 35)))
    for turn in range(1, turns + 1):
        weights, start, steps = theta[: len(terms)], theta[len(terms)], np.exp(theta[len(terms) + 1 :])
        cuts = start + np.concatenate(([0.0], np.cumsum(steps)))
        score = np.bincount(of, weights[at], n)
        above = np.where(grade < top, sigmoid(cuts[np.minimum(grade, top - 1)] - score), 1.0)
        below = np.where(grade > 0, sigmoid(cuts[np.maximum(grade - 1, 0)] - score), 0.0)
        likely = np.maximum(above - below, 1e-12)
        up, down = above * (1 - above) / likely, below * (1 - below) / likely
        on_cuts = (np.bincount(np.minimum(grade, top - 1), np.where(grade < top, -up, 0.0), top) + np.bincount(np.maximum(grade - 1, 0), np.where(grade > 0, down, 0.0), top)) / n
        slope = np.concatenate((np.bincount(at, (up - down)[of], len(terms)) / n + penalty * weights, [on_cuts.sum()], on_cuts[::-1].cumsum()[::-1][1:] * steps))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - 0.05 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    weights, steps = theta[: len(terms)], np.exp(theta[len(terms) + 1 :])
    return SeverityModel(terms, weights, theta[len(terms)] + np.concatenate(([0.0], np.cumsum(steps))))


def severity(documents: DataFrame, model: SeverityModel, id: str = "doc_id", text: str = "text", chance: float = 0.3) -> DataFrame:
    """One row per document: id, ``severity`` (the expected grade), ``grade`` (the likeliest) and ``toxic``.

    A document is toxic when a grade above 0 has at least the given ``chance``.  Null and
    empty texts have no words and get what a text without known words gets.
    """
    docs = documents.select(F.col(id).alias(id), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches):
        terms, weights, thresholds = shared.value
        for batch in chunks(batches):
            of, at = _present(batch.column("text"), terms)
            score = np.bincount(of, weights[at], batch.num_rows)
            over = 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -35, 35)))  # chance of more than grade k
            each = np.column_stack((np.ones(len(score)), over)) - np.column_stack((over, np.zeros(len(score))))
            yield pa.record_batch(
                [batch.column(0), pa.array(over.sum(1)), pa.array(each.argmax(1).astype(np.int32)), pa.array(over[:, 0] >= chance)],
                [id, "severity", "grade", "toxic"],
            )

    return docs.mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, severity double, grade int, toxic boolean")
