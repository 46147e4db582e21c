"""A quality score from how well a text compresses against good and bad examples."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import text_bytes

#: Texts are compressed in blocks, so that the dictionary counts throughout long ones.
BLOCK = 4096


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float
    usual: float


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = 5000, most_bytes: int = 65536, dictionary: int = 32768, id: str = "doc_id", text: str = "text", label: str = "quality") -> QualityModel:
    """Learns from documents whose ``label`` is 1 for good or 0 for bad.

    Takes ``rows`` documents of each label, those with the smallest hashes of their ids,
    and of these the texts up to ``most_bytes``; half of them build the dictionaries and
    half calibrate the score.  With too few for a dictionary the examples themselves
    serve as one; without examples of both labels every text gets the share of good ones.
    """
    labelled = labels.select(F.col(id).alias("doc"), F.col(label).alias("label")).where("doc is not null and label in (0, 1)")
    order = F.xxhash64("doc")
    chosen = labelled.where("label = 1").orderBy(order).limit(rows).unionAll(labelled.where("label = 0").orderBy(order).limit(rows))
    known = documents.select(F.col(id).alias("doc"), F.col(text).alias("text")).join(F.broadcast(chosen), "doc")
    taken: dict[int, list[bytes]] = {1: [], 0: []}
    for row in known.where(F.octet_length("text").between(1, most_bytes)).select("label", "text").toLocalIterator():
        taken[row.label].append(row.text.encode())
    total = labelled.agg(F.avg("label")).first()[0]
    if not taken[0] or not taken[1]:
        share = 0.5 if total is None else float(total)
        return QualityModel(b"", b"", 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))), share)
    for texts in taken.values():
        texts.sort(key=lambda t: (zlib.crc32(t), t))  # rows arrive in any order

    def trained(texts: list[bytes]) -> bytes:
        try:
            return zstandard.train_dictionary(dictionary, texts).as_bytes()
        except zstandard.ZstdError:
            return b"".join(texts)[-dictionary:]

    model = QualityModel(trained(taken[1][::2]), trained(taken[0][::2]), 1.0, 0.0, float(total))
    ours = {label: differences(iter(texts[1::2] or texts), model) for label, texts in taken.items()}
    x = np.concatenate((ours[1], ours[0]))
    y = np.repeat([1.0, 0.0], [len(ours[1]), len(ours[0])])
    # Each label weighs as much as it has rows in the whole table.
    weight = np.where(y == 1, total / len(ours[1]), (1 - total) / len(ours[0]))
    return model._replace(**dict(zip(("slope", "offset"), _logistic(x, y, weight))))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    scale = x.std() or 1.0
    design = np.column_stack((x / scale, np.ones(len(x))))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-4 * beta * (1, 0)
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(beta[0] / scale), float(beta[1])


def _sizes(dictionary: bytes):
    kind = zstandard.DICT_TYPE_FULLDICT if dictionary[:4] == b"\x37\xa4\x30\xec" else zstandard.DICT_TYPE_RAWCONTENT
    known = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    known.precompute_compress(level=3)
    pack = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False)
    return lambda text: sum(len(pack.compress(text[k : k + BLOCK])) for k in range(0, len(text), BLOCK))


def differences(texts: Iterator[bytes], model: QualityModel) -> np.ndarray:
    """How many bytes a byte of text takes more with the bad dictionary than with the good one."""
    if not model.good or not model.bad:
        return np.zeros(sum(1 for _ in texts))
    good, bad = _sizes(model.good), _sizes(model.bad)
    return np.array([(bad(t) - good(t)) / (len(t) + 1) for t in texts])


def quality_scores(documents: DataFrame, model: QualityModel, id: str = "doc_id", text: str = "text", threshold: float = 0.3) -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1 and ``predicted``.

    Only the text counts, so equal texts get equal scores.  A null or empty text gets the share of good texts among
    the labelled ones.
    """
    docs = documents.select(F.col(id).alias(id), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            raw, bounds = text_bytes(batch.column("text"))
            found = differences((raw[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])), model)
            score = 1 / (1 + np.exp(-np.clip(model.slope * found + model.offset, -30, 30)))
            yield pa.record_batch([batch.column(0), pa.array(np.where(np.diff(bounds) > 0, score, model.usual))], [id, "score"])

    scored = docs.mapInArrow(run, f"`{id}` {docs.schema[id].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
