"""Subword encoding that keeps every piece's place in the original text.

Texts are normalised here, with the character map compiled into the model: the
longest entry that starts at a position is replaced, and each byte written
remembers the bytes it came from.  The pieces of the normalised text are then
projected back onto spans of the original one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.words import chunks


class CharacterMap:
    """A compiled map: a double-array trie over UTF-8 bytes, then the replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.values = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry at ``at`` and its replacement."""
        units, found = self.units, None
        if not units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
        node = step(units[0])
        for k in range(at, len(data)):
            node ^= data[k]
            if node >= len(units) or units[node] & 0x800000FF != data[k]:
                break
            unit = units[node]
            node ^= step(unit)
            if unit >> 8 & 1:
                found = k + 1 - at, units[node] & 0x7FFFFFFF
        if found:
            return found[0], self.values[found[1] : self.values.index(b"\0", found[1])]
        return None


class Encoder:
    """Encodes with a model given as bytes."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = type(proto.normalizer_spec)()
        self.rules.CopyFrom(proto.normalizer_spec)
        self.map = CharacterMap(self.rules.precompiled_charsmap) if self.rules.precompiled_charsmap else None
        self.dummy = self.rules.add_dummy_prefix
        # The texts that the model gets are normalised already.
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.encoder.get_piece_size()
        pieces = [self.encoder.id_to_piece(i).replace("▁", " ") for i in range(n)]
        self.widths = np.array([1 if self.encoder.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.unknown = self.encoder.unk_id()
        self.names = [str(i) for i in range(n)]

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the model wants it, spaces still plain, and for each of its bytes where in the original it began.

        The last entry is the end of the original text.
        """
        data = text.encode()
        if self.map is None and not self.rules.remove_extra_whitespaces:
            starts = np.arange(len(data) + 1)
            if self.dummy and data:
                return " " + text, np.concatenate(([0], starts))
            return text, starts
        out, starts, at = bytearray(), [], 0
        while at < len(data):
            found = self.map and self.map.longest(data, at)
            if not found:
                lead = data[at]
                width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                found = width, data[at : at + width]
            out += found[1]
            starts += [at] * len(found[1])
            at += found[0]
        starts.append(len(data))
        if self.rules.remove_extra_whitespaces:
            keep = [k for k in range(len(out)) if out[k] != 0x20 or (k and out[k - 1] != 0x20 and out[k:].strip(b" "))] if b"  " in out or out[:1] == b" " or out[-1:] == b" " else range(len(out))
            out, starts = bytes(out[k] for k in keep), [starts[k] for k in keep] + starts[-1:]
        if self.dummy and out:
            out, starts = b" " + out, [starts[0], *starts]
        return out.decode(), np.array(starts)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], Callable[[], tuple[np.ndarray, np.ndarray]]]]:
        """Per text its ids and a function that gives the first and the last byte's end of each piece."""
        ready = [self.normalised(t) for t in texts]
        for (text, starts), ids in zip(ready, self.encoder.encode([t for t, _ in ready], num_threads=1)):
            yield ids, lambda text=text, starts=starts, ids=ids: self._spans(text, starts, ids)

    def _spans(self, text: str, starts: np.ndarray, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        widths = self.widths[ids] if ids else np.zeros(0, np.int64)
        if self.unknown in ids:  # unknown stretches have no width of their own
            proto = self.encoder.encode(text, out_type="immutable_proto")
            widths = np.array([len(p.surface.encode()) for p in proto.pieces])
        if "▁" in text:  # the mark that stands for a space, found in the text itself, counts as one byte
            data = text.encode()
            marks = [k for k in range(len(data)) if data.startswith(b"\xe2\x96\x81", k)]
            starts = np.delete(starts, [k + x for k in marks for x in (1, 2)])
        ends = np.cumsum(widths)
        return starts[ends - widths], starts[ends]


def model_bytes(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def encoded(documents: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, ``ids``, ``starts`` and ``ends``, the byte span of each piece.

    Null and empty texts have no pieces.  No begin or end ids are added.  Pieces
    that share a character, as single bytes do, divide its span by bytes.
    """

    def fold(ids, spans, encoder):
        starts, ends = spans()
        return np.array(ids, np.int32), starts.astype(np.int32), ends.astype(np.int32)

    return encoded_as(documents, model, fold, "ids array<int>, starts array<int>, ends array<int>", id, text)


def encoded_as(documents: DataFrame, model: bytes, fold: Callable, columns: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Like ``encoded``, with the columns that ``fold(ids, spans, encoder)`` makes of each text.

    Whole id lists of a corpus are larger than its text; a fold that keeps what is
    needed spares moving them.  ``spans()`` works the byte spans out when called.
    """
    docs = documents.select(F.col(id).alias(id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"`{id}` {docs.schema[id].dataType.simpleString()}, {columns}"
    names = [c.split()[0] for c in columns.split(", ")]
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder = Encoder(shared.value)
        for batch in chunks(batches, limit=1 << 19):
            rows = [fold(ids, spans, encoder) for ids, spans in encoder.encode(batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column(0), *[pa.array(list(c)) for c in zip(*rows)]], [id, *names])

    return docs.mapInArrow(run, schema)
