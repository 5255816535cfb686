"""SentencePiece encoding that keeps, for every piece, its bytes of the original text.

A model's compiled character map rewrites the longest prefix it knows, over
and over; the place of each written byte is recorded.  Summed piece lengths
are places in the rewritten text, and lead back to places in the original.
The ids themselves are the library's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

PORTION = 256
SPACE = "▁"
PIECES = "struct<ids: array<int>, ends: array<int>>"

_CHARACTER = re.compile(rb"[\x00-\x7F]|[\xC2-\xF4][\x80-\xBF]+|[\x80-\xFF]")


def read_character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The rewriting rules in a model's compiled map.

    It holds the size of a double array, the array and the zero-ended
    results.  A unit of the array has its label in the low 8 bits, a leaf
    flag in bit 8 and the distance to its children in bits 10 to 30, which
    count 256-fold if bit 9 is set; a leaf's own unit holds a place among
    the results.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64)
    results = compiled[4 + size :]
    labels = units & 0x800000FF
    children = (units >> 10 & 0x1FFFFF) << np.where(units & 0x200, 8, 0)
    rules, open_nodes = {}, [(0, b"")]
    every_byte = np.arange(1, 256)
    while open_nodes:
        node, key = open_nodes.pop()
        base = node ^ int(children[node])
        if key and units[node] & 0x100:
            at = int(units[base] & 0x7FFFFFFF)
            rules[key] = results[at : results.index(b"\0", at)]
        below = base ^ every_byte
        below, byte = below[below < len(units)], every_byte[below < len(units)]
        found = labels[below] == byte
        open_nodes += [(int(n), key + bytes([b])) for n, b in zip(below[found], byte[found])]
    return rules


class PieceModel:
    """A SentencePiece model with its character map and the lengths of its pieces."""

    def __init__(self, path: str) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.library.serialized_model_proto())
        spec = proto.normalizer_spec
        self.rules = read_character_map(spec.precompiled_charsmap)
        self.longest = max(map(len, self.rules), default=0)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        self.unknown = self.library.unk_id()
        self.lengths = np.array([self.length(p.piece, p.type) for p in proto.pieces], np.int64)

    @staticmethod
    def length(piece: str, kind: int = 1) -> int:
        """Bytes of the rewritten text that a piece stands for; a space is one byte."""
        return 1 if kind == 6 else len(piece.replace(SPACE, " ").encode())

    def rewrite(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The rewritten text, and where in ``text`` each of its bytes, and its end, comes from."""
        if not (self.rules or self.squeeze) and SPACE.encode() not in text:
            head = b" " if self.prefix and text else b""
            return head + text, np.r_[[0] * len(head), np.arange(len(text) + 1)]
        parts, sources, at = [], [], 0
        while at < len(text):
            sizes = range(min(self.longest, len(text) - at), 0, -1)
            size = next((n for n in sizes if text[at : at + n] in self.rules), 0)
            new = self.rules[text[at : at + size]] if size else _CHARACTER.match(text, at)[0]
            parts.append(new.replace(SPACE.encode(), b" "))
            sources.append(at)
            at += size or len(new)
        if self.squeeze:
            parts, sources, at = squeezed(parts, sources, at)
        if self.prefix and parts:
            parts, sources = [b" ", *parts], [sources[0], *sources]
        return b"".join(parts), np.r_[np.repeat(np.array(sources, int), [len(p) for p in parts]), at]

    def ends(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """End of each piece in the original bytes; pieces follow each other without gaps."""
        if (ids == self.unknown).any():
            pieces = self.library.encode(text, out_type=str)
            lengths = np.where(ids == self.unknown, [self.length(p) for p in pieces], self.lengths[ids])
        else:
            lengths = self.lengths[ids]
        return self.rewrite(text)[1][np.cumsum(lengths)]


def squeezed(parts: list[bytes], sources: list[int], end: int) -> tuple[list[bytes], list[int], int]:
    """Rewritten characters without spaces at either side, and single ones between words."""
    kept = [(b, s) for p, s in zip(parts, sources) for b in re.findall(rb" |[^ ]+", p)]
    kept = [x for i, x in enumerate(kept) if x[0] != b" " or (i and kept[i - 1][0] != b" ")]
    if kept and kept[-1][0] == b" ":
        end = kept.pop()[1]
    end = end if kept else 0
    return [b for b, _ in kept], [s for _, s in kept], end


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """One model per Python process, whose map is read once."""
    return PieceModel(path)


def lists(rows: list[np.ndarray]) -> pa.Array:
    """Arrays of 32-bit numbers as one Arrow list column."""
    offsets = np.r_[0, np.cumsum([len(r) for r in rows])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows)))


def portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches in slices of PORTION rows, so that few documents' pieces are in memory at once."""
    for batch in batches:
        for at in range(0, len(batch), PORTION):
            yield batch.slice(at, PORTION)


def encode_pieces(text: Column, model_path: str) -> Column:
    """ids, and for each the end of its bytes in the UTF-8 text; none for a null or empty text.

    No begin or end id is added and nothing is sampled.  ``model_path`` must
    be readable on every executor.
    """

    @F.arrow_udf(PIECES)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = piece_model(model_path)
        for texts in portions(batches):
            values = [t.as_py() or b"" for t in texts]
            ids = [np.array(model.library.encode(t), np.int32) for t in values]
            ends = [model.ends(t, i).astype(np.int32) for t, i in zip(values, ids)]
            yield pa.StructArray.from_arrays([lists(ids), lists(ends)], ["ids", "ends"])

    return encode.asNondeterministic()(text.cast("binary"))


def decode_pieces(ids: Column, model_path: str) -> Column:
    """The text that the library decodes from each list of ids; empty for none."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = piece_model(model_path).library
        for rows in portions(batches):
            yield pa.array([library.decode(r.as_py() or []) for r in rows], pa.string())

    return decode(ids)
