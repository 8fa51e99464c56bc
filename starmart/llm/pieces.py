"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it covers.

A text is first normalised: at each position the longest prefix found in the model's compiled
character map is replaced, and the source offset of every byte produced is recorded. The model then
segments the normalised text, and the recorded offsets project each piece back onto the original.

No piece of the supported models holds a space mark after another character, so no merge crosses a
space. A text therefore encodes as the concatenation of its space-led parts, and parts met before
come from a cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack, unpack_from

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows

SPACE = "▁"
CACHED_PARTS = 150_000
LONGEST_CACHED = 32

ENCODED = "token_ids binary, spans binary, decoded string"


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return value, at


def _message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""
    at = 0
    while at < len(data):
        key, at = _varint(data, at)
        kind = key & 7
        if kind == 0:
            value, at = _varint(data, at)
        else:
            size, at = _varint(data, at) if kind == 2 else (8 if kind == 1 else 4, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


class CharacterMap:
    """Longest-prefix replacement through a model's compiled character map.

    The map is a double-array trie over UTF-8 bytes, followed by the NUL-ended replacements its
    leaves point to.
    """

    def __init__(self, compiled: bytes):
        size = unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of ``data[at:]``."""
        if not self.units:
            return None
        found, node = None, self._offset(self.units[0])
        for end in range(at, len(data)):
            node ^= data[end]
            if node >= len(self.units) or self.units[node] & 0x800000FF != data[end]:
                break
            unit = self.units[node]
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start:self.replacements.index(0, start)]


class PieceEncoder:
    """Encodes texts with one SentencePiece model that has byte fallback."""

    def __init__(self, model: bytes):
        spec = dict(_message_fields(next(v for f, v in _message_fields(model) if f == 3)))
        self.characters = CharacterMap(spec.get(2, b""))
        self.dummy_prefix = bool(spec.get(3, 1))
        self.squeeze = bool(spec.get(4, 1))
        if not spec.get(5, 1):
            raise ValueError("models that keep plain spaces are not supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A later copy of a message field overrides the earlier one: normalisation is switched off.
        off = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.segmenter = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(off)]) + off)
        size = len(self.library)
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        if not any(is_byte):
            raise ValueError("the model has no byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces):
            raise ValueError("the model has pieces that cross a space")
        self.widths = np.array([1 if b else len(p.encode()) for p, b in zip(pieces, is_byte, strict=True)], np.int64)
        self.plain_widths = self.widths - [2 * p.count(SPACE) for p in pieces]
        self.parts: dict[str, bytes] = {}

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and the source byte offset of each of its bytes and of its end."""
        data, out, source, at = text.encode(), bytearray(), [], 0
        mark = SPACE.encode()
        while at < len(data):
            width = 1 if data[at] < 0x80 else 2 if data[at] < 0xE0 else 3 if data[at] < 0xF0 else 4
            length, made = self.characters.longest(data, at) or (width, data[at:at + width])
            for byte in made:
                new = mark if byte == 32 else bytes([byte])
                if byte == 32 and self.squeeze and (not out or out.endswith(mark)):
                    continue
                out += new
                source += [at] * len(new)
            at += length
        end = len(data)
        while self.squeeze and out.endswith(mark):
            end = source[-3]
            del out[-3:], source[-3:]
        if self.dummy_prefix and out:
            out[:0] = mark
            source[:0] = [source[0]] * 3
        return out.decode(), np.array([*source, end], np.int64)

    def _cached(self, text: str) -> bytes:
        """Ids of a text that normalisation only gives space marks, from its space-led parts."""
        known = self.parts
        plain = text[:1] != " " and "  " not in text
        parts = text.split(" ") if plain else re.split("(?<=[^ ]) ", text)
        found = list(map(known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            if len(known) > CACHED_PARTS:
                known.clear()
            made = self.segmenter.encode([SPACE + parts[i].replace(" ", SPACE) for i in missing], num_threads=1)
            for i, ids in zip(missing, made, strict=True):
                found[i] = pack(f"<{len(ids)}I", *ids)
                if len(parts[i]) <= LONGEST_CACHED:
                    known[parts[i]] = found[i]
        return b"".join(found)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and for each the first byte and the end of the original bytes it covers."""
        if not text:
            return np.zeros(0, "<u4"), np.zeros((0, 2), "<u4")
        if not self.characters.units and not self.squeeze and self.dummy_prefix and SPACE not in text:
            ids = np.frombuffer(self._cached(text), "<u4")
            ends = np.cumsum(self.plain_widths[ids]) - 1  # the mark put in front covers nothing
            starts = np.concatenate(([0], ends[:-1]))
        else:
            normal, source = self.normalise(text)
            ids = np.array(self.segmenter.encode(normal, num_threads=1), "<u4")
            ends = np.cumsum(self.widths[ids])
            starts, ends = source[np.concatenate(([0], ends[:-1])).astype(np.int64)], source[ends.astype(np.int64)]
        return ids, np.stack([starts, ends], 1).astype("<u4")


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and worker process, so that its cache outlives a task."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str | Column = "text",
                  ends: bool = True) -> DataFrame:
    """Encode every whole text, and decode it again.

    Returns ``key``, ``token_ids`` (little-endian unsigned 32-bit integers), ``spans`` (for each id
    two such integers: first byte and end of what it covers in the UTF-8 original) and ``decoded``.
    With ``ends``, the begin and end ids surround the rest and cover nothing. A null text counts as
    empty; repeated rows stay. Other columns of ``docs`` are left behind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(keys: list, texts: list) -> Iterator[tuple]:
        encoder = piece_encoder(shared.value)
        library = encoder.library
        before, after = np.array([library.bos_id()], "<u4"), np.array([library.eos_id()], "<u4")
        for k, value in zip(keys, texts, strict=True):
            ids, spans = encoder.encode(value or "")
            if ends:
                last = len((value or "").encode())
                ids = np.concatenate((before, ids, after))
                spans = np.concatenate((np.zeros((1, 2), "<u4"), spans, np.full((1, 2), last, "<u4")))
            yield k, ids.astype("<u4").tobytes(), spans.astype("<u4").tobytes(), library.decode(ids.tolist())

    column = F.col(text) if isinstance(text, str) else text
    kind = docs.select(F.col(key)).schema[0].dataType.simpleString()
    return map_rows(docs.select(F.col(key).alias("k"), column.alias("t")), f"`{key}` {kind}, {ENCODED}", rows)
