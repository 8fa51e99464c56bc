"""Exact token ids of the ``tokenizers`` library, with a cache of space-led parts of texts.

A byte-level tokenizer splits a text before every space that follows a non-space character, so such
parts can be encoded one by one and met again from a cache.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from struct import pack

from tokenizers import Tokenizer, models

CACHED_PARTS = 400_000
LONGEST_CACHED = 64

_LATIN = "A-Za-zÀ-ÖØ-öø-ƺ"
_MARKS = r"!\"#$%&()*+,\-./:;=?@\[\]^_`{}~\\"
# Words of plain letters, runs of marks and single line ends: what any byte-level split pattern
# keeps apart. Apostrophes, digits, other scripts and special strings go through the library.
_SIMPLE = re.compile(rf"(?:[{_LATIN}]+|[{_MARKS}]+)(?:[{_LATIN}]+|[{_MARKS}]+|\n(?=\S|\Z))*")
_UNITS = re.compile(rf" ?[{_LATIN}]+| ?[{_MARKS}]+|\n")


_MODEL_VARIANTS = ("unk_token", "dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}


def _merges(model: dict) -> list[tuple[str, str]]:
    return [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]


class TextTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: bytes):
        self.library = Tokenizer.from_str(definition.decode())
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        added = parts.get("added_tokens") or []
        self.by_parts = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and parts["model"]["type"] == "BPE" and not parts.get("normalizer")
            and not any(parts["model"].get(k) for k in _MODEL_VARIANTS)
            and not any(re.search(rf"\s|^[{_LATIN}{_MARKS}]+$", a["content"]) or a["lstrip"] or a["rstrip"] for a in added))
        # The library's own cache of words costs more than it saves behind the ones here.
        self.model = models.BPE(parts["model"]["vocab"], _merges(parts["model"]), cache_capacity=0) if self.by_parts else None
        self.characters = _byte_characters()
        self.parts: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    @property
    def size(self) -> int:
        """Number of ids, added tokens included."""
        return self.library.get_vocab_size(with_added_tokens=True)

    def _whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _word(self, shown: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(shown)]
        return pack(f"<{len(ids)}I", *ids)

    def _unit(self, unit: str) -> bytes:
        ids = self.units.get(unit)
        if ids is None:
            if len(self.units) > CACHED_PARTS:
                self.units.clear()
            ids = self._word(unit.encode().decode("latin-1").translate(self.characters))
            if len(unit) <= LONGEST_CACHED:
                self.units[unit] = ids
        return ids

    def _part(self, part: str) -> bytes:
        """Ids of a part with its leading space."""
        if part.isascii() and part.isalpha():
            return self._word(self.characters[32] + part)
        if _SIMPLE.fullmatch(part):
            return b"".join(map(self._unit, _UNITS.findall(" " + part)))
        return self._whole(" " + part)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if not self.by_parts or not text:
            return self._whole(text)
        first, *parts = re.split(r"(?<=\S) ", text) if re.search(r"\s ", text) else text.split(" ")
        known = self.parts
        found = list(map(known.get, parts))
        if None in found:
            if len(known) > CACHED_PARTS:
                known.clear()
            for i, ids in enumerate(found):
                if ids is None:
                    found[i] = ids = self._part(parts[i])
                    if len(parts[i]) <= LONGEST_CACHED:
                        known[parts[i]] = ids
        return self._whole(first) + b"".join(found)


@lru_cache(maxsize=2)
def text_tokenizer(definition: bytes) -> TextTokenizer:
    """One tokenizer per definition and worker process, so that its cache outlives a task."""
    return TextTokenizer(definition)
