"""Language identification by unigram models over a fixed vocabulary of word pieces.

A language gives each piece a probability. A word can be cut into pieces in many ways; its
probability is the sum over all of them, found by the forward algorithm. The piece probabilities are
learned by expectation maximisation, which spreads each word over its cuts in the same way. No piece
crosses a word, so a text's probability is the product over its words, and words met before come
from a cache.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import hand_over_few
from starmart.llm.pieces import SPACE

UNKNOWN = "und"
SAMPLE_ROWS = 3000
ROUNDS = 4
CACHED_WORDS = 300_000
CACHED_LETTERS = 10 * CACHED_WORDS
BATCH_ROWS = 256

_RUNS = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    runs = _RUNS.findall((text or "").lower())
    if runs and not "".join(runs).isalpha():  # fractions, Roman numerals and the like are no letters
        return [word for run in runs for word in "".join(c if c.isalpha() else " " for c in run).split()]
    return runs


def piece_vocabulary(model: bytes) -> list[str]:
    """The pieces of a SentencePiece model that consist of letters, in lower case."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = {library.id_to_piece(i).lower() for i in range(len(library))}
    return sorted(p for p in pieces if p == SPACE or p.removeprefix(SPACE).isalpha())


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, one row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


class PieceTable:
    """Finds many pieces at once by a hash of their letters, in two tables: the second takes clashes."""

    SLOTS = 20
    FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.hashes = np.zeros(self.size + 1, np.uint64)
        for i, piece in enumerate(pieces):
            run = np.zeros(1, np.uint64)
            for letter in _letters([piece])[0]:
                run = self.extend(run, letter)
            self.hashes[i] = run[0]
        self.tables = np.full((2, 1 << self.SLOTS), self.size, np.int32)
        first = self._slots(self.hashes[:-1], 0)
        self.tables[0, first] = np.arange(self.size)
        clashed = np.flatnonzero(self.tables[0, first] != np.arange(self.size))
        self.tables[1, self._slots(self.hashes[clashed], 1)] = clashed

    @staticmethod
    def extend(run: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Hash of a run of letters and the letter after it."""
        return (run + letter + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)

    def _slots(self, hashes: np.ndarray, table: int) -> np.ndarray:
        return (hashes * self.FACTORS[table]) >> np.uint64(64 - self.SLOTS)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or the number of pieces if there is none."""
        found = self.tables[0][self._slots(hashes, 0)]
        missed = np.flatnonzero(self.hashes[found] != hashes)
        again = self.tables[1][self._slots(hashes[missed], 1)]
        found[missed] = np.where(self.hashes[again] == hashes[missed], again, self.size)
        return found


@dataclass
class PieceUnigrams:
    """Piece probabilities of each language; the last two rows are an unknown letter and no piece.

    ``usual`` is the mean log-probability of a letter in the texts that each language was learned from.
    """

    pieces: PieceTable
    languages: list[str]
    chances: np.ndarray
    usual: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None
    letters: int = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None, "letters": 0}

    def lattices(self, words: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words of equal length, with the piece at each [word, last letter, length - 1]."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        letter, none = self.pieces.size, self.pieces.size + 1
        for length, group in by_length.items():
            letters = _letters([SPACE + w for w in group])
            longest = min(length + 1, self.pieces.longest)
            found = np.full((len(group), length + 1, longest), none, np.int32)
            run = np.zeros_like(letters)
            for n in range(longest):
                run = PieceTable.extend(run[:, :length + 1 - n], letters[:, n:])
                met = self.pieces.find(run.ravel()).reshape(run.shape)
                found[:, n:, n] = np.where(met == letter, none, met) if n else met
            yield group, found

    @staticmethod
    def forward(chances: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Log-probability of all cuts up to each letter, for every word of a lattice and every language."""
        count, length, longest = found.shape
        logs = np.zeros((count, length + 1, chances.shape[1]))
        recent = np.zeros((count, longest, chances.shape[1]))
        recent[:, 0], scale = 1, np.zeros((count, chances.shape[1]))
        for end in range(length):
            reach = min(end + 1, longest)
            new = np.einsum("wnl,wnl->wl", recent[:, :reach], chances[found[:, end, :reach]])
            logs[:, end + 1] = np.log(new) + scale
            recent = np.concatenate([new[:, None], recent[:, :-1]], 1)
            if end % 8 == 7:  # long words would become too unlikely for a number
                top = recent.max(1)
                recent, scale = recent / top[:, None], scale + np.log(top)
        return logs

    def word_rows(self, words: set[str]) -> None:
        """Make sure that the log-probabilities of these words are in the cache."""
        new = words - self.known.keys()
        if self.scores is None or len(self.known) + len(new) > len(self.scores) or self.letters > CACHED_LETTERS:
            new = words
            self.known, self.letters, self.scores = {}, 0, np.zeros((max(CACHED_WORDS, 2 * len(new)), len(self.languages)))
        for group, found in self.lattices(new):
            at = len(self.known)
            self.known.update(zip(group, range(at, at + len(group)), strict=True))
            self.letters += len(group) * len(group[0])
            self.scores[at:at + len(group)] = self.forward(self.chances, found)[:, -1]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, float | None]]:
        """The likeliest language of each text, its probability, all being as likely beforehand, and how strange it is there."""
        split = [words_of(t) for t in texts]
        self.word_rows({w for words in split for w in words})
        for words in split:
            if not words:
                yield UNKNOWN, 0.0, None
                continue
            total = self.scores[list(map(self.known.__getitem__, words))].sum(0)
            best = int(total.argmax())
            strange = total[best] / sum(map(len, words)) / self.usual[best]
            yield self.languages[best], float(1 / np.exp(total - total[best]).sum()), float(strange)


def _learn(vocabulary: list[str], counts: dict[str, Counter]) -> PieceUnigrams:
    languages = sorted(counts)
    size = len(vocabulary) + 2
    model = PieceUnigrams(PieceTable(vocabulary), languages, np.zeros((size, len(languages))), np.zeros(len(languages)))
    for column, language in enumerate(languages):
        lattices = [(np.array([counts[language][w] for w in group], float), found) for group, found in model.lattices(counts[language])]
        chances = np.full((size, 1), 1 / size)
        chances[-1] = 0
        for _ in range(ROUNDS):
            expected, likelihood = np.full(size, 0.01), 0.0
            for weights, found in lattices:
                length, turned = found.shape[1], np.full_like(found, size - 1)
                for n in range(found.shape[2]):
                    turned[:, n:, n] = found[:, n:, n][:, ::-1]
                before, after = model.forward(chances, found)[..., 0], model.forward(chances, turned)[:, ::-1, 0]
                likelihood += weights @ before[:, -1]
                for n in range(found.shape[2]):
                    ending = found[:, n:, n]
                    used = chances[ending, 0] * np.exp(before[:, :length - n] + after[:, n + 1:] - before[:, -1:]) * weights[:, None]
                    expected += np.bincount(ending.ravel(), used.ravel(), size)
            expected[-1] = 0
            chances = (expected / expected.sum())[:, None]
        model.chances[:, column] = chances[:, 0]
        model.usual[column] = likelihood / sum(len(w) * n for w, n in counts[language].items())
    return model


def fit_languages(labelled: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", language: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> PieceUnigrams:
    """Learn the piece probabilities of each language of ``labelled``.

    About ``sample_rows`` rows are used, chosen by a hash of ``key`` and shared evenly among the
    languages; what a rare one leaves goes to the others. Rows without a text or language are not used.
    The pieces come from a SentencePiece model. Without any rows there is no language.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    sizes, rest, each = dict(map(tuple, usable.groupBy(language).count().collect())), sample_rows, 0.0
    for done, size in enumerate(sorted(sizes.values())):
        each = rest / (len(sizes) - done)
        rest -= min(size, each)
    shares = [F.lit(x) for name, size in sizes.items() for x in (name, each / size)]
    share = F.create_map(*shares)[F.col(language)] if shares else F.lit(0.0)
    chosen = usable.where(F.abs(F.xxhash64(F.col(key)) % 1_000_000) < share * 1_000_000).select(F.col(language).alias("l"), F.col(text).alias("t"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = Counter((l, w) for l, t in zip(*(c.to_pylist() for c in batch.columns), strict=True) for w in words_of(t))
            yield pa.RecordBatch.from_pydict({"l": [k[0] for k in counted], "w": [k[1] for k in counted], "n": list(counted.values())},
                                             pa.schema({"l": pa.string(), "w": pa.string(), "n": pa.int64()}))

    counts: dict[str, Counter] = {}
    for l, w, n in chosen.mapInArrow(count, "l string, w string, n bigint").groupBy("l", "w").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts.setdefault(l, Counter())[w] = n
    return _learn(piece_vocabulary(model), counts)


def identify_languages(docs: DataFrame, model: PieceUnigrams, text: str = "text", names: tuple[str, str, str] = ("lang_pred", "score", "strangeness")) -> DataFrame:
    """``docs`` with the predicted language of every whole text, its probability, and how strange the text is in it.

    The strangeness is near 1 for texts like those learned from, and higher the less likely the letters
    are. A null text, or one without a letter, is ``und`` with probability 0 and no strangeness, and so is
    every text if the model knows no language. The columns ``names`` replace any of these names.
    """
    hand_over_few(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model, kinds = shared.value, (pa.string(), pa.float64(), pa.float64())
        for texts in batches:
            made = []
            for start in range(0, len(texts), BATCH_ROWS):
                part = texts[start:start + BATCH_ROWS].to_pylist()
                made += model.predict(part) if model.languages else [(UNKNOWN, 0.0, None)] * len(part)
            columns = zip(*made, strict=True) if made else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["l", "p", "s"])

    found = F.arrow_udf(predict, "l string, p double, s double")(F.col(text))
    return docs.withColumn("__found", found).withColumns(dict(zip(names, (F.col("__found")[c] for c in "lps"), strict=True))).drop("__found")
