"""Quality scores from supervised embeddings of hashed words and character n-grams.

Every word and every character n-gram of a word hashes to a learned vector. A document is the average
of the vectors of all its features, and a softmax over that average gives its classes. As both steps
are linear, a learned model keeps one number for each feature, and a word's features add up to a
number that is cached.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrow import map_rows
from starmart.llm.shingles import mixed

BUCKETS = 1 << 17
NGRAMS = (2, 3, 4)
DIMENSIONS = 8
SAMPLE_ROWS = 3000
EPOCHS = 12
RATE = 2.0
CACHED_WORDS = 300_000
BATCH_ROWS = 256
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words, and the index of the word that each belongs to.

    A word counts with a mark on either side, so that its n-grams tell where they stand.
    """
    marked = [b"\x02" + w.encode() + b"\x03" for w in words]
    data = np.frombuffer(b"".join(marked), np.uint8).astype(np.uint64)
    lengths = np.array([len(m) for m in marked])
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = np.add.reduceat(mixed(data + BASE * (place.astype(np.uint64) + np.uint64(1))), np.cumsum(lengths) - lengths)
    hashed, owners = [mixed(whole)], [np.arange(len(words))]
    for n in NGRAMS:
        if len(data) < n:
            continue
        run = np.full(len(data) - n + 1, n, np.uint64)
        for i in range(n):
            run = run * BASE + data[i:len(run) + i]
        inside = owner[:len(run)] == owner[n - 1:]
        hashed.append(mixed(run[inside]))
        owners.append(owner[:len(run)][inside])
    return (np.concatenate(hashed) % np.uint64(BUCKETS)).astype(np.int32), np.concatenate(owners)


@dataclass
class QualityModel:
    """What each hashed feature adds to the log-odds of class 1, and the log-odds without any."""

    weights: np.ndarray
    bias: float
    known: dict[str, int] = field(default_factory=dict)
    sums: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "sums": None}

    def scores(self, texts: list[str | None]) -> list[float]:
        """Probability of class 1 for each text."""
        split = [(t or "").split() for t in texts]
        words = {w for s in split for w in s}
        new = words - self.known.keys()
        if self.sums is None or len(self.known) + len(new) > len(self.sums):
            new = words
            self.known, self.sums = {}, np.zeros((max(CACHED_WORDS, 2 * len(new)), 2))
        if new:
            listed, at = list(new), len(self.known)
            features, owner = word_features(listed)
            self.known.update(zip(listed, range(at, at + len(listed)), strict=True))
            self.sums[at:at + len(listed), 0] = np.bincount(owner, self.weights[features], len(listed))
            self.sums[at:at + len(listed), 1] = np.bincount(owner, minlength=len(listed))
        odds = []
        for s in split:
            total, count = self.sums[list(map(self.known.__getitem__, s))].sum(0) if s else (0.0, 1.0)
            odds.append(self.bias + total / count)
        return (1 / (1 + np.exp(-np.clip(odds, -500, 500)))).tolist()


def _train(examples: list[tuple[int, np.ndarray, np.ndarray]], seed: int = 1) -> QualityModel:
    """Stochastic gradient descent over documents given as class, distinct features and their shares."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((2, DIMENSIONS)), np.zeros(2)
    steps, done = EPOCHS * max(1, len(examples)), 0
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            label, features, shares = examples[i]
            hidden = shares @ vectors[features]
            odds = output @ hidden + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            rate = RATE * (1 - done / steps)
            back = error @ output
            output -= rate * np.outer(error, hidden)
            bias -= rate / 10 * error
            vectors[features] -= rate * len(features) ** 0.5 * np.outer(shares, back)
            done += 1
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn to tell class 1 of ``label`` from class 0.

    About ``sample_rows`` rows are used, chosen by a hash of ``key``; rows without a text or with
    another label are not. Without any rows every score is one half.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isin(0, 1))
    share = sample_rows / max(1, usable.count())
    chosen = usable.where(F.abs(F.xxhash64(F.col(key)) % 1_000_000) < share * 1_000_000)

    def features(labels: list[int], texts: list[str]) -> Iterator[tuple]:
        for y, value in zip(labels, texts, strict=True):
            words = value.split()
            if words:
                found, counts = np.unique(word_features(words)[0], return_counts=True)
                yield y, found.astype("<i4").tobytes(), (counts / counts.sum()).astype("<f4").tobytes()

    rows = map_rows(chosen.select(F.col(label).cast("int").alias("y"), F.col(text).alias("t")), "y int, f binary, s binary", features).toPandas()
    return _train([(y, np.frombuffer(f, "<i4"), np.frombuffer(s, "<f4")) for y, f, s in rows.itertuples(index=False)])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of class 1 for every whole text, in column ``name``.

    A null or empty text has no features and gets what the model gives without any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            made = []
            for start in range(0, len(texts), BATCH_ROWS):
                made += shared.value.scores(texts[start:start + BATCH_ROWS].to_pylist())
            yield pa.array(made, pa.float64())

    return docs.withColumn(name, F.arrow_udf(score, "double")(F.col(text)))
