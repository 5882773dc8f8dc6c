"""A text quality classifier: averaged n-gram embeddings with a softmax output.

A text is the average of learned vectors of its words and character n-grams,
found by hashing, and a softmax layer turns the average into the chance of
good quality. Both are trained together by stochastic gradient descent on a
bounded sample of labelled texts. Since the output layer is linear, scoring
needs only one number per hash bucket: the table sent to the executors has
half a megabyte, and scoring adds up looked-up numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 17
_GRAMS = (2, 3)  # character n-gram lengths
_SHIFT = np.uint32(32 - 17)
_FEATURE_RATE = 20.0  # makes up for the small share that each feature has in a text
_CHUNK = 1 << 20  # characters handled at once, so long texts need little memory


def features(text: str | None) -> list[np.ndarray]:
    """Hash buckets of a text's character n-grams, words and repeated words."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for at in range(0, len(codes), _CHUNK):
        part = codes[at : at + _CHUNK]
        for n in _GRAMS:
            gram = np.full(max(0, len(part) - n + 1), n, np.uint32)
            for k in range(n):
                gram = gram * np.uint32(0x01000193) + part[k : len(part) - n + 1 + k]
            found.append((gram * np.uint32(0x9E3779B1)) >> _SHIFT)
        blank = part <= 32
        first = ~blank & np.concatenate(([True], blank[:-1]))
        starts = np.flatnonzero(first)
        if len(starts):
            # A word is its characters, each scrambled with its place, summed up.
            place = (np.arange(len(part)) - starts[np.cumsum(first) - 1]).astype(np.uint32)
            scrambled = (part + place * np.uint32(0x85EBCA6B)) * np.uint32(0xC2B2AE35)
            scrambled ^= scrambled >> np.uint32(15)
            words = np.add.reduceat(np.where(blank, np.uint32(0), scrambled), starts, dtype=np.uint32)
            found.append((words * np.uint32(0x27D4EB2F)) >> _SHIFT)
            # Whether a word repeats the one before it, whatever the word is.
            found.append((words[1:] == words[:-1]).astype(np.uint32))
    return found


def feature_shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hash buckets of a text and the share of its features that each has."""
    buckets, counts = np.unique(np.concatenate([np.empty(0, np.uint32), *features(text)]), return_counts=True)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


@dataclass
class QualityModel:
    """Evidence per hash bucket and a constant, in units of log odds."""

    evidence: np.ndarray
    constant: float

    def score(self, text: str | None) -> float:
        """The chance, 0 to 1, that a text is of good quality."""
        parts = features(text)
        n = sum(map(len, parts))
        total = sum(float(self.evidence[p].sum(dtype=np.float64)) for p in parts)
        return float(1 / (1 + np.exp(-np.clip(self.constant + total / max(n, 1), -50, 50))))


def train(rows: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 0) -> QualityModel:
    """Fit the model to the ``feature_shares`` of texts, each with a label of 0 or 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (_BUCKETS, dimensions)).astype(np.float32)
    output, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(rows)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            buckets, shares, label = rows[i]
            average = shares @ vectors[buckets]
            odds = np.exp((logits := average @ output + bias) - logits.max())
            error = odds / odds.sum()
            error[label] -= 1
            step = rate * (1 - done / steps)
            pull = output @ error
            output -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            vectors[buckets] -= (step * _FEATURE_RATE * shares)[:, None] * pull
            done += 1
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """The features of up to ``max_rows`` labelled texts, picked by a hash of their key.

    Rows without a key or with a label other than 0 and 1 are left out. Texts
    stay on the executors; what arrives here has a megabyte at most for each,
    however long it is.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    picked = usable.distinct().orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_rows)

    @F.pandas_udf("struct<buckets:binary,shares:binary>")
    def shares(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[part.tobytes() for part in feature_shares(t)] for t in texts], columns=["buckets", "shares"])

    found = docs.join(F.broadcast(picked), F.col(key) == F.col("_key")).select("_key", "_label", shares(text).alias("found"))
    rows = sorted((r[0], r[1], bytes(r[2][0]), bytes(r[2][1])) for r in found.collect())
    return [(np.frombuffer(buckets, np.uint32), np.frombuffer(part, np.float32), label) for _, label, buckets, part in rows]


def quality_score(model: QualityModel, text: str) -> Column:
    """The score of every text; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    # Keeps the optimizer from scoring again inside a later filter.
    return score.asNondeterministic()(F.col(text))
