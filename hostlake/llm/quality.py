"""Quality classifier learned without hand labels.

Overlapping heuristics vote good, bad or nothing on each text.  Expectation
maximisation over the counts of their vote patterns in the whole corpus estimates
how reliable each heuristic is and how likely each pattern is to mean a good text.
These posteriors are the labels for a linear scorer over hashed byte triples and the
heuristics' measurements, which also ranks texts on which the heuristics are silent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from hostlake.llm.bytetext import SPACE, Texts, Words, per_text, sums, words

SLOTS = 2048
LEVELS = 8

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>{}\\^~="])
_SHOUT = np.isin(np.arange(256), [ord(c) for c in "!?"])
_UPPER = np.isin(np.arange(256), [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
_LETTER = _UPPER | np.isin(np.arange(256), [ord(c) for c in "abcdefghijklmnopqrstuvwxyz"])
_WORDLIKE = (np.arange(256) >= 128) | _LETTER | SPACE | np.isin(np.arange(256), [ord(c) for c in "0123456789"])
_STOP = np.isin(np.arange(256), [ord(c) for c in ".!?:;\"'"])

#: Heuristics: measurement, vote good up to, vote bad from.  Between the two they abstain.
HEURISTICS = {
    "symbols_per_word": (0.05, 0.3),
    "other_character_share": (0.06, 0.1),
    "capital_share": (0.2, 0.5),
    "shouts_per_word": (0.05, 0.3),
    "word_repeats_previous": (0.03, 0.2),
    "common_word_share": (0.2, 0.45),
    "uses_per_distinct_word": (5.0, 10.0),
    "words_per_sentence_end": (40.0, 150.0),
    "word_length_off": (3.0, 6.0),
}


def measure(texts: Texts, found: Words) -> np.ndarray:
    """One row per text with the measurement of each heuristic.  Texts without words have zeros."""
    n = len(texts)
    total = sums(found.text, None, n)
    least = np.maximum(total, 1)
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    # Share of the text's most frequent word, from runs of equal (text, word) after sorting.
    key = np.sort(found.text.astype(np.uint64) << np.uint64(40) | found.hash >> np.uint64(24))
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][:len(key)])
    most = np.zeros(n)
    np.maximum.at(most, (key[first] >> np.uint64(40)).astype(np.int64), np.diff(np.r_[first, len(key)]))
    length = sums(found.text, (found.end - found.start).astype(float), n) / least
    return np.stack([
        texts.count(_SYMBOL) / least,
        texts.count(~_WORDLIKE) / (texts.count(~SPACE) + 30),
        texts.count(_UPPER) / np.maximum(texts.count(_LETTER), 1),
        texts.count(_SHOUT) / least,
        sums(found.text[again], None, n) / least,
        np.where(total >= 20, most / least, 0),
        total / np.maximum(sums((key[first] >> np.uint64(40)).astype(np.int64), None, n), 1),
        total / np.maximum(texts.count(_STOP), 1),
        np.where(total > 0, np.abs(length - 6), 0),
    ], 1)


def votes(measured: np.ndarray) -> np.ndarray:
    """Votes per heuristic: 0 bad, 1 good, 2 none."""
    good, bad = np.array(list(HEURISTICS.values())).T
    return np.where(measured >= bad, 0, np.where(measured <= good, 1, 2))


@F.arrow_udf(IntegerType())
def vote_pattern(column: pa.Array) -> pa.Array:
    """All votes on a text as one number in base 3; null texts count as empty."""
    scale = 3 ** np.arange(len(HEURISTICS))
    return pa.array(per_text(column, lambda t: votes(measure(t, words(t))) @ scale, np.int64).astype(np.int32))


def estimate_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Posterior of "good" for each vote pattern, and the accuracy of each heuristic's bad votes.

    ``patterns`` has a row of votes per pattern.  Texts are bad in different ways, so
    the mixture has one class of good texts and one for each heuristic's kind of bad
    text; each class has its own vote rates.  A kind is taken as bad if its texts get
    1.5 bad votes or more on average, that is, if overlapping heuristics confirm one
    another; what a lone heuristic dislikes stays good.
    """
    one_hot, bad = np.eye(3)[patterns], patterns == 0
    belief = np.c_[~bad.any(1), bad / np.maximum(bad.sum(1, keepdims=True), 1)]
    for _ in range(rounds):
        weight = belief * counts[:, None]
        rates = np.einsum("pc,pjv->cjv", weight, one_hot) + 0.1
        rates /= rates.sum(2, keepdims=True)
        log = np.log((weight.sum(0) + 0.1) / (weight.sum() + 1)) + np.einsum("pjv,cjv->pc", one_hot, np.log(rates))
        new = np.exp(log - log.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        still = np.abs(new - belief).max(initial=0) < 1e-5
        belief = new
        if still:
            break
    confirmed = np.r_[False, rates[1:, :, 0].sum(1) >= 1.5]
    is_bad = belief[:, confirmed].sum(1)
    return 1 - is_bad, (counts * is_bad) @ bad / np.maximum(counts @ bad, 1)


def features(texts: Texts) -> np.ndarray:
    """Hashed features: shares of byte triples by slot (square roots), and the level of each measurement."""
    n, owner, data = len(texts), texts.owner(), texts.data.astype(np.uint32)
    triple = data[2:] | data[1:-1] << np.uint32(8) | data[:-2] << np.uint32(16)
    slot = (triple * np.uint32(2654435761)) >> np.uint32(32 - SLOTS.bit_length() + 1)
    count = sums((owner[2:] * SLOTS + slot)[owner[2:] == owner[:-2]], None, n * SLOTS).reshape(n, SLOTS)
    out = np.zeros((n, SLOTS + LEVELS * len(HEURISTICS)), np.float32)
    out[:, :SLOTS] = np.sqrt(count / np.maximum(count.sum(1, keepdims=True), 1))
    # A measurement's level goes from half of its good limit to past its bad one in equal ratios.
    good, bad = np.array(list(HEURISTICS.values())).T
    place = np.log2((measure(texts, words(texts)) / good).clip(1e-9)) / np.log2(bad / good)
    level = (2 + 3 * place).clip(0, LEVELS - 1).astype(int)
    out[np.arange(n)[:, None], SLOTS + LEVELS * np.arange(len(good)) + level] = 1
    return out


@dataclass
class QualityModel:
    """Linear scorer, with the estimated accuracy of each heuristic's bad votes for inspection."""

    weights: np.ndarray
    bias: float
    accuracy: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        """Probability that each text is good."""
        return 1 / (1 + np.exp(-(features(texts) @ self.weights + self.bias).clip(-50, 50)))


def train_scorer(x: np.ndarray, y: np.ndarray, steps: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by accelerated gradient steps."""
    w, ahead, b = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32), 0.0
    y, rate = y.astype(np.float32), 4 / (2 + len(HEURISTICS))
    for step in range(steps):
        off = 1 / (1 + np.exp(-(x @ ahead + np.float32(b)).clip(-50, 50))) - y
        new = ahead - np.float32(rate) * (off @ x / np.float32(len(y)) + np.float32(penalty) * ahead)
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
        b -= rate * float(off.mean())
    return w, b


def fit_quality(documents: DataFrame, text: str = "text", training_texts: int = 4000) -> QualityModel:
    """Estimate the heuristics over all documents, then train the scorer on about ``training_texts`` of them.

    The training texts are picked by a hash of the text, each once however many copies it has; the
    bound keeps the driver's share fixed at any corpus size.  Without documents every text scores 0.5.
    """
    rows = documents.select(F.col(text).alias("text")).where("text is not null")
    counted = rows.groupBy(vote_pattern("text").alias("pattern")).agg(F.count("*").alias("n")).toPandas()
    width = SLOTS + LEVELS * len(HEURISTICS)
    if not len(counted):
        return QualityModel(np.zeros(width, np.float32), 0.0, np.zeros(len(HEURISTICS)))
    pattern, n = counted["pattern"].to_numpy(), counted["n"].to_numpy()
    posterior, accuracy = estimate_reliability(pattern[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3, n)

    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        return pa.array([row.astype(np.float16).tobytes() for row in per_text(column, features, np.float32)], pa.binary())

    share = min(1.0, training_texts / n.sum())
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).distinct()
    sample = sample.select(vote_pattern("text").alias("pattern"), packed("text").alias("x")).toPandas()
    if not len(sample):
        return QualityModel(np.zeros(width, np.float32), 0.0, accuracy)
    x = np.frombuffer(b"".join(sample["x"]), np.float16).reshape(len(sample), width).astype(np.float32)
    order = np.argsort(pattern)
    weights, bias = train_scorer(x, posterior[order][np.searchsorted(pattern[order], sample["pattern"].to_numpy())])
    return QualityModel(weights, bias, accuracy)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good.  A text that is null or has no word scores 0."""
    @F.arrow_udf("double")
    def scored(column: pa.Array) -> pa.Array:
        return pa.array(per_text(column, model.score, np.float64))

    return F.when(F.coalesce(F.regexp_like(text, F.lit(r"[^ \t-\r]")), F.lit(False)), scored(text)).otherwise(F.lit(0.0))
