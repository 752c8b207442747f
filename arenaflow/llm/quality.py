"""Quality of texts from weak labels.

Simple labellers each look at one trait of a text and vote for good, for bad or not at all. They
overlap and err, so expectation-maximisation estimates how often each one is right from how their
votes agree over the whole corpus. The resulting probability that a text is good then teaches a
linear scorer over hashed byte trigrams, which generalises beyond the labellers' thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.texts import flat, slices

#: log2 of the hashed trigrams.
HASH_BITS = 12
#: Labellers: a trait, and the values up to which it speaks for a good and from which for a bad text.
LABELLERS = {
    "symbols": (0.06, 0.12),  # share of ASCII signs among the characters that are not white space
    "capitals": (0.10, 0.30),  # share of A-Z among the ASCII letters
    "bare_signs": (0.02, 0.10),  # share of words that are signs only
    "doubled_signs": (0.005, 0.05),  # signs that follow the same sign, by words
    "shouts": (0.05, 0.25),  # exclamation marks by words
    "long_words": (12.0, 20.0),  # mean bytes of a word
}
_SIGN = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_UPPER, _LOWER = ((np.arange(256) >= ord(a)) & (np.arange(256) <= ord(b)) for a, b in ("AZ", "az"))


def traits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each labeller and one column for each text; a text without words has only nan."""

    def by_text(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return (sums[offsets[1:]] - sums[offsets[:-1]]).astype(float)

    sign, blank = _SIGN[data], _SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[offsets] = True
    begins = ~blank & (edge[:-1] | np.r_[True, blank[:-1]][: len(data)])
    doubled = sign & ~edge[:-1] & (data == np.r_[0, data[:-1]][: len(data)])
    start = np.flatnonzero(begins)
    inner = np.r_[0, np.cumsum(~sign & ~blank)]
    stop = np.r_[start[1:], len(data)]
    bare = np.zeros(len(data), bool)
    bare[start[inner[stop] == inner[start]]] = True
    words, shown, upper = by_text(begins), by_text(~blank), by_text(_UPPER[data])
    with np.errstate(invalid="ignore", divide="ignore"):
        letters = upper + by_text(_LOWER[data])
        return np.stack(
            [by_text(sign) / shown, np.where(letters > 0, upper / letters, np.nan), by_text(bare) / words, by_text(doubled) / words, by_text(data == ord("!")) / words, shown / words]
        )


def votes(values: np.ndarray) -> np.ndarray:
    """1 for good, 0 for bad and 2 for no vote."""
    good, bad = np.array(list(LABELLERS.values())).T[:, :, None]
    return np.where(values <= good, 1, np.where(values >= bad, 0, 2))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text is good for each pattern of votes that ``counts`` texts have.

    Starts from the majority. Accuracies are estimated for good and bad texts apart, with one
    imagined right and wrong vote each, so that no labeller counts as infallible.
    """
    cast, agree = patterns != 2, patterns == 1
    good = (agree.sum(1) + 1) / (cast.sum(1) + 1.5)
    for _ in range(rounds):
        share = np.clip((counts @ good) / max(counts.sum(), 1), 1e-3, 1 - 1e-3)
        odds = np.log(share / (1 - share))
        score = np.full(len(patterns), odds)
        rates = [((counts * w) @ agree + (2 if w is good else 1)) / ((counts * w) @ cast + 3) for w in (good, 1 - good)]
        score += np.where(agree, np.log(rates[0] / rates[1]), 0).sum(1) + np.where(cast & ~agree, np.log((1 - rates[0]) / (1 - rates[1])), 0).sum(1)
        new = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def trigrams(data: np.ndarray) -> np.ndarray:
    """The hashed trigram that begins at each byte; the last two bytes have padding behind."""
    code = np.zeros(len(data) + 2, np.uint32)
    code[: len(data)] = data
    code = code[:-2] | code[1:-1] << np.uint32(8) | code[2:] << np.uint32(16)
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        cast = votes(traits(*flat(part.column("text"))))
        codes = (cast * 3 ** np.arange(len(cast))[:, None]).sum(0)
        patterns, counts = np.unique(codes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(patterns.astype(np.int64)), pa.array(counts.astype(np.int64))], ["pattern", "n"])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = flat(part.column("text"))
        grams, cast = trigrams(data), votes(traits(data, offsets))
        counts = [(np.bincount(grams[a:b], minlength=1 << HASH_BITS) / max(b - a, 1)).astype(np.float32) for a, b in zip(offsets[:-1], offsets[1:])]
        codes = (cast * 3 ** np.arange(len(cast))[:, None]).sum(0)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(codes.astype(np.int64)), pa.array([c.tobytes() for c in counts], pa.binary())], ["doc_id", "pattern", "grams"])


def train_scorer(x: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic scorer for probabilities as targets, the constant last; both classes weigh the same."""
    scale = 1 / np.maximum(np.sqrt((x**2).mean(0)), 1e-4)
    x = np.c_[x * scale / np.sqrt(x.shape[1]), np.ones(len(x), np.float32)].astype(np.float32)
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    importance = target / share + (1 - target) / (1 - share)
    weights, mean, square = np.zeros((3, x.shape[1]))
    for step in range(1, steps + 1):
        slope = importance * (1 / (1 + np.exp(-(x @ weights.astype(np.float32)))) - target) / len(x)
        gradient = slope.astype(np.float32) @ x + 1e-4 * weights
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return np.r_[weights[:-1] * scale / np.sqrt(len(scale)), weights[-1]]


def fit(documents: DataFrame, sample: int = 3000) -> np.ndarray:
    """Learn the scorer from the votes over all ``documents`` and the texts of ``sample`` of them.

    The sample is chosen by a hash of ``doc_id``. Without documents every text scores 0.5.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(_votes, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()  # 3 ** 6 at most
    if not rows:
        return np.zeros((1 << HASH_BITS) + 1)
    codes = np.array([r.pattern for r in rows])
    good = dict(zip(codes.tolist(), estimate(codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3, np.array([r.n for r in rows], float))))
    total = sum(r.n for r in rows)
    key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    picked = texts.where(key <= int((1 << 40) * min(1.0, 1.2 * sample / total))).mapInArrow(_features, "doc_id long, pattern long, grams binary")
    found = picked.orderBy(F.xxhash64("doc_id"), "doc_id", "grams").limit(sample).toArrow()
    x = np.frombuffer(b"".join(found.column("grams").to_pylist()), np.float32).reshape(len(found), -1)
    return train_scorer(x, np.array([good[p] for p in found.column("pattern").to_pylist()])) if len(found) else np.zeros((1 << HASH_BITS) + 1)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = flat(part.column("text"))
        sums = np.r_[0, np.cumsum(weights[trigrams(data)])]
        size = np.diff(offsets)
        score = 1 / (1 + np.exp(-((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1) + weights[-1])))
        score = np.where(size > 0, score, 0.0)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(score >= 0.5)], ["doc_id", "score", "kept"])


def score_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score, kept`` for each row of ``documents`` (``doc_id, text``).

    ``score`` is the probability that the whole text is good, and ``kept`` marks those of at least
    0.5. Null and empty texts score 0.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda b: _score(b, weights), "doc_id long, score double, kept boolean")
