"""Frequent phrases whose words belong together, counted exactly after a sample has proposed them.

A phrase is only frequent if all its parts are. A sample of the texts proposes phrases. One pass over
all texts then counts every proposed phrase and its negative border: the phrases that are not proposed
though the two phrases one word shorter inside them are. If a phrase of the border turns out to be frequent, longer
ones may have been missed, and a further pass counts all that are still undecided: those without
any part known to be rare. After it none is left.

These passes count hashes, of which most belong to rare phrases. A last one spells out the frequent
phrases and counts them by their words, so that phrases with equal hashes are told apart.

The tasks know a set of phrases by a bit field of fixed size that may also hold some too many.
These are counted in vain but change no result, so the field never has to grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.texts import byte_values, flat, mixed, powers, slices, stored

#: Bytes that end a piece; no phrase goes beyond one.
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Bits of the field that holds a set of phrases, and the number of them that each phrase sets.
FIELD_BITS, PROBES = 1 << 26, 2
#: Share of the texts in the sample, and how far below its expected count there a phrase is still proposed.
SAMPLE, CAUTION = 1 / 16, 0.5
#: Bytes of text that a task splits into words at once, and hashes whose counts it adds up before it passes them on.
SLICE, MERGED = 512 << 10, 1 << 20

_VALUES = byte_values(BREAKS + b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BREAK = np.isin(np.arange(256), np.frombuffer(BREAKS, np.uint8))


class Phrases:
    """Words of a slice of texts, and a 64-bit hash for the phrase of each length at each word.

    ``hashes[k - 1]`` belongs to phrases of ``k`` words and ``whole[k - 1]`` tells whether one begins
    at the word and stays within its piece.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, most: int):
        coded = _VALUES[data]
        inside = coded != 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.data, self.inside = data, inside
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        self.text = np.searchsorted(offsets, self.starts, "right") - 1
        up, down = powers(len(data) + 1)
        words = mixed(np.add.reduceat(coded * up[:-1], self.starts) * down[self.starts]) if len(self.starts) else np.empty(0, np.uint64)
        broken = np.cumsum(_BREAK[data])
        piece = broken[self.starts] if len(self.starts) else self.starts
        follows = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])
        self.hashes, self.whole = [mixed(words + languages[self.text])], [np.ones(len(words), bool)]
        for k in range(1, most):
            longer, fits = np.zeros_like(words), np.zeros(len(words), bool)
            n = max(0, len(words) - k)
            longer[:n] = mixed(self.hashes[-1][:n] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
            fits[:n] = self.whole[-1][:n] & follows[k - 1 :]
            self.hashes.append(longer)
            self.whole.append(fits)

    def written(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words at the words ``at``, in lower case and joined by one space."""
        if not hasattr(self, "_line"):
            length = self.ends - self.starts
            self._begin = np.r_[0, np.cumsum(length + 1)]
            place = np.flatnonzero(self.inside)
            self._line = np.full(self._begin[-1], 32, np.uint8)
            self._line[place - np.repeat(self.starts - self._begin[:-1], length)] = _LOWER[self.data[place]]
        begin, length = self._begin[at], self._begin[at + size] - 1 - self._begin[at]
        offsets = np.r_[0, np.cumsum(length)]
        letters = self._line[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)]
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _held(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the field holds each hash; never false for one that was put in."""
    out = np.ones(len(hashes), bool)
    for i in range(PROBES):
        bit = (hashes >> np.uint64(32 * i)) % np.uint64(len(field) * 64)
        out &= (field[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) != 0
    return out


def _with_both_parts(flags: np.ndarray) -> np.ndarray:
    """Whether the phrases one word shorter at a word and at the next one are both flagged."""
    return flags & np.r_[flags[1:], np.zeros(min(1, len(flags)), bool)]


def counted_at(phrases: Phrases, proposed: np.ndarray, frequent: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``length, words, proposed`` for what a pass has to count: the words at which such phrases begin.

    Without ``frequent`` these are the proposed phrases and their negative border; with it, those
    that the first pass left out and that have no part it found to be rare.
    """
    possible = np.ones(len(phrases.whole[0]), bool)
    known = possible
    for k, (hashes, whole) in enumerate(zip(phrases.hashes, phrases.whole), 1):
        first = whole & _with_both_parts(known) if k > 1 else whole
        known = first & _held(proposed, hashes)
        if frequent is None:
            yield k, np.flatnonzero(first), known
        else:
            left = whole & ~first & _with_both_parts(possible)
            possible = left | (first & _held(frequent, hashes))
            yield k, np.flatnonzero(left), known


def _sliced(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[pa.Array, Phrases]]:
    for part in slices(batches, limit=SLICE):
        languages = part.column("lang").dictionary_encode()
        seeds = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in languages.dictionary.to_pylist()]
        yield part.column("lang"), Phrases(*flat(part.column("text")), np.array(seeds, np.uint64)[languages.indices.to_numpy()], most)


def _sampled(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    for _, phrases in _sliced(batches, most):
        hashes, counts = np.unique(np.concatenate([h[w] for h, w in zip(phrases.hashes, phrases.whole)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    hashes, missed, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes)
    hashes = hashes[order]
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else order
    n = np.add.reduceat(n[order], starts) if len(hashes) else n
    return pa.RecordBatch.from_arrays([pa.array(hashes[starts].view(np.int64)), pa.array(missed[order[starts]]), pa.array(n)], ["hash", "missed", "n"])


def _counted(batches: Iterator[pa.RecordBatch], most: int, proposed: np.ndarray, frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for _, phrases in _sliced(batches, most):
        for k, at, known in counted_at(phrases, proposed, frequent):
            hashes, first, n = np.unique(phrases.hashes[k - 1][at], return_index=True, return_counts=True)
            parts.append((hashes, ~known[at[first]] & (k < most), n))
            held += len(hashes)
        if held > MERGED:
            merged, parts, held = _merged(parts), [], 0
            for at in range(0, len(merged), 1 << 16):  # in small pieces, as Spark copies each as a whole
                yield merged.slice(at, 1 << 16)
    if parts:
        yield _merged(parts)


def _spelled(batches: Iterator[pa.RecordBatch], most: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    def rows(lang, size, phrase, n):
        return pa.RecordBatch.from_arrays([lang, pa.array(np.full(len(lang), size, np.int32)), phrase, pa.array(n)], ["lang", "size", "phrase", "n"])

    for languages, phrases in _sliced(batches, most):
        yield rows(languages, 0, pa.array([""] * len(languages)), np.bincount(phrases.text, minlength=len(languages)))
        for k, (hashes, whole) in enumerate(zip(phrases.hashes, phrases.whole), 1):
            at = np.flatnonzero(whole & _held(frequent, hashes))
            if len(at):
                _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                yield rows(languages.take(pa.array(phrases.text[at[first]])), k, phrases.written(at[first], k), n)


def field_of(hashes: DataFrame, bits: int) -> np.ndarray:
    """A bit field that holds the column ``hash`` of all rows; at most its own size reaches the driver."""
    bit = lambda i: F.pmod(F.shiftrightunsigned("hash", 32 * i), F.lit(bits).cast("long")) if i else F.pmod(F.col("hash"), F.lit(bits).cast("long"))
    places = hashes.select(F.explode(F.array(*[bit(i) for i in range(PROBES)])).alias("bit"))
    one = F.expr("shiftleft(1L, cast(bit & 63 as int))")
    words = places.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    field = np.zeros(bits // 64, np.uint64)
    field[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return field


def frequent_phrases(spark: SparkSession, documents: DataFrame, least: int, most: int, sample: float = SAMPLE, bits: int = FIELD_BITS) -> DataFrame:
    """``lang, size, phrase, n``: all phrases of up to ``most`` words that occur ``least`` times, with their counts.

    The row of ``size`` 0 counts all words of the language. See ``collocations`` for what a phrase is.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    drawn = texts.sample(fraction=sample, seed=11).mapInArrow(lambda b: _sampled(b, most), "hash long, n long")
    proposals = drawn.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= max(2, CAUTION * sample * least))
    proposed = field_of(proposals, bits)

    def counts(frequent: np.ndarray | None) -> DataFrame:
        found = texts.mapInArrow(lambda b: _counted(b, most, proposed, frequent), "hash long, missed boolean, n long")
        return stored(spark, found.groupBy("hash", "missed").agg(F.sum("n").alias("n")).where(F.col("n") >= least), "phrase-hashes")

    found = counts(None)
    if not found.where("missed").isEmpty():
        found = found.unionByName(counts(field_of(found, bits)))
    frequent = field_of(found, bits)
    spelled = texts.mapInArrow(lambda b: _spelled(b, most, frequent), "lang string, size int, phrase string, n long")
    return spelled.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def scored(frequent: DataFrame) -> DataFrame:
    """``lang, size, phrase, a, l, r, n, score`` of the phrases of two words and more in ``frequent``.

    ``score`` is ``floor(1000 * a * n / (l * r))`` at the cut of the phrase into two parts that gives the
    least, the first of equal ones: ``a``, ``l`` and ``r`` count the phrase and its parts, ``n`` all words.
    """
    part = lambda name, n: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    totals = F.broadcast(frequent.where("size = 0").select("lang", F.col("n").alias("words")))  # one row for each language
    cuts = frequent.where("size > 1").withColumnRenamed("n", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(38,0)") * exact("a") * exact("words"), exact("l") * exact("r"))
    least = cuts.groupBy("lang", "size", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r", F.col("words").alias("n"))).alias("x"))
    return least.select("lang", "size", "phrase", "a", "x.l", "x.r", "x.n", "x.score")


def collocations(
    spark: SparkSession, documents: DataFrame, least: int = 100, most: int = 5, share: int = 100, top: int = 2000, sample: float = SAMPLE, bits: int = FIELD_BITS
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language of ``documents`` (``text, lang``).

    Texts are cut into pieces at ASCII punctuation and line breaks, and pieces into words at blanks
    and tabs; A-Z count as a-z. Phrases of 2 to ``most`` words that occur at least ``least`` times are
    scored (see ``scored``), overlapping occurrences included. A phrase is left out if a longer
    frequent one around it occurs at least ``share`` percent as often. Ties go to the more frequent
    phrase, then to the first in byte order.

    Null texts are empty and a null language is ``und``. Repeated rows count as often as they occur.
    An empty table gives an empty result.
    """
    frequent = stored(spark, frequent_phrases(spark, documents, least, most, sample, bits), "frequent-phrases")
    # a longer phrase that occurs often enough has a part one word longer than this one that does, too
    around = frequent.where("size > 2").select("lang", "n", F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = scored(frequent).join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
