"""Byte strings that repeat within a corpus, found by anchors and ordered suffixes.

Every string of ``length`` bytes has an anchor: of the short grams inside it the one with the
smallest hash. Equal strings have equal anchors at equal places, so neighbouring strings that share
their anchor travel together as one stretch, and only stretches whose anchor occurs again can
repeat at all. Equal stretches are counted without looking at their text. Where an anchor has
different stretches around it, their suffixes are put in order. Suffixes with a common beginning of
``length`` bytes are then neighbours, in the order of their positions, so an equal neighbour before
is an earlier match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.texts import flat, mixed, powers, slices, stored

#: Bytes of a gram that can be an anchor.
GRAM = 32
#: Stretches whose suffixes are ordered at once; anchors with more have their strings compared by hash.
BLOCK = 4000
_PLACE_BITS = 30
_BYTES = mixed(np.arange(1000, 1256, dtype=np.uint64))


def _sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from ``begin`` to ``end`` that do not depend on where they lie."""
    return mixed((sums[end] - sums[begin]) * powers(len(sums))[1][begin] + (end - begin).astype(np.uint64))


def anchors(sums: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``length`` bytes the place of the gram in it with the smallest hash, the first of equals."""
    begin = np.arange(len(sums) - GRAM)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    value = (_hashes(sums, begin, begin + GRAM) & ~low) | begin.astype(np.uint64)
    width, count = length - GRAM + 1, len(begin) - (length - GRAM)
    rows = np.full(-(-len(value) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(value)] = value
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()  # from a multiple of the width to here
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()  # from here to the next multiple
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & low).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, offsets = flat(part.column("text"))
        if len(data) < length:
            continue
        sums = _sums(data)
        anchor = anchors(sums, length)
        text = np.repeat(np.arange(len(part)), np.diff(offsets))[: len(anchor)]
        valid = np.arange(len(anchor)) + length <= offsets[text + 1]
        new = valid.copy()
        new[1:] &= (anchor[1:] != anchor[:-1]) | ~valid[:-1] | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        if not len(begin):
            continue
        count = np.add.reduceat(valid.astype(np.int64), begin)
        owner = text[begin]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("row_key").take(pa.array(owner)),
                pa.array(begin - offsets[owner]),
                pa.array(count.astype(np.int32)),
                pa.array(_hashes(sums, anchor[begin], anchor[begin] + GRAM).view(np.int64)),
                pa.array(_hashes(sums, begin, begin + count + length - 1).view(np.int64)),
            ],
            ["row_key", "begin", "strings", "anchor", "content"],
        )


def earlier_matches(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the strings of ``length`` bytes at ascending ``starts``: which have an equal one before, and which after."""
    suffixes = np.ndarray((len(text) - length + 1,), f"S{length}", text, strides=(1,))[starts]
    order = np.argsort(suffixes, kind="stable")
    ordered = suffixes[order]
    equal = ordered[1:] == ordered[:-1]
    before, after = np.zeros((2, len(starts)), bool)
    before[order[1:]] = equal
    after[order[:-1]] = equal
    return before, after


def _texts_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed stretch."""
    for batch in batches:
        for at in range(0, len(batch), 64):
            part = batch.slice(at, 64).filter(batch.column("listed").slice(at, 64).is_valid())
            if not len(part):
                continue
            texts = [t.encode() for t in part.column("text").to_pylist()]
            listed = part.column("listed")
            items = listed.flatten()
            owner = np.repeat(np.arange(len(part)), listed.value_lengths().to_numpy())
            begin, strings = items.field("begin").to_numpy(), items.field("strings").to_numpy()
            content = [texts[i][a : a + n + length - 1] for i, a, n in zip(owner.tolist(), begin.tolist(), strings.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("row_key").take(pa.array(owner)), items.field("begin"), items.field("anchor"), items.field("alone"), items.field("many"), pa.array(content, pa.binary())],
                ["row_key", "begin", "anchor", "alone", "many", "bytes"],
            )


def _found(rows: pa.Table, length: int, keep_first: bool) -> pa.RecordBatch:
    """Spans of repeated strings in a block of stretches that holds every stretch of its anchors."""
    rows = rows.sort_by([("row_key", "ascending"), ("begin", "ascending")])
    sizes = np.array([len(b) for b in rows.column("bytes").to_pylist()])
    text = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8)
    strings = sizes - length + 1
    owner = np.repeat(np.arange(len(rows)), strings)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    before, after = earlier_matches(text, within + np.repeat(np.cumsum(sizes) - sizes, strings), length)
    hit = before if keep_first else (before | after) & rows.column("alone").to_numpy()[owner]
    edge = np.r_[True, owner[1:] != owner[:-1]]
    first = np.flatnonzero(hit & (edge | ~np.r_[False, hit[:-1]]))
    last = np.flatnonzero(hit & (np.r_[edge[1:], True] | ~np.r_[hit[1:], False]))
    begin = rows.column("begin").to_numpy()[owner[first]]
    return pa.RecordBatch.from_arrays(
        [rows.column("row_key").combine_chunks().take(pa.array(owner[first])), pa.array(begin + within[first]), pa.array(begin + within[last] + length)], ["row_key", "start", "end"]
    )


def _compare(batches: Iterator[pa.RecordBatch], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Rows come in the order of their anchors; a block ends where an anchor does."""
    held: list[pa.RecordBatch] = []
    for whole in batches:
        for at in range(0, len(whole), BLOCK):
            held.append(whole.slice(at, BLOCK))
            if sum(map(len, held)) < BLOCK:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            end = int(np.searchsorted(anchor, anchor[-1]))
            if end:
                yield _found(rows.slice(0, end), length, keep_first)
                held = rows.slice(end).to_batches()
    if held:
        yield _found(pa.Table.from_batches(held), length, keep_first)


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            data, offsets = flat(part.column("bytes").cast(pa.binary()))
            strings = np.diff(offsets) - length + 1
            owner = np.repeat(np.arange(len(part)), strings)
            within = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
            begin = offsets[owner] + within
            place = pa.array(part.column("begin").to_numpy()[owner] + within)
            keys = _hashes(_sums(data), begin, begin + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("row_key").take(pa.array(owner)), place, part.column("alone").take(pa.array(owner)), pa.array(keys)], ["row_key", "start", "alone", "string"])


def repeated_spans(spark: SparkSession, documents: DataFrame, length: int = 200, keep_first: bool = True, crowded: int = BLOCK) -> DataFrame:
    """``row_key, text, others, spans`` for each row of ``documents`` (``text`` and any other columns, which ``others`` holds).

    ``spans`` lists byte ranges ``start, end`` of the UTF-8 text, possibly overlapping, that cover
    all strings of ``length`` bytes which also occur elsewhere in the corpus or in the same text. With
    ``keep_first`` the first occurrence is left out. Null texts are empty, and texts shorter than
    ``length`` have no spans. Of repeated rows, which have one ``row_key``, all or none are covered.
    Anchors with more than ``crowded`` different stretches have their strings grouped by hash.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    texts = documents.select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.struct(*others).alias("others"), F.xxhash64("text", *others).alias("row_key")
    )
    stretches = stored(
        spark,
        texts.select("row_key", "text").mapInArrow(lambda b: _stretches(b, length), "row_key long, begin long, strings int, anchor long, content long"),
        "stretches",
    )
    again = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(spark, stretches.join(again, "anchor"), "shared-stretches")
    place = F.struct("row_key", "begin")
    kinds = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(place).alias("first"), F.first("strings").alias("strings"))
    kinds = stored(spark, kinds, "stretch-kinds")
    copied = shared.drop("anchor").join(kinds.where("n > 1").select("content", "first"), "content")
    whole = (copied.where(place != F.col("first")) if keep_first else copied).select("row_key", F.col("begin").alias("start"), (F.col("begin") + F.col("strings") + length - 1).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    listed = kinds.join(several, "anchor").select(
        F.col("first.row_key").alias("row_key"),
        F.struct(F.col("first.begin").alias("begin"), "strings", "anchor", (F.col("n") == 1).alias("alone"), (F.col("kinds") > crowded).alias("many")).alias("item"),
    )
    listed = listed.groupBy("row_key").agg(F.collect_list("item").alias("listed"))
    asked = texts.join(listed, "row_key", "left").select("row_key", F.when(F.col("listed").isNotNull(), F.col("text")).alias("text"), "listed", "others")
    contents = asked.mapInArrow(lambda b: _texts_of(b, length), "row_key long, begin long, anchor long, alone boolean, many boolean, bytes binary")
    contents = contents.dropDuplicates(["row_key", "begin"])  # not stored, so that the texts are shuffled once for this and for the result
    few = contents.where("not many").repartition("anchor").sortWithinPartitions("anchor")
    span = "row_key long, start long, end long"
    found = few.mapInArrow(lambda b: _compare(b, length, keep_first), span)
    strings = contents.where("many").mapInArrow(lambda b: _strings(b, length), "row_key long, start long, alone boolean, string long")
    place = F.struct("row_key", "start")
    twice = strings.groupBy("string").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    hit = strings.join(twice, "string").where(place != F.col("first") if keep_first else F.col("alone"))
    spans = whole.unionByName(found).unionByName(hit.select("row_key", "start", (F.col("start") + length).alias("end")))
    spans = spans.groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "row_key", "left").select("row_key", "text", "others", "spans")


def merged_spans(spans: pa.Scalar) -> list[tuple[int, int]]:
    """Maximal runs of covered bytes, in order."""
    if not spans.is_valid:
        return []
    pairs = spans.values
    start, end = pairs.field("start").to_numpy(), pairs.field("end").to_numpy()
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    cut = np.flatnonzero(start[1:] > end[:-1]) + 1
    return list(zip(start[np.r_[0, cut]].tolist(), end[np.r_[cut - 1, len(end) - 1]].tolist()))


def without(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *[e for run in runs for e in run], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data, runs = text.as_py().encode(), merged_spans(spans)
            rows.append((len(data), sum(b - a for a, b in runs), len(runs), hashlib.sha256(without(data, runs)).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        ids = batch.column("others").field("doc_id").cast(pa.int64())
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def digests(spans: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of texts without their spans."""
    # all of ``others`` goes along, so that the texts' shuffle is the one that their comparison used
    return spans.select("row_key", "text", "others", "spans").mapInArrow(_digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def inner(data: bytes, a: int, b: int) -> tuple[int, int]:
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        return a, b

    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_py().encode()
            texts.append(without(data, [inner(data, a, b) for a, b in merged_spans(spans)]).decode())
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("others")], ["text", "others"])


def without_repeats(spark: SparkSession, documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with every repeated string of ``length`` bytes removed from ``text`` but for its first occurrence.

    Characters that a removed range covers in part stay whole. Null texts become empty.
    """
    spans = repeated_spans(spark, documents, length, keep_first=True).select("text", "others", "spans")
    others = spans.schema["others"].dataType.simpleString()
    cut = spans.mapInArrow(_cut, f"text string, others {others}")
    return cut.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in documents.columns])
