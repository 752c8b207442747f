"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its word shingles. One permutation scatters the shingles over a universe
of 2**32 places; a second one, shifted by one more place for each coordinate, gives every minimum
of the signature. Documents that agree in a band of coordinates are candidates, and links count
only when they hold on the full sets.

Documents with equal sets are one class and stand for each other. Candidates are compared in two
waves. In the first one, each block of a bucket is compared within itself and with the smallest
member of the bucket, which joins most members of a large group of near copies. In the second one,
the members that still stand apart are compared with all others of their buckets, while those of a
bucket's largest component are not compared with each other again. So the work grows with the size
of a group, not with its square, and yet every pair of a bucket is compared or already joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.texts import flat, mixed, slices, stored, word_hashes

#: Coordinates of a band and number of bands: two documents of Jaccard similarity 0.8 share no band with a chance of 5e-8.
ROWS, BANDS = 4, 32
#: Bands of the first wave; 87 of 100 pairs at similarity 0.8 already meet there.
FIRST_WAVE = 4
#: Classes of a bucket that are compared at once; a block may meet another one.
BLOCK = 400
#: Parts into which the members of each bucket are dealt where facts about the bucket are joined to them.
PARTS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text in a row, and where each text's begin, plus the end.

    A text of fewer than ``words`` words has its whole sequence as its one shingle, and a text
    without words has none.
    """
    hashes, first = word_hashes(data, offsets)
    count = np.diff(first)
    joined = np.zeros(len(hashes), np.uint64)
    for k in range(words):  # a shingle at the end of a text takes only the words that are left
        part = np.zeros_like(hashes)
        part[: len(hashes) - k] = hashes[k:]
        inside = np.arange(len(hashes)) + k < np.repeat(first[1:], count)
        joined = mixed(joined + np.where(inside, part, np.uint64(k + 1)))
    whole = np.maximum(count - words + 1, np.minimum(count, 1))
    sets = [np.unique(joined[a : a + n]) for a, n in zip(first[:-1].tolist(), whole.tolist())]
    return np.concatenate([*sets, np.empty(0, np.uint64)]), np.r_[0, np.cumsum([len(s) for s in sets])].astype(np.int64)


def signatures(shingles: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """Minima ``(coordinates, texts)`` for non-empty sets that begin at ``begins``."""
    place = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(begins)), np.uint32)
    for k in range(coordinates):
        x = place + np.uint32(k)  # the circular shift
        x ^= x >> np.uint32(16)
        x *= np.uint32(0x85EBCA6B)
        x ^= x >> np.uint32(13)
        x *= np.uint32(0xC2B2AE35)
        x ^= x >> np.uint32(16)
        out[k] = np.minimum.reduceat(x, begins)
    return out


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, first = shingle_sets(*flat(part.column("text")), words)
        size = np.diff(first)
        full = np.flatnonzero(size)
        low, high, bands = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), np.zeros((len(size), BANDS), np.int64)
        if len(full):
            begins = first[full]
            low[full] = np.add.reduceat(shingles, begins).view(np.int64)
            high[full] = np.add.reduceat(mixed(shingles + np.uint64(1)), begins).view(np.int64)
            minima = signatures(shingles, begins, ROWS * BANDS).astype(np.uint64)
            for band in range(BANDS):
                key = np.full(len(full), band, np.uint64)
                for row in minima[band * ROWS : (band + 1) * ROWS]:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + row)
                bands[full, band] = key.view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.where(size > 0, BANDS, 0))].astype(np.int32)), pa.array(bands[full].ravel()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(low), pa.array(high), lists], ["doc_id", "n_shingles", "low", "high", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, first = shingle_sets(*flat(part.column("text")), words)
        blobs = [shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(blobs, pa.binary())], ["member", "shingles"])


def joined_members(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one it is connected with by links of at least ``percent`` similarity."""
    size = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), size)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (at, at + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += held @ held.T
    linked = 100 * common >= percent * (size[:, None] + size - common)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(linked, label, len(sets)).min(1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            return label
        label = lower


def _links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join the members of each group; the rows of a group follow each other."""
    names = ["bucket", "one", "two"]

    def linked(rows: pa.Table) -> list[pa.RecordBatch]:
        keys = np.stack([rows.column(n).to_numpy() for n in names])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        members, blobs = rows.column("member").to_numpy(), rows.column("shingles")
        left, right = [], []
        for a, b in zip(np.r_[0, cuts].tolist(), np.r_[cuts, len(rows)].tolist()):
            if b - a > 1:
                roots = joined_members([np.frombuffer(x.as_buffer(), np.uint64) for x in blobs.slice(a, b - a)], percent)
                moved = np.flatnonzero(roots != np.arange(b - a))
                left.append(members[a + moved])
                right.append(members[a + roots[moved]])
        return [pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["a", "b"])] if left else []

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        if not len(rows):
            continue
        keys = np.stack([rows.column(n).to_numpy() for n in names])
        begin = int(np.flatnonzero((keys != keys[:, -1:]).any(0))[-1]) + 1 if (keys != keys[:, -1:]).any() else 0
        held = rows.slice(begin)  # the last group may go on in the next batch
        if begin:
            yield from linked(rows.slice(0, begin))
    if held is not None and len(held):
        yield from linked(held)


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``member, component``: the smallest member reachable from each one that ``links`` (``a, b``) names.

    Every round first ties the larger neighbours of each member to its smallest one, then the
    smaller ones, until each component is a star. Rounds grow with the logarithm of the longest
    chain, and each one's links are written to shared storage.
    """
    star = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last = None
    while True:
        star = stored(spark, star, "links")
        now = tuple(star.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())
        if now == last or not now[0]:
            return star.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(
                star.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct()
            )
        last = now
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        star = small.select("x.*").where("a <> b").distinct()


def _with_facts(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Join one row of ``facts`` per bucket to its members, those of a large bucket in several tasks."""
    dealt = members.withColumn("part", F.pmod(F.xxhash64("member"), F.lit(PARTS)).cast("int"))
    return dealt.join(facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), ["bucket", "part"]).drop("part")


def _block(size: Column) -> tuple[Column, Column]:
    """Into how many blocks ``size`` members go, and the one of a member."""
    blocks = F.greatest(F.ceil(size / BLOCK), F.lit(1)).cast("int")
    return blocks, F.pmod(F.xxhash64("member"), blocks).cast("int")


def first_groups(candidates: DataFrame) -> DataFrame:
    """``bucket, one, two, member``: each block of a bucket, together with the bucket's ``least`` member."""
    blocks, own = _block(F.col("size"))
    places = F.when(F.col("member") == F.col("least"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
    return candidates.select("bucket", F.explode(places).alias("one"), F.lit(0).alias("two"), "member")


def open_groups(members: DataFrame) -> DataFrame:
    """``bucket, one, two, member``: groups that hold every pair of a bucket not both in its largest component.

    ``members`` has ``bucket, member, component``. Blocks of the largest component count down from
    -1 and those of the other members up from 0. Each of the former meets each of the latter, and
    the latter meet each other.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    facts = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("size"))
    facts = facts.where("size > top.n").select("bucket", F.col("top.component").alias("largest"), F.col("top.n").alias("inside"), (F.col("size") - F.col("top.n")).alias("outside"))
    joined, place = _block(F.col("inside"))
    apart, own = _block(F.col("outside"))
    pair = lambda one, two: F.struct(one.cast("int").alias("one"), two.cast("int").alias("two"))
    others = F.filter(F.sequence(F.lit(0), apart - 1), lambda j: j != own)
    groups = F.when(F.col("component") == F.col("largest"), F.transform(F.sequence(F.lit(0), apart - 1), lambda j: pair(-1 - place, j))).otherwise(
        F.concat(
            F.transform(F.sequence(F.lit(0), joined - 1), lambda i: pair(-1 - i, own)),
            F.transform(others, lambda j: pair(F.least(j, own), F.greatest(j, own))),
        )
    )
    return _with_facts(members, facts).select("bucket", "member", F.explode(groups).alias("g")).select("bucket", "g.one", "g.two", "member")


def near_duplicates(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``documents`` (``doc_id, text``).

    Words end at ASCII white space, and A-Z count as a-z. Two documents are linked if their sets of
    ``words``-word shingles have at least ``percent`` of their union in common. ``component_id`` is
    the smallest ``doc_id`` reachable over links, and ``kept`` marks that document. Null and empty
    texts and texts without words have no shingles and are linked with nothing. Repeated rows each
    give a row, all with the same values.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(spark, texts.mapInArrow(lambda b: _sketch(b, words), "doc_id long, n_shingles long, low long, high long, bands array<long>"), "sketches")
    same = ["low", "high", "n_shingles"]
    classes = stored(spark, sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands")), "classes")
    buckets = classes.select("member", F.posexplode("bands").alias("band", "bucket"))
    met = buckets.groupBy("bucket").agg(F.min("member").alias("least"), F.max("member").alias("last"), F.count("*").alias("size")).where("least < last").drop("last")
    candidates = stored(spark, _with_facts(buckets, met), "candidates")
    wanted = candidates.select(F.col("member").alias("doc_id")).distinct()
    # repeated rows have equal sets, so any row of a doc_id will do
    sets = texts.join(wanted, "doc_id", "left_semi").mapInArrow(lambda b: _sets(b, words), "member long, shingles binary").dropDuplicates(["member"])
    sets = stored(spark, sets, "shingle-sets")

    def verified(groups: DataFrame) -> DataFrame:
        rows = groups.join(sets, "member").repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two", "member")
        return stored(spark, rows.select("bucket", "one", "two", "member", "shingles").mapInArrow(lambda b: _links(b, percent), "a long, b long"), "verified-links")

    links = verified(first_groups(candidates.where(F.col("band") < FIRST_WAVE)))
    joined = components(spark, links)
    left = candidates.where((F.col("band") >= FIRST_WAVE) | (F.col("size") > BLOCK))  # smaller buckets of the first wave are done
    members = left.select("bucket", "member").join(joined, "member", "left").withColumn("component", F.coalesce("component", "member"))
    joined = components(spark, links.unionByName(verified(open_groups(members))))
    grouped = classes.join(joined, "member", "left").select(*same, F.coalesce("component", "member").alias("component_id"))
    return sketches.join(grouped, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept")
    )
