"""Packing of tokenized documents into sequences of a fixed capacity with little padding.

Documents are tokenized once and cut every ``capacity`` tokens; what is left over is a shorter
piece. Pieces are placed by length only: from the longest length down, all pieces of a length
join the shortest packs with room, which keeps one count per packing pattern rather than one
entry per pack. The histogram has ``capacity`` entries at most, whatever the size of the corpus,
so the placement runs on the driver. Every piece then finds its place by its rank in the order of
lengths.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.texts import slices, stored

#: The split pattern of the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = ("<|endoftext|>", 50256)
#: Strings whose ids a task remembers; beyond that it starts afresh, which changes no result.
REMEMBERED_STRINGS = 500_000


@lru_cache(maxsize=1)
def encoder(path: str):
    """A function from a list of texts to their ids as little-endian unsigned 32-bit bytes.

    A space before a visible character always begins a pre-token, so texts are cut there and each
    distinct string is encoded once. The tasks of a Python process share one encoder.
    """
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    name, end = END_OF_TEXT
    coding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={name: end})
    loose, cut = re.compile(r" (?:\s|\Z)"), re.compile(r" (?=\S)")
    known: dict[str, bytes] = {}

    def parts(text: str) -> list[str]:
        first, *rest = cut.split(text) if loose.search(text) else text.split(" ")
        return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]

    def encode(texts: list[str]) -> list[bytes]:
        cuts = [parts(t) for t in texts]
        if len(known) > REMEMBERED_STRINGS:
            known.clear()
        for s in set().union(*cuts) - known.keys():
            ids = coding.encode(s, allowed_special="all") if "<|" in s else coding.encode_ordinary(s)
            known[s] = np.array(ids, "<u4").tobytes()
        return [b"".join(map(known.__getitem__, c)) for c in cuts]

    return encode


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, separator: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    encode, block, seen = encoder(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    end = np.array([separator], "<u4").tobytes()
    for part in slices(batches):
        coded = [x + end for x in encode([t or "" for t in part.column("text").to_pylist()])]
        total = np.array([len(x) // 4 for x in coded], np.int64)
        count = -(-total // capacity)
        owner = np.repeat(np.arange(len(coded)), count)
        start = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * capacity
        length = np.minimum(total[owner] - start, capacity)
        ids = [coded[i][4 * a : 4 * (a + n)] for i, a, n in zip(owner.tolist(), start.tolist(), length.tolist())]
        order = np.argsort(length, kind="stable")
        run = length[order]
        nth = np.empty(len(owner), np.int64)
        nth[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
        seen += np.bincount(length, minlength=capacity + 1)
        columns = {
            "doc_id": part.column("doc_id").take(pa.array(owner)),
            "start": start,
            "length": length,
            "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64),
            "doc_tokens": total[owner],
            "block": np.full(len(owner), block, np.int64),
            "nth": nth,
        }
        if with_ids:
            columns["ids"] = pa.array(ids, pa.binary())
        yield pa.RecordBatch.from_pydict(columns)


def shortest_pack_first(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Packing patterns as ``(lengths, number of packs)`` for ``counts[n]`` pieces of ``n`` tokens."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            filled = min(packs, default=capacity)
            if filled + length > capacity:
                packs.setdefault(length, []).append(((length,), left))
                break
            pattern, copies = packs[filled].pop()
            taken = min(copies, left)
            if taken < copies:
                packs[filled].append((pattern, copies - taken))
            if not packs[filled]:
                del packs[filled]
            packs.setdefault(filled + length, []).append(((*pattern, length), taken))
            left -= taken
    return [p for filled in sorted(packs, reverse=True) for p in packs[filled]]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``(first rank, first sequence, offset)``: which run of ranks fills a slot of a pattern.

    Ranks number all pieces from the longest to the shortest. The table has one row for each slot
    of a pattern, a number that depends on the capacity and not on the count of pieces.
    """
    slots, sequence = [], 0
    for lengths, copies in patterns:
        offset = 0
        for length in lengths:
            slots.append((-length, sequence, offset, copies))
            offset += length
        sequence += copies
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    return np.c_[np.cumsum(table[:, 3]) - table[:, 3], table[:, 1], table[:, 2]]


def _listed(ids: pa.BinaryArray) -> pa.ListArray:
    """Ids stored as little-endian 32-bit bytes as lists of numbers."""
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    numbers = np.frombuffer(ids.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].view("<i4")
    return pa.ListArray.from_arrays(pa.array((offsets - offsets[0]) // 4), pa.array(numbers))


def _placed(batches: Iterator[pa.RecordBatch], table: np.ndarray, first: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        rank = first[batch.column("length").to_numpy()] + batch.column("before").to_numpy() + batch.column("nth").to_numpy()
        at = np.searchsorted(table[:, 0], rank, "right") - 1
        kept = [n for n in batch.schema.names if n not in ("block", "nth", "before")]
        yield pa.RecordBatch.from_arrays(
            [*[_listed(batch.column(n)) if n == "ids" else batch.column(n) for n in kept], pa.array(table[at, 1] + rank - table[at, 0]), pa.array(table[at, 2])],
            [*kept, "sequence_id", "offset"],
        )


def pack_documents(
    spark: SparkSession, documents: DataFrame, path: str | None = None, capacity: int = 1024, separator: int = 0, with_ids: bool = True
) -> DataFrame:
    """Pieces of all ``documents`` (``doc_id, text``) and their places in the packed sequences.

    Each row is a piece: ``doc_id, start, length`` (its tokens within the document), ``ids_crc32``
    (checksum of its ids as little-endian unsigned 32-bit numbers), ``doc_tokens``, ``ids`` if asked
    for, ``sequence_id`` and ``offset``. A document's ids are those of its whole text and then
    ``separator``, so null and empty texts give one piece of one token. Repeated rows are packed
    each. The pieces of a sequence follow each other without a gap. ``path`` names a file of ranks
    (default: ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``).
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, block long, nth long"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(
        spark,
        rows.mapInArrow(lambda b: _pieces(b, path, capacity, separator, with_ids), schema + ", ids binary" * with_ids),
        "packing-pieces",
    )
    sizes = pieces.groupBy("block", "length").agg((F.max("nth") + 1).alias("n"))
    every = pieces.select("block").distinct().crossJoin(spark.range(capacity + 1).select(F.col("id").alias("length")))
    sizes = every.join(sizes, ["block", "length"], "left").select("block", "length", F.coalesce("n", F.lit(0)).alias("n"))
    sizes = stored(spark, sizes, "packing-sizes")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # one row for each length
        counts[length] = n
    table = places(shortest_pack_first(counts, capacity))
    first = np.cumsum(counts[::-1])[::-1] - counts  # pieces that are longer
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("block", F.struct("length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n")).alias("size"))
    before = before.groupBy("block").agg(F.array_sort(F.collect_list("size")).getField("n").alias("earlier"))
    placed = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    # one short row for each task that cut documents, so the pieces stay where they are
    ranked = pieces.join(F.broadcast(before), "block").select(*pieces.columns, F.get("earlier", F.col("length").cast("int")).alias("before"))
    return ranked.mapInArrow(lambda b: _placed(b, table, first), placed + ", sequence_id long, offset long")
