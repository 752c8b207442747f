"""Texts of an Arrow batch as flat byte arrays, cut into slices of bounded size, and hashed words.

Python tasks see one Arrow batch at a time. Hashing takes a hundred bytes of temporary arrays for
each byte of text, so slices of half a megabyte keep a task small however long the batch is; only a
single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.session import fresh_dir

SLICE_BYTES = 1 << 19

_FACTOR = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_powers = {}


def stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that every executor can read, whichever executors have
    been lost since.
    """
    path = fresh_dir(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(columns: Iterable[str]) -> Column:
    """A 64-bit key of a row's content, never null. Only rows that are equal in all ``columns`` share one."""
    values = [F.col(f"`{c}`") for c in columns]
    return F.xxhash64(*[x for v in values for x in (v.isNull(), v)])  # the hash passes over nulls


def one_of_each(spark: SparkSession, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with one row for each combination of ``keys``, the smallest; rows with a null key all stay.

    Only the keys are shuffled, and the whole rows of those that repeat.
    """
    repeated = stored(spark, rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").select(*keys), "repeated-keys")
    if repeated.isEmpty():
        return rows
    least = rows.join(repeated, keys, "left_semi").groupBy(*keys).agg(F.min(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("least"))
    once = stored(spark, least.select("least.*"), "repeated-rows")
    return rows.join(repeated, keys, "left_anti").select(rows.columns).unionByName(once)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold ``limit`` bytes at most, or into single rows."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start, done = 0, 0
        while start < len(sizes):
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in a row, and each text's first offset plus the end; null is empty."""
    column = pc.fill_null(column, "").cast(pa.binary()).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor modulo 2**64, and of its inverse."""
    if len(_powers.get("up", ())) < n:
        size = max(2 * SLICE_BYTES, 1 << n.bit_length())
        for name, factor in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(breaks: bytes) -> np.ndarray:
    """One random 64-bit value for each byte: A-Z as a-z, and 0 for the bytes that end a word."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[np.frombuffer(breaks, np.uint8)] = 0
    return values


#: ASCII white space ends a word; everything else belongs to one.
SPACED = byte_values(b" \t\n\x0b\x0c\r")
#: Also punctuation and control characters end a word: what is left are letters, digits and all non-ASCII characters.
LETTERS = byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and for each text the index of its first word, plus the end.

    Words that differ only in the case of A-Z have equal hashes. Words never cross texts.
    """
    coded = values[data]
    inside = coded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), first
    up, down = powers(len(data))
    return mixed(np.add.reduceat(coded * up, starts) * down[starts]), first
