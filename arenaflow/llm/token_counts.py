"""Token counts of whole texts under a byte-level BPE vocabulary with word ends.

The texts of a slice are cut at white space and every word not met before is handed to the
tokenizer file's own normalizer and pre-tokenizer, which never join text across white space. The
resulting pre-tokens are held together as one flat array of symbol ids with sequence numbers.
Each step finds the lowest-ranked pair of every sequence and merges its occurrences in all
sequences at once; sequences without a mergeable pair are finished and leave the arrays. The
symbols that survive are the tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.texts import slices

#: Words whose counts a task remembers; beyond that it starts afresh, which changes no result.
REMEMBERED_WORDS = 1_000_000
NONE = np.iinfo(np.int64).max


class MergeTable:
    """A tokenizer file's vocabulary and merges as arrays."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.size = len(vocab) + len(self.specials)
        self.inner, self.last = np.zeros((2, 0x200), np.int64)  # by the characters that stand for single bytes
        for token, i in vocab.items():
            if len(token) == 1:
                self.inner[ord(token)] = i
            elif token[1:] == suffix:
                self.last[ord(token[0])] = i
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)

    def surviving(self, pieces: list[str]) -> np.ndarray:
        """The number of symbols left of each non-empty pre-token when no pair can be merged."""
        counts = np.zeros(len(pieces), np.int64)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        letters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        symbols, ends = self.inner[letters], np.cumsum(sizes) - 1
        symbols[ends] = self.last[letters[ends]]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols):
            rank = np.full(len(symbols), NONE)
            rank[:-1] = np.where(owner[:-1] == owner[1:], self.ranks(symbols[:-1], symbols[1:]), NONE)
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[begins, len(symbols)])
            lowest = np.minimum.reduceat(rank, begins)
            done = lowest == NONE
            counts[owner[begins[done]]] = lengths[done]
            hits = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NONE))
            # of overlapping occurrences such as in "aaa" every second one counts, from the left
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(hits) != 1], np.arange(len(hits)), 0)) if len(hits) else hits
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = ~np.repeat(done, lengths)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def word_tokens(self, words: list[str]) -> list[int]:
        """The number of tokens of each word; words hold no white space."""
        line = self.tokenizer.normalizer.normalize_str(" ".join(words))
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(line)
        distinct = {p: i for i, p in enumerate(dict.fromkeys(p for p, _ in cut))}
        counts = self.surviving(list(distinct))
        spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == ord(" "))
        word = np.searchsorted(spaces, np.fromiter((at for _, (at, _) in cut), np.int64, len(cut)))
        pieces = np.fromiter((distinct[p] for p, _ in cut), np.int64, len(cut))
        return np.bincount(word, counts[pieces], len(words)).astype(np.int64).tolist()


def _words(text: str) -> list[str]:
    # str.split() also cuts at U+001C to U+001F, which the vocabulary's patterns take as symbols
    return re.split(r"[^\S\x1c-\x1f]+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


def _count(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    table, known = MergeTable(path), {}
    special = re.compile("|".join(map(re.escape, table.specials)) or r"(?!)")
    for part in slices(batches):
        texts = [t or "" for t in part.column("text").to_pylist()]
        found = [special.subn(" ", t) if "<" in t else (t, 0) for t in texts]
        words = [_words(t) for t, _ in found]
        if len(known) > REMEMBERED_WORDS:
            known = {}
        new = list(set().union(*words) - known.keys())
        known.update(zip(new, table.word_tokens(new)))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(t.encode()) for t in texts], pa.int64()),
                pa.array([n + sum(map(known.__getitem__, ws)) for ws, (_, n) in zip(words, found)], pa.int64()),
            ],
            ["doc_id", "n_bytes", "n_tokens"],
        )


def count_tokens(documents: DataFrame, path: str | None = None, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``documents`` (``doc_id, text``).

    ``path`` names a tokenizer file (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``). Special
    strings inside a text count as one token each; none are added. Null and empty texts have no
    bytes and no tokens. Repeated rows are counted each.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        lambda batches: _count(batches, path), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
