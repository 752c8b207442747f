"""Documents that hold passages of a benchmark, found by latent semantic retrieval.

One pass over the corpus counts how many documents hold each hashed word, and sketches by random
projection which words stand in passages with which words of the benchmark. Weighted by inverse
document frequency, the sketch's singular vectors span the latent space, where words that the corpus
uses in the same surroundings lie close together. A second pass moves windows over every document,
a little shorter than the items they are compared with, so that one of them lies wholly inside a
copy, whatever stands around it. Items become candidates by their latent cosine, if they share
enough words with the window at all, by the cosine of the weighted words themselves, or as copies
word for word. They are checked on the words: by their longest common subsequence, and for looser
paraphrases also by the answer, the words that an item ends with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.texts import LETTERS, flat, slices, stored, word_hashes

#: log2 of the hashed vocabulary, and the parts in which its counts are added up.
HASH_BITS, PARTS = 18, 16
#: log2 of the words told apart in the latent space, and its dimensions.
LATENT_BITS, RANK = 16, 32
#: Benchmark items held in memory by each task, about. More take further passes over the corpus.
ITEMS = 10_000
#: Items compared with the windows of a text at once.
BLOCK = 200
#: Words of a passage in the sketch of the corpus.
PASSAGE = 32
#: Least cosine of a candidate. A window inside a copy holds about three fifths of the item or more and has 0.75. A
#: window heavier than the item counts as heavy as the item: the words of a widely spread item weigh little, and a
#: few rare words in or around its copies must not hide them.
COSINE = 0.5
#: Least latent cosine of a candidate, and the least share of the window's words that the item has too: where the
#: text has the answer, and elsewhere.
LATENT_COSINE, SHARED, MOSTLY_SHARED = 0.75, 0.5, 0.7
#: Words in the steps by which windows move in the latent space, at least.
STEP = 4
#: Words in a larger share of all items say nothing about what stands around them.
COMMON = 0.2
#: Weight of words that all documents hold, so that an item they all hold still has one.
LEAST_WEIGHT = 0.1
#: Items of fewer words must occur word for word.
SHORT = 8
#: Share of an item's words in the common subsequence, without and with its answer.
CLOSE, WITH_ANSWER = 0.8, 0.6


@dataclass
class Items:
    ids: list[int | None]
    words: list[np.ndarray]
    vocabulary: np.ndarray  # hashed words of the items, in order

    def matrix(self) -> np.ndarray:
        counts = np.zeros((len(self.words), len(self.vocabulary)), np.float32)
        for row, words in zip(counts, self.words):
            np.add.at(row, np.searchsorted(self.vocabulary, _rows(words)), 1)
        return counts


def _rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def read_items(rows: list[tuple[int | None, str | None]]) -> Items:
    hashes, first = word_hashes(*flat(pa.array([text for _, text in rows], pa.string())), LETTERS)
    words = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    kept = [i for i, w in enumerate(words) if len(w)]
    return Items([rows[i][0] for i in kept], [words[i] for i in kept], np.unique(_rows(hashes)))


def _latent_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - LATENT_BITS)).astype(np.int64)


def grouped_sums(table: np.ndarray, index: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of the rows ``table[index]`` over successive groups of ``counts`` rows. The table's last row is zero.

    Four rows of a group at a time become one, until every group has one row.
    """
    while True:
        fours = np.maximum(-(-counts // 4), 1)
        begins = 4 * (np.cumsum(fours) - fours)
        padded = np.full(4 * int(fours.sum()), len(table) - 1)
        padded[np.arange(len(index)) + np.repeat(begins - (np.cumsum(counts) - counts), counts)] = index
        sums = np.zeros((len(padded) // 4 + 1, table.shape[1]), table.dtype)
        for n in range(4):
            sums[:-1] += table.take(padded[n::4], axis=0)
        if (fours == 1).all():
            return sums[:-1]
        table, index, counts = sums, np.arange(len(sums) - 1), fours


def _surroundings(items: Items, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hashed word's row among random directions of the benchmark's words (-1: none),
    which words are common, and the directions."""
    held = np.zeros(1 << HASH_BITS)
    for words in items.words:
        held[np.unique(_rows(words))] += 1
    common = held > max(COMMON * len(items.words), 1)
    telling = np.flatnonzero((held > 0) & ~common)
    column = np.full(1 << HASH_BITS, -1)
    column[telling] = np.arange(len(telling))
    weights = np.log((len(items.words) + 1) / held[telling])[:, None]
    directions = np.random.default_rng(seed).standard_normal((len(telling), RANK)) * weights
    return column, common, np.r_[directions, np.zeros((1, RANK))].astype(np.float32)


def _statistics(batches: Iterator[pa.RecordBatch], items: Items, seed: int) -> Iterator[pa.RecordBatch]:
    """Document counts of hashed words, and passages' words times the benchmark's words in them times random directions."""
    seen = np.zeros(1 << HASH_BITS)
    column, common, directions = _surroundings(items, seed)
    sketch = np.zeros((1 << LATENT_BITS, RANK), np.float32)
    for part in slices(batches):
        hashes, first = word_hashes(*flat(part.column("text")), LETTERS)
        rows = _rows(hashes)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            seen[np.unique(rows[a:b])] += 1
        lengths = np.diff(first)
        passages = -(-lengths // PASSAGE)
        passage = np.repeat(np.cumsum(passages) - passages, lengths) + (np.arange(len(rows)) - np.repeat(first[:-1], lengths)) // PASSAGE
        known = np.flatnonzero(column[rows] >= 0)
        if not len(known):
            continue
        told, counts = np.unique(passage[known], return_counts=True)
        sums = np.r_[grouped_sums(directions, column[rows[known]], counts), np.zeros((1, RANK), np.float32)]
        place = np.full(int(passages.sum()), -1)
        place[told] = np.arange(len(told))
        used = np.flatnonzero((place[passage] >= 0) & ~common[rows])
        words = _latent_rows(hashes[used])
        order = np.argsort(words.astype(np.uint16), kind="stable")
        begins = np.flatnonzero(np.diff(words[order], prepend=-1))
        times = np.diff(np.r_[begins, len(order)])
        told = place[passage[used[order]]]
        once, words = times == 1, words[order[begins]]
        sketch[words[once]] += sums[told[begins[once]]]
        sketch[words[~once]] += grouped_sums(sums, told[np.repeat(~once, times)], times[~once])
    parts = [*np.split(seen, PARTS), *np.split(sketch, PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * PARTS)), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])


def _numbers(part: int, sums: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(sums, np.float64 if part < PARTS else np.float32)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column("part").to_pylist(), batch.column("sums")):
            total[part] = total.get(part, 0) + _numbers(part, sums.as_buffer())
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["part", "sums"])


@dataclass
class Latent:
    idf: np.ndarray  # by hashed word
    basis: np.ndarray  # the place that each word adds to a passage, by its first LATENT_BITS; the last row is zero


def latent_space(texts: DataFrame, items: Items, seed: int = 11) -> Latent:
    """Weights of all words and the leading singular vectors of the corpus's passages."""
    summed = texts.mapInArrow(lambda b: _statistics(b, items, seed), "part long, sums binary").repartition(2 * PARTS, "part")
    # the sums hold 2**HASH_BITS counts and 2**LATENT_BITS places, at any size of the corpus
    parts = {r.part: _numbers(r.part, r.sums) for r in summed.mapInArrow(_added, "part long, sums binary").collect()}
    if not parts:
        return Latent(np.full(1 << HASH_BITS, LEAST_WEIGHT, np.float32), np.zeros(((1 << LATENT_BITS) + 1, RANK), np.float32))
    seen = np.concatenate([parts[i] for i in range(PARTS)])
    documents = max(float(seen.max(initial=0)), 1.0)
    weight = lambda held: np.maximum(np.log((documents + 1) / (np.minimum(held, documents) + 0.5)), LEAST_WEIGHT).astype(np.float32)
    sketch = np.concatenate([parts[PARTS + i] for i in range(PARTS)]).reshape(-1, RANK)
    # frequent words have longer rows, which must not fill the space
    left, _, _ = np.linalg.svd(unit(sketch), full_matrices=False)
    places = left * weight(seen.reshape(1 << LATENT_BITS, -1).sum(1))[:, None]
    return Latent(weight(seen), np.r_[places, np.zeros((1, RANK), np.float32)])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows**2).sum(1, keepdims=True)), 1e-9)


def common_subsequence(one: np.ndarray, two: np.ndarray) -> int:
    """Length of the longest common subsequence, with a bit for each word of ``one``."""
    places: dict[int, int] = {}
    for i, word in enumerate(one.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    row, full = (1 << len(one)) - 1, (1 << len(one)) - 1
    for word in two.tolist():
        if match := places.get(word):
            both = row & match
            row = ((row + both) | (row - both)) & full
    return len(one) - row.bit_count()


def holds(text: np.ndarray, words: np.ndarray) -> bool:
    at = np.flatnonzero(text[: len(text) - len(words) + 1] == words[0]) if len(text) >= len(words) else []
    return any((text[i : i + len(words)] == words).all() for i in at)


def answer_of(item: np.ndarray) -> np.ndarray:
    return item[-max(3, len(item) // 5) :]


def judged(item: np.ndarray, text: np.ndarray) -> tuple[bool, float, bool]:
    """Whether ``text`` holds the item, the share of the item's words in order, and whether it has the answer.

    The answer is looked for if the share is large enough for it to count. It is the last fifth of an item, three words at least. Items of fewer than ``SHORT`` words
    must occur word for word.
    """
    share = common_subsequence(item, text) / len(item)
    answer = share >= WITH_ANSWER and holds(text, answer_of(item))
    leaked = holds(text, item) if len(item) < SHORT else share >= CLOSE or share >= WITH_ANSWER and answer
    return leaked, share, answer


def copies(hashes: np.ndarray, first: np.ndarray, items: list[np.ndarray], idf: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each text and item where the text holds the item's words one after another, looked up by the rarest of them."""
    offsets = [int(idf[_rows(words)].argmax()) for words in items]
    rarest = np.array([words[at] for words, at in zip(items, offsets)], np.uint64)
    asked = np.zeros(1 << HASH_BITS, bool)
    asked[_rows(rarest)] = True
    places = np.flatnonzero(asked[_rows(hashes)])
    places = places[np.argsort(hashes[places], kind="stable")]
    there = hashes[places]
    text = np.searchsorted(first, places, "right") - 1
    ranges = zip(np.searchsorted(there, rarest).tolist(), np.searchsorted(there, rarest, "right").tolist())
    for i, (words, offset, (a, b)) in enumerate(zip(items, offsets, ranges)):
        if a == b:
            continue
        at, owner = places[a:b] - offset, text[a:b]
        fits = (at >= first[owner]) & (at + len(words) <= first[owner + 1])
        at, owner = at[fits], owner[fits]
        for n, word in enumerate(words.tolist()):
            if not len(at):
                break
            same = hashes[at + n] == word
            at, owner = at[same], owner[same]
        for t in np.unique(owner).tolist():
            yield t, i


def window_sizes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of ``SHORT`` words or more the distance of their windows, and a window's length in such steps.

    A window and one step are no longer than the item, so every copy has a window inside it.
    """
    hop = 2 ** np.maximum(np.log2(np.maximum(lengths, 1) / 5).astype(int), 1)
    return hop, np.array([3, 4, 6])[np.searchsorted([5, 7], lengths // hop, "right")]


@dataclass
class Block:
    """Some of the items, and what the search compares with the windows of a text."""

    numbers: np.ndarray  # of the items
    lengths: np.ndarray
    norms: np.ndarray
    column: np.ndarray  # by hashed word, -1 for words that no item of the block has
    has: np.ndarray  # whether an item has a word, by column; the last row is for all other words
    products: np.ndarray  # what a word adds to the product with an item
    places: np.ndarray  # in the latent space


def blocks_of(items: Items, space: Latent) -> list[Block]:
    """Blocks of items of similar length; those of fewer than ``SHORT`` words are only looked up as they are."""
    lengths = np.array([len(w) for w in items.words])
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] >= SHORT]
    blocks = []
    for numbers in np.array_split(order, range(BLOCK, len(order), BLOCK)):
        if not len(numbers):
            continue
        words = [items.words[i] for i in numbers]
        some = Items([], words, np.unique(_rows(np.concatenate(words))))
        column = np.full(1 << HASH_BITS, -1, np.int32)
        column[some.vocabulary] = np.arange(len(some.vocabulary))
        own, counts = space.idf[some.vocabulary], some.matrix()
        norms = np.sqrt(((counts * own) ** 2).sum(1))
        products = (counts * own**2 / norms[:, None]).T
        places = unit(np.stack([space.basis[_latent_rows(w)].sum(0) for w in words]))
        blocks.append(Block(numbers, lengths[numbers], norms, column, np.r_[counts.T > 0, np.zeros((1, len(words)), bool)], np.ascontiguousarray(products), places))
    return blocks


def _by_words(block: Block, rows: np.ndarray, first: np.ndarray, weight: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, begin and end of windows whose weighted words are close to an item's."""
    whole = np.r_[0, np.cumsum(weight)]
    known = np.r_[0, np.cumsum(np.where(block.column[rows] >= 0, weight, 0))]
    used = np.flatnonzero(block.column[rows] >= 0)
    sizes = np.stack(window_sizes(block.lengths), axis=1)
    for hop, span in np.unique(sizes, axis=0).tolist():
        mine = np.flatnonzero((sizes == (hop, span)).all(1))
        steps = -(-np.diff(first) // hop)  # a window begins at every step and spans several
        owner = np.repeat(np.arange(len(steps)), steps)
        begin = first[owner] + hop * (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps))
        end = np.minimum(begin + span * hop, first[owner + 1])
        norm = whole[end] - whole[begin]
        # no cosine exceeds the share of the window's weight that lies on words of the items
        near = np.flatnonzero(known[end] - known[begin] >= COSINE**2 * np.minimum(norm, block.norms[mine].min() ** 2))
        if not len(near):
            continue
        sums = np.zeros((len(owner) + span * len(steps), len(mine)), np.float32)  # empty steps after each text
        asked = np.zeros(len(owner) + span, bool)
        for n in range(span):
            asked[near + n] = True
        step = np.searchsorted(begin, used, "right") - 1
        inside = asked[step]
        step, words = step[inside], block.column[rows[used[inside]]]
        nth = np.arange(len(step)) - np.searchsorted(step, step)
        products = block.products[:, mine]
        for n in range(hop):  # at most one word of each step at a time
            some = np.flatnonzero(nth == n)
            sums[step[some] + span * owner[step[some]]] += products[words[some]]
        for at in range(0, len(near), 4096):
            some = near[at : at + 4096]
            place = some + span * owner[some]
            product = sums[place]
            for n in range(1, span):
                product += sums[place + n]
            window, item = np.nonzero(product >= COSINE * np.minimum(np.sqrt(norm[some, None]), block.norms[mine]))
            yield from zip(owner[some[window]].tolist(), mine[item].tolist(), begin[some[window]].tolist(), end[some[window]].tolist())


def _by_meaning(
    block: Block, rows: np.ndarray, first: np.ndarray, places: np.ndarray, answers: set[tuple[int, int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, begin and end of windows close to an item in the latent space, of which it has enough words.

    ``places`` are those of all stretches of ``STEP`` words, which begin anew with each text. Two
    steps make a window of about half an item. ``answers`` are texts and items whose answer they have.
    """
    steps = 2 ** np.maximum(np.log2(block.lengths / 3).astype(int), int(np.log2(STEP)))
    column = block.column[rows]
    stretches = -(-np.diff(first) // STEP)
    summed = np.r_[np.zeros((1, RANK)), np.cumsum(places, axis=0, dtype=float)]
    base = np.cumsum(stretches) - stretches
    for step in np.unique(steps).tolist():
        mine = np.flatnonzero(steps == step)
        counts = np.maximum(-(-np.diff(first) // step) - 1, 0)
        owner = np.repeat(np.arange(len(counts)), counts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = first[owner] + step * nth
        end = np.minimum(begin + 2 * step, first[owner + 1])
        stretch = base[owner] + step // STEP * nth
        last = np.minimum(stretch + 2 * step // STEP, base[owner] + stretches[owner])
        for at in range(0, len(begin), 4096):
            a, b = begin[at : at + 4096], end[at : at + 4096]
            meant = unit(summed[last[at : at + 4096]] - summed[stretch[at : at + 4096]]).astype(np.float32)
            window, item = np.nonzero(meant @ block.places[mine].T >= LATENT_COSINE)
            if not len(window):
                continue
            words = np.minimum(a[window, None] + np.arange(2 * step), b[window, None] - 1)  # the last word fills short windows
            shared = block.has[column[words], mine[item, None]].mean(1)
            for n in np.flatnonzero(shared >= SHARED).tolist():
                text, i = int(owner[at + window[n]]), int(mine[item[n]])
                if shared[n] >= MOSTLY_SHARED or (text, int(block.numbers[i])) in answers:
                    yield text, i, int(a[window[n]]), int(b[window[n]])


def _search(batches: Iterator[pa.RecordBatch], items: Items, space: Latent) -> Iterator[pa.RecordBatch]:
    blocks = blocks_of(items, space)
    endings = [answer_of(words) for words in items.words]
    for part in slices(batches, limit=1 << 20):
        hashes, first = word_hashes(*flat(part.column("text")), LETTERS)
        rows = _rows(hashes)
        weight = space.idf[rows].astype(float) ** 2
        lengths = np.diff(first)
        stretches = -(-lengths // STEP)
        sizes = np.full(int(stretches.sum()), STEP)
        sizes[(np.cumsum(stretches) - 1)[lengths > 0]] -= (stretches * STEP - lengths)[lengths > 0]
        places = grouped_sums(space.basis, _latent_rows(hashes), sizes)
        answers = set(copies(hashes, first, endings, space.idf))
        whole = [(t, i) for t, i in answers if holds(hashes[first[t] : first[t + 1]], items.words[i])]
        found: dict[tuple[int, int], tuple] = dict.fromkeys(whole, (True, 1.0, True))
        for block in blocks:
            for candidates in (_by_words(block, rows, first, weight), _by_meaning(block, rows, first, places, answers)):
                for text, item, begin, end in candidates:
                    key = (text, int(block.numbers[item]))
                    if key in found and found[key][0]:
                        continue
                    words = items.words[key[1]]
                    a, b = max(begin - len(words), first[text]), min(end + len(words), first[text + 1])
                    found[key] = max(found.get(key, (False, 0.0, False)), judged(words, hashes[a:b]))
        leaks = [(d, items.ids[i], share, answer) for (d, i), (leaked, share, answer) in sorted(found.items()) if leaked]
        owners, ids, shares, answers = zip(*leaks) if leaks else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(owners, pa.int64())), pa.array(ids, pa.int64()), pa.array(shares, pa.float64()), pa.array(answers, pa.bool_())],
            ["doc_id", "item_id", "share", "answer"],
        )


def leaked_items(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, share, answer``: a row for each item of ``benchmark`` that a document holds.

    Takes ``doc_id, text`` of ``documents`` and ``item_id, text`` of ``benchmark``. Words are letters
    and digits, and A-Z count as a-z. ``share`` is the share of the item's words found in order in one
    place, and ``answer`` tells whether the words at its end are there. Null and empty texts hold
    nothing and are held by nothing. Repeated rows are reported each. Two passes over the corpus
    search for ``ITEMS`` items, about; a longer benchmark takes two passes for each so many.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    questions = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    blocks = max(1, -(-questions.count() // ITEMS))
    schema = "doc_id long, item_id long, share double, answer boolean"
    leaks = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text")
        items = read_items([tuple(r) for r in own.collect()])
        if items.words:
            space = latent_space(texts, items)
            found = texts.mapInArrow(lambda b, items=items, space=space: _search(b, items, space), schema)
            leaks = leaks.unionByName(stored(spark, found, "leaks")) if blocks > 1 else found
    return leaks
