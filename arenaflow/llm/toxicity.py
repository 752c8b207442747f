"""Toxicity of texts by a convolutional classifier over hashed words.

Words are letters and digits in lower case, hashed to rows of an embedding table. Filters one, two
and three words wide slide over the text, the strongest response of each filter is kept, and a
logistic layer turns these into a score. All labelled documents are learned from: tasks train copies of
the model on their part, and the changes are averaged after each round. The score uses the text alone.
Thresholds for rejecting documents are calibrated for each language on labelled documents that are not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.texts import LETTERS, flat, slices, stored, word_hashes

#: log2 of the rows of the embedding table.
HASH_BITS = 20
WIDTHS = (1, 2, 3)
DIMENSIONS = 8
#: Documents that a task trains on, and words of a training batch with its padding (or a single longer text).
PART, BATCH_WORDS = 4000, 32 * 4000
#: Passes over all documents are ``ROUNDS * EPOCHS``; the tasks' changes are averaged after each round.
ROUNDS, EPOCHS = 3, 2
#: Size of the bitmap that tells which documents may have a label: 4 MB for any number of labels.
MARKS = 1 << 25


@dataclass
class Model:
    """``words``: embeddings; ``filters``: one ``(width * dimensions, filters)`` matrix for each width."""

    words: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The embedding row of each word, and where each text's words begin, plus the end."""
    hashes, first = word_hashes(data, offsets, LETTERS)
    return (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32), first


def responses(model: Model, embedded: np.ndarray) -> np.ndarray:
    """Filter responses at every position of the last axis but one; the last positions need padding behind."""
    dimensions, parts = embedded.shape[-1], []
    for width, matrix in zip(WIDTHS, model.filters):
        total = embedded @ matrix[:dimensions]
        for k in range(1, width):
            total[..., :-k, :] += (embedded @ matrix[k * dimensions : (k + 1) * dimensions])[..., k:, :]
        parts.append(total)
    return np.concatenate(parts, -1)


def scores(model: Model, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A score from 0 to 1 for each text; a text without words has the score of padding alone."""
    gap = len(WIDTHS) - 1
    texts = len(first) - 1
    starts = first[:-1] + gap * np.arange(texts)
    embedded = np.zeros((len(rows) + gap * texts, model.words.shape[1]), np.float32)
    embedded[np.arange(len(rows)) + gap * np.repeat(np.arange(texts), np.diff(first))] = model.words[rows]
    strongest = np.maximum.reduceat(responses(model, embedded), starts, axis=0)
    return 1 / (1 + np.exp(-(np.maximum(strongest + model.biases, 0) @ model.weights + model.bias).astype(float)))


def evidence(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For each embedding row, how much more often it occurs in texts labelled 1, shrunk where it is rare.

    ``counts`` holds the texts of either class with the word, ``totals`` all texts of either class.
    """
    odds = np.log((counts[1] + 0.5) / (totals[1] + 2.0)) - np.log((counts[0] + 0.5) / (totals[0] + 2.0))
    seen = counts.sum(0)
    return odds * seen / (seen + 10)


def untrained(counts: np.ndarray, totals: np.ndarray, filters: int = 6, seed: int = 3) -> Model:
    """The model that training starts from.

    The first embedding dimension starts from how unevenly a word occurs in the two classes, the
    others at random; rows of words that no labelled text has stay zero.
    """
    rng = np.random.default_rng(seed)
    words = np.empty((1 << HASH_BITS, DIMENSIONS), np.float32)
    for block in np.split(words, 16):
        block[:] = rng.normal(0, 0.05, block.shape)
    words[:, 0] = evidence(counts, totals)
    words[counts.sum(0) == 0] = 0
    matrices = [rng.normal(0, 0.3 / w, (w * DIMENSIONS, filters)).astype(np.float32) for w in WIDTHS]
    model = Model(words, matrices, np.zeros(3 * filters, np.float32), rng.normal(0, 0.3, 3 * filters).astype(np.float32))
    for matrix in model.filters:
        matrix[0, : filters // 2] = 1  # half of the filters start as detectors of the first dimension
    model.weights[[g * filters + i for g in range(3) for i in range(filters // 2)]] = 0.3
    return model


def packed(model: Model) -> np.ndarray:
    """All parameters as rows of ``DIMENSIONS`` numbers: the embeddings, and then the rest."""
    rest = np.concatenate([*[m.ravel() for m in model.filters], model.biases, model.weights, [model.bias]])
    return np.r_[model.words, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)].astype(np.float32)


def unpacked(rows: np.ndarray, filters: int = 6) -> Model:
    """The model of ``packed`` rows; these may have any number of embeddings."""
    sizes = [*[w * DIMENSIONS * filters for w in WIDTHS], 3 * filters, 3 * filters, 1]
    words = len(rows) + -sum(sizes) // DIMENSIONS
    parts = [p.copy() for p in np.split(rows[words:].ravel(), np.cumsum(sizes))]
    return Model(rows[:words].copy(), [m.reshape(-1, filters) for m in parts[:3]], parts[3], parts[4], float(parts[5][0]))


def sparse(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parameter rows that are not zero, with their numbers: few words of the table occur, and only these go to the tasks."""
    at = np.flatnonzero(rows.any(1)).astype(np.int32)
    return at, rows[at]


def excerpt(known: tuple[np.ndarray, np.ndarray], count: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a task needs of all ``count`` parameter rows, given those that are not zero: the embeddings of ``words``, and the rest.

    Returns the numbers of these rows, the rows, and for each of ``words`` its place among them. A task's memory
    so grows with the words that it reads and not with the embedding table. Row 0 is always there, for texts without words.
    """
    used, places = np.unique(np.r_[0, words], return_inverse=True)
    numbers = np.r_[used, np.arange(1 << HASH_BITS, count)]
    at, values = known
    nearest = np.minimum(np.searchsorted(at, numbers), len(at) - 1)
    return numbers, np.where((at[nearest] == numbers)[:, None], values[nearest], np.float32(0)), places[1:]


def train(model: Model, rows: list[np.ndarray], labels: np.ndarray, share: float, epochs: int = EPOCHS, rate: float = 0.02, seed: int = 3) -> Model:
    """Train ``model`` in place on texts given as embedding rows and labels 0 or 1, by Adam on the logistic loss.

    ``share`` is that of label 1 among all texts; both classes weigh the same.
    """
    rng = np.random.default_rng(seed)
    filters = model.filters[0].shape[1]
    dimensions = DIMENSIONS
    dense = [*model.filters, model.biases, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in dense]
    squares = np.full(len(model.words), 1e-6, np.float32)
    class_weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    batches: list[list[int]] = []
    for i in np.argsort([len(r) for r in rows], kind="stable").tolist():
        if not batches or len(batches[-1]) == 32 or (len(batches[-1]) + 1) * len(rows[i]) > BATCH_WORDS:
            batches.append([])
        batches[-1].append(i)
    step = 0
    for _ in range(epochs):
        for b in rng.permutation(len(batches)):
            step += 1
            batch = batches[b]
            longest = max(len(rows[i]) for i in batch) + 2
            ids = np.full((len(batch), longest), -1)
            for k, i in enumerate(batch):
                ids[k, : len(rows[i])] = rows[i]
            embedded = np.where((ids >= 0)[..., None], model.words[ids], np.float32(0))
            found = responses(model, embedded)
            at = found.argmax(1)
            pooled = np.take_along_axis(found, at[:, None], 1)[:, 0] + model.biases
            active = np.maximum(pooled, 0)
            p = 1 / (1 + np.exp(-(active @ model.weights + model.bias)))
            slope = ((p - labels[batch]) * class_weight[batch] / len(batch)).astype(np.float32)
            back = slope[:, None] * model.weights * (pooled > 0)
            gradients = [np.zeros_like(m) for m in model.filters]
            texts = np.arange(len(batch))[:, None]
            for g, width in enumerate(WIDTHS):
                part, where = back[:, g * filters : (g + 1) * filters], at[:, g * filters : (g + 1) * filters]
                for k in range(width):
                    place = np.minimum(where + k, longest - 1)
                    inside = (where + k < longest)[..., None]
                    rows_at, seen = ids[texts, place], embedded[texts, place] * inside
                    block = slice(k * dimensions, (k + 1) * dimensions)
                    gradients[g][block] += np.einsum("nf,nfd->df", part, seen)
                    change = part[..., None] * model.filters[g][block].T[None] * inside
                    real = rows_at >= 0
                    np.add.at(squares, rows_at[real], (change[real] ** 2).mean(-1))
                    np.add.at(model.words, rows_at[real], -rate * change[real] / np.sqrt(squares[rows_at[real]])[:, None])
            gradients += [back.sum(0), slope @ active]
            for value, gradient, (mean, square) in zip(dense, gradients, moments):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                value -= rate * 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            model.bias -= rate * float(slope.sum())
    return model


def best_threshold(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> float:
    """The score from which a text counts as toxic with the best F1 over weighted rows."""
    order = np.argsort(-score, kind="stable")
    hits, all_ = np.cumsum((label * weight)[order]), np.cumsum(weight[order])
    f1 = np.where(np.diff(np.r_[score[order], -1]) != 0, 2 * hits / (all_ + hits[-1]), 0)
    best = int(f1.argmax())
    below = score[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((score[order[best]] + below) / 2)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows, first = word_rows(*flat(part.column("text")))
        words = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(rows))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("lang"), words], ["doc_id", "lang", "words"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one ``part`` after the other; those of a part follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and held[0].column("part")[0].as_py() != part[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _change(rows: pa.Table, known: tuple[np.ndarray, np.ndarray], count: int, share: float) -> pa.RecordBatch:
    """What training on ``rows`` changes: parameter rows, each with its number and that of the documents."""
    rows = rows.sort_by("doc_id")
    words = rows.column("words").combine_chunks()
    numbers, start, places = excerpt(known, count, words.flatten().to_numpy())
    texts = np.split(places, np.cumsum(words.value_lengths().to_numpy())[:-1])
    change = packed(train(unpacked(start), texts, rows.column("toxic").to_numpy().astype(float), share)) - start
    at = np.flatnonzero(change.any(1))
    columns = {"row": pa.array(numbers[at]), "n": pa.array(np.full(len(at), len(rows)))}
    return pa.RecordBatch.from_pydict(columns | {f"c{k}": pa.array(change[at, k].astype(float) * len(rows)) for k in range(DIMENSIONS)})


def _histogram(batches: Iterator[pa.RecordBatch], known: tuple[np.ndarray, np.ndarray], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            words = part.column("words")
            first = np.r_[0, np.cumsum(words.value_lengths().to_numpy())].astype(int)
            _, rows, places = excerpt(known, count, words.flatten().to_numpy())
            score = scores(unpacked(rows), places, first)
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("toxic"), pa.array(np.round(score, 4))], ["lang", "toxic", "score"])


def maybe_labelled(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``texts`` without most rows whose ``doc_id`` is not in ``known``, found without a shuffle of texts.

    The ids of ``known`` are marked in a bitmap of fixed size. Some other ids share a mark, so a join has to follow.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    page, place = F.bitmap_bucket_number(mark), F.bitmap_bit_position(mark)
    marks = known.select(page.alias("_page"), place.alias("_place")).groupBy("_page").agg(F.bitmap_construct_agg("_place").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    return texts.join(F.broadcast(marks), page == F.col("_page")).where(marked).select(texts.columns)


def labelled_words(texts: DataFrame, known: DataFrame, parts: int) -> DataFrame:
    """The texts with a label as embedding rows, dealt by ``doc_id`` to ``parts`` numbered parts.

    Only these rows are shuffled, once; written in this order, each part stays together.
    """
    words = maybe_labelled(texts, known).mapInArrow(_rows, "doc_id long, lang string, words array<int>")
    joined = words.repartition(parts, "doc_id").join(known.repartition(parts, "doc_id"), "doc_id")
    return joined.select("doc_id", "lang", "toxic", F.spark_partition_id().alias("part"), "words")


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Train on all ``labels`` (``doc_id, toxic``) of ``documents`` (``doc_id, text, lang``).

    A fifth of the labelled documents, chosen by a hash of their id, is kept for calibration: the score is
    shifted so that 0.5 is the best threshold over all languages, and each language with enough rows gets a
    threshold of its own. Labels other than 0 and 1 are ignored. If there are fewer than two classes to learn
    from, no text is toxic; so it is for empty tables and for labels of other documents.
    """
    spark = documents.sparkSession
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    totals = np.zeros(2)
    for label, n in texts.select("doc_id").join(known, "doc_id").where(~held).groupBy("toxic").agg(F.count("*")).collect():
        totals[label] = n
    if not totals.all():
        return Model(np.zeros((1 << HASH_BITS, 1), np.float32), [np.zeros((w, 1), np.float32) for w in WIDTHS], np.zeros(3, np.float32), np.zeros(3, np.float32), -5.0, {None: 0.5})
    rows = stored(spark, labelled_words(texts, known, int(totals.sum()) // PART + 1).withColumn("held", held), "labelled-words")
    learned = rows.where("not held")
    seen = learned.select("toxic", F.explode(F.array_distinct("words")).alias("row")).groupBy("row").agg(F.sum("toxic").alias("ones"), F.count("*").alias("n")).toArrow()
    counts = np.zeros((2, 1 << HASH_BITS))
    counts[1, seen.column("row").to_numpy()] = seen.column("ones").to_numpy()
    counts[0, seen.column("row").to_numpy()] = seen.column("n").to_numpy() - seen.column("ones").to_numpy()
    state, share = packed(untrained(counts, totals)), float(totals[1] / totals.sum())
    parts = learned.select("doc_id", "toxic", "part", "words")
    sums = [F.sum(f"c{k}").alias(f"c{k}") for k in range(DIMENSIONS)]
    count = len(state)
    for _ in range(ROUNDS):
        changes = parts.mapInArrow(lambda b, known=sparse(state): (_change(p, known, count, share) for p in _parts(b)), "row long, n long, " + ", ".join(f"c{k} double" for k in range(DIMENSIONS)))
        mean = changes.groupBy("row").agg(F.sum("n").alias("n"), *sums).toArrow()  # no more rows than the model has
        state = state.copy()
        state[mean.column("row").to_numpy()] += np.stack([mean.column(f"c{k}").to_numpy() for k in range(DIMENSIONS)], 1) / mean.column("n").to_numpy()[:, None]
    model = unpacked(state)
    model.thresholds = {None: 0.5}
    known_rows = sparse(state)
    tried = rows.where("held").mapInArrow(lambda b: _histogram(b, known_rows, count), "lang string, toxic int, score double")
    tried = tried.groupBy("lang", "toxic", "score").agg(F.count("*").alias("n")).toArrow().sort_by([("score", "descending"), ("toxic", "ascending"), ("lang", "ascending")])
    toxic, score, weight = (tried.column(c).to_numpy().astype(float) for c in ("toxic", "score", "n"))
    if len(np.unique(toxic)) == 2:
        cut = min(max(best_threshold(score, toxic, weight), 1e-6), 1 - 1e-6)
        model.bias -= float(np.log(cut / (1 - cut)))
        odds = score / (1 - score + 1e-12) * (1 - cut) / cut
        score, langs = odds / (1 + odds), np.array(tried.column("lang").to_pylist(), object)
        for lang in set(langs) - {None}:
            own = langs == lang
            if (toxic * weight)[own].sum() >= 30:
                model.thresholds[lang] = best_threshold(score[own], toxic[own], weight[own])
    model.words = model.words.astype(np.float16)
    return model


def _scored(batches: Iterator[pa.RecordBatch], model: Model, reject: bool) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        score = scores(model, *word_rows(*flat(part.column("text")))) if len(part) else np.empty(0)
        limits = np.array([model.thresholds.get(lang, model.thresholds[None]) for lang in part.column("lang").to_pylist()])
        if reject:
            yield part.filter(pa.array(score < limits))
        else:
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score), pa.array(score >= limits)], ["doc_id", "score", "rejected"])


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, rejected`` for each row of ``documents`` (``doc_id, text, lang``).

    ``score`` rises with toxicity from 0 to 1 and depends on the text alone; null and empty texts
    have the score of a text without known words. ``rejected`` compares it with the threshold of
    the row's language, or with 0.5 for a null or other language.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    return rows.mapInArrow(lambda b: _scored(b, model, False), "doc_id long, score double, rejected boolean")


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` that the model does not reject, with all their columns."""
    return documents.mapInArrow(lambda b: _scored(b, model, True), documents.schema)
