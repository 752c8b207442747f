"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are integer inner products. The anchors of a block form a spanning tree of short edges, and
scores pass down it: between an anchor and its parent, a row's score changes by no more than the
length of the edge times the length of the row's vector. Only rows whose bounds reach into the
wanted window are scored anew.

Anchors and rows are compared in blocks of bounded size, and all pairs of blocks are covered, so
the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.texts import one_of_each, stored

#: Anchors of a tree, rows that a task compares with them, and rows compared at once.
ANCHORS, ROWS, STEP = 1000, 8192, 4096

_LONG = np.iinfo(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def scores(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Inner products of integers held as doubles, exactly; what passes 64 bits becomes their limit."""
    largest = np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) * len(anchor)
    if largest < 2**53:
        return (rows @ anchor).astype(np.int64)
    whole = [[int(x) for x in row] for row in rows]
    other = [int(x) for x in anchor]
    return np.array([min(max(sum(a * b for a, b in zip(row, other)), _LONG.min), _LONG.max) for row in whole], np.int64)


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A spanning tree of least total length: the rows with parents first, their parents and their edges.

    The first row is the root, with parent -1. Parents are named by their place in that order.
    """
    n = len(vectors)
    order, parents, edges = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n)
    distance, nearest, open_ = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    current = 0
    for place in range(n):
        order[place], parents[place], open_[current] = current, nearest[current], False
        edges[place] = distance[current] if place else 0.0
        new = np.sqrt(((vectors - vectors[current]) ** 2).sum(1))
        closer = open_ & (new < distance)
        distance[closer], nearest[closer] = new[closer], place
        current = int(np.argmin(np.where(open_, distance, np.inf))) if open_.any() else 0
        if place + 1 < n and not open_[current]:  # only distances beyond the range of doubles are left
            current = int(np.argmax(open_))
            nearest[current] = -1
    return order, parents, edges


def bounded_scores(
    anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``anchor, rows, scores`` for the rows that ``wanted`` picks by the bounds of their scores.

    ``anchors`` come with parents first. ``wanted`` takes an anchor and the least and greatest
    score that each row can have with it, and returns which rows to score.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        length = np.sqrt((rows**2).sum(1))
        slack = 1 + 1e-9 * length * np.sqrt((anchors**2).sum(1)).max(initial=0)  # more than rounding can amount to
        low, high = np.full((2, len(anchors), len(rows)), np.inf)
        for i, parent in enumerate(parents):
            if parent < 0:
                low[i] = -np.inf
            else:
                reach = edges[i] * length + slack
                low[i], high[i] = np.nan_to_num(low[parent] - reach, nan=-np.inf), np.nan_to_num(high[parent] + reach, nan=np.inf)
            at = np.flatnonzero(wanted(i, low[i], high[i]))
            exact = scores(rows[at], anchors[i])
            low[i, at] = high[i, at] = exact
            yield i, at, exact


def _first(score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(score) > 4 * k:
        cut = np.partition(score, len(score) - k)[len(score) - k]
        among = np.flatnonzero(score >= cut)
        return among[np.lexsort((ids[among], ~score[among]))[:k]]
    return np.lexsort((ids, ~score))[:k]


def _read(anchors: pa.Table, rows: pa.Table):
    anchors = anchors.sort_by("place")
    column = lambda t, n: t.column(n).to_numpy()
    tree = _matrix(anchors.column("vector")), column(anchors, "parent"), column(anchors, "edge")
    blocks = [rows.slice(at, STEP) for at in range(0, len(rows), STEP)]
    return column(anchors, "vec_id"), column(anchors, "label"), tree, [(column(b, "vec_id"), column(b, "label"), _matrix(b.column("vector"))) for b in blocks], anchors


def _table(parts: list[tuple], names: list[str]) -> pa.Table:
    columns = [np.concatenate([np.empty(0, np.int64), *[np.broadcast_to(p[i], len(p[-1])) for p in parts]]).astype(np.int64) for i in range(len(names))]
    return pa.table(dict(zip(names, columns)))


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    found: list[tuple] = []
    if len(anchors) and len(rows):
        names, labels, tree, blocks, _ = _read(anchors, rows)
        least = np.full(len(names), -np.inf)
        for ids, own, vectors in blocks:
            wanted = lambda i, low, high: (own == labels[i]) & (ids != names[i]) & (high >= least[i])
            for i, at, exact in bounded_scores(*tree, vectors, wanted):
                best = _first(exact, ids[at], k)
                if len(best) == k:
                    least[i] = max(least[i], exact[best[-1]])
                found.append((names[i], ids[at[best]], exact[best]))
    return _table(found, ["anchor_id", "vec_id", "score"])


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, low_share: int, high_share: int) -> pa.Table:
    found: list[tuple] = []
    if len(anchors) and len(rows):
        names, labels, tree, blocks, table = _read(anchors, rows)
        windows = [
            [(p["vec_id"], p["score"], -(-low_share * p["score"] // 100), high_share * p["score"] // 100) for p in positives]
            for positives in table.column("positives").to_pylist()
        ]
        reach = [(min((w[2] for w in ws), default=np.inf), max((w[3] for w in ws), default=-np.inf)) for ws in windows]
        for ids, own, vectors in blocks:
            wanted = lambda i, low, high: (own != labels[i]) & (high >= reach[i][0]) & (low <= reach[i][1])
            for i, at, exact in bounded_scores(*tree, vectors, wanted):
                for positive, score, least, most in windows[i]:
                    fits = np.flatnonzero((exact >= max(least, _LONG.min)) & (exact <= min(most, _LONG.max))) if least <= most else at[:0]
                    best = fits[_first(exact[fits], ids[at[fits]], k)]
                    if len(best):
                        found.append((names[i], positive, score, ids[at[best]], exact[best]))
    return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _planted(block: pa.Table) -> pa.Table:
    order, parents, edges = spanning_tree(_matrix(block.column("vector")))
    rows = block.take(pa.array(order)).select(["vec_id", "label", "vector", "dimensions", "turn"])
    return rows.append_column("place", pa.array(np.arange(len(order)))).append_column("parent", pa.array(parents)).append_column("edge", pa.array(edges))


def _compared(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` applied to every block of anchors with every block of rows of as many dimensions."""
    turns = F.broadcast(anchors.groupBy("dimensions").agg((F.max("turn") + 1).alias("turns")))
    parts = F.broadcast(rows.groupBy("dimensions").agg((F.max("part") + 1).alias("parts")))
    spread = lambda t, sizes, own, other: t.join(sizes, "dimensions").withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1))).drop(other + "s")
    keys = ["dimensions", "turn", "part"]
    return spread(anchors, parts, "turn", "part").groupBy(*keys).cogroup(spread(rows, turns, "part", "turn").groupBy(*keys)).applyInArrow(compare, schema)


def hard_negatives(
    spark: SparkSession, embeddings: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` from ``embeddings`` (``vec_id, embedding, label``).

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores; for each of them come the
    ``negatives`` highest rows of other labels that score between ``low`` and ``high`` percent of it. Ties go to
    the smaller ``vec_id``. A score is the inner product of vectors whose numbers ``x`` were turned
    into ``floor(scale * x)``; one that passes 64 bits becomes their limit.

    Rows without a label or vector, or with a null or non-finite number in it, take no part. Rows
    that repeat a ``vec_id`` count once (the one with the smallest label and vector). Only vectors of
    as many dimensions are compared. An empty table gives an empty result.
    """
    vector = F.col("embedding").cast("array<double>")
    valid = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    valid = valid.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = F.transform("vector", lambda x: F.floor(scale * x).cast("double"))
    valid = one_of_each(spark, valid, ["vec_id"]).withColumn("vector", whole).withColumn("dimensions", F.size("vector"))

    def dealt(rows: DataFrame, name: str, size: int) -> DataFrame:
        blocks = F.broadcast(rows.groupBy("dimensions").agg(F.ceil(F.count("*") / size).alias("blocks")))
        return rows.join(blocks, "dimensions").withColumn(name, F.pmod(F.xxhash64("vec_id"), F.col("blocks"))).drop("blocks")

    rows = stored(spark, dealt(valid, "part", ROWS), "scored-rows")
    trees = dealt(rows.where(F.col("vec_id") % every == 0).drop("part"), "turn", ANCHORS).groupBy("dimensions", "turn").applyInArrow(
        _planted, "vec_id long, label long, vector array<double>, dimensions int, turn long, place long, parent long, edge double"
    )
    trees = stored(spark, trees, "anchor-trees")

    found = _compared(trees, rows, lambda a, r: _positives(a, r, positives), "anchor_id long, vec_id long, score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    aimed = stored(spark, trees.join(best, "vec_id", "left").withColumn("positives", F.coalesce("positives", F.array())), "anchor-positives")

    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _compared(aimed, rows, lambda a, r: _negatives(a, r, negatives, low, high), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
