"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table hashes a vector by a few Gaussian projections cut into slots; a bucket is one slot of
each projection. A query visits its own bucket and perturbed ones, in the order of the estimated
chance that a neighbour lies there, until the chances of a table add up to ``success``. The
candidates of all tables are merged and ranked by their exact distance. Buckets with many vectors
or many queries are split into blocks, every pair of which is compared, so none is capped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm.texts import one_of_each, stored

#: Vectors and queries of a bucket that are compared at once.
BLOCK = 10_000
#: Slots to either side that a query may visit; a neighbour lies further out with a chance below 1e-5.
REACH = 2


@dataclass
class Tables:
    """Projections ``(tables, dimensions, projections)``, shifts, slot width and neighbour distance."""

    projections: np.ndarray
    shifts: np.ndarray
    width: float
    distance: float


def valid_vectors(spark: SparkSession, embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector, dimensions`` of the rows whose vector is neither null nor zero and has finite numbers only.

    Of rows with the same ``vec_id`` and number of dimensions only the one with the smallest vector is taken.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    return one_of_each(spark, rows.withColumn("dimensions", F.size("vector")), ["vec_id", "dimensions"])


def fit_tables(vectors: DataFrame, k: int, tables: int, projections: int, width: float, sample: int = 2000, seed: int = 7) -> Tables | None:
    """Draw projections, with the slot width set by the distance of the ``k``-th neighbour in a sample of ``sample`` rows."""
    rows = [r.vector for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()]
    if not rows:
        return None
    size = np.bincount([len(r) for r in rows]).argmax()
    x = np.array([r for r in rows if len(r) == size])
    square = (x**2).sum(1)
    near = np.sort(np.sqrt(np.maximum(square[:, None] + square - 2 * x @ x.T, 0)), axis=1)[:, min(k, len(x) - 1)]
    distance = float(np.median(near[near > 1e-6])) if (near > 1e-6).any() else 1.0
    rng = np.random.default_rng(seed)
    return Tables(rng.standard_normal((tables, size, projections)), rng.uniform(0, 1, (tables, projections)), width * distance, distance)


def _normal(z: np.ndarray) -> np.ndarray:
    """The normal distribution function, within 1e-7."""
    t = 1 / (1 + 0.2316419 * np.abs(z))
    tail = np.exp(-z * z / 2) * t * (0.31938153 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))) / np.sqrt(2 * np.pi)
    return np.where(z > 0, 1 - tail, tail)


def _key(slots: np.ndarray) -> np.ndarray:
    key = np.zeros(slots.shape[:-1], np.int64)
    for i in range(slots.shape[-1]):
        key = key * 1_000_003 + slots[..., i]
    return key


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _hash(batches, model: Tables):
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column("vector"))
            for t, (a, b) in enumerate(zip(model.projections, model.shifts)):
                keys = _key(np.floor(x @ a / model.width + b).astype(np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(x), t, np.int32)), pa.array(keys)], ["vec_id", "vector", "tab", "bucket"])


def _probe(batches, model: Tables, success: float):
    steps = np.stack(np.meshgrid(*[np.arange(-REACH, REACH + 1)] * model.shifts.shape[1], indexing="ij"), -1).reshape(-1, model.shifts.shape[1])
    edges, scale = np.arange(-REACH, REACH + 2), model.width / model.distance
    for whole in batches:
        for at in range(0, len(whole), 500):
            batch = whole.slice(at, 500)
            x = _matrix(batch.column("vector"))
            for t, (a, b) in enumerate(zip(model.projections, model.shifts)):
                place = x @ a / model.width + b
                slot = np.floor(place).astype(np.int64)
                chance = np.diff(_normal((edges - (place - slot)[..., None]) * scale), axis=-1)
                joint = np.ones((len(x), len(steps)))
                for j in range(steps.shape[1]):
                    joint *= chance[:, j, steps[:, j] + REACH]
                order = np.argsort(-joint, axis=1)
                reached = np.cumsum(np.take_along_axis(joint, order, 1), axis=1)
                query, nth = np.nonzero(np.c_[np.zeros(len(x)), reached[:, :-1]] < success)
                keys = _key(slot[query] + steps[order[query, nth]])
                rows = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.full(len(query), t, np.int32)), pa.array(keys)], ["vec_id", "vector", "tab", "bucket"])


def nearest(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest candidates of each query by exact distance, ties to the smaller id."""
    out = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(candidates):
        ids, names = candidates.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
        x, q = (_matrix(t.column("vector").combine_chunks()) for t in (candidates, queries))
        square = (x**2).sum(1)
        for at in range(0, len(q), 256):
            rough = square - 2 * q[at : at + 256] @ x.T
            slack = 1e-9 * (square.max() + (q[at : at + 256] ** 2).sum(1))
            cut = (np.partition(rough, k, axis=1)[:, k] if len(x) > k + 1 else rough.max(1)) + slack  # the query itself may be among them
            for i, (row, most) in enumerate(zip(rough, cut), at):
                close = np.flatnonzero(row <= most)
                close = close[ids[close] != names[i]]
                exact = np.sqrt(((x[close] - q[i]) ** 2).sum(1))
                best = np.lexsort((ids[close], exact))[:k]
                out["query_id"].append(np.full(len(best), names[i]))
                out["vec_id"].append(ids[close[best]])
                out["score"].append(exact[best])
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({n: np.concatenate([np.empty(0, kinds[n]), *parts]) for n, parts in out.items()})


def compared(probes: DataFrame, index: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score, rank``: the ``k`` nearest of all rows that share a bucket with the query."""

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("tab", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int").alias(own)
        return rows.join(sizes, ["tab", "bucket"]).select(
            "vec_id", "vector", "tab", "bucket", spread, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        )

    sizes = blocks(index, "part").join(blocks(probes, "turn"), ["tab", "bucket"])
    keys = ["tab", "bucket", "part", "turn"]
    left, right = dealt(probes, "turn", "part").groupBy(*keys), dealt(index, "part", "turn").groupBy(*keys)
    found = left.cogroup(right).applyInArrow(lambda q, c: nearest(q, c, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(
    spark: SparkSession, embeddings: DataFrame, every: int = 100, k: int = 10, tables: int = 2, projections: int = 4, width: float = 2.0, success: float = 0.85
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query.

    Queries are the rows of ``embeddings`` (``vec_id, embedding``) whose ``vec_id`` is divisible by
    ``every``; candidates are all rows but the query's own. ``score`` is the Euclidean distance in
    double precision, and ties go to the smaller ``vec_id``. Rows whose vector is null, zero, holds
    a null or non-finite number or has another length than most take no part. Rows that repeat a
    ``vec_id`` count once, so copies take no places from other neighbours. A query whose buckets
    hold fewer than ``k`` candidates is compared with all rows. An empty table gives an empty result.
    """
    result = "query_id long, vec_id long, score double"
    vectors = valid_vectors(spark, embeddings)
    model = fit_tables(vectors, k, tables, projections, width)
    if model is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.col("dimensions") == model.projections.shape[1]).select("vec_id", "vector")
    queries = vectors.where(F.col("vec_id") % every == 0)
    hashed = "vec_id long, vector array<double>, tab int, bucket long"
    index = stored(spark, vectors.mapInArrow(lambda b: _hash(b, model), hashed), "neighbour-index")
    probes = stored(spark, queries.mapInArrow(lambda b: _probe(b, model, success), hashed), "neighbour-probes")

    columns = ["query_id", "rank", "vec_id", "score"]
    merged = stored(spark, compared(probes, index, k), "neighbours").select(columns)
    short = queries.join(merged.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    short = stored(spark, short, "neighbours-short")
    if short.isEmpty():
        return merged
    one_bucket = {"tab": F.lit(0), "bucket": F.lit(0).cast("long")}
    whole = compared(short.withColumns(one_bucket), vectors.withColumns(one_bucket), k)
    return merged.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").select(columns).unionByName(whole.select(columns))
