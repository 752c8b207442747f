"""Sharding of a table by extendible hashing, so that every shard fits a byte limit.

Rows go to buckets by the leading bits of a hash of their key. Only buckets over the limit split
on a further bit; the directory of shards is therefore as fine as the data need and no finer.
Everything is a DataFrame operation, and bucket sizes are summed before they are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.texts import stored

#: Hash bits that one pass over the row sizes looks ahead.
STEP = 10
#: Bits of the hash that take part.
BITS = 60


def _prefix(bits) -> F.Column:
    return F.expr(f"shiftright(hash, {BITS} - {bits})")


def directory(sized: DataFrame, limit: int) -> list[DataFrame]:
    """Shards as ``depth, prefix, shard_bytes``, one frame for each pass over ``sized`` (``hash, n_bytes``).

    A pass sums the sizes of the buckets that are still too large, ``STEP`` bits deeper, and adds
    these sums up to every depth in between. A shard is a bucket that need not split, or can't as its
    rows share one hash, while its parent does.
    """
    found, depth, large = [], 0, None
    while depth < BITS:
        deep = min(depth + STEP, BITS)
        rows = sized.withColumn("prefix", _prefix(depth))
        if large is not None:
            rows = rows.join(large, "prefix", "left_semi")
        fine = rows.groupBy(_prefix(deep).alias("fine")).agg(F.sum("n_bytes").alias("n_bytes"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        levels = (
            fine.select("n_bytes", "low", "high", "fine", F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("depth"))
            .groupBy("depth", F.expr(f"shiftright(fine, {deep} - depth)").alias("prefix"))
            .agg(F.sum("n_bytes").alias("shard_bytes"), ((F.sum("n_bytes") > limit) & (F.min("low") < F.max("high"))).alias("splits"))
        )
        levels = stored(sized.sparkSession, levels, "shard-sizes")
        parents = levels.where("splits").select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        whole = levels.where("not splits").withColumn("parent", F.expr("shiftright(prefix, 1)")).drop("splits")
        split = whole.join(parents, ["depth", "parent"], "left_semi").drop("parent")
        root = whole.where("depth = 0").drop("parent")
        found.append(split.unionByName(root) if depth == 0 else split)
        large = levels.where(F.col("splits") & (F.col("depth") == deep)).select("prefix")
        depth = deep
        if large.isEmpty():
            break
    return found


def shard_documents(spark: SparkSession, documents: DataFrame, limit: int = 64 << 20) -> DataFrame:
    """``doc_id, n_bytes, shard, depth, shard_bytes`` for each row of ``documents`` (``doc_id, text``).

    ``shard`` is the shard's hash prefix written in ``depth`` binary digits (empty if all rows fit
    one shard), and ``n_bytes`` the UTF-8 length of the text, 0 if null. No shard holds more than
    ``limit`` bytes, except that rows with equal ``doc_id`` and text stay together, so a single
    longer text has a shard of its own.
    """
    keyed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - BITS).alias("hash"),
    )
    sized = stored(spark, keyed, "shard-rows")
    shards = stored(spark, reduce(DataFrame.unionByName, directory(sized, limit)), "shard-directory")
    depths = [row.depth for row in shards.select("depth").distinct().collect()]  # at most one for each hash bit
    return (
        sized.withColumn("depth", F.explode(F.array(*map(F.lit, depths)).cast("array<int>")))
        .withColumn("prefix", _prefix("depth"))
        .join(shards, ["depth", "prefix"])
        .select("doc_id", "n_bytes", F.expr("right(lpad(bin(prefix), 64, '0'), depth)").alias("shard"), "depth", "shard_bytes")
    )


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> None:
    """Write ``documents`` (unique ``doc_id``) under ``path``, in one folder ``shard=...`` for each shard."""
    placed = documents.join(shards.select("doc_id", F.concat(F.lit("b"), "shard").alias("shard")), "doc_id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
