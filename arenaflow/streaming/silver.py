"""Keep normalized tables current from raw tables read as a stream.

A run takes all files that arrived since the last one as one micro-batch and loads it in slices:
in order of ``ingested_at``, each of a bounded number of documents, so that the earliest copy of a
document is stored first wherever it lies. A document that is stored already is skipped as a whole, and
the checkpoint records consumed files: a stopped run repeats its micro-batch and inserts nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.plans import loads as LD
from arenaflow.plans.league import PLAYER_TABLES
from arenaflow.sources.store import RAW_KEYS, raw_schema, stream_path

SLICE_DOCUMENTS = 1_000_000


def hourly_starts(instants: DataFrame) -> DataFrame:
    """``hour, earlier`` for each hour of ``instants`` (``hour, n``): the rows of all hours before it."""
    hours = instants.groupBy("hour").agg(F.sum("n").alias("n"))
    return hours.select("hour", (F.sum("n").over(Window.orderBy("hour")) - F.col("n")).alias("earlier"))


def time_slices(batch: DataFrame, documents: int) -> list[DataFrame]:
    """``batch`` split by ``ingested_at``, in its order, into slices of about ``documents`` rows.

    Rows of one instant stay together: they were written by one ingestion, which bounds them. Only
    the slices' limits reach the driver. Running totals are taken over hours, of which there are few,
    and then within each hour.
    """
    hour = F.floor(F.col("ingested_at").cast("timestamp").cast("long") / 3600)
    instants = batch.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", hour)
    starts = hourly_starts(instants).withColumnRenamed("hour", "start")
    before = F.col("earlier") + F.sum("n").over(Window.partitionBy("hour").orderBy("ingested_at")) - F.col("n")
    number = F.floor(before / documents).alias("slice")
    ends = [r.end for r in instants.join(starts, F.col("hour").eqNullSafe(F.col("start"))).select("ingested_at", number).groupBy("slice").agg(F.max("ingested_at").alias("end")).orderBy("slice").collect()]
    at = F.col("ingested_at")
    slices = []
    for i, end in enumerate(ends):
        if end is None:
            slices.append(batch.where(at.isNull()))
        elif i == 0:
            slices.append(batch.where(at.isNull() | (at <= F.lit(end))))
        elif ends[i - 1] is None:
            slices.append(batch.where(at <= F.lit(end)))
        else:
            slices.append(batch.where((at > F.lit(ends[i - 1])) & (at <= F.lit(end))))
    return slices


def stream_documents(
    spark: SparkSession, raw_root: str, raw_name: str, checkpoint: str, load: Callable[[DataFrame], None], slice_documents: int = SLICE_DOCUMENTS
) -> None:
    """Hand the rows of all raw files that ``checkpoint`` does not know yet to ``load``, in slices by time."""

    def load_batch(batch: DataFrame, _epoch: int) -> None:
        for part in time_slices(batch, slice_documents):
            load(part)

    stream = spark.readStream.schema(raw_schema(RAW_KEYS[raw_name])).parquet(stream_path(raw_root, raw_name))
    query = (
        stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{checkpoint}/{raw_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def silver_match_stream(
    spark: SparkSession, raw_root: str, silver_root: str, checkpoint: str, slice_documents: int = SLICE_DOCUMENTS
) -> DataFrame:
    """Stream ``match_details_raw`` into the five match tables; report final row counts."""
    stream_documents(spark, raw_root, "match_details_raw", checkpoint, partial(LD.write_match_tables, silver_root=silver_root), slice_documents)
    return LD.row_counts(spark, silver_root, list(LD.MATCH_TABLES))


def silver_timeline_stream(
    spark: SparkSession, raw_root: str, silver_root: str, checkpoint: str, slice_documents: int = SLICE_DOCUMENTS
) -> DataFrame:
    """Stream ``match_timelines_raw`` into the three timeline tables; report final row counts."""
    stream_documents(spark, raw_root, "match_timelines_raw", checkpoint, partial(LD.write_timeline_tables, silver_root=silver_root), slice_documents)
    return LD.row_counts(spark, silver_root, list(LD.TIMELINE_TABLES))


def silver_league_stream(
    spark: SparkSession, raw_root: str, silver_root: str, checkpoint: str, slice_documents: int = SLICE_DOCUMENTS
) -> DataFrame:
    """Stream the three player raw tables into their normalized tables; report final row counts."""
    for name, (raw_name, _, _) in PLAYER_TABLES.items():
        load = partial(LD.write_player_table, silver_root=silver_root, name=name)
        stream_documents(spark, raw_root, raw_name, checkpoint, load, slice_documents)
    return LD.row_counts(spark, silver_root, list(LD.LEAGUE_TABLES))
