"""Ingest fetched API responses read as a stream into the five keyed raw tables.

Each micro-batch is screened and routed, reduced to one response per target and key, and
appended only for keys not yet stored, checked against every store in ``stored_roots`` (which
includes the folder being appended to, so a replayed batch adds nothing). The checkpoint
records consumed input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arenaflow.plans.ingest import MATCH_TARGETS, PLAYER_TARGETS, append_routed, new_responses, screen_responses, stored_keys

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("status_code", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("region", T.StringType()),
    ]
)


def _ingest_batch(batch: DataFrame, out_root: str, stored_roots: list[str]) -> None:
    targets = PLAYER_TARGETS + MATCH_TARGETS
    append_routed(new_responses(batch.sparkSession, screen_responses(batch), stored_roots, targets), out_root, targets)


def response_ingest_stream(
    spark: SparkSession,
    landing_path: str,
    out_root: str,
    checkpoint: str,
    stored_roots: list[str] | None = None,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Run the stream over everything present and return ``target, request_key`` of the rows
    this folder received."""
    roots = [out_root] + list(stored_roots or [])
    stream = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        landing_path
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch, _epoch: _ingest_batch(batch, out_root, roots))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_keys(spark, [out_root], PLAYER_TARGETS + MATCH_TARGETS)
