"""Loads that store every document whole, from one of its copies, exactly once.

A document fills rows of several tables. A load first stores its new documents in parsed form and
logs that step, then writes all tables from them, and then logs that they are stored. A load that
was stopped is finished from the same parsed documents before the next one starts, so no table
ever mixes two copies of a document, whatever slices they arrive in.

The log lies beside the tables: ``load_log`` has the steps of each load, ``loaded_documents`` the
documents. Parsed documents stay in ``parsed/<load>`` and are not read again once their load is
logged as stored.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.operators.documents import is_json, sorted_out_documents
from arenaflow.sources.store import RAW_KEYS, append_table, merge_insert_only, read_optional

LOG, DOCUMENTS, REJECTED = "load_log", "loaded_documents", "rejected_documents"
LOG_SCHEMA = "load_id string, raw_table string, step string, logged_at timestamp"
DOCUMENTS_SCHEMA = "raw_table string, document_id string, load_id string"

Tasks = dict[str, Callable[[], None]]


def run_concurrently(tasks: Tasks) -> None:
    """Run independent write jobs from a thread pool so they share the cluster.

    Each task is one Spark job over data already materialized (or cheap to read); a failure
    in any task is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    for name, fut in futures.items():
        exc = fut.exception()
        if exc is not None:
            raise RuntimeError(f"writing {name} failed") from exc


def _log(spark: SparkSession, root: str, load_id: str, raw_name: str, step: str) -> None:
    row = spark.range(1).select(F.lit(load_id).alias("load_id"), F.lit(raw_name).alias("raw_table"), F.lit(step).alias("step"), F.current_timestamp().alias("logged_at"))
    append_table(row, root, LOG)


def unfinished_loads(spark: SparkSession, root: str, raw_name: str) -> list[str]:
    """Loads whose documents are parsed but not yet in all tables; only a stopped load leaves one."""
    log = read_optional(spark, root, LOG, LOG_SCHEMA)
    if log is None:
        return []
    steps = log.where(F.col("raw_table") == raw_name).groupBy("load_id").agg(F.max(F.col("step") == "stored").alias("stored"))
    return [r.load_id for r in steps.where(~F.col("stored")).orderBy("load_id").collect()]


def store_rejected_documents(rows: DataFrame, raw_name: str, root: str) -> None:
    """Keep unusable rows of a raw table in ``rejected_documents``; ``rows`` counts equal ones.

    The reason is ``invalid_json`` or ``no_key`` (a document without its id). A row stored by an
    earlier load is not stored again.
    """
    parts = [F.lit(raw_name), F.coalesce("key", F.lit("")), F.col("ingested_at").cast("string"), F.coalesce("raw_json", F.lit(""))]
    reason = F.when(is_json(F.col("raw_json")), F.lit("no_key")).otherwise(F.lit("invalid_json"))
    row = F.struct(F.lit(raw_name).alias("table_name"), "key", "ingested_at", "status_code", reason.alias("reason"), "raw_json")
    counted = rows.groupBy(F.sha2(F.concat_ws("\n", *parts), 256).alias("row_id")).agg(
        F.first(row).alias("r"), F.count(F.lit(1)).alias("rows")
    )
    merge_insert_only(counted.select("row_id", "r.*", "rows"), root, REJECTED, ["row_id"])


def load_documents(
    raw: DataFrame, raw_name: str, schema: T.StructType, root: str, tables: Callable[[DataFrame], Tasks], order: list[str] | None = None
) -> None:
    """Add the documents of ``raw`` that no earlier load has stored to the tables under ``root``.

    ``tables`` takes parsed documents (``match_id`` or ``puuid``, ``ingested_at``, ``doc``) and returns
    a task for each table, which must store only rows whose key is new. Of several copies the earliest
    counts, then the first by ``order`` (out of ``key`` and ``raw_json``). Unusable rows go to
    ``rejected_documents``, whole and with the reason.
    """
    spark, name = raw.sparkSession, RAW_KEYS[raw_name]
    path, usual = ("puuid", ["raw_json"]) if name == "puuid" else ("metadata.matchId", ["key", "raw_json"])
    rows = sorted_out_documents(raw, name, schema, path, name, order or usual)

    def finish(load_id: str) -> None:
        parsed = spark.read.schema(rows.schema).parquet(f"{root}/parsed/{load_id}")
        docs = parsed.where("usable").select(name, "ingested_at", "doc")
        ids = docs.select(F.lit(raw_name).alias("raw_table"), F.col(name).alias("document_id"), F.lit(load_id).alias("load_id"))
        tasks = tables(docs)
        tasks[REJECTED] = lambda: store_rejected_documents(parsed.where(~F.col("usable")), raw_name, root)
        tasks[DOCUMENTS] = lambda: merge_insert_only(ids, root, DOCUMENTS, ["raw_table", "document_id"])
        run_concurrently(tasks)
        _log(spark, root, load_id, raw_name, "stored")

    for load_id in unfinished_loads(spark, root, raw_name):
        finish(load_id)
    stored = read_optional(spark, root, DOCUMENTS, DOCUMENTS_SCHEMA)
    new = rows
    if stored is not None:
        ids = stored.where(F.col("raw_table") == raw_name).select("document_id")
        new = rows.join(ids, F.when(F.col("usable"), F.col(name)) == F.col("document_id"), "left_anti")
    load_id = uuid.uuid4().hex
    new.write.partitionBy("usable").parquet(f"{root}/parsed/{load_id}")
    _log(spark, root, load_id, raw_name, "parsed")
    finish(load_id)
