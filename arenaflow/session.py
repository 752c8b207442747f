"""Session settings and the shared working folder.

Jobs that write tables (loads, refreshes, exports) place them under a folder given by the
caller. When a job needs scratch space of its own it takes a fresh sub-folder of the shared
folder named by ``spark.checkpoint.dir``, which on a cluster points at storage every executor
can reach. The setting is read from the session, never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution (runtime coalescing, broadcast of
# sides whose measured size is small, splitting of skewed join partitions), UTC times and
# ANSI casts so that a changed type fails instead of turning into null.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "arenaflow",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with ``RECOMMENDED_CONF`` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a node-local temporary folder would not survive the
    loss of an executor and is never used as a fallback.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return value.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/arenaflow/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str, partition_by: str | None = None, row_group: int | None = None) -> DataFrame:
    """``df`` written to a fresh folder under the shared folder and read back.

    For results that several jobs read: they are computed once, take no executor memory and
    outlive lost executors. The columns and their order stay the same. ``row_group`` is the size
    of row groups in bytes, for tables of long texts.
    """
    path = fresh_dir(df.sparkSession, label)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer = writer.option("parquet.block.size", row_group) if row_group else writer
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@contextmanager
def reading_few_rows_at_once(spark: SparkSession, rows: int = 64) -> Iterator[None]:
    """Within this block, tasks decode ``rows`` rows of a Parquet file at once in place of thousands.

    A task holds all texts of such a batch in memory, which are gigabytes when documents are long.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)
