"""Rewrite the raw document tables without repeats and unusable rows, accounting for every row.

Documents are long, so which rows stay is decided on their ids and times alone, and texts are compared
only where these are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.operators.documents import first_per_key, is_json, judged_documents, string_struct
from arenaflow.plans.match import detail_schema
from arenaflow.session import reading_few_rows_at_once, written
from arenaflow.sources.export import publish_set
from arenaflow.sources.store import RAW_KEYS, raw_schema, read_table

QUARANTINE = "quarantine"
#: Bytes of a row group. Readers decode up to 4096 rows of a group at once, which are gigabytes of long documents.
ROW_GROUP = 8 << 20


def _kept_rows(judged: DataFrame) -> DataFrame:
    """``_row`` of the usable row of each ``_id`` that came first, then of the one whose text is first."""
    times = judged.where("usable").select("_row", "_id", "ingested_at")
    earliest = times.withColumn("_rank", F.rank().over(Window.partitionBy("_id").orderBy("ingested_at"))).where("_rank = 1")
    earliest = written(earliest.withColumn("_tied", F.count("*").over(Window.partitionBy("_id")) > 1).select("_row", "_id", "_tied"), "earliest")
    tied = judged.select("_row", "_id", "raw_json").join(earliest.where("_tied").select("_row"), "_row", "left_semi")
    first = first_per_key(tied, ["_id"], [F.col("raw_json"), F.col("_row")])
    return written(earliest.where("not _tied").select("_row").unionByName(first.select("_row")), "kept-rows")


def compact_raw_tables(raws: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish compacted copies of raw document tables under ``root``; ``table_name, rows, kept, repeats, rejected``.

    Of the rows with the same id inside their document the earliest stays, then the one whose text comes
    first in byte order. Unusable rows go to the table ``quarantine``, whole and with the reason. All
    tables are published as one set (see ``publish_set``): until it is complete, readers see the last one.
    """
    spark = next(iter(raws.values())).sparkSession
    kept, rejected, fates = {}, [], {}
    with reading_few_rows_at_once(spark):
        for name, raw in raws.items():
            key = RAW_KEYS[name]
            schema, path = (string_struct(["puuid"]), "puuid") if key == "puuid" else (detail_schema(), "metadata.matchId")
            judged = judged_documents(raw, schema, path, "_id").drop("doc")
            judged = judged.withColumns({"_id": F.when(F.col("usable"), F.col("_id")), "_row": F.monotonically_increasing_id()})
            judged = written(judged, "judged", row_group=ROW_GROUP)
            kept[name] = judged.join(_kept_rows(judged), "_row", "left_semi").select(raw.columns)
            bad = judged.where(~F.col("usable"))
            reason = F.when(is_json(F.col("raw_json")), F.lit("no_key")).otherwise(F.lit("invalid_json"))
            rejected.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("key"), *[c for c in raw.columns if c != key], reason.alias("reason")))
            fates[name] = judged.select((~F.col("usable")).cast("int").alias("bad"), F.lit(0).alias("kept"), F.lit(1).alias("one"))
        folder = publish_set({**kept, QUARANTINE: reduce(DataFrame.unionByName, rejected)}, root, **{"parquet.block.size": ROW_GROUP})
    total, counts = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint"), []
    for name, rows in fates.items():
        stored = read_table(spark, folder, name, raw_schema(RAW_KEYS[name]))
        rows = rows.unionByName(stored.select(F.lit(0).alias("bad"), F.lit(1).alias("kept"), F.lit(0).alias("one")))
        counts.append(rows.agg(total("one").alias("rows"), total("kept").alias("kept"), total("bad").alias("rejected")).withColumn("table_name", F.lit(name)))
    repeats = (F.col("rows") - F.col("kept") - F.col("rejected")).alias("repeats")
    return reduce(DataFrame.unionByName, counts).select("table_name", "rows", "kept", repeats, "rejected")
