"""History of every player's ladder standing, kept in stored tables.

Stored ladder entries are never updated, but every fetch of a ladder page lists its players again.
All these listings are kept in ``standing_listings``, so a listing that arrives late still finds its
place in time. ``standing_history`` holds one row for each period without a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.functions.columns import strict_cast
from arenaflow.operators.documents import string_struct, usable_documents
from arenaflow.plans.ingest import ladder_entries
from arenaflow.plans.league import LEAGUE_FIELDS
from arenaflow.session import written
from arenaflow.sources.export import publish_set, published_folder
from arenaflow.sources.store import append_table, read_optional, read_table

LISTINGS, HISTORY = "standing_listings", "standing_history"
PLAYER = ["puuid", "queue_type"]
# In this order the greatest of several listings at one time counts.
STANDING = ["wins", "losses", "league_points", "tier", "rank"]


def standing_listings(league_raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Each distinct listing of a player: in a stored ladder entry, or in any fetch of a ladder page."""
    fields = [f for f in LEAGUE_FIELDS if f[1] in ("queue_type", *STANDING)]
    listed = ladder_entries(pages, every_fetch=True).select(F.col("fetched_at").alias("ingested_at"), F.col("entry").alias("raw_json"))
    entries = usable_documents(
        league_raw.select("ingested_at", "raw_json").unionByName(listed), string_struct(["puuid", *[f[0] for f in fields]]), "puuid", "puuid"
    )
    columns = {name: strict_cast(F.col(f"doc.{source}"), kind) for source, name, kind in fields}
    return entries.select("puuid", F.col("ingested_at").alias("listed_at"), *[columns[c].alias(c) for c in ["queue_type", *STANDING]]).distinct()


def standing_periods(listings: DataFrame) -> DataFrame:
    """One row per period in which a player's standing in a queue stayed the same; the last one is open.

    A missing queue is a queue of its own, and missing values are equal to each other.
    """
    in_time = Window.partitionBy(*PLAYER).orderBy("listed_at")
    at_once = listings.repartition(*PLAYER).groupBy(*PLAYER, "listed_at").agg(F.max(F.struct(*STANDING)).alias("now"))  # the window needs no other shuffle
    changes = at_once.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    return changes.select(
        *PLAYER, *[F.col(f"now.{c}").alias(c) for c in ("tier", "rank", "league_points", "wins", "losses")],
        F.col("listed_at").alias("valid_from"), F.lead("listed_at").over(in_time).alias("valid_to"),
    )


def update_standing_history(spark: SparkSession, league_raw: DataFrame, pages: DataFrame, root: str) -> DataFrame:
    """Add the listings that are not stored under ``root`` yet and return the stored history.

    Only players with new listings get their periods anew. The history is published before the
    listings are stored: a run stopped in between is made up for by the next one, and a run
    without new listings writes nothing.
    """
    new = standing_listings(league_raw, pages)
    stored = read_optional(spark, root, LISTINGS)
    if stored is not None:
        new = new.subtract(stored.select(new.columns))
    new = written(new, "new-listings")
    folder = published_folder(spark, root)
    if folder is None or not new.isEmpty():
        listings = new if stored is None else new.unionByName(stored.join(new.select("puuid").distinct(), "puuid", "left_semi"))
        history = standing_periods(listings)
        if folder is not None:
            history = history.unionByName(read_table(spark, folder, HISTORY).join(new.select("puuid").distinct(), "puuid", "left_anti"))
        publish_set({HISTORY: history}, root)
        append_table(new, root, LISTINGS)
    return read_table(spark, published_folder(spark, root), HISTORY)
