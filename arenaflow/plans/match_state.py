"""The course of every match, frame by frame: a training table for models of who is going to win."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.operators.documents import explode_numbered
from arenaflow.plans import fields as FL
from arenaflow.plans.match import match_documents, match_sides
from arenaflow.plans.timeline import timeline_schema

TEAMS = (FL.SIDE_A_TEAM, FL.SIDE_B_TEAM)
COUNTS = ("kills", "towers_lost", "monsters")

# Event fields that tell whose kill, tower or monster it was.
EVENT = T.StructType(
    [T.StructField(name, T.StringType()) for name in ("timestamp", "type", "buildingType")]
    + [T.StructField(name, T.LongType()) for name in ("killerId", "teamId", "killerTeamId")]
)


def _gold(participant_frames: Column, members: Column) -> Column:
    own = F.filter(F.map_entries(participant_frames), lambda e: F.array_contains(members, e["key"].cast("bigint")))
    total = F.aggregate(own, F.lit(0).cast("bigint"), lambda sum_, e: sum_ + F.coalesce(e["value"]["totalGold"].cast("bigint"), F.lit(0)))
    return F.coalesce(total, F.lit(0))


def match_state_timeline(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    """One row per timed frame: each team's gold now, and its kills, lost towers and monsters so far.

    Events count by their own time, whichever frame lists them. Without a stored detail document
    nobody's team is known: gold and kills are 0 and ``won_100`` is null. The frames and events of a
    match stay in the partition in which its document was read, so only documents are shuffled.
    """
    docs = match_documents(timelines_raw, timeline_schema(participant_fields=["totalGold"], events=True))
    docs = docs.join(match_sides(details_raw), on="match_id", how="left")
    frames = explode_numbered(docs, "doc.info.frames", "frame_index", "f", ["match_id", "won_100", *[f"members_{t}" for t in TEAMS]])
    # a frame becomes one row for itself and one for each of its events
    itself = F.struct(
        F.col("f.timestamp").cast("bigint").alias("timestamp"),
        *[_gold(F.col("f.participantFrames"), F.col(f"members_{t}")).alias(f"gold_{t}") for t in TEAMS],
        F.lit(None).cast("string").alias("event"),
    )
    nothing = [F.lit(None).cast("bigint").alias(name) for name in ("timestamp", *[f"gold_{t}" for t in TEAMS])]
    events = F.transform(F.coalesce("f.events", F.array().cast("array<string>")), lambda e: F.struct(*nothing, e.alias("event")))
    rows = frames.select("match_id", "frame_index", "won_100", *[f"members_{t}" for t in TEAMS], F.explode(F.concat(F.array(itself), events)).alias("r"))
    rows = rows.withColumn("e", F.from_json("r.event", EVENT, {"mode": "PERMISSIVE"}))
    is_a = lambda kind: F.col("e.type") == kind
    happened = {}
    for team in TEAMS:
        happened[f"kills_{team}"] = is_a("CHAMPION_KILL") & F.array_contains(f"members_{team}", F.col("e.killerId"))
        happened[f"towers_lost_{team}"] = is_a("BUILDING_KILL") & (F.col("e.buildingType") == "TOWER_BUILDING") & (F.col("e.teamId") == team)
        happened[f"monsters_{team}"] = is_a("ELITE_MONSTER_KILL") & (F.col("e.killerTeamId") == team)
    flagged = rows.select(
        "match_id", "frame_index", "won_100", "r.*",
        F.coalesce("r.timestamp", F.col("e.timestamp").cast("bigint")).alias("at"),
        *[F.coalesce(flag, F.lit(False)).cast("bigint").alias(name) for name, flag in happened.items()],
    )
    counted = flagged.where(F.col("at").isNotNull() & (F.col("event").isNull() | F.greatest(*happened).cast("boolean")))
    so_far = Window.partitionBy("match_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = counted.withColumns({name: F.sum(name).over(so_far) for name in happened})
    return states.where(F.col("event").isNull()).select(
        "match_id", "frame_index", "timestamp", *[f"{name}_{team}" for name in ("gold", *COUNTS) for team in TEAMS], "won_100"
    )
