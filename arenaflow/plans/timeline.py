"""Match timeline documents to normalized tables.

A timeline holds frames about a minute apart; each frame has one object per participant
(keyed by participant id) and a list of events. Usability and the earliest-copy rule are
the same as for match details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.columns import snake_case, strict_cast
from arenaflow.operators.documents import explode_numbered, string_struct
from arenaflow.plans import fields as FL
from arenaflow.plans.match import match_documents

S = T.StringType()

EVENT_CORE = T.StructType(
    [
        T.StructField("timestamp", S),
        T.StructField("type", S),
        T.StructField("realTimestamp", S),
        T.StructField("participantId", S),
    ]
)


def timeline_schema(
    participant_fields: list[str] | None = None,
    position: bool = False,
    stats: bool = False,
    events: bool = False,
    strict: bool = False,
) -> T.StructType:
    """Declared shape of a timeline document, limited to what a job reads.

    With ``strict`` numbers are declared as such, so that one in quotes is a changed type.
    """
    number = T.LongType() if strict else S
    numbers = lambda names: T.StructType([T.StructField(f, number) for f in names])
    frame: list[T.StructField] = [T.StructField("timestamp", number)]
    if participant_fields is not None:
        pf: list[T.StructField] = list(numbers(participant_fields).fields)
        if position:
            pf.append(T.StructField("position", numbers(["x", "y"])))
        if stats:
            pf.append(T.StructField("championStats", numbers(FL.CHAMPION_STATS)))
            pf.append(T.StructField("damageStats", numbers(FL.DAMAGE_STATS)))
        frame.append(T.StructField("participantFrames", T.MapType(S, T.StructType(pf))))
    if events:
        frame.append(T.StructField("events", T.ArrayType(S)))
    return T.StructType(
        [
            T.StructField("metadata", string_struct(["matchId"])),
            T.StructField("info", T.StructType([T.StructField("frames", T.ArrayType(T.StructType(frame)))])),
        ]
    )


# Participant-frame fields read by the snapshot and gold-curve jobs.
SNAPSHOT_FRAME_FIELDS = ["totalGold", "xp", "level", "minionsKilled", "jungleMinionsKilled", "currentGold"]


def snapshot_documents(raw: DataFrame) -> DataFrame:
    """Timeline documents with frame times and the snapshot fields: one shared parse for the
    jobs that read frames and participant frames together."""
    return match_documents(raw, timeline_schema(participant_fields=SNAPSHOT_FRAME_FIELDS))


def normalize_timeline_frames(raw: DataFrame) -> DataFrame:
    """One row per frame with its zero-based index and time from game start (ms)."""
    return frames_from_docs(match_documents(raw, timeline_schema()))


def full_timeline_schema() -> T.StructType:
    """Every field the timeline tables read, with its type."""
    return timeline_schema(participant_fields=FL.FRAME_FIELDS, position=True, stats=True, events=True, strict=True)


def _frames_of(docs: DataFrame) -> DataFrame:
    return explode_numbered(docs, "doc.info.frames", "frame_index", "f", ["match_id"])


def frames_from_docs(docs: DataFrame) -> DataFrame:
    return _frames_of(docs).select(
        "match_id", "frame_index", F.col("f.timestamp").cast("bigint").alias("timestamp")
    )


def participant_frame_rows(raw: DataFrame, participant_fields: list[str] | None = None, **kw) -> DataFrame:
    """``match_id, frame_index, participant_id, timestamp, pf`` for every participant frame;
    the id is the object key, not the inner ``participantId``. Without ``participant_fields``
    the shared snapshot parse is used."""
    if participant_fields is None and not kw:
        return participant_frames_of(snapshot_documents(raw))
    return participant_frames_of(match_documents(raw, timeline_schema(participant_fields=participant_fields, **kw)))


def participant_frames_of(docs: DataFrame) -> DataFrame:
    frames = _frames_of(docs)
    return frames.select(
        "match_id",
        "frame_index",
        F.col("f.timestamp").cast("bigint").alias("timestamp"),
        F.explode("f.participantFrames").alias("pid", "pf"),
    ).withColumn("participant_id", F.col("pid").cast("bigint"))


def normalize_participant_frames(raw: DataFrame) -> DataFrame:
    """One row per frame and participant: gold, experience, farm, position and the champion and
    damage stat objects flattened into prefixed columns."""
    return participant_frames_from_docs(
        match_documents(raw, timeline_schema(participant_fields=FL.FRAME_FIELDS, position=True, stats=True))
    )


def participant_frames_from_docs(docs: DataFrame) -> DataFrame:
    rows = participant_frames_of(docs)
    cols = [F.col("match_id"), F.col("frame_index"), F.col("participant_id")]
    for f in FL.FRAME_FIELDS[:5]:
        cols.append(strict_cast(F.col(f"pf.{f}"), "bigint").alias(snake_case(f)))
    cols.append(F.col("pf.position.x").cast("bigint").alias("position_x"))
    cols.append(F.col("pf.position.y").cast("bigint").alias("position_y"))
    for f in FL.FRAME_FIELDS[5:]:
        cols.append(strict_cast(F.col(f"pf.{f}"), "bigint").alias(snake_case(f)))
    for f in FL.CHAMPION_STATS:
        cols.append(F.col(f"pf.championStats.{f}").cast("bigint").alias("champion_stats_" + snake_case(f)))
    for f in FL.DAMAGE_STATS:
        cols.append(F.col(f"pf.damageStats.{f}").cast("bigint").alias("damage_stats_" + snake_case(f)))
    return rows.select(*cols)


def normalize_timeline_events(raw: DataFrame) -> DataFrame:
    """One row per event: its position in the frame, typed core fields and the whole event as JSON."""
    return events_from_docs(match_documents(raw, timeline_schema(events=True)))


def events_from_docs(docs: DataFrame) -> DataFrame:
    frames = _frames_of(docs)
    events = frames.select(
        "match_id", "frame_index", F.posexplode("f.events").alias("event_index", "event_json")
    )
    core = F.from_json(F.col("event_json"), EVENT_CORE, {"mode": "PERMISSIVE"})  # with an option set, Spark parses once for all fields
    return events.select(
        "match_id",
        "frame_index",
        F.col("event_index").cast("bigint").alias("event_index"),
        core.getField("timestamp").cast("bigint").alias("timestamp"),
        core.getField("realTimestamp").cast("bigint").alias("real_timestamp"),
        core.getField("type").alias("type"),
        core.getField("participantId").cast("bigint").alias("participant_id"),
        F.col("event_json"),
    )


def events_with(raw: DataFrame, event_type: str, fields: dict[str, T.DataType]) -> DataFrame:
    """Events of one type with chosen fields of the event JSON as the struct ``e``.

    ``fields`` maps a top-level event field to its Spark type; a value of another kind is null.
    """
    events = normalize_timeline_events(raw).where(F.col("type") == event_type)
    schema = T.StructType([T.StructField(k, v) for k, v in fields.items()])
    return events.withColumn("e", F.from_json(F.col("event_json"), schema))
