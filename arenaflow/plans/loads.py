"""Loads that write the normalized and matchup tables.

Normalized tables are loaded insert-only: a document stored once is never replaced, rows with a
null key are rejected, and a rerun over the same input leaves every table unchanged. Each
document table is parsed once per load (see ``plans.document_loads``). Stored rows that cannot be
used go to the table ``rejected_documents``, whole and with the reason.

Matchup tables are recomputed in full from the normalized tables and replace their previous
content, keeping the full column set even when empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.columns import guarded
from arenaflow.plans import league as LG
from arenaflow.plans import match as MT
from arenaflow.plans import matchup as MU
from arenaflow.plans import timeline as TL
from arenaflow.operators.documents import string_struct
from arenaflow.plans.document_loads import Tasks, load_documents, run_concurrently
from arenaflow.sources.store import merge_insert_only, overwrite_table, raw_schema, read_optional, read_table

# Normalized tables with their keys.
MATCH_TABLES = {
    "matches": ["match_id"],
    "match_participants": ["match_id", "participant_id"],
    "match_teams": ["match_id", "team_id"],
    "match_teams_bans": ["match_id", "team_id", "pick_turn"],
    "match_teams_objectives": ["match_id", "team_id", "objective_name"],
}
TIMELINE_TABLES = {
    "match_timeline_frames": ["match_id", "frame_index"],
    "match_timeline_participant_frames": ["match_id", "frame_index", "participant_id"],
    "match_timeline_events": ["match_id", "frame_index", "event_index"],
}
LEAGUE_TABLES = {"league_entries": ["puuid"], "summoners": ["puuid"], "accounts": ["puuid"]}
NORMALIZED_TABLES = {**MATCH_TABLES, **TIMELINE_TABLES, **LEAGUE_TABLES}
MATCHUP_TABLES = ["matchup_detail", "matchup_intervals", "matchup_aggregates"]


def row_counts(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """``table_name, rows`` for tables of a store (0 for a table that does not exist)."""
    parts = []
    for name in names:
        df = read_optional(spark, root, name)
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "table_name string, rows bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _merge_task(df: DataFrame, root: str, name: str, keys: list[str]) -> Callable[[], None]:
    return lambda: merge_insert_only(df, root, name, keys)


def write_match_tables(raw: DataFrame, silver_root: str, order: list[str] | None = None) -> None:
    """Normalize new match detail documents into the five match tables (one parse)."""

    def tables(docs: DataFrame) -> Tasks:
        found = MT.challenge_schema_from(MT.discover_challenges_from(MT.challenge_values_from_docs(docs)), void=True)
        participants = MT.participants_from_docs(docs, found, evolving=True)
        rows = {
            "matches": MT.matches_from_docs(docs),
            "match_teams": MT.teams_from_docs(docs),
            "match_teams_bans": MT.bans_from_docs(docs),
            "match_teams_objectives": MT.objectives_from_docs(docs),
        }
        name = "match_participants"
        wide = lambda: merge_insert_only(participants, silver_root, name, MATCH_TABLES[name], widening="challenges_")
        return {name: wide, **{n: _merge_task(df, silver_root, n, MATCH_TABLES[n]) for n, df in rows.items()}}

    load_documents(raw, "match_details_raw", MT.full_detail_schema(), silver_root, tables, order)


def write_timeline_tables(raw: DataFrame, silver_root: str, order: list[str] | None = None) -> None:
    """Normalize new timeline documents into the frame, participant frame and event tables (one parse)."""

    def tables(docs: DataFrame) -> Tasks:
        rows = {
            "match_timeline_frames": TL.frames_from_docs(docs),
            "match_timeline_participant_frames": TL.participant_frames_from_docs(docs),
            "match_timeline_events": TL.events_from_docs(docs),
        }
        return {n: _merge_task(df, silver_root, n, TIMELINE_TABLES[n]) for n, df in rows.items()}

    load_documents(raw, "match_timelines_raw", TL.full_timeline_schema(), silver_root, tables, order)


def write_player_table(raw: DataFrame, silver_root: str, name: str, order: list[str] | None = None) -> None:
    """Normalize new player documents into the table ``name``."""
    schema = string_struct(["puuid", *LG.player_fields(name)])
    tables = lambda docs: {name: _merge_task(LG.players_from_docs(docs, name), silver_root, name, LEAGUE_TABLES[name])}
    load_documents(raw, LG.PLAYER_TABLES[name][0], schema, silver_root, tables, order)


def write_league_tables(spark: SparkSession, raw_root: str, silver_root: str) -> None:
    """Normalize ladder entries, summoners and accounts; a missing input table is skipped."""
    for name, (raw_name, _, _) in LG.PLAYER_TABLES.items():
        raw = read_optional(spark, raw_root, raw_name, raw_schema("puuid"))
        if raw is not None:
            write_player_table(raw, silver_root, name)


def silver_match_load(spark: SparkSession, raw_root: str, silver_root: str) -> DataFrame:
    write_match_tables(read_table(spark, raw_root, "match_details_raw"), silver_root)
    return row_counts(spark, silver_root, list(MATCH_TABLES))


def silver_timeline_load(spark: SparkSession, raw_root: str, silver_root: str) -> DataFrame:
    write_timeline_tables(read_table(spark, raw_root, "match_timelines_raw"), silver_root)
    return row_counts(spark, silver_root, list(TIMELINE_TABLES))


def silver_league_load(spark: SparkSession, raw_root: str, silver_root: str) -> DataFrame:
    write_league_tables(spark, raw_root, silver_root)
    return row_counts(spark, silver_root, list(LEAGUE_TABLES))


def core_from_table(participants: DataFrame) -> DataFrame:
    cols = ["match_id", "participant_id", "team_id", "puuid", "champion_id", "champion_name", "team_position", "win",
            "kills", "deaths", "assists", "gold_earned", "total_damage_dealt_to_champions", "total_minions_killed",
            "vision_score"]
    return participants.select(*cols)


def league_table(spark: SparkSession, silver_root: str) -> DataFrame:
    """The stored ladder entries, or none if there is no such table."""
    league = read_optional(spark, silver_root, "league_entries")
    return spark.createDataFrame([], "puuid string, tier string") if league is None else league


def matchup_tables(spark: SparkSession, silver_root: str) -> dict[str, DataFrame]:
    """The three matchup tables computed from the normalized tables."""
    core = core_from_table(read_table(spark, silver_root, "match_participants"))
    frames = read_table(spark, silver_root, "match_timeline_frames")
    pframes = read_table(spark, silver_root, "match_timeline_participant_frames")
    matches = read_table(spark, silver_root, "matches")
    league = league_table(spark, silver_root)
    stats = MU.frame_stats_from_tables(pframes, frames)
    return {
        "matchup_detail": MU.matchup_detail_from(core),
        "matchup_intervals": MU.matchup_intervals_from(core, stats),
        "matchup_aggregates": MU.matchup_aggregates_from(core, stats, matches, league),
    }


def gold_refresh(spark: SparkSession, silver_root: str, gold_root: str) -> DataFrame:
    """Replace the three matchup tables with fresh results; report rows per table."""
    _overwrite_all(matchup_tables(spark, silver_root), gold_root)
    return row_counts(spark, gold_root, MATCHUP_TABLES)


def _overwrite_all(tables: dict[str, DataFrame], root: str) -> None:
    run_concurrently({n: (lambda d=df, n=n: overwrite_table(d, root, n)) for n, df in tables.items()})


def full_refresh(spark: SparkSession, raw_root: str, silver_root: str, gold_root: str) -> DataFrame:
    """All normalized loads, then the matchup refresh; rows of all fourteen tables."""
    write_match_tables(read_table(spark, raw_root, "match_details_raw"), silver_root)
    write_timeline_tables(read_table(spark, raw_root, "match_timelines_raw"), silver_root)
    write_league_tables(spark, raw_root, silver_root)
    _overwrite_all(matchup_tables(spark, silver_root), gold_root)
    return row_counts(spark, silver_root, list(NORMALIZED_TABLES)).unionByName(
        row_counts(spark, gold_root, MATCHUP_TABLES)
    )


def layer_check(counts: DataFrame) -> DataFrame:
    """``layer, table_name, rows, ok`` from full-refresh row counts."""
    layer = F.when(F.col("table_name").isin(*MATCHUP_TABLES), F.lit("matchup")).otherwise(F.lit("normalized"))
    return counts.select(layer.alias("layer"), "table_name", "rows", (F.col("rows") > 0).alias("ok"))


def require_nonempty(counts: DataFrame) -> DataFrame:
    """Fail the run when any table has no rows (checked inside the job, not on the driver)."""
    message = F.concat(F.lit("table is empty: "), F.col("table_name"))
    return counts.withColumn("rows", guarded(F.col("rows"), F.col("rows") > 0, message))
