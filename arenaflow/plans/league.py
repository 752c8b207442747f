"""Player documents (ladder entries, summoner profiles, accounts) to normalized tables.

A row is usable when its text is a JSON object with a non-null string ``puuid``; the puuid
comes from the document, not the key column. Per puuid the earliest stored copy counts and
ties go to the byte-wise smallest text, so the result does not depend on file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.columns import json_bool, strict_cast
from arenaflow.operators.documents import first_per_key, string_struct, usable_documents

# Ladder entry fields: (source field, column, type). Flags become is_* booleans.
LEAGUE_FIELDS = [
    ("leagueId", "league_id", "string"),
    ("queueType", "queue_type", "string"),
    ("tier", "tier", "string"),
    ("rank", "rank", "string"),
    ("leaguePoints", "league_points", "bigint"),
    ("wins", "wins", "bigint"),
    ("losses", "losses", "bigint"),
]
LEAGUE_FLAGS = [
    ("veteran", "is_veteran"),
    ("inactive", "is_inactive"),
    ("freshBlood", "is_fresh_blood"),
    ("hotStreak", "is_hot_streak"),
]
SUMMONER_FIELDS = [
    ("profileIconId", "profile_icon_id", "bigint"),
    ("revisionDate", "revision_date", "bigint"),
    ("summonerLevel", "summoner_level", "bigint"),
]
ACCOUNT_FIELDS = [("gameName", "game_name", "string"), ("tagLine", "tag_line", "string")]


def player_documents(raw: DataFrame, fields: list[str]) -> DataFrame:
    """Usable player documents, one per puuid: ``puuid, ingested_at, doc``."""
    schema = string_struct(["puuid"] + fields)
    valid = usable_documents(raw.select("ingested_at", "raw_json"), schema, "puuid", "puuid")
    return first_per_key(valid, ["puuid"], [F.col("ingested_at"), F.col("raw_json")]).drop("raw_json")


def _typed(docs: DataFrame, fields: list[tuple[str, str, str]], flags=()) -> DataFrame:
    cols = [F.col("puuid")]
    cols += [strict_cast(F.col(f"doc.{src}"), t).alias(name) for src, name, t in fields]
    cols += [json_bool(F.col(f"doc.{src}")).alias(name) for src, name in flags]
    return docs.select(*cols)


# Normalized player tables: raw table, fields and flags.
PLAYER_TABLES = {
    "league_entries": ("league_entries_raw", LEAGUE_FIELDS, LEAGUE_FLAGS),
    "summoners": ("summoners_raw", SUMMONER_FIELDS, []),
    "accounts": ("accounts_raw", ACCOUNT_FIELDS, []),
}


def player_fields(name: str) -> list[str]:
    """Document fields that a player table reads."""
    _, fields, flags = PLAYER_TABLES[name]
    return [f[0] for f in fields + flags]


def players_from_docs(docs: DataFrame, name: str) -> DataFrame:
    """Rows of a player table from its usable documents."""
    _, fields, flags = PLAYER_TABLES[name]
    return _typed(docs, fields, flags)


def normalize_players(raw: DataFrame, name: str) -> DataFrame:
    return players_from_docs(player_documents(raw, player_fields(name)), name)


def normalize_league_entries(raw: DataFrame) -> DataFrame:
    """One typed row per ranked player; the four flags are true only for JSON ``true``."""
    return normalize_players(raw, "league_entries")


def normalize_summoners(raw: DataFrame) -> DataFrame:
    """One row per player profile: icon, last revision (epoch ms) and level."""
    return normalize_players(raw, "summoners")


def normalize_accounts(raw: DataFrame) -> DataFrame:
    """One row per player identity: display name and tag, byte for byte."""
    return normalize_players(raw, "accounts")
