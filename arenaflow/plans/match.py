"""Match detail documents to normalized tables.

Each stored match detail row is a JSON document. A row is usable when its text is a JSON
object with a non-null ``metadata.matchId``; per match id only the earliest stored copy
counts. The match id comes from inside the document, never from the raw key column.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.columns import guarded, json_bool, snake_case, snake_case_col, strict_cast
from arenaflow.operators.documents import explode_map, first_per_key, string_struct, usable_documents
from arenaflow.plans import fields as FL
from arenaflow.session import written
from arenaflow.sources.evolving import TEXTS, VOID

S = T.StringType()
TYPES = {"string": S, "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


def detail_schema(
    participant_fields: list[str] | None = None,
    participant_extra: list[T.StructField] | None = None,
    teams: bool = False,
    info_fields: bool = False,
    strict: bool = False,
) -> T.StructType:
    """Declared shape of a match detail document, limited to what a job reads.

    With ``strict`` numbers and flags are declared as such, so that one in quotes is a changed type.
    """
    kind = lambda name: TYPES[name] if strict else S
    typed = lambda **fields: T.StructType([T.StructField(f, kind(t)) for f, t in fields.items()])
    info: list[T.StructField] = []
    if info_fields:
        info += [T.StructField(f, kind(FL.info_type(f))) for f in FL.MATCH_INFO_FIELDS]
    if participant_fields is not None or participant_extra:
        element = T.StructType(
            [T.StructField(f, kind(FL.participant_type(f))) for f in (participant_fields or [])] + list(participant_extra or [])
        )
        info.append(T.StructField("participants", T.ArrayType(element)))
    if teams:
        team = T.StructType(
            [
                *typed(teamId="bigint", win="boolean"),
                T.StructField("bans", T.ArrayType(typed(championId="bigint", pickTurn="bigint"))),
                T.StructField("objectives", T.MapType(S, typed(first="boolean", kills="bigint"))),
            ]
        )
        info.append(T.StructField("teams", T.ArrayType(team)))
    return T.StructType(
        [
            T.StructField("metadata", string_struct(["matchId", "dataVersion"])),
            T.StructField("info", T.StructType(info)),
        ]
    )


def match_documents(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Usable match documents, one per match id: ``match_id, ingested_at, doc``.

    The earliest stored copy wins; copies stored at the same instant are equal, and a hash of
    the text breaks such ties deterministically without moving the text through the shuffle.
    """
    valid = usable_documents(raw.select("ingested_at", "raw_json"), schema, "metadata.matchId", "match_id").select(
        "match_id", "ingested_at", F.xxhash64("raw_json").alias("_tie"), "doc"
    )
    return first_per_key(valid, ["match_id"], [F.col("ingested_at"), F.col("_tie")]).drop("_tie")


def _first_by(arr: Column, key_of, drop_null: bool = True) -> Column:
    """Keep the first element of an array for each key value (null-safe), in array order."""

    def keep(x, i):
        k = key_of(x)
        earlier = F.exists(F.slice(arr, 1, i), lambda y: key_of(y).eqNullSafe(k))
        cond = ~earlier
        if drop_null:
            cond = k.isNotNull() & cond
        return cond

    return F.filter(arr, keep)


def core_detail_schema() -> T.StructType:
    """Match fields plus the participant fields the matchup jobs use.

    Jobs that need both matches and participants parse with this one schema, so every branch
    of a plan shares the same parse-and-de-duplicate stage and adaptive execution runs it once.
    """
    return detail_schema(participant_fields=FL.PARTICIPANT_CORE, info_fields=True)


def core_documents(raw: DataFrame) -> DataFrame:
    return match_documents(raw, core_detail_schema())


def normalize_matches(raw: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    """One typed row per match: ids, timing, mode, queue and version fields copied unchanged.

    ``with_ingested_at`` adds the store time of the copy that was used.
    """
    return matches_from_docs(core_documents(raw), with_ingested_at)


def matches_from_docs(docs: DataFrame, with_ingested_at: bool = False) -> DataFrame:
    cols = [
        F.col("match_id"),
        F.col("doc.metadata.dataVersion").alias("data_version"),
    ]
    for f in FL.MATCH_INFO_FIELDS:
        cols.append(strict_cast(F.col(f"doc.info.{f}"), FL.info_type(f)).alias(snake_case(f)))
    if with_ingested_at:
        cols.append(F.col("ingested_at"))
    return docs.select(*cols)


def _participant_array(docs: DataFrame) -> DataFrame:
    """Participants of each document, first element per participant id, id-less ones dropped."""
    arr = F.col("doc.info.participants")
    return docs.select(
        "match_id",
        F.explode(_first_by(arr, lambda p: p["participantId"])).alias("p"),
    )


def participant_core(raw: DataFrame) -> DataFrame:
    """One row per match participant with identity, team, position, outcome and final stats."""
    return core_from_docs(core_documents(raw))


def core_from_docs(docs: DataFrame) -> DataFrame:
    rows = _participant_array(docs)
    cols = [F.col("match_id")]
    for f in FL.PARTICIPANT_CORE:
        cols.append(strict_cast(F.col(f"p.{f}"), FL.participant_type(f)).alias(snake_case(f)))
    return rows.select(*cols)


def normalize_teams(raw: DataFrame) -> DataFrame:
    """One row per team of each match with its outcome; first element per team id."""
    return teams_from_docs(match_documents(raw, detail_schema(teams=True)))


def teams_from_docs(docs: DataFrame) -> DataFrame:
    return _team_rows(docs).select(
        "match_id",
        F.col("t.teamId").cast("bigint").alias("team_id"),
        F.col("t.win").cast("boolean").alias("win"),
    )


def _team_rows(docs: DataFrame) -> DataFrame:
    teams = _first_by(F.col("doc.info.teams"), lambda t: t["teamId"])
    return docs.select("match_id", F.explode(teams).alias("t"))


def normalize_team_bans(raw: DataFrame) -> DataFrame:
    """One row per ban of each team; ``-1`` (no ban) is kept; first element per pick turn."""
    return bans_from_docs(match_documents(raw, detail_schema(teams=True)))


def bans_from_docs(docs: DataFrame) -> DataFrame:
    teams = _team_rows(docs)
    bans = _first_by(F.col("t.bans"), lambda b: b["pickTurn"], drop_null=False)
    return teams.select(
        "match_id",
        F.col("t.teamId").cast("bigint").alias("team_id"),
        F.explode(bans).alias("b"),
    ).select(
        "match_id",
        "team_id",
        F.col("b.championId").cast("bigint").alias("champion_id"),
        F.col("b.pickTurn").cast("bigint").alias("pick_turn"),
    )


def normalize_team_objectives(raw: DataFrame) -> DataFrame:
    """One row per team and objective key, the key converted to snake case."""
    return objectives_from_docs(match_documents(raw, detail_schema(teams=True)))


def objectives_from_docs(docs: DataFrame) -> DataFrame:
    teams = _team_rows(docs).withColumn("team_id", F.col("t.teamId").cast("bigint"))
    return explode_map(teams, "t.objectives", "name", "o", ["match_id", "team_id"]).select(
        "match_id",
        "team_id",
        snake_case_col(F.col("name")).alias("objective_name"),
        F.col("o.first").cast("boolean").alias("is_first"),
        F.col("o.kills").cast("bigint").alias("kills"),
    )


def core_with_challenges(docs: DataFrame, challenges: list[tuple[str, str, str]]) -> DataFrame:
    """The rows of ``participant_core`` with challenge columns, for a table in which these may widen."""
    rows = _participant_array(docs).withColumn("_c", F.from_json(F.col("p.challenges"), T.MapType(S, S)))
    core = [strict_cast(F.col(f"p.{f}"), FL.participant_type(f)).alias(snake_case(f)) for f in FL.PARTICIPANT_CORE]
    return rows.select("match_id", *core, *challenge_columns(F.col("_c"), challenges), challenge_spellings(F.col("_c"), challenges))


# ---------------------------------------------------------------------------------------------
# Dynamic challenge columns


def _challenge_values(raw: DataFrame) -> DataFrame:
    """``match_id, participant_id, key, text, vtype`` for every challenge key of every participant."""
    extra = [T.StructField("challenges", S)]
    docs = match_documents(raw, detail_schema(participant_fields=["participantId"], participant_extra=extra))
    return challenge_values_from_docs(docs)


def challenge_values_from_docs(docs: DataFrame) -> DataFrame:
    """Challenge values of parsed documents whose participants carry ``challenges`` as text.

    The value text tells integers from fractions (``2.0`` keeps its fraction), and the VARIANT
    form tells strings, numbers and arrays apart.
    """
    rows = _participant_array(docs).select(
        "match_id",
        F.col("p.participantId").cast("bigint").alias("participant_id"),
        F.col("p.challenges").alias("c"),
    )
    texts = F.from_json(F.col("c"), T.MapType(S, S))
    kinds = F.try_parse_json(F.col("c")).cast("map<string,variant>")
    pairs = rows.select(
        "match_id",
        "participant_id",
        F.explode(F.map_zip_with(texts, kinds, lambda k, t, v: F.struct(t.alias("text"), v.alias("v")))).alias(
            "key", "tv"
        ),
    )
    return pairs.select(
        "match_id",
        "participant_id",
        "key",
        F.col("tv.text").alias("text"),
        F.nullif(F.schema_of_variant(F.col("tv.v")), F.lit("VOID")).alias("vtype"),
    )


_INT_ARRAY = r"^\[\s*(-?[0-9]+(\s*,\s*-?[0-9]+)*)?\s*\]$"


def discover_challenges(raw: DataFrame) -> DataFrame:
    return discover_challenges_from(_challenge_values(raw))


def discover_challenges_from(vals: DataFrame) -> DataFrame:
    """Every challenge key with the column name and type it needs, and how many participants hold it.

    bigint when every value is an integer written without fraction or exponent, double when all
    are numbers and some are not integers, ``array<bigint>`` when all are arrays of integers,
    string otherwise. Nulls fit every type, so a key that only ever holds null is a bigint.
    """
    is_number = F.col("vtype").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)")
    is_int = is_number & F.col("text").rlike(r"^-?[0-9]+$")
    is_int_array = F.col("vtype").startswith("ARRAY") & F.col("text").rlike(_INT_ARRAY)
    agg = vals.groupBy("key").agg(
        F.count("vtype").alias("participants"),
        F.count_if(~is_number).alias("non_numbers"),
        F.count_if(~is_int).alias("non_integers"),
        F.count_if(~is_int_array).alias("non_int_arrays"),
    )
    value_type = (
        F.when(F.col("non_integers") == 0, F.lit("bigint"))
        .when(F.col("non_numbers") == 0, F.lit("double"))
        .when(F.col("non_int_arrays") == 0, F.lit("array<bigint>"))
        .otherwise(F.lit("string"))
    )
    column_name = F.concat(F.lit("challenges_"), snake_case_col(F.col("key")))
    return agg.select(
        F.col("key").alias("challenge_key"),
        column_name.alias("column_name"),
        value_type.alias("value_type"),
        F.col("participants").cast("bigint").alias("participants"),
    )


def checked_challenge_discovery(raw: DataFrame) -> DataFrame:
    """``discover_challenges`` that fails when two keys map to the same column name.

    The check runs inside the job (``assert_true`` over a window by column name), so nothing
    is collected to find a clash.
    """
    found = discover_challenges(raw)
    clash = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    message = F.concat(F.lit("challenge keys clash on column "), F.col("column_name"))
    return found.withColumn("column_name", guarded(F.col("column_name"), clash == 1, message))


def challenge_schema_from(found: DataFrame, void: bool = False) -> list[tuple[str, str, str]]:
    """Discovered ``(key, column_name, type)`` triples, sorted by key; fails on a column clash.

    With ``void`` a key that only ever holds null has the type ``void``. Only this small schema
    description reaches the driver.
    """
    rows = found.select("challenge_key", "column_name", "value_type", "participants").collect()
    triples = sorted((r[0], r[1], VOID if void and not r[3] else r[2]) for r in rows)
    require_one_key_per_column((key, name) for key, name, _ in triples)
    return triples


def require_one_key_per_column(pairs: Iterable[tuple[str, str]]) -> None:
    """Fail when two challenge keys of ``(key, column_name)`` give the same column."""
    seen: dict[str, str] = {}
    for key, name in pairs:
        if seen.setdefault(name, key) != key:
            raise ValueError(f"challenge keys {seen[name]!r} and {key!r} both map to column {name!r}")


def _challenge_column(text: Column, value_type: str) -> Column:
    if value_type == "array<bigint>":
        return F.from_json(text, T.ArrayType(T.LongType()))
    return strict_cast(text, value_type)


def challenge_columns(texts: Column, challenges: list[tuple[str, str, str]]) -> list[Column]:
    """The challenge columns of a participant, from the map of its challenges' texts.

    Columns without any value (type ``void``) come under the name that evolving tables store them by.
    """
    cols = [_challenge_column(texts[key], kind).alias(name) for key, name, kind in challenges if kind != VOID]
    return cols + [F.lit(None).cast("string").alias(f"{name}@{VOID}") for _, name, kind in challenges if kind == VOID]


def challenge_spellings(texts: Column, challenges: list[tuple[str, str, str]]) -> Column:
    """By column name, the texts of integers in columns of fractions: a double would spell them otherwise."""
    fractions = [key for key, _, kind in challenges if kind == "double"]
    integers = F.map_filter(texts, lambda key, text: key.isin(fractions) & text.rlike("^-?[0-9]+$"))
    return F.transform_keys(integers, lambda key, _: F.concat(F.lit("challenges_"), snake_case_col(key))).alias(TEXTS)


def normalize_participants(
    raw: DataFrame, challenges: list[tuple[str, str, str]] | None = None
) -> DataFrame:
    """One wide row per participant: the 143 declared scalars, one column per challenge key and
    the perks, missions and behaviour objects as JSON text.

    ``challenges`` is the declared challenge schema; when omitted it is discovered over the
    whole input first, which streaming callers must avoid. The documents are parsed once and stored
    in the shared folder for both.
    """
    docs = match_documents(raw, full_detail_schema())
    if challenges is None:
        docs = written(docs, "parsed-matches")
        challenges = challenge_schema_from(discover_challenges_from(challenge_values_from_docs(docs)))
    return participants_from_docs(docs, challenges)


def full_detail_schema() -> T.StructType:
    """Every field the match tables read, with its type: match fields, all participant fields and teams."""
    extra = [T.StructField("challenges", S)]
    extra += [T.StructField(src, S) for src in FL.PARTICIPANT_JSON_OBJECTS]
    return detail_schema(
        participant_fields=FL.PARTICIPANT_SCALARS, participant_extra=extra, teams=True, info_fields=True, strict=True
    )


def participants_from_docs(docs: DataFrame, challenges: list[tuple[str, str, str]], evolving: bool = False) -> DataFrame:
    """Wide participant rows of parsed documents, with the given challenge columns.

    ``evolving`` adds what a table whose challenge columns may widen later has to keep.
    """
    rows = _participant_array(docs).withColumn("_c", F.from_json(F.col("p.challenges"), T.MapType(S, S)))
    names = FL.column_names(FL.PARTICIPANT_SCALARS)
    cols = [F.col("match_id")]
    for f, name in zip(FL.PARTICIPANT_SCALARS, names):
        cols.append(strict_cast(F.col(f"p.{f}"), FL.participant_type(f)).alias(name))
    cols += challenge_columns(F.col("_c"), challenges)
    for src, name in FL.PARTICIPANT_JSON_OBJECTS.items():
        cols.append(F.col(f"p.{src}").alias(name))
    return rows.select(*cols, *([challenge_spellings(F.col("_c"), challenges)] if evolving else []))


def match_flags(raw: DataFrame) -> DataFrame:
    """Per match: whether any participant ended the game in a surrender or an early surrender."""
    fields = ["gameEndedInSurrender", "gameEndedInEarlySurrender"]
    docs = match_documents(raw, detail_schema(participant_fields=fields))
    arr = F.coalesce(F.col("doc.info.participants"), F.array())
    return docs.select(
        "match_id",
        F.exists(arr, lambda p: json_bool(p["gameEndedInSurrender"]) == F.lit(True)).alias("surrender"),
        F.exists(arr, lambda p: json_bool(p["gameEndedInEarlySurrender"]) == F.lit(True)).alias("early_surrender"),
    )


def match_sides(raw: DataFrame) -> DataFrame:
    """Per match: the participant ids of either team as ``members_100`` and ``members_200``, and ``won_100``."""
    docs = match_documents(raw, detail_schema(participant_fields=["participantId", "teamId"], teams=True))
    players = _first_by(F.col("doc.info.participants"), lambda p: p["participantId"])
    teams = _first_by(F.col("doc.info.teams"), lambda t: t["teamId"])

    def members(team: int) -> Column:
        own = F.filter(players, lambda p: p["teamId"].cast("bigint") == team)
        return F.transform(own, lambda p: p["participantId"].cast("bigint")).alias(f"members_{team}")

    first = F.get(F.filter(teams, lambda t: t["teamId"].cast("bigint") == FL.SIDE_A_TEAM), F.lit(0))
    return docs.select("match_id", members(FL.SIDE_A_TEAM), members(FL.SIDE_B_TEAM), first["win"].cast("boolean").alias("won_100"))


ITEM_SLOTS = [f"item{i}" for i in range(7)]


def final_items(raw: DataFrame) -> DataFrame:
    """Each participant's champion, outcome and distinct items at the end of the match, in ascending order."""
    docs = match_documents(raw, detail_schema(participant_fields=["participantId", "championId", "win", *ITEM_SLOTS]))
    slots = F.array(*[F.col(f"p.{slot}").cast("bigint") for slot in ITEM_SLOTS])
    items = F.array_sort(F.array_distinct(F.filter(slots, lambda item: item != 0)))  # 0 is an empty slot
    return _participant_array(docs).select(
        "match_id", F.col("p.championId").cast("bigint").alias("champion_id"), json_bool(F.col("p.win")).alias("win"), items.alias("items")
    )
