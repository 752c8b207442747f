"""Raw ingestion: fetched responses and ladder pages into the six raw tables.

Fetching itself happens outside Spark; these jobs take the landing tables of fetched
responses, screen them, route them to their raw table and keep only keys not yet stored, so
that running an ingestion twice over the same responses appends nothing. The pending-key
jobs produce the work lists an outside fetcher consumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.operators.documents import first_per_key, has_text_id, is_json, is_text_list
from arenaflow.session import written
from arenaflow.sources.store import RAW_KEYS, append_table, merge_insert_only, raw_schema, read_optional, read_table

S = T.StringType()

# Keyed endpoints (as stored in the landing table, with their key placeholder) and the raw
# table each one feeds.
ENDPOINT_TARGETS = {
    "/riot/account/v1/accounts/by-puuid/{puuid}": "accounts_raw",
    "/lol/summoner/v4/summoners/by-puuid/{puuid}": "summoners_raw",
    "/lol/match/v5/matches/by-puuid/{puuid}/ids": "match_ids_raw",
    "/lol/match/v5/matches/{matchId}": "match_details_raw",
    "/lol/match/v5/matches/{matchId}/timeline": "match_timelines_raw",
}
PLAYER_TARGETS = ["accounts_raw", "summoners_raw", "match_ids_raw"]
MATCH_TARGETS = ["match_details_raw", "match_timelines_raw"]

# Path of a ladder page (queue, tier, division, page), stored with each new entry.
LADDER_ENDPOINT = "/lol/league-exp/v4/entries/%s/%s/%s?page=%d"

# Statuses never stored: authentication failures and rate limiting (server errors, 5xx, too).
REJECTED_STATUSES = (401, 403, 429)



def is_accepted(status: Column, content_type: Column, body: Column) -> Column:
    """A response is stored when its body is valid JSON, its status is not an auth failure,
    rate limit or server error, and a 200 reply declares JSON content."""
    valid_json = is_json(body)
    status_ok = ~status.isin(*REJECTED_STATUSES) & (status < 500)
    json_type = F.lower(content_type).contains("application/json")
    return valid_json & status_ok & ((status != 200) | F.coalesce(json_type, F.lit(False)))


def screen_responses(responses: DataFrame) -> DataFrame:
    """Every response with an ``accepted`` flag; each response is judged on its own."""
    return responses.withColumn(
        "accepted", is_accepted(F.col("status_code"), F.col("content_type"), F.col("body"))
    )


def response_screening(responses: DataFrame) -> DataFrame:
    return screen_responses(responses).select("response_id", "endpoint", "request_key", "status_code", "accepted")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Rejected responses with their status, kept for inspection."""
    return screen_responses(responses).where(~F.col("accepted")).drop("accepted")


def _targets_map() -> Column:
    return F.create_map(*[x for k, v in ENDPOINT_TARGETS.items() for x in (F.lit(k), F.lit(v))])


def stored_keys(spark: SparkSession, roots: list[str], targets: list[str]) -> DataFrame:
    """``target, request_key`` of every row the raw tables under ``roots`` hold."""
    keys = spark.createDataFrame([], "target string, request_key string")
    for root in roots:
        for target in targets:
            stored = read_optional(spark, root, target, raw_schema(RAW_KEYS[target]))
            if stored is not None:
                keys = keys.unionByName(stored.select(F.lit(target).alias("target"), F.col(RAW_KEYS[target]).alias("request_key")))
    return keys


def new_responses(
    spark: SparkSession, screened: DataFrame, roots: list[str], targets: list[str]
) -> DataFrame:
    """Accepted responses for keys that no raw table under ``roots`` holds, one per target and key.

    ``screened`` comes from ``screen_responses``. Per key the earliest fetch wins, then the lowest
    response id. Output columns: ``target, request_key, raw_json, ingested_at, endpoint,
    status_code, region``. The choice per key and the anti join share one shuffle.
    """
    routed = screened.where(F.col("accepted")).withColumn("target", _targets_map()[F.col("endpoint")])
    routed = routed.where(F.col("target").isin(*targets) & F.col("request_key").isNotNull())
    best = first_per_key(routed, ["target", "request_key"], [F.col("fetched_at"), F.col("response_id")])
    new = best.join(stored_keys(spark, roots, targets), on=["target", "request_key"], how="left_anti")
    return new.select(
        "target",
        "request_key",
        F.col("body").alias("raw_json"),
        F.current_timestamp().alias("ingested_at"),
        F.regexp_replace("endpoint", r"/\{(puuid|matchId)\}", "").alias("endpoint"),
        "status_code",
        "region",
    )


def append_routed(rows: DataFrame, raw_root: str, targets: list[str]) -> DataFrame:
    """Append routed rows to their raw tables, one table after the other, and return them.

    The rows are written to the shared folder first, so that what is returned and what each
    table receives is the same.
    """
    rows = written(rows, "new-responses", partition_by="target")
    for target in targets:
        part = rows.where(F.col("target") == target).withColumnRenamed("request_key", RAW_KEYS[target])
        append_table(part.select(*raw_schema(RAW_KEYS[target]).names), raw_root, target)
    return rows


def ingest_responses(
    spark: SparkSession, responses: DataFrame, raw_root: str, targets: list[str], stored_roots: list[str] | None = None
) -> DataFrame:
    """Append accepted responses for new keys to the raw tables ``targets`` under ``raw_root``.

    Keys held by a raw table under ``stored_roots`` count as stored too. Returns the appended
    rows, keyed by ``puuid`` or ``match_id``; a second run appends and returns none.
    """
    roots = [raw_root, *(stored_roots or [])]
    rows = append_routed(new_responses(spark, screen_responses(responses), roots, targets), raw_root, targets)
    return rows.withColumnRenamed("request_key", RAW_KEYS[targets[0]])


REJECTED_RESPONSES = "rejected_responses"


def store_rejected_responses(responses: DataFrame, root: str) -> None:
    """Keep rejected responses, whole and with their status, in the table ``rejected_responses``."""
    merge_insert_only(rejected_responses(responses), root, REJECTED_RESPONSES, ["response_id"])


# Ladder pages ---------------------------------------------------------------------------------

LADDER = ["region", "queue", "tier", "division"]


def ladder_entries(pages: DataFrame, every_fetch: bool = False) -> DataFrame:
    """Entries of the kept ladder pages: ``puuid, entry, fetched_at, position`` and the ladder.

    Only status-200 fetches count and, for each page, its latest such fetch. Pages numbered at
    or after a ladder's first empty page are ignored. ``every_fetch`` adds the entries of earlier
    fetches; where a ladder ends still goes by the latest ones.
    """
    ok = pages.where(F.col("status_code") == 200)
    latest = first_per_key(ok, LADDER + ["page"], [F.col("fetched_at").desc(), F.col("body")])
    is_array = is_json(F.col("body")) & F.col("body").rlike(r"^\s*\[")
    entries = F.from_json(F.col("body"), T.ArrayType(S))
    latest = latest.withColumn("_is_array", is_array).withColumn(
        "_empty", F.col("_is_array") & (F.size(entries) == 0)
    )
    first_empty = latest.where(F.col("_empty")).groupBy(*LADDER).agg(F.min("page").alias("_stop"))
    fetches = ok.withColumn("_is_array", is_array) if every_fetch else latest
    kept = fetches.where(F.col("_is_array")).join(first_empty, on=LADDER, how="left").where(
        F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))
    )
    rows = kept.select(*LADDER, "page", "fetched_at", F.posexplode(entries).alias("position", "entry"))
    named = rows.where(has_text_id(F.col("entry"), "puuid"))
    return named.withColumn("puuid", F.from_json("entry", "puuid string").getField("puuid"))


def new_ladder_rows(spark: SparkSession, pages: DataFrame, roots: list[str]) -> DataFrame:
    """Ladder entry rows for puuids that no ``league_entries_raw`` under ``roots`` holds, one per puuid."""
    order = [F.col("fetched_at")] + [F.col(c) for c in LADDER] + [F.col("page"), F.col("position")]
    best = first_per_key(ladder_entries(pages), ["puuid"], order)
    stored = stored_keys(spark, roots, ["league_entries_raw"]).select(F.col("request_key").alias("puuid"))
    endpoint = F.format_string(
        LADDER_ENDPOINT, F.col("queue"), F.col("tier"), F.col("division"), F.col("page")
    )
    return best.join(stored, on="puuid", how="left_anti").select(
        "puuid",
        F.col("entry").alias("raw_json"),
        F.current_timestamp().alias("ingested_at"),
        endpoint.alias("endpoint"),
        F.lit(200).cast("bigint").alias("status_code"),
        "region",
    )


def league_ladder_ingest(
    spark: SparkSession, pages: DataFrame, raw_root: str, stored_roots: list[str] | None = None
) -> DataFrame:
    """Append the entries of new players to ``league_entries_raw`` and return the appended rows."""
    rows = written(new_ladder_rows(spark, pages, [raw_root, *(stored_roots or [])]), "new-ladder-entries")
    append_table(rows, raw_root, "league_entries_raw")
    return rows


def known_players(spark: SparkSession, pages: DataFrame, raw_root: str) -> DataFrame:
    """Every player known from the ladder: ``puuid`` and whether it is ``stored`` or newly listed."""
    stored = stored_keys(spark, [raw_root], ["league_entries_raw"]).where(F.col("request_key").isNotNull())
    listed = ladder_entries(pages).select("puuid", F.lit(False).alias("stored"))
    every = stored.select(F.col("request_key").alias("puuid"), F.lit(True).alias("stored")).unionByName(listed)
    return every.groupBy("puuid").agg(F.max("stored").alias("stored"))


def run_ingestion(
    spark: SparkSession, landing_root: str, raw_root: str, stored_roots: list[str] | None = None
) -> DataFrame:
    """Append what is new to all six raw tables and report ``table_name, appended``.

    Order: ladder entries, accounts, summoners, match id lists, details, timelines. Each table is
    committed before the next starts and keys already stored are skipped, so a stopped run
    resumes by running again. Rejected responses go to ``rejected_responses``.
    """
    ladder = league_ladder_ingest(spark, read_table(spark, landing_root, "league_pages"), raw_root, stored_roots)
    screened = written(screen_responses(read_table(spark, landing_root, "api_responses")), "screened", partition_by="accepted")
    merge_insert_only(screened.where(~F.col("accepted")).drop("accepted"), raw_root, REJECTED_RESPONSES, ["response_id"])
    targets = PLAYER_TARGETS + MATCH_TARGETS
    rows = append_routed(new_responses(spark, screened, [raw_root, *(stored_roots or [])], targets), raw_root, targets)
    got = ladder.select(F.lit("league_entries_raw").alias("target")).unionByName(rows.select("target"))
    names = spark.createDataFrame([(t,) for t in RAW_KEYS], "target string")
    return names.join(got.groupBy("target").agg(F.count(F.lit(1)).alias("n")), on="target", how="left").select(
        F.col("target").alias("table_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("appended")
    )


# Work lists for the fetcher ----------------------------------------------------------------------


def pending_match_ids(match_ids_raw: DataFrame, details_raw: DataFrame, timelines_raw: DataFrame) -> DataFrame:
    """Listed match ids that lack a stored detail or timeline row (any body or status)."""
    lists = match_ids_raw.where(is_text_list(F.col("raw_json")))
    ids = lists.select(F.explode(F.from_json("raw_json", T.ArrayType(S))).alias("match_id")).where(
        F.col("match_id").isNotNull()
    ).distinct()

    def present(raw: DataFrame, flag: str) -> DataFrame:
        return raw.select("match_id").where(F.col("match_id").isNotNull()).distinct().withColumn(flag, F.lit(True))

    out = ids.join(present(details_raw, "_d"), on="match_id", how="left").join(
        present(timelines_raw, "_t"), on="match_id", how="left"
    )
    return out.select(
        "match_id", F.col("_d").isNull().alias("missing_detail"), F.col("_t").isNull().alias("missing_timeline")
    ).where(F.col("missing_detail") | F.col("missing_timeline"))


def pending_player_fetch(league_raw: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Known ladder players lacking a row (any body or status) in each player table."""
    known = league_raw.select("puuid").where(F.col("puuid").isNotNull()).distinct()
    parts = []
    for name, raw in targets.items():
        have = raw.select("puuid").where(F.col("puuid").isNotNull()).distinct()
        parts.append(known.join(have, on="puuid", how="left_anti").withColumn("target", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# JSON array files ------------------------------------------------------------------------------

# Where the key sits inside each kind of document.
DOCUMENT_KEY_PATHS = {"match_id": "$.metadata.matchId", "puuid": "$.puuid"}


def read_json_arrays(
    spark: SparkSession,
    path: str,
    target: str,
    endpoint: str,
    status_code: int = 200,
    region: str | None = None,
) -> DataFrame:
    """Documents from files that each hold one JSON array, one row per element, keyed from
    inside the document. Each file is read whole by one task, so files must stay bounded."""
    key = RAW_KEYS[target]
    files = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    docs = files.select(F.explode(F.from_json("value", T.ArrayType(S))).alias("raw_json"))
    return docs.select(
        F.lit(target).alias("target"),
        F.get_json_object("raw_json", DOCUMENT_KEY_PATHS[key]).alias("key"),
        "raw_json",
        F.current_timestamp().alias("ingested_at"),
        F.lit(endpoint).alias("endpoint"),
        F.lit(status_code).cast("bigint").alias("status_code"),
        F.lit(region).cast("string").alias("region"),
    )


def seed_raw_tables(
    spark: SparkSession, sources: dict[str, str], raw_root: str, endpoints: dict[str, str] | None = None
) -> DataFrame:
    """Load JSON array files (``{target: folder}``) and append the documents to their raw tables.

    Returns the appended rows read back from the raw tables of this load.
    """
    loaded = None
    for target, folder in sources.items():
        endpoint = (endpoints or {}).get(target, "")
        rows = read_json_arrays(spark, folder, target, endpoint)
        key = RAW_KEYS[target]
        append_table(rows.select(F.col("key").alias(key), "raw_json", "ingested_at", "endpoint", "status_code", "region"), raw_root, target)
        back = read_table(spark, raw_root, target, raw_schema(key)).select(
            F.lit(target).alias("target"), F.col(key).alias("key"), "raw_json", "ingested_at", "endpoint", "status_code", "region"
        )
        loaded = back if loaded is None else loaded.unionByName(back)
    return loaded
