"""Reports over the normalized match, timeline and player tables.

All are declarative group-bys and joins keyed by match id, participant or player; partial
aggregation runs before every shuffle, so a champion in a third of all matches or a player in
a tenth of them only makes its final group larger, not any shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.columns import label_or_unknown, patch_of
from arenaflow.operators.documents import first_per_key, is_text_list
from arenaflow.plans import fields as FL
from arenaflow.plans.league import normalize_accounts, normalize_league_entries, normalize_summoners
from arenaflow.plans.match import (
    final_items,
    match_flags,
    normalize_matches,
    normalize_team_bans,
    normalize_team_objectives,
    normalize_teams,
    participant_core,
)
from arenaflow.plans.matchup import checkpoint_snapshots, frame_stats_from_raw, interval_rows_from
from arenaflow.plans.timeline import events_with, normalize_timeline_events, participant_frame_rows
from arenaflow.session import written

S = T.StringType()


def rate(numerator: Column, denominator: Column) -> Column:
    """A ratio that is null when the denominator is zero."""
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def true_rate(flag: Column) -> Column:
    """Share of true among non-null flags (null when none)."""
    return F.avg(flag.cast("double"))


def count_true(flag: Column) -> Column:
    return F.count_if(flag == F.lit(True)).cast("bigint")


def patches(details_raw: DataFrame) -> DataFrame:
    """``match_id, patch`` per normalized match, ``UNKNOWN`` when the version is null."""
    return normalize_matches(details_raw).select(
        "match_id", label_or_unknown(patch_of(F.col("game_version"))).alias("patch")
    )


def patch_or_unknown(df: DataFrame, details_raw: DataFrame) -> DataFrame:
    """Attach the match's patch, ``UNKNOWN`` also for matches without a normalized row."""
    out = df.join(patches(details_raw), on="match_id", how="left")
    return out.withColumn("patch", label_or_unknown(F.col("patch")))


def champion_pick_win_rates(details_raw: DataFrame) -> DataFrame:
    everyone = participant_core(details_raw).join(patches(details_raw), on="match_id", how="inner")
    per_patch = everyone.groupBy("patch").agg(F.count_distinct("match_id").alias("_matches"))
    rows = everyone.where(F.col("champion_id").isNotNull())
    out = rows.groupBy("patch", "champion_id", "champion_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        count_true(F.col("win")).alias("wins"),
        true_rate(F.col("win")).alias("win_rate"),
    )
    return out.join(per_patch, on="patch", how="left").select(
        "patch", "champion_id", "champion_name", "games", "wins", "win_rate",
        rate(F.col("games"), F.col("_matches")).alias("pick_rate"),
    )


def champion_ban_rates(details_raw: DataFrame) -> DataFrame:
    p = patches(details_raw)
    bans = normalize_team_bans(details_raw).where(F.col("champion_id") != -1).join(p, on="match_id", how="inner")
    per_patch = p.groupBy("patch").agg(F.count(F.lit(1)).alias("_matches"))
    out = bans.groupBy("patch", "champion_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("bans"),
        F.count_distinct("match_id").cast("bigint").alias("matches_banned"),
    )
    return out.join(per_patch, on="patch", how="left").select(
        "patch", "champion_id", "bans", "matches_banned", rate(F.col("matches_banned"), F.col("_matches")).alias("ban_rate")
    )


def side_win_rates(details_raw: DataFrame) -> DataFrame:
    teams = normalize_teams(details_raw)
    per_match = teams.groupBy("match_id").agg(
        F.count_if(F.col("team_id") == FL.SIDE_A_TEAM).alias("_a"),
        F.count_if(F.col("team_id") == FL.SIDE_B_TEAM).alias("_b"),
        F.max(F.when(F.col("team_id") == FL.SIDE_A_TEAM, F.col("win").cast("int"))).alias("_a_win"),
        F.max(F.when(F.col("team_id") == FL.SIDE_B_TEAM, F.col("win").cast("int"))).alias("_b_win"),
    ).where((F.col("_a") > 0) & (F.col("_b") > 0))
    m = normalize_matches(details_raw).select(
        "match_id", "queue_id", label_or_unknown(patch_of(F.col("game_version"))).alias("patch")
    )
    rows = per_match.join(m, on="match_id", how="inner")
    return rows.groupBy("patch", "queue_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.count_if(F.col("_a_win") == 1).cast("bigint").alias("blue_wins"),
        F.count_if(F.col("_b_win") == 1).cast("bigint").alias("red_wins"),
    ).withColumn("blue_win_rate", rate(F.col("blue_wins"), F.col("matches")))


def objective_first_win_rates(details_raw: DataFrame) -> DataFrame:
    objectives = normalize_team_objectives(details_raw).where(F.col("is_first") == F.lit(True))
    rows = objectives.join(normalize_teams(details_raw), on=["match_id", "team_id"], how="left")
    return rows.groupBy("objective_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("firsts"),
        count_true(F.col("win")).alias("firsts_won"),
        true_rate(F.col("win")).alias("win_rate_when_first"),
    )


def lane_gold_lead_outcomes(details_raw: DataFrame, timelines_raw: DataFrame, league_raw: DataFrame | None = None) -> DataFrame:
    rows = _lead_rows(details_raw, timelines_raw)
    bucket = (F.floor(F.col("lead") / 1000) * 1000).cast("bigint")
    return rows.withColumn("bucket", bucket).groupBy("lane", "interval_min", "bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        count_true(F.col("win_a")).alias("wins_a"),
        true_rate(F.col("win_a")).alias("win_rate_a"),
    )


def _lead_rows(details_raw: DataFrame, timelines_raw: DataFrame) -> DataFrame:
    """Checkpoint rows with both gold totals present and the side-A gold lead."""
    rows = interval_rows_from(participant_core(details_raw), frame_stats_from_raw(timelines_raw))
    rows = rows.where(
        F.col("interval_min").isNotNull() & F.col("total_gold_a").isNotNull() & F.col("total_gold_b").isNotNull()
    )
    return rows.withColumn("lead", F.col("total_gold_a") - F.col("total_gold_b"))


def approx_gold_lead_quantiles(details_raw: DataFrame, timelines_raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the gold lead; the rank error is at most
    ``rows / accuracy``."""
    rows = _lead_rows(details_raw, timelines_raw)
    q = F.percentile_approx(F.col("lead").cast("double"), [0.5, 0.9], accuracy)
    return rows.groupBy("lane", "interval_min").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), q.alias("_q")
    ).select("lane", "interval_min", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def team_gold_diff_at_checkpoints(details_raw: DataFrame, timelines_raw: DataFrame) -> DataFrame:
    snaps = checkpoint_snapshots(timelines_raw)
    teams = participant_core(details_raw).select("match_id", "participant_id", "team_id")
    rows = snaps.join(teams, on=["match_id", "participant_id"], how="inner")

    def gold(team):
        return F.coalesce(F.sum(F.when(F.col("team_id") == team, F.col("total_gold"))), F.lit(0)).cast("bigint")

    return rows.groupBy("match_id", "interval_min").agg(
        gold(FL.SIDE_A_TEAM).alias("gold_100"),
        gold(FL.SIDE_B_TEAM).alias("gold_200"),
        F.count_if(F.col("team_id") == FL.SIDE_A_TEAM).cast("bigint").alias("players_100"),
        F.count_if(F.col("team_id") == FL.SIDE_B_TEAM).cast("bigint").alias("players_200"),
    ).withColumn("gold_diff", F.col("gold_100") - F.col("gold_200"))


def player_performance_summary(details_raw: DataFrame) -> DataFrame:
    core = participant_core(details_raw).where(F.col("puuid").isNotNull())
    created = normalize_matches(details_raw).select("match_id", "game_creation")
    rows = core.join(created, on="match_id", how="left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return rows.groupBy("puuid").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        count_true(F.col("win")).alias("wins"),
        F.count_if(F.col("win") == F.lit(False)).cast("bigint").alias("losses"),
        total(F.col("kills")).alias("kills"),
        total(F.col("deaths")).alias("deaths"),
        total(F.col("assists")).alias("assists"),
        F.count_distinct("champion_id").cast("bigint").alias("champions"),
        F.min("game_creation").alias("first_game"),
        F.max("game_creation").alias("last_game"),
    )


def player_directory(league_raw: DataFrame, accounts_raw: DataFrame, summoners_raw: DataFrame) -> DataFrame:
    league = normalize_league_entries(league_raw).select("puuid", "tier", "rank", "league_points", "wins", "losses")
    accounts = normalize_accounts(accounts_raw)
    summoners = normalize_summoners(summoners_raw).select("puuid", "summoner_level", "profile_icon_id")
    return league.join(accounts, on="puuid", how="left").join(summoners, on="puuid", how="left")


def tier_distribution(league_raw: DataFrame) -> DataFrame:
    league = normalize_league_entries(league_raw)
    groups = league.groupBy("queue_type", "tier", "rank").agg(
        F.count(F.lit(1)).cast("bigint").alias("players"),
        F.avg(F.col("league_points").cast("double")).alias("avg_league_points"),
    )
    per_queue = Window.partitionBy("queue_type")
    return groups.withColumn("share", F.col("players") / F.sum("players").over(per_queue))


def listed_match_ids(match_ids_raw: DataFrame, require_ok: bool = False, earliest_only: bool = False) -> DataFrame:
    """``puuid, match_id, position`` from stored match id lists that are JSON arrays of strings."""
    rows = match_ids_raw
    if require_ok:
        rows = rows.where(F.col("status_code") == 200)
    rows = rows.where(is_text_list(F.col("raw_json")))
    if earliest_only:
        rows = first_per_key(rows, ["puuid"], [F.col("ingested_at"), F.col("raw_json")])
    ids = F.from_json(F.col("raw_json"), T.ArrayType(S))
    return rows.select("puuid", F.posexplode(ids).alias("position", "match_id")).where(
        F.col("match_id").isNotNull()
    ).withColumn("position", F.col("position").cast("bigint"))


def player_match_history(match_ids_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    listed = listed_match_ids(match_ids_raw, require_ok=True, earliest_only=True)
    listed = listed.groupBy("puuid", "match_id").agg(F.min("position").alias("position"))
    played = participant_core(details_raw).where(F.col("puuid").isNotNull())
    played = played.groupBy("match_id", "puuid").agg(
        F.min_by(F.struct("champion_id", "win"), F.col("participant_id")).alias("_p")
    )
    out = listed.join(played, on=["match_id", "puuid"], how="left")
    return out.select(
        "puuid", "match_id", "position",
        F.col("_p").isNotNull().alias("stored"),
        F.col("_p.champion_id").alias("champion_id"),
        F.col("_p.win").alias("win"),
    )


def event_type_minute_counts(timelines_raw: DataFrame) -> DataFrame:
    ev = normalize_timeline_events(timelines_raw).where(F.col("timestamp").isNotNull() & F.col("type").isNotNull())
    return ev.withColumn("minute", F.floor(F.col("timestamp") / 60000).cast("bigint")).groupBy("type", "minute").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_distinct("match_id").cast("bigint").alias("matches"),
    )


def kill_position_heatmap(timelines_raw: DataFrame) -> DataFrame:
    pos = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
    ev = events_with(timelines_raw, "CHAMPION_KILL", {"position": pos})
    x, y = F.col("e.position.x"), F.col("e.position.y")
    ev = ev.where((F.abs(x) < float("inf")) & (F.abs(y) < float("inf")))
    return ev.select(
        "match_id",
        F.floor(x / 1000).cast("bigint").alias("cell_x"),
        F.floor(y / 1000).cast("bigint").alias("cell_y"),
    ).groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).cast("bigint").alias("kills"),
        F.count_distinct("match_id").cast("bigint").alias("matches"),
    )


def first_blood_timing(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    ev = normalize_timeline_events(timelines_raw).where(
        (F.col("type") == "CHAMPION_KILL") & F.col("timestamp").isNotNull()
    )
    first = ev.groupBy("match_id").agg(F.min("timestamp").alias("first_kill_ms"))
    rows = patch_or_unknown(first, details_raw)
    return rows.groupBy("patch").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.avg(F.col("first_kill_ms").cast("double")).alias("avg_first_kill_ms"),
        F.min("first_kill_ms").alias("min_first_kill_ms"),
        F.max("first_kill_ms").alias("max_first_kill_ms"),
    )


def game_duration_by_patch(details_raw: DataFrame) -> DataFrame:
    m = normalize_matches(details_raw).where(F.col("game_duration").isNotNull())
    m = m.withColumn("patch", label_or_unknown(patch_of(F.col("game_version"))))
    return m.groupBy("patch", "queue_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.avg(F.col("game_duration").cast("double")).alias("avg_duration_s"),
        F.min("game_duration").alias("min_duration_s"),
        F.max("game_duration").alias("max_duration_s"),
    )


def _champions(details_raw: DataFrame) -> DataFrame:
    """Champion and position per participant (already one row per match and participant)."""
    return participant_core(details_raw).select("match_id", "participant_id", "champion_id", "team_position")


def item_purchase_counts(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    ev = events_with(timelines_raw, "ITEM_PURCHASED", {"itemId": T.LongType()})
    ev = ev.where(F.col("participant_id").isNotNull() & F.col("e.itemId").isNotNull())
    ev = ev.select("match_id", "participant_id", F.col("e.itemId").alias("item_id"))
    rows = ev.join(_champions(details_raw), on=["match_id", "participant_id"], how="inner")
    return rows.groupBy("champion_id", "item_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases"),
        F.count_distinct("match_id").cast("bigint").alias("matches"),
    )


def skill_order_openers(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    ev = events_with(timelines_raw, "SKILL_LEVEL_UP", {"skillSlot": T.LongType()})
    ev = ev.where(F.col("participant_id").isNotNull() & F.col("e.skillSlot").isNotNull())
    ev = ev.select(
        "match_id", "participant_id", "frame_index", "event_index", F.col("e.skillSlot").alias("slot")
    )
    w = Window.partitionBy("match_id", "participant_id").orderBy("frame_index", "event_index")
    firsts = ev.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= 3)
    openers = firsts.groupBy("match_id", "participant_id").agg(
        F.sort_array(F.collect_list(F.struct("_n", "slot"))).alias("_s")
    ).where(F.size("_s") == 3)
    openers = openers.select(
        "match_id", "participant_id",
        F.array_join(F.transform("_s", lambda x: x["slot"].cast("string")), "-").alias("opener"),
    )
    rows = openers.join(_champions(details_raw), on=["match_id", "participant_id"], how="inner")
    return rows.groupBy("champion_id", "opener").agg(F.count(F.lit(1)).cast("bigint").alias("players"))


def ward_activity_by_position(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    ev = events_with(timelines_raw, "WARD_PLACED", {"creatorId": T.LongType(), "wardType": S})
    ev = ev.where(F.col("e.creatorId").isNotNull()).select(
        "match_id",
        F.col("e.creatorId").alias("participant_id"),
        F.col("e.wardType").alias("ward_type"),
    )
    rows = ev.join(_champions(details_raw), on=["match_id", "participant_id"], how="inner")
    return rows.groupBy("team_position", "ward_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("wards"),
        F.count_distinct("match_id").cast("bigint").alias("matches"),
    ).withColumn("wards_per_match", rate(F.col("wards"), F.col("matches")))


def objective_timing(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    ev = events_with(timelines_raw, "ELITE_MONSTER_KILL", {"monsterType": S}).where(F.col("timestamp").isNotNull())
    first = ev.groupBy("match_id", F.col("e.monsterType").alias("monster_type")).agg(F.min("timestamp").alias("first_ms"))
    rows = patch_or_unknown(first, details_raw)
    return rows.groupBy("patch", "monster_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        F.avg(F.col("first_ms").cast("double")).alias("avg_first_ms"),
        F.min("first_ms").alias("min_first_ms"),
    )


def bot_lane_duo_win_rates(details_raw: DataFrame) -> DataFrame:
    core = participant_core(details_raw)
    bottom = core.where(F.col("team_position") == "BOTTOM").select(
        "match_id", "team_id", F.col("champion_id").alias("bottom_champion_id"), F.col("win").alias("_win")
    )
    support = core.where(F.col("team_position") == "UTILITY").select(
        "match_id", "team_id", F.col("champion_id").alias("support_champion_id")
    )
    pairs = bottom.join(support, on=["match_id", "team_id"], how="inner")
    return pairs.groupBy("bottom_champion_id", "support_champion_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        count_true(F.col("_win")).alias("wins"),
        true_rate(F.col("_win")).alias("win_rate"),
    )


def surrender_rates(details_raw: DataFrame) -> DataFrame:
    rows = patches(details_raw).join(match_flags(details_raw), on="match_id", how="inner")
    out = rows.groupBy("patch").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"),
        count_true(F.col("surrender")).alias("surrenders"),
        count_true(F.col("early_surrender")).alias("early_surrenders"),
    )
    return out.withColumn("surrender_rate", rate(F.col("surrenders"), F.col("matches"))).withColumn(
        "early_surrender_rate", rate(F.col("early_surrenders"), F.col("matches"))
    )


def gold_curve_by_champion(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    frames = participant_frame_rows(timelines_raw).where(F.col("timestamp").isNotNull())
    frames = frames.select(
        "match_id", "participant_id", "timestamp",
        F.col("pf.totalGold").cast("bigint").alias("total_gold"),
        F.col("pf.xp").cast("bigint").alias("xp"),
    )
    rows = frames.join(_champions(details_raw).drop("team_position"), on=["match_id", "participant_id"], how="inner")
    rows = rows.withColumn("minute", F.floor(F.col("timestamp") / 60000).cast("bigint"))
    return rows.groupBy("champion_id", "minute").agg(
        F.count(F.lit(1)).cast("bigint").alias("frames"),
        F.avg(F.col("total_gold").cast("double")).alias("avg_total_gold"),
        F.avg(F.col("xp").cast("double")).alias("avg_xp"),
    )


def top_champions(details_raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-picked champion names; the limit is the report itself."""
    picks = participant_core(details_raw).groupBy("champion_name").agg(F.count(F.lit(1)).cast("bigint").alias("picks"))
    w = Window.orderBy(F.col("picks").desc(), F.col("champion_name").asc_nulls_first())
    return picks.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k).select(
        "rank", "champion_name", "picks"
    )


def late_match_arrivals(details_raw: DataFrame, max_lag_hours: float = 168.0) -> DataFrame:
    m = normalize_matches(details_raw, with_ingested_at=True).where(F.col("game_end_timestamp").isNotNull())
    ingested_ms = F.unix_micros(F.col("ingested_at")).cast("double") / 1000.0
    lag = (ingested_ms - F.col("game_end_timestamp").cast("double")) / 3_600_000.0
    return m.select("match_id", "game_end_timestamp", "ingested_at", lag.alias("lag_hours")).where(
        F.col("lag_hours") > max_lag_hours
    )


def approx_distinct_players_by_patch(details_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per patch (HyperLogLog++, relative standard deviation ``rsd``)."""
    core = participant_core(details_raw).where(F.col("puuid").isNotNull()).select("match_id", "puuid")
    rows = core.join(patches(details_raw), on="match_id", how="inner")
    return rows.groupBy("patch").agg(F.approx_count_distinct("puuid", rsd).cast("double").alias("players_estimate"))


def patch_shift_report(details_raw: DataFrame) -> DataFrame:
    """Change of each champion's pick and win rate from one patch to the next.

    Only patches of the form ``16.9`` take part, in numeric order. A champion gets a row for every
    patch in which it has games or had some in the patch before.
    """
    rates = champion_rates(
        participant_core(details_raw).join(patches(details_raw), on="match_id", how="inner").where(
            F.col("patch").rlike(r"^(0|[1-9][0-9]*)\.(0|[1-9][0-9]*)$")
        )
    )
    number = F.transform(F.split("patch", r"\."), lambda part: part.cast("decimal(38,0)"))
    in_order = Window.orderBy(number)  # one row per patch
    steps = rates.select("patch").distinct().select(
        "patch", F.lag("patch").over(in_order).alias("previous_patch"), F.lead("patch").over(in_order).alias("_next")
    )
    played = rates.where(F.col("champion_id").isNotNull()).join(F.broadcast(steps), on="patch")
    value = F.struct("games", "pick_rate", "win_rate")
    now = played.select("champion_id", "patch", value.alias("now"), F.lit(None).cast("struct<games:bigint,pick_rate:double,win_rate:double>").alias("before"))
    before = played.where(F.col("_next").isNotNull()).select(
        "champion_id", F.col("_next").alias("patch"), F.lit(None).cast("struct<games:bigint,pick_rate:double,win_rate:double>").alias("now"), value.alias("before")
    )
    both = now.unionByName(before).groupBy("champion_id", "patch").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before")
    )
    zero = F.lit(0)
    return both.join(F.broadcast(steps.where(F.col("previous_patch").isNotNull())), on="patch").select(
        "champion_id", "patch", "previous_patch",
        F.coalesce("now.games", zero).cast("bigint").alias("games"),
        F.coalesce("before.games", zero).cast("bigint").alias("previous_games"),
        (F.coalesce("now.pick_rate", zero) - F.coalesce("before.pick_rate", zero)).cast("double").alias("pick_rate_change"),
        (F.col("now.win_rate") - F.col("before.win_rate")).alias("win_rate_change"),
    )


def champion_rates(everyone: DataFrame) -> DataFrame:
    """Games, pick rate and win rate per ``patch`` and ``champion_id``; participants without a champion
    give a row of their own per patch."""
    per_patch = everyone.groupBy("patch").agg(F.count_distinct("match_id").alias("_matches"))
    out = everyone.groupBy("patch", "champion_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("games"), true_rate(F.col("win")).alias("win_rate")
    )
    return out.join(per_patch, on="patch").select(
        "patch", "champion_id", "games", rate(F.col("games"), F.col("_matches")).cast("double").alias("pick_rate"), "win_rate"
    )


FIGHT_GAP_MS = 15_000


def team_fights(timelines_raw: DataFrame, details_raw: DataFrame) -> DataFrame:
    """Fights of every match: champion kills at most 15 seconds after the one before.

    ``losses_100`` and ``losses_200`` count victims by team; a victim whose team is unknown counts
    in ``kills`` only.
    """
    kills = events_with(timelines_raw, "CHAMPION_KILL", {"victimId": T.LongType()}).where(F.col("timestamp").isNotNull())
    kills = kills.select("match_id", "timestamp", F.col("e.victimId").alias("participant_id"))
    teams = participant_core(details_raw).select("match_id", "participant_id", "team_id")
    kills = kills.join(teams, on=["match_id", "participant_id"], how="left")
    in_time = Window.partitionBy("match_id").orderBy("timestamp")
    starts = F.coalesce(F.col("timestamp") - F.lag("timestamp").over(in_time) > FIGHT_GAP_MS, F.lit(True))
    fight = F.sum(F.col("_starts").cast("bigint")).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return kills.withColumn("_starts", starts).withColumn("fight", fight).groupBy("match_id", "fight").agg(
        F.min("timestamp").alias("start_ms"),
        F.max("timestamp").alias("end_ms"),
        F.count(F.lit(1)).cast("bigint").alias("kills"),
        F.count_if(F.col("team_id") == FL.SIDE_A_TEAM).cast("bigint").alias("losses_100"),
        F.count_if(F.col("team_id") == FL.SIDE_B_TEAM).cast("bigint").alias("losses_200"),
    )


def item_build_patterns(details_raw: DataFrame, least_share: int = 20, least_players: int = 2) -> DataFrame:
    """Sets of two or more items that players of a champion often end a match with, and how often they win.

    Listed are builds of at least ``least_players`` participants and one in ``least_share`` of the
    champion's. No build is more frequent than its rarest item, so rare items go first, and players
    with the same items left are counted together before their builds are spelled out.
    """
    ends = final_items(details_raw).where(F.col("champion_id").isNotNull())
    counts = [F.count(F.lit(1)).alias("players"), F.count_if("win").alias("wins"), F.count("win").alias("decided")]
    ends = written(ends.groupBy("champion_id", "items").agg(*counts), "final-items")
    often = (F.col("players") >= least_players) & (F.col("players") * least_share >= F.col("total"))
    totals = ends.groupBy("champion_id").agg(F.sum("players").alias("total"))
    single = ends.select("champion_id", F.explode("items").alias("item"), "players").groupBy("champion_id", "item").agg(F.sum("players").alias("players"))
    # at most 7 * least_share items of a champion are frequent
    frequent = single.join(totals, on="champion_id").where(often).groupBy("champion_id", "total").agg(F.collect_list("item").alias("frequent"))
    left = ends.join(frequent, on="champion_id").withColumn("items", F.filter("items", lambda item: F.array_contains("frequent", item)))
    left = left.where(F.size("items") > 1).groupBy("champion_id", "total", "items").agg(*[F.sum(c).alias(c) for c in ("players", "wins", "decided")])
    # bit i of a number tells whether a build has the i-th item
    numbers = F.filter(F.sequence(F.lit(1), F.pow(F.lit(2), F.size("items")).cast("int") - 1), lambda n: F.bit_count(n) > 1)
    build = F.filter("items", lambda item, i: F.getbit(F.col("number"), i) == 1)
    builds = left.withColumn("number", F.explode(numbers)).withColumn("build", F.array_join(build.cast("array<string>"), "-"))
    summed = builds.groupBy("champion_id", "build").agg(F.first("total").alias("total"), *[F.sum(c).alias(c) for c in ("players", "wins", "decided")])
    return summed.where(often).select(
        "champion_id", F.col("build").alias("items"), "players", rate(F.col("players"), F.col("total")).alias("share"), rate(F.col("wins"), F.col("decided")).alias("win_rate")
    )
