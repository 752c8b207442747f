"""Runnable jobs: each takes a session and the folder holding the raw tables.

The folder holds one ``<table>.parquet`` entry per raw table (``match_details_raw``,
``match_timelines_raw``, ``league_entries_raw``, ``accounts_raw``, ``summoners_raw``,
``match_ids_raw``, and the landing tables ``league_pages`` and ``api_responses``). Jobs that
write tables take their output folder as an argument; when none is given they take a fresh
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans import analytics as AN
from arenaflow.plans import compaction as CO
from arenaflow.plans import daily as DU
from arenaflow.plans import ingest as IN
from arenaflow.plans import league as LG
from arenaflow.plans import loads as LD
from arenaflow.plans import match as MT
from arenaflow.plans import match_state as MS
from arenaflow.plans import models as ML
from arenaflow.plans import monthly as MO
from arenaflow.plans import matchup as MU
from arenaflow.plans import quality as QA
from arenaflow.plans import standings as ST
from arenaflow.plans import timeline as TL
from arenaflow.session import fresh_dir, written
from arenaflow.sources import export as EX
from arenaflow.sources.clustering import files_by_lookup, write_clustered
from arenaflow.sources.store import RAW_KEYS, overwrite_table, raw_schema, read_table, stream_path
from arenaflow.streaming import responses as RS
from arenaflow.streaming import silver as SS


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = raw_schema(RAW_KEYS[name]) if name in RAW_KEYS else None
    return read_table(spark, root, name, schema)


def details(spark, root):
    return _raw(spark, root, "match_details_raw")


def timelines(spark, root):
    return _raw(spark, root, "match_timelines_raw")


def league(spark, root):
    return _raw(spark, root, "league_entries_raw")


# Normalized tables ---------------------------------------------------------------------------


def normalize_matches(spark, root):
    return MT.normalize_matches(details(spark, root))


def normalize_participants(spark, root):
    return MT.normalize_participants(details(spark, root))


def participant_core(spark, root):
    return MT.participant_core(details(spark, root))


def normalize_teams(spark, root):
    return MT.normalize_teams(details(spark, root))


def normalize_team_bans(spark, root):
    return MT.normalize_team_bans(details(spark, root))


def normalize_team_objectives(spark, root):
    return MT.normalize_team_objectives(details(spark, root))


def challenge_schema_discovery(spark, root):
    return MT.checked_challenge_discovery(details(spark, root))


def normalize_timeline_frames(spark, root):
    return TL.normalize_timeline_frames(timelines(spark, root))


def normalize_participant_frames(spark, root):
    return TL.normalize_participant_frames(timelines(spark, root))


def normalize_timeline_events(spark, root):
    return TL.normalize_timeline_events(timelines(spark, root))


def normalize_league_entries(spark, root):
    return LG.normalize_league_entries(league(spark, root))


def normalize_summoners(spark, root):
    return LG.normalize_summoners(_raw(spark, root, "summoners_raw"))


def normalize_accounts(spark, root):
    return LG.normalize_accounts(_raw(spark, root, "accounts_raw"))


# Matchup tables ------------------------------------------------------------------------------


def matchup_detail(spark, root):
    return MU.matchup_detail(details(spark, root))


def matchup_intervals(spark, root):
    return MU.matchup_intervals(details(spark, root), timelines(spark, root))


def matchup_aggregates(spark, root):
    return MU.matchup_aggregates(details(spark, root), timelines(spark, root), league(spark, root))


def match_modal_tier(spark, root):
    return MU.match_modal_tier(details(spark, root), league(spark, root))


def participant_checkpoint_snapshots(spark, root):
    return MU.checkpoint_snapshots(timelines(spark, root))


def matchup_win_rates(spark, root):
    return MU.matchup_win_rates(details(spark, root), league(spark, root))


# Reports -------------------------------------------------------------------------------------


def top_champions(spark, root):
    return AN.top_champions(details(spark, root))


def champion_pick_win_rates(spark, root):
    return AN.champion_pick_win_rates(details(spark, root))


def champion_ban_rates(spark, root):
    return AN.champion_ban_rates(details(spark, root))


def side_win_rates(spark, root):
    return AN.side_win_rates(details(spark, root))


def objective_first_win_rates(spark, root):
    return AN.objective_first_win_rates(details(spark, root))


def lane_gold_lead_outcomes(spark, root):
    return AN.lane_gold_lead_outcomes(details(spark, root), timelines(spark, root))


def team_gold_diff_at_checkpoints(spark, root):
    return AN.team_gold_diff_at_checkpoints(details(spark, root), timelines(spark, root))


def player_performance_summary(spark, root):
    return AN.player_performance_summary(details(spark, root))


def player_directory(spark, root):
    return AN.player_directory(league(spark, root), _raw(spark, root, "accounts_raw"), _raw(spark, root, "summoners_raw"))


def tier_distribution(spark, root):
    return AN.tier_distribution(league(spark, root))


def player_match_history(spark, root):
    return AN.player_match_history(_raw(spark, root, "match_ids_raw"), details(spark, root))


def event_type_minute_counts(spark, root):
    return AN.event_type_minute_counts(timelines(spark, root))


def kill_position_heatmap(spark, root):
    return AN.kill_position_heatmap(timelines(spark, root))


def first_blood_timing(spark, root):
    return AN.first_blood_timing(timelines(spark, root), details(spark, root))


def game_duration_by_patch(spark, root):
    return AN.game_duration_by_patch(details(spark, root))


def item_purchase_counts(spark, root):
    return AN.item_purchase_counts(timelines(spark, root), details(spark, root))


def skill_order_openers(spark, root):
    return AN.skill_order_openers(timelines(spark, root), details(spark, root))


def ward_activity_by_position(spark, root):
    return AN.ward_activity_by_position(timelines(spark, root), details(spark, root))


def objective_timing(spark, root):
    return AN.objective_timing(timelines(spark, root), details(spark, root))


def bot_lane_duo_win_rates(spark, root):
    return AN.bot_lane_duo_win_rates(details(spark, root))


def surrender_rates(spark, root):
    return AN.surrender_rates(details(spark, root))


def gold_curve_by_champion(spark, root):
    return AN.gold_curve_by_champion(timelines(spark, root), details(spark, root))


def late_match_arrivals(spark, root):
    return AN.late_match_arrivals(details(spark, root))


def approx_distinct_players_by_patch(spark, root):
    return AN.approx_distinct_players_by_patch(details(spark, root))


def approx_gold_lead_quantiles(spark, root):
    return AN.approx_gold_lead_quantiles(details(spark, root), timelines(spark, root))


def patch_shift_report(spark, root):
    return AN.patch_shift_report(details(spark, root))


def team_fights(spark, root):
    return AN.team_fights(timelines(spark, root), details(spark, root))


def match_state_timeline(spark, root):
    return MS.match_state_timeline(timelines(spark, root), details(spark, root))


def item_build_patterns(spark, root):
    return AN.item_build_patterns(details(spark, root))


# Ingestion -----------------------------------------------------------------------------------


def response_screening(spark, root):
    """Every response with its verdict; rejected ones are kept whole in a table of their own."""
    responses = _raw(spark, root, "api_responses")
    IN.store_rejected_responses(responses, fresh_dir(spark, "raw"))
    return IN.response_screening(responses)


def league_ladder_ingest(spark, root):
    """Appends to fresh raw tables; players stored under ``root`` are skipped."""
    return IN.league_ladder_ingest(spark, _raw(spark, root, "league_pages"), fresh_dir(spark, "raw"), [root])


def known_players(spark, root):
    return IN.known_players(spark, _raw(spark, root, "league_pages"), root)


def player_standing_history(spark, root):
    return ST.update_standing_history(spark, league(spark, root), _raw(spark, root, "league_pages"), fresh_dir(spark, "standings"))


def player_response_ingest(spark, root):
    responses = _raw(spark, root, "api_responses")
    return IN.ingest_responses(spark, responses, fresh_dir(spark, "raw"), IN.PLAYER_TARGETS, [root])


def match_response_ingest(spark, root):
    responses = _raw(spark, root, "api_responses")
    return IN.ingest_responses(spark, responses, fresh_dir(spark, "raw"), IN.MATCH_TARGETS, [root])


def bronze_ingest_run(spark, root):
    return IN.run_ingestion(spark, root, fresh_dir(spark, "raw"), [root])


def pending_match_ids(spark, root):
    return IN.pending_match_ids(_raw(spark, root, "match_ids_raw"), details(spark, root), timelines(spark, root))


def pending_player_fetch(spark, root):
    targets = {t: _raw(spark, root, t) for t in IN.PLAYER_TARGETS}
    return IN.pending_player_fetch(league(spark, root), targets)


def response_ingest_stream(spark, root):
    """Stream the landing table into fresh raw tables, skipping keys stored under ``root``."""
    out = fresh_dir(spark, "raw")
    return RS.response_ingest_stream(
        spark, stream_path(root, "api_responses"), out, f"{out}/_checkpoint", stored_roots=[root]
    )


# Loads ---------------------------------------------------------------------------------------


def silver_match_load(spark, root):
    return LD.silver_match_load(spark, root, fresh_dir(spark, "silver"))


def silver_timeline_load(spark, root):
    return LD.silver_timeline_load(spark, root, fresh_dir(spark, "silver"))


def silver_league_load(spark, root):
    return LD.silver_league_load(spark, root, fresh_dir(spark, "silver"))


def silver_match_stream(spark, root):
    out = fresh_dir(spark, "silver")
    return SS.silver_match_stream(spark, root, out, f"{out}/_checkpoint")


def silver_timeline_stream(spark, root):
    out = fresh_dir(spark, "silver")
    return SS.silver_timeline_stream(spark, root, out, f"{out}/_checkpoint")


def silver_league_stream(spark, root):
    out = fresh_dir(spark, "silver")
    return SS.silver_league_stream(spark, root, out, f"{out}/_checkpoint")


def _refreshed(spark, root) -> tuple[str, str, DataFrame]:
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    counts = LD.full_refresh(spark, root, silver, gold)
    return silver, gold, counts


def gold_refresh(spark, root):
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    LD.write_match_tables(details(spark, root), silver)
    LD.write_timeline_tables(timelines(spark, root), silver)
    LD.write_league_tables(spark, root, silver)
    return LD.gold_refresh(spark, silver, gold)


def full_refresh(spark, root):
    return _refreshed(spark, root)[2]


def daily_update(spark, root):
    """Build all tables from the stored raw tables, then carry the landing tables through to them."""
    silver, gold = fresh_dir(spark, "silver"), fresh_dir(spark, "gold")
    LD.write_match_tables(details(spark, root), silver)
    LD.write_timeline_tables(timelines(spark, root), silver)
    LD.write_league_tables(spark, root, silver)
    DU.update_matchups(spark, silver, gold)
    return DU.daily_update(spark, root, fresh_dir(spark, "raw"), silver, gold, [root])


def participant_monthly_load(spark, root):
    return MO.participant_monthly_load(details(spark, root), fresh_dir(spark, "monthly"))


def raw_store_compaction(spark, root):
    raws = {name: raw for name, raw in _raws(spark, root).items() if name != "match_ids_raw"}
    return CO.compact_raw_tables(raws, fresh_dir(spark, "compacted"))


def layer_nonempty_check(spark, root):
    return LD.require_nonempty(LD.layer_check(_refreshed(spark, root)[2]))


def _gold_tables(spark, root) -> dict[str, DataFrame]:
    _, gold, _ = _refreshed(spark, root)
    return {n: read_table(spark, gold, n) for n in LD.MATCHUP_TABLES}


# Quality and export --------------------------------------------------------------------------


def _raws(spark, root):
    return {name: _raw(spark, root, name) for name in RAW_KEYS}


def bronze_duplicate_report(spark, root):
    return QA.bronze_duplicate_report(_raws(spark, root))


def bronze_parse_rejects(spark, root):
    return QA.bronze_parse_rejects(_raws(spark, root))


def schema_drift_report(spark, root):
    return QA.schema_drift_report(details(spark, root))


def gold_constraint_check(spark, root):
    return QA.gold_constraint_check(_gold_tables(spark, root))


def gold_publish(spark, root):
    return QA.gold_publish(_gold_tables(spark, root), fresh_dir(spark, "published"))


def gold_reconciliation(spark, root):
    det = details(spark, root)
    core = MT.participant_core(det)
    matches = MT.normalize_matches(det)
    detail = QA.labelled_again(MU.matchup_detail_from(core), core, matches, LG.normalize_league_entries(league(spark, root)))
    return QA.gold_reconciliation(detail, MU.matchup_aggregates(det, timelines(spark, root), league(spark, root)))


def detail_profile(spark, root):
    det = details(spark, root)
    core = MT.participant_core(det)
    return QA.detail_profile(MU.matchup_detail_from(core), core)


def interval_profile(spark, root):
    return QA.interval_profile(matchup_intervals(spark, root))


def aggregate_profile(spark, root):
    return QA.aggregate_profile(matchup_aggregates(spark, root))


def gold_serving_layout(spark, root):
    out = fresh_dir(spark, "serving")
    agg = matchup_aggregates(spark, root)
    schema = agg.schema
    EX.write_serving_layout(agg, out, "matchup_aggregates")
    return EX.read_serving_layout(spark, out, "matchup_aggregates", schema)


def gold_lookup_layout(spark, root):
    """Store the aggregates clustered by patch, champions, lane and tier alike, and report how many files a lookup by each reads."""
    out = fresh_dir(spark, "lookup")
    columns = ["patch", "champion_a_id", "champion_b_id", "lane", "tier"]
    write_clustered(written(matchup_aggregates(spark, root), "aggregates"), out, "matchup_aggregates", columns)
    return files_by_lookup(spark, out, "matchup_aggregates", columns)


def gold_csv_export(spark, root):
    """Write the three matchup tables as CSV and count the rows read back from the files.

    Fails before anything is written if a table violates a constraint.
    """
    out = fresh_dir(spark, "csv")
    tables = _gold_tables(spark, root)
    QA.block_on_violations(QA.gold_constraint_check(tables)).collect()  # one row for each check
    parts = []
    for name, df in tables.items():
        EX.write_csv(df, f"{out}/{name}")
        back = EX.read_csv(spark, f"{out}/{name}", df.schema)
        parts.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return QA.union_all(parts)


def export_parity_check(spark, root):
    """Copy the matchup tables and compare each copy, read by its own schema, with its source."""
    out = fresh_dir(spark, "copy")
    tables = _gold_tables(spark, root)
    parts = []
    for name, df in tables.items():
        overwrite_table(df, out, name)
        parts.append(QA.export_parity(name, df, read_table(spark, out, name)))
    return QA.union_all(parts)


# Models --------------------------------------------------------------------------------------


def win_prediction_at_15(spark, root):
    """Side-A win probability of every lane pairing from its 15-minute snapshots."""
    det = details(spark, root)
    rows = MU.interval_rows_from(MT.participant_core(det), MU.frame_stats_from_raw(timelines(spark, root)))
    return ML.win_prediction(rows, minute=15)


def champion_strength_ratings(spark, root):
    return ML.champion_strength_ratings(matchup_detail(spark, root))
