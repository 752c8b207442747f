"""Matchup tables on two made-up ten-player matches, and the nearest-frame rule checked
against a brute-force search."""

import random

from pyspark.sql import functions as F

from arenaflow.plans import matchup as MU
from arenaflow.plans import timeline as TL
from tests.builders import match, raw_df, timeline

FULL = [i * 60000 + 37 for i in range(21)]


def _inputs(spark, short_game=False):
    details = raw_df(spark, [match("M1"), match("M2", champ_base=20)])
    frames_2 = [i * 60000 for i in range(14)] if short_game else FULL
    timelines = raw_df(spark, [timeline("M1", FULL), timeline("M2", frames_2)])
    league = spark.createDataFrame([], "puuid string, raw_json string, ingested_at timestamp, endpoint string, status_code long, region string")
    return details, timelines, league


def test_row_counts(spark):
    details, timelines, league = _inputs(spark)
    assert MU.matchup_detail(details).count() == 10
    assert MU.matchup_intervals(details, timelines).count() == 40
    agg = MU.matchup_aggregates(details, timelines, league)
    assert agg.count() == 40
    row = agg.where("lane = 'TOP' and interval_min = 10 and champion_a_id = 1").first()
    assert row.sample_size == 1 and row.win_rate_a == 1.0 and row.tier == "UNKNOWN" and row.patch == "16.14"
    assert row.avg_gold_earned_a == 1000.0 and row.avg_gold_earned_b == 6000.0


def test_short_game_keeps_null_rows(spark):
    details, timelines, league = _inputs(spark, short_game=True)
    rows = MU.matchup_intervals(details, timelines).where("match_id = 'M2'")
    by_minute = {r.interval_min: r.total_gold_a for r in rows.where("lane = 'TOP'").collect()}
    # a game ending at 13:00 still has a 15-minute snapshot (within two minutes), none at 20
    assert by_minute[15] is not None and by_minute[20] is None
    assert rows.count() == 20


def test_nearest_matches_brute_force(spark):
    rng = random.Random(7)
    docs, truth = [], {}
    for m in range(6):
        times = sorted({0} | {rng.randrange(1, 1_400_000) for _ in range(rng.randrange(3, 25))})
        if m == 0:
            times = [0, 540000, 660000]  # two frames equally far from minute 10
        docs.append(timeline(f"T{m}", times, players=2))
        for p in (1, 2):
            for minute in (5, 10, 15, 20):
                cands = [(abs(t - minute * 60000), t, i) for i, t in enumerate(times) if t > 0 and abs(t - minute * 60000) <= 120000]
                if cands:
                    truth[(f"T{m}", p, minute)] = min(cands)[2]
    got = MU.checkpoint_snapshots(raw_df(spark, docs)).collect()
    assert {(r.match_id, r.participant_id, r.interval_min): r.frame_index for r in got} == truth
    assert truth[("T0", 1, 10)] == 1


def test_mirror_and_modal_tier(spark):
    doc = match("M1")
    doc["info"]["participants"][5]["championId"] = 1  # same champion on both sides
    details = raw_df(spark, [doc])
    league_docs = [{"puuid": f"p-{i}", "tier": "GOLD" if i <= 4 else "SILVER"} for i in range(1, 9)]
    league = raw_df(spark, league_docs, key="puuid")
    modal = MU.match_modal_tier(details, league).first()
    assert (modal.tier, modal.votes, modal.participants) == ("GOLD", 4, 10)
    detail = MU.matchup_detail(details).where("lane = 'TOP'").first()
    assert detail.champion_a_id == 1 and detail.champion_b_id == 1


def test_frame_tables_path_equals_document_path(spark):
    details, timelines, league = _inputs(spark)
    stats = MU.frame_stats_from_tables(TL.normalize_participant_frames(timelines), TL.normalize_timeline_frames(timelines))
    a = MU.checkpoint_snapshots_from(stats).select("match_id", "participant_id", "interval_min", "frame_index")
    b = MU.checkpoint_snapshots(timelines).select("match_id", "participant_id", "interval_min", "frame_index")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.where(F.col("frame_index").isNull()).count() == 0
