"""Loads: reruns add nothing, new input adds only new keys, streams equal batch loads."""

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import ingest as IN
from arenaflow.plans import loads as LD
from arenaflow.sources.store import append_table, merge_insert_only, read_table
from arenaflow.streaming import silver as SS
from tests.builders import match, raw_df, timeline


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def _write_raw(spark, root, name, docs, key="match_id"):
    append_table(raw_df(spark, docs, key=key), root, name)


def test_match_load_is_insert_only(spark, workdir):
    raw_root, silver = f"{workdir}/raw", f"{workdir}/silver"
    _write_raw(spark, raw_root, "match_details_raw", [match("M1", players=2), match("M2", players=2)])
    first = _counts(LD.silver_match_load(spark, raw_root, silver))
    assert first == {"matches": 2, "match_participants": 4, "match_teams": 4, "match_teams_bans": 20, "match_teams_objectives": 8}
    assert _counts(LD.silver_match_load(spark, raw_root, silver)) == first
    _write_raw(spark, raw_root, "match_details_raw", [match("M3", players=2), match("M1", players=2, gameVersion="9.9")])
    third = _counts(LD.silver_match_load(spark, raw_root, silver))
    assert third == {"matches": 3, "match_participants": 6, "match_teams": 6, "match_teams_bans": 30, "match_teams_objectives": 12}
    versions = {r.match_id: r.game_version for r in read_table(spark, silver, "matches").collect()}
    assert versions["M1"] == "16.14.697.5185"


def test_league_load_skips_missing_inputs(spark, workdir):
    raw_root, silver = f"{workdir}/raw", f"{workdir}/silver"
    _write_raw(spark, raw_root, "accounts_raw", [{"puuid": "a", "gameName": "x", "tagLine": "1"}], key="puuid")
    assert _counts(LD.silver_league_load(spark, raw_root, silver)) == {"league_entries": 0, "summoners": 0, "accounts": 1}


def test_streams_equal_batch_and_restart(spark, workdir):
    raw_root = f"{workdir}/raw"
    _write_raw(spark, raw_root, "match_timelines_raw", [timeline("M1", [0, 60000], players=2)])
    _write_raw(spark, raw_root, "match_timelines_raw", [timeline("M2", [0, 60000, 120000], players=2)])
    batch = _counts(LD.silver_timeline_load(spark, raw_root, f"{workdir}/batch"))
    out, ckpt = f"{workdir}/stream", f"{workdir}/ckpt"
    streamed = _counts(SS.silver_timeline_stream(spark, raw_root, out, ckpt))
    assert streamed == batch
    again = _counts(SS.silver_timeline_stream(spark, raw_root, out, ckpt))
    assert again == batch
    _write_raw(spark, raw_root, "match_timelines_raw", [timeline("M3", [0], players=2)])
    assert _counts(SS.silver_timeline_stream(spark, raw_root, out, ckpt))["match_timeline_frames"] == batch["match_timeline_frames"] + 1
    sliced = _counts(SS.silver_timeline_stream(spark, raw_root, f"{workdir}/sliced", f"{workdir}/ckpt2", slice_documents=1))
    assert sliced["match_timeline_frames"] == batch["match_timeline_frames"] + 1


def test_stream_stores_the_earliest_copy_although_it_comes_last(spark, workdir):
    raw_root = f"{workdir}/raw"
    early, late = match("M1", players=2, version="16.1.1"), match("M1", players=2, version="16.2.1")
    rows = raw_df(spark, [early, match("M2", players=2), late], minutes_apart=5)
    append_table(rows.where(F.col("raw_json").contains("16.2.1")), raw_root, "match_details_raw")
    append_table(rows.where(~F.col("raw_json").contains("16.2.1")), raw_root, "match_details_raw")
    SS.silver_match_stream(spark, raw_root, f"{workdir}/silver", f"{workdir}/ckpt", slice_documents=1)
    got = {r.match_id: r.game_version for r in read_table(spark, f"{workdir}/silver", "matches").collect()}
    assert got == {"M1": "16.1.1", "M2": "16.14.697.5185"}


def test_every_raw_row_is_loaded_rejected_or_a_repeat(spark, workdir):
    raw_root, silver = f"{workdir}/raw", f"{workdir}/silver"
    broken = '{"metadata": {"matchId": "M3"'  # made-up truncated document
    docs = [match("M1", players=2), match("M1", players=2), match("M2", players=2), broken, broken, '{"status": 404}', '{"metadata": {"matchId": 5}}']
    _write_raw(spark, raw_root, "match_details_raw", docs)
    for _ in range(2):
        assert _counts(LD.silver_match_load(spark, raw_root, silver))["matches"] == 2
        rejects = read_table(spark, silver, "rejected_documents").collect()
        assert sorted((r.reason, r.rows) for r in rejects) == [("invalid_json", 2), ("no_key", 1), ("no_key", 1)]
        assert {r.raw_json for r in rejects if r.rows == 2} == {broken}


def test_later_loads_add_and_widen_challenge_columns(spark, workdir):
    raw_root, silver = f"{workdir}/raw", f"{workdir}/silver"
    first, second = match("M1", players=2), match("M2", players=2)
    for p in second["info"]["participants"]:
        p["challenges"] = {"soloKills": 1.5, "kda": 3, "newKey": 4, "onlyNull": None}
    _write_raw(spark, raw_root, "match_details_raw", [first])
    LD.silver_match_load(spark, raw_root, silver)
    _write_raw(spark, raw_root, "match_details_raw", [second])
    LD.silver_match_load(spark, raw_root, silver)
    table = read_table(spark, silver, "match_participants")
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields if f.name.startswith("challenges_")}
    assert types == {
        "challenges_kda": "double", "challenges_solo_kills": "double", "challenges_new_key": "bigint",
        "challenges_legendary_item_used": "array<bigint>", "challenges_only_null": "bigint",
    }
    rows = {(r.match_id, r.participant_id): (r.challenges_solo_kills, r.challenges_new_key) for r in table.collect()}
    assert rows == {("M1", 1): (1.0, None), ("M1", 2): (1.0, None), ("M2", 1): (1.5, 4), ("M2", 2): (1.5, 4)}


def test_merge_refuses_a_changed_type_and_keeps_new_columns(spark, workdir):
    merge_insert_only(spark.createDataFrame([(1, 5)], "id long, v long"), workdir, "t", ["id"])
    with pytest.raises(ValueError, match="v \\(bigint -> double\\)"):
        merge_insert_only(spark.createDataFrame([(2, 5.5)], "id long, v double"), workdir, "t", ["id"])
    merge_insert_only(spark.createDataFrame([(1, "x"), (3, "y")], "id long, w string"), workdir, "t", ["id"])
    assert sorted(map(tuple, read_table(spark, workdir, "t").select("id", "v", "w").collect())) == [(1, 5, None), (3, None, "y")]


def test_refresh_then_checks(spark, workdir):
    raw_root = f"{workdir}/raw"
    _write_raw(spark, raw_root, "match_details_raw", [match("M1"), match("M2", champ_base=20)])
    _write_raw(spark, raw_root, "match_timelines_raw", [timeline("M1", [i * 60000 for i in range(21)]), timeline("M2", [0, 60000])])
    counts = _counts(LD.full_refresh(spark, raw_root, f"{workdir}/silver", f"{workdir}/gold"))
    assert counts["matchup_detail"] == 10 and counts["matchup_intervals"] == 40 and counts["matchup_aggregates"] == 40
    assert counts["league_entries"] == 0
    LD.gold_refresh(spark, f"{workdir}/silver", f"{workdir}/gold")
    assert read_table(spark, f"{workdir}/gold", "matchup_detail").count() == 10


def test_ingestion_second_run_appends_nothing(spark, workdir):
    import datetime as dt

    t = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    landing, raw_root = f"{workdir}/landing", f"{workdir}/raw"
    pages = spark.createDataFrame(
        [("kr", "Q", "GOLD", "I", 1, t, 200, '[{"puuid": "a"}]'), ("kr", "Q", "GOLD", "I", 2, t, 200, "[]")],
        "region string, queue string, tier string, division string, page long, fetched_at timestamp, status_code long, body string",
    )
    responses = spark.createDataFrame(
        [(1, "/lol/summoner/v4/summoners/by-puuid/{puuid}", "a", 200, "application/json", '{"puuid": "a"}', t, "kr")],
        "response_id long, endpoint string, request_key string, status_code long, content_type string, body string, fetched_at timestamp, region string",
    )
    append_table(pages, landing, "league_pages")
    append_table(responses, landing, "api_responses")
    def appended():
        return {r.table_name: r.appended for r in IN.run_ingestion(spark, landing, raw_root).collect()}

    first = appended()
    assert first["league_entries_raw"] == 1 and first["summoners_raw"] == 1
    assert read_table(spark, raw_root, "summoners_raw").count() == 1
    assert set(appended().values()) == {0}
    assert read_table(spark, raw_root, "summoners_raw").count() == 1


def test_time_slices_follow_the_instants_and_total_by_hour(spark):
    seconds = [None, None, *range(0, 36000, 100), 7200, 7200]  # ten hours, some instants twice
    batch = spark.createDataFrame([(i, s) for i, s in enumerate(seconds)], "id long, s long")
    batch = batch.select("id", "s", F.timestamp_seconds("s").alias("ingested_at"))
    ordered = sorted(seconds, key=lambda s: -1 if s is None else s)
    want = {}
    for s in ordered:
        want.setdefault(ordered.index(s) // 50, []).append(s)
    parts = SS.time_slices(batch, 50)
    got = [sorted((r.s for r in p.collect()), key=lambda s: -1 if s is None else s) for p in parts]
    assert got == [want[n] for n in sorted(want)]
    instants = batch.select(F.floor(F.col("s") / 3600).alias("hour"), F.lit(1).alias("n"))
    assert SS.hourly_starts(instants).count() == 11  # what one task orders: a row for each hour and for null
