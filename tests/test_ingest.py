import datetime as dt
import json

from arenaflow.plans import ingest as IN
from arenaflow.sources.store import read_table

T = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
RESP = "response_id long, endpoint string, request_key string, status_code long, content_type string, body string, fetched_at timestamp, region string"
PAGES = "region string, queue string, tier string, division string, page long, fetched_at timestamp, status_code long, body string"
ACC = "/riot/account/v1/accounts/by-puuid/{puuid}"
DET = "/lol/match/v5/matches/{matchId}"


def _responses(spark):
    j = "application/json;charset=utf-8"
    rows = [
        (1, ACC, "a", 429, "application/json", '{"status": 429}', T, "kr"),
        (2, ACC, "a", 200, j, '{"puuid": "a"}', T + dt.timedelta(seconds=2), "kr"),
        (3, ACC, "a", 200, j, '{"puuid": "a", "x": 1}', T + dt.timedelta(seconds=9), "kr"),
        (4, ACC, "b", 200, "text/html", "<html>", T, "kr"),
        (5, DET, "M1", 404, "application/json", '{"status": {"status_code": 404}}', T, "kr"),
        (6, DET, "M2", 200, j, '{"metadata": {"matchId": "M2"', T, "kr"),  # made-up truncated body
        (7, DET, "M3", 503, "application/json", "{}", T, "kr"),
        (8, DET, "M4", 401, "application/json", "{}", T, "kr"),
    ]
    return spark.createDataFrame(rows, RESP)


def test_screening(spark):
    got = {r.response_id: r.accepted for r in IN.response_screening(_responses(spark)).collect()}
    assert got == {1: False, 2: True, 3: True, 4: False, 5: True, 6: False, 7: False, 8: False}
    rejected = {r.response_id: r.status_code for r in IN.rejected_responses(_responses(spark)).collect()}
    assert rejected == {1: 429, 4: 200, 6: 200, 7: 503, 8: 401}


def test_responses_append_once(spark, workdir):
    responses = _responses(spark)
    first = IN.ingest_responses(spark, responses, workdir, IN.PLAYER_TARGETS).collect()
    assert [(r.target, r.puuid, json.loads(r.raw_json)) for r in first] == [("accounts_raw", "a", {"puuid": "a"})]
    assert first[0].endpoint == "/riot/account/v1/accounts/by-puuid"
    assert IN.ingest_responses(spark, responses, workdir, IN.MATCH_TARGETS).count() == 1
    assert read_table(spark, workdir, "accounts_raw").count() == 1
    assert read_table(spark, workdir, "match_details_raw").collect()[0].status_code == 404
    assert IN.ingest_responses(spark, responses, workdir, IN.PLAYER_TARGETS).count() == 0
    assert IN.ingest_responses(spark, responses, f"{workdir}/other", IN.MATCH_TARGETS, [workdir]).count() == 0


def test_rejected_responses_are_kept_once(spark, workdir):
    for _ in range(2):
        IN.store_rejected_responses(_responses(spark), workdir)
        kept = {r.response_id: r.status_code for r in read_table(spark, workdir, "rejected_responses").collect()}
        assert kept == {1: 429, 4: 200, 6: 200, 7: 503, 8: 401}


def test_ladder_pages(spark, workdir):
    def e(p):
        return json.dumps({"puuid": p, "tier": "GOLD"})

    rows = [
        ("kr", "Q", "GOLD", "I", 1, T, 429, '{"status": 429}'),
        ("kr", "Q", "GOLD", "I", 1, T + dt.timedelta(seconds=1), 200, f"[{e('a')}, {e('b')}]"),
        ("kr", "Q", "GOLD", "I", 2, T + dt.timedelta(seconds=2), 200, f"[{e('b')}, {e('c')}, {{\"tier\": \"GOLD\"}}]"),
        ("kr", "Q", "GOLD", "I", 3, T + dt.timedelta(seconds=3), 200, "[]"),
        ("kr", "Q", "GOLD", "I", 4, T + dt.timedelta(seconds=4), 200, f"[{e('z')}]"),
    ]
    pages = spark.createDataFrame(rows, PAGES)
    known = {r.puuid: r.stored for r in IN.known_players(spark, pages, workdir).collect()}
    assert known == {"a": False, "b": False, "c": False}
    new = IN.league_ladder_ingest(spark, pages, workdir).orderBy("puuid").collect()
    assert [r.puuid for r in new] == ["a", "b", "c"]
    assert new[1].endpoint == "/lol/league-exp/v4/entries/Q/GOLD/I?page=1"
    assert {r.puuid: r.stored for r in IN.known_players(spark, pages, workdir).collect()} == dict.fromkeys("abc", True)
    assert IN.league_ladder_ingest(spark, pages, workdir).count() == 0
