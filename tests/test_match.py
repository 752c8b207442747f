import copy
import json

import pytest

from arenaflow.plans import match as MT
from tests.builders import match, raw_df


def test_counts_and_values(spark):
    docs = [match("M1", players=2), match("M2", players=2)]
    raw = raw_df(spark, docs)
    assert MT.normalize_matches(raw).count() == 2
    assert MT.participant_core(raw).count() == 4
    assert MT.normalize_teams(raw).count() == 4
    assert MT.normalize_team_bans(raw).count() == 20
    objectives = MT.normalize_team_objectives(raw)
    assert objectives.count() == 8
    assert {r[0] for r in objectives.select("objective_name").collect()} == {"baron", "rift_herald"}
    m = MT.normalize_matches(raw).where("match_id = 'M1'").first()
    assert m["game_version"] == "16.14.697.5185" and m["game_duration"] == 1800 and m["queue_id"] == 420


def test_unusable_rows_and_earliest_copy(spark):
    first = match("M1", players=2, gameVersion="16.1.1")
    later = match("M1", players=2, gameVersion="16.2.1")
    # made-up broken inputs: cut-off text, an error body, an array and a document without id
    docs = [first, later, '{"metadata": {"matchId": "M9"', '{"status": {"status_code": 404}}', "[1, 2]",
            {"metadata": {}, "info": {}}]
    raw = raw_df(spark, docs, minutes_apart=5)
    rows = MT.normalize_matches(raw).collect()
    assert [(r.match_id, r.game_version) for r in rows] == [("M1", "16.1.1")]


def test_repeated_elements_keep_the_first(spark):
    doc = match("M1", players=2)
    dup = copy.deepcopy(doc["info"]["participants"][0])
    dup["championId"] = 777
    doc["info"]["participants"].append(dup)
    doc["info"]["participants"].append({"teamId": 100})
    doc["info"]["teams"].append({"teamId": 100, "win": False})
    doc["info"]["teams"][0]["bans"].append({"championId": 555, "pickTurn": 1})
    raw = raw_df(spark, [doc])
    core = MT.participant_core(raw).collect()
    assert sorted((r.participant_id, r.champion_id) for r in core) == [(1, 1), (2, 2)]
    teams = MT.normalize_teams(raw).collect()
    assert sorted((r.team_id, r.win) for r in teams) == [(100, True), (200, False)]
    bans = MT.normalize_team_bans(raw).where("team_id = 100 and pick_turn = 1").collect()
    assert [r.champion_id for r in bans] == [901]


def test_challenge_discovery_types(spark):
    a = match("M1", players=2)
    a["info"]["participants"][0]["challenges"] = {"kda": 2, "soloKills": 1, "mixed": 3, "arr": [1, 2], "txt": "x"}
    a["info"]["participants"][1]["challenges"] = {"kda": 2.5, "soloKills": 4, "mixed": "y", "arr": []}
    raw = raw_df(spark, [a])
    found = {r.challenge_key: (r.column_name, r.value_type, r.participants) for r in MT.discover_challenges(raw).collect()}
    assert found["kda"] == ("challenges_kda", "double", 2)
    assert found["soloKills"] == ("challenges_solo_kills", "bigint", 2)
    assert found["mixed"][1] == "string"
    assert found["arr"][1] == "array<bigint>"
    wide = MT.normalize_participants(raw)
    assert "challenges_kda" in wide.columns and "perks_json" in wide.columns
    assert dict(wide.dtypes)["challenges_arr"] == "array<bigint>"


def test_fraction_spelling_counts_as_double(spark):
    a = match("M1", players=2)
    text = json.dumps(a).replace('"kda": 2.5', '"kda": 2.0')
    raw = raw_df(spark, [text])
    found = {r.challenge_key: r.value_type for r in MT.discover_challenges(raw).collect()}
    assert found["kda"] == "double"


def test_challenge_column_clash_fails(spark):
    a = match("M1", players=2)
    a["info"]["participants"][0]["challenges"] = {"aB": 1, "a_b": 2}
    with pytest.raises(Exception):
        MT.checked_challenge_discovery(raw_df(spark, [a])).collect()
