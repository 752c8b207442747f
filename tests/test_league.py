from arenaflow.plans import league as LG
from tests.builders import raw_df


def test_flags_and_earliest_copy(spark):
    docs = [
        {"puuid": "a", "tier": "GOLD", "rank": "I", "leaguePoints": 10, "veteran": True, "inactive": False, "hotStreak": "yes"},
        {"puuid": "a", "tier": "SILVER", "rank": "II", "leaguePoints": 5},
        {"puuid": None, "tier": "GOLD"},
        {"tier": "GOLD"},
        '{"puuid": "b", "tier": ',  # made-up cut-off document
    ]
    rows = LG.normalize_league_entries(raw_df(spark, docs, key="puuid", minutes_apart=1)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.puuid, r.tier, r.league_points, r.is_veteran, r.is_inactive, r.is_fresh_blood, r.is_hot_streak) == (
        "a", "GOLD", 10, True, False, None, False
    )


def test_ties_go_to_smallest_text(spark):
    docs = [{"puuid": "a", "gameName": "zeta", "tagLine": "1"}, {"puuid": "a", "gameName": "alpha", "tagLine": "2"}]
    rows = LG.normalize_accounts(raw_df(spark, docs, key="puuid", minutes_apart=0)).collect()
    assert [(r.game_name, r.tag_line) for r in rows] == [("alpha", "2")]
