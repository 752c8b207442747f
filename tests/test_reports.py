"""Reports on made-up documents whose answers are worked out by hand."""

from arenaflow.plans import analytics as AN
from arenaflow.plans import quality as QA
from tests.builders import match, raw_df, timeline


def test_schema_drift_statuses(spark):
    doc = match("M1", players=2)
    doc["info"]["participants"][0]["kills"] = 1.5
    doc["info"]["participants"][0]["brandNewField"] = "x"
    rows = {r.field: r for r in QA.schema_drift_report(raw_df(spark, [doc])).collect()}
    assert rows["kills"].status == "type_changed" and rows["kills"].observed == "fractional, integer"
    assert rows["kills"].declared_type == "long"
    assert rows["brandNewField"].status == "unknown" and rows["brandNewField"].declared_type is None
    assert rows["championName"].status == "ok" and rows["championName"].null_rate == 0.0
    assert rows["PlayerScore0"].status == "mostly_null" and rows["PlayerScore0"].null_rate == 1.0
    assert rows["challenges"].observed == "object"


def test_side_and_ban_rates(spark):
    docs = [match("M1"), match("M2", version="16.2.1"), match("M3", players=2)]
    docs[2]["info"]["teams"] = docs[2]["info"]["teams"][:1]
    raw = raw_df(spark, docs)
    sides = {(r.patch, r.queue_id): (r.matches, r.blue_wins, r.red_wins) for r in AN.side_win_rates(raw).collect()}
    assert sides == {("16.14", 420): (1, 1, 0), ("16.2", 420): (1, 1, 0)}
    bans = {(r.patch, r.champion_id): (r.bans, r.matches_banned, r.ban_rate) for r in AN.champion_ban_rates(raw).collect()}
    assert bans[("16.14", 901)] == (3, 2, 1.0)
    assert bans[("16.2", 901)] == (2, 1, 1.0)


def test_event_reports(spark):
    t = timeline("M1", [0, 60000], players=2)
    t["info"]["frames"][1]["events"] += [
        {"timestamp": 61000, "type": "SKILL_LEVEL_UP", "participantId": 1, "skillSlot": 1},
        {"timestamp": 62000, "type": "SKILL_LEVEL_UP", "participantId": 1, "skillSlot": 3},
        {"timestamp": 63000, "type": "SKILL_LEVEL_UP", "participantId": 1, "skillSlot": 2},
        {"timestamp": 64000, "type": "SKILL_LEVEL_UP", "participantId": 1, "skillSlot": 1},
        {"timestamp": 65000, "type": "SKILL_LEVEL_UP", "participantId": 2, "skillSlot": 1},
        {"timestamp": 66000, "type": "CHAMPION_KILL", "killerId": 1, "position": {"x": 1500, "y": 999}},
        {"timestamp": 67000, "type": "WARD_PLACED", "creatorId": 2, "wardType": "YELLOW_TRINKET"},
    ]
    timelines, details = raw_df(spark, [t]), raw_df(spark, [match("M1", players=2)])
    openers = [(r.champion_id, r.opener, r.players) for r in AN.skill_order_openers(timelines, details).collect()]
    assert openers == [(1, "1-3-2", 1)]
    cells = [(r.cell_x, r.cell_y, r.kills) for r in AN.kill_position_heatmap(timelines).collect()]
    assert cells == [(1, 0, 1)]
    wards = [(r.team_position, r.ward_type, r.wards) for r in AN.ward_activity_by_position(timelines, details).collect()]
    assert wards == [("JUNGLE", "YELLOW_TRINKET", 1)]
    items = [(r.champion_id, r.item_id, r.purchases) for r in AN.item_purchase_counts(timelines, details).orderBy("champion_id").collect()]
    assert items == [(1, 1001, 2)]
    fb = AN.first_blood_timing(timelines, details).collect()
    assert [(r.patch, r.matches, r.min_first_kill_ms) for r in fb] == [("16.14", 1, 66000)]
