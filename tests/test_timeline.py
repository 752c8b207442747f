from arenaflow.plans import timeline as TL
from tests.builders import raw_df, timeline


def test_counts(spark):
    raw = raw_df(spark, [timeline("M1", [0, 60000], players=2), timeline("M2", [0, 60000], players=2)])
    assert TL.normalize_timeline_frames(raw).count() == 4
    assert TL.normalize_participant_frames(raw).count() == 8
    assert TL.normalize_timeline_events(raw).count() == 4


def test_participant_id_comes_from_the_key(spark):
    doc = timeline("M1", [0], players=2)
    doc["info"]["frames"][0]["participantFrames"]["2"]["participantId"] = 9
    del doc["info"]["frames"][0]["participantFrames"]["1"]["championStats"]
    rows = TL.normalize_participant_frames(raw_df(spark, [doc])).orderBy("participant_id").collect()
    assert [r.participant_id for r in rows] == [1, 2]
    assert rows[0].champion_stats_armor is None and rows[1].champion_stats_cc_reduction == 1
    assert rows[1].position_x == 200


def test_events_keep_json_and_core(spark):
    import json

    doc = timeline("M1", [0], players=1)
    doc["info"]["frames"][0]["events"].append({"timestamp": 5, "type": "CHAMPION_KILL", "killerId": 3})
    rows = TL.normalize_timeline_events(raw_df(spark, [doc])).orderBy("event_index").collect()
    assert [r.event_index for r in rows] == [0, 1]
    assert rows[1].participant_id is None and rows[1].type == "CHAMPION_KILL"
    assert json.loads(rows[1].event_json) == {"timestamp": 5, "type": "CHAMPION_KILL", "killerId": 3}
