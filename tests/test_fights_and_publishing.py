"""Reports on fights and patch changes, and publishing, with answers worked out by hand."""

from arenaflow.plans import analytics as AN
from arenaflow.plans import quality as QA
from arenaflow.sources import export as EX
from arenaflow.sources.store import read_table
from tests.builders import match, raw_df, timeline


def test_fights_split_after_fifteen_seconds(spark):
    doc = timeline("M1", [0, 60000], players=2)
    kills = [(1000, 1), (16000, 2), (31000, 2), (46001, 9), (46001, 1)]
    for i, (at, victim) in enumerate(kills):
        doc["info"]["frames"][i % 2]["events"].append({"timestamp": at, "type": "CHAMPION_KILL", "victimId": victim})
    got = AN.team_fights(raw_df(spark, [doc]), raw_df(spark, [match("M1", players=2)])).orderBy("fight").collect()
    assert [tuple(r) for r in got] == [("M1", 1, 1000, 31000, 3, 1, 2), ("M1", 2, 46001, 46001, 2, 1, 0)]


def test_patch_changes_follow_numeric_order(spark):
    docs = [match("M1", players=2, version="16.9.1"), match("M2", players=2, version="16.10.1", champ_base=1), match("M3", players=2, version="x")]
    got = {(r.champion_id, r.patch): tuple(r)[2:] for r in AN.patch_shift_report(raw_df(spark, docs)).collect()}
    assert got == {
        (1, "16.10"): ("16.9", 0, 1, -1.0, None),
        (2, "16.10"): ("16.9", 1, 1, 0.0, 1.0),
        (3, "16.10"): ("16.9", 1, 0, 1.0, None),
    }


def test_a_violation_blocks_the_whole_set(spark, workdir):
    names = "champion_a_id long, champion_a_name string, champion_b_id long, champion_b_name string, lane string, match_id string"
    good = spark.createDataFrame([(1, "A", 2, "B", "", "M1")], names)
    bad = spark.createDataFrame([(1, None, 2, "B", "", "M1"), (1, "A", 2, "B", "", "M2")], names)
    assert [tuple(r) for r in QA.gold_publish({"matchup_detail": bad}, workdir).collect()] == [("matchup_detail", 2, 1, False, 0)]
    assert [tuple(r) for r in QA.gold_publish({"matchup_detail": good}, workdir).collect()] == [("matchup_detail", 1, 0, True, 1)]
    assert [tuple(r) for r in QA.gold_publish({"matchup_detail": bad}, workdir).collect()] == [("matchup_detail", 2, 1, False, 1)]
    assert read_table(spark, EX.published_folder(spark, workdir), "matchup_detail").collect() == good.collect()


def test_serving_layout_keeps_empty_and_missing_tiers(spark, workdir):
    df = spark.createDataFrame([("16.10", 1, 2, "TOP", t) for t in ("", None, "GOLD")], "patch string, champion_a_id long, champion_b_id long, lane string, tier string")
    EX.write_serving_layout(df, workdir, "t")
    assert sorted(map(repr, EX.read_serving_layout(spark, workdir, "t", df.schema).collect())) == sorted(map(repr, df.collect()))
    assert [r.tier for r in EX.read_serving_layout(spark, workdir, "t", df.schema, value="").collect()] == [""]
