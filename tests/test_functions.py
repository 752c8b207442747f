from pyspark.sql import functions as F

from arenaflow.functions.columns import json_bool, patch_of, snake_case, snake_case_col


def test_snake_case_splits_every_capital():
    assert snake_case("riftHerald") == "rift_herald"
    assert snake_case("totalTimeCCDealt") == "total_time_c_c_dealt"
    assert snake_case("PlayerScore0") == "player_score0"
    assert snake_case("12AssistStreakCount") == "12_assist_streak_count"
    assert snake_case("SWARM_DefeatAatrox") == "s_w_a_r_m__defeat_aatrox"
    assert snake_case("_keep") == "_keep"


def test_snake_case_column_matches_python(spark):
    names = ["riftHerald", "totalTimeCCDealt", "PlayerScore0", "12AssistStreakCount", "atakhan", "_keep"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r[0]: r[1] for r in df.select("n", snake_case_col(F.col("n"))).collect()}
    assert got == {n: snake_case(n) for n in names}


def test_patch_and_flags(spark):
    df = spark.createDataFrame([("16.6.753.8272", "true"), ("16", "false"), ("", "1"), (None, None)], "v string, b string")
    rows = df.select(patch_of(F.col("v")), json_bool(F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [("16.6", True), ("16", False), ("", False), (None, None)]
