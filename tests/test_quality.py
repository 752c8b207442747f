import pytest
from pyspark.sql import functions as F

from arenaflow.plans import matchup as MU
from arenaflow.plans import quality as QA
from tests.builders import match, raw_df, timeline


def _gold(spark):
    details = raw_df(spark, [match("M1"), match("M2", champ_base=20)])
    timelines = raw_df(spark, [timeline("M1", [i * 60000 for i in range(21)])])
    league = raw_df(spark, [{"puuid": "p-1", "tier": "GOLD"}], key="puuid")
    return details, timelines, league


def test_constraints_report_planted_duplicates(spark):
    details, timelines, league = _gold(spark)
    detail = MU.matchup_detail(details)
    planted = detail.unionByName(detail.limit(1).withColumn("champion_b_name", F.lit(None).cast("string")))
    checks = {(r.table_name, r.check_name): r.violations for r in QA.gold_constraint_check({"matchup_detail": planted}).collect()}
    assert checks[("matchup_detail", "key")] == 1
    assert checks[("matchup_detail", "not_null:champion_b_name")] == 1
    assert checks[("matchup_detail", "not_null:match_id")] == 0
    with pytest.raises(Exception):
        QA.block_on_violations(QA.gold_constraint_check({"matchup_detail": planted})).collect()


def test_reconciliation_agrees_and_reports_planted_fault(spark):
    details, timelines, league = _gold(spark)
    from arenaflow.plans.league import normalize_league_entries
    from arenaflow.plans.match import normalize_matches, participant_core

    core = participant_core(details)
    modal = MU.match_modal_tier_from(core, normalize_league_entries(league))
    detail = MU.with_patch_and_tier(MU.matchup_detail_from(core), normalize_matches(details), modal)
    agg = MU.matchup_aggregates(details, timelines, league)
    rows = QA.gold_reconciliation(detail, agg).collect()
    assert len(rows) == 10 and all(r.agrees for r in rows)
    broken = agg.withColumn("sample_size", F.when(F.col("lane") == "TOP", F.lit(7)).otherwise(F.col("sample_size")))
    bad = [r for r in QA.gold_reconciliation(detail, broken).collect() if not r.agrees]
    assert len(bad) == 2
    with pytest.raises(Exception):
        QA.gold_reconciliation(detail, agg.limit(0)).collect()


def test_profiles(spark):
    details, timelines, league = _gold(spark)
    from arenaflow.plans.match import participant_core

    core = participant_core(details)
    p = QA.detail_profile(MU.matchup_detail_from(core), core).first()
    assert (p.rows, p.filtered_rows, p.matches, p.champions) == (10, 0, 2, 20)
    assert p.lanes == "BOTTOM, JUNGLE, MIDDLE, TOP, UTILITY"
    ip = QA.interval_profile(MU.matchup_intervals(details, timelines)).first()
    assert ip.intervals == "5, 10, 15, 20" and ip.missing_snapshots == 20


def test_csv_round_trip_keeps_empty_strings_and_nulls(spark, workdir):
    from arenaflow.sources import export as EX

    df = spark.createDataFrame(
        [("", None, True, 1.5), (None, "a,\"b\"", False, None), ("x", "", None, 2.0)],
        "patch string, name string, flag boolean, v double",
    )
    EX.write_csv(df, f"{workdir}/t")
    back = EX.read_csv(spark, f"{workdir}/t", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    parity = QA.export_parity("t", df, back).first()
    assert (parity.source_rows, parity.copy_rows, parity.same_columns, parity.mismatched_rows) == (3, 3, True, 0)
