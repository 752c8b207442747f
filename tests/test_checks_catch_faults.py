"""Every check finds the fault it is there for. All documents are made up."""

import pytest
from pyspark.sql import functions as F

from arenaflow import jobs
from arenaflow.plans import matchup as MU
from arenaflow.plans import quality as QA
from arenaflow.plans.league import normalize_league_entries
from arenaflow.plans.match import participant_core
from arenaflow.sources.store import append_table, coerce_void_columns, read_table
from tests.builders import match, participant, raw_df, timeline


def write_raw(spark, root, matches):
    append_table(raw_df(spark, matches), root, "match_details_raw")
    append_table(raw_df(spark, [timeline("M1", [i * 60000 for i in range(21)])]), root, "match_timelines_raw")
    ladder = [{"puuid": f"p-{i}", "tier": "GOLD" if i % 2 else "IRON"} for i in range(1, 11)]
    for name, docs in {"league_entries_raw": ladder, "accounts_raw": [], "summoners_raw": []}.items():
        append_table(raw_df(spark, docs, "puuid"), root, name)


def test_reconciliation_finds_wrong_patches_and_tiers(spark, workdir, monkeypatch):
    write_raw(spark, workdir, [match("M1"), match("M2", version="16.15.1.1", champ_base=20), match("M3", version=None), match("M4", version="16")])
    assert {r.agrees for r in jobs.gold_reconciliation(spark, workdir).collect()} == {True}
    with monkeypatch.context() as m:
        m.setattr(MU, "patch_of", lambda version: F.substring_index(version, ".", 1))
        assert False in {r.agrees for r in jobs.gold_reconciliation(spark, workdir).collect()}
    with monkeypatch.context() as m:
        m.setattr(MU, "participant_tiers_from", lambda core, _: core.select("match_id", "participant_id", "puuid", F.lit("IRON").alias("tier")))
        m.setattr(MU, "label_or_unknown", lambda c: F.coalesce(c, F.lit("NONE")))
        assert False in {r.agrees for r in jobs.gold_reconciliation(spark, workdir).collect()}


def test_parity_finds_changed_columns_and_rows(spark, workdir):
    source = spark.createDataFrame([(1, "a", 0.5), (2, None, None), (2, None, None)], "id long, name string, mean double")

    def compared(copy):
        row = QA.export_parity("t", source, copy).first()
        return row.source_rows, row.copy_rows, row.same_columns, row.mismatched_rows

    append_table(source, workdir, "t")
    assert compared(read_table(spark, workdir, "t")) == (3, 3, True, 0)
    assert compared(source.withColumn("id", F.col("id").cast("int")))[2] is False
    assert compared(source.drop("mean"))[2] is False
    assert compared(source.withColumn("mean", F.col("mean") + 0.001)) == (3, 3, True, 1)
    assert compared(source.where("id = 1")) == (3, 1, True, 2)
    assert compared(source.withColumn("mean", F.col("mean") + 1e-8)) == (3, 3, True, 0)  # within the tolerance
    assert compared(source.where("id = 0")) == (3, 0, True, 3)


def test_fingerprints_tell_buckets_apart_but_not_orders(spark):
    rows = [(i, None if i % 3 else "x", i / 7) for i in range(200)]
    schema = "id long, name string, mean double"
    prints = lambda rows: {r.bucket: r.print for r in QA.fingerprints(spark.createDataFrame(rows, schema), ["id", "name"], 16).collect()}
    whole = prints(rows)
    assert len(whole) == 16 and prints(rows[::-1]) == whole
    changed = prints([(i, n, m + 1 if i == 5 else m) for i, n, m in rows])
    assert sum(changed[b] != whole[b] for b in whole) == 1


def test_export_is_blocked_by_a_repeated_key(spark, workdir):
    twice = match("M1")
    twice["info"]["participants"].append(participant(11, 100, 50, "TOP", True))  # two players of a team on one lane
    write_raw(spark, workdir, [twice])
    with pytest.raises(Exception, match="constraint violated: matchup_detail key"):
        jobs.gold_csv_export(spark, workdir)


def test_modal_tier_with_a_player_in_every_match_and_players_without_id(spark):
    docs = []
    for i in range(40):
        doc = match(f"M{i}", players=4)
        for p, puuid in zip(doc["info"]["participants"], ["star", "star2", None, f"q-{i}"]):
            p["puuid"] = puuid
        docs.append(doc)
    ladder = raw_df(spark, [{"puuid": "star", "tier": "GOLD"}, {"puuid": "star2", "tier": "GOLD"}, {"puuid": "q-3", "tier": "IRON"}, {"puuid": "M5", "tier": "IRON"}], "puuid")
    got = MU.match_modal_tier_from(participant_core(raw_df(spark, docs)), normalize_league_entries(ladder)).collect()
    assert {r.match_id: (r.tier, r.votes, r.participants) for r in got} == {f"M{i}": ("GOLD", 2, 4) for i in range(40)}


def test_small_groups_can_be_left_out(spark):
    row = {k: 1 for k in [*MU.MEAN_COLUMNS, "champion_a_id", "champion_b_id", "interval_min"]}
    row |= {"champion_a_name": "a", "champion_b_name": "b", "lane": "TOP", "patch": "16.1", "win_a": True}
    rows = spark.createDataFrame([{**row, "tier": t} for t in ("GOLD", "GOLD", "IRON")])
    assert [(r.tier, r.sample_size) for r in MU.aggregate_matchups(rows, min_sample_size=2).collect()] == [("GOLD", 2)]
    assert MU.aggregate_matchups(rows).count() == 2


def test_columns_without_a_type_are_stored_as_text(spark, workdir):
    df = spark.range(2).withColumn("nothing", F.lit(None))
    assert dict(coerce_void_columns(df).dtypes) == {"id": "bigint", "nothing": "string"}
    append_table(df, workdir, "t")
    assert [r.nothing for r in read_table(spark, workdir, "t").collect()] == [None, None]
