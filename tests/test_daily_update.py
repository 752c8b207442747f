"""Loads that were stopped or split, daily updates, monthly loads and compaction. All documents are made up."""

import datetime as dt
import glob
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from arenaflow.plans import compaction as CO
from arenaflow.plans import daily as DU
from arenaflow.plans import document_loads as DL
from arenaflow.plans import loads as LD
from arenaflow.plans import match as MT
from arenaflow.plans import monthly as MO
from arenaflow.plans import quality as QA
from arenaflow.sources.export import published_folder
from arenaflow.sources.store import RAW_KEYS, append_table, raw_schema, read_table
from arenaflow.streaming import silver as SS
from tests.builders import T0, match, raw_df, timeline

MINUTES = [i * 60000 for i in range(21)]


def rows_of(df):
    return sorted(json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.collect())


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_copies_of_a_document_never_mix_in_streams(spark, workdir):
    short, long = timeline("M1", [0, 60000], players=2), timeline("M1", [0, 60000, 120000, 180000], players=2)
    raw = f"{workdir}/raw"
    append_table(raw_df(spark, [short, timeline("M2", [0], players=2), long], minutes_apart=5), raw, "match_timelines_raw")
    batch = counts(LD.silver_timeline_load(spark, raw, f"{workdir}/batch"))
    assert batch["match_timeline_frames"] == 3
    assert counts(SS.silver_timeline_stream(spark, raw, f"{workdir}/one", f"{workdir}/c1", slice_documents=1)) == batch
    append_table(raw_df(spark, [long]), raw, "match_timelines_raw")  # another copy in a later run
    assert counts(SS.silver_timeline_stream(spark, raw, f"{workdir}/one", f"{workdir}/c1", slice_documents=1)) == batch


def test_a_stopped_load_is_finished_from_the_same_copy(spark, workdir, monkeypatch):
    merge = LD.merge_insert_only

    def stopped(df, root, name, *args, **kw):
        if name == "match_timeline_participant_frames":
            raise OSError("stopped")
        merge(df, root, name, *args, **kw)

    monkeypatch.setattr(LD, "merge_insert_only", stopped)
    with pytest.raises(RuntimeError):
        LD.write_timeline_tables(raw_df(spark, [timeline("M1", [0, 60000], players=2)]), workdir)
    assert len(DL.unfinished_loads(spark, workdir, "match_timelines_raw")) == 1
    monkeypatch.setattr(LD, "merge_insert_only", merge)
    LD.write_timeline_tables(raw_df(spark, [timeline("M1", [0, 60000, 120000], players=3)]), workdir)
    assert counts(LD.row_counts(spark, workdir, list(LD.TIMELINE_TABLES))) == {
        "match_timeline_frames": 2, "match_timeline_participant_frames": 4, "match_timeline_events": 2,
    }
    assert DL.unfinished_loads(spark, workdir, "match_timelines_raw") == []


@pytest.mark.parametrize("change", [{"kills": "7"}, {"win": "yes"}, {"kills": 1.5}])
def test_a_changed_type_fails_the_load_before_writing(spark, workdir, change):
    doc = match("M1", players=2)
    doc["info"]["participants"][1].update(change)
    with pytest.raises(Exception, match="no longer fits its declared shape"):
        LD.write_match_tables(raw_df(spark, [doc]), workdir)
    assert set(counts(LD.row_counts(spark, workdir, list(LD.MATCH_TABLES))).values()) == {0}


def landing(spark, root):
    """A new ladder entry, a timeline for a stored match, and two new matches."""
    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    entries = json.dumps([{"puuid": f"p-{i}", "tier": "GOLD", "rank": "I"} for i in range(1, 9)])
    pages = [("kr", "Q", "GOLD", "I", 1, at, 200, entries), ("kr", "Q", "GOLD", "I", 2, at, 200, "[]")]
    append_table(spark.createDataFrame(pages, "region string, queue string, tier string, division string, page long, fetched_at timestamp, status_code long, body string"), root, "league_pages")
    detail, line = "/lol/match/v5/matches/{matchId}", "/lol/match/v5/matches/{matchId}/timeline"
    found = [(line, "M2", timeline("M2", MINUTES)), (detail, "M3", match("M3")), (line, "M3", timeline("M3", MINUTES[:12])), (detail, "M4", match("M4", champ_base=20))]
    found += [(detail, "M5", match("M1", players=2)), (detail, "M7", match("M6", champ_base=3)), (detail, "M6", match("M6"))]
    found = [(i, e, k, 200, "application/json", json.dumps(d), at, "kr") for i, (e, k, d) in enumerate(found)]
    append_table(spark.createDataFrame(found, "response_id long, endpoint string, request_key string, status_code long, content_type string, body string, fetched_at timestamp, region string"), root, "api_responses")


def test_daily_update_equals_a_full_refresh_and_repeats_change_nothing(spark, workdir):
    base, new, silver, gold = (f"{workdir}/{x}" for x in ("base", "new", "silver", "gold"))
    stored = {"match_details_raw": [match("M1"), match("M2")], "match_timelines_raw": [timeline("M1", MINUTES)], "accounts_raw": [], "summoners_raw": [], "match_ids_raw": []}
    stored["league_entries_raw"] = [{"puuid": "p-9", "tier": "IRON"}, {"puuid": "p-10", "tier": "IRON"}]
    for name, docs in stored.items():
        append_table(raw_df(spark, docs, RAW_KEYS[name]), base, name)
    LD.write_match_tables(read_table(spark, base, "match_details_raw"), silver)
    LD.write_timeline_tables(read_table(spark, base, "match_timelines_raw"), silver)
    LD.write_league_tables(spark, base, silver)
    DU.update_matchups(spark, silver, gold)
    landing(spark, f"{workdir}/landing")

    report = {r.table_name: (r.rows_before, r.rows_after) for r in DU.daily_update(spark, f"{workdir}/landing", new, silver, gold, [base]).collect()}
    assert len(report) == 20
    assert report["match_details_raw"] == (2, 7) and report["matches"] == (2, 5) and report["matchup_detail"] == (10, 25)

    for name, key in RAW_KEYS.items():
        grown = read_table(spark, base, name, raw_schema(key)).unionByName(read_table(spark, new, name, raw_schema(key)))
        append_table(grown, f"{workdir}/grown", name)
    LD.full_refresh(spark, f"{workdir}/grown", f"{workdir}/silver2", f"{workdir}/gold2")
    for name in LD.NORMALIZED_TABLES:
        assert rows_of(read_table(spark, silver, name)) == rows_of(read_table(spark, f"{workdir}/silver2", name)), name
    published = published_folder(spark, gold)
    for name in LD.MATCHUP_TABLES:
        assert rows_of(read_table(spark, published, name)) == rows_of(read_table(spark, f"{workdir}/gold2", name)), name
    assert {r.tier for r in read_table(spark, published, "matchup_aggregates").select("tier").distinct().collect()} == {"GOLD"}

    again = DU.daily_update(spark, f"{workdir}/landing", new, silver, gold, [base]).collect()
    assert all(r.rows_before == r.rows_after == report[r.table_name][1] for r in again)
    assert published_folder(spark, gold) == published


def with_challenges(match_id, challenges):
    doc = match(match_id, players=2)
    one, two = doc["info"]["participants"]
    one["challenges"], two["challenges"] = challenges, {**challenges, "text": 3} if challenges.get("text") == 2.5 else challenges
    return json.dumps(doc)


def test_months_together_equal_all_at_once(spark, workdir):
    months = [
        {"kept": 1, "wider": 2, "text": 2.5, "list": [1, 2], "late": None, "mixed": [3]},
        {"kept": 3, "wider": 2.5, "text": "a", "list": [], "late": [7], "new": 1.0, "mixed": 4},
        {"kept": None, "wider": 1, "text": 7, "list": [3], "late": [8], "new": 2, "void": None},
    ]
    docs = [with_challenges(f"M{i}", c) for i, c in enumerate(months)] + [with_challenges("M0", {"ignored": 1})]
    times = [T0, T0 + dt.timedelta(days=31), T0 + dt.timedelta(days=62), T0 + dt.timedelta(days=40)]
    raw = spark.createDataFrame([("k", d, t, "/test", 200, "kr") for d, t in zip(docs, times)], raw_schema("match_id"))
    report = {r.column_name: (r.column_type, r.first_month, r.filled_rows) for r in MO.participant_monthly_load(raw, f"{workdir}/a").collect()}
    assert report == {
        "challenges_kept": ("bigint", "2026-07", 4), "challenges_wider": ("double", "2026-07", 6), "challenges_text": ("string", "2026-07", 6),
        "challenges_list": ("array<bigint>", "2026-07", 6), "challenges_late": ("array<bigint>", "2026-07", 4), "challenges_mixed": ("string", "2026-07", 4),
        "challenges_new": ("double", "2026-08", 4), "challenges_void": ("bigint", "2026-09", 0),
    }
    MO.load_participants(raw, f"{workdir}/b")
    one, other = (read_table(spark, f"{workdir}/{x}", MO.PARTICIPANTS) for x in "ab")
    assert dict(one.dtypes) == dict(other.dtypes) and rows_of(one) == rows_of(other)
    assert {r[0] for r in one.select("challenges_text").collect()} == {"2.5", "3", "a", "7"}
    MO.participant_monthly_load(raw, f"{workdir}/a")
    assert read_table(spark, f"{workdir}/a", MO.PARTICIPANTS).count() == 6
    clash = raw_df(spark, [with_challenges("M9", {"Kept": 1})])  # another key for the column challenges_kept
    with pytest.raises(ValueError, match="both map to column"):
        MO.load_participants(clash, f"{workdir}/a")
    assert read_table(spark, f"{workdir}/a", MO.PARTICIPANTS).count() == 6


def test_compaction_accounts_for_every_row(spark, workdir):
    broken = '{"metadata": {"matchId": "M3"'
    docs = [match("M1", players=2), match("M1", players=2, gameVersion="9.9"), match("M2", players=2), broken, '{"status": 404}', match("M2", players=2)]
    raws = {"match_details_raw": raw_df(spark, docs, minutes_apart=1), "accounts_raw": raw_df(spark, [], "puuid")}
    got = {r.table_name: tuple(r)[1:] for r in CO.compact_raw_tables(raws, f"{workdir}/a").collect()}
    assert got == {"match_details_raw": (6, 2, 2, 2), "accounts_raw": (0, 0, 0, 0)}
    folder = published_folder(spark, f"{workdir}/a")
    compacted = {n: read_table(spark, folder, n, raw_schema(RAW_KEYS[n])) for n in raws}
    assert rows_of(MT.normalize_matches(compacted["match_details_raw"])) == rows_of(MT.normalize_matches(raws["match_details_raw"]))
    assert {r.reason: r.raw_json for r in read_table(spark, folder, CO.QUARANTINE).collect()} == {"invalid_json": broken, "no_key": '{"status": 404}'}
    again = {r.table_name: tuple(r)[1:] for r in CO.compact_raw_tables(compacted, f"{workdir}/b").collect()}
    assert again == {"match_details_raw": (2, 2, 0, 0), "accounts_raw": (0, 0, 0, 0)}


def test_compaction_breaks_ties_by_text(spark, workdir):
    docs = [match("M1", players=2, gameVersion=v) for v in ("3.1", "1.1", "2.1", "1.1")]
    raw = raw_df(spark, docs)  # all of one time
    got = CO.compact_raw_tables({"match_details_raw": raw}, workdir).first()
    assert tuple(got)[1:] == (4, 1, 3, 0)
    assert [r.raw_json for r in read_table(spark, published_folder(spark, workdir), "match_details_raw").collect()] == [min(r.raw_json for r in raw.collect())]


def test_compacted_tables_of_long_documents_have_small_row_groups(spark, workdir):
    filler = F.expr("array_join(transform(sequence(1, 3000), i -> sha2(concat(id, ' ', i), 256)), '')")  # made up for the test
    text = F.concat(F.lit('{"metadata":{"matchId":"M'), "id", F.lit('"},"filler":"'), filler, F.lit('"}'))
    raw = spark.range(0, 300, 1, 1).select(F.concat(F.lit("M"), "id").alias("match_id"), text.alias("raw_json"))
    raw = raw.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in raw_schema("match_id").fields[2:]])
    assert CO.compact_raw_tables({"match_details_raw": raw}, workdir).first().kept == 300
    files = glob.glob(f"{published_folder(spark, workdir)}/match_details_raw.parquet/*.parquet")
    groups = [m.row_group(i).num_rows for m in map(pq.read_metadata, files) for i in range(m.num_row_groups)]
    assert sum(groups) == 300 and max(groups) <= 100


def test_only_one_json_value_is_a_document(spark):
    texts = ['{"metadata":{"matchId":"X"}}],"y":[1', '{"metadata":{"matchId":"X"}},null],"y":[null', '{"metadata":{"matchId":"X"}} {}', '{"metadata":{"matchId":"X"}}']
    assert MT.normalize_matches(raw_df(spark, texts)).count() == 1
    assert {r.reason for r in QA.bronze_parse_rejects({"match_details_raw": raw_df(spark, texts)}).collect()} == {"invalid_json"}


def test_match_lists_hold_strings_only(spark):
    from arenaflow.plans.analytics import listed_match_ids

    texts = ['["M1"]', "[]", '["M1"] x', '["M1",null]', "[null]", "[1]", '{"a":["M1"]}']
    raw = spark.createDataFrame([(f"p{i}", t, T0, "", 200, "kr") for i, t in enumerate(texts)], raw_schema("puuid"))
    assert [r.match_id for r in listed_match_ids(raw).collect()] == ["M1"]
    rejects = QA.bronze_parse_rejects({"match_ids_raw": raw}).groupBy("reason").agg(F.count("*").alias("n")).collect()
    assert {r.reason: r.n for r in rejects} == {"invalid_json": 1, "not_list": 4}
