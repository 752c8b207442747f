"""Carry newly fetched responses through to the matchup tables on top of what is stored.

Raw tables are appended to, their new files are normalized as a stream, and the matchup tables are
brought up to date from the documents that came in since the last update. Each step takes up what an
earlier run left undone, so a stopped run is simply started again.

The means of ``matchup_aggregates`` are kept as sums and counts per group. An update subtracts what
the changed matches had added before and adds what they add now; a match changes when its detail or
timeline arrives, or a ladder entry of one of its players. Tables, sums and the list of loads they
cover are published as one set (see ``sources.export.publish_set``).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans import ingest as IN
from arenaflow.plans import loads as LD
from arenaflow.plans import matchup as MU
from arenaflow.plans.document_loads import DOCUMENTS, DOCUMENTS_SCHEMA, LOG, LOG_SCHEMA
from arenaflow.plans.league import PLAYER_TABLES
from arenaflow.session import written
from arenaflow.sources.export import publish_set, published_folder
from arenaflow.sources.store import RAW_KEYS, raw_schema, read_optional, read_table
from arenaflow.streaming.silver import stream_documents

SUMS, COVERED = "matchup_sums", "covered_loads"
#: Of new documents with the same id the one with the smallest raw key counts.
ORDER = ["key", "raw_json"]


def normalize_new_documents(spark: SparkSession, raw_root: str, silver_root: str) -> None:
    """Add documents in raw files that no earlier run has read to the normalized tables."""
    loads = {"match_details_raw": LD.write_match_tables, "match_timelines_raw": LD.write_timeline_tables}
    loads |= {raw: partial(LD.write_player_table, name=name) for name, (raw, _, _) in PLAYER_TABLES.items()}
    for raw_name, load in loads.items():
        stream_documents(spark, raw_root, raw_name, f"{silver_root}/_read", partial(load, silver_root=silver_root, order=ORDER))


class _Inputs:
    """Normalized tables that matchups are made of, with or without some of their documents."""

    def __init__(self, spark: SparkSession, silver_root: str):
        self.core = LD.core_from_table(read_table(spark, silver_root, "match_participants"))
        self.matches = read_table(spark, silver_root, "matches")
        self.frames = read_table(spark, silver_root, "match_timeline_frames")
        self.stats = MU.frame_stats_from_tables(read_table(spark, silver_root, "match_timeline_participant_frames"), self.frames)
        self.league = LD.league_table(spark, silver_root)
        self.probe = self.frames

    def of(self, matches: DataFrame) -> _Inputs:
        """Only what belongs to ``matches`` (``match_id``); the ladder stays whole."""
        out = object.__new__(_Inputs)
        out.core, out.matches, out.stats = (t.join(matches, "match_id", "left_semi") for t in (self.core, self.matches, self.stats))
        out.league, out.probe = self.league, self.probe
        return out

    def without(self, documents: DataFrame) -> _Inputs:
        """As if ``documents`` (``raw_table, document_id``) had not been loaded."""
        ids = lambda raw, key: documents.where(F.col("raw_table") == raw).select(F.col("document_id").alias(key))
        out = object.__new__(_Inputs)
        out.core, out.matches = (t.join(ids("match_details_raw", "match_id"), "match_id", "left_anti") for t in (self.core, self.matches))
        out.stats, out.probe = (t.join(ids("match_timelines_raw", "match_id"), "match_id", "left_anti") for t in (self.stats, self.probe))
        out.league = self.league.join(ids("league_entries_raw", "puuid"), "puuid", "left_anti")
        return out

    def rows(self) -> DataFrame:
        """Every lane pair at each checkpoint with patch and tier: what the aggregates summarize."""
        rows = MU.interval_rows_from(self.core, self.stats, self.probe)
        return MU.with_patch_and_tier(rows, self.matches, MU.match_modal_tier_from(self.core, self.league))


def update_matchups(spark: SparkSession, silver_root: str, gold_root: str) -> str:
    """Bring the published matchup tables up to date with the normalized ones; returns their folder.

    Without new documents nothing is written. The first update, and the one that brings the very
    first timelines, computes everything.
    """
    loads = read_table(spark, silver_root, LOG, LOG_SCHEMA).where("step = 'stored'").select("load_id").distinct()
    documents = read_table(spark, silver_root, DOCUMENTS, DOCUMENTS_SCHEMA)
    inputs, folder = _Inputs(spark, silver_root), published_folder(spark, gold_root)
    if folder is not None:
        new = written(documents.join(loads, "load_id", "left_semi").join(read_table(spark, folder, COVERED), "load_id", "left_anti"), "new-documents")
        if new.isEmpty():
            return folder
        if inputs.without(new).probe.isEmpty():
            folder = None
    if folder is None:
        rows = written(inputs.rows(), "matchup-rows")
        sums, kept = MU.matchup_sums(rows), {}
    else:
        players = new.where("raw_table = 'league_entries_raw'").select(F.col("document_id").alias("puuid"))
        moved = inputs.core.join(players, "puuid", "left_semi").select("match_id")
        arrived = new.where(F.col("raw_table").isin("match_details_raw", "match_timelines_raw")).select(F.col("document_id").alias("match_id"))
        changed = written(moved.union(arrived).distinct(), "changed-matches")
        now = inputs.of(changed)
        rows = written(now.rows(), "matchup-rows")
        sums = MU.added_sums([read_table(spark, folder, SUMS), MU.matchup_sums(rows), MU.matchup_sums(now.without(new).rows(), sign=-1)])
        kept = {n: read_table(spark, folder, n).join(changed, "match_id", "left_anti") for n in ("matchup_detail", "matchup_intervals")}
    # a pair has one row without a checkpoint if there are no timelines at all, else one for each
    first = rows.where(F.col("interval_min").isNull() | (F.col("interval_min") == MU.FIRST_CHECKPOINT))
    fresh = {"matchup_detail": first.select(*MU.DETAIL_COLUMNS), "matchup_intervals": rows.where(F.col("interval_min").isNotNull()).select(*MU.INTERVAL_COLUMNS)}
    sums = written(sums, "matchup-sums")
    tables = {n: kept[n].select(df.columns).unionByName(df) if n in kept else df for n, df in fresh.items()}
    publish_set({**tables, "matchup_aggregates": MU.means_of_sums(sums), SUMS: sums, COVERED: loads}, gold_root)
    return published_folder(spark, gold_root)


def _counts(spark: SparkSession, raw_roots: list[str], silver_root: str, gold_root: str) -> dict[str, int]:
    """Rows of all twenty tables."""
    counts = dict.fromkeys(RAW_KEYS, 0)
    for root in raw_roots:
        for r in LD.row_counts(spark, root, list(RAW_KEYS)).collect():
            counts[r.table_name] += r.rows
    folder = published_folder(spark, gold_root) or gold_root
    tables = LD.row_counts(spark, silver_root, list(LD.NORMALIZED_TABLES)).unionByName(LD.row_counts(spark, folder, LD.MATCHUP_TABLES))
    return counts | {r.table_name: r.rows for r in tables.collect()}


def daily_update(
    spark: SparkSession, landing_root: str, raw_root: str, silver_root: str, gold_root: str, stored_roots: list[str] | None = None
) -> DataFrame:
    """Store what was fetched and bring all tables up to date; ``table_name, rows_before, rows_after``.

    ``stored_roots`` hold further raw tables, normalized already, whose keys are not stored again.
    """
    raw_roots = [raw_root, *(stored_roots or [])]
    before = _counts(spark, raw_roots, silver_root, gold_root)
    IN.run_ingestion(spark, landing_root, raw_root, stored_roots)
    normalize_new_documents(spark, raw_root, silver_root)
    update_matchups(spark, silver_root, gold_root)
    after = _counts(spark, raw_roots, silver_root, gold_root)
    return spark.createDataFrame([(n, before[n], after[n]) for n in after], "table_name string, rows_before bigint, rows_after bigint")
