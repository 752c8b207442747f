"""Head-to-head lane statistics: matchup detail, checkpoint intervals and aggregates.

Side A is team 100 and side B team 200. Two participants of the same match and position
form a pair; ``X`` against ``Y`` and ``Y`` against ``X`` stay different groups. Every join
here except the tier lookup includes ``match_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenaflow.functions.columns import UNKNOWN, label_or_unknown, patch_of
from arenaflow.operators.documents import first_per_key
from arenaflow.operators.nearest import nearest_rows
from arenaflow.operators.pairing import attach_flag, non_blank, pair_sides, side
from arenaflow.plans import fields as FL
from arenaflow.plans.league import normalize_league_entries
from arenaflow.plans.match import core_documents, core_from_docs, matches_from_docs, participant_core
from arenaflow.plans.timeline import SNAPSHOT_FRAME_FIELDS, participant_frame_rows

DETAIL_COLUMNS = ["match_id", "champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane", "win_a"]
DETAIL_COLUMNS += [f"{s}_{x}" for s in FL.MATCHUP_FINAL_STATS for x in ("a", "b")]

INTERVAL_COLUMNS = ["match_id", "champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane", "interval_min"]
INTERVAL_COLUMNS += [f"{s}_{x}" for s in FL.SNAPSHOT_STATS for x in ("a", "b")]

GROUP_KEYS = ["champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane", "interval_min", "patch", "tier"]
PLAYER_PARTS = 16
FIRST_CHECKPOINT = min(FL.CHECKPOINT_MINUTES)
MEAN_COLUMNS = (
    [f"{s}_a" for s in FL.MATCHUP_FINAL_STATS]
    + [f"{s}_b" for s in FL.MATCHUP_FINAL_STATS]
    + [f"{s}_a" for s in FL.SNAPSHOT_STATS]
    + [f"{s}_b" for s in FL.SNAPSHOT_STATS]
)
AGGREGATE_COLUMNS = GROUP_KEYS + [f"avg_{c}" for c in MEAN_COLUMNS] + ["win_rate_a", "sample_size"]


def pair_lanes(core: DataFrame) -> DataFrame:
    """Lane pairs with both participant ids kept (``participant_a_id``, ``participant_b_id``)."""
    placed = non_blank(core, "team_position")
    common = {"match_id": "match_id", "team_position": "lane"}
    a = side(
        placed,
        "team_id",
        FL.SIDE_A_TEAM,
        {
            **common,
            "participant_id": "participant_a_id",
            "champion_id": "champion_a_id",
            "champion_name": "champion_a_name",
            "win": "win_a",
            **{s: f"{s}_a" for s in FL.MATCHUP_FINAL_STATS},
        },
    )
    b = side(
        placed,
        "team_id",
        FL.SIDE_B_TEAM,
        {
            **common,
            "participant_id": "participant_b_id",
            "champion_id": "champion_b_id",
            "champion_name": "champion_b_name",
            **{s: f"{s}_b" for s in FL.MATCHUP_FINAL_STATS},
        },
    )
    return pair_sides(a, b, ["match_id", "lane"])


def matchup_detail_from(core: DataFrame) -> DataFrame:
    """One row per opposing lane pair with both sides' end-of-game stats."""
    return pair_lanes(core).select(*DETAIL_COLUMNS)


SNAPSHOT_SOURCE = SNAPSHOT_FRAME_FIELDS


def frame_stats_from_raw(timelines_raw: DataFrame) -> DataFrame:
    """``match_id, participant_id, frame_index, timestamp`` and the snapshot stats, read straight
    from timeline documents (the frame time comes from the same document)."""
    rows = participant_frame_rows(timelines_raw)
    return rows.select(
        "match_id", "participant_id", "frame_index", "timestamp",
        *[F.col(f"pf.{f}").cast("bigint").alias(s) for f, s in zip(SNAPSHOT_SOURCE, FL.SNAPSHOT_STATS)],
    )


def frame_stats_from_tables(participant_frames: DataFrame, frames: DataFrame) -> DataFrame:
    """The same rows from the normalized frame tables, joined on match and frame index."""
    pf = participant_frames.select("match_id", "frame_index", "participant_id", *FL.SNAPSHOT_STATS)
    return pf.join(frames.select("match_id", "frame_index", "timestamp"), on=["match_id", "frame_index"], how="inner")


def checkpoint_snapshots_from(frame_stats: DataFrame) -> DataFrame:
    """Per match, participant and checkpoint minute, the nearest frame within the tolerance.

    Frames at time 0 are ignored. Ties go to the earlier frame time, then the lower index.
    Each frame is expanded only to the checkpoints it is near, so the candidate set stays a
    small multiple of the frames.
    """
    rows = frame_stats.where(F.col("timestamp") > 0)
    targets = {m: m * 60000 for m in FL.CHECKPOINT_MINUTES}
    best = nearest_rows(
        rows, ["match_id", "participant_id"], "timestamp", targets, FL.SNAPSHOT_TOLERANCE_MS, "interval_min", ["frame_index"]
    )
    return best.select(
        "match_id",
        "participant_id",
        F.col("interval_min").cast("bigint").alias("interval_min"),
        "frame_index",
        "timestamp",
        *FL.SNAPSHOT_STATS,
    )


def _interval_rows(pairs: DataFrame, snapshots: DataFrame, probe: DataFrame) -> DataFrame:
    """Every pair at each checkpoint with both snapshots attached (null when missing).

    When ``probe`` (the frame input) is empty the pairs get no checkpoint rows.
    """
    pairs, present = attach_flag(pairs, probe)
    minutes = F.array(*[F.lit(m).cast("bigint") for m in FL.CHECKPOINT_MINUTES])
    grid = pairs.withColumn("interval_min", F.explode_outer(F.when(present, minutes))).drop("_present")

    def snap(suffix: str) -> DataFrame:
        return snapshots.select(
            "match_id",
            F.col("participant_id").alias(f"participant_{suffix}_id"),
            "interval_min",
            *[F.col(s).alias(f"{s}_{suffix}") for s in FL.SNAPSHOT_STATS],
        )

    with_a = grid.join(snap("a"), on=["match_id", "participant_a_id", "interval_min"], how="left")
    return with_a.join(snap("b"), on=["match_id", "participant_b_id", "interval_min"], how="left")


def interval_rows_from(core: DataFrame, frame_stats: DataFrame, probe: DataFrame | None = None) -> DataFrame:
    """Checkpoint rows of every pair, with final stats, ``win_a`` and both snapshots.

    Without any timeline a pair has a single row without a checkpoint. If the inputs are only a part of all
    matches, ``probe`` (rows of all timelines) tells whether there are any.
    """
    return _interval_rows(pair_lanes(core), checkpoint_snapshots_from(frame_stats), frame_stats if probe is None else probe)


def matchup_intervals_from(core: DataFrame, frame_stats: DataFrame) -> DataFrame:
    """Each lane pair at 5, 10, 15 and 20 minutes with both players' nearest snapshots."""
    rows = interval_rows_from(core, frame_stats)
    return rows.where(F.col("interval_min").isNotNull()).select(*INTERVAL_COLUMNS)


def match_patches_from(matches: DataFrame) -> DataFrame:
    """``match_id, patch`` per normalized match (null version gives null here)."""
    return matches.select("match_id", patch_of(F.col("game_version")).alias("patch"))


def participant_tiers_from(core: DataFrame, league_entries: DataFrame) -> DataFrame:
    """Each participant with the ranked tier of its puuid, ``UNKNOWN`` when there is none.

    This is the one join not keyed by match. A player may take part in a large share of all matches,
    so the matches of each player are dealt into ``PLAYER_PARTS`` parts, and the ladder, which is
    short next to the participants, goes to all of them. Participants without a puuid are spread by match.
    """
    parts = F.explode(F.sequence(F.lit(0), F.lit(PLAYER_PARTS - 1)))
    tiers = league_entries.select(F.col("puuid").alias("_player"), F.col("tier").alias("_tier"), parts.alias("_part"))
    part = F.when(F.col("puuid").isNull(), -1).otherwise(F.pmod(F.hash("match_id"), F.lit(PLAYER_PARTS)))
    players = core.select("match_id", "participant_id", "puuid", F.coalesce("puuid", "match_id").alias("_player"), part.alias("_part"))
    joined = players.join(tiers, on=["_player", "_part"], how="left")
    return joined.select("match_id", "participant_id", "puuid", label_or_unknown(F.col("_tier")).alias("tier"))


def match_modal_tier_from(core: DataFrame, league_entries: DataFrame) -> DataFrame:
    """The tier held by most participants of each match; ties go to the byte-wise first tier."""
    tiers = participant_tiers_from(core, league_entries)
    votes = tiers.groupBy("match_id", "tier").agg(F.count(F.lit(1)).alias("votes"))
    totals = votes.withColumn("participants", F.sum("votes").over(Window.partitionBy("match_id")))
    best = first_per_key(totals, ["match_id"], [F.col("votes").desc(), F.col("tier")])
    return best.select("match_id", "tier", F.col("votes").cast("bigint"), F.col("participants").cast("bigint"))


def with_patch_and_tier(df: DataFrame, matches: DataFrame, modal: DataFrame) -> DataFrame:
    """Attach ``patch`` and modal ``tier`` by match id, ``UNKNOWN`` when missing."""
    tiers = modal.select("match_id", F.col("tier").alias("_tier"))
    out = df.join(match_patches_from(matches), on="match_id", how="left").join(tiers, on="match_id", how="left")
    return out.withColumn("patch", label_or_unknown(F.col("patch"))).withColumn(
        "tier", label_or_unknown(F.col("_tier"))
    ).drop("_tier")


def aggregate_matchups(rows: DataFrame, min_sample_size: int = 1) -> DataFrame:
    """Means, side-A win rate and support per champion pair, lane, checkpoint, patch and tier.

    Means skip nulls; ``sample_size`` counts every row; groups below ``min_sample_size`` are
    dropped (the default keeps every group). Partial aggregation runs before the shuffle.
    """
    aggs = [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in MEAN_COLUMNS]
    aggs.append(F.avg(F.col("win_a").cast("double")).alias("win_rate_a"))
    aggs.append(F.count(F.lit(1)).cast("bigint").alias("sample_size"))
    out = rows.groupBy(*GROUP_KEYS).agg(*aggs)
    if min_sample_size > 1:
        out = out.where(F.col("sample_size") >= min_sample_size)
    return out.select(*AGGREGATE_COLUMNS)


def matchup_sums(rows: DataFrame, sign: int = 1) -> DataFrame:
    """What the means of ``aggregate_matchups`` are made of: a sum and a count of each column per group.

    Unlike means, these can be added up and, with ``sign`` -1, taken away again.
    """
    values = {**{c: F.col(c) for c in MEAN_COLUMNS}, "win_a": F.col("win_a").cast("int")}
    aggs = [F.coalesce(F.sum(v.cast("bigint")), F.lit(0)) for v in values.values()] + [F.count(v) for v in values.values()]
    names = [f"sum_{c}" for c in values] + [f"n_{c}" for c in values]
    aggs, names = [*aggs, F.count(F.lit(1))], [*names, "sample_size"]
    return rows.groupBy(*GROUP_KEYS).agg(*[(F.lit(sign) * a).cast("bigint").alias(n) for a, n in zip(aggs, names)])


def added_sums(parts: list[DataFrame]) -> DataFrame:
    """The total of several ``matchup_sums``; groups without any row left are gone."""
    every = reduce(DataFrame.unionByName, parts)
    totals = every.groupBy(*GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in every.columns if c not in GROUP_KEYS])
    return totals.where(F.col("sample_size") > 0)


def means_of_sums(sums: DataFrame) -> DataFrame:
    """The rows of ``aggregate_matchups`` from ``matchup_sums``."""
    mean = lambda c: F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}").cast("double") / F.col(f"n_{c}"))
    return sums.select(*GROUP_KEYS, *[mean(c).alias(f"avg_{c}") for c in MEAN_COLUMNS], mean("win_a").alias("win_rate_a"), "sample_size")


def matchup_aggregates_from(
    core: DataFrame, frame_stats: DataFrame, matches: DataFrame, league_entries: DataFrame, min_sample_size: int = 1
) -> DataFrame:
    rows = with_patch_and_tier(interval_rows_from(core, frame_stats), matches, match_modal_tier_from(core, league_entries))
    return aggregate_matchups(rows, min_sample_size)


def matchup_win_rates_from(core: DataFrame, matches: DataFrame, league_entries: DataFrame) -> DataFrame:
    """Games and side-A win rate per champion pair, lane, patch and tier over all checkpoints."""
    detail = with_patch_and_tier(matchup_detail_from(core), matches, match_modal_tier_from(core, league_entries))
    keys = ["champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane", "patch", "tier"]
    return detail.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("games"),
        F.count_if(F.col("win_a") == F.lit(True)).cast("bigint").alias("wins_a"),
        F.avg(F.col("win_a").cast("double")).alias("win_rate_a"),
    )


# Raw-document entry points -------------------------------------------------------------------


def matchup_detail(details_raw: DataFrame) -> DataFrame:
    return matchup_detail_from(participant_core(details_raw))


def checkpoint_snapshots(timelines_raw: DataFrame) -> DataFrame:
    return checkpoint_snapshots_from(frame_stats_from_raw(timelines_raw))


def matchup_intervals(details_raw: DataFrame, timelines_raw: DataFrame) -> DataFrame:
    return matchup_intervals_from(participant_core(details_raw), frame_stats_from_raw(timelines_raw))


def match_modal_tier(details_raw: DataFrame, league_raw: DataFrame) -> DataFrame:
    return match_modal_tier_from(participant_core(details_raw), normalize_league_entries(league_raw))


def matchup_aggregates(details_raw: DataFrame, timelines_raw: DataFrame, league_raw: DataFrame) -> DataFrame:
    docs = core_documents(details_raw)
    return matchup_aggregates_from(
        core_from_docs(docs),
        frame_stats_from_raw(timelines_raw),
        matches_from_docs(docs),
        normalize_league_entries(league_raw),
    )


def matchup_win_rates(details_raw: DataFrame, league_raw: DataFrame) -> DataFrame:
    docs = core_documents(details_raw)
    return matchup_win_rates_from(core_from_docs(docs), matches_from_docs(docs), normalize_league_entries(league_raw))


__all__ = [
    "UNKNOWN",
    "aggregate_matchups",
    "checkpoint_snapshots",
    "match_modal_tier",
    "matchup_aggregates",
    "matchup_detail",
    "matchup_intervals",
    "matchup_win_rates",
]
