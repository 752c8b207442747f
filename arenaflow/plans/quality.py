"""Data quality: raw-table duplicates and parse rejects, schema drift, matchup-table
constraints, reconciliation and summary profiles.

Checks return every violation as rows; where a check must stop a run it does so inside the
Spark job with ``assert_true`` instead of collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.columns import guarded
from arenaflow.operators.documents import first_per_key, has_text_id, is_json, is_text_list, json_kind, string_struct
from arenaflow.plans import fields as FL
from arenaflow.plans.match import match_documents
from arenaflow.session import written
from arenaflow.sources.export import publish_set, published_folder
from arenaflow.sources.store import RAW_KEYS, overwrite_table, read_table

S = T.StringType()


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_duplicate_report(raws: dict[str, DataFrame]) -> DataFrame:
    """Keys stored more than once per raw table, with rows, distinct documents and batches.

    Documents are compared through a 64-bit hash of their text, so the long texts never move
    through the shuffle.
    """
    parts = []
    for name, raw in raws.items():
        key = RAW_KEYS[name]
        g = raw.select(F.col(key).alias("key"), F.xxhash64("raw_json").alias("_doc"), "ingested_at").groupBy("key").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("_doc").cast("bigint").alias("distinct_docs"),
            F.count_distinct("ingested_at").cast("bigint").alias("batches"),
        )
        parts.append(g.where(F.col("rows") > 1).select(F.lit(name).alias("table_name"), "key", "rows", "distinct_docs", "batches"))
    return union_all(parts)


def bronze_parse_rejects(raws: dict[str, DataFrame]) -> DataFrame:
    """Stored raw rows normalization cannot use, with the reason:
    ``invalid_json``, ``no_key`` (document without its id) or ``not_list`` (match id lists)."""
    parts = []
    for name, raw in raws.items():
        key = RAW_KEYS[name]
        text = F.col("raw_json")
        if name == "match_ids_raw":
            fit, reason = is_text_list(text), "not_list"
        else:
            fit, reason = has_text_id(text, "metadata.matchId" if key == "match_id" else "puuid"), "no_key"
        bad = F.when(~fit, F.when(is_json(text), F.lit(reason)).otherwise(F.lit("invalid_json")))
        parts.append(
            raw.select(
                F.lit(name).alias("table_name"), F.col(key).alias("key"), "ingested_at", "status_code", bad.alias("reason")
            ).where(F.col("reason").isNotNull())
        )
    return union_all(parts)


def declared_participant_types() -> dict[str, str]:
    """Declared kind of every participant field: the scalars plus four objects."""
    names = {"bigint": "long"}
    out = {f: names.get(FL.participant_type(f), FL.participant_type(f)) for f in FL.PARTICIPANT_SCALARS}
    for obj in ["challenges", *FL.PARTICIPANT_JSON_OBJECTS]:
        out[obj] = "object"
    return out


# Which value kinds each declared type accepts.
_FITS = {
    "long": ["integer"],
    "double": ["integer", "fractional"],
    "string": ["string"],
    "boolean": ["boolean"],
    "object": ["object"],
}


def schema_drift_report(details_raw: DataFrame) -> DataFrame:
    """Per participant field declared or seen: observed kinds, null rate and a status
    (``unknown``, ``type_changed``, ``mostly_null`` or ``ok``)."""
    schema = T.StructType(
        [
            T.StructField("metadata", string_struct(["matchId"])),
            T.StructField("info", T.StructType([T.StructField("participants", T.ArrayType(S))])),
        ]
    )
    docs = match_documents(details_raw, schema)
    parts = docs.select("match_id", F.posexplode("doc.info.participants").alias("_pos", "ptext"))
    pid = F.get_json_object(F.col("ptext"), "$.participantId")
    parts = parts.withColumn("participant_id", pid).where(F.col("participant_id").isNotNull())
    parts = first_per_key(parts, ["match_id", "participant_id"], [F.col("_pos")])
    total = parts.agg(F.count(F.lit(1)).alias("_total"))
    texts = F.from_json(F.col("ptext"), T.MapType(S, S))
    kinds = F.try_parse_json(F.col("ptext")).cast("map<string,variant>")
    values = parts.select(
        F.explode(F.map_zip_with(texts, kinds, lambda k, t, v: F.struct(t.alias("text"), v.alias("v")))).alias("field", "tv")
    )
    kind = json_kind(F.col("tv.v"))
    kind = F.when((kind == "integer") & ~F.col("tv.text").rlike(r"^-?[0-9]+$"), F.lit("fractional")).otherwise(kind)
    seen = values.select("field", kind.alias("kind")).groupBy("field").agg(
        F.array_sort(F.collect_set("kind")).alias("_kinds"), F.count("kind").alias("_non_null")
    )
    declared = details_raw.sparkSession.createDataFrame(
        list(declared_participant_types().items()), "field string, declared_type string"
    )
    rows = declared.join(seen, on="field", how="full").join(F.broadcast(total), on=F.lit(True), how="left")
    non_null = F.coalesce(F.col("_non_null"), F.lit(0))
    null_rate = F.when(F.col("_total") > 0, 1.0 - non_null / F.col("_total"))
    fits = F.create_map(*[x for k, v in _FITS.items() for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))])
    allowed = fits[F.col("declared_type")]
    changed = F.size(F.array_except(F.coalesce(F.col("_kinds"), F.array().cast("array<string>")), allowed)) > 0
    status = (
        F.when(F.col("declared_type").isNull(), F.lit("unknown"))
        .when(changed, F.lit("type_changed"))
        .when(null_rate > 0.95, F.lit("mostly_null"))
        .otherwise(F.lit("ok"))
    )
    return rows.select(
        "field",
        "declared_type",
        F.array_join(F.coalesce(F.col("_kinds"), F.array().cast("array<string>")), ", ").alias("observed"),
        null_rate.alias("null_rate"),
        status.alias("status"),
    )


# Matchup-table constraints --------------------------------------------------------------------

MATCHUP_KEYS = {
    "matchup_detail": ["match_id", "lane"],
    "matchup_intervals": ["match_id", "lane", "interval_min"],
    "matchup_aggregates": ["champion_a_id", "champion_b_id", "lane", "interval_min", "patch", "tier"],
}
_NAMES = ["champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane"]
MATCHUP_NOT_NULL = {
    "matchup_detail": _NAMES + ["match_id"],
    "matchup_intervals": _NAMES + ["match_id", "interval_min"],
    "matchup_aggregates": _NAMES + ["interval_min", "patch", "tier"],
}


def constraint_violations(name: str, df: DataFrame) -> DataFrame:
    """``table_name, check_name, violations`` for one table: duplicate keys (null equals null)
    and one not-null count per required column, zeros included."""
    keys = MATCHUP_KEYS[name]
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).cast("bigint").alias("violations")
    ).select(F.lit(name).alias("table_name"), F.lit("key").alias("check_name"), "violations")
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in MATCHUP_NOT_NULL[name]])
    stacked = nulls.select(
        F.explode(F.array(*[F.struct(F.lit(f"not_null:{c}").alias("check_name"), F.col(c).alias("violations"))
                            for c in MATCHUP_NOT_NULL[name]])).alias("s")
    ).select(F.lit(name).alias("table_name"), "s.check_name", "s.violations")
    return dup.unionByName(stacked)


def gold_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([constraint_violations(n, df) for n, df in tables.items()])


def block_on_violations(checks: DataFrame) -> DataFrame:
    """Fail the job when any check has violations."""
    message = F.concat(F.lit("constraint violated: "), F.col("table_name"), F.lit(" "), F.col("check_name"))
    return checks.withColumn("violations", guarded(F.col("violations"), F.col("violations") == 0, message))


def labelled_again(detail: DataFrame, core: DataFrame, matches: DataFrame, league: DataFrame) -> DataFrame:
    """Detail rows with the patch and tier of their match, worked out apart from the code that builds the aggregates.

    The patch comes from a pattern over the version; the tier from the list of a match's tiers, of which
    there are no more than participants.
    """
    ranked = core.select("match_id", "puuid").join(league.select("puuid", "tier"), "puuid", "left").na.fill("UNKNOWN", ["tier"])
    tiers = ranked.groupBy("match_id").agg(F.collect_list("tier").alias("tiers"))
    votes = F.expr("transform(array_distinct(tiers), t -> struct(-size(filter(tiers, x -> x = t)) as fewest, t as tier))")
    tiers = tiers.select("match_id", F.array_min(votes)["tier"].alias("tier"))
    patches = matches.select("match_id", F.regexp_extract("game_version", r"^[^.]*(\.[^.]*)?", 0).alias("patch"))
    return detail.join(tiers, "match_id", "left").join(patches, "match_id", "left").na.fill("UNKNOWN", ["tier", "patch"])


RECON_KEYS = ["champion_a_id", "champion_a_name", "champion_b_id", "champion_b_name", "lane", "patch", "tier"]


def gold_reconciliation(detail_with_patch_tier: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Support counts recomputed from the detail rows against the aggregate table reduced over
    checkpoints (largest sample size); one row per group on either side, nulls matching nulls.

    The job fails when the aggregate table is empty.
    """
    silver = detail_with_patch_tier.groupBy(*RECON_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("silver_count"))
    gold = aggregates.groupBy(*RECON_KEYS).agg(F.max("sample_size").cast("bigint").alias("gold_count"))
    cond = [silver[k].eqNullSafe(gold[k]) for k in RECON_KEYS]
    joined = silver.join(gold, on=cond, how="full")
    out = joined.select(
        *[F.coalesce(silver[k], gold[k]).alias(k) for k in RECON_KEYS],
        "silver_count",
        "gold_count",
        (F.col("silver_count").isNotNull() & F.col("gold_count").isNotNull() & (F.col("silver_count") == F.col("gold_count"))).alias("agrees"),
    )
    none = aggregates.agg(F.count(F.lit(1)).alias("n")).where("n = 0")
    failure = none.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in out.schema.fields[:-1]],
        F.raise_error(F.lit("matchup_aggregates is empty")).cast("boolean").alias("agrees"),
    )
    return out.unionByName(failure)


# Profiles ---------------------------------------------------------------------------------------


def _sorted_join(values: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(values)), ", ")


def detail_profile(detail: DataFrame, core: DataFrame) -> DataFrame:
    """Rows, dropped participants, matches, champions (both sides) and lanes of the detail table.

    One aggregation over the union of both inputs: each detail row contributes one row per
    champion slot, each participant one row carrying whether it was dropped.
    """
    slots = F.array(
        F.struct(F.col("champion_a_id").alias("champ"), F.lit(True).alias("first")),
        F.struct(F.col("champion_b_id").alias("champ"), F.lit(False).alias("first")),
    )
    d = detail.select(
        F.lit("d").alias("_src"), "match_id", "lane", F.inline(slots), F.lit(None).cast("boolean").alias("_dropped")
    )
    c = core.select(
        F.lit("c").alias("_src"),
        F.lit(None).cast("string").alias("match_id"),
        F.lit(None).cast("string").alias("lane"),
        F.lit(None).cast("bigint").alias("champ"),
        F.lit(None).cast("boolean").alias("first"),
        (F.col("team_position").isNull() | (F.col("team_position") == "")).alias("_dropped"),
    )
    is_d = F.col("_src") == "d"
    return d.unionByName(c).agg(
        F.count_if(is_d & F.col("first")).cast("bigint").alias("rows"),
        F.count_if((F.col("_src") == "c") & F.col("_dropped")).cast("bigint").alias("filtered_rows"),
        F.count_distinct(F.when(is_d, F.col("match_id"))).cast("bigint").alias("matches"),
        F.count_distinct(F.when(is_d, F.col("champ"))).cast("bigint").alias("champions"),
        _sorted_join(F.when(is_d, F.col("lane"))).alias("lanes"),
    )


def interval_profile(intervals: DataFrame) -> DataFrame:
    return intervals.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("total_gold_a").isNull()).cast("bigint").alias("missing_snapshots"),
        F.array_join(F.transform(F.array_sort(F.collect_set("interval_min")), lambda x: x.cast("string")), ", ").alias("intervals"),
    )


def aggregate_profile(aggregates: DataFrame) -> DataFrame:
    return aggregates.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(F.struct("champion_a_id", "champion_b_id")).cast("bigint").alias("pairs"),
        _sorted_join(F.col("patch")).alias("patches"),
        _sorted_join(F.col("tier")).alias("tiers"),
        F.bround(F.avg(F.col("sample_size").cast("double")), 1).alias("mean_sample_size"),
    )


__all__ = [
    "aggregate_profile",
    "block_on_violations",
    "bronze_duplicate_report",
    "bronze_parse_rejects",
    "detail_profile",
    "gold_constraint_check",
    "gold_reconciliation",
    "interval_profile",
    "schema_drift_report",
]


def _bucket(keys: list[str], buckets: int) -> Column:
    return F.pmod(_row_hash(keys), F.lit(buckets))


def _row_hash(columns: list[str]) -> Column:
    """A hash that tells null from absent values, which ``xxhash64`` alone passes over."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def fingerprints(df: DataFrame, keys: list[str], buckets: int) -> DataFrame:
    """``bucket, print``: rows and sums of row hashes for each bucket of ``keys``, whatever the order of the rows."""
    row = _row_hash(df.columns)
    low = row.bitwiseAND(F.lit(0xFFFFFFFF))
    sums = df.groupBy(_bucket(keys, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftright(row, 32)).alias("high"), F.sum(low).alias("low")
    )
    return sums.select("bucket", F.struct("rows", "high", "low").alias("print"))


def export_parity(name: str, source: DataFrame, copy: DataFrame, tolerance: float = 1e-6, buckets: int = 4096) -> DataFrame:
    """One row comparing a table with its exported copy: counts, same columns and types, and
    source rows with no equal copy row (null equals null; doubles within ``tolerance``).

    Both sides are first reduced to one fingerprint for each of ``buckets`` buckets of the columns
    that are no doubles. Only the rows of buckets whose fingerprints differ are joined, on those
    columns, and compared field by field. A faithful copy needs no join of rows at all.
    """
    same_columns = [(f.name, f.dataType) for f in source.schema.fields] == [
        (f.name, f.dataType) for f in copy.schema.fields
    ]
    count = F.count(F.lit(1)).cast("bigint")
    if same_columns:
        doubles = [f.name for f in source.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
        keys = [c for c in source.columns if c not in doubles]
        prints = fingerprints(source, keys, buckets).withColumnRenamed("print", "ours").join(
            fingerprints(copy, keys, buckets).withColumnRenamed("print", "theirs"), "bucket", "full"
        )
        rows = lambda side: F.coalesce(F.sum(f"{side}.rows"), F.lit(0)).cast("bigint")
        counts = prints.agg(rows("ours").alias("source_rows"), rows("theirs").alias("copy_rows"))
        differing = F.broadcast(prints.where(~F.col("ours").eqNullSafe(F.col("theirs"))).select(F.col("bucket").alias("_bucket")))  # ``buckets`` rows at most
        doubtful = lambda df: df.join(differing, _bucket(keys, buckets) == F.col("_bucket"), "left_semi")
        c = doubtful(copy).distinct().select(*[F.col(x).alias(f"_c_{x}") for x in copy.columns]).withColumn("_hit", F.lit(1))
        cond = [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in keys]
        for d in doubles:
            cond.append(
                (F.col(d).isNull() & F.col(f"_c_{d}").isNull())
                | (F.abs(F.col(d) - F.col(f"_c_{d}")) <= F.lit(tolerance))
            )
        joined = doubtful(source).withColumn("_rid", F.monotonically_increasing_id()).join(c, on=_and_all(cond), how="left")
        per_row = joined.groupBy("_rid").agg(F.max("_hit").alias("_hit"))
        mismatched = per_row.agg(F.count_if(F.col("_hit").isNull()).cast("bigint").alias("m"))
    else:
        counts = source.agg(count.alias("source_rows")).join(copy.agg(count.alias("copy_rows")), on=F.lit(True))
        mismatched = source.agg(count.alias("m"))
    return counts.join(mismatched, on=F.lit(True)).select(
        F.lit(name).alias("table_name"), "source_rows", "copy_rows",
        F.lit(same_columns).alias("same_columns"), F.col("m").alias("mismatched_rows"),
    )


def _and_all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def gold_publish(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the matchup tables under ``root`` as one set, if no constraint of any is violated.

    Otherwise the set published before stays. Reports per table its rows, its violations, whether
    this set was published, and the rows of the published copy. The failed checks are kept in the
    table ``failed_checks`` of the same folder.
    """
    spark = next(iter(tables.values())).sparkSession
    checks = written(gold_constraint_check(tables), "checks")
    failed = checks.where("violations > 0")
    passed = failed.isEmpty()
    if passed:
        publish_set(tables, root)
    else:
        overwrite_table(failed, root, "failed_checks")
    folder = published_folder(spark, root)
    parts = []
    for name, df in tables.items():
        copy = df.limit(0) if folder is None else read_table(spark, folder, name)
        rows = df.select(F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(copy.select(F.lit(0).alias("s"), F.lit(1).alias("c")))
        parts.append(rows.agg(
            F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"), F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("published_rows")
        ).withColumn("table_name", F.lit(name)))
    violations = checks.groupBy("table_name").agg(F.sum("violations").cast("bigint").alias("violations"))
    return union_all(parts).join(violations, on="table_name").select(
        "table_name", "source_rows", "violations", F.lit(passed).alias("published"), "published_rows"
    )
