"""Match participants in one table that grows month by month, challenge columns included.

A new challenge key adds a column, and a value that does not fit its column widens it; neither
rewrites what is stored (see ``sources.evolving``). The result does not depend on how the months
were split: loading all of them at once gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.plans import fields as FL
from arenaflow.plans import match as MT
from arenaflow.plans.document_loads import Tasks, load_documents
from arenaflow.sources.store import merge_insert_only, read_optional, read_table

PARTICIPANTS, KEYS = "monthly_participants", "monthly_challenge_keys"


def month_of(instant: Column) -> Column:
    """The UTC calendar month of a time, such as ``2026-07``."""
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), "yyyy-MM")


def load_participants(raw: DataFrame, root: str) -> None:
    """Add the participants of matches not stored yet to ``monthly_participants`` under ``root``.

    Fails before anything is written if a declared field changed its type or two challenge keys,
    of this load or an earlier one, give the same column.
    """
    spark = raw.sparkSession

    def tables(docs: DataFrame) -> Tasks:
        values = MT.challenge_values_from_docs(docs)
        found = MT.challenge_schema_from(MT.discover_challenges_from(values), void=True)
        stored = read_optional(spark, root, KEYS)
        known = [] if stored is None else [tuple(r) for r in stored.select("challenge_key", "column_name").distinct().collect()]
        MT.require_one_key_per_column(known + [(key, name) for key, name, _ in found])
        months = values.join(docs.select("match_id", month_of(F.col("ingested_at")).alias("month")), "match_id")
        column = F.concat(F.lit("challenges_"), MT.snake_case_col(F.col("key"))).alias("column_name")
        keys = months.select(F.col("key").alias("challenge_key"), column, "month").distinct()
        rows = MT.core_with_challenges(docs, found)
        return {
            PARTICIPANTS: lambda: merge_insert_only(rows, root, PARTICIPANTS, ["match_id", "participant_id"], widening="challenges_"),
            KEYS: lambda: merge_insert_only(keys, root, KEYS, ["challenge_key", "month"]),
        }

    schema = MT.detail_schema(FL.PARTICIPANT_CORE, [MT.T.StructField("challenges", MT.S)], strict=True)
    load_documents(raw, "match_details_raw", schema, root, tables)


def challenge_columns(spark: SparkSession, root: str) -> DataFrame:
    """``column_name, column_type, first_month, filled_rows`` of each challenge column of the stored table."""
    table = read_table(spark, root, PARTICIPANTS)
    columns = [f for f in table.schema.fields if f.name.startswith("challenges_")]
    first = read_table(spark, root, KEYS).groupBy("column_name").agg(F.min("month").alias("first_month"))
    if not columns:
        return first.select("column_name", F.lit("").alias("column_type"), "first_month", F.lit(0).cast("bigint").alias("filled_rows"))
    counts = table.agg(*[F.count(f"`{f.name}`").alias(f"n{i}") for i, f in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), F.col(f"n{i}").alias("filled_rows")) for i, f in enumerate(columns)])
    return counts.select(F.inline(rows)).join(first, "column_name").select("column_name", "column_type", "first_month", "filled_rows")


def participant_monthly_load(raw: DataFrame, root: str) -> DataFrame:
    """Load all months of ``match_details_raw`` in order, each as a load of its own, and report the challenge columns."""
    month = month_of(F.col("ingested_at"))
    for row in raw.select(month.alias("month")).distinct().orderBy("month").collect():
        load_participants(raw.where(month.eqNullSafe(F.lit(row.month))), root)
    return challenge_columns(raw.sparkSession, root)
