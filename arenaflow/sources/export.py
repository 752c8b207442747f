"""Exports of the matchup tables: header-less CSV, a relational database over JDBC, and a
serving layout partitioned for lookups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.sources.store import append_table, overwrite_table, read_optional, table_path


# Read-side null marker: never written, so unquoted empty fields map to it and then to null.
NULL_MARKER = "\u0000"


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as ``t``/``f``; every other column unchanged."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name), F.lit("t")).when(~F.col(f.name), F.lit("f")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Header-less CSV: null as an empty field, an empty string as ``""``, quotes doubled."""
    (
        csv_ready(df)
        .write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its declared schema (``t``/``f`` restored to booleans)."""
    text_schema = T.StructType(
        [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType) else f.dataType) for f in schema.fields]
    )
    # An unquoted empty field is null and a quoted one ("") the empty string. The parser tells
    # them apart only when the null marker differs from the empty value, so the marker is a
    # character that cannot occur in the exported text.
    df = (
        spark.read.schema(text_schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            cols.append(F.when(F.col(f.name) == "t", F.lit(True)).when(F.col(f.name) == "f", F.lit(False)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_to_database(tables: dict[str, DataFrame], url: str, properties: dict[str, str]) -> None:
    """Replace each table's rows in a relational database, columns matched by name.

    The table is truncated (keeping its definition, keys and indexes) and reloaded. Spark's JDBC
    writer commits per partition, so readers can see a partial load; run the constraint check
    first and compare the copy afterwards.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").option("truncate", "true").jdbc(url, name, properties=properties)


def write_serving_layout(df: DataFrame, root: str, name: str, partition: str = "tier") -> None:
    """Store the aggregate table partitioned by tier, rows ordered within each tier by patch,
    champion pair and lane, so that lookups by tier and patch prune files and those by pair
    and lane read few row groups.

    The folders are named by a copy of the column, as a folder name cannot tell an empty text from
    null. Range partitioning on the full sort order lets a tier holding most rows spread over many
    tasks instead of one.
    """
    order = ["patch", "champion_a_id", "champion_b_id", "lane"]
    (
        df.repartitionByRange(partition, *order)
        .sortWithinPartitions(partition, *order)
        .withColumn(f"{partition}_folder", F.concat(F.lit("="), F.col(partition)))
        .write.mode("overwrite")
        .partitionBy(f"{partition}_folder")
        .parquet(table_path(root, name))
    )


def read_serving_layout(
    spark: SparkSession, root: str, name: str, schema: T.StructType, partition: str = "tier", value: str | None = None
) -> DataFrame:
    """Read the layout back with the declared schema; with ``value``, only that partition's files."""
    folder = f"{partition}_folder"
    df = spark.read.schema(T.StructType([*schema.fields, T.StructField(folder, T.StringType())])).parquet(table_path(root, name))
    if value is not None:
        df = df.where(F.col(folder) == f"={value}")
    return df.select(*schema.names)


def publish_set(tables: dict[str, DataFrame], root: str, **options: int) -> str:
    """Publish tables as one set: all are written to a new folder, then ``published`` names it.

    Readers follow the newest entry, so they see the previous set until the new one is complete.
    ``options`` go to the writer of the tables. Returns the new folder.
    """
    folder = f"{root}/set-{uuid.uuid4().hex}"
    spark = next(iter(tables.values())).sparkSession
    for name, df in tables.items():
        overwrite_table(df, folder, name, **options)
    entry = spark.createDataFrame([(folder,)], "folder string").withColumn("published_at", F.current_timestamp())
    append_table(entry.coalesce(1), root, "published")
    return folder


def published_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published set, or ``None`` when there is none."""
    entries = read_optional(spark, root, "published")
    newest = None if entries is None else entries.orderBy(F.col("published_at").desc()).first()
    return None if newest is None else newest.folder
