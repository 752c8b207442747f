"""Table storage.

A store is a folder holding one table per ``<name>.parquet`` entry (a single file or a Spark
output folder; both read the same way). The storage format is a parameter so that a
transactional format can replace Parquet where several writers share a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.sources.evolving import fitted, unified

# Key column of each raw table: player tables are keyed by puuid, match tables by match id.
RAW_KEYS = {
    "league_entries_raw": "puuid",
    "accounts_raw": "puuid",
    "summoners_raw": "puuid",
    "match_ids_raw": "puuid",
    "match_details_raw": "match_id",
    "match_timelines_raw": "match_id",
}


def raw_schema(key: str) -> T.StructType:
    """Layout shared by all raw tables: key, document text and fetch metadata."""
    return T.StructType(
        [
            T.StructField(key, T.StringType()),
            T.StructField("raw_json", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("endpoint", T.StringType()),
            T.StructField("status_code", T.LongType()),
            T.StructField("region", T.StringType()),
        ]
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob matching exactly the table's entry, whether it is one file or a folder of files.

    The file stream source needs a folder as its base unless the path is a glob; a one-letter
    character class turns the path into a glob without widening what it matches.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a whole table. With a schema, columns are read by name in that declared order.

    Without one the table has the columns of all its files: a column that came with a later
    load is null in rows stored before it, and one whose type has widened has its widest type.
    """
    if schema is not None:
        return spark.read.format(fmt).schema(schema).load(table_path(root, name))
    return unified(_as_stored(spark, root, name, fmt))


def _as_stored(spark: SparkSession, root: str, name: str, fmt: str) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(table_path(root, name))


def read_optional(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
) -> DataFrame | None:
    """Read a table, or return ``None`` when its path does not exist.

    Only a missing path counts as absent; any other read error propagates.
    """
    try:
        df = read_table(spark, root, name, schema, fmt)
        if schema is None:
            _ = df.schema  # listing the files makes a missing path surface here
        return df
    except AnalysisException as exc:
        if getattr(exc, "getCondition", None) and exc.getCondition() == "PATH_NOT_FOUND":
            return None
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def coerce_void_columns(df: DataFrame) -> DataFrame:
    """Cast columns of the null type to string so that they can be written."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.NullType):
            cols.append(F.col(f"`{field.name}`").cast("string").alias(field.name))
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def append_table(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> None:
    coerce_void_columns(df).write.format(fmt).mode("append").save(table_path(root, name))


def overwrite_table(df: DataFrame, root: str, name: str, fmt: str = "parquet", **options: int) -> None:
    """Replace a table in full, keeping its column set even when ``df`` is empty. ``options`` go to the writer."""
    coerce_void_columns(df).write.format(fmt).options(**options).mode("overwrite").save(table_path(root, name))


def require_same_types(df: DataFrame, stored: T.StructType, name: str) -> None:
    """Fail when a column of ``df`` is stored under another type; new and missing columns are fine."""
    types = {f.name: f.dataType.simpleString() for f in stored.fields}
    changed = [
        f"{f.name} ({types[f.name]} -> {f.dataType.simpleString()})"
        for f in df.schema.fields
        if f.name in types and types[f.name] != f.dataType.simpleString()
    ]
    if changed:
        raise ValueError(f"columns of {name} changed their type, nothing was written: {', '.join(changed)}")


def merge_insert_only(
    df: DataFrame,
    root: str,
    name: str,
    keys: list[str],
    fmt: str = "parquet",
    widening: str | None = None,
) -> None:
    """Insert rows whose key is not stored yet; stored rows are never updated.

    Rows with a null key part are rejected, and the caller hands in one row per key. The new
    rows are found with a left anti join against the stored keys only, so the stored table is
    read key-columns-only, and the result is appended. Running the same input again appends
    nothing. New columns are added to the table; a column that changed its type fails before
    anything is written, unless its name begins with ``widening`` (see ``sources.evolving``).
    """
    df = coerce_void_columns(df)
    if widening is not None and read_optional(df.sparkSession, root, name, fmt=fmt) is not None:
        df = fitted(df, _as_stored(df.sparkSession, root, name, fmt).schema, widening)
    candidates = df.where(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
    stored = read_optional(df.sparkSession, root, name, fmt=fmt)
    if stored is not None:
        require_same_types(df if widening is None else df.drop(*[c for c in df.columns if c.startswith(widening)]), stored.schema, name)
        candidates = candidates.join(stored.select(*keys), on=keys, how="left_anti")
    append_table(candidates, root, name, fmt)
