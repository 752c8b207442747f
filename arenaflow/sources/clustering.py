"""Tables clustered by several columns at once, so that a lookup by any one of them reads few files.

Sorting by a list of columns helps only lookups by the first of them. Here each column's values are
cut into ranges of about equal row counts, and rows are stored along a Z-order curve through the
grid of these ranges. Each file then covers a small box of the grid, and the smallest and largest
values that Parquet keeps for each file tell which boxes a lookup can skip.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.sources.store import read_table, table_path


def _ordered(df: DataFrame, name: str) -> Column:
    """A number that never falls as the column's value rises; for text it comes from the first seven bytes."""
    if isinstance(df.schema[name].dataType, T.StringType):
        head = F.hex(F.substring(F.encode(F.col(name), "UTF-8"), 1, 7))
        return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("long")
    return F.col(name)


def _curve(ranges: dict[str, tuple[Column, list]]) -> Column:
    """Place on the curve: the bits of all range numbers, the highest of each column first."""
    numbers = []
    for value, cuts in ranges.values():
        number = sum((F.coalesce(value > F.lit(cut), F.lit(False)).cast("long") for cut in cuts), F.lit(0).cast("long"))
        numbers.append((number, len(cuts).bit_length()))
    place = F.lit(0).cast("long")
    for level in range(max(bits for _, bits in numbers)):
        for number, bits in numbers:
            if level < bits:
                place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(number, bits - 1 - level).bitwiseAND(F.lit(1).cast("long")))
    return place


def write_clustered(df: DataFrame, root: str, name: str, columns: list[str], rows_per_file: int = 1_000_000, bits: int = 5) -> None:
    """Store ``df`` clustered by up to 12 number, date or text ``columns``, each cut into ``2**bits`` ranges at most.

    Nulls go with the smallest values. Equal places are told apart by the columns themselves, so a
    frequent combination may fill several files. ``df`` is read three times.
    """
    steps = 1 << bits
    quantiles = [F.percentile_approx(_ordered(df, c), [i / steps for i in range(1, steps)]).alias(c) for c in columns]
    found = df.agg(F.count(F.lit(1)).alias("_rows"), *quantiles).first()
    ranges = {c: (_ordered(df, c), sorted(set(found[c] or []))) for c in columns}
    place = _curve(ranges) if any(cuts for _, cuts in ranges.values()) else F.lit(0)
    (
        df.withColumn("_place", place)
        .repartitionByRange(max(1, ceil(found["_rows"] / rows_per_file)), "_place", *columns)
        .sortWithinPartitions("_place", *columns)
        .drop("_place")
        .write.mode("overwrite")
        .parquet(table_path(root, name))
    )


def files_by_lookup(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """``column_name, distinct_values, files, mean_files``: in how many of a stored table's files a value of each column is found."""
    rows = read_table(spark, root, name).select(*columns, F.col("_metadata.file_path").alias("_file"))
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    held = rows.distinct().select("_file", value.alias("v")).select("v.*", "_file").distinct()
    each = held.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    files = rows.agg(F.count_distinct("_file").alias("files"))
    counted = each.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"), F.avg("n").alias("mean_files"))
    return counted.join(F.broadcast(files), F.lit(True)).select("column_name", "distinct_values", "files", "mean_files")
