"""Opposing-side pairing: split rows by side, suffix their stats and join the sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def non_blank(df: DataFrame, col: str) -> DataFrame:
    """Drop rows whose ``col`` is null or the empty string (no trimming)."""
    c = F.col(col)
    return df.where(c.isNotNull() & (c != F.lit("")))


def side(df: DataFrame, side_col: str, value, renames: dict[str, str]) -> DataFrame:
    """Rows of one side with columns renamed (``{source: target}``)."""
    return df.where(F.col(side_col) == F.lit(value)).select(
        *[F.col(src).alias(dst) for src, dst in renames.items()]
    )


def pair_sides(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of the two sides on ``keys``: unpaired rows vanish, repeats multiply."""
    return a.join(b, on=keys, how="inner")


def nonempty_flag(probe: DataFrame) -> DataFrame:
    """A table with one row ``_present = true`` when ``probe`` has rows, else no row."""
    return probe.select(F.lit(True).alias("_present")).limit(1)


def attach_flag(df: DataFrame, probe: DataFrame) -> tuple[DataFrame, Column]:
    """Add ``_present`` (true, or null when ``probe`` is empty) to every row of ``df``.

    The probe side holds at most one row, so the join broadcasts a single row.
    """
    flag = F.broadcast(nonempty_flag(probe))
    joined = df.join(flag, on=F.lit(True), how="left")
    return joined, F.col("_present")
