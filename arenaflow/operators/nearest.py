"""Nearest as-of lookup: for each entity and target time, the row closest in time within a
tolerance, before or after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.operators.documents import first_per_key


def nearest_rows(
    series: DataFrame,
    entity: list[str],
    time_col: str,
    targets_ms: dict[int, int],
    tolerance_ms: int,
    target_name: str,
    tie_cols: list[str],
) -> DataFrame:
    """Pick, per entity and target, the series row nearest the target time.

    ``targets_ms`` maps a target label to its time. Each row is expanded only to the targets it
    lies within ``tolerance_ms`` of (inclusive), so the expansion is bounded by the number of
    targets and no all-pairs join is formed. Ties go to the earlier time, then ``tie_cols``.
    The result keeps the series columns plus ``target_name`` and ``_distance``.
    """
    labels = F.array(*[F.lit(k) for k in targets_ms])
    t = F.col(time_col)

    # Targets are stated as multiples of one unit, which keeps the filter a single expression.
    unit = {v // k for k, v in targets_ms.items()}
    if len(unit) != 1:
        raise ValueError("targets must be multiples of one time unit")
    step = unit.pop()
    candidates = series.withColumn(
        target_name, F.explode(F.filter(labels, lambda m: F.abs(t - m * F.lit(step)) <= F.lit(tolerance_ms)))
    ).withColumn("_distance", F.abs(t - F.col(target_name) * F.lit(step)))
    order = [F.col("_distance"), t] + [F.col(c) for c in tie_cols]
    return first_per_key(candidates, entity + [target_name], order)
