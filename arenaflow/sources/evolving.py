"""Columns whose type widens over time, without rewriting what is stored.

A table keeps the values of such a column under the type they came with: under the column's own
name at first, and beside it as ``<name>@<type>`` once values of another type arrive. A load that has no
value for a new column stores it as ``<name>@void``. Reading puts the parts together under the
narrowest type that holds them all. The map ``@texts`` keeps the text of values that their type
spells otherwise (``3`` among fractions), in case the column becomes a text later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXTS = "@texts"
VOID = "void"

def widened(first: str, second: str) -> str:
    """The narrowest type that holds the values of both: bigint, double, array<bigint> or string."""
    if first == second or second == VOID:
        return first
    if first == VOID:
        return second
    return "double" if {first, second} == {"bigint", "double"} else "string"


def _parts(schema: T.StructType) -> dict[str, list[T.StructField]]:
    parts: dict[str, list[T.StructField]] = {}
    for field in schema.fields:
        if field.name != TEXTS:
            parts.setdefault(field.name.split("@")[0], []).append(field)
    return parts


def fitted(df: DataFrame, stored: T.StructType, prefix: str) -> DataFrame:
    """``df`` with columns that begin with ``prefix`` renamed where their name is stored under another type."""
    types = {f.name: f.dataType.simpleString() for f in stored.fields}
    columns = []
    for f in df.schema.fields:
        kind = f.dataType.simpleString()
        other = f.name.startswith(prefix) and "@" not in f.name and types.get(f.name, kind) != kind
        columns.append(F.col(f"`{f.name}`").alias(f"{f.name}@{kind.split('<')[0]}" if other else f.name))
    return df.select(*columns)


def unified(df: DataFrame) -> DataFrame:
    """A stored table with one column for each that was stored in parts."""
    if not any("@" in c for c in df.columns):
        return df
    texts = F.col(f"`{TEXTS}`") if TEXTS in df.columns else None
    columns = []
    for name, parts in _parts(df.schema).items():
        if len(parts) == 1 and parts[0].name == name:
            columns.append(F.col(f"`{name}`"))
            continue
        held = [(F.col(f"`{f.name}`"), f.dataType.simpleString()) for f in parts if not f.name.endswith("@" + VOID)]
        kind = reduce(widened, (k for _, k in held), VOID)
        if kind == VOID:
            columns.append(F.lit(None).cast("bigint").alias(name))
            continue
        values = [F.to_json(c) if k.startswith("array") and kind == "string" else c.cast(kind) for c, k in held]
        if kind == "string" and texts is not None:
            values.insert(0, F.try_element_at(texts, F.lit(name)))
        columns.append(F.coalesce(*values).alias(name))
    return df.select(*columns)
