"""Column-level helpers built only from Spark SQL built-in functions."""

from arenaflow.functions.columns import (
    UNKNOWN,
    checkpoint_distance,
    guarded,
    is_integer_text,
    json_bool,
    label_or_unknown,
    patch_of,
    snake_case,
    snake_case_col,
    strict_cast,
)

__all__ = [
    "UNKNOWN",
    "checkpoint_distance",
    "guarded",
    "is_integer_text",
    "json_bool",
    "label_or_unknown",
    "patch_of",
    "snake_case",
    "snake_case_col",
    "strict_cast",
]
