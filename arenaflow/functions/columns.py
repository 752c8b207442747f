"""Scalar column functions.

Everything here returns a ``Column`` made of built-in expressions, so it stays inside
whole-stage code generation; nothing runs as a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label used when a tier or patch is unknown.
UNKNOWN = "UNKNOWN"

_CAPITAL = re.compile(r"([A-Z])")


def snake_case(name: str) -> str:
    """Convert a camelCase field name to a column name.

    An underscore goes before *every* capital letter and the result is lower-cased, so
    acronyms are split letter by letter (``totalTimeCCDealt`` gives ``total_time_c_c_dealt``).
    A leading underscore that the rule itself added is removed (``PlayerScore0`` gives
    ``player_score0``); an underscore that was already in the name is kept.
    """
    converted = _CAPITAL.sub(r"_\1", name).lower()
    if name[:1].isupper() and name[:1].isascii():
        return converted[1:]
    return converted


def snake_case_col(c: Column) -> Column:
    """``snake_case`` for values of a string column."""
    converted = F.lower(F.regexp_replace(c, "([A-Z])", "_$1"))
    return F.when(c.rlike("^[A-Z]"), F.substring(converted, 2, 1 << 30)).otherwise(converted)


def json_bool(text: Column) -> Column:
    """A JSON flag read as text: true only for JSON ``true``, false for any other present value."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(text == F.lit("true"))


def strict_cast(text: Column, data_type: str) -> Column:
    """Cast a JSON leaf read as text to its declared type.

    Under ANSI mode a value that does not fit (``"x"`` or ``1.5`` for a long) fails the job
    rather than turning silently into null: a changed upstream type must be noticed.
    """
    if data_type == "string":
        return text
    return text.cast(data_type)


def is_integer_text(text: Column) -> Column:
    """True when a JSON leaf read as text is an integer written without fraction or exponent."""
    return text.rlike(r"^-?[0-9]+$")


def patch_of(version: Column) -> Column:
    """Game patch: the first two dot-separated parts of a version (``16.6.753.8272`` gives ``16.6``).

    A version without a dot is returned unchanged and an empty version stays empty.
    """
    return F.substring_index(version, ".", 2)


def label_or_unknown(c: Column) -> Column:
    """Replace a missing label by ``UNKNOWN``; empty strings are kept."""
    return F.coalesce(c, F.lit(UNKNOWN))


def checkpoint_distance(timestamp_ms: Column, minutes: Column) -> Column:
    """Distance in milliseconds between a game time and a checkpoint given in minutes."""
    return F.abs(timestamp_ms - minutes * F.lit(60000))


def guarded(c: Column, condition: Column, message: Column | str) -> Column:
    """``c`` unchanged, failing the job on any row where ``condition`` is false.

    The check is folded into a column the caller keeps, so the optimizer cannot drop it the
    way it drops an unused column.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.coalesce(F.assert_true(condition, msg), c)
