"""Operators over JSON documents stored as text.

Documents are parsed once with a declared schema. Leaves declared as strings take any value as its
text; callers cast them afterwards (see ``functions.strict_cast``). Leaves of other types take only
JSON values of their kind, so a number in quotes does not pass for a number. Declaring only the
fields a job uses keeps the parse cheap: the JSON reader skips undeclared subtrees.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT, END = "_corrupt_record", "_end"


def string_struct(fields: Iterable[str]) -> T.StructType:
    """A struct of nullable string leaves, one per field name."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


# Closes the list in which a text is parsed. No stored text can hold it, as it is new in every process.
_END = uuid4().hex


def _strict(text: Column, document: T.DataType) -> Column:
    """Parse text that must be exactly one JSON value, as the first of two elements of the array ``d``.

    The second element is a mark. Text that ends the array early, or goes on after its value, moves
    the mark or is an error. ``_corrupt_record`` is set when the text is no valid JSON or its shape
    does not fit ``document``.
    """
    mark = f'"{_END}"'
    if isinstance(document, T.StructType):
        document, mark = T.StructType([*document.fields, T.StructField(END, T.StringType())]), f'{{"{END}":{mark}}}'
    schema = T.StructType([T.StructField("d", T.ArrayType(document)), T.StructField(CORRUPT, T.StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(F.concat(F.lit('{"d":['), text, F.lit(f",{mark}]}}")), schema, options)


def _one(parsed: Column, document: T.DataType) -> Column:
    mark = parsed.getField("d").getItem(1)
    if isinstance(document, T.StructType):
        mark = mark.getField(END)
    elif isinstance(document, T.VariantType):
        mark = F.try_variant_get(mark, "$", "string")
    return parsed.getField(CORRUPT).isNull() & (F.size(parsed.getField("d")) == 2) & F.coalesce(mark == _END, F.lit(False))


def is_json(text: Column) -> Column:
    """True when the text is one valid JSON value; false for null text."""
    return F.coalesce(_one(_strict(text, T.StringType()), T.StringType()), F.lit(False))


def is_object(text: Column) -> Column:
    """True when the text is one valid JSON object; false for null text."""
    return is_json(text) & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))


def is_text_list(text: Column) -> Column:
    """True when the text is one valid JSON array of strings, or an empty one. An array that holds null is none."""
    parsed = _strict(text, T.VariantType())
    value = parsed.getField("d").getItem(0)
    listed = F.schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    filled = F.forall(F.try_variant_get(value, "$", "array<string>"), lambda x: x.isNotNull())
    return F.coalesce(_one(parsed, T.VariantType()) & listed & filled, F.lit(False))


def has_text_id(text: Column, path: str) -> Column:
    """True when valid JSON text is an object with a string at the dotted ``path``."""
    leaf: T.DataType = T.VariantType()
    for name in reversed(path.split(".")):
        leaf = T.StructType([T.StructField(name, leaf)])
    parsed = _strict(text, leaf)
    value = parsed.getField("d").getItem(0)
    for name in path.split("."):
        value = value.getField(name)
    return F.coalesce(_one(parsed, leaf) & (F.schema_of_variant(value) == "STRING"), F.lit(False))


def judged_documents(raw: DataFrame, schema: T.StructType, path: str, name: str) -> DataFrame:
    """``raw`` with the parsed ``doc``, its id as ``name``, and ``usable``: whether ``raw_json`` is a
    JSON object with a string id.

    Each text is parsed once: the optimizer moves no filter below the explode. Only two rare kinds
    of rows are looked at again: ids that may be numbers or the like, and documents that do not fit
    ``schema``. Of the latter, valid ones with an id have changed their shape, which fails the job.
    """
    text = F.col("raw_json")
    parsed = raw.withColumn("_parsed", F.explode(F.array(_strict(text, schema))))
    fits = _one(F.col("_parsed"), schema)
    doc = F.col("_parsed.d").getItem(0)
    key = doc
    for part in path.split("."):
        key = key.getField(part)
    doubtful = key.rlike(r"^(-?[0-9][0-9.eE+-]*$|true$|false$|\{|\[)")
    changed = F.raise_error(F.concat(F.lit(f"stored document no longer fits its declared shape: {path} in "), F.substring(text, 1, 200)))
    usable = F.when(fits, key.isNotNull() & F.when(doubtful, has_text_id(text, path)).otherwise(True)).when(
        has_text_id(text, path), changed.cast("boolean")
    )
    usable = text.isNotNull() & F.coalesce(usable, F.lit(False))
    return parsed.withColumns({name: key, "doc": doc, "usable": usable}).drop("_parsed")


def usable_documents(raw: DataFrame, schema: T.StructType, path: str, name: str) -> DataFrame:
    """The usable rows of ``judged_documents``."""
    return judged_documents(raw, schema, path, name).where("usable").drop("usable")


def sorted_out_documents(raw: DataFrame, key: str, schema: T.StructType, path: str, name: str, order: list[str]) -> DataFrame:
    """Usable documents, one per id, together with every row that is not ``usable``, in one pass.

    Among the copies of a document the earliest counts, then the first by ``order`` (columns out of
    ``key`` and ``raw_json``). Columns: ``usable``, ``name``, ``ingested_at``, ``doc``, and
    for unusable rows also ``key``, ``status_code`` and ``raw_json``, as stored.
    """
    judged = judged_documents(
        raw.select(F.col(key).alias("key"), "ingested_at", "status_code", "raw_json"), schema, path, name
    ).withColumn("_unusable", F.when(~F.col("usable"), F.monotonically_increasing_id()))
    rows = judged.withColumns({f"_{c}": F.col(c) for c in order}).withColumn("raw_json", F.when(~F.col("usable"), F.col("raw_json")))
    best = first_per_key(rows, [name, "_unusable"], [F.col(c) for c in ["ingested_at", *[f"_{c}" for c in order]]])
    return best.drop("_unusable", *[f"_{c}" for c in order])


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (ties must be broken by the caller).

    ``row_number() == 1`` lets Spark insert a per-partition group limit before the shuffle, so
    repeated copies are mostly dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def explode_numbered(
    df: DataFrame, array_col: str, pos_name: str, value_name: str, keep: list[str]
) -> DataFrame:
    """One row per array element with its zero-based position, carrying ``keep`` columns.

    An empty or null array yields no rows.
    """
    return df.select(
        *keep, F.posexplode(array_col).alias(pos_name, value_name)
    ).withColumn(pos_name, F.col(pos_name).cast("long"))


def explode_map(
    df: DataFrame, map_col: str, key_name: str, value_name: str, keep: list[str]
) -> DataFrame:
    """Object to rows: one row per key of a map column; an empty or null map yields no rows."""
    return df.select(*keep, F.explode(map_col).alias(key_name, value_name))


def json_kind(value: Column) -> Column:
    """Kind of a parsed VARIANT value: array, boolean, fractional, integer, object, string,
    or null for JSON null.

    Integers are numbers written without fraction or exponent; every other number is
    fractional.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(t.rlike(r"^DECIMAL\([0-9]+,0\)$"), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fractional"))
        .otherwise(F.lower(t))
    )
