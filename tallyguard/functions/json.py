"""Strict typed reads of JSON objects.

Each record is parsed once: ``from_json`` extracts the known fields and
skips the rest (free text, nested metadata).  The parser stops at the end of
the first value, so a record is read as the first element of an array that a
marker object closes: only a single complete value leaves the marker second.  A field that accepts an integer
or its text is read as raw text and checked against a pattern.  A field whose JSON type
or exact digits matter (text only, decimals, text or number with different meanings)
is read as a VARIANT, and its JSON type (``schema_of_variant``) and text
are computed once.  Spark's own variant casts are lenient (1.5 becomes the
integer 1, ``true`` the number 1), hence the explicit type and text checks.

A field is null when missing, JSON null or bad; it is bad (``ok`` false)
only when present, non-null and not of its type.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyguard.functions.time import seconds_to_timestamp

# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal number text: optional sign, digits with an optional point, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# ISO-8601 date-time, optionally with a zone offset or Z.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)?$"
ISO_HAS_ZONE = r"([Zz]|[+-][0-9]{2}(:?[0-9]{2})?)$"
# JSON number kinds as ``schema_of_variant`` names them (plus DECIMAL(p,s)).
NUMBER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
END = "_end"
# Parser settings: strict JSON, no single quotes or other extensions.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}


@dataclass(frozen=True)
class FieldView:
    """One JSON field: its text (``text``) and, for typed reads, VARIANT (``v``) and JSON type (``kind``)."""

    text: Column
    v: Column | None = None
    kind: Column | None = None


@dataclass(frozen=True)
class Reader:
    """How to read one field: ``typed`` fields need their JSON type, others only their text."""

    read: Callable[[FieldView], tuple]
    typed: bool


def _is_number_kind(k: Column) -> Column:
    return k.isin(NUMBER_KINDS) | k.startswith("DECIMAL")


def _absent(k: Column) -> Column:
    return k.isNull() | (k == "VOID")


def read_long(allow_text: bool = True) -> Reader:
    """A JSON integer (or, with ``allow_text``, integer text) that fits in a bigint."""

    def read(f: FieldView):
        if allow_text:
            value = F.when(f.text.rlike(INTEGER_TEXT), f.text.try_cast("bigint"))
            return value, f.text.isNull() | value.isNotNull()
        typed = f.kind.isin(INTEGER_KINDS) | (f.kind.startswith("DECIMAL") & f.kind.endswith(",0)"))
        value = F.when(typed & f.text.rlike(INTEGER_TEXT), f.text.try_cast("bigint"))
        return value, _absent(f.kind) | value.isNotNull()

    return Reader(read, typed=not allow_text)


def read_decimal(result_type: str, allow_text: bool = True) -> Reader:
    """A JSON number (or numeric text) rounded half away from zero to the result scale.

    Read as a VARIANT even where text is allowed: as plain text a number would
    pass through a double first and be rounded twice.  A value with more integer digits than ``result_type`` holds is bad.
    """

    def read(f: FieldView):
        typed = F.lit(True) if allow_text else _is_number_kind(f.kind)
        value = F.when(typed & f.text.rlike(NUMBER_TEXT), f.text.try_cast(result_type))
        absent = f.text.isNull() if allow_text else _absent(f.kind)
        return value, absent | value.isNotNull()

    return Reader(read, typed=True)


def read_text() -> Reader:
    """A JSON string, kept exactly as sent."""

    def read(f: FieldView):
        return F.when(f.kind == "STRING", f.text), _absent(f.kind) | (f.kind == "STRING")

    return Reader(read, typed=True)


def read_instant() -> Reader:
    """ISO-8601 text (read as UTC when it has no zone), or a number of epoch seconds, to the microsecond."""

    def read(f: FieldView):
        zoned = F.when(f.text.rlike(ISO_HAS_ZONE), f.text).otherwise(F.concat(f.text, F.lit("Z")))
        from_text = F.when((f.kind == "STRING") & f.text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))
        seconds = F.try_variant_get(f.v, "$", "decimal(38,9)")
        from_number = F.when(_is_number_kind(f.kind), seconds_to_timestamp(seconds))
        value = F.coalesce(from_text, from_number)
        return value, _absent(f.kind) | value.isNotNull()

    return Reader(read, typed=True)


def decode_object(df: DataFrame, fields: dict[str, tuple[str, Reader]], value: str = "value") -> DataFrame:
    """Adds typed columns for ``fields`` (column -> (JSON name, reader)) plus ``_object``,
    ``_json_null`` and ``_fields_ok`` flags.

    ``_object`` is true for a JSON object, ``_json_null`` for the JSON
    literal null; anything else that is not SQL null (bad syntax, arrays,
    scalars, empty text) has neither.  Typed columns are null unless the
    record is an object.  Filter the result with :func:`decoded_filter`.
    """
    schema = ", ".join(
        f"`{name}` {'variant' if reader.typed else 'string'}" for name, reader in fields.values()
    ) + f", `{END}` string"
    mark = F.xxhash64(value).cast("string")  # no text can hold a marker made from its own hash
    closed = F.concat(F.lit("["), F.col(value), F.lit(f',{{"{END}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(closed, f"array<struct<{schema}>>", JSON_OPTIONS)
    df = df.withColumn("_all", parsed).withColumn("_parsed", F.get("_all", F.lit(0)))
    whole = (F.size("_all") == 2) & (F.get("_all", F.lit(1))[END] == mark)
    obj = F.coalesce(whole, F.lit(False)) & F.col("_parsed").isNotNull() & F.col(value).rlike(r"^\s*\{")
    cols = []
    for i, (name, reader) in enumerate(fields.values()):
        v = F.col(f"_parsed.`{name}`")
        if reader.typed:
            cols += [F.schema_of_variant(v).alias(f"_k{i}"), F.try_variant_get(v, "$", "string").alias(f"_t{i}")]
    df = df.select("*", obj.alias("_object"), *cols)
    typed, ok = [], F.lit(True)
    for i, (column, (name, reader)) in enumerate(fields.items()):
        raw = F.col(f"_parsed.`{name}`")
        if reader.typed:
            view = FieldView(F.col(f"_t{i}"), raw, F.col(f"_k{i}"))
        else:
            view = FieldView(raw)
        val, good = reader.read(view)
        typed.append(F.when(F.col("_object"), val).alias(column))
        ok = ok & good
    json_null = F.col(value).rlike(r"^\s*null\s*$")
    out = df.select(
        "*",
        *typed,
        json_null.alias("_json_null"),
        ok.alias("_fields_ok"),
        # Filters on decoded rows stay above this projection (see decoded_filter).
        F.spark_partition_id().alias("_decode_task"),
    )
    helpers = ["_all", "_parsed"] + [c for i, (_, r) in enumerate(fields.values()) if r.typed for c in (f"_k{i}", f"_t{i}")]
    return out.drop(*helpers)


def decoded_filter(condition: Column) -> Column:
    """``condition`` on rows of :func:`decode_object`, evaluated above its projection.

    Catalyst pushes filters below projections and substitutes column
    definitions, which would evaluate the field checks twice.  It never
    pushes a filter below a projection with a nondeterministic column, so
    the decoding projection carries the task's partition id and the filter
    keeps it referenced.
    """
    return condition & (F.col("_decode_task") >= 0)
