"""Message codecs as column expressions: JSON and ', '-delimited text.

Decoders are lenient: a missing or malformed field gives null rather than
failing the batch, so one bad message never stops a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.trips import TIMESTAMP_TEXT, col_, parse_timestamp, strict_int, strict_number

# Separator of delimited ride messages.
DELIMITER = ", "

JSON_MAP = T.MapType(T.StringType(), T.StringType())


# ---------------------------------------------------------------- JSON

def json_fields(value: str | Column) -> Column:
    """A JSON object as a map of field name to raw JSON text.

    Strings come back unquoted, numbers and arrays as their JSON text. Null
    if the value is not a JSON object (broken, cut short, an array, ...).
    """
    v = col_(value)
    return F.when(F.json_object_keys(v).isNotNull(), F.from_json(v, JSON_MAP))


def json_field(fields: Column, name: str) -> Column:
    """Text of one field of a :func:`json_fields` map; null if absent or JSON null."""
    return F.try_element_at(fields, F.lit(name))


def json_field_ci(fields: Column, name: str) -> Column:
    """Text of the first field whose name matches ``name`` ignoring case."""
    hits = F.filter(F.map_entries(fields), lambda e: F.lower(e["key"]) == F.lit(name.lower()))
    return F.get(hits, 0)["value"]


def has_field(fields: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(fields, F.lit(name)), F.lit(False))


def json_timestamp(text: Column, fmt: str = TIMESTAMP_TEXT) -> Column:
    """A time given as a string or as a one-element array of strings."""
    first = F.get(F.from_json(text, T.ArrayType(T.StringType())), 0)
    s = F.when(text.startswith("["), first).otherwise(text)
    s = F.regexp_replace(s, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T", "$1 ")
    return parse_timestamp(s, fmt)


def json_int(text: Column, type_name: str = "int") -> Column:
    """An integer given as a JSON number or as integer text."""
    return strict_int(text, type_name)


def json_decimal(text: Column, type_name: str = "decimal(38,9)") -> Column:
    """An exact decimal given as a JSON number or decimal text."""
    return strict_number(text, type_name)


def json_double(text: Column) -> Column:
    return strict_number(text, "double")


def to_json_record(cols: Sequence[str | Column], ts_format: str = TIMESTAMP_TEXT) -> Column:
    """A JSON object of the columns under their names; null fields omitted."""
    return F.to_json(F.struct(*[col_(c) for c in cols]), {"timestampFormat": ts_format})


# ---------------------------------------------------------------- delimited

def delimited_encode(cols: Sequence[str | Column], sep: str = DELIMITER, ts_format: str = TIMESTAMP_TEXT,
                     types: dict[str, T.DataType] | None = None) -> Column:
    """Join fields as text with ``sep``; a null field is an empty string.

    Empty fields keep later fields at their positions (plain ``concat_ws``
    would skip nulls and shift them).
    """
    parts = []
    for c in cols:
        expr = col_(c)
        name = c if isinstance(c, str) else None
        if types and name and isinstance(types.get(name), T.TimestampType):
            expr = F.date_format(expr, ts_format)
        parts.append(F.coalesce(expr.cast("string"), F.lit("")))
    return F.concat_ws(sep, *parts)


def delimited_field(value: str | Column, index: int, sep: str = DELIMITER) -> Column:
    """Text of field ``index`` (0-based) of a delimited value; null past the end."""
    return F.get(F.split(col_(value), _regex_literal(sep), -1), index)


def _regex_literal(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def typed_field(text: Column, dtype: T.DataType, ts_format: str = TIMESTAMP_TEXT) -> Column:
    """Convert one text field; empty or unconvertible text gives null."""
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp(text, ts_format)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return strict_int(text, dtype.simpleString())
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return strict_number(text, dtype.simpleString())
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def delimited_decode(value: str | Column, schema: T.StructType, sep: str = DELIMITER) -> list[Column]:
    """Columns of a delimited value by position, typed per ``schema``."""
    return [typed_field(delimited_field(value, i, sep), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
