"""Column expressions over trip records. All run inside the JVM (codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.schemas import STAGED_DECIMAL

# Text form of timestamps inside keys and messages.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their descriptions, codes 1 to 6.
PAYMENT_TYPE_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Patterns of strictly formatted numbers: no blanks, no stray text.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payment_type_description(c: str | Column) -> Column:
    """Description of a payment code; anything outside 1-6, or null, gives null."""
    code = col_(c)
    expr = None
    for k, text in PAYMENT_TYPE_DESCRIPTIONS.items():
        expr = F.when(code == k, F.lit(text)) if expr is None else expr.when(code == k, F.lit(text))
    return expr


def timestamp_text(c: str | Column, fmt: str = TIMESTAMP_TEXT) -> Column:
    return F.date_format(col_(c), fmt)


def surrogate_key(*cols: str | Column, ts_format: str = TIMESTAMP_TEXT) -> Column:
    """Hex MD5 of the fields as text joined by '-', a null field as ''.

    Timestamps are printed with ``ts_format`` so the key is the same in every
    engine and time zone setting.
    """
    parts = []
    for c in cols:
        parts.append(F.coalesce(col_(c).cast("string"), F.lit("")))
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor: str | Column, pickup: str | Column, ts_format: str = TIMESTAMP_TEXT) -> Column:
    """Trip id: MD5 of vendor id as decimal text, '-', and pickup time text."""
    return F.md5(
        F.concat_ws(
            "-",
            F.coalesce(col_(vendor).cast("string"), F.lit("")),
            F.coalesce(timestamp_text(pickup, ts_format), F.lit("")),
        )
    )


def to_staged_decimal(c: str | Column) -> Column:
    """Exact decimal(38,9) of a double, rounded to 9 places; overflow gives null."""
    return col_(c).try_cast(STAGED_DECIMAL)


def strict_int(text: str | Column, type_name: str = "int") -> Column:
    """Integer from text with no blanks or extra characters; otherwise null."""
    t = col_(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))


def strict_number(text: str | Column, type_name: str = "double") -> Column:
    """Number from text such as '12', '-3.5', '.8' or '1e3'; otherwise null."""
    t = col_(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast(type_name))


def parse_timestamp(text: str | Column, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Timestamp from text in an explicit pattern; a mismatch gives null."""
    return F.try_to_timestamp(col_(text), F.lit(fmt))


def base_id(base_num: str | Column) -> Column:
    """Coded base id of a dispatching base number.

    Drop the first character and read the rest as a decimal integer n. Prefix
    's/' if 7 divides n, else 'a/' if 3 does, else 'e/'; then n in lower-case
    hex, at least three digits. Null, empty or unparseable input gives null.
    """
    rest = F.substring(col_(base_num), 2, 1 << 30)
    n = strict_int(rest, "bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    digits = F.when(n < 0, F.concat(F.lit("-"), F.format_string("%02x", -n))).otherwise(
        F.format_string("%03x", n)
    )
    return F.when(n.isNotNull(), F.concat(prefix, digits))
