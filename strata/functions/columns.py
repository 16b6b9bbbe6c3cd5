"""Column functions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def ntz(value: datetime | date | str) -> Column:
    """A zone-free timestamp literal, so comparisons push down to the scan."""
    if isinstance(value, (datetime, date)):
        value = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def whole_or_zero(text: Column) -> Column:
    """Text read as a decimal number rounded to a whole number; anything else is 0."""
    return F.coalesce(text.try_cast(WHOLE), F.lit(0).cast(WHOLE))


def strip_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^﻿", "")


def _fields(text: Column, pattern: str, *groups: int) -> list[Column]:
    return [F.regexp_extract(text, pattern, g).try_cast("int") for g in groups]


def parse_dmy_hms(text: Column) -> Column:
    """Parse ``dd-MM-yyyy HH:mm:ss`` to a zone-free timestamp; NULL when invalid."""
    pattern = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):([0-5]\d)\z"
    y, mo, d, h, mi, s = _fields(text, pattern, 3, 2, 1, 4, 5, 6)
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_ymd(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` strictly; NULL when invalid."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2})\z"
    y, mo, d = _fields(text, pattern, 1, 2, 3)
    zero = F.lit(0)
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, zero, zero, zero)).cast("date")


def parse_ymd_hms(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` strictly to a zone-free timestamp; NULL when invalid."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"
    y, mo, d, h, mi, s = _fields(text, pattern, 1, 2, 3, 4, 5, 6)
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


# Characters JSON allows around a value.
JSON_WHITESPACE = " \t\n\r"


def _json_trim(text: Column) -> Column:
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def starts_json_array(text: Column) -> Column:
    """True when already-validated JSON text is an array (first non-blank character)."""
    return _json_trim(text).startswith("[")


def starts_json_object(text: Column) -> Column:
    return _json_trim(text).startswith("{")


def _sealed(text: Column) -> tuple[Column, Column]:
    """``text`` as the first of two array elements, and the second: a number that follows from ``text``.

    Spark's JSON parsers stop after the first complete value. Text that closes the array itself, or holds several
    values, can't also end in its own hash, so only one whole value gives exactly these two elements.
    """
    seal = F.xxhash64(text)
    return F.concat(F.lit("["), text, F.lit(","), seal.cast("string"), F.lit("]")), seal


def only_json_value(text: Column) -> Column:
    """The text of the one JSON value that ``text`` holds, repeated keys allowed; NULL for anything else."""
    sealed, seal = _sealed(text)
    elements = F.from_json(sealed, "array<string>")
    return F.when((F.size(elements) == 2) & (F.get(elements, 1) == seal.cast("string")), F.get(elements, 0))


def parse_json_strict(text: Column) -> Column:
    """``try_parse_json`` that also rejects anything behind the first value."""
    sealed, seal = _sealed(text)
    elements = F.try_variant_get(F.try_parse_json(sealed), "$", "array<variant>")
    whole = (F.size(elements) == 2) & (F.try_variant_get(F.get(elements, 1), "$", "long") == seal)
    return F.when(whole, F.get(elements, 0))
