"""Cleaning JSON text by the options of a JSON file format, at every depth.

Spark has no function that rewrites a JSON value of unknown depth, so the value is parsed and written again in
Python, a batch of rows at a time. Numbers keep their text, so none loses a digit.
"""

from __future__ import annotations

import json
from json.encoder import encode_basestring, encode_basestring_ascii

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\r"
NULL_TOKENS = ("", "null")


class Number(str):
    """A JSON number as it was written."""


def _not_json(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _written(value: object) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join([f"{_quoted(name)}:{_written(item)}" for name, item in value.items()]) + "}"
    if isinstance(value, list):
        return "[" + ",".join([_written(item) for item in value]) + "]"
    return _quoted(value) if isinstance(value, str) else json.dumps(value)


def _quoted(text: str) -> str:
    # Escaped halves of a surrogate pair are valid JSON, but have no UTF-8 form.
    return encode_basestring(text) if text.isascii() or text.isprintable() else encode_basestring_ascii(text)


class Cleaner:
    """Parses and rewrites one JSON text; see ``clean_json``."""

    def __init__(self, trim: bool, null_tokens: tuple[str, ...], only_objects: bool):
        self.trim, self.null_tokens, self.only_objects = trim, null_tokens, only_objects
        self.decoder = json.JSONDecoder(object_pairs_hook=self._members, parse_int=Number, parse_float=Number,
                                        parse_constant=_not_json)

    def _value(self, value: object) -> object:
        if type(value) is str:
            value = value.strip(SPACE) if self.trim else value
            return None if value in self.null_tokens else value
        return [self._value(item) for item in value] if isinstance(value, list) else value

    def _members(self, pairs: list[tuple[str, object]]) -> dict[str, object]:
        if len(dict(pairs)) < len(pairs):
            raise ValueError("a member name is repeated")
        cleaned = ((name, self._value(value)) for name, value in pairs)
        return {name: value for name, value in cleaned if value is not None}

    def clean(self, text: str | None) -> str | None:
        if text is None:
            return None
        try:
            value = self.decoder.decode(text)
            return _written(self._value(value)) if isinstance(value, dict) or not self.only_objects else None
        except (ValueError, RecursionError):
            return None


def clean_json(text: Column, trim: bool = True, null_tokens: tuple[str, ...] = NULL_TOKENS,
               only_objects: bool = False) -> Column:
    """The JSON value in ``text``, cleaned at every depth; NULL if ``text`` isn't exactly one valid value.

    In this order: characters that aren't valid UTF-8 become U+FFFD; with ``trim``, text values lose white space
    at both ends; text values among ``null_tokens`` become null; object members that are null go. Nulls in arrays
    stay, and so do empty objects and arrays. An object that repeats a member name makes the whole text invalid,
    as does nesting of several hundred levels, which Spark's own JSON functions limit too. With ``only_objects``,
    other values give NULL.
    """
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(Cleaner(trim, null_tokens, only_objects).clean, na_action="ignore")

    return cleaned(F.make_valid_utf8(text))


def without_null_members(text: Column) -> Column:
    """Valid JSON ``text`` without object members that are null; only rows that may hold one reach Python."""
    return F.coalesce(clean_json(F.when(text.contains(":null"), text), trim=False, null_tokens=()), text)
