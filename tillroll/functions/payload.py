"""Expressions that read a sale message payload.

A payload is one JSON object per order line. Spark's parser rewrites numbers
(``12.10`` becomes ``12.1``), so bare numbers are turned into marked strings
before parsing; ``as_written`` takes the marks off again. It also stops after
the first JSON value, so the payload is parsed as the first of two elements of
an array: only a payload that is exactly one value leaves the second in place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillroll.schemas import EVENT_KEYS

JSON_OPTIONS = {"allowSingleQuotes": "false"}

# Marks a bare number; a Unicode noncharacter, which interchanged text never holds.
MARK = "\ufffe"
# The feed also sends bare NaN and infinities, which count as numbers.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|NaN|[+-]?Infinity"
# Strings and anything else before a number, from where the last match ended.
# Possessive throughout: long strings cost neither backtracking nor stack.
_BEFORE = r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9+\-NI])*+)'
_BARE_NUMBER = rf"{_BEFORE}({_NUMBER})(?=\s*+[,}}\]])"
# A marked number as a member of its own, or inside an object or list.
_MARKED = rf'^{MARK}({_NUMBER})\z|"{MARK}({_NUMBER})"'
NON_FINITE = [MARK + text for text in ("NaN", "Infinity", "+Infinity", "-Infinity")]


# The 17 event keys as text fields, plus the member of the closing element.
_END = "_end"
EVENT_STRUCT = StructType([StructField(key, StringType()) for key in [*EVENT_KEYS, _END]])


def payload_text(value: Column) -> Column:
    """The message bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def marked_numbers(text: Column) -> Column:
    """JSON text with each bare number as a string that starts with ``MARK``."""
    return F.regexp_replace(text, _BARE_NUMBER, f'$1"{MARK}$2"')


def _beside_end(marked: Column) -> Column:
    return F.concat(F.lit("["), marked, F.lit(f',{{"{_END}":"{_END}"}}]'))


def only_object(parsed: Column) -> Column:
    """The first of the parsed elements when the payload is exactly one JSON object, else null."""
    return F.when((F.size(parsed) == 2) & (parsed[1][_END] == _END), parsed[0])


def payload_members(marked: Column) -> Column:
    """The top-level members of one JSON object as a map, null when the text is anything else."""
    return only_object(F.from_json(_beside_end(marked), "array<map<string,string>>", JSON_OPTIONS))


def object_keys(marked: Column) -> Column:
    """The top-level keys of a payload known to be one JSON object; parses it once."""
    return F.map_keys(F.from_json(marked, "map<string,string>", JSON_OPTIONS))


def payload_struct(marked: Column) -> Column:
    """The parsed payload for ``only_object``: the 17 event members as texts.

    Members other than the 17 are skipped by the parser, however large.
    A missing member and a JSON null both read null here; ``payload_members``
    tells them apart when it matters.
    """
    return F.from_json(_beside_end(marked), ArrayType(EVENT_STRUCT), JSON_OPTIONS)


def as_written(raw: Column) -> Column:
    """A member's text: a string's content, or any other value as written in the payload."""
    return F.when(raw.contains(MARK), F.regexp_replace(raw, _MARKED, "$1$2")).otherwise(raw)


def as_text(raw: Column) -> Column:
    """A member as a text column value: a bare NaN (or infinity) there becomes null."""
    return F.when(~raw.isin(NON_FINITE), as_written(raw))


# A decimal number as text: optional sign, digits with an optional point, an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
