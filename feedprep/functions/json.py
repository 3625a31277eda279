"""Cutting the JSON payload out of a log line and reading typed fields from it.

A line is free text (time, level, thread) followed by one JSON object. The
payload starts at the first ``{``; anything after the object's closing brace
is ignored. The payload is parsed once into a ``VARIANT`` and every field is
read from that value, checking its JSON type so that, for example, the
string ``"5"`` is never mistaken for the integer 5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

#: Options with which ``from_json`` accepts the same texts as :func:`parse`.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_brace(line: Column) -> Column:
    """True when the line holds a ``{`` anywhere (lines without one are noise)."""
    return F.instr(line, "{") > 0


def from_brace(line: Column) -> Column:
    """Text from the first ``{`` to the end of the line."""
    return F.substring(line, F.instr(line, "{"), 1 << 30)


def payload(line: Column) -> Column:
    """Text from the first ``{`` to the end of the line, outer white space removed."""
    return F.regexp_replace(F.regexp_replace(from_brace(line), r"^\s+", ""), r"\s+$", "")


def parse(text: Column) -> Column:
    """The first complete JSON value of ``text`` as a VARIANT, null if malformed.

    Text after the value is ignored. Use :func:`is_object` to require an object.
    """
    return F.try_parse_json(text)


def is_object(value: Column) -> Column:
    """True when a parsed VARIANT is a JSON object; false for null or other types."""
    return F.coalesce(F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), F.lit(False))


def parses(text: Column) -> Column:
    """True when ``text`` starts with one complete, well-formed JSON object."""
    return is_object(parse(text))


def field(value: Column, path: str) -> Column:
    """The VARIANT at ``path`` (``$.a.b``); SQL null when absent, variant null for JSON null."""
    return F.variant_get(value, path, "variant")


def present(value: Column, path: str) -> Column:
    """True when the key at ``path`` exists, even if it holds JSON null."""
    return field(value, path).isNotNull()


def kind(value: Column, path: str) -> Column:
    """JSON type name of a scalar at ``path``: BIGINT, STRING, DOUBLE, DECIMAL(p,s), BOOLEAN, VOID."""
    return F.schema_of_variant(field(value, path))


def json_long(value: Column, path: str) -> Column:
    """A JSON integer that fits 64 bits; null for any other type, fractions included."""
    return F.when(kind(value, path) == "BIGINT", F.variant_get(value, path, "bigint"))


def json_string(value: Column, path: str) -> Column:
    """A JSON string, byte for byte; null for any other type."""
    return F.when(kind(value, path) == "STRING", F.variant_get(value, path, "string"))


def id_value(value: Column, path: str) -> Column:
    """An id: a JSON integer, or a string of decimal digits (leading zeros allowed).

    Digit strings are cast straight to ``bigint`` so ids above 2^53 keep every
    digit; a string that overflows 64 bits, a fraction or other text gives null.
    """
    text = json_string(value, path)
    from_text = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))
    return F.coalesce(json_long(value, path), from_text)


def number_value(value: Column, path: str) -> Column:
    """A JSON number of any form, or a string that is a decimal number and nothing else, as a double; else null."""
    k = kind(value, path)
    numeric = k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")
    text = F.when(k == "STRING", F.variant_get(value, path, "string"))
    return F.when(numeric, F.variant_get(value, path, "double")).otherwise(
        F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    )


def json_double(value: Column, path: str) -> Column:
    """A JSON number of any form as a double; null for any other type, text included."""
    return F.when(kind(value, path) != "STRING", number_value(value, path))
