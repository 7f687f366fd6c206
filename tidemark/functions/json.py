"""Typed access to the JSON ``props`` of clickstream events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _object_text(c) -> Column:
    """True when the text is one JSON object and nothing else; keys may repeat.

    Wrapped in brackets, it must parse as an array of exactly one object. The parser
    otherwise stops after the first value and ignores what follows. Members are read
    but not kept, and the text is parsed once.
    """
    bare = F.trim(_col(c), F.lit(" \t\r\n"))
    parsed = F.from_json(F.concat(F.lit("["), bare, F.lit("]")), "array<struct<>>",
                         {"allowSingleQuotes": "false"})
    # The text starts with a brace, so the only value is an object.
    return (F.startswith(bare, F.lit("{")) & F.endswith(bare, F.lit("}"))
            & F.coalesce(F.size(parsed) == 1, F.lit(False)))


def parse_props(c="props") -> Column:
    """The props text as a VARIANT, null unless it is one complete JSON object.

    Of members that share a key, the first counts.
    """
    # Spark's parser refuses repeated keys, so such objects are rebuilt from their members.
    members = F.get(F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<map<string,variant>>"), F.lit(0))
    first = F.map_from_entries(F.transform(F.array_distinct(F.map_keys(members)),
                                           lambda k: F.struct(k, F.element_at(members, k))))
    return F.when(_object_text(c), F.coalesce(F.try_parse_json(_col(c)), F.to_variant_object(first)))


def is_json_object(c="props") -> Column:
    """True when the text parses as a JSON object, false when it doesn't, null for null."""
    return F.when(_col(c).isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(_object_text(c), F.lit(False)))


def _member_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_string(v: Column, path: str) -> Column:
    """A string member of a parsed object; null when missing or of another JSON type."""
    return F.when(_member_type(v, path) == F.lit("STRING"), F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """An integer member of a parsed object; null when missing or of another JSON type."""
    return F.when(_member_type(v, path) == F.lit("BIGINT"), F.try_variant_get(v, path, "bigint"))


def json_number(v: Column, path: str) -> Column:
    """A numeric member of a parsed object as a double; null when missing or of another JSON type."""
    return F.when(_member_type(v, path).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(v, path, "double"))
