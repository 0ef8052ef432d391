"""JSON column helpers on top of Spark's VARIANT type.

Documents are parsed once with ``try_parse_json`` and members are read with
``try_variant_get`` guarded by the member's JSON kind, so a member of the
wrong kind reads as NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_blank(text: Column) -> Column:
    """Empty or white-space-only text."""
    return text.rlike(r"^\s*$")


def looks_like_object(text: Column) -> Column:
    """Text whose first non-blank character opens a JSON object."""
    return text.rlike(r"^\s*\{")


def json_object(text: Column) -> Column:
    """VARIANT of text that parses as a JSON object, else NULL."""
    return F.when(looks_like_object(text), F.try_parse_json(text))


def member_kind(v: Column, path: str) -> Column:
    """Upper-case kind name of a member: STRING, BIGINT, ARRAY<...>, ..."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def member_string(v: Column, path: str) -> Column:
    """A string member; NULL when missing, null or not a string."""
    return F.when(member_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def member_number(v: Column, path: str, sql_type: str) -> Column:
    """A numeric member; numeric text converts, other kinds give NULL."""
    kind = member_kind(v, path)
    ok = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL") | (kind == "STRING")
    return F.when(ok, F.try_variant_get(v, path, sql_type))


def member_array(v: Column, path: str, element_type: str = "string") -> Column:
    """An array member with typed elements; NULL when missing or not an array."""
    kind = member_kind(v, path)
    return F.when(kind.startswith("ARRAY"),
                  F.try_variant_get(v, path, f"array<{element_type}>"))


def strip_item_nulls(payload: Column, items_key: str = "items") -> Column:
    """Payload JSON with null members removed from each element of ``items``.

    Elements that are not objects stay as they are.  One level deep only: nested objects and arrays keep their nulls, and the
    other top-level members are unchanged.  Expects a JSON object that has an
    ``items`` array.
    """
    v = F.try_parse_json(payload)
    top = F.try_variant_get(v, "$", "map<string,variant>")
    others = F.map_filter(top, lambda k, _: k != items_key)
    items = F.try_variant_get(v, f"$.{items_key}", "array<variant>")

    def clean(item: Column) -> Column:
        members = F.map_filter(F.try_variant_get(item, "$", "map<string,variant>"), lambda _, m: ~F.is_variant_null(m))
        return F.when(F.schema_of_variant(item).startswith("OBJECT"), F.to_variant_object(members)).otherwise(item)

    cleaned = F.transform(items, clean)
    return F.to_json(F.map_concat(
        others, F.create_map(F.lit(items_key), F.to_variant_object(cleaned))))
