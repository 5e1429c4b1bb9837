"""Accessors for fields of an event's ``record``, a VARIANT.

They return null whenever the field is absent, JSON null, or of another JSON type than
the one asked for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_literal(variant: Column, path: str) -> Column:
    """The field at ``path`` re-encoded as JSON text (e.g. ``"a\\nb"`` for a string)."""
    return F.to_json(F.try_variant_get(variant, path, "variant"))


def string_field(variant: Column, path: str) -> Column:
    """The field at ``path`` when it is a JSON string, else null."""
    encoded = json_literal(variant, path)
    return F.when(encoded.startswith('"'), F.try_variant_get(variant, path, "string"))


def string_literal_field(variant: Column, path: str) -> Column:
    """The JSON string literal at ``path`` (quotes and escapes kept), else null."""
    encoded = json_literal(variant, path)
    return F.when(encoded.startswith('"'), encoded)


def is_object(variant: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.to_json(variant).startswith("{")


def string_array_field(variant: Column, path: str) -> Column:
    """The field at ``path`` as an array of strings when it is a JSON array, else null.

    Non-string elements become null elements.
    """
    elements = F.try_variant_get(variant, path, "array<variant>")
    return F.transform(elements, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")))
