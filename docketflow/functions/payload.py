"""Typed access to JSON payloads held as Spark variants.

Payload text is parsed once into a ``VARIANT``; fields are then read by
path.  Paths and key names are case-sensitive.  A field that is absent and
a field holding JSON null both read as SQL NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    """Variant for JSON text; null when the text is not JSON.

    Spark's parser ignores what follows a value.  So the text is parsed as the
    first element of an array that ends in the text's own hash: only if the
    hash comes second is the whole text one value.
    """
    end = F.xxhash64(text).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == end, F.variant_get(both, "$[0]", "variant"))


def kind(value: Column) -> Column:
    """Type name of a variant ('OBJECT<…>', 'STRING', 'BIGINT', 'VOID', …)."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    # Only an object can be read as a struct.  One without fields is enough, and the types inside need not be named.
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def node(value: Column, path: str) -> Column:
    return F.variant_get(value, path, "variant")


def is_string(value: Column, path: str) -> Column:
    return F.coalesce(kind(node(value, path)) == "STRING", F.lit(False))


def is_integer(value: Column, path: str) -> Column:
    return F.coalesce(kind(node(value, path)) == "BIGINT", F.lit(False))


def text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, path, "string")


def first_text(value: Column, paths: Sequence[str]) -> Column:
    """Text of the first path that is present and not null."""
    return F.coalesce(*[text_at(value, p) for p in paths])


def first_float(value: Column, paths: Sequence[str]) -> Column:
    return F.coalesce(*[F.try_variant_get(value, p, "float") for p in paths])


def nonempty_string(value: Column, path: str) -> Column:
    """True when the field is a JSON string other than ''."""
    return is_string(value, path) & (F.coalesce(text_at(value, path), F.lit("")) != "")


def object_keys(value: Column, path: str = "$") -> Column:
    """Keys of the object at ``path`` as an array; null when it is no object."""
    return F.map_keys(F.try_variant_get(value, path, "map<string,variant>"))
