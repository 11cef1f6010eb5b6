"""Field-level expressions over parsed raw records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_present(m: Column, *keys: str, default: str | None = "", value=None) -> Column:
    """Value of the first key present in map ``m``, even when that value is null.

    Presence, not value, decides: a key holding JSON null gives NULL and stops
    the search.  With no key present the result is ``default``.  ``value``
    converts a map value (for example a variant to its text).
    """
    convert = value or (lambda c: c)
    expr = F.lit(default)
    for key in reversed(keys):
        expr = F.when(F.map_contains_key(m, F.lit(key)), convert(m[key])).otherwise(expr)
    return F.when(m.isNotNull(), expr).otherwise(F.lit(default))


def json_text(v: Column) -> Column:
    """A parsed JSON value as text: a string as itself, numbers and booleans as JSON, null as NULL."""
    return F.try_variant_get(v, "$", "string")


def json_boolean(v: Column) -> Column:
    """A parsed JSON value as a boolean when it is JSON true or false; NULL for anything else."""
    as_json = F.to_json(v)
    return F.when(as_json == "true", F.lit(True)).when(as_json == "false", F.lit(False))


def uri_to_id(c: Column) -> Column:
    """Track id from a track uri ``<scheme>:<kind>:<id>``.

    NULL, empty and colon-free values pass unchanged; a value with exactly one
    colon has no id and gives NULL; longer uris give their third token.
    """
    parts = F.split(c, ":", -1)
    return (F.when(c.isNull() | ~c.contains(":"), c)
             .when(F.size(parts) == 2, F.lit(None).cast("string"))
             .otherwise(F.get(parts, 2)))


def primary_artist(artists: Column) -> Column:
    """First element of an artists array; NULL for a NULL or empty array."""
    return F.get(artists, 0)


def id_from_object_name(key: Column) -> Column:
    """The text between the first and the second ``_`` of an object name."""
    return F.split_part(key, F.lit("_"), F.lit(2))


def name_matches(key: Column, prefix: str = "", suffix: str = "") -> Column:
    """Case-sensitive test that an object name starts with ``prefix`` and ends with ``suffix``."""
    return key.startswith(prefix) & key.endswith(suffix)


def record_text(record: Column) -> Column:
    """An open record with every value as text (strings as themselves, other values as JSON)."""
    return F.transform_values(record, lambda _, v: json_text(v))
