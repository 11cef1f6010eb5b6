"""JSON encoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write null fields as ``null`` instead of dropping the key.
KEEP_NULLS = {"ignoreNullFields": "false"}


def encode_json(c: Column) -> Column:
    return F.to_json(c, KEEP_NULLS)


def payload_bytes(c: Column) -> Column:
    """UTF-8 size of a value serialised as JSON with its null fields."""
    return F.octet_length(encode_json(c))
