"""Names of landed objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.functions.timestamps import utc_stamp


def play_batch_key(listener_id: Column, since: Column, until: Column) -> Column:
    """``plays/l<listener>/plays_<since>_<until>.json`` with UTC stamps.

    Both ends of the synced range are in the name, so two syncs never share a
    name unless they covered the same range.
    """
    return F.concat(F.lit("plays/l"), listener_id.cast("string"), F.lit("/plays_"),
                    utc_stamp(since), F.lit("_"), utc_stamp(until), F.lit(".json"))


def track_doc_key(requested_id: Column, fetched_at: Column) -> Column:
    """``track_<requested id>_<fetch stamp>.json``."""
    return F.concat(F.lit("track_"), requested_id, F.lit("_"), utc_stamp(fetched_at),
                    F.lit(".json"))
