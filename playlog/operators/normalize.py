"""Normalisation of history export records of both dialects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.functions import first_present, json_boolean, json_text, parse_export_ts, uri_to_id

# Export field names, older dialect first, then the extended dialect.
TRACK_NAME_KEYS = ("trackName", "master_metadata_track_name")
ARTIST_NAME_KEYS = ("artistName", "master_metadata_album_artist_name")
ALBUM_NAME_KEYS = ("albumName", "master_metadata_album_album_name")
TRACK_URI_KEYS = ("trackId", "track_uri")


def history_columns(record: Column) -> list[Column]:
    """The six historical-plays columns after ``listener_id`` from one open record.

    ``record`` maps each key present to its JSON value (a variant).  Each field
    takes the value of the first key present, even a null value, else ''.
    ``skipped`` is a JSON true or false, else NULL; ``played_at`` is NULL when
    ``ts`` is unusable.
    """
    return [
        parse_export_ts(json_text(record.getItem("ts"))).alias("played_at"),
        first_present(record, *TRACK_NAME_KEYS, value=json_text).alias("track_name"),
        first_present(record, *ARTIST_NAME_KEYS, value=json_text).alias("artist_name"),
        first_present(record, *ALBUM_NAME_KEYS, value=json_text).alias("album_name"),
        uri_to_id(first_present(record, *TRACK_URI_KEYS, value=json_text)).alias("track_id"),
        json_boolean(record.getItem("skipped")).alias("skipped"),
    ]


def history_reject_reason(record: Column) -> Column:
    """'ts_missing' when ``ts`` is absent or null, 'ts_bad' when it does not parse."""
    ts = json_text(record.getItem("ts"))
    return (F.when(ts.isNull(), F.lit("ts_missing"))
             .when(parse_export_ts(ts).isNull(), F.lit("ts_bad")))
