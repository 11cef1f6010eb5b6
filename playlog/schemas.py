"""Declared schemas of the raw objects and of the stored tables.

Raw JSON is always parsed with one of these schemas, never inferred, so a scan
reads only the fields the jobs use and every run sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Envelope of a landed play batch object: {"items": [...]}, items newest first.
PLAY_ITEM = T.StructType([
    T.StructField("played_at", T.StringType()),
    T.StructField("track", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("artists", T.ArrayType(T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
        ]))),
        T.StructField("album", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
        ])),
    ])),
])

PLAY_BATCH = T.StructType([T.StructField("items", T.ArrayType(PLAY_ITEM))])

# A track lookup document, as the catalog serves it.
TRACK_DOC = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("total_tracks", T.IntegerType()),
    ])),
    T.StructField("artists", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ]))),
    T.StructField("duration_ms", T.IntegerType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("preview_url", T.StringType()),
    T.StructField("external_urls", T.StructType([T.StructField("web", T.StringType())])),
    T.StructField("is_local", T.BooleanType()),
    T.StructField("disc_number", T.IntegerType()),
    T.StructField("track_number", T.IntegerType()),
])

# History export: a JSON array of flat records whose keys vary by dialect.  A
# map keeps "key absent" apart from "key present with null", and variant values
# keep each value's JSON type (a boolean apart from the string "true").
EXPORT_RECORDS = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


RECENT_PLAYS = _schema(
    ("listener_id", T.LongType()),
    ("played_at", T.TimestampType()),
    ("track_name", T.StringType()),
    ("artist_name", T.StringType()),
    ("album_name", T.StringType()),
    ("track_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("album_id", T.StringType()),
    ("duration_ms", T.IntegerType()),
)

HISTORICAL_PLAYS = _schema(
    ("listener_id", T.LongType()),
    ("played_at", T.TimestampType()),
    ("track_name", T.StringType()),
    ("artist_name", T.StringType()),
    ("album_name", T.StringType()),
    ("track_id", T.StringType()),
    ("skipped", T.BooleanType()),
)

ALL_PLAYS = _schema(*[(f.name, f.dataType) for f in HISTORICAL_PLAYS.fields],
                    ("source", T.StringType()))

TRACKS = _schema(
    ("track_id", T.StringType()),
    ("name", T.StringType()),
    ("album_id", T.StringType()),
    ("album_name", T.StringType()),
    ("album_release_date", T.StringType()),
    ("album_total_tracks", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_name", T.StringType()),
    ("duration_ms", T.IntegerType()),
    ("explicit", T.BooleanType()),
    ("popularity", T.IntegerType()),
    ("preview_url", T.StringType()),
    ("track_url", T.StringType()),
    ("is_local", T.BooleanType()),
    ("disc_number", T.IntegerType()),
    ("track_number", T.IntegerType()),
)

ALL_TRACKS = _schema(*[(f.name, f.dataType) for f in TRACKS.fields],
                     ("last_updated", T.TimestampType()))

# A listing of raw objects with their bodies, as an object store returns it.
OBJECTS = _schema(
    ("object_key", T.StringType()),
    ("listener_id", T.LongType()),
    ("last_modified", T.TimestampType()),
    ("body", T.StringType()),
)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
