"""Projections of nested play items and track documents onto flat table columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions import parse_feed_ts, primary_artist
from playlog.schemas import TRACKS, column_names


def play_columns(played_at_text: Column, track: Column) -> list[Column]:
    """The eight recent-plays columns after ``listener_id``, from an item's parts.

    Only the first artist is kept; an empty artist list gives NULL artist fields.
    """
    artist = primary_artist(track.getField("artists"))
    album = track.getField("album")
    return [
        parse_feed_ts(played_at_text).alias("played_at"),
        track.getField("name").alias("track_name"),
        artist.getField("name").alias("artist_name"),
        album.getField("name").alias("album_name"),
        track.getField("id").alias("track_id"),
        artist.getField("id").alias("artist_id"),
        album.getField("id").alias("album_id"),
        track.getField("duration_ms").cast("int").alias("duration_ms"),
    ]


def flatten_plays(feed: DataFrame) -> DataFrame:
    """Feed play items (``listener_id, played_at`` text, ``track`` struct) as recent-plays rows.

    Every input row gives one output row; ``played_at`` is NULL when its text
    does not parse.
    """
    return feed.select(F.col("listener_id"), *play_columns(F.col("played_at"), F.col("track")))


def track_columns(doc: Column | None = None) -> list[Column]:
    """The sixteen track-dimension columns from a track document struct.

    With ``doc`` None the document's fields are read as top-level columns (a
    catalog table).  A NULL album or artist list gives NULL fields.
    """
    def field(name: str) -> Column:
        return doc.getField(name) if doc is not None else F.col(name)

    album = field("album")
    artist = primary_artist(field("artists"))
    cols = [
        field("id").alias("track_id"),
        field("name").alias("name"),
        album.getField("id").alias("album_id"),
        album.getField("name").alias("album_name"),
        album.getField("release_date").alias("album_release_date"),
        album.getField("total_tracks").alias("album_total_tracks"),
        artist.getField("id").alias("artist_id"),
        artist.getField("name").alias("artist_name"),
        field("duration_ms").alias("duration_ms"),
        field("explicit").alias("explicit"),
        field("popularity").alias("popularity"),
        field("preview_url").alias("preview_url"),
        field("external_urls").getField("web").alias("track_url"),
        field("is_local").alias("is_local"),
        field("disc_number").alias("disc_number"),
        field("track_number").alias("track_number"),
    ]
    types = {f.name: f.dataType for f in TRACKS.fields}
    return [c.cast(types[n]).alias(n) for c, n in zip(cols, column_names(TRACKS))]


def flatten_tracks(catalog: DataFrame) -> DataFrame:
    """Catalog track documents as flat track-dimension rows."""
    return catalog.select(*track_columns())
