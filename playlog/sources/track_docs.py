"""Landed track lookup documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.sources.tables import spread_objects
from pyspark.sql import types as T

from playlog.functions import id_from_object_name, parse_utc_stamp
from playlog.schemas import TRACK_DOC

_CORRUPT = "_corrupt"
_DOC_WITH_CORRUPT = T.StructType(TRACK_DOC.fields + [T.StructField(_CORRUPT, T.StringType())])
_STAMP_AFTER_ID = r"^track_[^_]*_([0-9]{8}_[0-9]{6})(\.[^/]*)?$"


def track_doc_objects(docs: DataFrame) -> DataFrame:
    """Objects named ``track_*`` (case-sensitive, any extension)."""
    return docs.where(F.col("object_key").startswith("track_"))


def _doc_reason(body, doc) -> F.Column:
    """'document' when the body is not a JSON object, 'artists' when it has no artist."""
    is_object = F.ltrim(body, F.lit(" \t\r\n")).startswith("{") & (
        doc.getField(_CORRUPT).isNull()
        | F.from_json(body, "map<string,string>").isNotNull())
    return (F.when(~is_object, F.lit("document"))
             .when(F.coalesce(F.size(doc.getField("artists")), F.lit(-1)) <= 0, F.lit("artists")))


def read_track_docs(docs: DataFrame) -> DataFrame:
    """One row per ``track_*`` object with the parsed document and its name fields.

    ``requested_id`` and ``fetched_at`` come from the object name
    ``track_<id>_<yyyyMMdd_HHmmss>.<ext>``; ``reason`` is NULL for a usable
    document, else why it cannot be flattened; ``valid`` is ``reason IS NULL``.
    """
    key, body = F.col("object_key"), F.col("body")
    doc = F.from_json(body, _DOC_WITH_CORRUPT, {"columnNameOfCorruptRecord": _CORRUPT})
    out = (spread_objects(track_doc_objects(docs), "object_key")
           .withColumn("doc", doc)
           .withColumn("reason", _doc_reason(body, F.col("doc")))
           .select(
               "object_key", "last_modified",
               id_from_object_name(key).alias("requested_id"),
               parse_utc_stamp(F.regexp_extract(key, _STAMP_AFTER_ID, 1)).alias("fetched_at"),
               F.col("reason").isNull().alias("valid"),
               F.when(F.col("reason").isNull(), F.col("doc.id")).alias("body_id"),
               "reason",
               F.col("doc").dropFields(_CORRUPT).alias("doc"),
           ))
    return out


def named_documents(docs: DataFrame) -> DataFrame:
    """``track_*`` objects with the requested id and fetch time that their names tell."""
    key = F.col("object_key")
    return track_doc_objects(docs).select(
        key, id_from_object_name(key).alias("requested_id"),
        parse_utc_stamp(F.regexp_extract(key, _STAMP_AFTER_ID, 1)).alias("fetched_at"), "last_modified", "body")


def document_details(docs: DataFrame) -> DataFrame:
    """What landed documents say of their tracks; NULLs where a body is not a JSON object."""
    body = F.col("body")
    parsed = docs.withColumn("doc", F.from_json(body, _DOC_WITH_CORRUPT, {"columnNameOfCorruptRecord": _CORRUPT}))
    unreadable = F.coalesce(_doc_reason(body, F.col("doc")) == "document", F.lit(False))
    doc = F.when(~unreadable, F.col("doc"))
    return parsed.select("requested_id", "fetched_at", doc["id"].alias("track_id"), doc["name"].alias("name"),
                         doc["popularity"].alias("popularity"), doc["album"]["release_date"].alias("album_release_date"))


def list_landed_ids(docs: DataFrame) -> DataFrame:
    """Distinct track ids already fetched, from object names alone.

    Only the name columns are read, so bodies are pruned from the scan.  A
    listing that also stores the requested id as a column (documents landed
    by this library) uses it where present, which keeps ids containing ``_``
    whole; other rows fall back to the object name.
    """
    from_name = id_from_object_name(F.col("object_key"))
    if "requested_id" in docs.columns:
        ids = track_doc_objects(docs.select("object_key", "requested_id")).select(
            F.coalesce(F.col("requested_id"), from_name).alias("track_id"))
    else:
        ids = track_doc_objects(docs.select("object_key")).select(from_name.alias("track_id"))
    return ids.distinct()
