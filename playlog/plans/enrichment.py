"""Track enrichment: count plays, find ids not fetched yet, look them up, land the documents.

Lookups are a join against the catalog, so every pending id is looked up
exactly once no matter how many names it was played under, and a miss simply
has no match: it lands nothing and stays pending for the next run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import encode_json, track_doc_key
from playlog.operators import tracks
from playlog.plans.common import SNAPSHOT_TIME, raw_inputs
from playlog.plans.timeline import _timeline
from playlog.session import scratch_dir
from playlog.sources import document_details, list_landed_ids, named_documents, read_or_empty

#: Landed track documents: the object and its requested id and fetch time.
LANDED_DOCS = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("requested_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def catalog_documents(catalog: DataFrame, ids: DataFrame, fetched_at: datetime) -> DataFrame:
    """Catalog rows of ``ids`` as landed documents (``LANDED_DOCS``), bodies in JSON with nulls."""
    at = F.lit(fetched_at).cast("timestamp")
    docs = catalog.join(ids.select(F.col("track_id").alias("id")), "id", "left_semi")
    body = encode_json(F.struct(*[F.col(c) for c in catalog.columns]))
    return docs.select(track_doc_key(F.col("id"), at).alias("object_key"),
                       F.col("id").alias("requested_id"), at.alias("fetched_at"),
                       at.alias("last_modified"), body.alias("body"))


def write_track_docs(docs: DataFrame, path: str, restart: bool = False) -> None:
    """Append landed documents to the zone at ``path``; with ``restart`` replace all first."""
    docs.select(*[f.name for f in LANDED_DOCS.fields]).write.mode(
        "overwrite" if restart else "append").parquet(path)


def read_landed_docs(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the zone at ``path``; none before the first landing."""
    return read_or_empty(spark, path, LANDED_DOCS)


def run_enrichment(timeline: DataFrame, landed: DataFrame | None, catalog: DataFrame, landing: str,
                   fetched_at: datetime, restart: bool = False) -> DataFrame:
    """Rank played tracks, look up those not landed yet, land what the catalog has.

    ``landed`` is the listing of documents landed so far (ignored on restart).
    ``catalog`` is a catalog table; for a service that answers single calls see
    :func:`playlog.plans.lookups.enrich_by_service`.
    Returns one row per pending id: ``track_id, found, priority``.
    """
    counts = tracks.track_play_counts(timeline)
    if restart or landed is None:
        pending = counts
    else:
        pending = tracks.pending_tracks(counts, list_landed_ids(landed))
    plan = tracks.lookup_plan(pending, catalog)
    found_ids = plan.where(F.col("found")).select("track_id")
    write_track_docs(catalog_documents(catalog, found_ids, fetched_at), landing, restart)
    return plan


def landed_listing(spark: SparkSession, table: DataFrame, landing: str) -> DataFrame:
    """Names of all landed documents: the given listing plus the landing zone."""
    zone = read_landed_docs(spark, landing).select("object_key", "requested_id")
    return table.select("object_key", F.lit(None).cast("string").alias("requested_id")).unionByName(zone)


# Runners over a folder of raw tables ------------------------------------------

def run_list_landed_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return list_landed_ids(raw_inputs(spark, tables_dir)["track_docs"])


def _pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    counts = tracks.track_play_counts(_timeline(spark, tables_dir))
    return tracks.pending_tracks(counts, list_landed_ids(t["track_docs"]))


def run_pending_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pending(spark, tables_dir)


def run_enrich_tracks_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    found, _ = tracks.enrich_tracks(_pending(spark, tables_dir),
                                    raw_inputs(spark, tables_dir)["track_catalog"])
    return found


def run_enrich_tracks_missed(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, missed = tracks.enrich_tracks(_pending(spark, tables_dir),
                                     raw_inputs(spark, tables_dir)["track_catalog"])
    return missed


def _run_enrichment(spark: SparkSession, tables_dir: str, restart: bool) -> DataFrame:
    t = raw_inputs(spark, tables_dir)
    landing = scratch_dir(spark, "track-docs")
    write_track_docs(named_documents(t["track_docs"]), landing)  # a restart discards these
    plan = run_enrichment(_timeline(spark, tables_dir), t["track_docs"], t["track_catalog"],
                          landing, SNAPSHOT_TIME, restart)
    return plan


def run_enrichment_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One enrichment run over the landed documents of the tables."""
    return _run_enrichment(spark, tables_dir, restart=False)


def run_enrichment_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A restarted enrichment: landed documents are discarded and every played id is looked up."""
    return _run_enrichment(spark, tables_dir, restart=True)


def run_write_track_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the found documents of one run beside the earlier ones and read the whole set back."""
    t = raw_inputs(spark, tables_dir)
    landing = scratch_dir(spark, "track-docs")
    write_track_docs(named_documents(t["track_docs"]), landing)
    found, _ = tracks.enrich_tracks(_pending(spark, tables_dir), t["track_catalog"])
    write_track_docs(catalog_documents(t["track_catalog"], found, SNAPSHOT_TIME), landing)
    return document_details(read_landed_docs(spark, landing))
