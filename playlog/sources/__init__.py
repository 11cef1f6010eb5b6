"""Readers of raw landed objects.

An object listing is a DataFrame with one row per object: its key, owner,
upload time and body text, which is what an object store listing with bodies
gives.  Readers select objects by name, parse bodies with declared schemas
and keep broken objects visible instead of failing the job.
"""

from playlog.sources.play_batches import play_batch_objects, read_play_batches
from playlog.sources.history_export import (
    history_export_files, parse_history_files, read_history_export,
)
from playlog.sources.track_docs import (
    document_details, list_landed_ids, named_documents, read_track_docs, track_doc_objects,
)
from playlog.sources.tables import read_or_empty, read_table, read_tables
from playlog.sources.files import read_object_files

__all__ = [
    "document_details", "history_export_files", "list_landed_ids", "named_documents", "parse_history_files", "play_batch_objects",
    "read_history_export", "read_object_files", "read_or_empty", "read_play_batches", "read_table", "read_tables",
    "read_track_docs", "track_doc_objects",
]
