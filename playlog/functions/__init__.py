"""Column expressions used across the jobs.  All are native Spark expressions,
so they run inside whole-stage code generation with no Python on the hot path."""

from playlog.functions.timestamps import (
    EPOCH_MS_MAX, EPOCH_MS_MIN, from_epoch_ms, parse_export_ts, parse_feed_ts,
    parse_utc_stamp, to_epoch_ms, utc_day, utc_stamp,
)
from playlog.functions.records import (
    first_present, id_from_object_name, json_boolean, json_text, name_matches, primary_artist,
    record_text, uri_to_id,
)
from playlog.functions.names import play_batch_key, track_doc_key
from playlog.functions.json import encode_json, payload_bytes

__all__ = [
    "EPOCH_MS_MAX", "EPOCH_MS_MIN", "encode_json", "first_present", "from_epoch_ms",
    "id_from_object_name", "json_boolean", "json_text", "name_matches", "parse_export_ts", "parse_feed_ts", "parse_utc_stamp",
    "payload_bytes", "play_batch_key", "primary_artist", "record_text", "to_epoch_ms", "track_doc_key",
    "uri_to_id", "utc_day", "utc_stamp",
]
