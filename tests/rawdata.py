"""Small hand-built raw objects with odd rows.  All names, ids and times are made up for the tests."""

import json
from datetime import datetime

from playlog.schemas import OBJECTS


def item(played_at, tid="t1", name="One", artists=(("a1", "Lead"), ("a2", "Guest")),
         album=("b1", "First"), duration=180000, track=True):
    if not track:
        return {"played_at": played_at, "track": None}
    return {"played_at": played_at,
            "track": {"id": tid, "name": name, "duration_ms": duration,
                      "artists": [{"id": i, "name": n} for i, n in artists],
                      "album": {"id": album[0], "name": album[1]}},
            "context": None}


def batch_objects(spark, objects):
    """objects: list of (key, listener, body_text)."""
    rows = [(k, l, datetime(2024, 5, 1), b) for k, l, b in objects]
    return spark.createDataFrame(rows, OBJECTS)


def envelope(*items):
    return json.dumps({"items": list(items)})


def export_files(spark, files):
    """files: list of (file_name, listener, body_text)."""
    rows = [(f, l, datetime(2024, 10, 1), b) for f, l, b in files]
    return spark.createDataFrame(
        rows, "file_name string, listener_id bigint, last_modified timestamp, body string")


def track_docs(spark, docs):
    """docs: list of (object_key, body_text)."""
    rows = [(k, datetime(2024, 5, 1), b) for k, b in docs]
    return spark.createDataFrame(rows, "object_key string, last_modified timestamp, body string")


def track_doc(tid, name="One", popularity=40, artists=(("a1", "Lead"),), album=True):
    return json.dumps({
        "id": tid, "name": name,
        "album": {"id": "b1", "name": "First", "release_date": "1999", "total_tracks": 10} if album else None,
        "artists": [{"id": i, "name": n} for i, n in artists],
        "duration_ms": 180000, "explicit": False, "popularity": popularity, "preview_url": None,
        "external_urls": {"web": f"https://example.test/{tid}"}, "is_local": False,
        "disc_number": 1, "track_number": 3})
