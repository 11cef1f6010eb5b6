"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each constant states what one query returns, in plain SQL over the raw tables
registered as views under their own names (``play_batches``,
``export_files``, ``feed_items``, ``track_docs``, ``track_catalog``,
``sync_cursors``).  The tests run these in DuckDB and compare the rows with
the Spark jobs, so the two are independent statements of the same rules.
Timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

# Snapshot time of the tables: 2025-01-17T20:00:00Z.
_NOW_TZ = "TIMESTAMPTZ '2025-01-17 20:00:00+00'"
_NOW_MS = "1737144000000"

# ISO feed time (0-6 fraction digits, Z) to TIMESTAMP, NULL when it does not parse.
_FEED_TS = """(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?Z')
   THEN try_strptime(substr({s}, 1, 19), '%Y-%m-%dT%H:%M:%S')
        + to_microseconds(CAST(rpad(regexp_extract({s}, '[.]([0-9]+)Z$', 1), 6, '0') AS BIGINT)) END)"""

# Export ts: whole-second ISO (unpadded fields allowed), else integer epoch ms in years 1-9999.
_EXPORT_TS = """coalesce(
   CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}Z')
        THEN try_strptime({s}, '%Y-%m-%dT%H:%M:%SZ') END,
   CASE WHEN regexp_full_match({s}, '\\s*[+-]?[0-9]{{1,19}}\\s*')
         AND TRY_CAST(trim({s}) AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(TRY_CAST(trim({s}) AS BIGINT)) END)"""


def _feed_ts(expr: str) -> str:
    return _FEED_TS.format(s=expr)


def _export_ts(expr: str) -> str:
    return _EXPORT_TS.format(s=expr)


# Play batch objects and their items, each item classified ---------------------
PLAY_ITEMS_CTE = f"""
batch_objects AS (
  SELECT object_key, listener_id, body,
         coalesce(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       THEN json_type(body, '$.items') = 'ARRAY' END, false) AS valid
  FROM play_batches WHERE suffix(object_key, '.json')
),
batch_items AS (
  SELECT object_key, listener_id,
         unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos,
         unnest(json_extract(body, '$.items[*]')) AS item
  FROM batch_objects WHERE valid
),
item_rows AS (
  SELECT object_key, CAST(pos AS INTEGER) AS pos, CAST(listener_id AS BIGINT) AS listener_id,
         CASE WHEN json_type(item, '$.track') IS DISTINCT FROM 'OBJECT' THEN 'track'
              WHEN coalesce(json_array_length(item, '$.track.artists'), 0) = 0 THEN 'artists'
              WHEN {_feed_ts("json_extract_string(item, '$.played_at')")} IS NULL THEN 'played_at'
         END AS reason,
         {_feed_ts("json_extract_string(item, '$.played_at')")} AS played_at,
         json_extract_string(item, '$.track.name') AS track_name,
         json_extract_string(item, '$.track.artists[0].name') AS artist_name,
         json_extract_string(item, '$.track.album.name') AS album_name,
         json_extract_string(item, '$.track.id') AS track_id,
         json_extract_string(item, '$.track.artists[0].id') AS artist_id,
         json_extract_string(item, '$.track.album.id') AS album_id,
         TRY_CAST(json_extract(item, '$.track.duration_ms') AS INTEGER) AS duration_ms
  FROM batch_items
),
recent_rows AS (
  SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, artist_id,
         album_id, duration_ms
  FROM item_rows WHERE reason IS NULL
)"""

# History export files and their records, each record classified -----------------
HISTORY_RECORDS_CTE = f"""
export_sel AS (
  SELECT file_name, listener_id, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS readable
  FROM export_files WHERE regexp_full_match(file_name, 'history/l[0-9]+/[^/]+[.]json')
),
export_records AS (
  SELECT file_name, listener_id,
         unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos,
         unnest(json_extract(body, '$[*]')) AS rec
  FROM export_sel WHERE readable
),
export_fields AS (
  SELECT file_name, CAST(pos AS INTEGER) AS pos, CAST(listener_id AS BIGINT) AS listener_id,
         json_extract_string(rec, '$.ts') AS ts,
         CASE WHEN json_exists(rec, '$.trackName') THEN json_extract_string(rec, '$.trackName')
              WHEN json_exists(rec, '$.master_metadata_track_name') THEN json_extract_string(rec, '$.master_metadata_track_name')
              ELSE '' END AS track_name,
         CASE WHEN json_exists(rec, '$.artistName') THEN json_extract_string(rec, '$.artistName')
              WHEN json_exists(rec, '$.master_metadata_album_artist_name') THEN json_extract_string(rec, '$.master_metadata_album_artist_name')
              ELSE '' END AS artist_name,
         CASE WHEN json_exists(rec, '$.albumName') THEN json_extract_string(rec, '$.albumName')
              WHEN json_exists(rec, '$.master_metadata_album_album_name') THEN json_extract_string(rec, '$.master_metadata_album_album_name')
              ELSE '' END AS album_name,
         CASE WHEN json_exists(rec, '$.trackId') THEN json_extract_string(rec, '$.trackId')
              WHEN json_exists(rec, '$.track_uri') THEN json_extract_string(rec, '$.track_uri')
              ELSE '' END AS uri,
         CASE WHEN json_type(rec, '$.skipped') = 'BOOLEAN' THEN CAST(json_extract(rec, '$.skipped') AS BOOLEAN) END AS skipped
  FROM export_records
),
history_all AS (
  SELECT file_name, pos, listener_id,
         {_export_ts("ts")} AS played_at,
         CASE WHEN ts IS NULL THEN 'ts_missing' WHEN {_export_ts("ts")} IS NULL THEN 'ts_bad' END AS reason,
         track_name, artist_name, album_name,
         CASE WHEN uri IS NULL OR strpos(uri, ':') = 0 THEN uri
              WHEN len(string_split(uri, ':')) = 2 THEN NULL
              ELSE string_split(uri, ':')[3] END AS track_id,
         skipped
  FROM export_fields
),
history_rows AS (
  SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, skipped
  FROM history_all WHERE reason IS NULL
)"""

TIMELINE_CTE = f"""{PLAY_ITEMS_CTE},{HISTORY_RECORDS_CTE},
stacked AS (
  SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, skipped,
         'historical' AS source
  FROM history_rows WHERE artist_name IS NOT NULL
  UNION ALL
  SELECT listener_id, played_at, track_name, artist_name, album_name, track_id,
         CAST(NULL AS BOOLEAN), 'current'
  FROM recent_rows
),
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY listener_id, played_at
      ORDER BY CASE source WHEN 'historical' THEN 0 ELSE 1 END,
               track_id ASC NULLS LAST, track_name ASC NULLS LAST, artist_name ASC NULLS LAST,
               album_name ASC NULLS LAST, skipped ASC NULLS LAST) AS rn
  FROM stacked
),
timeline AS (
  SELECT listener_id, played_at, track_name, artist_name, album_name, track_id, skipped, source
  FROM ranked WHERE rn = 1
)"""

_TIMELINE_COLS = "listener_id, played_at, track_name, artist_name, album_name, track_id, skipped, source"
_RECENT_COLS = ("listener_id, played_at, track_name, artist_name, album_name, track_id, artist_id, "
                "album_id, duration_ms")

ALL_PLAYS_SQL = f"WITH {TIMELINE_CTE} SELECT {_TIMELINE_COLS} FROM timeline ORDER BY played_at DESC"

CHECK_ALL_PLAYS_SQL = f"""WITH {TIMELINE_CTE},
counts AS (
  SELECT 'played_at' AS column_name, count(*) FILTER (WHERE played_at IS NULL) AS failures FROM timeline
  UNION ALL SELECT 'track_name', count(*) FILTER (WHERE track_name IS NULL) FROM timeline
  UNION ALL SELECT 'artist_name', count(*) FILTER (WHERE artist_name IS NULL) FROM timeline
)
SELECT column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts"""

UNION_SOURCES_SQL = f"WITH {TIMELINE_CTE} SELECT {_TIMELINE_COLS} FROM stacked"

REQUIRE_ARTIST_SQL = f"""WITH {PLAY_ITEMS_CTE},{HISTORY_RECORDS_CTE}
SELECT * FROM history_rows WHERE artist_name IS NOT NULL"""

TIMELINE_DUPLICATES_SQL = f"""WITH {TIMELINE_CTE}
SELECT r.listener_id, r.played_at, r.source, r.track_id, r.track_name, t.source AS winner_source
FROM ranked r JOIN timeline t USING (listener_id, played_at) WHERE r.rn > 1"""

SOURCE_OVERLAP_REPORT_SQL = f"""WITH {TIMELINE_CTE},
inst AS (
  SELECT listener_id, played_at,
         bool_or(source = 'historical') AS h, bool_or(source = 'current') AS c
  FROM stacked GROUP BY listener_id, played_at
)
SELECT listener_id,
       CAST(count(*) FILTER (WHERE h) AS BIGINT) AS historical_instants,
       CAST(count(*) FILTER (WHERE c) AS BIGINT) AS current_instants,
       CAST(count(*) FILTER (WHERE h AND c) AS BIGINT) AS both_instants,
       CAST(count(*) AS BIGINT) AS timeline_rows
FROM inst GROUP BY listener_id"""

WRITE_CLUSTERED_SQL = f"WITH {TIMELINE_CTE} SELECT {_TIMELINE_COLS} FROM timeline"

MERGE_NEW_PLAYS_SQL = WRITE_CLUSTERED_SQL

TRACK_PLAY_COUNTS_SQL = f"""WITH {TIMELINE_CTE}
SELECT track_id, track_name, CAST(count(*) AS BIGINT) AS play_count
FROM timeline WHERE track_id IS NOT NULL GROUP BY track_id, track_name"""

LISTENER_TRACK_PLAY_COUNTS_SQL = f"""WITH {TIMELINE_CTE}
SELECT listener_id, track_id, track_name, CAST(count(*) AS BIGINT) AS play_count
FROM timeline WHERE track_id IS NOT NULL GROUP BY listener_id, track_id, track_name"""

LOOKUP_PRIORITY_SQL = f"""WITH {TIMELINE_CTE},
counts AS (
  SELECT track_id, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM timeline WHERE track_id IS NOT NULL GROUP BY track_id, track_name
)
SELECT track_id, track_name, play_count,
       CAST(row_number() OVER (ORDER BY play_count DESC, track_id ASC, track_name ASC NULLS LAST) AS BIGINT) AS rank
FROM counts ORDER BY rank"""

DAILY_PLAY_COUNTS_SQL = f"""WITH {TIMELINE_CTE}
SELECT listener_id, CAST(played_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS skipped_plays,
       CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
FROM timeline GROUP BY listener_id, CAST(played_at AS DATE)"""

# Track documents -----------------------------------------------------------------
TRACK_DOCS_CTE = """
docs AS (
  SELECT object_key, body,
         split_part(object_key, '_', 2) AS requested_id,
         CASE WHEN regexp_full_match(object_key, 'track_[^_]*_[0-9]{8}_[0-9]{6}([.][^/]*)?')
              THEN try_strptime(regexp_extract(object_key, '^track_[^_]*_([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S') END AS fetched_at,
         CASE WHEN NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'document'
              WHEN coalesce(json_array_length(body, '$.artists'), 0) = 0 THEN 'artists' END AS reason
  FROM track_docs WHERE prefix(object_key, 'track_')
),
doc_rows AS (
  SELECT object_key, d.last_modified, reason,
         json_extract_string(d.body, '$.id') AS track_id,
         json_extract_string(d.body, '$.name') AS name,
         json_extract_string(d.body, '$.album.id') AS album_id,
         json_extract_string(d.body, '$.album.name') AS album_name,
         json_extract_string(d.body, '$.album.release_date') AS album_release_date,
         TRY_CAST(json_extract(d.body, '$.album.total_tracks') AS INTEGER) AS album_total_tracks,
         json_extract_string(d.body, '$.artists[0].id') AS artist_id,
         json_extract_string(d.body, '$.artists[0].name') AS artist_name,
         TRY_CAST(json_extract(d.body, '$.duration_ms') AS INTEGER) AS duration_ms,
         TRY_CAST(json_extract(d.body, '$.explicit') AS BOOLEAN) AS explicit,
         TRY_CAST(json_extract(d.body, '$.popularity') AS INTEGER) AS popularity,
         json_extract_string(d.body, '$.preview_url') AS preview_url,
         json_extract_string(d.body, '$.external_urls.web') AS track_url,
         TRY_CAST(json_extract(d.body, '$.is_local') AS BOOLEAN) AS is_local,
         TRY_CAST(json_extract(d.body, '$.disc_number') AS INTEGER) AS disc_number,
         TRY_CAST(json_extract(d.body, '$.track_number') AS INTEGER) AS track_number
  FROM track_docs d JOIN docs USING (object_key)
)"""

_TRACK_COLS = ("track_id, name, album_id, album_name, album_release_date, album_total_tracks, "
               "artist_id, artist_name, duration_ms, explicit, popularity, preview_url, track_url, "
               "is_local, disc_number, track_number")

# Load time used for stamped dimension rows: the snapshot time.
_LOAD_AT = "TIMESTAMP '2025-01-17 20:00:00'"


def _first_docs(where: str) -> str:
    return f"""(SELECT {_TRACK_COLS}, {_LOAD_AT} AS last_updated FROM (
      SELECT *, row_number() OVER (PARTITION BY track_id, CASE WHEN track_id IS NULL THEN object_key END
                                   ORDER BY object_key) AS rn
      FROM doc_rows WHERE reason IS NULL AND {where}) WHERE rn = 1)"""


LOAD_TRACKS_SQL = f"WITH {TRACK_DOCS_CTE} SELECT * FROM {_first_docs('true')}"

READ_TRACK_DOCS_SQL = f"""WITH {TRACK_DOCS_CTE}
SELECT d.object_key, d.requested_id, d.fetched_at, d.reason IS NULL AS valid,
       CASE WHEN d.reason IS NULL THEN json_extract_string(d.body, '$.id') END AS body_id
FROM docs d"""

REJECT_TRACK_DOCS_SQL = f"WITH {TRACK_DOCS_CTE} SELECT object_key, reason FROM docs WHERE reason IS NOT NULL"

INSERT_NEW_TRACKS_SQL = f"""WITH {TRACK_DOCS_CTE},
existing AS {_first_docs("last_modified < TIMESTAMPTZ '2024-08-01 00:00:00+00'")},
incoming AS {_first_docs("last_modified >= TIMESTAMPTZ '2024-08-01 00:00:00+00'")}
SELECT * FROM existing
UNION ALL
SELECT * FROM incoming i
WHERE i.track_id IS NULL OR NOT EXISTS (SELECT 1 FROM existing e WHERE e.track_id = i.track_id)"""

LIST_LANDED_IDS_SQL = """SELECT DISTINCT split_part(object_key, '_', 2) AS track_id
FROM track_docs WHERE prefix(object_key, 'track_')"""

FLATTEN_TRACKS_SQL = """SELECT id AS track_id, name, album.id AS album_id, album.name AS album_name,
       album.release_date AS album_release_date, album.total_tracks AS album_total_tracks,
       artists[1].id AS artist_id, artists[1].name AS artist_name, duration_ms, explicit,
       popularity, preview_url, external_urls.web AS track_url, is_local, disc_number, track_number
FROM track_catalog"""

_PENDING_CTE = f"""{TIMELINE_CTE},
counts AS (
  SELECT track_id, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM timeline WHERE track_id IS NOT NULL GROUP BY track_id, track_name
),
landed AS ({LIST_LANDED_IDS_SQL}),
pending AS (SELECT * FROM counts c WHERE NOT EXISTS (SELECT 1 FROM landed l WHERE l.track_id = c.track_id))"""

PENDING_TRACKS_SQL = f"WITH {_PENDING_CTE} SELECT * FROM pending"

ENRICH_TRACKS_FOUND_SQL = f"""WITH {_PENDING_CTE},
flat AS ({FLATTEN_TRACKS_SQL})
SELECT * FROM flat WHERE track_id IN (SELECT track_id FROM pending)"""

ENRICH_TRACKS_MISSED_SQL = f"""WITH {_PENDING_CTE}
SELECT DISTINCT track_id FROM pending WHERE track_id NOT IN (SELECT id FROM track_catalog)"""


def _lookup_plan(pending: str) -> str:
    return f"""SELECT track_id, track_id IN (SELECT id FROM track_catalog) AS found,
       CAST(row_number() OVER (ORDER BY max(play_count) DESC, track_id ASC) AS INTEGER) AS priority
FROM {pending} GROUP BY track_id"""


RUN_ENRICHMENT_SQL = f"WITH {_PENDING_CTE} {_lookup_plan('pending')}"

RUN_ENRICHMENT_RESTART_SQL = f"WITH {_PENDING_CTE} {_lookup_plan('counts')}"

WRITE_TRACK_DOCS_SQL = f"""WITH {_PENDING_CTE},{TRACK_DOCS_CTE}
SELECT requested_id, fetched_at,
       CASE WHEN reason IS DISTINCT FROM 'document' THEN json_extract_string(body, '$.id') END AS track_id,
       CASE WHEN reason IS DISTINCT FROM 'document' THEN json_extract_string(body, '$.name') END AS name,
       CASE WHEN reason IS DISTINCT FROM 'document' THEN TRY_CAST(json_extract(body, '$.popularity') AS INTEGER) END AS popularity,
       CASE WHEN reason IS DISTINCT FROM 'document' THEN json_extract_string(body, '$.album.release_date') END AS album_release_date
FROM docs
UNION ALL
SELECT id, TIMESTAMP '2025-01-17 20:00:00', id, name, popularity, album.release_date
FROM track_catalog WHERE id IN (SELECT track_id FROM pending)"""

TRACK_DIMENSION_HISTORY_SQL = f"""WITH {TRACK_DOCS_CTE}
SELECT object_key, track_id,
       CAST(row_number() OVER (PARTITION BY track_id, CASE WHEN track_id IS NULL THEN object_key END
                               ORDER BY fetched_at NULLS LAST, object_key) AS INTEGER) AS version,
       fetched_at, name, popularity
FROM docs JOIN doc_rows r USING (object_key) WHERE r.reason IS NULL"""

_WITHOUT_DOUBLES_CTE = f"""{TIMELINE_CTE},
single AS (
  SELECT {_TIMELINE_COLS} FROM timeline
  QUALIFY row_number() OVER (PARTITION BY listener_id, date_trunc('second', played_at), track_name, artist_name
                             ORDER BY source = 'current', played_at) = 1
)"""

PLAYS_WITHOUT_DOUBLES_SQL = f"WITH {_WITHOUT_DOUBLES_CTE} SELECT * FROM single"

YEARLY_ARTIST_CHART_SQL = f"""WITH {_WITHOUT_DOUBLES_CTE},
chart AS (
  SELECT listener_id, CAST(year(played_at) AS INTEGER) AS year, artist_name, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY listener_id, year(played_at) ORDER BY count(*) DESC, artist_name) AS INTEGER) AS rank
  FROM single WHERE artist_name IS NOT NULL GROUP BY listener_id, year(played_at), artist_name
)
SELECT c.*, p.rank AS previous_rank
FROM chart c LEFT JOIN chart p ON p.listener_id = c.listener_id AND p.artist_name = c.artist_name AND p.year = c.year - 1"""

TIMELINE_WITH_TRACKS_SQL = f"""WITH {TIMELINE_CTE},{TRACK_DOCS_CTE},
dim AS {_first_docs('true')}
SELECT t.listener_id, t.played_at, t.track_name, t.artist_name, t.album_name, t.track_id,
       t.skipped, t.source, d.popularity, d.duration_ms, d.explicit, d.album_release_date
FROM timeline t LEFT JOIN dim d ON d.track_id = t.track_id"""

# Loads ---------------------------------------------------------------------------
LOAD_RECENT_PLAYS_SQL = f"WITH {PLAY_ITEMS_CTE} SELECT * FROM recent_rows"

REJECT_PLAY_ITEMS_SQL = f"""WITH {PLAY_ITEMS_CTE}
SELECT object_key, CAST(NULL AS INTEGER) AS pos, 'object' AS reason FROM batch_objects WHERE NOT valid
UNION ALL
SELECT object_key, pos, reason FROM item_rows WHERE reason IS NOT NULL"""

READ_PLAY_BATCHES_SQL = f"""WITH {PLAY_ITEMS_CTE}
SELECT object_key, listener_id, valid,
       CASE WHEN valid THEN CAST(json_array_length(body, '$.items') AS INTEGER) END AS n_items
FROM batch_objects"""

LOAD_HISTORY_SQL = f"WITH {HISTORY_RECORDS_CTE} SELECT * FROM history_rows"

NORMALIZE_HISTORY_SQL = f"""WITH {HISTORY_RECORDS_CTE}
SELECT file_name, pos, listener_id, played_at, track_name, artist_name, album_name, track_id, skipped
FROM history_all"""

REJECT_HISTORY_RECORDS_SQL = f"""WITH {HISTORY_RECORDS_CTE}
SELECT file_name, CAST(NULL AS INTEGER) AS pos, 'file' AS reason FROM export_sel WHERE NOT readable
UNION ALL
SELECT file_name, pos, reason FROM history_all WHERE reason IS NOT NULL"""

LOAD_REPORT_SQL = f"""WITH {PLAY_ITEMS_CTE},{HISTORY_RECORDS_CTE}
SELECT 'batch' AS source, o.object_key AS object_name, o.valid AS readable,
       CAST(count(i.pos) FILTER (WHERE i.reason IS NULL) AS BIGINT) AS loaded,
       CAST(count(i.pos) FILTER (WHERE i.reason IS NOT NULL) AS BIGINT) AS rejected
FROM batch_objects o LEFT JOIN item_rows i USING (object_key) GROUP BY o.object_key, o.valid
UNION ALL
SELECT 'export', f.file_name, f.readable,
       CAST(count(h.pos) FILTER (WHERE h.reason IS NULL) AS BIGINT),
       CAST(count(h.pos) FILTER (WHERE h.reason IS NOT NULL) AS BIGINT)
FROM export_sel f LEFT JOIN history_all h USING (file_name) GROUP BY f.file_name, f.readable"""

# Feed and cursors ----------------------------------------------------------------
FEED_CTE = f"""
feed AS (
  SELECT f.*, {_feed_ts("f.played_at")} AS played_ts,
         epoch_ms({_feed_ts("f.played_at")}) AS played_ms
  FROM feed_items f WHERE f.available_at <= {_NOW_TZ}
),
flat_feed AS (
  SELECT listener_id, played_ts AS played_at, track.name AS track_name,
         track.artists[1].name AS artist_name, track.album.name AS album_name,
         track.id AS track_id, track.artists[1].id AS artist_id, track.album.id AS album_id,
         track.duration_ms AS duration_ms, played_ms, track
  FROM feed
)"""

FLATTEN_PLAYS_SQL = f"""SELECT listener_id, {_feed_ts("played_at")} AS played_at, track.name AS track_name,
       track.artists[1].name AS artist_name, track.album.name AS album_name, track.id AS track_id,
       track.artists[1].id AS artist_id, track.album.id AS album_id, track.duration_ms AS duration_ms
FROM feed_items"""


def _in_range(restart: bool) -> str:
    since = "c.start_ms" if restart else "coalesce(c.cursor_ms, c.start_ms)"
    return f"""in_range AS (
  SELECT f.*, {since} AS since_ms FROM flat_feed f JOIN sync_cursors c USING (listener_id)
  WHERE f.played_ms > {since} AND f.played_ms < {_NOW_MS}
)"""


EXTRACT_SINCE_SQL = f"""WITH {FEED_CTE}, {_in_range(False)}
SELECT {_RECENT_COLS} FROM in_range"""

ADVANCE_CURSOR_SQL = f"""WITH {FEED_CTE}, {_in_range(False)},
stats AS (SELECT listener_id, count(*) AS n, min(played_ms) AS lo, max(played_ms) AS hi
          FROM in_range GROUP BY listener_id)
SELECT c.listener_id, CAST(coalesce(s.n, 0) AS BIGINT) AS n_items, s.lo AS oldest_ms,
       s.hi AS newest_ms, coalesce(s.hi, c.cursor_ms) AS cursor_ms
FROM sync_cursors c LEFT JOIN stats s USING (listener_id)"""

LATEST_PAGE_SQL = f"""WITH {FEED_CTE},
before_cursor AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.listener_id
             ORDER BY f.played_at DESC, f.track_id ASC NULLS LAST, f.track_name ASC NULLS LAST) AS rank
  FROM flat_feed f JOIN sync_cursors c USING (listener_id)
  WHERE c.cursor_ms IS NOT NULL AND f.played_ms < c.cursor_ms
)
SELECT listener_id, CAST(rank AS INTEGER) AS rank, played_at, track_id, track_name
FROM before_cursor WHERE rank <= 50"""


def _sync_summary(restart: bool) -> str:
    return f"""WITH {FEED_CTE}, {_in_range(restart)}
SELECT listener_id, any_value(since_ms) AS since_ms, CAST(count(*) AS BIGINT) AS n_items,
       min(played_ms) AS oldest_ms, max(played_ms) AS cursor_ms,
       'plays/l' || CAST(listener_id AS VARCHAR) || '/plays_'
         || strftime(make_timestamp(any_value(since_ms) * 1000), '%Y%m%d_%H%M%S')
         || '_20250117_200000.json' AS batch_key
FROM in_range GROUP BY listener_id"""


SYNC_RECENT_PLAYS_SQL = _sync_summary(False)
SYNC_RECENT_PLAYS_RESTART_SQL = _sync_summary(True)

MISSED_LATE_PLAYS_SQL = f"""WITH {FEED_CTE},{PLAY_ITEMS_CTE}
SELECT f.listener_id, f.played_at, f.track_name, f.artist_name, f.album_name, f.track_id,
       f.artist_id, f.album_id, f.duration_ms
FROM flat_feed f JOIN sync_cursors c USING (listener_id)
WHERE c.cursor_ms IS NOT NULL AND f.played_ms <= c.cursor_ms
  AND NOT EXISTS (SELECT 1 FROM recent_rows r
                  WHERE r.listener_id = f.listener_id AND r.played_at = f.played_at
                    AND r.track_id IS NOT DISTINCT FROM f.track_id)"""

# Every visible feed row as a landed item reads back as, less the rows a load rejects.
LANDED_FEED_SQL = f"""WITH {FEED_CTE}
SELECT {_RECENT_COLS} FROM flat_feed
WHERE track IS NOT NULL AND coalesce(len(track.artists), 0) > 0 AND played_at IS NOT NULL"""

WRITE_PLAY_BATCH_SQL = LANDED_FEED_SQL

SYNC_HEALTH_SQL = f"""WITH {FEED_CTE},{PLAY_ITEMS_CTE}, {_in_range(False)},
pending AS (SELECT listener_id, count(*) AS n FROM in_range GROUP BY listener_id),
missed AS (
  SELECT f.listener_id, count(*) AS n
  FROM flat_feed f JOIN sync_cursors c USING (listener_id)
  WHERE c.cursor_ms IS NOT NULL AND f.played_ms <= c.cursor_ms
    AND NOT EXISTS (SELECT 1 FROM recent_rows r
                    WHERE r.listener_id = f.listener_id AND r.played_at = f.played_at
                      AND r.track_id IS NOT DISTINCT FROM f.track_id)
  GROUP BY f.listener_id
),
landed AS (SELECT listener_id, count(*) AS n FROM recent_rows GROUP BY listener_id)
SELECT c.listener_id, c.cursor_ms, {_NOW_MS} - c.cursor_ms AS cursor_age_ms,
       CAST(coalesce(p.n, 0) AS BIGINT) AS pending_plays,
       CAST(coalesce(m.n, 0) AS BIGINT) AS missed_late_plays,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_plays
FROM sync_cursors c LEFT JOIN pending p USING (listener_id) LEFT JOIN missed m USING (listener_id)
LEFT JOIN landed l USING (listener_id)"""

READ_HISTORY_EXPORT_SQL = f"""WITH {HISTORY_RECORDS_CTE}
SELECT file_name, CAST(pos AS INTEGER) AS pos, CAST(listener_id AS BIGINT) AS listener_id,
       map_from_entries(list_transform(map_entries(CAST(rec AS MAP(VARCHAR, JSON))),
           lambda e: struct_pack(key := e.key,
                            value := CASE json_type(e.value) WHEN 'VARCHAR' THEN e.value ->> '$'
                                                             WHEN 'NULL' THEN NULL
                                                             ELSE CAST(e.value AS VARCHAR) END))) AS record
FROM export_records"""

LISTENING_SESSIONS_SQL = f"""WITH {TIMELINE_CTE},
gaps AS (
  SELECT listener_id, played_at, track_id,
         CASE WHEN lag(played_at) OVER w IS NULL
                OR epoch_us(played_at) - epoch_us(lag(played_at) OVER w) > 30 * 60 * 1000000
              THEN 1 ELSE 0 END AS start
  FROM timeline WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)
),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY listener_id ORDER BY played_at
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM gaps
)
SELECT listener_id, CAST(session AS BIGINT) AS session, min(played_at) AS started_at,
       max(played_at) AS ended_at, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT track_id) AS BIGINT) AS distinct_tracks
FROM numbered GROUP BY listener_id, session"""
