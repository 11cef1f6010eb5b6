"""Spark jobs against the DuckDB reference SQL, on the small and the odd tables."""

import pytest

import oracle
from playlog.plans import enrichment, feed, loads, reference_sql as R, sync, timeline

CASES = {
    "all_plays": (timeline.run_all_plays, R.ALL_PLAYS_SQL),
    "check_all_plays": (timeline.run_check_all_plays, R.CHECK_ALL_PLAYS_SQL),
    "union_sources": (timeline.run_union_sources, R.UNION_SOURCES_SQL),
    "require_artist": (timeline.run_require_artist, R.REQUIRE_ARTIST_SQL),
    "timeline_duplicates": (timeline.run_timeline_duplicates, R.TIMELINE_DUPLICATES_SQL),
    "source_overlap_report": (timeline.run_source_overlap_report, R.SOURCE_OVERLAP_REPORT_SQL),
    "write_clustered": (timeline.run_write_clustered, R.WRITE_CLUSTERED_SQL),
    "merge_new_plays": (timeline.run_merge_new_plays, R.MERGE_NEW_PLAYS_SQL),
    "track_play_counts": (timeline.run_track_play_counts, R.TRACK_PLAY_COUNTS_SQL),
    "listener_track_play_counts": (timeline.run_listener_track_play_counts, R.LISTENER_TRACK_PLAY_COUNTS_SQL),
    "lookup_priority": (timeline.run_lookup_priority, R.LOOKUP_PRIORITY_SQL),
    "daily_play_counts": (timeline.run_daily_play_counts, R.DAILY_PLAY_COUNTS_SQL),
    "listening_sessions": (timeline.run_listening_sessions, R.LISTENING_SESSIONS_SQL),
    "track_dimension_history": (loads.run_track_dimension_history, R.TRACK_DIMENSION_HISTORY_SQL),
    "plays_without_doubles": (timeline.run_plays_without_doubles, R.PLAYS_WITHOUT_DOUBLES_SQL),
    "yearly_artist_chart": (timeline.run_yearly_artist_chart, R.YEARLY_ARTIST_CHART_SQL),
    "timeline_with_tracks": (timeline.run_timeline_with_tracks, R.TIMELINE_WITH_TRACKS_SQL),
    "load_recent_plays": (loads.run_load_recent_plays, R.LOAD_RECENT_PLAYS_SQL),
    "load_history": (loads.run_load_history, R.LOAD_HISTORY_SQL),
    "load_tracks": (loads.run_load_tracks, R.LOAD_TRACKS_SQL),
    "reject_play_items": (loads.run_reject_play_items, R.REJECT_PLAY_ITEMS_SQL),
    "reject_history_records": (loads.run_reject_history_records, R.REJECT_HISTORY_RECORDS_SQL),
    "reject_track_docs": (loads.run_reject_track_docs, R.REJECT_TRACK_DOCS_SQL),
    "read_play_batches": (loads.run_read_play_batches, R.READ_PLAY_BATCHES_SQL),
    "read_track_docs": (loads.run_read_track_docs, R.READ_TRACK_DOCS_SQL),
    "read_history_export": (loads.run_read_history_export, R.READ_HISTORY_EXPORT_SQL),
    "flatten_plays": (loads.run_flatten_plays, R.FLATTEN_PLAYS_SQL),
    "flatten_tracks": (loads.run_flatten_tracks, R.FLATTEN_TRACKS_SQL),
    "normalize_history": (loads.run_normalize_history, R.NORMALIZE_HISTORY_SQL),
    "load_report": (loads.run_load_report, R.LOAD_REPORT_SQL),
    "insert_new_tracks": (loads.run_insert_new_tracks, R.INSERT_NEW_TRACKS_SQL),
    "list_landed_ids": (enrichment.run_list_landed_ids, R.LIST_LANDED_IDS_SQL),
    "pending_tracks": (enrichment.run_pending_tracks, R.PENDING_TRACKS_SQL),
    "enrich_tracks_found": (enrichment.run_enrich_tracks_found, R.ENRICH_TRACKS_FOUND_SQL),
    "enrich_tracks_missed": (enrichment.run_enrich_tracks_missed, R.ENRICH_TRACKS_MISSED_SQL),
    "run_enrichment": (enrichment.run_enrichment_once, R.RUN_ENRICHMENT_SQL),
    "run_enrichment_restart": (enrichment.run_enrichment_restart, R.RUN_ENRICHMENT_RESTART_SQL),
    "write_track_docs": (enrichment.run_write_track_docs, R.WRITE_TRACK_DOCS_SQL),
    "extract_since": (feed.run_extract_since, R.EXTRACT_SINCE_SQL),
    "advance_cursor": (feed.run_advance_cursor, R.ADVANCE_CURSOR_SQL),
    "latest_page": (feed.run_latest_page, R.LATEST_PAGE_SQL),
    "missed_late_plays": (feed.run_missed_late_plays, R.MISSED_LATE_PLAYS_SQL),
    "sync_health": (feed.run_sync_health, R.SYNC_HEALTH_SQL),
    "sync_recent_plays": (sync.run_sync_recent_plays, R.SYNC_RECENT_PLAYS_SQL),
    "sync_recent_plays_restart": (sync.run_sync_recent_plays_restart, R.SYNC_RECENT_PLAYS_RESTART_SQL),
    "write_play_batch": (sync.run_write_play_batch, R.WRITE_PLAY_BATCH_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    folder = oracle.tables_dir(scale)
    runner, sql = CASES[name]
    expected_cols, expected = oracle.duck_rows(oracle.duck(folder), sql)
    cols, got = oracle.spark_rows(runner(spark, folder))
    assert cols == expected_cols
    assert got == expected, oracle.diff(expected, got)


def test_lookup_priority_is_returned_in_rank_order(spark):
    rows = timeline.run_lookup_priority(spark, oracle.tables_dir("sf0.001")).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
