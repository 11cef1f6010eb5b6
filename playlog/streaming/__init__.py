"""Structured Streaming jobs: resumable ingest of landed batches and feed sync as a stream."""

from playlog.streaming.ingest import ingest_plays_stream
from playlog.streaming.feed import stream_feed_to_batches

__all__ = ["ingest_plays_stream", "stream_feed_to_batches"]
