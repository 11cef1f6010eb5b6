"""Resumable streaming ingest of landed play batch objects into the recent-plays table.

The landings of a zone are read as a file stream, oldest first.  Each
micro-batch is classified exactly as the batch load does it; loaded rows are
appended to the target and rejects to the quarantine, each under a folder of
the micro-batch id.  A micro-batch that is retried after a failure rewrites
its own folder, and the checkpoint records which files were handled, so
every object reaches the target exactly once, late backfill objects included.
An object landed again under the same key, as a repeated sync does, is known by
its key and skipped.  The keys are the stream's state, kept by Spark in the
checkpoint, so a micro-batch only touches the keys that it brings.  Merging the
zone's objects adds no landing, so it adds nothing here either.
Nothing else is deduplicated here; the timeline absorbs repeats.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators.loads import RECENT_COLUMNS, classify_recent_plays
from playlog.schemas import OBJECTS, RECENT_PLAYS
from playlog.sinks.landing import KEY, landed_files

BATCH = "micro_batch"


def _write_micro_batch(target: str, quarantine: str):
    def write(objects: DataFrame, batch_id: int) -> None:
        part = f"{BATCH}={batch_id}"
        classified = classify_recent_plays(objects).persist(StorageLevel.DISK_ONLY)
        try:
            (classified.where(F.col("reason").isNull()).select(*RECENT_COLUMNS)
                       .write.mode("overwrite").parquet(f"{target}/{part}"))
            (classified.where(F.col("reason").isNotNull()).select("object_key", "pos", "reason")
                       .write.mode("overwrite").parquet(f"{quarantine}/{part}"))
        finally:
            classified.unpersist()
    return write


def ingest_plays_stream(spark: SparkSession, landing: str, target: str, quarantine: str,
                        checkpoint: str, files_per_batch: int = 100,
                        every: str | None = None):
    """Handle every object landed in the zone ``landing`` since the last run.

    By default the stream handles what is there and stops; run it again later
    (same ``checkpoint``) to pick up newer objects only, or use a new
    checkpoint and an empty target to replay everything.  With ``every`` (for
    example ``"5 minutes"``) it keeps running with that trigger interval and
    the running query is returned instead.
    """
    stream = (spark.readStream.schema(OBJECTS)
              .option("maxFileAge", "36500d")  # files copied in late with old times count too
              .option("maxFilesPerTrigger", files_per_batch).parquet(landed_files(landing)))
    writer = (stream.select(*[f.name for f in OBJECTS.fields]).dropDuplicates([KEY]).writeStream
              .foreachBatch(_write_micro_batch(target, quarantine))
              .option("checkpointLocation", checkpoint))
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested recent-plays rows (an empty table before the first micro-batch)."""
    try:
        return spark.read.parquet(target).select(*RECENT_COLUMNS)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], RECENT_PLAYS)

