"""Feed sync as a stream: land every feed play once, as soon as it becomes visible.

A feed play becomes visible by arriving in the source folder.  Each micro-batch
lands one raw batch object per listener, named after the stream and the
micro-batch id, so a retried micro-batch replaces its own objects instead of
adding copies, and a new checkpoint never replaces the objects of an older one.
The checkpoint makes a restart continue after the last handled rows.  Unlike the
cursor sync, nothing is filtered by a cursor or a time, so late plays older than
earlier ones are landed too.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlog.functions import encode_json, parse_feed_ts, to_epoch_ms
from playlog.operators.cursor import feed_item
from playlog.plans.sync import envelope
from playlog.sinks import land_objects


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream of this checkpoint when it first ran."""
    lines = spark.read.text(f"{checkpoint}/metadata").collect()
    return json.loads("".join(row.value for row in lines))["id"]


def _land_micro_batch(landing: str, checkpoint: str):
    def land(rows: DataFrame, batch_id: int) -> None:
        name = f"/plays_stream_{_stream_id(rows.sparkSession, checkpoint)}-{batch_id:09d}.json"
        played_ms = F.coalesce(to_epoch_ms(parse_feed_ts(F.col("played_at"))), F.lit(-1))
        objects = (rows.groupBy("listener_id")
                   .agg(envelope(encode_json(feed_item()), played_ms).alias("body"),
                        F.max("available_at").alias("last_modified"))
                   .select(F.concat(F.lit("plays/l"), F.col("listener_id").cast("string"),
                                    F.lit(name)).alias("object_key"),
                           "listener_id", "last_modified", "body"))
        land_objects(objects, landing)
    return land


def stream_feed_to_batches(spark: SparkSession, source: str, schema: T.StructType, landing: str,
                           checkpoint: str, rows_per_batch_files: int = 100) -> None:
    """Land every feed row that arrived under ``source`` since the last run, then stop.

    Micro-batches are bounded by ``rows_per_batch_files`` input files, which
    bounds every landed object.
    """
    stream = (spark.readStream.schema(schema)
              .option("maxFileAge", "36500d")  # files copied in late with old times count too
              .option("maxFilesPerTrigger", rows_per_batch_files).parquet(source))
    query = (stream.writeStream.foreachBatch(_land_micro_batch(landing, checkpoint))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
