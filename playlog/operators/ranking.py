"""Row numbers over large ordered data, computed in parallel.

A window without ``partitionBy`` sends every row to one task.  Here the rows are
range-partitioned instead, numbered inside each partition, and moved by the number
of rows in the earlier partitions.  That table has one row per partition, so it is
always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.session import ensure_checkpoint_dir

_PID = "_part"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition here


def row_numbers(df: DataFrame, out: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order``, over the whole DataFrame.

    Rows are range-partitioned and sorted; ``monotonically_increasing_id``
    then holds each row's partition and its place inside it.  The per-partition
    counts (one row per partition) give each partition's offset.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
             .withColumn("_id", F.monotonically_increasing_id())
             .checkpoint(eager=True))
    part = F.shiftright(F.col("_id"), _LOCAL_BITS)
    local = F.col("_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ids.groupBy(part.alias(_PID)).agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    return (ids.withColumn(_PID, part).join(F.broadcast(offsets), _PID)
               .withColumn(out, F.col("_offset") + local + 1)
               .drop(_PID, "_offset", "_id"))
