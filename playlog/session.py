"""Session settings the jobs rely on, and where jobs keep their stored tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job needs.  Timestamps are UTC instants and object names carry
#: UTC stamps, so the session time zone must be UTC; adaptive execution
#: coalesces small shuffle partitions and splits skewed ones at run time.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` and return it."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _checkpoint_dir(spark: SparkSession) -> str | None:
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the tables of one job run.

    It lives under the shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir``, so stored tables survive lost executors.  Only
    when the session has none (a local session, as in tests) is a checkpoint
    folder created under the system temporary folder and set on the session.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a new temporary one.

    A cluster must name a shared folder, since its machines do not see each other's disks.
    """
    base = _checkpoint_dir(spark)
    if base is None:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playlog-checkpoints-"))
        base = _checkpoint_dir(spark)
    return base

