"""playlog: listening-history ELT as PySpark DataFrame jobs.

The package turns raw play feeds, landed play batch objects, account history
exports and track lookup documents into a deduplicated play timeline and a
track dimension.  Every transform is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans the work and it runs the
same way on a laptop and on a large cluster.

Sub-packages:

* ``functions``  - column expressions (timestamps, ids, object names, JSON).
* ``sources``    - readers of raw objects: play batches, history exports,
                   track documents, and folders of landed objects.
* ``operators``  - flatten, normalise, deduplicate, count, join, report.
* ``sinks``      - table writers: full refresh, append, clustered, landing.
* ``plans``      - end-to-end jobs (sync, loads, timeline, enrichment).
* ``streaming``  - Structured Streaming ingest and sync.
"""

from playlog.session import configure, scratch_dir

__all__ = ["configure", "scratch_dir"]
