"""DataFrame -> DataFrame operators of the pipeline.

* ``flatten``, ``normalize`` - nested play items, track documents and export
  records onto flat table columns.
* ``loads`` - one-parse classification of raw objects into loaded rows and
  quarantined rejects, per-object load reports, the track dimension.
* ``timeline`` - tag, stack and deduplicate both play sources.
* ``tracks`` - play counts, lookup priority, pending ids, catalog lookups.
* ``cursor`` - cursor-based extraction from the feed and byte-capped paging.
* ``quality``, ``reports``, ``sketches`` - data tests, reports, estimates.
* ``ranking`` - running totals and row numbers without single-task windows.
"""
