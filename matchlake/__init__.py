"""matchlake: Spark jobs that turn landed match telemetry into analysis-ready tables.

The package follows one data path.  Web-API responses (match listings and
match-detail documents) land as raw rows; detail documents are reshaped into one
staging row per player; the staging table's change feed is decoded, de-duplicated
and replayed; enriched player rows are upserted into a keyed lake table and a
serving table; dashboard and analysis tables are derived from the current match
documents or the lake.

Sub-packages:

* ``sources``    readers for the landed tables, listing bodies, detail documents,
                 change-feed envelopes and streams.
* ``functions``  column expressions (win flag, UTC dates, marker stripping, ...).
* ``operators``  DataFrame -> DataFrame building blocks (reshape, lookups,
                 precombine, CDC replay, keyed upsert, itemsets, graphs, ...).
* ``plans``      the named jobs: each takes ``(spark, tables_dir)`` and returns a
                 DataFrame.
* ``streaming``  Structured Streaming jobs over the change topic.
"""

__all__ = ["schemas", "session"]
