"""The named jobs, each a function ``job(spark, tables_dir) -> DataFrame``.

* ``changes``    the staging table's change topic: decoding, replays, lag, drift, CDC replay.
* ``lake``       the live enrichment stream, keyed lake, compaction, dashboard summary, streams.
* ``listings``   listing polls: ingest, newest ids, resolution, roster checks, gaps, API budget.
* ``details``    detail documents: staging rows, change capture, loadouts, audits, reshapes.
* ``catalogs``   hero and item dimensions and lookup maps.
* ``dashboard``  per-day, per-hero, per-item and per-match dashboard tables.
* ``pairs``      hero synergy and matchups, item co-occurrence, itemsets, rules, PageRank.
* ``accounts``   per-account history, sessions, retention, communities, Elo, recommendations.
* ``approx``     sketch-based approximate counts, quantiles and top items.
* ``models``     win probability and item-build clusters with Spark ML.

``sql/`` holds reference SQL (DuckDB dialect) for the jobs whose result plain
SQL can state; the tests compare each such job with it.
"""
