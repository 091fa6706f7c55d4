"""jobsift: Spark jobs that turn captured job-board pages into reviewed offer tables.

The library is a set of plain functions from DataFrames to DataFrames:

* ``sources``   - reading and writing the stored tables, review CSV files, JDBC tables;
* ``functions`` - column expressions (brace-text lists, LIKE patterns) and the small
  per-row HTML helper used inside Arrow-batched Python tasks;
* ``operators`` - extraction, cleaning, deduplication, rules, merges, history, quality;
* ``plans``     - the named jobs that chain operators (refresh, shortlist, daily run);
* ``streaming`` - Structured Streaming ingest of offer records and captured pages.
"""

__all__ = ["schemas"]
