"""Point-in-time career analytics for head-to-head combat-sport bouts, on Spark.

The package turns scraped bout results, fighter profiles, stored crawl pages and
bookmaker odds payloads into clean tables, derives every fighter's career state
as it stood before each bout, pairs those states into training sets and as-of
match-ups, and trains, evaluates and batch-scores outcome models.

Layout:

- ``sources``   readers and writers of the stored tables, odds payloads and pages
- ``functions`` column expressions (name, date, number and ratio cleaning)
- ``operators`` domain-neutral DataFrame operators (prior-row state, as-of
  lookup, two-sided unpivot, keyed reconciliation, ...)
- ``plans``     the domain jobs composed from the operators
- ``streaming`` incremental ingest over arriving snapshots and pages
- ``jobs``      one entry point per named query, taking a folder of tables
"""
