"""tidewater: tabular validation, profiling, feature preparation and survival
classification built on Spark DataFrames, SQL, MLlib and Structured Streaming.

Subpackages:

- ``functions``: column expressions (missing values, literal splits, titles,
  CSV field tokenising).
- ``operators``: DataFrame-to-DataFrame operators (profiles, checks, the exact
  hash split, exact selection, bootstrap intervals, feature estimators, the
  forest and its metrics).
- ``sources``: table, CSV and manifest-feed readers and writers.
- ``streaming``: incremental, restart-safe ingest of the manifest feed.
- ``plans``: the named jobs over passenger, document and manifest tables.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
