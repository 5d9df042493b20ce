"""catalink: record linkage of a song catalog to a platform asset export on Spark.

Sub-packages:

* ``functions`` - column expressions: cleaning profiles, token-set score.
* ``operators`` - DataFrame operators: preparation, skew-safe and
  edit-distance joins, ordered scans, connected components, set-overlap join.
* ``sources``   - reading the input tables and delivered CSV files; CSV and
  Parquet sinks and staging.
* ``plans``     - the end-to-end linkage jobs and reports.
* ``streaming`` - incremental and Structured Streaming variants of the jobs.
"""
