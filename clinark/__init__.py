"""clinark: a Spark-native clinical warehouse and 30-day readmission-risk engine.

Layers, each a set of DataFrame-to-DataFrame functions:

- ``sources``: declared extract schemas, readers, the staging layer and a
  versioned Parquet table store with atomic publish.
- ``functions``: column expressions (dates, age, code rules, coercions).
- ``operators``: surrogate keys, lookups, dimensions, facts, the readmission
  label, feature blocks, quality checks and reports.
- ``plans``: whole-warehouse jobs (build, increment, refresh) and the
  named jobs that run over a folder of extracts.
- ``models``: tuning, evaluation, persistence and explanation with MLlib.
- ``scoring``: request parsing, category encoding and batch scoring.
- ``streaming``: Structured Streaming versions of scoring and encounter loads.
"""

__version__ = "0.1.0"
