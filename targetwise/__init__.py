"""Per-category propensity modelling on Spark.

The package turns daily user snapshots (one wide row per user per day, with
profile features and one 0/1 label column per product category) into
reproducible training sets, boosted-tree models, user scores and evaluation
tables. Every step is a lazy DataFrame transformation; categories, days and
splits are columns, so one Spark plan covers what would otherwise be loops.

Subpackages:

- ``sources``: table readers, window scans and the partitioned snapshot load.
- ``functions``: column expressions (deterministic draws, guarded ratios,
  label unpivoting).
- ``operators``: DataFrame-to-DataFrame building blocks (projection, dedup,
  class balance, splits, ranking curves, data-quality audits, models).
- ``plans``: the training-set builders and the per-category training run.
- ``streaming``: Structured Streaming ingest and continuously maintained tables.
- ``jobs``: ready-made jobs of ``(spark, data_dir)`` over the table folder.
"""

__version__ = "0.1.0"
