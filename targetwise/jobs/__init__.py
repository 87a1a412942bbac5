"""Ready-made jobs over a folder of tables.

Each job is a function ``(spark, data_dir, **params)`` returning a DataFrame.
``data_dir`` holds ``user_snapshots``, ``snapshot_loads``, ``category_catalog``
and ``scored_examples`` as ``<name>.parquet``. Jobs that write (models, split
tables, summaries) put their output under the session's output root (see
``targetwise.session``) unless given an explicit ``output`` folder, and return
a DataFrame read back from what they wrote.
"""
