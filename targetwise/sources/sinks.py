"""Partitioned Parquet writes.

Before a partitioned write the rows are rebalanced on the partition columns
(the ``rebalance`` hint): adaptive execution groups each partition's rows into
few files of the advisory size and splits a partition that holds a large share
of the rows across several tasks, instead of one task per hot partition or
one small file per task and partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_partitioned(df: DataFrame, path: str, partition_cols) -> None:
    """Write ``df`` under ``path`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Other partitions already in ``path`` are left as they are.
    """
    cols = list(partition_cols)
    (df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
