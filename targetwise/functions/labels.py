"""Label columns: one wide ``label_<category>`` column per category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetwise.sources.tables import label_column, require_columns


def unpivot_labels(df: DataFrame, categories, keep) -> DataFrame:
    """One row per input row and category: ``keep`` columns, ``category``, integer ``label``.

    The row count is the input count times the number of categories; prune
    rows and columns before calling it.
    """
    cats = list(categories)
    require_columns(df, [label_column(c) for c in cats], "snapshot table")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("category"), F.col(label_column(c)).cast("int").alias("label")) for c in cats]
    )
    return df.select(*keep, F.inline(pairs))
