"""Row-level preparation: projection to examples, profile fill, class filter, aligned union."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetwise.defaults import FILL_VALUE, PROFILE_FEATURES
from targetwise.functions.labels import unpivot_labels
from targetwise.sources.tables import label_column, require_columns


def fill_missing_profile(df: DataFrame, columns=PROFILE_FEATURES, value: str = FILL_VALUE) -> DataFrame:
    """Replace NULL profile values with ``value``; everything else is left as it is.

    Empty strings, blanks, mixed case and an existing ``value`` stay untouched.
    Only columns present in ``df`` are filled.
    """
    present = {c: value for c in columns if c in df.columns}
    return df.fillna(present) if present else df


def category_projection(df: DataFrame, categories, keep=("user_id", "snapshot_date"), features=PROFILE_FEATURES) -> DataFrame:
    """One example row per input row and category: ``keep``, category, integer label, features.

    Label values are kept as they are (NULL and invalid values included).
    """
    keep = [c for c in keep] + [f for f in features if f not in keep]
    out = unpivot_labels(df, categories, keep)
    cols = [c for c in keep if c not in features] + ["category", "label"] + [f for f in features]
    return out.select(*cols)


def class_filter(df: DataFrame, k: int, label: str = "label") -> DataFrame:
    """Rows whose label equals ``k`` (0 or 1); NULL and other values match neither."""
    if k not in (0, 1):
        raise ValueError("class must be 0 or 1")
    return df.where(F.col(label) == F.lit(k))


def dedupe_columns(columns) -> list[str]:
    seen: list[str] = []
    for c in columns:
        if c not in seen:
            seen.append(c)
    return seen


def load_examples(day_rows: DataFrame, category: str, features=("user_id",) + tuple(PROFILE_FEATURES),
                  fill=PROFILE_FEATURES, id_column: str = "user_id", repartition_by_id: bool = False) -> DataFrame:
    """One category's examples from snapshot rows: id, integer label, filled features.

    The id appears once even when it is also listed as a feature. A missing
    label column is an error. ``repartition_by_id`` hash-partitions the rows by
    id for a following per-user step; it is off by default because one shared
    id can hold a large share of the rows and would land in a single task.
    """
    lc = label_column(category)
    require_columns(day_rows, [lc, id_column] + list(features), "snapshot rows")
    feats = [f for f in dedupe_columns(features) if f != id_column]
    out = fill_missing_profile(day_rows.select(F.col(id_column), F.col(lc).cast("int").alias("label"), *feats), fill)
    return out.repartition(id_column) if repartition_by_id else out


def union_aligned(frames) -> DataFrame:
    """UNION ALL by column name, in the first frame's column order.

    Extra columns of later frames are dropped; a later frame missing one of the
    first frame's columns is an error rather than a column of NULLs.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    cols = frames[0].columns
    for i, f in enumerate(frames[1:], start=1):
        require_columns(f, cols, f"frame {i}")
    return reduce(lambda a, b: a.unionByName(b.select(*cols)), frames[1:], frames[0].select(*cols))
