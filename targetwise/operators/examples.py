"""Window examples: pool days, read labels per category, collapse repeats.

An example of a category is the distinct ``(user_id, label, age_range, gender)``
over the window's rows, after NULL profile values become ``'unknown'``. NULLs
compare equal, text compares exactly. ``day`` is the latest snapshot day among
the collapsed rows and ``n_rows`` their count.

The collapse is a single hash aggregation; its partial
aggregation runs before the shuffle, so a user holding a large share of all
rows (a shared guest account) is reduced map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetwise.defaults import FILL_VALUE, PROFILE_FEATURES
from targetwise.functions.labels import unpivot_labels
from targetwise.operators.prepare import fill_missing_profile
from targetwise.sources.tables import label_column, require_columns

EXAMPLE_KEY = ("category", "user_id", "label", "age_range", "gender")


def example_rows(window_rows: DataFrame, categories, features=PROFILE_FEATURES, fill_value: str = FILL_VALUE,
                 extra=()) -> DataFrame:
    """Window rows as per-category examples, repeats kept; only profile features are filled, others may be NULL."""
    keep = ["user_id", "snapshot_date", *extra, *features]
    pruned = fill_missing_profile(window_rows.select(*keep, *[f"label_{c}" for c in categories]), [f for f in features if f in PROFILE_FEATURES], fill_value)
    return unpivot_labels(pruned, categories, keep)


def collapse_examples(rows: DataFrame, key=EXAMPLE_KEY) -> DataFrame:
    """Distinct examples with their latest day and row count."""
    return rows.groupBy(*key).agg(F.max("snapshot_date").alias("day"), F.count(F.lit(1)).alias("n_rows"))


def distinct_examples(window_rows: DataFrame, categories, features=PROFILE_FEATURES, by=(), count_rows: bool = True) -> DataFrame:
    """Distinct examples per value of ``by``, with their latest ``day`` and, unless not wanted, ``n_rows``.

    The result is that of ``example_rows`` and ``collapse_examples``, but rows are collapsed before they
    are read per category: one entry per user and features holds the latest day of every category's
    classes. Tasks so keep and shuffle one entry where there would be one for each category. A label
    that is neither 0, 1 nor NULL gets an entry of its own. Every row must have a ``snapshot_date``.
    """
    cats = list(categories)
    names = [label_column(c) for c in cats]
    require_columns(window_rows, names, "snapshot table")
    keep = ["user_id", "snapshot_date", *by, *features]
    rows = fill_missing_profile(window_rows.select(*keep, *[F.col(n).cast("int").alias(n) for n in names]),
                                [f for f in features if f in PROFILE_FEATURES])
    usual = F.struct(F.lit(None).cast("string").alias("category"), F.lit(None).cast("int").alias("label"))
    invalid = [F.when(~F.col(n).isin(0, 1), F.struct(F.lit(c).alias("category"), F.col(n).alias("label"))) for c, n in zip(cats, names)]
    has_invalid = F.coalesce(F.greatest(F.lit(False), *[~F.col(n).isin(0, 1) for n in names]), F.lit(False))
    rows = rows.withColumn("_invalid", F.explode(F.when(has_invalid, F.array(usual, *invalid)).otherwise(F.array(usual))))
    rows = rows.where(F.col("_invalid").isNotNull()).select("*", "_invalid.*").drop("_invalid")

    classes = [(F.lit(c), F.lit(k).cast("int"), F.col("category").isNull() & F.col(n).eqNullSafe(F.lit(k)))
               for c, n in zip(cats, names) for k in (0, 1, None)]
    classes.append((F.col("category"), F.col("label"), F.col("category").isNotNull()))
    found = [F.max(F.when(own, F.col("snapshot_date"))).alias(f"_day_{i}") for i, (_, _, own) in enumerate(classes)]
    if count_rows:
        found += [F.count(F.when(own, 1)).alias(f"_rows_{i}") for i, (_, _, own) in enumerate(classes)]
    entries = rows.groupBy(*by, "user_id", *features, "category", "label").agg(*found)
    examples = F.array(*[F.struct(category.alias("category"), label.alias("label"), F.col(f"_day_{i}").alias("day"),
                                  *([F.col(f"_rows_{i}").alias("n_rows")] if count_rows else []))
                         for i, (category, label, _) in enumerate(classes)])
    return entries.select(*by, "user_id", *features, F.inline(examples)).where(F.col("day").isNotNull())


def window_dedup(window_rows: DataFrame, categories) -> DataFrame:
    """Deduplicated examples of a window: key columns, ``day`` and ``n_rows``."""
    return collapse_examples(example_rows(window_rows, categories))


def window_dedup_stats(window_rows: DataFrame, categories) -> DataFrame:
    """Per category: rows, distinct examples, users, users with several examples,
    users holding both a positive and a negative example."""
    ex = window_dedup(window_rows, categories)
    per_user = ex.groupBy("category", "user_id").agg(
        F.count(F.lit(1)).alias("n_ex"),
        F.sum("n_rows").alias("n_rows"),
        F.max((F.col("label") == 1).cast("int")).alias("has_pos"),
        F.max((F.col("label") == 0).cast("int")).alias("has_neg"),
    )
    return per_user.groupBy("category").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_ex").cast("bigint").alias("n_examples"),
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count(F.when(F.col("n_ex") >= 2, 1)).cast("bigint").alias("n_users_multi"),
        F.count(F.when((F.col("has_pos") == 1) & (F.col("has_neg") == 1), 1)).cast("bigint").alias("n_users_label_change"),
    )
