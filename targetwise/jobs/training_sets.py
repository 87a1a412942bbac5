"""Jobs that build and describe training sets from the snapshot table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetwise.defaults import ANCHOR_DAY, LEGACY_STRIDE, NP_RATIO, SEED, SPLITS, TEST_SHARE, VALIDATION_SHARE, WINDOW_DAYS
from targetwise.functions.ratios import capped_fraction
from targetwise.operators import balance as bal
from targetwise.operators import splits as sp
from targetwise.operators.examples import window_dedup_stats as dedup_stats
from targetwise.plans import training_sets as ts
from targetwise.session import fresh_output_path, new_version
from targetwise.sources.scans import as_date, rolling_window_scan
from targetwise.sources.tables import resolve_categories, snapshots
from targetwise.sources.sinks import write_partitioned
from targetwise.functions.literals import literal_table

KEY = ["category", "user_id", "label", "age_range", "gender"]


def _draw_key(anchor):
    return [F.lit(as_date(anchor).isoformat()), *KEY]


def _examples(spark, data_dir, anchor, n_days, categories, count_rows=False):
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    ex = ts.anchored_examples(snaps, [anchor], n_days, cats, count_rows=count_rows).drop("anchor_day")
    return snaps, cats, ex


def _per_category(spark, found: DataFrame, cats) -> DataFrame:
    """One row per category, with zeros for those that ``found`` lacks."""
    grid = literal_table(spark, [(c,) for c in cats], "category string")
    return grid.join(found, "category", "left").fillna(0)


def window_dedup(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                 categories=None) -> DataFrame:
    """Distinct examples of the window per category, with latest day and row count."""
    _, _, ex = _examples(spark, data_dir, anchor, n_days, categories, count_rows=True)
    return ex.select(*KEY, "day", F.col("n_rows").cast("bigint"))


def window_dedup_stats(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                       categories=None) -> DataFrame:
    """How much each category's window shrinks when repeated examples collapse."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    return _per_category(spark, dedup_stats(rolling_window_scan(snaps, anchor, n_days), cats), cats)


def window_class_balance(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                         categories=None) -> DataFrame:
    """Examples, positives, negatives and P/N per category of the deduplicated window."""
    _, cats, ex = _examples(spark, data_dir, anchor, n_days, categories)
    return _per_category(spark, bal.example_class_balance(ex), cats)


def positive_rate_by_profile_segment(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY,
                                     n_days: int = WINDOW_DAYS, categories=None) -> DataFrame:
    """Positive rate per category and raw (age_range, gender) over labelled window examples."""
    _, _, ex = _examples(spark, data_dir, anchor, n_days, categories)
    return ex.where(F.col("label").isin(0, 1)).groupBy("category", "age_range", "gender").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_examples"),
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_positive"),
    ).withColumn("rate", F.col("n_positive") / F.col("n_examples").cast("double"))


def holdout_split(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                  categories=None, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """About ``test_share`` of the window's examples marked 'test', before any balancing."""
    _, _, ex = _examples(spark, data_dir, anchor, n_days, categories)
    return sp.holdout_split(ex, _draw_key(anchor), seed, test_share).select(*KEY, "day", "split")


def _with_window_fraction(ex: DataFrame, np_ratio: float) -> DataFrame:
    b = bal.example_class_balance(ex).select(
        "category", F.when(F.col("n_negative") == 0, F.lit(1.0)).otherwise(
            F.least(F.lit(1.0), F.lit(np_ratio) * F.col("n_positive") / F.col("n_negative").cast("double"))).alias("fraction"))
    return ex.join(F.broadcast(b), "category")


def negative_downsample(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                        categories=None, np_ratio: float = NP_RATIO, seed: int = SEED) -> DataFrame:
    """Every positive example and each negative with probability min(1, r*P/N)."""
    _, _, ex = _examples(spark, data_dir, anchor, n_days, categories)
    out = sp.negative_downsample(_with_window_fraction(ex, np_ratio), "fraction", _draw_key(anchor), seed)
    return out.select(*KEY, "day")


def train_validation_split(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                           categories=None, seed: int = SEED, validation_share: float = VALIDATION_SHARE) -> DataFrame:
    """Labelled examples split about 80/20 into train and validation, label ignored."""
    _, _, ex = _examples(spark, data_dir, anchor, n_days, categories)
    return sp.train_validation_split(ex, _draw_key(anchor), seed, validation_share).select(*KEY, "day", "split")


def downsample_split(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                     categories=None, ratios: dict | None = None, np_ratio: float = NP_RATIO, seed: int = SEED,
                     test_share: float = TEST_SHARE, validation_share: float = VALIDATION_SHARE) -> DataFrame:
    """Holdout, downsampling by a caller-supplied P/N ratio ``q``, and train/validation.

    ``ratios`` maps category to ``q``; by default it is the anchor day's P/N.
    The negative fraction is ``min(1, r*q)``.
    """
    snaps, cats, ex = _examples(spark, data_dir, anchor, n_days, categories)
    if ratios is None:
        day = snaps.where(F.col("snapshot_date") == F.lit(as_date(anchor)))
        q = bal.anchor_day_class_ratio(day, cats, as_date(anchor)).select("category", "ratio")
    else:
        q = literal_table(spark, [(c, float(ratios[c])) for c in cats if c in ratios], "category string, ratio double")
    frac = q.select("category", capped_fraction("ratio", np_ratio).alias("fraction"))
    joined = ex.join(F.broadcast(frac), "category")
    out = sp.downsample_split(joined, "fraction", _draw_key(anchor), seed, test_share, validation_share)
    return out.select(*KEY, "day", "split")


def pooled_training_sets(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                         categories=None, np_ratio: float = NP_RATIO, seed: int = SEED, output: str | None = None,
                         regions=None) -> DataFrame:
    """Pooled-window training sets, written partitioned by category and split.

    Each run writes a new folder in ``output``, named by its time, so rows of
    an earlier run never mix with it.
    Window days without rows are logged and skipped; a category without
    window rows yields no rows.
    """
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    ts.log_window_gaps(snaps, anchor, n_days)
    sets = ts.pooled_training_sets(snaps, anchor, n_days, cats, np_ratio, seed, regions).sets.drop("anchor_day")
    out = new_version(output or fresh_output_path(spark, "pooled_training_sets"))
    write_partitioned(sets, out, ["category", "split"])
    schema = "user_id bigint, label int, age_range string, gender string, day date, category string, split string"
    return spark.read.schema(schema).parquet(out).select(*ts.SET_COLUMNS)


def split_class_counts(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                       categories=None, np_ratio: float = NP_RATIO, seed: int = SEED) -> DataFrame:
    """Positives and negatives per category and split of the pooled sets, with the fraction."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    sets = ts.pooled_training_sets(snaps, anchor, n_days, cats, np_ratio, seed)
    return ts.split_class_counts(sets, [anchor], cats).drop("anchor_day")


def multi_anchor_backtest_sets(spark: SparkSession, data_dir: str, anchors=("2020-10-17", "2020-10-24", ANCHOR_DAY),
                               n_days: int = WINDOW_DAYS, categories=None, np_ratio: float = NP_RATIO,
                               seed: int = SEED) -> DataFrame:
    """Pooled-set class counts per anchor, category and split, all anchors in one pass."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    sets = ts.multi_anchor_sets(snaps, anchors, n_days, cats, np_ratio, seed)
    return ts.split_class_counts(sets, anchors, cats)


def user_disjoint_split(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                        categories=None, np_ratio: float = NP_RATIO, seed: int = SEED) -> DataFrame:
    """Pooled sets where all examples of a user share one split."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    sets = ts.pooled_training_sets(snaps, anchor, n_days, cats, np_ratio, seed, user_disjoint=True).sets
    return sets.drop("anchor_day")


def legacy_strided_training_sets(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                                 stride: int = LEGACY_STRIDE, categories=None, np_ratio: float = NP_RATIO,
                                 seed: int = SEED) -> DataFrame:
    """Legacy sets: strided days, each row split with the anchor day's positive share."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    return ts.legacy_strided_sets(snaps, anchor, n_days, stride, cats, np_ratio, seed)


def window_method_comparison(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                             stride: int = LEGACY_STRIDE, categories=None, np_ratio: float = NP_RATIO,
                             seed: int = SEED) -> DataFrame:
    """Set sizes of the pooled and the legacy strided method per category and split."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    pooled = ts.pooled_training_sets(snaps, anchor, n_days, cats, np_ratio, seed).sets.withColumn("method", F.lit("pooled"))
    strided = ts.legacy_strided_sets(snaps, anchor, n_days, stride, cats, np_ratio, seed).withColumn("method", F.lit("strided"))
    cols = ["category", "method", "split", "user_id", "label"]
    sizes = ts.set_sizes(pooled.select(*cols).unionByName(strided.select(*cols)), ["category", "method", "split"])
    grid = literal_table(spark, [(c, m, s) for c in cats for m in ("pooled", "strided") for s in SPLITS],
                                 "category string, method string, split string")
    out = grid.join(sizes, ["category", "method", "split"], "left")
    return out.select("category", "method", "split",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_positive", "n_negative", "n_users")])


def anchor_vs_window_ratio(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                           categories=None, np_ratio: float = NP_RATIO) -> DataFrame:
    """Anchor-day P/N beside the deduplicated window's P/N, with the fractions each implies."""
    snaps, cats, ex = _examples(spark, data_dir, anchor, n_days, categories)
    day = snaps.where(F.col("snapshot_date") == F.lit(as_date(anchor)))
    a = bal.anchor_day_class_ratio(day, cats, as_date(anchor)).select("category", F.col("ratio").alias("anchor_ratio"))
    w = bal.example_class_balance(ex).select("category", F.col("ratio").alias("window_ratio"))
    grid = literal_table(spark, [(c,) for c in cats], "category string")
    out = grid.join(a, "category", "left").join(w, "category", "left").fillna({"window_ratio": 0.0})
    return out.select("category", "anchor_ratio", "window_ratio",
                      capped_fraction("anchor_ratio", np_ratio).alias("anchor_fraction"),
                      capped_fraction("window_ratio", np_ratio).alias("window_fraction"))


def window_label_drift(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                       categories=None) -> DataFrame:
    """Positive rate of each category's deduplicated window against the window before it.

    Both windows (ending at ``anchor`` and ``n_days`` earlier) come from one
    scan. ``z_score`` is the two-proportion test statistic of the change,
    NULL when either window has no labelled examples or the pooled rate is 0
    or 1; a large absolute value flags a label pipeline break before a run.
    """
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    a = as_date(anchor)
    prev = a - dt.timedelta(days=n_days)
    ex = ts.anchored_examples(snaps, [prev, a], n_days, cats, count_rows=False)
    rates = ex.where(F.col("label").isin(0, 1)).groupBy("anchor_day", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == 1, 1)).alias("p"))
    grid = literal_table(spark, [(c,) for c in cats], "category string")
    cur = rates.where(F.col("anchor_day") == F.lit(a)).select("category", F.col("n").alias("n1"), F.col("p").alias("p1"))
    old = rates.where(F.col("anchor_day") == F.lit(prev)).select("category", F.col("n").alias("n0"), F.col("p").alias("p0"))
    j = grid.join(cur, "category", "left").join(old, "category", "left").fillna(0, ["n1", "p1", "n0", "p0"])
    r1 = F.when(F.col("n1") > 0, F.col("p1") / F.col("n1").cast("double"))
    r0 = F.when(F.col("n0") > 0, F.col("p0") / F.col("n0").cast("double"))
    pooled = (F.col("p1") + F.col("p0")) / (F.col("n1") + F.col("n0")).cast("double")
    se = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n1").cast("double") + 1 / F.col("n0").cast("double")))
    z = F.when((F.col("n1") > 0) & (F.col("n0") > 0) & (pooled > 0) & (pooled < 1), (r1 - r0) / se)
    return j.select("category", F.lit(a).alias("anchor_day"), F.lit(prev).alias("previous_anchor_day"),
                    F.col("n1").cast("bigint").alias("n_labelled"), r1.alias("positive_rate"),
                    F.col("n0").cast("bigint").alias("previous_n_labelled"), r0.alias("previous_positive_rate"),
                    (r1 - r0).alias("rate_change"), z.alias("z_score"))
