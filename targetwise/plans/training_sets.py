"""Training-set builders.

Pooled window (current method): the ``n_days`` consecutive days ending at the
anchor are read in one pruned scan, collapsed into examples per category,
and every example is assigned a split after the window's own class balance
sets the negative sampling fraction.

Strided window (legacy method): every ``stride``-th day back from the anchor;
rows are not collapsed, and the fraction comes from the anchor day's share of
positive rows.

Several anchors are built in one pass: a row joins every anchor whose window
covers its day, and ``anchor_day`` becomes part of the example key and of
every draw, so anchors draw independently.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetwise.defaults import (LEGACY_STRIDE, NP_RATIO, PROFILE_FEATURES, SEED, SPLITS, TEST_SHARE,
                                 VALIDATION_SHARE, WINDOW_DAYS)
from targetwise.functions.ratios import capped_fraction, pn_ratio, window_fraction
from targetwise.operators.balance import positive_rate_by_category
from targetwise.operators.examples import distinct_examples, example_rows
from targetwise.operators.splits import split_column
from targetwise.sources.scans import as_date, region_predicate, strided_window_scan, window_days
from targetwise.sources.tables import resolve_categories
from targetwise.functions.literals import literal_table

log = logging.getLogger(__name__)

SET_COLUMNS = ["category", "user_id", "label", *PROFILE_FEATURES, "day", "split"]


@dataclass
class TrainingSets:
    """Split examples and the class balance that set their sampling fraction."""

    sets: DataFrame
    balance: DataFrame


def _covering_anchors(anchors, n_days: int) -> Column:
    """Anchors whose window (``anchor - n_days + 1`` .. anchor) contains the row's day, NULL elsewhere.

    Plain CASE expressions over the requested anchors, so the expansion stays
    inside generated code.
    """
    d = F.col("snapshot_date")
    return F.array(*[F.when(d.between(F.lit(a - dt.timedelta(days=n_days - 1)), F.lit(a)), F.lit(a)) for a in anchors])


def anchored_examples(snapshots: DataFrame, anchors, n_days: int = WINDOW_DAYS, categories=None, regions=None,
                      features=PROFILE_FEATURES, by=(), count_rows: bool = True) -> DataFrame:
    """Deduplicated examples per anchor day and category.

    Columns: anchor_day, ``by`` columns, category, user_id, label, the
    features, day and, with ``count_rows``, n_rows. ``by`` (for example ``("region",)``) builds separate
    windows per value, each as if only its own rows existed.
    """
    anchors = sorted({as_date(a) for a in anchors})
    cats = resolve_categories(snapshots, categories)
    days = sorted({d for a in anchors for d in window_days(a, n_days)})
    pred = F.col("snapshot_date").between(F.lit(days[0]), F.lit(days[-1]))
    if len(anchors) > 1:
        pred = pred & F.col("snapshot_date").isin(*[F.lit(d) for d in days])
    rp = region_predicate(regions)
    rows = snapshots.where(pred if rp is None else pred & rp)
    if len(anchors) == 1:
        rows = rows.withColumn("anchor_day", F.lit(anchors[0]))
    else:
        rows = rows.withColumn("anchor_day", F.explode(_covering_anchors(anchors, n_days))).where(F.col("anchor_day").isNotNull())
    examples = distinct_examples(rows, cats, features, ["anchor_day", *by], count_rows)
    return examples.select("anchor_day", *by, "category", "user_id", "label", *features, "day", *(["n_rows"] if count_rows else []))


def window_balance(examples: DataFrame, by=()) -> DataFrame:
    """Examples, positives, negatives and P/N per anchor and category.

    The counts reference ``day`` (never NULL on an example), so this branch
    keeps the same aggregation as the split branch and Spark reuses one
    shuffle of the window for both instead of scanning it twice.
    """
    has_day = F.col("day").isNotNull()
    return examples.groupBy("anchor_day", *by, "category").agg(
        F.count(F.when(has_day, 1)).cast("bigint").alias("n_examples"),
        F.count(F.when(has_day & (F.col("label") == 1), 1)).cast("bigint").alias("n_positive"),
        F.count(F.when(has_day & (F.col("label") == 0), 1)).cast("bigint").alias("n_negative"),
    ).withColumn("ratio", pn_ratio("n_positive", "n_negative"))


def pooled_sets_from_examples(examples: DataFrame, categories, np_ratio: float = NP_RATIO, seed: int = SEED,
                              test_share: float = TEST_SHARE, validation_share: float = VALIDATION_SHARE,
                              user_disjoint: bool = False, fraction: DataFrame | None = None, by=(),
                              features=PROFILE_FEATURES) -> TrainingSets:
    """Assign splits to anchored examples.

    ``fraction`` optionally supplies the negative sampling fraction per
    (anchor_day, category); by default it is ``min(1, r*P/N)`` of the examples
    themselves (1 when N = 0). Its size is bounded by anchors times categories,
    so it is broadcast.
    """
    keys = ["anchor_day", *by, "category"]
    balance = window_balance(examples, by)
    if fraction is None:
        balance = balance.withColumn("fraction", window_fraction("n_positive", "n_negative", np_ratio))
        frac = balance.select(*keys, "fraction")
    else:
        frac = fraction.select(*keys, "fraction")
        balance = balance.join(F.broadcast(frac), keys, "left")
    # One row per anchor and category: bounded by the request, so broadcast.
    # Per-region fractions grow with the regions, so adaptive execution decides.
    joined = examples.join(F.broadcast(frac) if not by else frac, keys, "inner")
    user_key = ["anchor_day", "category", "user_id"] if user_disjoint else None
    example_key = ["anchor_day", "category", "user_id", "label", *features]
    split = split_column("label", "fraction", example_key, seed, test_share, validation_share, user_key)
    sets = joined.withColumn("split", split).where(F.col("split").isNotNull())
    return TrainingSets(sets.select("anchor_day", *by, "category", "user_id", "label", *features, "day", "split"), balance)


def pooled_training_sets(snapshots: DataFrame, anchor, n_days: int = WINDOW_DAYS, categories=None,
                         np_ratio: float = NP_RATIO, seed: int = SEED, regions=None, user_disjoint: bool = False,
                         test_share: float = TEST_SHARE, validation_share: float = VALIDATION_SHARE,
                         by=(), features=PROFILE_FEATURES) -> TrainingSets:
    """Pooled-window sets for one anchor; see the module docstring.

    An example is a distinct (user_id, label, ``features``), NULLs equal.

    With ``by=("region",)`` each region gets the sets it would get alone:
    its own class balance, and the same draws as a run over its rows only.
    """
    cats = resolve_categories(snapshots, categories)
    ex = anchored_examples(snapshots, [anchor], n_days, cats, regions, features, by, count_rows=False)
    return pooled_sets_from_examples(ex, cats, np_ratio, seed, test_share, validation_share, user_disjoint, by=by,
                                     features=features)


def multi_anchor_sets(snapshots: DataFrame, anchors, n_days: int = WINDOW_DAYS, categories=None,
                      np_ratio: float = NP_RATIO, seed: int = SEED, regions=None) -> TrainingSets:
    """Pooled-window sets for several anchors in one scan and one aggregation."""
    cats = resolve_categories(snapshots, categories)
    ex = anchored_examples(snapshots, anchors, n_days, cats, regions, count_rows=False)
    return pooled_sets_from_examples(ex, cats, np_ratio, seed)


def split_grid(spark, anchors, categories, splits=SPLITS) -> DataFrame:
    """Every (anchor_day, category, split) combination, as a small literal table."""
    rows = [(as_date(a), c, s) for a in anchors for c in categories for s in splits]
    return literal_table(spark, rows, "anchor_day date, category string, split string")


def split_class_counts(ts: TrainingSets, anchors, categories) -> DataFrame:
    """Positives and negatives per anchor, category and split, with the sampling fraction.

    Every requested combination appears, with zero counts when empty.
    """
    spark = ts.sets.sparkSession
    counts = ts.sets.groupBy("anchor_day", "category", "split").agg(
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_positive"),
        F.count(F.when(F.col("label") == 0, 1)).cast("bigint").alias("n_negative"),
    )
    grid = split_grid(spark, anchors, categories)
    frac = ts.balance.select("anchor_day", "category", "fraction")
    out = grid.join(counts, ["anchor_day", "category", "split"], "left").join(frac, ["anchor_day", "category"], "left")
    return out.select(
        "anchor_day", "category", "split",
        F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
        F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"),
        F.coalesce("fraction", F.lit(1.0)).alias("fraction"),
    )


def legacy_strided_sets(snapshots: DataFrame, anchor, n_days: int = WINDOW_DAYS, stride: int = LEGACY_STRIDE,
                        categories=None, np_ratio: float = NP_RATIO, seed: int = SEED, regions=None,
                        test_share: float = TEST_SHARE, validation_share: float = VALIDATION_SHARE) -> DataFrame:
    """Legacy sets: strided days, no collapse, fraction from the anchor day's positive share.

    Each input row draws on its own: it carries a row identity taken at the
    scan, so repeated rows still draw independently. A category whose anchor
    day has no rows is skipped.
    Columns: category, user_id, day, label, age_range, gender, split.
    """
    cats = resolve_categories(snapshots, categories)
    a = as_date(anchor)
    rp = region_predicate(regions)
    day_rows = snapshot_scan_all_regions(snapshots, a) if rp is None else snapshot_scan_all_regions(snapshots, a).where(rp)
    rate = positive_rate_by_category(day_rows, cats).where(F.col("rate").isNotNull())
    frac = rate.select("category", capped_fraction("rate", np_ratio).alias("fraction"))
    rows = strided_window_scan(snapshots, a, n_days, stride, regions).withColumn("row_uid", F.monotonically_increasing_id())
    ex = example_rows(rows, cats, PROFILE_FEATURES, extra=["row_uid"])
    joined = ex.join(F.broadcast(frac), "category", "inner")
    key = [F.lit(a.isoformat()), "category", "row_uid"]
    split = split_column("label", "fraction", key, seed, test_share, validation_share)
    out = joined.withColumn("split", split).where(F.col("split").isNotNull())
    return out.select("category", "user_id", F.col("snapshot_date").alias("day"), "label", "age_range", "gender", "split")


def snapshot_scan_all_regions(snapshots: DataFrame, day) -> DataFrame:
    return snapshots.where(F.col("snapshot_date") == F.lit(as_date(day)))


def window_day_report(snapshots: DataFrame, anchor, n_days: int = WINDOW_DAYS, stride: int = 1) -> DataFrame:
    """Rows per expected window day (all regions), zero for absent days."""
    spark = snapshots.sparkSession
    days = window_days(anchor, n_days, stride)
    expected = literal_table(spark, [(d,) for d in days], "day date")
    counts = snapshots.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days])).groupBy(
        F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))
    return expected.join(counts, "day", "left").select("day", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def log_window_gaps(snapshots: DataFrame, anchor, n_days: int = WINDOW_DAYS, stride: int = 1) -> list[dt.date]:
    """Log the window days without rows and return them (a list of at most ``n_days`` dates)."""
    report = window_day_report(snapshots, anchor, n_days, stride)
    gaps = [r["day"] for r in report.where(F.col("n_rows") == 0).collect()]
    if len(gaps) == n_days:
        log.warning("window ending %s has no rows", anchor)
    elif gaps:
        log.warning("window ending %s skips days without rows: %s", anchor, ", ".join(str(d) for d in sorted(gaps)))
    return gaps


def set_sizes(sets: DataFrame, group_cols) -> DataFrame:
    """Positives, negatives and distinct users per group of a split table."""
    return sets.groupBy(*group_cols).agg(
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_positive"),
        F.count(F.when(F.col("label") == 0, 1)).cast("bigint").alias("n_negative"),
        F.countDistinct("user_id").cast("bigint").alias("n_users"),
    )
