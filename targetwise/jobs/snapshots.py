"""Jobs that read, prepare and describe snapshot rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetwise.defaults import ANCHOR_DAY, LEGACY_STRIDE, WINDOW_DAYS
from targetwise.operators import audits
from targetwise.operators import balance as bal
from targetwise.operators import prepare
from targetwise.sources import scans
from targetwise.sources.tables import read_table, resolve_categories, snapshots


def _day_range(df: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col("snapshot_date") >= F.lit(scans.as_date(start)))
    if end is not None:
        df = df.where(F.col("snapshot_date") <= F.lit(scans.as_date(end)))
    return df


def snapshot_scan(spark: SparkSession, data_dir: str, region: str = "SG", day=ANCHOR_DAY) -> DataFrame:
    """One region's snapshot rows of one day, all columns, repeats kept."""
    return scans.snapshot_scan(snapshots(spark, data_dir), region, day)


def rolling_window_scan(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                        regions=None) -> DataFrame:
    """Snapshot rows of the ``n_days`` consecutive days ending at ``anchor``."""
    return scans.rolling_window_scan(snapshots(spark, data_dir), anchor, n_days, regions)


def strided_window_scan(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                        stride: int = LEGACY_STRIDE, regions=None) -> DataFrame:
    """Snapshot rows of ``n_days`` days spaced ``stride`` apart back from ``anchor``."""
    return scans.strided_window_scan(snapshots(spark, data_dir), anchor, n_days, stride, regions)


def window_coverage(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                    stride: int = 1) -> DataFrame:
    """Rows and ok loads per region and expected window day, with presence flags."""
    return audits.window_coverage(snapshots(spark, data_dir), read_table(spark, data_dir, "snapshot_loads"),
                                  anchor, n_days, stride)


def category_projection(spark: SparkSession, data_dir: str, categories=None, start=None, end=None) -> DataFrame:
    """One example row per snapshot row and category, label as an integer."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    return prepare.category_projection(_day_range(snaps, start, end), cats)


def fill_missing_profile(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Snapshot rows with NULL age_range and gender read as 'unknown'."""
    return prepare.fill_missing_profile(_day_range(snapshots(spark, data_dir), start, end))


def class_filter(spark: SparkSession, data_dir: str, category: str = "fashion", k: int = 1, anchor=ANCHOR_DAY,
                 n_days: int = WINDOW_DAYS) -> DataFrame:
    """Window rows of one category whose label equals ``k``."""
    snaps = snapshots(spark, data_dir)
    resolve_categories(snaps, [category])
    rows = scans.rolling_window_scan(snaps, anchor, n_days).select(
        "user_id", "snapshot_date", "region", F.col(f"label_{category}").cast("int").alias("label"), "age_range", "gender")
    return prepare.class_filter(rows, k)


def load_examples(spark: SparkSession, data_dir: str, day=ANCHOR_DAY, category: str = "fashion",
                  region: str | None = None) -> DataFrame:
    """One day's examples of one category: id, integer label, filled profile features."""
    snaps = snapshots(spark, data_dir)
    rows = scans.snapshot_scan(snaps, region, day) if region is not None else snaps.where(
        F.col("snapshot_date") == F.lit(scans.as_date(day)))
    return prepare.load_examples(rows, category)


def _anchor_rows(spark, data_dir, anchor):
    snaps = snapshots(spark, data_dir)
    return snaps, snaps.where(F.col("snapshot_date") == F.lit(scans.as_date(anchor)))


def anchor_day_class_ratio(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None) -> DataFrame:
    """P/N of each requested category on the anchor day (default: every catalog category)."""
    snaps, day = _anchor_rows(spark, data_dir, anchor)
    if categories is None:
        catalog = read_table(spark, data_dir, "category_catalog")
        categories = sorted(r["category"] for r in catalog.select("category").collect())
    return bal.anchor_day_class_ratio(day, categories, scans.as_date(anchor))


def positive_rate_by_category(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None) -> DataFrame:
    """Legacy ratio: anchor-day positives over all anchor-day rows, per category."""
    snaps, day = _anchor_rows(spark, data_dir, anchor)
    return bal.positive_rate_by_category(day, resolve_categories(snaps, categories))


def class_ratio_by_region(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None) -> DataFrame:
    """Anchor-day P/N per category and region."""
    snaps, day = _anchor_rows(spark, data_dir, anchor)
    return bal.class_ratio_by_region(day, resolve_categories(snaps, categories))


def daily_class_balance(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    """Label counts per category and day with P/N."""
    snaps = snapshots(spark, data_dir)
    return bal.daily_class_balance(snaps, resolve_categories(snaps, categories))


def partition_label_audit(spark: SparkSession, data_dir: str, categories=None) -> DataFrame:
    """Region-day partitions with NULL or invalid labels, per category."""
    snaps = snapshots(spark, data_dir)
    return bal.partition_label_audit(snaps, resolve_categories(snaps, categories))


def category_readiness_check(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY) -> DataFrame:
    """Whether each catalog category can be trained for the anchor day, and why not."""
    snaps, day = _anchor_rows(spark, data_dir, anchor)
    catalog = read_table(spark, data_dir, "category_catalog")
    return audits.category_readiness(catalog, snaps.columns, day, scans.as_date(anchor))


def feature_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per day and feature."""
    return audits.feature_null_rates(snapshots(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per region and day."""
    return audits.duplicate_rows_report(snapshots(spark, data_dir))


def heaviest_users_top_k(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                         k: int = 10) -> DataFrame:
    """The ``k`` users with most rows in the window."""
    return audits.heaviest_users(scans.rolling_window_scan(snapshots(spark, data_dir), anchor, n_days), k)


def multi_row_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-days with two or more distinct rows (load_id ignored)."""
    return audits.multi_row_user_days(snapshots(spark, data_dir))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that landed more than a day late, per region and day."""
    return audits.late_rows_report(snapshots(spark, data_dir), read_table(spark, data_dir, "snapshot_loads"))


def partition_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded, empty or missing state of every region-day partition."""
    return audits.partition_load_status(snapshots(spark, data_dir), read_table(spark, data_dir, "snapshot_loads"))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per region and day."""
    return audits.active_users_approx(snapshots(spark, data_dir))
