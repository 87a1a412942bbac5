"""Jobs that run the streaming and incremental maintenance over the table folder.

Each call streams the table from its folder into fresh state and sink folders
under the output root (or the given ``output``), runs until everything that
has landed is processed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from targetwise.defaults import ANCHOR_DAY, WINDOW_DAYS
from targetwise.session import fresh_output_path
from targetwise.sources import loads as L
from targetwise.sources.scans import as_date
from targetwise.sources.tables import read_table, resolve_categories, snapshots, table_path
from targetwise.streaming import incremental as inc
from targetwise.streaming import jobs as S


def _root(spark, output, name):
    return output or fresh_output_path(spark, name)


def streaming_snapshot_ingest(spark: SparkSession, data_dir: str, output: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct snapshot rows, streamed into a table partitioned by region and day."""
    root = _root(spark, output, "streaming_snapshot_ingest")
    S.snapshot_ingest(spark, table_path(data_dir, "user_snapshots"), f"{root}/table", f"{root}/checkpoint",
                      max_files_per_trigger)
    return S.read_ingested(spark, f"{root}/table")


def streaming_daily_class_counts(spark: SparkSession, data_dir: str, output: str | None = None, categories=None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per category and day label counts kept current as snapshot rows stream in."""
    root = _root(spark, output, "streaming_daily_class_counts")
    cats = resolve_categories(snapshots(spark, data_dir), categories)
    S.daily_class_counts(spark, table_path(data_dir, "user_snapshots"), f"{root}/table", f"{root}/checkpoint", cats,
                         max_files_per_trigger)
    return S.read_daily_class_counts(spark, f"{root}/table")


def streaming_partition_arrivals(spark: SparkSession, data_dir: str, output: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per region and day: load attempts, ok-load arrival times and lag, kept current as loads stream in."""
    root = _root(spark, output, "streaming_partition_arrivals")
    S.partition_arrivals(spark, table_path(data_dir, "snapshot_loads"), f"{root}/table", f"{root}/checkpoint",
                         max_files_per_trigger)
    return S.read_partition_arrivals(spark, f"{root}/table")


def streaming_run_metrics(spark: SparkSession, data_dir: str, output: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per run and split class counts and exact areas kept current as scored rows stream in."""
    root = _root(spark, output, "streaming_run_metrics")
    S.run_metrics(spark, table_path(data_dir, "scored_examples"), f"{root}/state", f"{root}/checkpoint",
                  max_files_per_trigger)
    return S.read_run_metrics(spark, f"{root}/state")


def incremental_window_examples(spark: SparkSession, data_dir: str, output: str | None = None, anchor=ANCHOR_DAY,
                                n_days: int = WINDOW_DAYS, categories=None) -> DataFrame:
    """The deduplicated ten-day window maintained day by day up to ``anchor``; resumes from ``output``."""
    root = _root(spark, output, "incremental_window_examples")
    snaps = snapshots(spark, data_dir)
    return inc.advance(spark, snaps, root, resolve_categories(snaps, categories), as_date(anchor), n_days)


def snapshot_partition_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rows of successful loads in a region/day/load-partitioned table; others quarantined with a reason."""
    root = _root(spark, output, "snapshot_partition_load")
    rows = read_table(spark, data_dir, "user_snapshots")
    L.load_batches(rows, read_table(spark, data_dir, "snapshot_loads"), f"{root}/table")
    return L.read_loaded(spark, f"{root}/table")
