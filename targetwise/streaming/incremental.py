"""The deduplicated example window, maintained day by day.

Each landed day is reduced once to its daily examples (per category and
example key: that day's row count). The window of an anchor combines the daily
reductions of its days (latest day, summed row count), so advancing the anchor
reads small daily tables rather than ten days of raw rows, and examples seen
only on days that left the window vanish.

State folder layout:

- ``daily/day=YYYY-MM-DD/mark=N``: one reduction per day and state of its
  source files. A day that lands late, or gets late rows, has a new mark and is
  reduced again; its older reductions are no longer read;
- ``progress``: one row per finished reduction, appended after it, so a
  restart redoes only what is unfinished.

Nothing is deleted; old reductions can be pruned by retention.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from targetwise.defaults import WINDOW_DAYS
from targetwise.functions.literals import literal_table
from targetwise.operators.examples import EXAMPLE_KEY, example_rows
from targetwise.sources.sinks import write_partitioned
from targetwise.sources.tables import source_marks

MARK_SCHEMA = "day date, mark bigint"
DAILY_SCHEMA = ("category string, user_id bigint, label int, age_range string, gender string, n_rows bigint, "
                + MARK_SCHEMA)


def finished(spark: SparkSession, state: str) -> DataFrame:
    """Days reduced so far, with the marks of their source files."""
    try:
        return spark.read.schema(MARK_SCHEMA).parquet(f"{state}/progress")
    except AnalysisException:
        return literal_table(spark, [], MARK_SCHEMA)


def last_completed_day(spark: SparkSession, state: str) -> dt.date | None:
    return finished(spark, state).agg(F.max("day")).first()[0]


def advance(spark: SparkSession, snapshots: DataFrame, state: str, categories, anchor: dt.date,
            n_days: int = WINDOW_DAYS) -> DataFrame:
    """Reduce the days of ``anchor``'s window that are new or changed; return the window's examples.

    ``snapshots`` must be read from files. Days outside the window are not read.
    """
    first = anchor - dt.timedelta(days=n_days - 1)
    rows = snapshots.where(F.col("snapshot_date").between(F.lit(first), F.lit(anchor)))
    # The reductions also depend on the categories. At most n_days rows are collected.
    mark = F.xxhash64("mark", F.lit(",".join(sorted(categories))))
    current = [tuple(r) for r in source_marks(rows, "snapshot_date").select("snapshot_date", mark).collect()]
    marks = literal_table(spark, current, MARK_SCHEMA)
    pending = [tuple(r) for r in marks.join(finished(spark, state), ["day", "mark"], "left_anti").collect()]
    if pending:
        changed = rows.where(F.col("snapshot_date").isin([day for day, _ in pending]))
        daily = example_rows(changed, categories).groupBy(*EXAMPLE_KEY, F.col("snapshot_date").alias("day")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        write_partitioned(daily.join(F.broadcast(marks), "day"), f"{state}/daily", ["day", "mark"])
        literal_table(spark, pending, MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{state}/progress")
    try:
        reduced = spark.read.schema(DAILY_SCHEMA).parquet(f"{state}/daily")
    except AnalysisException:
        # No day has ever had a row.
        reduced = literal_table(spark, [], DAILY_SCHEMA)
    return reduced.join(F.broadcast(marks), ["day", "mark"], "left_semi").groupBy(*EXAMPLE_KEY).agg(
        F.max("day").alias("day"), F.sum("n_rows").cast("bigint").alias("n_rows"))
