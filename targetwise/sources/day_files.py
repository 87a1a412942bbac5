"""Daily snapshot files whose columns and types changed over the years.

Each day has its own folder, ``snapshot_date=<day>``, with the columns that
were delivered then. The folders of a window are grouped by their schema, and
each group is read in one scan, so a window costs as many scans as it has
schemas. No other day's files are opened.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from targetwise.defaults import PROFILE_FEATURES, WINDOW_DAYS
from targetwise.functions.literals import literal_table
from targetwise.operators.examples import collapse_examples, example_rows
from targetwise.sources.scans import window_days
from targetwise.sources.tables import SNAPSHOT_SCHEMA, label_column

log = logging.getLogger(__name__)

NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass
class DayWindow:
    """Example rows of a window, repeats kept, and the days that a category had to skip."""

    rows: DataFrame
    skipped: DataFrame


def day_columns(spark: SparkSession, folder: str, day: dt.date) -> tuple[tuple[str, str], ...] | None:
    """Names and types of one day's columns, in order of name; None if the day has no files."""
    try:
        return tuple(sorted(spark.read.parquet(f"{folder}/snapshot_date={day}").dtypes))
    except AnalysisException as error:
        if error.getCondition() not in NO_FILES:
            raise
        return None


def read_day_window(spark: SparkSession, folder: str, anchor, n_days: int = WINDOW_DAYS, categories=None) -> DayWindow:
    """Example rows of the ``n_days`` days ending at ``anchor``, of every day that knows the category.

    Columns are matched by name and cast to the types of the snapshot table;
    a label that is no number becomes NULL, and so does a feature that a day
    lacks. ``skipped`` lists ``category, day, reason``: 'absent' if the day has
    no files, 'no_label_column' if they lack the category's label. Both are
    logged. Categories default to all that have a label column on some day.
    """
    by_schema, absent = defaultdict(list), []
    for day in window_days(anchor, n_days):
        columns = day_columns(spark, folder, day)
        by_schema[columns].append(day) if columns else absent.append(day)
    known = sorted({name.removeprefix("label_") for columns in by_schema for name, _ in columns if name.startswith("label_")})
    cats = known if categories is None else list(dict.fromkeys(categories))
    skipped, parts = [(c, day, "absent") for c in cats for day in absent], []
    for columns, days in by_schema.items():
        names = {name for name, _ in columns}
        present = [c for c in cats if label_column(c) in names]
        skipped += [(c, day, "no_label_column") for c in cats if c not in present for day in days]
        if present:
            files = spark.read.option("basePath", folder).parquet(*[f"{folder}/snapshot_date={day}" for day in days])
            parts.append(example_rows(_typed(files, present), present))
    for category, day, reason in sorted(skipped, key=str):
        log.warning("%s skips %s: %s", category, day, reason)
    if not parts:
        parts = [spark.createDataFrame([], "user_id long, snapshot_date date, age_range string, gender string, category string, label int")]
    return DayWindow(reduce(DataFrame.unionByName, parts), literal_table(spark, skipped, "category string, day date, reason string"))


def _typed(files: DataFrame, categories) -> DataFrame:
    columns = ["user_id", "snapshot_date", *PROFILE_FEATURES]
    cast = [(F.col(c) if c in files.columns else F.lit(None)).cast(SNAPSHOT_SCHEMA[c].dataType).alias(c) for c in columns]
    return files.select(*cast, *[F.col(label_column(c)).try_cast("int").alias(label_column(c)) for c in categories])


def mixed_schema_window(spark: SparkSession, folder: str, anchor, n_days: int = WINDOW_DAYS, categories=None) -> DataFrame:
    """Distinct examples of such a window per category, with their latest day and number of rows."""
    rows = read_day_window(spark, folder, anchor, n_days, categories).rows
    return collapse_examples(rows).select("category", "user_id", "label", "age_range", "gender", "day", "n_rows")
