"""Table locations, declared schemas and readers.

Tables live in one folder as ``<name>.parquet`` (a file or a folder). The
snapshot table may also be a folder partitioned ``region=<r>/snapshot_date=<d>``;
both layouts give the same columns, and filters on ``region`` and
``snapshot_date`` become partition filters or Parquet row-group filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetwise.defaults import LABEL_PREFIX

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("membership_tier", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("tenure_days", T.IntegerType()),
        T.StructField("sessions_7d", T.IntegerType()),
        T.StructField("orders_90d", T.IntegerType()),
        T.StructField("spend_30d", T.DoubleType()),
        T.StructField("label_beauty", T.IntegerType()),
        T.StructField("label_electronics", T.IntegerType()),
        T.StructField("label_fashion", T.IntegerType()),
        T.StructField("label_home_living", T.IntegerType()),
        T.StructField("label_sports", T.IntegerType()),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
# Columns without which a snapshot row cannot be placed or traced.
SNAPSHOT_REQUIRED = ("user_id", "region", "snapshot_date", "load_id")

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_path", T.StringType()),
    ]
)

SCORED_SCHEMA = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("anchor_day", T.DateType()),
        T.StructField("split", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with the schema its files carry."""
    return spark.read.parquet(table_path(data_dir, name))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot table, flat or partitioned by region and day.

    Files of different days may hold different label columns; a column absent
    from a file reads as NULL there. Partition columns are returned in the
    table's own column order, so both layouts look alike to the operators.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    ordered = [c for c in SNAPSHOT_COLUMNS if c in df.columns] + [c for c in df.columns if c not in SNAPSHOT_COLUMNS]
    return df.select(*ordered)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "user_snapshots"))


def source_marks(rows: DataFrame, *by: str) -> DataFrame:
    """A number per value of ``by`` that changes when files with its rows are added, replaced or removed.

    ``rows`` must come straight from files. Only ``by`` and the columns of its filters are read.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    return rows.select(*by, file.alias("file")).distinct().groupBy(*by).agg(F.bit_xor("file").alias("mark"))


def label_column(category: str) -> str:
    return f"{LABEL_PREFIX}{category}"


def label_categories(df: DataFrame) -> list[str]:
    """Categories that have a label column in ``df``, in column order."""
    return [c[len(LABEL_PREFIX):] for c in df.columns if c.startswith(LABEL_PREFIX)]


def require_columns(df: DataFrame, columns, what: str = "input") -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s): {', '.join(missing)}")


def resolve_categories(df: DataFrame, categories=None) -> list[str]:
    """Requested categories, defaulting to every category with a label column.

    A requested category without its label column is an error.
    """
    if categories is None:
        return label_categories(df)
    cats = list(dict.fromkeys(categories))
    require_columns(df, [label_column(c) for c in cats], "snapshot table")
    return cats
