"""Loading delivered snapshot batches into the partitioned snapshot table.

Rows carry the ``load_id`` of the batch that wrote them. All delivered rows are
kept in one table, partitioned ``region=/snapshot_date=/delivery=``, with the
``reason`` for which a failed or unknown load is in quarantine, NULL for an ok
one. The loads of one delivery share the folders of their regions and days, so
the number of files follows the days and the data, not the number of loads.

The table's ``_loads`` folder lists the loads of each delivery, and the rows of
a load are those of its latest one: a re-delivered load replaces its own rows
and nothing else, late batches of the same day stay, and a load whose status
has changed is never both loaded and in quarantine. A delivery counts from the
moment its list is written, so a failed one changes nothing. ``read_loaded``
and ``read_quarantine`` read the two sides. Nothing is deleted; replaced
deliveries can be pruned by retention.

The load table is joined by ``load_id`` after a semi-join filter of the
rows: adaptive execution broadcasts it when its runtime size allows and
splits a skewed load otherwise.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetwise.sources.tables import SNAPSHOT_COLUMNS, SNAPSHOT_REQUIRED, SNAPSHOT_SCHEMA, require_columns
from targetwise.sources.sinks import write_partitioned

PARTITIONS = ("region", "snapshot_date", "delivery")
DELIVERED_SCHEMA = "region string, snapshot_date date, load_id bigint, delivery string"
REASON_FAILED = "failed_load"
REASON_UNKNOWN = "unknown_load"


def conform(rows: DataFrame) -> DataFrame:
    """Rows in the declared snapshot schema: required columns must exist, others may be absent (NULL)."""
    require_columns(rows, SNAPSHOT_REQUIRED, "delivered rows")
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        c = F.col(f.name) if f.name in rows.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def classify(rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Rows with ``reason``: NULL for rows of ok loads, else why they are quarantined."""
    status = loads.select("load_id", "status")
    j = rows.join(status, "load_id", "left")
    reason = F.when(F.col("status") == "ok", F.lit(None).cast("string")).when(
        F.col("status").isNull(), REASON_UNKNOWN).otherwise(REASON_FAILED)
    return j.select(*SNAPSHOT_COLUMNS, reason.alias("reason"))


def load_batches(rows: DataFrame, loads: DataFrame, table: str) -> None:
    """Write delivered rows into ``table``, replacing only delivered loads."""
    spark = rows.sparkSession
    delivery = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
    write_partitioned(classify(conform(rows), loads).withColumn("delivery", F.lit(delivery)), table, PARTITIONS)
    written = _all_rows(spark, table).where(F.col("delivery") == delivery)
    written.select("region", "snapshot_date", "load_id", "delivery").distinct().write.mode("append").parquet(f"{table}/_loads")


def _all_rows(spark: SparkSession, table: str) -> DataFrame:
    schema = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("delivery", T.StringType())])
    return spark.read.schema(schema).parquet(table)


def _read(spark: SparkSession, table: str) -> DataFrame:
    """Each load's rows of its latest delivery."""
    delivered = spark.read.schema(DELIVERED_SCHEMA).parquet(f"{table}/_loads")
    finished = [r["delivery"] for r in delivered.select("delivery").distinct().collect()]
    rows = _all_rows(spark, table).where(F.col("delivery").isin(finished))
    if len(finished) < 2:
        return rows
    load = ["region", "snapshot_date", "load_id"]
    latest = delivered.groupBy(*load).agg(F.max("delivery").alias("latest"))
    replaced = delivered.join(latest, load).where(F.col("delivery") < F.col("latest")).select(*load, "delivery")
    # One short row per load that was delivered again.
    return rows.join(F.broadcast(replaced), [*load, "delivery"], "left_anti")


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """Rows of ok loads."""
    return _read(spark, table).where(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Rows of failed and unknown loads, with the reason."""
    return _read(spark, table).where(F.col("reason").isNotNull()).select(*SNAPSHOT_COLUMNS, "reason")
