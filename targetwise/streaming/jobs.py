"""Streaming jobs: snapshot ingest, running label counts, load arrivals and run metrics.

Each job is a Structured Streaming query with a checkpoint folder, so a stopped
job restarts where it left off. Sinks are exactly-once: tables are written
from ``foreachBatch`` by replacing exactly the partitions a batch touched,
which makes a replayed batch rewrite identical rows. With no watermark, late
rows update their own day however late they arrive.

The jobs run with an ``availableNow`` trigger by default: process what has
landed, then stop; schedule them to keep tables current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from targetwise.functions.digests import row_digest
from targetwise.operators import curves
from targetwise.operators.balance import class_counts
from targetwise.sources.tables import LOADS_SCHEMA, SCORED_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from targetwise.streaming.sources import stream_table
from targetwise.sources.sinks import write_partitioned

DAILY_COUNTS_SCHEMA = ("n_rows bigint, n_positive bigint, n_negative bigint, n_null bigint, n_invalid bigint, "
                       "category string, snapshot_date date")
ARRIVALS_SCHEMA = ("n_ok bigint, n_failed bigint, first_ok_at timestamp_ntz, last_ok_at timestamp_ntz, "
                   "region string, snapshot_date date")
RUN_METRICS_SCHEMA = "n_positive bigint, n_negative bigint, roc_auc double, pr_auc double, run_id string, split string"


# Rows that one task of the ingest compares and writes, about.
ROWS_PER_TASK = 300_000


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if trigger_once:
        q.awaitTermination()
    return q


def _replace_partitions(df: DataFrame, path: str, partition_cols) -> None:
    write_partitioned(df, path, partition_cols)


def snapshot_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, trigger_once: bool = True):
    """Stream snapshot rows into a table partitioned by region and day, dropping exact repeats.

    A row equal to one already written (in this or any earlier batch) is
    dropped; doubles compare by value (0.0 equals -0.0). Nothing is dropped for
    lateness. The table itself is the memory of what was seen: a batch is
    compared with the digests of the rows that earlier batches wrote to its
    regions and days, and no other state is kept. Below each region and day,
    the rows of a batch have a folder of their own, which a replay replaces.
    """
    rows = stream_table(spark, source, SNAPSHOT_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        # One row per region and day of the batch.
        sizes = batch.groupBy("region", "snapshot_date").agg(F.count(F.lit(1)).alias("n")).collect()
        earlier = _written_before(batch.sparkSession, sink, batch_id)
        if earlier is not None:
            touched = earlier.where(_one_of("region", {r["region"] for r in sizes}) & _one_of("snapshot_date", {r["snapshot_date"] for r in sizes}))
            seen = touched.select(*row_digest(touched, SNAPSHOT_COLUMNS))
            batch = batch.select("*", *row_digest(batch, SNAPSHOT_COLUMNS)).join(seen, seen.columns, "left_anti")
        # One shuffle both brings equal rows together and gathers those of a region and day into few files.
        # Ranges of even size keep a task small however many rows a batch, or one of its days, has.
        slots = 1 + max((r["n"] for r in sizes), default=0) // ROWS_PER_TASK
        tasks = 1 + sum(r["n"] for r in sizes) // ROWS_PER_TASK
        slot = F.pmod(row_digest(batch, SNAPSHOT_COLUMNS)[0], F.lit(slots)).alias("_slot")
        distinct_rows = batch.select(*SNAPSHOT_COLUMNS, slot).repartitionByRange(tasks, "region", "snapshot_date", "_slot").distinct()
        (distinct_rows.drop("_slot").withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("region", "snapshot_date", "batch_id").parquet(sink))

    return _run(rows.writeStream.foreachBatch(write), checkpoint, trigger_once)


def _one_of(column: str, values) -> Column:
    found = F.col(column).isin(*[v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _written_before(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    schema = T.StructType([*SNAPSHOT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(sink).where(F.col("batch_id") < batch_id)


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(sink).select(*SNAPSHOT_COLUMNS)


def daily_class_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, categories,
                       max_files_per_trigger: int | None = None, trigger_once: bool = True):
    """Keep per-category, per-day label counts current in ``sink`` (partitioned by category and day)."""
    rows = stream_table(spark, source, SNAPSHOT_SCHEMA, max_files_per_trigger)
    # One row of state per day holds the counts of all categories.
    counts = class_counts(rows, categories, ["snapshot_date"])

    def write(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch, sink, ["category", "snapshot_date"])

    builder = counts.writeStream.outputMode("update").foreachBatch(write)
    return _run(builder, checkpoint, trigger_once)


def read_daily_class_counts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(DAILY_COUNTS_SCHEMA).parquet(sink).select(
        "category", "snapshot_date", "n_rows", "n_positive", "n_negative", "n_null", "n_invalid")


def partition_arrivals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, trigger_once: bool = True):
    """Keep per (region, day) load counts and ok-load arrival times current in ``sink``."""
    loads = stream_table(spark, source, LOADS_SCHEMA, max_files_per_trigger)
    ok = F.col("status") == "ok"
    state = loads.groupBy("region", "snapshot_date").agg(
        F.count(F.when(ok, 1)).alias("n_ok"), F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
        F.min(F.when(ok, F.col("loaded_at"))).alias("first_ok_at"), F.max(F.when(ok, F.col("loaded_at"))).alias("last_ok_at"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _replace_partitions(batch, sink, ["region", "snapshot_date"])

    builder = state.writeStream.outputMode("update").foreachBatch(write)
    return _run(builder, checkpoint, trigger_once)


def read_partition_arrivals(spark: SparkSession, sink: str) -> DataFrame:
    df = spark.read.schema(ARRIVALS_SCHEMA).parquet(sink)
    return df.select("region", "snapshot_date", "n_ok", "n_failed", "first_ok_at", "last_ok_at",
                     F.datediff(F.to_date("last_ok_at"), F.col("snapshot_date")).cast("int").alias("max_lag_days"))


def run_metrics(spark: SparkSession, source: str, state: str, checkpoint: str,
                max_files_per_trigger: int | None = None, trigger_once: bool = True):
    """Keep counts and exact areas per run and split current while scored rows stream in.

    Each batch adds its score histogram (counts per run, split and score) to
    ``<state>/histogram``, partitioned by run and batch (replaced on replay).
    It then reads the histograms of the runs it touched, and no others, and
    replaces the metrics of the touched runs and splits in ``<state>/metrics``.
    """
    scored = stream_table(spark, source, SCORED_SCHEMA, max_files_per_trigger)
    hist_path, metrics_path = f"{state}/histogram", f"{state}/metrics"

    def write(batch: DataFrame, batch_id: int) -> None:
        part = curves.score_histogram(batch, ["run_id", "split"]).withColumn("batch_id", F.lit(batch_id))
        _replace_partitions(part, hist_path, ["run_id", "batch_id"])
        try:
            hist = batch.sparkSession.read.schema(part.schema).parquet(hist_path)
        except AnalysisException:
            # No labelled row has come yet, so nothing is written.
            hist = part
        touched = batch.select("run_id", "split").distinct()
        runs = [r["run_id"] for r in touched.select("run_id").distinct().collect()]
        current = hist.where(F.col("run_id").isin(runs)).join(touched, ["run_id", "split"], "left_semi").groupBy("run_id", "split", "score").agg(
            F.sum("p").alias("p"), F.sum("n").alias("n"))
        areas = curves.areas_from_cumulative(curves.cumulative_counts(current, ["run_id", "split"]), ["run_id", "split"])
        # A run and split seen only with unlabelled rows still gets a row, with zero counts.
        out = touched.join(areas, ["run_id", "split"], "left").select(
            "run_id", "split", F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
            F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"), "roc_auc", "pr_auc")
        _replace_partitions(out, metrics_path, ["run_id", "split"])

    builder = scored.writeStream.foreachBatch(write)
    return _run(builder, checkpoint, trigger_once)


def read_run_metrics(spark: SparkSession, state: str) -> DataFrame:
    df = spark.read.schema(RUN_METRICS_SCHEMA).parquet(f"{state}/metrics")
    return df.select("run_id", "split", "n_positive", "n_negative", "roc_auc", "pr_auc")
