"""Streaming jobs: final tables equal their batch counterparts, also across a stop and restart."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from targetwise.jobs import scores as score_jobs, snapshots as snap_jobs, training_sets as set_jobs
from targetwise.sources.tables import SCORED_SCHEMA, SNAPSHOT_COLUMNS, read_table
from targetwise.streaming import incremental as inc
from targetwise.streaming import jobs as S
from tests.builders import snapshot_rows, user_day
from tests.compare import rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_ingest_survives_restart(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/user_snapshots.parquet")
    src = f"{scratch}/src"
    early = snaps.where(F.col("snapshot_date") < "2020-10-15")
    late = snaps.where(F.col("snapshot_date") >= "2020-10-10")   # overlaps: repeats across batches
    _land(early, src, "batch=1")
    S.snapshot_ingest(spark, src, f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1)
    _land(late, src, "batch=2")
    S.snapshot_ingest(spark, src, f"{scratch}/sink", f"{scratch}/ck", max_files_per_trigger=1)
    got = S.read_ingested(spark, f"{scratch}/sink")
    assert rows(got.toPandas()) == rows(snaps.select(*SNAPSHOT_COLUMNS).distinct().toPandas())


def test_ingest_keeps_no_rows_beside_its_table(spark, scratch):
    source, sink, log = f"{scratch}/source", f"{scratch}/sink", f"{scratch}/log"
    days = [user_day(1, "2020-10-30", 1, spend_30d=0.0), user_day(1, "2020-10-30", 1, spend_30d=-0.0), user_day(1, "2020-10-31", None, "a"),
            user_day(1, "2020-10-31", None, None, "a")]
    for batch in (days[:3], days[1:], days):
        snapshot_rows(spark, batch).coalesce(1).write.mode("append").parquet(source)
        S.snapshot_ingest(spark, source, sink, log)
    want = [(30, None, None), (31, "a", None), (31, None, "a")]

    def found():
        return sorted(((r["snapshot_date"].day, r["age_range"], r["gender"]) for r in S.read_ingested(spark, sink).collect()), key=str)

    assert found() == want
    assert not glob.glob(f"{log}/state/**/*.*", recursive=True)
    # As if the job had stopped after writing its second and third batch: both run again.
    for file in glob.glob(f"{log}/commits/[12]") + glob.glob(f"{log}/commits/.[12].crc"):
        os.remove(file)
    S.snapshot_ingest(spark, source, sink, log)
    assert found() == want


def test_daily_counts_survive_restart(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/user_snapshots.parquet")
    src = f"{scratch}/src"
    cats = ["beauty", "electronics", "fashion", "home_living", "sports"]
    _land(snaps.where(F.col("region") < "MY"), src, "batch=1")
    S.daily_class_counts(spark, src, f"{scratch}/t", f"{scratch}/ck", cats)
    _land(snaps.where(F.col("region") >= "MY"), src, "batch=2")   # late rows for the same days
    S.daily_class_counts(spark, src, f"{scratch}/t", f"{scratch}/ck", cats)
    got = S.read_daily_class_counts(spark, f"{scratch}/t")
    want = snap_jobs.daily_class_balance(spark, sf001).drop("ratio")
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_run_metrics_match_batch(spark, sf001, scratch):
    scored = spark.read.parquet(f"{sf001}/scored_examples.parquet")
    src = f"{scratch}/src"
    _land(scored.where(F.col("example_id") % 2 == 0), src, "batch=1")
    _land(scored.where(F.col("example_id") % 2 == 1), src, "batch=2")
    S.run_metrics(spark, src, f"{scratch}/state", f"{scratch}/ck", max_files_per_trigger=1)
    got = S.read_run_metrics(spark, f"{scratch}/state")
    want = score_jobs.run_metrics_summary(spark, sf001).select("run_id", "split", "n_positive", "n_negative",
                                                                "roc_auc", "pr_auc")
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_incremental_window_resumes(spark, sf001, scratch):
    snaps = spark.read.parquet(f"{sf001}/user_snapshots.parquet")
    cats = ["beauty", "electronics", "fashion", "home_living", "sports"]
    inc.advance(spark, snaps, scratch, cats, dt.date(2020, 10, 25))
    assert inc.last_completed_day(spark, scratch) == dt.date(2020, 10, 25)
    got = inc.advance(spark, snaps, scratch, cats, dt.date(2020, 10, 31))
    want = set_jobs.window_dedup(spark, sf001)
    assert rows(got.toPandas()) == rows(want.toPandas())
    finished = inc.finished(spark, scratch)
    inc.advance(spark, snaps, scratch, cats, dt.date(2020, 10, 31))
    assert inc.finished(spark, scratch).count() == finished.distinct().count()


def test_incremental_window_follows_late_rows(spark, scratch):
    table, state = f"{scratch}/table", f"{scratch}/state"

    def users(anchor):
        found = inc.advance(spark, spark.read.parquet(table), state, ["fashion"], dt.date.fromisoformat(anchor), 3)
        return sorted((r["user_id"], r["day"].day, r["n_rows"]) for r in found.collect())

    def land(*user_days):
        snapshot_rows(spark, [user_day(u, d, 1) for u, d in user_days]).coalesce(1).write.mode("append").partitionBy(
            "snapshot_date").parquet(table)

    land((1, "2020-10-27"), (2, "2020-10-28"), (3, "2020-10-30"))
    assert users("2020-10-30") == [(2, 28, 1), (3, 30, 1)]
    assert inc.finished(spark, state).count() == 2
    land((4, "2020-10-29"), (2, "2020-10-28"))
    assert users("2020-10-30") == [(2, 28, 2), (3, 30, 1), (4, 29, 1)]
    assert users("2020-10-31") == [(3, 30, 1), (4, 29, 1)]
    assert users("2020-10-28") == [(1, 27, 1), (2, 28, 2)]
    assert users("2020-11-20") == []


def test_partition_arrivals_match_batch(spark, sf001, scratch):
    loads = spark.read.parquet(f"{sf001}/snapshot_loads.parquet")
    src = f"{scratch}/src"
    _land(loads.where(F.col("loaded_at") < "2020-10-15"), src, "batch=1")
    S.partition_arrivals(spark, src, f"{scratch}/t", f"{scratch}/ck")
    _land(loads.where(F.col("loaded_at") >= "2020-10-15"), src, "batch=2")
    S.partition_arrivals(spark, src, f"{scratch}/t", f"{scratch}/ck")
    ok = F.col("status") == "ok"
    want = loads.groupBy("region", "snapshot_date").agg(
        F.count(F.when(ok, 1)).alias("n_ok"), F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
        F.min(F.when(ok, F.col("loaded_at"))).alias("first_ok_at"), F.max(F.when(ok, F.col("loaded_at"))).alias("last_ok_at"),
    ).withColumn("max_lag_days", F.datediff(F.to_date("last_ok_at"), "snapshot_date"))
    assert rows(S.read_partition_arrivals(spark, f"{scratch}/t").toPandas()) == rows(want.toPandas())


def test_streams_read_folders_by_uri(spark, sf001, scratch):
    table = f"{scratch}/scored_examples.parquet"
    spark.read.parquet(f"{sf001}/scored_examples.parquet").limit(500).write.parquet(table)
    for i, path in enumerate((table, f"file://{table}", f"{sf001}/scored_examples.parquet", f"file://{sf001}/scored_examples.parquet")):
        S.stream_table(spark, path, SCORED_SCHEMA).writeStream.format("parquet").option(
            "checkpointLocation", f"{scratch}/log{i}").trigger(availableNow=True).start(f"{scratch}/out{i}").awaitTermination()
    counts = [spark.read.parquet(f"{scratch}/out{i}").count() for i in range(4)]
    assert counts[0] == counts[1] == 500 and counts[2] == counts[3] > 500


def test_run_metrics_start_with_unlabelled_rows(spark, sf001, scratch):
    table = f"{scratch}/scores"
    spark.read.parquet(f"{sf001}/scored_examples.parquet").withColumn("label", F.lit(None).cast("int")).limit(50).coalesce(1).write.parquet(table)
    S.run_metrics(spark, table, f"{scratch}/state", f"{scratch}/log")
    found = spark.read.parquet(f"{scratch}/state/metrics")
    assert found.count() > 0 and found.where("n_positive + n_negative > 0").count() == 0


def test_run_metrics_read_only_the_runs_of_a_batch(spark, sf001, scratch):
    source, state, log = f"{scratch}/scored", f"{scratch}/state", f"{scratch}/log"
    scored = read_table(spark, sf001, "scored_examples")
    first, second = sorted(r["run_id"] for r in scored.select("run_id").distinct().limit(2).collect())
    scored.where(F.col("run_id") == first).write.parquet(source)
    S.run_metrics(spark, source, state, log)
    before = S.read_run_metrics(spark, state).collect()
    # Damaged on purpose: a batch of another run must not open this file.
    for file in glob.glob(f"{state}/histogram/run_id={first}/**/*.parquet", recursive=True):
        with open(file, "wb") as out:
            out.write(b"not a table")
    scored.where(F.col("run_id") == second).write.mode("append").parquet(source)
    S.run_metrics(spark, source, state, log)
    after = S.read_run_metrics(spark, state).collect()
    assert {r["run_id"] for r in after} == {first, second} and set(before) < set(after)
