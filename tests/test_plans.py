"""Physical plans: pruned scans on a partitioned table, pushed filters, no Python evaluation."""

import pytest
from pyspark.sql import functions as F

from targetwise.jobs import scores, snapshots as snap_jobs, training_sets as set_jobs
from targetwise.sources import scans
from targetwise.sources.tables import read_snapshots


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("layout") / "user_snapshots")
    spark.read.parquet(f"{sf001}/user_snapshots.parquet").write.partitionBy("region", "snapshot_date").parquet(path)
    return path


def test_window_scan_prunes_partitions(spark, sf001, partitioned):
    snaps = read_snapshots(spark, partitioned)
    flat = read_snapshots(spark, f"{sf001}/user_snapshots.parquet")
    window = scans.rolling_window_scan(snaps, "2020-10-31", 10, regions=["SG"])
    text = plan(window)
    assert "PartitionFilters: [isnotnull(snapshot_date" in text and "region" in text.split("PartitionFilters")[1]
    assert window.columns == flat.columns
    assert window.count() == scans.rolling_window_scan(flat, "2020-10-31", 10, regions=["SG"]).count()


def test_flat_scan_pushes_day_filter(spark, sf001):
    text = plan(snap_jobs.rolling_window_scan(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), GreaterThanOrEqual(snapshot_date,2020-10-22)" in text


@pytest.mark.parametrize("job", [set_jobs.split_class_counts, set_jobs.window_dedup_stats, snap_jobs.daily_class_balance,
                                 snap_jobs.late_rows_report, scores.feature_signal_auc, scores.score_threshold_curve])
def test_no_python_in_data_plans(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_column_pruning(spark, sf001):
    text = plan(set_jobs.window_class_balance(spark, sf001))
    read = text.split("ReadSchema: ")[1].split(">")[0]
    assert "acquisition_channel" not in read and "spend_30d" not in read
