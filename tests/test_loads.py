"""Partitioned loading: successful loads only, quarantine reasons, re-delivery replaces its own rows."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from targetwise.sources import loads as L
from tests.builders import snapshot_rows, user_day

LOADS = "load_id bigint, region string, snapshot_date date, loaded_at timestamp_ntz, status string, source_path string"


def _loads(spark):
    t = dt.datetime(2020, 11, 1, 3)
    d = dt.date(2020, 10, 31)
    # Made-up load records for the test.
    return spark.createDataFrame([(1, "SG", d, t, "ok", "a"), (2, "SG", d, t, "failed", "b"), (3, "SG", d, t, "ok", "c")], LOADS)


def test_quarantine_and_redelivery(spark, scratch):
    first = snapshot_rows(spark, [user_day(i, "2020-10-31", 1, "a", "F", load_id=lid) for i, lid in
                                  ((1, 1), (2, 1), (3, 2), (4, 9), (5, 3))])
    table = f"{scratch}/t"
    L.load_batches(first, _loads(spark), table)
    assert sorted(r["user_id"] for r in L.read_loaded(spark, table).collect()) == [1, 2, 5]
    reasons = {r["user_id"]: r["reason"] for r in L.read_quarantine(spark, table).collect()}
    assert reasons == {3: L.REASON_FAILED, 4: L.REASON_UNKNOWN}
    again = snapshot_rows(spark, [user_day(6, "2020-10-31", 0, "b", "M", load_id=1)])
    L.load_batches(again, _loads(spark), table)
    L.load_batches(again, _loads(spark), table)
    assert sorted(r["user_id"] for r in L.read_loaded(spark, table).collect()) == [5, 6]


def test_changed_status_moves_a_load(spark, scratch):
    rows = snapshot_rows(spark, [user_day(i, "2020-10-31", 1, load_id=i) for i in (1, 2, 3)])
    L.load_batches(rows, _loads(spark), scratch)
    swapped = _loads(spark).withColumn("status", F.expr("CASE load_id WHEN 1 THEN 'failed' ELSE 'ok' END"))
    L.load_batches(rows.where("load_id < 3"), swapped, scratch)
    assert sorted(r["user_id"] for r in L.read_loaded(spark, scratch).collect()) == [2, 3]
    assert [r["user_id"] for r in L.read_quarantine(spark, scratch).collect()] == [1]


def test_loads_of_a_day_share_files(spark, scratch):
    rows = snapshot_rows(spark, [user_day(i, "2020-10-31", 1, load_id=i) for i in range(100)])
    L.load_batches(rows, _loads(spark), scratch)
    assert len(glob.glob(f"{scratch}/region=SG/**/*.parquet", recursive=True)) < 10
    L.load_batches(rows.where("load_id = 3").withColumn("label_fashion", F.lit(0)), _loads(spark), scratch)
    assert sorted((r["load_id"], r["label_fashion"]) for r in L.read_loaded(spark, scratch).collect()) == [(1, 1), (3, 0)]
    assert L.read_quarantine(spark, scratch).count() == 98


def test_missing_required_column_fails(spark, scratch):
    rows = snapshot_rows(spark, [user_day(1, "2020-10-31", 1)]).drop("load_id")
    with pytest.raises(ValueError):
        L.load_batches(rows, _loads(spark), f"{scratch}/t")


def test_table_job_keeps_ok_rows(spark, sf001, scratch):
    from targetwise.jobs.streams import snapshot_partition_load
    out = snapshot_partition_load(spark, sf001, output=scratch)
    loads = spark.read.parquet(f"{sf001}/snapshot_loads.parquet")
    ok = spark.read.parquet(f"{sf001}/user_snapshots.parquet").join(
        loads.where(F.col("status") == "ok").select("load_id"), "load_id", "left_semi")
    assert out.count() == ok.count()


def test_label_columns_of_all_days_are_read(spark, scratch):
    from targetwise.sources.tables import label_categories, read_snapshots
    for day, columns in (("2020-10-30", ["label_fashion"]), ("2020-10-31", ["label_fashion", "label_sports"])):
        rows = snapshot_rows(spark, [dict(user_day(1, day, 1), label_sports=0)])
        rows.select("user_id", "region", "snapshot_date", *columns).write.mode("append").parquet(scratch)
    found = read_snapshots(spark, scratch)
    assert label_categories(found) == ["fashion", "sports"]
    assert [r["label_sports"] for r in found.orderBy("snapshot_date").collect()] == [None, 0]
