"""Reports on small tables whose results are set by hand. All values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from targetwise.jobs import training_sets as set_jobs
from targetwise.operators import audits, curves
from targetwise.sources import day_files
from targetwise.sources.tables import LOADS_SCHEMA, SCORED_SCHEMA
from tests.builders import snapshot_rows, user_day

SMALL = {"maxDepth": 3, "maxIter": 3, "maxBins": 32, "minInstancesPerNode": 5}


def at(text):
    return dt.datetime.fromisoformat(text)


def test_stale_runs(spark):
    day = dt.date(2020, 10, 31)
    scored = spark.createDataFrame(
        [(i, run, "fashion", anchor, "test", 1, 0.5, 0, at(when)) for i, (run, anchor, when) in enumerate([
            ("early", day, "2020-11-01T03:00"), ("early", day, "2020-11-05T03:00"), ("late", day, "2020-11-04T00:00"),
            ("old", dt.date(2020, 1, 1), "2020-01-02T00:00")])], SCORED_SCHEMA)
    loads = spark.createDataFrame([(1, "SG", day, at("2020-11-01T03:00"), "ok", "a"), (2, "SG", day, at("2020-11-03T00:00"), "ok", "b"),
                                   (3, "MY", day, at("2020-11-03T00:00"), "failed", "c"),
                                   (4, "MY", dt.date(2020, 10, 22), at("2020-11-09T00:00"), "ok", "d")], LOADS_SCHEMA)
    rows = snapshot_rows(spark, [
        *[dict(user_day(i, "2020-10-31"), load_id=1) for i in range(3)], *[dict(user_day(9, "2020-10-31"), load_id=2)] * 2,
        dict(user_day(1, "2020-10-31"), region="MY", load_id=3), dict(user_day(1, "2020-10-22"), region="MY", load_id=4),
        dict(user_day(1, "2020-10-21"), load_id=2), dict(user_day(1, "2020-10-30"), load_id=77)])
    found = {r["run_id"]: (r["n_rows"], r["n_late"], r["n_late_partitions"], r["late_share"])
             for r in audits.stale_runs(scored, rows, loads).collect()}
    assert found == {"early": (6, 3, 2, 0.5), "late": (6, 1, 1, 1 / 6), "old": (0, 0, 0, None)}


def test_calibration_and_top_lift(spark):
    rows = [("a", s, y) for s, y in [(0.9, 1), (0.9, 0), (0.5, 1)] + [(0.1, 0)] * 17] + [("one", 0.3, 1), ("one", 0.3, 0), ("none", 0.2, 0)]
    out = {r["g"]: r for r in curves.calibration_and_top_lift(
        spark.createDataFrame(rows + [("a", 1.0, 2), ("a", 1.0, None)], "g string, score double, label int"), ["g"]).collect()}
    assert (out["a"]["n_rows"], out["a"]["n_positive"]) == (20, 2)
    assert out["a"]["mean_score"] == pytest.approx((0.9 * 2 + 0.5 + 1.7) / 20)
    # Two of twenty rows reach 0.9, one of them positive: half against a tenth.
    assert out["a"]["top_lift"] == pytest.approx(5.0)
    assert out["one"]["top_lift"] == pytest.approx(1.0) and out["none"]["top_lift"] is None


def test_days_with_different_columns(spark, scratch):
    """Labels as text, a label column that came later, a missing feature and an absent day."""
    spark.createDataFrame([(1, "1", "F"), (1, "1", "F"), (2, "0", None), (3, "x", "")], "user_id int, label_a string, gender string").write.parquet(
        f"{scratch}/snapshot_date=2020-10-01")
    new = spark.createDataFrame([(1, 1, 0, "F", "20"), (4, None, 1, "M", None)], "user_id long, label_a int, label_b int, gender string, age_range string")
    new.write.parquet(f"{scratch}/snapshot_date=2020-10-03")
    new.write.parquet(f"{scratch}/snapshot_date=2020-10-04")
    found = {tuple(r) for r in day_files.mixed_schema_window(spark, scratch, "2020-10-03", 3).collect()}
    first, third = dt.date(2020, 10, 1), dt.date(2020, 10, 3)
    assert found == {("a", 1, 1, "unknown", "F", first, 2), ("a", 2, 0, "unknown", "unknown", first, 1), ("a", 3, None, "unknown", "", first, 1),
                     ("a", 1, 1, "20", "F", third, 1), ("a", 4, None, "unknown", "M", third, 1),
                     ("b", 1, 0, "20", "F", third, 1), ("b", 4, 1, "unknown", "M", third, 1)}
    skipped = {tuple(r) for r in day_files.read_day_window(spark, scratch, "2020-10-03", 3).skipped.collect()}
    absent = dt.date(2020, 10, 2)
    assert skipped == {("a", absent, "absent"), ("b", absent, "absent"), ("b", first, "no_label_column")}
    assert day_files.mixed_schema_window(spark, scratch, "2019-01-01", 2, ["a"]).count() == 0


def test_empty_windows_keep_a_row_for_each_category(spark, sf001):
    balance = set_jobs.window_class_balance(spark, sf001, anchor="2019-01-01", categories=["fashion", "beauty"]).collect()
    assert {tuple(r) for r in balance} == {("fashion", 0, 0, 0, 0.0), ("beauty", 0, 0, 0, 0.0)}
    stats = set_jobs.window_dedup_stats(spark, sf001, anchor="2019-01-01", categories=["fashion"]).collect()
    assert [tuple(r) for r in stats] == [("fashion", 0, 0, 0, 0, 0)]
