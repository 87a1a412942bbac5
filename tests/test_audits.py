"""Approximate reports within their error bounds, and report laws."""

from pyspark.sql import functions as F

from targetwise.jobs import scores, snapshots as jobs
from targetwise.operators import audits
from tests.builders import snapshot_rows, user_day


def test_active_users_within_five_percent(spark, sf001):
    approx = jobs.active_users_approx(spark, sf001)
    snaps = spark.read.parquet(f"{sf001}/user_snapshots.parquet")
    exact = snaps.groupBy("region", "snapshot_date").agg(F.countDistinct("user_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    for r in approx.join(exact, ["region", "snapshot_date"]).collect():
        assert r["n_rows"] == r["n"]
        assert abs(r["n_users_approx"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantiles_within_rank_error(spark, sf001):
    q = {(r["run_id"], r["split"]): r for r in scores.score_quantiles_approx(spark, sf001).collect()}
    scored = spark.read.parquet(f"{sf001}/scored_examples.parquet").select("run_id", "split", "score").toPandas()
    for (run, split), grp in scored.groupby(["run_id", "split"]):
        r = q[(run, split)]
        n = len(grp)
        assert r["n_rows"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for quant, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in set(grp["score"])
            assert (grp["score"] < v).sum() <= quant * n + 0.01 * n
            assert (grp["score"] <= v).sum() >= quant * n - 0.01 * n


def test_daily_balance_law(spark, sf001):
    bad = jobs.daily_class_balance(spark, sf001).where(
        F.col("n_rows") != F.col("n_positive") + F.col("n_negative") + F.col("n_null") + F.col("n_invalid"))
    assert bad.count() == 0


def test_coverage_flags(spark, sf001):
    cov = jobs.window_coverage(spark, sf001, anchor="2020-10-31", n_days=10)
    assert cov.where(F.col("present") != (F.col("n_rows") > 0)).count() == 0
    assert cov.select("region").distinct().count() * 10 == cov.count()


def _days(spark):
    return snapshot_rows(spark, [
        user_day(1, "2020-10-31", 1, "a", None, spend_30d=0.0), user_day(1, "2020-10-31", 1, "a", None, spend_30d=-0.0),
        user_day(1, "2020-10-31", 1, None, "a", spend_30d=0.0), user_day(2, "2020-10-31", 1, "a"),
        user_day(2, "2020-10-31", 1, "a", load_id=2), user_day(2, "2020-10-30", 1, "a")])


def _grouped(df):
    """The grouping keys of a report's plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "HashAggregate" in line or "SortAggregate" in line]


def test_repeated_rows_are_found_by_digest(spark):
    found = audits.duplicate_rows_report(_days(spark))
    assert sorted((r["snapshot_date"].day, r["n_rows"], r["n_distinct"], r["n_repeated"]) for r in found.collect()) == [(30, 1, 1, 0), (31, 5, 4, 1)]
    assert not any("acquisition_channel" in line for line in _grouped(found))


def test_user_days_of_several_rows_are_found_by_digest(spark):
    found = audits.multi_row_user_days(_days(spark))
    assert [(r["user_id"], r["snapshot_date"].day, r["n_rows"], r["n_distinct"], r["n_regions"]) for r in found.collect()] == [(1, 31, 3, 2, 1)]
    assert not any("acquisition_channel" in line for line in _grouped(found))
