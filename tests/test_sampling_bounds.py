"""Sampled sets whose rows are random but whose counts have known binomial laws."""

import math

from pyspark.sql import functions as F

from targetwise.jobs import snapshots as snap_jobs, training_sets as jobs
from targetwise.plans import training_sets as ts
from targetwise.sources.tables import snapshots


def within(count, n, p, k=4.0):
    sd = math.sqrt(max(n * p * (1 - p), 1e-12))
    return abs(count - n * p) <= k * sd + 1e-9


def _split_probs(keep):
    return {"test": 0.05, "train": 0.95 * keep * 0.8, "validation": 0.95 * keep * 0.2}


def _counts(df, keys):
    return {tuple(r[k] for k in keys): r["n"] for r in df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).collect()}


def test_downsample_split_counts(spark, sf001):
    out = jobs.downsample_split(spark, sf001)
    q = {r["category"]: r["ratio"] for r in snap_jobs.anchor_day_class_ratio(
        spark, sf001, categories=["beauty", "electronics", "fashion", "home_living", "sports"]).collect()}
    ex = jobs.window_dedup(spark, sf001)
    totals = _counts(ex.withColumn("label", F.when(F.col("label").isin(0, 1), F.col("label"))), ["category", "label"])
    got = _counts(out.withColumn("label", F.when(F.col("label").isin(0, 1), F.col("label"))), ["category", "split", "label"])
    for (cat, label), n in totals.items():
        f = min(1.0, 2.0 * q[cat])
        keep = {1: 1.0, 0: f, None: 0.0}[label]
        for split, p in _split_probs(keep).items():
            assert within(got.get((cat, split, label), 0), n, p), (cat, split, label)


def test_legacy_counts(spark, sf001):
    out = jobs.legacy_strided_training_sets(spark, sf001)
    snaps = snapshots(spark, sf001)
    rate = {r["category"]: r["rate"] for r in snap_jobs.positive_rate_by_category(spark, sf001).collect()}
    rows = ts.strided_window_scan(snaps, "2020-10-31", 10, 3)
    for cat, q in rate.items():
        lab = F.col(f"label_{cat}")
        n = {k: rows.where(cond).count() for k, cond in ((1, lab == 1), (0, lab == 0))}
        f = min(1.0, 2.0 * q)
        got = _counts(out.where(F.col("category") == cat), ["split", "label"])
        for label, keep in ((1, 1.0), (0, f)):
            for split, p in _split_probs(keep).items():
                assert within(got.get((split, label), 0), n[label], p), (cat, split, label)


def test_user_disjoint_test_users(spark, sf001):
    out = jobs.user_disjoint_split(spark, sf001)
    users = _counts(jobs.window_dedup(spark, sf001).select("category", "user_id").distinct(), ["category"])
    test_users = _counts(out.where(F.col("split") == "test").select("category", "user_id").distinct(), ["category"])
    for (cat,), n in users.items():
        assert within(test_users.get((cat,), 0), n, 0.05), cat


def test_method_comparison_totals(spark, sf001):
    cmp = jobs.window_method_comparison(spark, sf001)
    pooled = jobs.pooled_training_sets(spark, sf001)
    want = _counts(pooled.where(F.col("label") == 1), ["category", "split"])
    for r in cmp.where(F.col("method") == "pooled").collect():
        assert r["n_positive"] == want.get((r["category"], r["split"]), 0)
    assert cmp.count() == 5 * 2 * 3
