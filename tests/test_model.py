"""Models: collapsed training equals plain training, round trips, unseen values, planted signal, importance."""

import pytest
from pyspark.sql import functions as F

from targetwise.jobs import models as jobs
from targetwise.plans import training_sets as ts
from targetwise.sources.tables import snapshots
from tests.builders import snapshot_rows, user_day

SMALL = {"maxDepth": 4, "maxIter": 4, "maxBins": 32, "minInstancesPerNode": 40}


@pytest.fixture(scope="module")
def fashion_sets(spark, sf001):
    return ts.pooled_training_sets(snapshots(spark, sf001), "2020-10-31", categories=["fashion"]).sets.cache()


def test_importance_shares(spark, sf001):
    out = jobs.feature_importance_report(spark, sf001, categories=["fashion"], params=SMALL).collect()
    assert {r["feature"] for r in out} == {"age_range", "gender"}
    total = sum(r["importance"] for r in out)
    assert all(r["importance"] >= 0 for r in out) and (total == pytest.approx(1.0) or total == 0.0)


def test_top_k_is_exact(spark, sf001):
    top = jobs.target_audience_top_k(spark, sf001, k=50, categories=["fashion"], params=SMALL).toPandas()
    scored = jobs.score_users_for_targeting(spark, sf001, categories=["fashion"], params=SMALL).toPandas()
    best = scored.groupby("user_id")["score"].max().reset_index().sort_values(["score", "user_id"], ascending=[False, True])
    assert list(top.sort_values("rank")["user_id"]) == list(best["user_id"][:50])


def test_replaced_snapshots_get_new_models(spark, sf001, scratch):
    table = f"{scratch}/user_snapshots.parquet"
    week = snapshots(spark, sf001).where("snapshot_date > '2020-10-24'").coalesce(1)
    means = []
    for label in ("label_fashion", "1 - label_fashion"):
        week.withColumn("label_fashion", F.expr(label)).write.mode("overwrite").parquet(table)
        scored = jobs.score_users_for_targeting(spark, scratch, categories=["fashion"], params=SMALL)
        means.append(scored.agg(F.avg("score")).first()[0])
    assert abs(means[0] - means[1]) > 0.01


def test_scoring_reads_the_snapshots_once(spark, sf001, scratch):
    jobs.category_model_fit_and_save(spark, sf001, categories=["beauty", "fashion"], params=SMALL, model_root=scratch)
    scored = jobs.score_users_for_targeting(spark, sf001, params=SMALL, model_root=scratch)
    plan = scored._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1


def test_numeric_training_run(spark, scratch):
    """Invented rows: spend alone decides the label; a feature that is missing fails every category."""
    rows = [dict(user_day(i, "2020-10-31", int(i % 200 > 120), None, "F"), spend_30d=None if i % 200 == 150 else float(i % 200))
            for i in range(3000)]
    table = snapshot_rows(spark, rows + rows[:50])
    table.write.parquet(f"{scratch}/user_snapshots.parquet")
    run = dict(categories=["fashion", "toys"], params=SMALL, n_days=3)
    out = {(r["category"], r["split"]): r for r in
           jobs.numeric_feature_training_run(spark, scratch, output=f"{scratch}/a", **run).collect()}
    assert len(out) == 6 and {r["status"] for (c, _), r in out.items() if c == "toys"} == {"failed"}
    assert all(out["fashion", s]["roc_auc"] > 0.95 for s in ("train", "validation", "test"))
    assert sum(r["n_positive"] for (c, _), r in out.items() if c == "fashion") == sum(i % 200 > 120 for i in range(3000))
    missing = jobs.numeric_feature_training_run(spark, scratch, output=f"{scratch}/b", features=("gender", "height"), **run)
    assert {r["status"] for r in missing.collect()} == {"failed"} and missing.count() == 6
