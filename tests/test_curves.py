"""Ranking metrics: fixed cases, brute force, Spark's evaluator, and skewed groups."""

import math
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from targetwise.operators import curves

CASES = [
    ([(.9, 1), (.8, 0), (.8, 1), (.6, 1), (.4, 0), (.4, 0), (.2, 1), (.1, 0)], 0.71875, 0.769345),
    ([(.9, 0), (.5, 1), (.1, 0)], 0.5, 0.25),
    ([(.5, 0), (.5, 0), (.5, 0), (.5, 1)], 0.5, 0.25),
]


def frame(spark, pairs, group="g"):
    return spark.createDataFrame([(group, float(s), lab) for s, lab in pairs], "g string, score double, label int")


@pytest.mark.parametrize("pairs,roc,pr", CASES)
def test_fixed_cases(spark, pairs, roc, pr):
    r = curves.grouped_auc(frame(spark, pairs), ["g"]).first()
    assert r["roc_auc"] == pytest.approx(roc, abs=1e-6)
    assert r["pr_auc"] == pytest.approx(pr, abs=1e-6)


def brute(pairs):
    pos = [s for s, lab in pairs if lab == 1]
    neg = [s for s, lab in pairs if lab == 0]
    roc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    thresholds = sorted({s for s, lab in pairs if lab in (0, 1)}, reverse=True)
    area, prev_r, prev_p = 0.0, 0.0, None
    for t in thresholds:
        tp = sum(1 for s, lab in pairs if lab == 1 and s >= t)
        fp = sum(1 for s, lab in pairs if lab == 0 and s >= t)
        rec, prec = tp / len(pos), tp / (tp + fp)
        prev_p = prec if prev_p is None else prev_p
        area += (rec - prev_r) * (prec + prev_p) / 2
        prev_r, prev_p = rec, prec
    return roc, area


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_matches_brute_force_across_buckets(spark, buckets):
    rng = random.Random(7)
    groups = {}
    for g, n in (("hot", 900), ("a", 40), ("b", 7)):
        groups[g] = [(round(rng.random(), 2), rng.choice([0, 1, 1, None, 2])) for _ in range(n)]
    rows = [(g, float(s), lab) for g, ps in groups.items() for s, lab in ps]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r for r in curves.grouped_auc(df, ["g"], num_buckets=buckets).collect()}
    for g, ps in groups.items():
        roc, pr = brute([(s, lab) for s, lab in ps if lab in (0, 1)])
        assert got[g]["roc_auc"] == pytest.approx(roc, abs=1e-9)
        assert got[g]["pr_auc"] == pytest.approx(pr, abs=1e-9)


def test_matches_spark_evaluator_without_bins(spark):
    rng = random.Random(3)
    pairs = [(rng.random() ** 2, int(rng.random() < 0.3)) for _ in range(2000)]
    df = spark.createDataFrame([(Vectors.dense([1 - s, s]), float(lab)) for s, lab in pairs], ["raw", "label"])
    for metric, col in (("areaUnderROC", "roc_auc"), ("areaUnderPR", "pr_auc")):
        want = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName=metric, numBins=0).evaluate(df)
        got = curves.grouped_auc(frame(spark, pairs), ["g"]).first()[col]
        assert got == pytest.approx(want, abs=1e-9)


def test_undefined_areas_are_null(spark):
    only_pos = curves.grouped_auc(frame(spark, [(.3, 1), (.4, 1)]), ["g"]).first()
    only_neg = curves.grouped_auc(frame(spark, [(.3, 0)]), ["g"]).first()
    assert only_pos["roc_auc"] is None and only_pos["pr_auc"] == pytest.approx(1.0)
    assert only_neg["roc_auc"] is None and only_neg["pr_auc"] is None


def test_threshold_curve_laws(spark):
    pairs = CASES[0][0]
    pts = curves.threshold_curve(frame(spark, pairs), ["g"], num_buckets=2).orderBy(F.col("threshold").desc()).collect()
    assert [r["threshold"] for r in pts] == [.9, .8, .6, .4, .2, .1]
    assert [(r["tp"], r["fp"]) for r in pts] == [(1, 0), (2, 1), (3, 1), (3, 3), (4, 3), (4, 4)]
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0


def test_binned_areas_close_to_exact(spark, sf001):
    scored = spark.read.parquet(f"{sf001}/scored_examples.parquet")
    exact = {(r["run_id"], r["split"]): r for r in curves.grouped_auc(scored, ["run_id", "split"]).collect()}
    for r in curves.binned_auc(scored, ["run_id", "split"]).collect():
        e = exact[(r["run_id"], r["split"])]
        assert (r["n_positive"], r["n_negative"]) == (e["n_positive"], e["n_negative"])
        for col in ("roc_auc", "pr_auc"):
            if e[col] is None:
                assert r[col] is None
            else:
                assert abs(r[col] - e[col]) <= 0.02 * abs(e[col])


@pytest.mark.parametrize("pairs", [
    # Nearly all scores in a sliver below one outlier.
    [(i / 1e7, int(i >= 4990)) for i in range(5000)] + [(1.0, 0)],
    # Heavy ties.
    [((i % 7) / 10, int(i % 11 < i % 7)) for i in range(5000)],
    # Few positives, all on top.
    [(i / 5000, int(i >= 4997)) for i in range(5000)],
])
def test_binned_areas_hold_for_uneven_scores(spark, pairs):
    exact = curves.grouped_auc(frame(spark, pairs), ["g"]).first()
    found = curves.binned_auc(frame(spark, pairs), ["g"]).first()
    assert found["roc_auc"] == pytest.approx(exact["roc_auc"], rel=0.02)
    assert found["pr_auc"] == pytest.approx(exact["pr_auc"], rel=0.02)


def test_decile_lift_against_brute_force(spark):
    rng = random.Random(11)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.2 + 0.5 * (i % 3 == 0))) for i in range(997)]
    got = {r["decile"]: r for r in curves.decile_lift(frame(spark, pairs), ["g"]).collect()}
    scores = sorted(s for s, _ in pairs)
    n = len(scores)
    # Smallest value with at least q of the rows at or below it (exact at this size).
    cuts = [scores[max(0, math.ceil(q / 10 * n) - 1)] for q in range(1, 10)]
    want = {}
    for s, lab in pairs:
        d = 10 - sum(1 for c in cuts if s >= c)
        rows_, pos = want.get(d, (0, 0))
        want[d] = (rows_ + 1, pos + lab)
    assert {d: (r["n_rows"], r["n_positive"]) for d, r in got.items()} == want
    base = sum(lab for _, lab in pairs) / n
    cum = 0
    for d in sorted(want):
        cum += want[d][1]
        assert got[d]["lift"] == pytest.approx(want[d][1] / want[d][0] / base)
        assert got[d]["cum_capture"] == pytest.approx(cum / sum(lab for _, lab in pairs))
