"""Row preparation: fill, projection, class filter, example loading and aligned unions."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from targetwise.jobs import snapshots as jobs
from targetwise.operators import prepare
from targetwise.sources.tables import snapshots
from tests.builders import snapshot_rows, user_day


def test_fill_is_idempotent_and_leaves_text_alone(spark):
    rows = snapshot_rows(spark, [user_day(1, "2020-10-31", 1, None, ""), user_day(2, "2020-10-31", 0, " 25-34", None),
                                 user_day(3, "2020-10-31", 0, "unknown", "M ")])
    once = prepare.fill_missing_profile(rows)
    twice = prepare.fill_missing_profile(once)
    got = sorted((r["user_id"], r["age_range"], r["gender"]) for r in twice.collect())
    assert got == [(1, "unknown", ""), (2, " 25-34", "unknown"), (3, "unknown", "M ")]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_projection_multiplies_rows(spark, sf001):
    snaps = snapshots(spark, sf001)
    out = jobs.category_projection(spark, sf001)
    assert out.count() == snaps.count() * 5
    with pytest.raises(ValueError):
        jobs.category_projection(spark, sf001, categories=["groceries"])


def test_class_filter_is_disjoint(spark, sf001):
    pos = jobs.class_filter(spark, sf001, k=1)
    neg = jobs.class_filter(spark, sf001, k=0)
    assert pos.join(neg, ["user_id", "snapshot_date", "region", "age_range", "gender"], "inner").where(
        pos["label"] == neg["label"]).count() == 0
    assert pos.where(F.col("label") != 1).count() == 0


def test_load_examples_lists_id_once(spark):
    rows = snapshot_rows(spark, [user_day(1, "2020-10-31", 1, None, "F")])
    out = prepare.load_examples(rows, "fashion", features=("user_id", "age_range", "gender", "user_id"))
    assert out.columns == ["user_id", "label", "age_range", "gender"]
    assert out.first()["age_range"] == "unknown"
    with pytest.raises(ValueError):
        prepare.load_examples(rows, "groceries")


def test_union_aligned_by_name(spark):
    first = spark.createDataFrame([(1, 0, "a", "F")], "user_id bigint, label int, age_range string, gender string")
    later = spark.createDataFrame([("M", "SG", "b", 1, 2)], "gender string, region string, age_range string, label int, user_id bigint")
    out = prepare.union_aligned([first, later])
    assert out.columns == ["user_id", "label", "age_range", "gender"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 0, "a", "F"), (2, 1, "b", "M")]
    with pytest.raises((ValueError, AnalysisException)):
        prepare.union_aligned([first, later.drop("gender")])


def test_missing_label_column_fails_ratio(spark, sf001):
    out = {r["category"]: r for r in jobs.anchor_day_class_ratio(spark, sf001).collect()}
    assert out["groceries"]["status"] == "failed" and out["groceries"]["ratio"] == 0.0
    assert out["fashion"]["status"] == "ok"
