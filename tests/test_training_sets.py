"""Training-set construction: dedup, balance and split rules, on built rows and on the tables."""

import math

from pyspark.sql import functions as F

from targetwise.jobs import training_sets as jobs
from targetwise.operators.examples import collapse_examples, distinct_examples, example_rows
from targetwise.plans import training_sets as ts
from targetwise.sources.tables import snapshots
from tests.builders import snapshot_rows, user_day


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_dedup_keeps_changed_labels_and_latest_day(spark):
    rows = snapshot_rows(spark, [
        user_day(1, "2020-10-30", 0, "25-34", "F"),
        user_day(1, "2020-10-31", 0, "25-34", "F"),     # same example on a later day
        user_day(1, "2020-10-31", 0, "25-34", "F"),     # exact repeat
        user_day(1, "2020-10-29", 1, "25-34", "F"),     # label changed
        user_day(2, "2020-10-31", 1, None, None),       # NULL profile becomes 'unknown'
        user_day(2, "2020-10-30", 1, "unknown", "unknown"),
        user_day(3, "2020-10-31", 0, "25-34", "f"),     # case matters
        user_day(3, "2020-10-31", 0, "25-34", "F"),
        user_day(4, "2020-10-10", 1, "18-24", "M"),     # outside the window
    ])
    ex = ts.anchored_examples(rows, ["2020-10-31"], 10, ["fashion"]).toPandas()
    got = {(r.user_id, r.label, r.age_range, r.gender): (str(r.day), r.n_rows) for r in ex.itertuples()}
    assert got == {
        (1, 0, "25-34", "F"): ("2020-10-31", 3),
        (1, 1, "25-34", "F"): ("2020-10-29", 1),
        (2, 1, "unknown", "unknown"): ("2020-10-31", 2),
        (3, 0, "25-34", "f"): ("2020-10-31", 1),
        (3, 0, "25-34", "F"): ("2020-10-31", 1),
    }


def test_examples_equal_rows_collapsed_per_category(spark):
    """Labels of every kind, profiles and days in all mixtures."""
    labels = (0, 1, None, 2, -1)
    rows = snapshot_rows(spark, [
        user_day(i % 4, f"2020-10-{22 + i % 10}", labels[i % 5], (None, "unknown", "a")[i % 3], "F", label_beauty=labels[i // 7 % 5],
                 region="SG" if i % 2 else "MY", spend_30d=(0.0, -0.0, None)[i // 3 % 3]) for i in range(400)])
    cats, features = ["beauty", "fashion"], ("age_range", "gender", "spend_30d")
    plain = example_rows(rows, cats, features, extra=["region"])
    columns = ["region", "category", "user_id", "label", *features]
    want = collapse_examples(plain, columns)
    got = distinct_examples(rows, cats, features, ["region"]).select(want.columns)
    assert canon(got) == canon(want)
    assert canon(distinct_examples(rows, cats, features, ["region"], count_rows=False).select(*columns, "day")) == canon(want.drop("n_rows"))


def test_rows_are_shuffled_before_they_are_read_per_category(spark, sf001):
    anchors = ["2020-10-24", "2020-10-31"]
    plan = ts.anchored_examples(snapshots(spark, sf001), anchors)._jdf.queryExecution().executedPlan().toString()
    # The plan lists the last step first.
    assert plan.count("Exchange") == 1 and plan.index("Generate inline") < plan.index("Exchange")


def test_invalid_labels_only_reach_test(spark):
    rows = snapshot_rows(spark, [user_day(i, "2020-10-31", lab, "25-34", "F")
                                 for i, lab in enumerate([None, 2, -1] * 200 + [0, 1] * 50)])
    sets = ts.pooled_training_sets(rows, "2020-10-31", categories=["fashion"]).sets
    bad = sets.where(~F.col("label").isin(0, 1) | F.col("label").isNull())
    assert bad.where(F.col("split") != "test").count() == 0
    assert bad.count() > 0


def test_fraction_caps_and_edge_ratios(spark):
    only_pos = snapshot_rows(spark, [user_day(i, "2020-10-31", 1, "a", "b") for i in range(20)])
    only_neg = snapshot_rows(spark, [user_day(i, "2020-10-31", 0, "a", "b") for i in range(20)])
    mostly_pos = snapshot_rows(spark, [user_day(i, "2020-10-31", 1 if i < 15 else 0, "a", "b") for i in range(20)])
    for rows, fraction in ((only_pos, 1.0), (only_neg, 0.0), (mostly_pos, 1.0)):
        bal = ts.pooled_training_sets(rows, "2020-10-31", categories=["fashion"]).balance.first()
        assert bal["fraction"] == fraction
    assert ts.pooled_training_sets(only_pos, "2020-10-31", categories=["fashion"]).balance.first()["ratio"] == math.inf
    sets = ts.pooled_training_sets(only_neg, "2020-10-31", categories=["fashion"]).sets
    assert sets.where(F.col("split") != "test").count() == 0


def test_splits_do_not_depend_on_partitioning(spark):
    base = snapshot_rows(spark, [user_day(i, f"2020-10-{22 + i % 10}", i % 3 % 2, str(i % 5), "F") for i in range(3000)])
    one = ts.pooled_training_sets(base.coalesce(1), "2020-10-31", categories=["fashion"]).sets
    seven = ts.pooled_training_sets(base.repartition(7), "2020-10-31", categories=["fashion"]).sets
    assert canon(one) == canon(seven)


def test_shares_within_binomial_bounds(spark, sf001):
    snaps = snapshots(spark, sf001)
    built = ts.pooled_training_sets(snaps, "2020-10-31")
    counts = {(r["category"], r["split"], r["label"]): r["n"] for r in
              built.sets.groupBy("category", "split", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    for b in built.balance.collect():
        c, p, n, f = b["category"], b["n_positive"], b["n_negative"], b["fraction"]
        for label, total, keep in ((1, p, 1.0), (0, n, f)):
            for split, share in (("test", 0.05), ("train", 0.95 * 0.8 * keep), ("validation", 0.95 * 0.2 * keep)):
                if split == "test":
                    prob = 0.05
                else:
                    prob = share
                expected = total * prob
                sd = math.sqrt(max(total * prob * (1 - prob), 1e-9))
                assert abs(counts.get((c, split, label), 0) - expected) <= 4 * sd + 1e-9, (c, split, label)


def test_user_disjoint_split_keeps_users_apart(spark, sf001):
    sets = ts.pooled_training_sets(snapshots(spark, sf001), "2020-10-31", user_disjoint=True).sets
    leaks = sets.groupBy("category", "user_id").agg(F.countDistinct("split").alias("k")).where(F.col("k") > 1)
    assert leaks.count() == 0


def test_multi_anchor_equals_single_anchor(spark, sf001):
    snaps = snapshots(spark, sf001)
    multi = ts.multi_anchor_sets(snaps, ["2020-10-24", "2020-10-31"]).sets.where(F.col("anchor_day") == "2020-10-24")
    single = ts.pooled_training_sets(snaps, "2020-10-24").sets
    assert canon(multi) == canon(single)


def test_region_scoped_sets_equal_single_region_runs(spark, sf001):
    snaps = snapshots(spark, sf001)
    by_region = ts.pooled_training_sets(snaps, "2020-10-31", by=("region",)).sets.where(F.col("region") == "MY").drop("region")
    alone = ts.pooled_training_sets(snaps.where(F.col("region") == "MY"), "2020-10-31").sets
    assert canon(by_region) == canon(alone)


def test_legacy_repeats_draw_independently(spark):
    rows = snapshot_rows(spark, [user_day(7, "2020-10-31", 0, "a", "b") for _ in range(400)]
                         + [user_day(8, "2020-10-31", 1, "a", "b") for _ in range(400)])
    out = ts.legacy_strided_sets(rows, "2020-10-31", categories=["fashion"]).groupBy("split").count().collect()
    assert len(out) == 3  # identical rows spread over all splits
    assert sum(r["count"] for r in out) > 400


def test_strided_days():
    days = ts.window_days("2020-03-01", 3, 3)
    assert [d.isoformat() for d in days] == ["2020-03-01", "2020-02-27", "2020-02-24"]


def test_rerun_keeps_nothing_of_the_run_before(spark, scratch):
    table, output = f"{scratch}/user_snapshots.parquet", f"{scratch}/sets"
    for label, empty in ((1, False), (None, True)):
        snapshot_rows(spark, [user_day(i, "2020-10-31", label, "a", "F") for i in range(200)]).write.mode("overwrite").parquet(table)
        found = jobs.pooled_training_sets(spark, scratch, categories=["fashion"], output=output)
        assert (found.where("split <> 'test'").count() == 0) == empty
