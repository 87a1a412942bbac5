"""Ranking metrics per group: ROC-AUC, PR-AUC and threshold curves.

Rows are first reduced to a score histogram: one row per group and distinct
score with its positive and negative counts (``p``, ``n``). The areas need
running totals over scores in descending order. A plain window partitioned by
group would sort each group's scores in a single task, which fails when one
run holds a large share of all rows. Instead the histogram is range-partitioned
by (group, score descending); the partition index is a monotone score bucket
of bounded size. Bucket totals (a small table: at most one row per bucket and
group) give each bucket's offset, and running sums inside each bucket finish
the job, so no task ever sees more than one bucket.

With ``cum_p``/``cum_n`` the counts at scores >= s and ``P``/``N`` the totals:

- ROC-AUC = sum(n * (cum_p - p/2)) / (P * N): a random positive outranks a
  random negative, ties counting one half; NULL when P or N is 0.
- PR-AUC = sum(p * (prec + prev_prec) / 2) / P: trapezoids over recall at each
  distinct threshold, from recall 0 with the first threshold's own precision;
  NULL when P is 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetwise.session import checkpoint


def score_histogram(rows: DataFrame, group_cols, score: str = "score", label: str = "label") -> DataFrame:
    """Distinct (group, score) with counts of label 1 (``p``) and label 0 (``n``); other labels ignored."""
    labelled = rows.where(F.col(label).isin(0, 1))
    return labelled.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("p"),
        F.count(F.when(F.col(label) == 0, 1)).alias("n"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, cols):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def cumulative_counts(hist: DataFrame, group_cols, num_buckets: int | None = None) -> DataFrame:
    """Add ``cum_p``, ``cum_n`` (counts at scores >= this one) and group totals ``total_p``, ``total_n``.

    ``hist`` must hold one row per group and distinct score, as
    ``score_histogram`` returns.
    """
    spark = hist.sparkSession
    g = list(group_cols)
    if num_buckets is None:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = hist.repartitionByRange(num_buckets, *g, F.col("score").desc())
    # The bucket of a row is the range partition it landed in; materialising it
    # fixes the assignment for both uses below and survives executor loss.
    bucketed = checkpoint(ranged.withColumn("_bucket", F.spark_partition_id()))

    bucket_tot = bucketed.groupBy(*g, "_bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    offsets = bucket_tot.select(
        *g, "_bucket",
        F.coalesce(F.sum("bp").over(before), F.lit(0)).alias("off_p"),
        F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("off_n"),
        F.sum("bp").over(whole).alias("total_p"),
        F.sum("bn").over(whole).alias("total_n"),
    )
    inside = Window.partitionBy(*g, "_bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.select(*g, "_bucket", "score", "p", "n",
                              F.sum("p").over(inside).alias("wp"), F.sum("n").over(inside).alias("wn"))
    joined = running.join(offsets, _null_safe_on(running, offsets, g + ["_bucket"]), "inner")
    return joined.select(
        *[running[c] for c in g], running["score"], running["p"], running["n"],
        (offsets["off_p"] + running["wp"]).alias("cum_p"),
        (offsets["off_n"] + running["wn"]).alias("cum_n"),
        offsets["total_p"], offsets["total_n"],
    )


def _area_terms(cum: DataFrame) -> DataFrame:
    prec = F.col("cum_p") / (F.col("cum_p") + F.col("cum_n"))
    prev_den = (F.col("cum_p") - F.col("p")) + (F.col("cum_n") - F.col("n"))
    prev_prec = F.when(prev_den > 0, (F.col("cum_p") - F.col("p")) / prev_den).otherwise(prec)
    return cum.select(
        "*",
        (F.col("n") * (F.col("cum_p") - F.col("p") / 2.0)).alias("_roc_term"),
        (F.col("p") * (prec + prev_prec) / 2.0).alias("_pr_term"),
    )


def areas_from_cumulative(cum: DataFrame, group_cols) -> DataFrame:
    """Per group: n_positive, n_negative, roc_auc, pr_auc from ``cumulative_counts`` rows."""
    t = _area_terms(cum)
    agg = t.groupBy(*group_cols).agg(
        F.sum("p").cast("bigint").alias("n_positive"),
        F.sum("n").cast("bigint").alias("n_negative"),
        F.sum("_roc_term").alias("_roc"),
        F.sum("_pr_term").alias("_pr"),
    )
    pos, neg = F.col("n_positive"), F.col("n_negative")
    return agg.select(
        *group_cols, "n_positive", "n_negative",
        F.when((pos > 0) & (neg > 0), F.col("_roc") / (pos.cast("double") * neg.cast("double"))).alias("roc_auc"),
        F.when(pos > 0, F.col("_pr") / pos.cast("double")).alias("pr_auc"),
    )


def grouped_auc(rows: DataFrame, group_cols, score: str = "score", label: str = "label",
                num_buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC and PR-AUC per group, over rows labelled 0 or 1.

    Groups whose rows are all unlabelled are absent; join to a group list to keep them.
    """
    hist = score_histogram(rows, group_cols, score, label)
    return areas_from_cumulative(cumulative_counts(hist, group_cols, num_buckets), group_cols)


def threshold_curve(rows: DataFrame, group_cols, score: str = "score", label: str = "label",
                    num_buckets: int | None = None) -> DataFrame:
    """ROC and precision-recall points at every distinct score threshold of each group."""
    cum = cumulative_counts(score_histogram(rows, group_cols, score, label), group_cols, num_buckets)
    return cum.select(
        *group_cols, F.col("score").alias("threshold"),
        F.col("cum_p").cast("bigint").alias("tp"), F.col("cum_n").cast("bigint").alias("fp"),
        F.when(F.col("total_p") > 0, F.col("cum_p") / F.col("total_p").cast("double")).alias("tpr"),
        F.when(F.col("total_n") > 0, F.col("cum_n") / F.col("total_n").cast("double")).alias("fpr"),
        (F.col("cum_p") / (F.col("cum_p") + F.col("cum_n")).cast("double")).alias("precision"),
    )


def binned_auc(rows: DataFrame, group_cols, score: str = "score", label: str = "label", num_bins: int = 1000) -> DataFrame:
    """Approximate areas from at most ``num_bins`` (4 or more) score thresholds per group.

    Half of the thresholds are percentiles of the positives' scores and half of
    the negatives', from lowest to highest, so each step of the curves holds a
    small share of either class however the scores are spread. Scores between
    two thresholds count as ties. The running sums cover at most ``num_bins``
    rows a group.
    """
    g = list(group_cols)
    hist = score_histogram(rows, g, score, label)
    shares = [i / (num_bins // 2 - 1) for i in range(num_bins // 2)]
    labelled = rows.where(F.col(label).isin(0, 1))
    of_class = [F.percentile_approx(F.when(F.col(label) == value, F.col(score)), shares, 10 * num_bins) for value in (0, 1)]
    cuts = labelled.groupBy(*g).agg(
        F.array_sort(F.array_distinct(F.concat(*[F.coalesce(c, F.array().cast("array<double>")) for c in of_class]))).alias("_cuts"))
    # Halving steps find the last threshold at or below a score.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(num_bins.bit_length()))])
    place = F.aggregate(steps, F.lit(-1), lambda at, step: F.when(
        F.get("_cuts", at + step) <= F.col("score"), at + step).otherwise(at))
    binned = hist.join(cuts, _null_safe_on(hist, cuts, g)).select(*[hist[c] for c in g], place.alias("score"), "p", "n")
    bins = binned.groupBy(*g, "score").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
    order = Window.partitionBy(*g).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = bins.select("*", F.sum("p").over(order).alias("cum_p"), F.sum("n").over(order).alias("cum_n"))
    return areas_from_cumulative(cum, g)


def feature_score_histogram(rows: DataFrame, categories, features) -> DataFrame:
    """Histogram of each numeric feature used as a score, per category.

    Columns: category, feature, score, p, n. Rows are unpivoted by feature
    only; every category's counts are taken in the same aggregation over the
    wide label columns, and categories are unpivoted after the reduction.
    Rows with a NULL feature, or a label other than 0 or 1, do not count.
    """
    cats = list(categories)
    per_feature = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("score"))
                                     for f in features]))
    long = rows.select(*[F.col(f"label_{c}") for c in cats], per_feature).where(F.col("score").isNotNull())
    aggs = []
    for c in cats:
        lc = F.col(f"label_{c}")
        aggs += [F.count(F.when(lc == 1, 1)).alias(f"{c}__p"), F.count(F.when(lc == 0, 1)).alias(f"{c}__n")]
    wide = long.groupBy("feature", "score").agg(*aggs)
    structs = [F.struct(F.lit(c).alias("category"), F.col(f"{c}__p").alias("p"), F.col(f"{c}__n").alias("n")) for c in cats]
    out = wide.select("feature", "score", F.inline(F.array(*structs)))
    return out.where((F.col("p") > 0) | (F.col("n") > 0)).select("category", "feature", "score", "p", "n")


def decile_lift(rows: DataFrame, group_cols, score: str = "score", label: str = "label",
                accuracy: int = 10000) -> DataFrame:
    """Positive rate, lift and cumulative capture of each score decile per group.

    Decile 1 holds the highest scores. Cut points are the group's approximate
    10th..90th percentiles (rank error ``1/accuracy``), taken in one
    aggregation; a row's decile is 10 minus the number of cut points at or
    below its score, so equal scores share a decile. Only rows labelled 0 or
    1 count. The running capture is over at most ten rows per group.
    """
    labelled = rows.where(F.col(label).isin(0, 1))
    cuts = labelled.groupBy(*group_cols).agg(
        F.percentile_approx(score, [i / 10 for i in range(1, 10)], accuracy).alias("_cuts"))
    j = labelled.join(cuts, list(group_cols))
    below = sum((F.col(score) >= F.col("_cuts")[i]).cast("int") for i in range(9))
    per = j.groupBy(*group_cols, (F.lit(10) - below).alias("decile")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col(label) == 1, 1)).cast("bigint").alias("n_positive"))
    whole = Window.partitionBy(*group_cols)
    upto = whole.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    rate = F.col("n_positive") / F.col("n_rows").cast("double")
    overall = F.sum("n_positive").over(whole) / F.sum("n_rows").over(whole).cast("double")
    return per.select(
        *group_cols, F.col("decile").cast("int"), "n_rows", "n_positive", rate.alias("positive_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
        F.when(F.sum("n_positive").over(whole) > 0,
               F.sum("n_positive").over(upto) / F.sum("n_positive").over(whole).cast("double")).alias("cum_capture"),
    )


def calibration_and_top_lift(rows: DataFrame, group_cols, score: str = "score", label: str = "label") -> DataFrame:
    """Mean score beside positive rate per group, and how much richer in positives its top scores are.

    The top is everything at or above the highest score that a tenth of the
    group's rows reach, so equal scores are never separated. ``top_lift`` is its
    positive rate over the group's, NULL without positives. Only rows labelled
    0 or 1 count.
    """
    g = list(group_cols)
    cum = cumulative_counts(score_histogram(rows, g, score, label), g)
    reached = F.col("cum_p") + F.col("cum_n")
    top = F.max_by(F.struct("cum_p", reached.alias("rows")), F.when(10 * reached >= F.col("total_p") + F.col("total_n"), F.col("score")))
    out = cum.groupBy(*g).agg(F.sum(F.col("p") + F.col("n")).alias("n_rows"), F.sum("p").alias("n_positive"),
                              F.sum(F.col("score") * (F.col("p") + F.col("n"))).alias("_scores"), top.alias("_top"))
    rate = F.col("n_positive") / F.col("n_rows").cast("double")
    return out.select(*g, F.col("n_rows").cast("bigint"), F.col("n_positive").cast("bigint"),
                      (F.col("_scores") / F.col("n_rows")).alias("mean_score"), rate.alias("positive_rate"),
                      F.when(F.col("n_positive") > 0, F.col("_top.cum_p") / F.col("_top.rows").cast("double") / rate).alias("top_lift"))
