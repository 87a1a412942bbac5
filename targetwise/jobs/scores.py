"""Jobs over stored model scores (``scored_examples``) and feature signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from targetwise.defaults import ANCHOR_DAY, PROFILE_FEATURES, WINDOW_DAYS
from targetwise.operators import audits, curves
from targetwise.operators.prepare import fill_missing_profile
from targetwise.session import fresh_output_path
from targetwise.sources.scans import rolling_window_scan
from targetwise.sources.tables import read_table, resolve_categories, snapshots
from targetwise.sources.sinks import write_partitioned
from targetwise.functions.literals import literal_table

RUN_SPLIT = ["run_id", "split"]
SIGNAL_FEATURES = ("sessions_7d", "orders_90d", "spend_30d", "tenure_days")


def _scored(spark, data_dir):
    return read_table(spark, data_dir, "scored_examples")


def run_split_metrics(scored: DataFrame) -> DataFrame:
    """Counts and exact areas per run and split, every (run, split) present included."""
    groups = scored.groupBy(*RUN_SPLIT).agg(F.first("category").alias("category"), F.first("anchor_day").alias("anchor_day"))
    areas = curves.grouped_auc(scored, RUN_SPLIT)
    out = groups.join(areas, RUN_SPLIT, "left")
    return out.select("run_id", "category", "anchor_day", "split",
                      F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
                      F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"), "roc_auc", "pr_auc")


def run_metrics_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Class counts, ROC-AUC and PR-AUC per run and split, written partitioned by category and anchor day.

    Writing uses dynamic partition overwrite, so a rerun replaces only the
    (category, anchor_day) partitions it produces.
    """
    summary = run_split_metrics(_scored(spark, data_dir))
    out = output or fresh_output_path(spark, "run_metrics_summary")
    write_partitioned(summary, out, ["category", "anchor_day"])
    schema = ("run_id string, split string, n_positive bigint, n_negative bigint, roc_auc double, pr_auc double, "
              "category string, anchor_day date")
    return spark.read.schema(schema).parquet(out).select(
        "run_id", "category", "anchor_day", "split", "n_positive", "n_negative", "roc_auc", "pr_auc")


def attempt_metrics_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per split of every attempt of a (category, anchor day) scored more than once."""
    scored = _scored(spark, data_dir)
    runs = scored.groupBy("category", "anchor_day", "run_id").agg(F.max("scored_at").alias("last_at"))
    # One row per run, so these windows stay small.
    grp = Window.partitionBy("category", "anchor_day")
    order = grp.orderBy(F.col("last_at").desc(), F.col("run_id").desc())
    runs = runs.select("*", F.count(F.lit(1)).over(grp).alias("n_runs"),
                       (F.row_number().over(order) == 1).alias("is_latest")).where(F.col("n_runs") >= 2)
    multi = scored.join(runs.select("run_id"), "run_id", "left_semi")
    n_rows = multi.groupBy(*RUN_SPLIT).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    areas = curves.grouped_auc(multi, RUN_SPLIT)
    out = n_rows.join(areas, RUN_SPLIT, "left").join(runs.select("run_id", "category", "anchor_day", "is_latest"), "run_id")
    return out.select("category", "anchor_day", "run_id", "split", "n_rows",
                      F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
                      F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"),
                      "roc_auc", "pr_auc", "is_latest")


def calibration_by_score_band(spark: SparkSession, data_dir: str, n_bands: int = 10) -> DataFrame:
    """Mean score beside observed positive rate in ``n_bands`` equal score bands per run and split."""
    scored = _scored(spark, data_dir).where(F.col("label").isin(0, 1))
    band = F.least(F.lit(n_bands - 1), F.floor(F.col("score") * n_bands).cast("int"))
    return scored.groupBy(*RUN_SPLIT, band.alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count(F.when(F.col("label") == 1, 1)).cast("bigint").alias("n_positive"),
        F.avg("score").alias("mean_score"),
    ).withColumn("positive_rate", F.col("n_positive") / F.col("n_rows").cast("double"))


def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points at every distinct score of each run and split."""
    return curves.threshold_curve(_scored(spark, data_dir), RUN_SPLIT)


def auc_binned_approx(spark: SparkSession, data_dir: str, num_bins: int = 1000) -> DataFrame:
    """Areas from at most ``num_bins`` score bins per run and split; counts exact."""
    return curves.binned_auc(_scored(spark, data_dir), RUN_SPLIT, num_bins=num_bins)


def score_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile score per run and split (rank error 1/accuracy)."""
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    out = _scored(spark, data_dir).groupBy(*RUN_SPLIT).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), q.alias("q"))
    return out.select(*RUN_SPLIT, "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def split_user_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: users whose rows sit in more than one split."""
    scored = _scored(spark, data_dir)
    per_user = scored.groupBy("run_id", "user_id").agg(
        F.max((F.col("split") == "train").cast("int")).alias("tr"),
        F.max((F.col("split") == "validation").cast("int")).alias("va"),
        F.max((F.col("split") == "test").cast("int")).alias("te"),
    )
    tr, va, te = (F.col(c) == 1 for c in ("tr", "va", "te"))
    out = per_user.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.count(F.when(tr & te, 1)).cast("bigint").alias("n_train_test"),
        F.count(F.when(va & te, 1)).cast("bigint").alias("n_validation_test"),
        F.count(F.when(tr & va, 1)).cast("bigint").alias("n_train_validation"),
        F.count(F.when(te, 1)).alias("_n_test"),
        F.count(F.when(te & (tr | va), 1)).alias("_n_leaked"),
    )
    return out.select("run_id", "n_users", "n_train_test", "n_validation_test", "n_train_validation",
                      F.when(F.col("_n_test") > 0, F.col("_n_leaked") / F.col("_n_test").cast("double")).alias("share_test_leaked"))


def feature_signal_auc(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, n_days: int = WINDOW_DAYS,
                       categories=None, features=SIGNAL_FEATURES) -> DataFrame:
    """ROC-AUC and PR-AUC of each numeric feature used alone as a score, per category."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    rows = rolling_window_scan(snaps, anchor, n_days)
    hist = curves.feature_score_histogram(rows, cats, features)
    areas = curves.areas_from_cumulative(curves.cumulative_counts(hist, ["category", "feature"]), ["category", "feature"])
    grid = literal_table(spark, [(c, f) for c in cats for f in features], "category string, feature string")
    out = grid.join(areas, ["category", "feature"], "left")
    return out.select("category", "feature", F.coalesce("n_positive", F.lit(0)).cast("bigint").alias("n_positive"),
                      F.coalesce("n_negative", F.lit(0)).cast("bigint").alias("n_negative"), "roc_auc", "pr_auc")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of stored scores per run and split (ties count one half)."""
    return run_split_metrics(_scored(spark, data_dir)).select("run_id", "split", "n_positive", "n_negative", "roc_auc")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact trapezoidal PR-AUC of stored scores per run and split (not average precision)."""
    return run_split_metrics(_scored(spark, data_dir)).select("run_id", "split", "n_positive", "n_negative", "pr_auc")


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive rate, lift over the split's base rate and cumulative capture per score decile, per run and split."""
    return curves.decile_lift(_scored(spark, data_dir), RUN_SPLIT)


def score_drift_between_runs(spark: SparkSession, data_dir: str, n_bands: int = 10, floor_share: float = 1e-4) -> DataFrame:
    """Score-distribution shift between each category's latest runs of consecutive anchor days.

    Per (category, anchor day) the latest attempt counts (greatest last
    ``scored_at``, ties by larger run_id). All its rows count, whatever the
    label. ``psi`` is the population stability index over ``n_bands`` equal
    score bands, sum((s - s_prev) * ln(s / s_prev)) with each band share
    floored at ``floor_share``; ``mean_score`` and ``previous_mean_score``
    give the direction. The first anchor of a category has no previous run
    and no row.
    """
    scored = _scored(spark, data_dir)
    band = F.least(F.lit(n_bands - 1), F.floor(F.col("score") * n_bands).cast("int"))
    per_run = scored.groupBy("category", "anchor_day", "run_id").agg(
        F.max("scored_at").alias("last_at"), F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    # One row per run: the windows below stay small.
    pick = Window.partitionBy("category", "anchor_day").orderBy(F.col("last_at").desc(), F.col("run_id").desc())
    latest = per_run.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).drop("_r")
    prev = Window.partitionBy("category").orderBy("anchor_day")
    pairs = latest.select("category", "anchor_day", "run_id", "n", "mean_score",
                          F.lag("anchor_day").over(prev).alias("previous_anchor_day"),
                          F.lag("run_id").over(prev).alias("previous_run_id"),
                          F.lag("n").over(prev).alias("previous_n"),
                          F.lag("mean_score").over(prev).alias("previous_mean_score")).where(
        F.col("previous_run_id").isNotNull())
    counts = scored.groupBy("run_id", band.alias("band")).agg(F.count(F.lit(1)).alias("c"))
    grid = pairs.select("category", "anchor_day", "run_id", "previous_run_id", "n", "previous_n",
                        F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))).alias("band"))
    a = counts.select(F.col("run_id"), "band", F.col("c").alias("c_now"))
    b = counts.select(F.col("run_id").alias("previous_run_id"), "band", F.col("c").alias("c_prev"))
    g = grid.join(a, ["run_id", "band"], "left").join(b, ["previous_run_id", "band"], "left")
    s_now = F.greatest(F.coalesce("c_now", F.lit(0)) / F.col("n").cast("double"), F.lit(floor_share))
    s_prev = F.greatest(F.coalesce("c_prev", F.lit(0)) / F.col("previous_n").cast("double"), F.lit(floor_share))
    psi = g.groupBy("category", "anchor_day", "run_id").agg(F.sum((s_now - s_prev) * F.log(s_now / s_prev)).alias("psi"))
    out = pairs.join(psi, ["category", "anchor_day", "run_id"])
    return out.select("category", "anchor_day", "run_id", "previous_anchor_day", "previous_run_id", "psi",
                      "mean_score", "previous_mean_score")


def segment_calibration_and_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration and lift of the top scores per run, split and profile segment; a missing profile is 'unknown'."""
    profiles = read_table(spark, data_dir, "scored_profiles").select("example_id", *PROFILE_FEATURES)
    labelled = _scored(spark, data_dir).where(F.col("label").isin(0, 1)).select("example_id", *RUN_SPLIT, "score", "label")
    rows = fill_missing_profile(labelled.join(profiles, "example_id", "left"))
    return curves.calibration_and_top_lift(rows, [*RUN_SPLIT, *PROFILE_FEATURES])


def stale_run_report(spark: SparkSession, data_dir: str, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Training runs whose window gained rows after they had read it, to decide which models to train again."""
    return audits.stale_runs(_scored(spark, data_dir), snapshots(spark, data_dir), read_table(spark, data_dir, "snapshot_loads"), n_days)
