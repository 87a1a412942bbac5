"""Jobs that fit, save, evaluate and apply the per-category boosted-tree models.

Model folders live under a run root. Jobs that only read models
(evaluation, scoring, importance) take ``model_root`` and never fit: a category
without a complete model there is absent from their result. Without
``model_root`` they fit under a root named after their inputs, so jobs over
the same files share one set of fits.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from targetwise import __version__
from targetwise.defaults import ANCHOR_DAY, BEHAVIOUR_FEATURES, GBT_PARAMS, NP_RATIO, SEED, WINDOW_DAYS
from targetwise.operators import curves
from targetwise.operators import model as M
from targetwise.operators.campaigns import response_forecast
from targetwise.operators.examples import example_rows
from targetwise.operators.ranking import top_k_per_group
from targetwise.plans import training_run as tr
from targetwise.plans import training_sets as ts
from targetwise.plans.backtests import SETTINGS, settings_backtest
from targetwise.session import fresh_output_path, new_version, output_root
from targetwise.sources.scans import as_date
from targetwise.sources.tables import label_categories, read_table, resolve_categories, snapshots, source_marks
from targetwise.functions.literals import literal_table


def _run_root(spark, data_dir, anchor, categories, params, seed) -> str:
    """A root named after the window's files, the settings and the library version."""
    a = as_date(anchor)
    window = snapshots(spark, data_dir).where(F.col("snapshot_date").between(F.lit(ts.window_days(a, WINDOW_DAYS)[-1]), F.lit(a)))
    key = json.dumps([__version__, source_marks(window).first()["mark"], a.isoformat(), sorted(categories), params, seed])
    return f"{output_root(spark)}/runs-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def _fit(spark, data_dir, anchor, categories, params, seed, model_root=None, refit=False):
    """Sets and fits of the pooled window; complete models under the root are kept unless ``refit``."""
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    params = dict(GBT_PARAMS if params is None else params)
    layout = tr.RunLayout(model_root or _run_root(spark, data_dir, anchor, cats, params, seed))
    sets = ts.pooled_training_sets(snaps, anchor, WINDOW_DAYS, cats, NP_RATIO, seed).sets
    if refit or not all(tr.model_exists(spark, layout.model_path(c, anchor)) for c in cats):
        # Every fit reads the sets; where all models are kept, nobody may need them.
        sets = tr.write_sets(sets, new_version(f"{layout.sets_path}/{as_date(anchor).isoformat()}"))
    fits = tr.fit_and_save(spark, sets, cats, anchor, layout, params, seed, skip_existing=not refit)
    return sets, fits


def _saved(spark, data_dir, anchor, categories, params, seed, model_root):
    """The pooled sets and the path of each category's complete model; fits only without a ``model_root``."""
    if model_root is None:
        sets, fits = _fit(spark, data_dir, anchor, categories, params, seed)
        return sets, {r["category"]: r["model_path"] for r in fits.where(F.col("status") == "ok").collect()}
    snaps = snapshots(spark, data_dir)
    cats = resolve_categories(snaps, categories)
    paths = {c: tr.RunLayout(model_root).model_path(c, anchor) for c in cats}
    sets = ts.pooled_training_sets(snaps, anchor, WINDOW_DAYS, cats, NP_RATIO, seed).sets
    return sets, {c: path for c, path in paths.items() if tr.model_exists(spark, path)}


def _catalog_categories(spark, data_dir, active_only=True):
    catalog = read_table(spark, data_dir, "category_catalog")
    if active_only:
        catalog = catalog.where(F.col("active"))
    return sorted(r["category"] for r in catalog.select("category").collect())


def feature_assembly(spark: SparkSession, data_dir: str, category: str = "fashion", anchor=ANCHOR_DAY,
                     n_days: int = WINDOW_DAYS, np_ratio: float = NP_RATIO, seed: int = SEED) -> DataFrame:
    """One category's pooled-set rows with code-point indexes of age_range and gender learned from train."""
    snaps = snapshots(spark, data_dir)
    sets = ts.pooled_training_sets(snaps, anchor, n_days, resolve_categories(snaps, [category]), np_ratio, seed).sets
    out = M.feature_assembly(sets.where(F.col("category") == category))
    return out.select("user_id", "split", "label", "age_range", "gender", "age_range_idx", "gender_idx")


def gbt_train(spark: SparkSession, data_dir: str, category: str = "fashion", anchor=ANCHOR_DAY, params=None,
              seed: int = SEED) -> DataFrame:
    """Fit the production boosted-tree model on one category's train split; report it with its train-split areas."""
    snaps = snapshots(spark, data_dir)
    sets = ts.pooled_training_sets(snaps, anchor, WINDOW_DAYS, resolve_categories(snaps, [category])).sets
    train = sets.where((F.col("category") == category) & (F.col("split") == "train"))
    model, n = M.gbt_train(train, params=params, seed=seed)
    areas = curves.grouped_auc(M.score(model, train), ["category"])
    return areas.select("category", F.lit(n).cast("bigint").alias("n_train"), F.lit(M.n_trees(model)).alias("n_trees"),
                        "roc_auc", "pr_auc")


def category_model_fit_and_save(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                                seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """Fit and save one model per category under ``<root>/<category>/<anchor>/model``, replacing older ones."""
    _, fits = _fit(spark, data_dir, anchor, categories, params, seed, model_root, refit=True)
    return fits.select("category", "anchor_day", "n_train", "n_trees", "model_path", "status")


def split_evaluation(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                     seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """Class counts, ROC-AUC and PR-AUC of each category's saved model on its three splits."""
    sets, paths = _saved(spark, data_dir, anchor, categories, params, seed, model_root)
    fits = [(c, as_date(anchor), None, None, path, "ok") for c, path in paths.items()]
    areas = tr.evaluate(spark, sets, literal_table(spark, fits, tr.FIT_SCHEMA))
    if areas is None:
        return literal_table(spark, [], "category string, split string, n_positive bigint, n_negative bigint, "
                                        "roc_auc double, pr_auc double")
    return areas.select("category", "split", "n_positive", "n_negative", "roc_auc", "pr_auc")


def score_users_for_targeting(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                              seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """Propensity score of every anchor-day user example under each category's saved model."""
    _, paths = _saved(spark, data_dir, anchor, categories, params, seed, model_root)
    day = snapshots(spark, data_dir).where(F.col("snapshot_date") == F.lit(as_date(anchor)))
    examples = example_rows(day, sorted(paths)) if paths else example_rows(day, label_categories(day)).limit(0)
    loaded = M.load_models(paths.values())
    return M.score_by_feature_values({c: loaded[path] for c, path in paths.items()},
                                     examples.select("category", "user_id", "label", "age_range", "gender").distinct())


def target_audience_top_k(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, k: int = 1000, categories=None,
                          params=None, seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """The ``k`` highest-scoring users per category on the anchor day (ties by smaller user_id)."""
    scored = score_users_for_targeting(spark, data_dir, anchor, categories, params, seed, model_root)
    best = scored.groupBy("category", "user_id").agg(F.max("score").alias("score"))
    return top_k_per_group(best, ["category"], [F.col("score").desc(), F.col("user_id").asc()], k).select(
        "category", "rank", "user_id", "score")


def campaign_response_forecast(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                               seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """Users reached and responses expected at every score cut-off of each category's saved model."""
    snaps = snapshots(spark, data_dir)
    scored = score_users_for_targeting(spark, data_dir, anchor, categories, params, seed, model_root)
    kept = ts.pooled_training_sets(snaps, anchor, WINDOW_DAYS, resolve_categories(snaps, categories), NP_RATIO, seed).balance
    return response_forecast(scored, kept.select("category", "fraction"))


def training_settings_backtest(spark: SparkSession, data_dir: str, anchor="2020-10-30", settings=SETTINGS, categories=None,
                               params=None, seed: int = SEED) -> DataFrame:
    """Window lengths and negative ratios compared by models of the past, measured on the day after ``anchor``."""
    return settings_backtest(snapshots(spark, data_dir), anchor, settings, categories, params, seed)


def feature_importance_report(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                              seed: int = SEED, model_root: str | None = None) -> DataFrame:
    """Each feature's share of the total split gain of each category's saved model."""
    _, paths = _saved(spark, data_dir, anchor, categories, params, seed, model_root)
    parts = [literal_table(spark, [], "category string, feature string, gain double")]
    loaded = M.load_models(paths.values())
    for category, path in paths.items():
        names = M.model_features(loaded[path])
        feats = literal_table(spark, list(enumerate(names)), "feature_index int, feature string")
        parts.append(feats.join(M.split_gains(spark, path), "feature_index", "left").select(
            F.lit(category).alias("category"), "feature", F.coalesce("gain", F.lit(0.0)).alias("gain")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = Window.partitionBy("category")
    return out.select("category", "feature", F.when(F.sum("gain").over(total) > 0,
                                                    F.col("gain") / F.sum("gain").over(total)).otherwise(0.0).alias("importance"))


def propensity_training_run(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                            seed: int = SEED, output: str | None = None,
                            n_days: int = WINDOW_DAYS, np_ratio: float = NP_RATIO) -> DataFrame:
    """The full job for the requested (default: active catalog) categories; returns the written summary."""
    snaps = snapshots(spark, data_dir)
    cats = list(categories) if categories is not None else _catalog_categories(spark, data_dir)
    layout = tr.RunLayout(output or fresh_output_path(spark, "propensity_training_run"))
    return tr.training_run(spark, snaps, cats, anchor, layout, n_days, np_ratio, params, seed)


def numeric_feature_training_run(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, categories=None, params=None,
                                 seed: int = SEED, output: str | None = None, n_days: int = WINDOW_DAYS,
                                 np_ratio: float = NP_RATIO, features=BEHAVIOUR_FEATURES) -> DataFrame:
    """The full job with models on a chosen list of text and numeric features; returns the written summary.

    Each distinct (user_id, label, features) of the window is an example. A
    feature that the snapshots lack makes every category fail.
    """
    snaps = snapshots(spark, data_dir)
    cats = list(categories) if categories is not None else _catalog_categories(spark, data_dir)
    layout = tr.RunLayout(output or fresh_output_path(spark, "numeric_feature_training_run"))
    return tr.training_run(spark, snaps, cats, anchor, layout, n_days, np_ratio, params, seed, features=tuple(features))


def resume_training_run(spark: SparkSession, data_dir: str, output: str, anchor=ANCHOR_DAY, categories=None,
                        params=None, seed: int = SEED) -> DataFrame:
    """Finish a stopped run in ``output``, redoing only its unfinished categories."""
    snaps = snapshots(spark, data_dir)
    cats = list(categories) if categories is not None else _catalog_categories(spark, data_dir)
    return tr.resume_training_run(spark, snaps, cats, anchor, tr.RunLayout(output), params=params, seed=seed)


def per_region_training_run(spark: SparkSession, data_dir: str, anchor=ANCHOR_DAY, regions=None, categories=None,
                            params=None, seed: int = SEED, output: str | None = None,
                            n_days: int = WINDOW_DAYS, np_ratio: float = NP_RATIO) -> DataFrame:
    """The full job run separately for each region (default: every region with window rows)."""
    snaps = snapshots(spark, data_dir)
    cats = list(categories) if categories is not None else _catalog_categories(spark, data_dir)
    layout = tr.RunLayout(output or fresh_output_path(spark, "per_region_training_run"))
    out = tr.training_run(spark, snaps, cats, anchor, layout, n_days, np_ratio, params, seed, regions,
                          by_region=True)
    return out.select("region", *tr.SUMMARY_COLUMNS)
