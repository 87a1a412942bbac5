"""Data-quality reports over the snapshot and load tables.

Every report reduces rows with hash aggregations that combine map-side before
the shuffle, so a hot user, load or partition costs no more than a cold one.
Whole rows are compared by their digests, which keeps those aggregations small.
Expected-day grids are built from the (small) load table and a day list, never
by pairing row sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetwise.defaults import WINDOW_DAYS
from targetwise.functions.digests import row_digest
from targetwise.functions.ratios import share
from targetwise.sources.scans import window_days

TEXT_FEATURES = ("age_range", "gender", "membership_tier", "acquisition_channel")
NULL_RATE_FEATURES = ("age_range", "gender", "membership_tier", "acquisition_channel", "sessions_7d", "spend_30d")


def rows_per_partition(snapshots: DataFrame, days=None) -> DataFrame:
    """Snapshot rows per (region, day), optionally only for ``days``."""
    rows = snapshots if days is None else snapshots.where(F.col("snapshot_date").isin(*[F.lit(d) for d in days]))
    return rows.groupBy("region", F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("n_rows"))


def window_coverage(snapshots: DataFrame, loads: DataFrame, anchor, n_days: int, stride: int = 1) -> DataFrame:
    """Per load region and expected window day: rows, ok loads, presence, and whether the region's window is empty."""
    days = window_days(anchor, n_days, stride)
    regions = loads.select("region").distinct()
    grid = regions.select("region", F.explode(F.array(*[F.lit(d) for d in days])).alias("day"))
    rows = rows_per_partition(snapshots, days)
    ok = loads.where((F.col("status") == "ok") & F.col("snapshot_date").isin(*[F.lit(d) for d in days])).groupBy(
        "region", F.col("snapshot_date").alias("day")).agg(F.count(F.lit(1)).alias("n_ok_loads"))
    out = grid.join(rows, ["region", "day"], "left").join(ok, ["region", "day"], "left").select(
        "region", "day", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_ok_loads", F.lit(0)).cast("bigint").alias("n_ok_loads"))
    # At most n_days rows per region, so this window stays small.
    per_region = Window.partitionBy("region")
    return out.select("*", (F.col("n_rows") > 0).alias("present"),
                      (F.max("n_rows").over(per_region) == 0).alias("window_empty"))


def partition_load_status(snapshots: DataFrame, loads: DataFrame) -> DataFrame:
    """State of every region-day partition over the load table's day span."""
    lo = loads.agg(F.min("snapshot_date")).scalar()
    hi = loads.agg(F.max("snapshot_date")).scalar()
    grid = loads.select("region").distinct().select("region", F.explode(F.sequence(lo, hi)).alias("day"))
    by_load = loads.groupBy("region", F.col("snapshot_date").alias("day")).agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
        F.min(F.when(F.col("status") == "ok", F.col("loaded_at"))).alias("first_ok_at"),
        F.max(F.when(F.col("status") == "ok", F.col("loaded_at"))).alias("last_ok_at"),
    )
    rows = rows_per_partition(snapshots)
    out = grid.join(by_load, ["region", "day"], "left").join(rows, ["region", "day"], "left")
    n_ok = F.coalesce("n_ok", F.lit(0)).cast("bigint")
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    return out.select(
        "region", "day", n_ok.alias("n_ok"), F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"),
        n_rows.alias("n_rows"), "first_ok_at", "last_ok_at",
        F.when(n_ok == 0, "missing").when(n_rows == 0, "empty").otherwise("loaded").alias("state"),
    )


def late_rows_report(snapshots: DataFrame, loads: DataFrame) -> DataFrame:
    """Per region and day: rows, rows landed more than a day late, largest lag, rows of unknown loads.

    Rows are first counted per (region, day, load), so the join to the load
    table touches one row per batch rather than one per snapshot row.
    """
    per_load = snapshots.groupBy("region", "snapshot_date", "load_id").agg(F.count(F.lit(1)).alias("cnt"))
    arrivals = loads.select("load_id", "loaded_at")
    j = per_load.join(arrivals, "load_id", "left")
    lag = F.datediff(F.to_date("loaded_at"), F.col("snapshot_date"))
    return j.groupBy("region", "snapshot_date").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(lag > 1, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_late"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.coalesce(F.sum(F.when(F.col("loaded_at").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_unmatched"),
    )


def stale_runs(scored: DataFrame, snapshots: DataFrame, loads: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Per training run: window rows, and those that landed after the run had first scored.

    Only rows of ok loads count; a load at the very time of the first score is
    not late. Snapshot rows are counted per load before anything is joined, and
    each load's count then goes to the windows that cover its day.
    """
    runs = scored.groupBy("run_id").agg(F.first("category").alias("category"), F.first("anchor_day").alias("anchor_day"),
                                        F.min("scored_at").alias("first_scored_at"))
    first, last = scored.agg(F.date_sub(F.min("anchor_day"), n_days - 1)).scalar(), scored.agg(F.max("anchor_day")).scalar()
    per_load = snapshots.where(F.col("snapshot_date").between(first, last)).groupBy("region", "snapshot_date", "load_id").agg(
        F.count(F.lit(1)).alias("cnt"))
    arrived = per_load.join(loads.where(F.col("status") == "ok").select("load_id", "loaded_at"), "load_id")
    covered = arrived.withColumn("anchor_day", F.explode(F.sequence("snapshot_date", F.date_add("snapshot_date", n_days - 1))))
    late = F.col("loaded_at") > F.col("first_scored_at")
    per_partition = covered.join(runs, "anchor_day").groupBy("run_id", "region", "snapshot_date").agg(
        F.sum("cnt").alias("n_rows"), F.coalesce(F.sum(F.when(late, F.col("cnt"))), F.lit(0)).alias("n_late"))
    counts = per_partition.groupBy("run_id").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"),
                                                 F.count(F.when(F.col("n_late") > 0, 1)).alias("n_late_partitions"))
    numbers = ("n_rows", "n_late", "n_late_partitions")
    return runs.join(counts, "run_id", "left").select(
        "run_id", "category", "anchor_day", "first_scored_at",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers]).withColumn("late_share", share("n_late", "n_rows"))


def duplicate_rows_report(snapshots: DataFrame) -> DataFrame:
    """Per region and day: rows, distinct rows over all columns, and exact repeats."""
    rows = snapshots.select("region", "snapshot_date", *row_digest(snapshots, snapshots.columns))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("cnt"))
    return distinct_rows.groupBy("region", "snapshot_date").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))


def feature_null_rates(snapshots: DataFrame, features=NULL_RATE_FEATURES, unknown: str = "unknown") -> DataFrame:
    """Per day and feature: rows, NULLs, literal ``unknown`` values (text features) and the NULL share."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f in features:
        aggs.append(F.count(F.when(F.col(f).isNull(), 1)).alias(f"{f}__null"))
        if f in TEXT_FEATURES:
            aggs.append(F.count(F.when(F.col(f) == F.lit(unknown), 1)).alias(f"{f}__unknown"))
    wide = snapshots.groupBy("snapshot_date").agg(*aggs)
    structs = [
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__null").cast("bigint").alias("n_null"),
                 (F.col(f"{f}__unknown") if f in TEXT_FEATURES else F.lit(0)).cast("bigint").alias("n_unknown"))
        for f in features
    ]
    out = wide.select("snapshot_date", F.col("n_rows").cast("bigint").alias("n_rows"), F.inline(F.array(*structs)))
    return out.select("snapshot_date", "feature", "n_rows", "n_null", "n_unknown",
                      (F.col("n_null") / F.col("n_rows").cast("double")).alias("null_share"))


def heaviest_users(window_rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` users with most rows (ties by smaller user_id), with days, rows per day and share.

    The global ordering takes each partition's top ``k`` and merges them, so
    no task holds more than ``k`` candidates per partition.
    """
    per_day = window_rows.groupBy("user_id", "snapshot_date").agg(F.count(F.lit(1)).alias("cnt"))
    per_user = per_day.groupBy("user_id").agg(F.sum("cnt").alias("n_rows"), F.count(F.lit(1)).alias("n_days"))
    total = window_rows.agg(F.count(F.lit(1))).scalar()
    top = per_user.orderBy(F.col("n_rows").desc(), F.col("user_id").asc()).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("user_id").asc())).alias("rank"))
    return ranked.select(
        F.col("rank").cast("int"), "user_id", F.col("n_rows").cast("bigint"), F.col("n_days").cast("bigint"),
        (F.col("n_rows") / F.col("n_days").cast("double")).alias("rows_per_day"),
        (F.col("n_rows") / total.cast("double")).alias("share"),
    )


def multi_row_user_days(snapshots: DataFrame, ignore=("load_id",)) -> DataFrame:
    """User-days whose rows (all columns but ``ignore``) take two or more distinct values."""
    cols = [c for c in snapshots.columns if c not in ignore]
    rows = snapshots.select("user_id", "snapshot_date", "region", *row_digest(snapshots, cols))
    distinct_rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("cnt"))
    per_day = distinct_rows.groupBy("user_id", "snapshot_date").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.countDistinct("region").cast("bigint").alias("n_regions"))
    return per_day.where(F.col("n_distinct") >= 2)


def active_users_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows (exact) and approximate distinct users (HyperLogLog++) per region and day."""
    return snapshots.groupBy("region", "snapshot_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_users_approx"))


def category_readiness(catalog: DataFrame, snapshot_columns, day_rows: DataFrame, anchor) -> DataFrame:
    """Per catalog category: whether it can be trained on ``anchor``, and the first reason why not.

    The label-column check compares catalog entries with the snapshot schema;
    labelled counts for all present label columns come from one aggregation.
    """
    label_cols = sorted({r["label_column"] for r in catalog.select("label_column").distinct().collect()
                         if r["label_column"] in snapshot_columns})
    counts = day_rows.agg(*[F.count(F.when(F.col(c).isin(0, 1), 1)).alias(c) for c in label_cols]) if label_cols else None
    if counts is not None:
        long = counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("label_column"), F.col(c).cast("bigint").alias("n_labelled"))
                                                 for c in label_cols])))
        cat = catalog.join(F.broadcast(long), "label_column", "left")
    else:
        cat = catalog.withColumn("n_labelled", F.lit(None).cast("bigint"))
    has_col = F.col("label_column").isin(*label_cols) if label_cols else F.lit(False)
    n_lab = F.coalesce(F.col("n_labelled"), F.lit(0)).cast("bigint")
    reason = (F.when(~F.col("active"), "inactive").when(F.col("launched_on") > F.lit(anchor), "not_launched")
              .when(~has_col, "no_label_column").when(n_lab == 0, "no_labels"))
    return cat.select("category", "active", has_col.alias("has_label_column"), n_lab.alias("n_labelled"),
                      reason.alias("reason"), reason.isNull().alias("ready"))
