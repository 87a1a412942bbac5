"""Reproducible holdout, downsampling and train/validation assignment.

All decisions are deterministic hash draws (``functions.draws``), so the same
input and seed give the same sets on any cluster, and every predicate is an
ordinary expression that stays inside whole-stage code generation. For each
example, the first matching rule decides:

1. a test draw ``>= 1 - test_share``: test (whatever the label);
2. the label is neither 0 nor 1, or it is 0 and the sampling draw ``>= f``: dropped;
3. a validation draw ``>= 1 - validation_share``: validation;
4. otherwise train.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetwise.defaults import SEED, TEST_SHARE, VALIDATION_SHARE
from targetwise.functions.draws import uniform


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def holdout_flag(key, seed: int = SEED, test_share: float = TEST_SHARE) -> Column:
    return uniform(seed, "test", *key) >= F.lit(1.0 - test_share)


def keep_for_training(label, fraction, key, seed: int = SEED) -> Column:
    """Positives always; negatives with probability ``fraction``; nothing else."""
    label = _col(label)
    keep = (label == 1) | ((label == 0) & (uniform(seed, "sample", *key) < _col(fraction)))
    return F.coalesce(keep, F.lit(False))


def validation_flag(key, seed: int = SEED, validation_share: float = VALIDATION_SHARE) -> Column:
    return uniform(seed, "validation", *key) >= F.lit(1.0 - validation_share)


def split_column(label, fraction, key, seed: int = SEED, test_share: float = TEST_SHARE,
                 validation_share: float = VALIDATION_SHARE, user_key=None) -> Column:
    """'test', 'validation', 'train' or NULL (dropped) for each row.

    With ``user_key``, the test and validation draws use that key (a user's
    examples share one split) while the sampling draw stays per example, and a
    user's test examples are all kept.
    """
    group_key = user_key if user_key is not None else key
    return (
        F.when(holdout_flag(group_key, seed, test_share), F.lit("test"))
        .when(~keep_for_training(label, fraction, key, seed), F.lit(None).cast("string"))
        .when(validation_flag(group_key, seed, validation_share), F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def holdout_split(examples: DataFrame, key, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Mark about ``test_share`` of the examples 'test' and the rest 'rest', label ignored."""
    return examples.withColumn("split", F.when(holdout_flag(key, seed, test_share), "test").otherwise("rest"))


def negative_downsample(examples: DataFrame, fraction, key, seed: int = SEED, label: str = "label") -> DataFrame:
    """Every positive plus each negative with probability ``fraction``."""
    return examples.where(keep_for_training(label, fraction, key, seed))


def train_validation_split(examples: DataFrame, key, seed: int = SEED, validation_share: float = VALIDATION_SHARE,
                           label: str = "label") -> DataFrame:
    """Examples labelled 0 or 1, each 'validation' with probability ``validation_share``, else 'train'."""
    return examples.where(F.col(label).isin(0, 1)).withColumn(
        "split", F.when(validation_flag(key, seed, validation_share), "validation").otherwise("train"))


def downsample_split(examples: DataFrame, fraction, key, seed: int = SEED, test_share: float = TEST_SHARE,
                     validation_share: float = VALIDATION_SHARE, label: str = "label", user_key=None) -> DataFrame:
    """Holdout, downsampling and train/validation in one pass; dropped rows are removed."""
    split = split_column(label, fraction, key, seed, test_share, validation_share, user_key)
    return examples.withColumn("split", split).where(F.col("split").isNotNull())
