"""Every job that has an SQL statement returns the same rows as DuckDB running it."""

import importlib
import os

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck

PAIRS = [("training_sets", "examples_sql"), ("snapshots", "snapshots_sql"), ("scores", "scores_sql"),
         ("models", "models_sql")]


def _cases():
    out = []
    for jobs_mod, sql_mod in PAIRS:
        sql = importlib.import_module(f"targetwise.jobs.{sql_mod}")
        jobs = importlib.import_module(f"targetwise.jobs.{jobs_mod}")
        for name in sorted(dir(sql)):
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(jobs, name[:-4].lower()):
                out.append(pytest.param(getattr(jobs, name[:-4].lower()), getattr(sql, name), id=name[:-4].lower()))
    return out


@pytest.mark.parametrize("job,statement", _cases())
def test_job_matches_sql(spark, sf001, job, statement):
    assert_same_rows(job(spark, sf001).toPandas(), duck(sf001).execute(statement).fetchdf())


@pytest.mark.parametrize("name", ["split_class_counts", "window_dedup_stats", "duplicate_rows_report",
                                  "partition_label_audit", "multi_row_user_days", "late_rows_report"])
def test_dirty_copy_matches_sql(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables")
    for jobs_mod, sql_mod in PAIRS:
        sql = importlib.import_module(f"targetwise.jobs.{sql_mod}")
        if hasattr(sql, name.upper() + "_SQL"):
            job = getattr(importlib.import_module(f"targetwise.jobs.{jobs_mod}"), name)
            assert_same_rows(job(spark, odd).toPandas(), duck(odd).execute(getattr(sql, name.upper() + "_SQL")).fetchdf())
