"""Absent and empty window days: reported, skipped, and never fatal."""

import logging

from pyspark.sql import functions as F
from targetwise.plans import training_sets as ts
from tests.builders import snapshot_rows, user_day

SMALL = {"maxDepth": 3, "maxIter": 2, "maxBins": 32, "minInstancesPerNode": 1}


def test_gaps_are_reported(spark, caplog):
    rows = snapshot_rows(spark, [user_day(i, d, i % 2, "a", "F") for i in range(6)
                                 for d in ("2020-10-31", "2020-10-29", "2020-10-27")])
    with caplog.at_level(logging.WARNING):
        gaps = ts.log_window_gaps(rows, "2020-10-31", 5)
    assert [d.isoformat() for d in sorted(gaps)] == ["2020-10-28", "2020-10-30"]
    assert "skips days" in caplog.text
    assert ts.pooled_training_sets(rows, "2020-10-31", 5, ["fashion"]).sets.count() > 0
