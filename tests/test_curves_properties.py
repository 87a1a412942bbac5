"""Exact areas equal their brute-force definitions on arbitrary small inputs."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from targetwise.operators import curves
from tests.test_curves import brute

row = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0, -3.0]),
                st.sampled_from([0, 1, 1, 0, None, 2]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=60), buckets=st.integers(min_value=1, max_value=5))
def test_areas_match_definitions(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r for r in curves.grouped_auc(df, ["g"], num_buckets=buckets).collect()}
    for g in {r[0] for r in rows}:
        pairs = [(s, lab) for gg, s, lab in rows if gg == g and lab in (0, 1)]
        if not pairs:
            assert g not in got
            continue
        pos = sum(1 for _, lab in pairs if lab == 1)
        neg = len(pairs) - pos
        r = got[g]
        assert (r["n_positive"], r["n_negative"]) == (pos, neg)
        if pos and neg:
            roc, pr = brute(pairs)
            assert r["roc_auc"] == pytest.approx(roc, abs=1e-9)
            assert r["pr_auc"] == pytest.approx(pr, abs=1e-9)
        else:
            assert r["roc_auc"] is None
            assert (r["pr_auc"] is None) == (pos == 0)
