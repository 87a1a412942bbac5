"""SQL statements of the score jobs, over tables registered under their own names;
used to check the Spark jobs in another engine. Areas follow their definitions:
running counts over distinct scores in descending order."""


def _areas(source: str, groups: str) -> str:
    """Exact ROC-AUC and PR-AUC per group of ``source`` rows (columns: groups, score, label)."""
    return f"""
WITH h AS (SELECT {groups}, score, COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS n
           FROM ({source}) s WHERE label IN (0, 1) GROUP BY {groups}, score),
c AS (SELECT *, CAST(SUM(p) OVER w AS DOUBLE) AS cp, CAST(SUM(n) OVER w AS DOUBLE) AS cn FROM h
      WINDOW w AS (PARTITION BY {groups} ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT *, n * (cp - p / 2.0) AS roc_t,
             p * (cp / (cp + cn) + CASE WHEN (cp - p) + (cn - n) > 0 THEN (cp - p) / ((cp - p) + (cn - n))
                                        ELSE cp / (cp + cn) END) / 2.0 AS pr_t FROM c)
SELECT {groups}, CAST(SUM(p) AS BIGINT) AS n_positive, CAST(SUM(n) AS BIGINT) AS n_negative,
       CASE WHEN SUM(p) > 0 AND SUM(n) > 0 THEN SUM(roc_t) / (CAST(SUM(p) AS DOUBLE) * SUM(n)) END AS roc_auc,
       CASE WHEN SUM(p) > 0 THEN SUM(pr_t) / SUM(p) END AS pr_auc
FROM t GROUP BY {groups}
"""


# Counts and exact areas per run and split.
RUN_METRICS_SUMMARY_SQL = f"""
WITH g AS (SELECT DISTINCT run_id, split, category, anchor_day FROM scored_examples),
a AS ({_areas('SELECT run_id, split, score, label FROM scored_examples', 'run_id, split')})
SELECT g.run_id, g.category, g.anchor_day, g.split, CAST(COALESCE(a.n_positive, 0) AS BIGINT) AS n_positive,
       CAST(COALESCE(a.n_negative, 0) AS BIGINT) AS n_negative, a.roc_auc, a.pr_auc
FROM g LEFT JOIN a ON a.run_id = g.run_id AND a.split = g.split
"""

# Metrics of every attempt of a category and anchor day scored more than once.
ATTEMPT_METRICS_COMPARISON_SQL = f"""
WITH r AS (SELECT category, anchor_day, run_id, MAX(scored_at) AS last_at FROM scored_examples GROUP BY ALL),
q AS (SELECT *, COUNT(*) OVER (PARTITION BY category, anchor_day) AS n_runs,
             ROW_NUMBER() OVER (PARTITION BY category, anchor_day ORDER BY last_at DESC, run_id DESC) = 1 AS is_latest FROM r),
m AS (SELECT s.* FROM scored_examples s JOIN q USING (run_id) WHERE q.n_runs >= 2),
n AS (SELECT run_id, split, CAST(COUNT(*) AS BIGINT) AS n_rows FROM m GROUP BY ALL),
a AS ({_areas('SELECT run_id, split, score, label FROM m', 'run_id, split')})
SELECT q.category, q.anchor_day, n.run_id, n.split, n.n_rows, CAST(COALESCE(a.n_positive, 0) AS BIGINT) AS n_positive,
       CAST(COALESCE(a.n_negative, 0) AS BIGINT) AS n_negative, a.roc_auc, a.pr_auc, q.is_latest
FROM n JOIN q USING (run_id) LEFT JOIN a ON a.run_id = n.run_id AND a.split = n.split
"""

# Mean score and positive rate in ten score bands per run and split.
CALIBRATION_BY_SCORE_BAND_SQL = """
SELECT run_id, split, CAST(LEAST(9, FLOOR(score * 10)) AS INTEGER) AS band, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive, AVG(score) AS mean_score,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / COUNT(*) AS positive_rate
FROM scored_examples WHERE label IN (0, 1) GROUP BY ALL
"""

# Curve points at every distinct score of each run and split.
SCORE_THRESHOLD_CURVE_SQL = """
WITH h AS (SELECT run_id, split, score, COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS n
           FROM scored_examples WHERE label IN (0, 1) GROUP BY ALL),
c AS (SELECT *, SUM(p) OVER w AS tp, SUM(n) OVER w AS fp, SUM(p) OVER (PARTITION BY run_id, split) AS pt,
             SUM(n) OVER (PARTITION BY run_id, split) AS nt FROM h
      WINDOW w AS (PARTITION BY run_id, split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, split, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN pt > 0 THEN CAST(tp AS DOUBLE) / pt END AS tpr, CASE WHEN nt > 0 THEN CAST(fp AS DOUBLE) / nt END AS fpr,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision
FROM c
"""

# Users in more than one split, per run.
SPLIT_USER_LEAKAGE_SQL = """
WITH u AS (SELECT run_id, user_id, bool_or(split = 'train') AS tr, bool_or(split = 'validation') AS va,
                  bool_or(split = 'test') AS te FROM scored_examples GROUP BY ALL)
SELECT run_id, CAST(COUNT(*) AS BIGINT) AS n_users, CAST(COUNT(*) FILTER (WHERE tr AND te) AS BIGINT) AS n_train_test,
       CAST(COUNT(*) FILTER (WHERE va AND te) AS BIGINT) AS n_validation_test,
       CAST(COUNT(*) FILTER (WHERE tr AND va) AS BIGINT) AS n_train_validation,
       CASE WHEN COUNT(*) FILTER (WHERE te) > 0
            THEN CAST(COUNT(*) FILTER (WHERE te AND (tr OR va)) AS DOUBLE) / COUNT(*) FILTER (WHERE te) END AS share_test_leaked
FROM u GROUP BY run_id
"""

_FEATURE_ROWS = """
WITH w AS (SELECT * FROM user_snapshots WHERE snapshot_date BETWEEN DATE '2020-10-22' AND DATE '2020-10-31'),
f AS (SELECT 'sessions_7d' AS feature, CAST(sessions_7d AS DOUBLE) AS score, * FROM w
      UNION ALL SELECT 'orders_90d', CAST(orders_90d AS DOUBLE), * FROM w
      UNION ALL SELECT 'spend_30d', CAST(spend_30d AS DOUBLE), * FROM w
      UNION ALL SELECT 'tenure_days', CAST(tenure_days AS DOUBLE), * FROM w)
SELECT 'beauty' AS category, feature, score, label_beauty AS label FROM f WHERE score IS NOT NULL
UNION ALL SELECT 'electronics', feature, score, label_electronics FROM f WHERE score IS NOT NULL
UNION ALL SELECT 'fashion', feature, score, label_fashion FROM f WHERE score IS NOT NULL
UNION ALL SELECT 'home_living', feature, score, label_home_living FROM f WHERE score IS NOT NULL
UNION ALL SELECT 'sports', feature, score, label_sports FROM f WHERE score IS NOT NULL
"""

# Each numeric feature as a score, per category, over the ten days ending 2020-10-31.
FEATURE_SIGNAL_AUC_SQL = f"""
WITH g AS (SELECT c.category, f.feature FROM (VALUES ('beauty'), ('electronics'), ('fashion'), ('home_living'), ('sports')) c(category)
           CROSS JOIN (VALUES ('sessions_7d'), ('orders_90d'), ('spend_30d'), ('tenure_days')) f(feature)),
a AS ({_areas(_FEATURE_ROWS, 'category, feature')})
SELECT g.category, g.feature, CAST(COALESCE(a.n_positive, 0) AS BIGINT) AS n_positive,
       CAST(COALESCE(a.n_negative, 0) AS BIGINT) AS n_negative, a.roc_auc, a.pr_auc
FROM g LEFT JOIN a ON a.category = g.category AND a.feature = g.feature
"""

# ROC-AUC per run and split.
ROC_AUC_SQL = f"SELECT run_id, split, n_positive, n_negative, roc_auc FROM ({RUN_METRICS_SUMMARY_SQL}) m"

# PR-AUC per run and split.
PR_AUC_SQL = f"SELECT run_id, split, n_positive, n_negative, pr_auc FROM ({RUN_METRICS_SUMMARY_SQL}) m"

# Population stability of the score distribution between each category's latest runs of
# consecutive anchor days, over ten score bands with shares floored at 0.0001.
SCORE_DRIFT_BETWEEN_RUNS_SQL = """
WITH r AS (SELECT category, anchor_day, run_id, MAX(scored_at) AS last_at, COUNT(*) AS n, AVG(score) AS mean_score
           FROM scored_examples GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY category, anchor_day ORDER BY last_at DESC, run_id DESC) AS k FROM r)
      WHERE k = 1),
p AS (SELECT *, LAG(anchor_day) OVER w AS previous_anchor_day, LAG(run_id) OVER w AS previous_run_id,
             LAG(n) OVER w AS previous_n, LAG(mean_score) OVER w AS previous_mean_score
      FROM l WINDOW w AS (PARTITION BY category ORDER BY anchor_day)),
q AS (SELECT * FROM p WHERE previous_run_id IS NOT NULL),
c AS (SELECT run_id, CAST(LEAST(9, FLOOR(score * 10)) AS INTEGER) AS band, COUNT(*) AS c FROM scored_examples GROUP BY ALL),
g AS (SELECT q.*, b.band FROM q CROSS JOIN (SELECT CAST(range AS INTEGER) AS band FROM range(10)) b),
s AS (SELECT g.category, g.anchor_day, g.run_id,
             GREATEST(COALESCE(a.c, 0) / CAST(g.n AS DOUBLE), 0.0001) AS s_now,
             GREATEST(COALESCE(b.c, 0) / CAST(g.previous_n AS DOUBLE), 0.0001) AS s_prev
      FROM g LEFT JOIN c a ON a.run_id = g.run_id AND a.band = g.band
      LEFT JOIN c b ON b.run_id = g.previous_run_id AND b.band = g.band),
v AS (SELECT category, anchor_day, run_id, SUM((s_now - s_prev) * ln(s_now / s_prev)) AS psi FROM s GROUP BY ALL)
SELECT q.category, q.anchor_day, q.run_id, q.previous_anchor_day, q.previous_run_id, v.psi, q.mean_score, q.previous_mean_score
FROM q JOIN v USING (category, anchor_day, run_id)
"""

# Calibration and lift of the top tenth of scores per run, split and profile segment.
SEGMENT_CALIBRATION_AND_LIFT_SQL = """
WITH s AS (SELECT e.run_id, e.split, COALESCE(p.age_range, 'unknown') AS age_range, COALESCE(p.gender, 'unknown') AS gender, e.score, e.label
           FROM scored_examples e LEFT JOIN scored_profiles p USING (example_id) WHERE e.label IN (0, 1)),
g AS (SELECT run_id, split, age_range, gender, COUNT(*) AS n, SUM(label) AS p, AVG(score) AS mean_score FROM s GROUP BY ALL),
c AS (SELECT run_id, split, age_range, gender, score,
             COUNT(*) OVER (PARTITION BY run_id, split, age_range, gender ORDER BY score DESC) AS reached FROM s),
t AS (SELECT c.run_id, c.split, c.age_range, c.gender, MAX(score) AS t FROM c JOIN g USING (run_id, split, age_range, gender)
      WHERE 10 * reached >= n GROUP BY ALL),
u AS (SELECT run_id, split, age_range, gender, AVG(label) AS top_rate FROM s JOIN t USING (run_id, split, age_range, gender)
      WHERE score >= t GROUP BY ALL)
SELECT run_id, split, age_range, gender, CAST(n AS BIGINT) AS n_rows, CAST(p AS BIGINT) AS n_positive, mean_score,
       CAST(p AS DOUBLE) / n AS positive_rate, CASE WHEN p > 0 THEN top_rate / (CAST(p AS DOUBLE) / n) END AS top_lift
FROM g JOIN u USING (run_id, split, age_range, gender)
"""

# Rows of each run's ten-day window that landed after its first score.
STALE_RUN_REPORT_SQL = """
WITH r AS (SELECT run_id, ANY_VALUE(category) AS category, ANY_VALUE(anchor_day) AS anchor_day, MIN(scored_at) AS first_scored_at
           FROM scored_examples GROUP BY run_id),
w AS (SELECT r.run_id, s.region, s.snapshot_date, l.loaded_at > r.first_scored_at AS late
      FROM r JOIN user_snapshots s ON s.snapshot_date BETWEEN r.anchor_day - 9 AND r.anchor_day
      JOIN snapshot_loads l ON l.load_id = s.load_id AND l.status = 'ok'),
c AS (SELECT run_id, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE late) AS n_late,
             COUNT(DISTINCT region || '|' || snapshot_date) FILTER (WHERE late) AS n_late_partitions FROM w GROUP BY run_id)
SELECT r.run_id, r.category, r.anchor_day, r.first_scored_at, CAST(COALESCE(n_rows, 0) AS BIGINT) AS n_rows,
       CAST(COALESCE(n_late, 0) AS BIGINT) AS n_late, CAST(COALESCE(n_late_partitions, 0) AS BIGINT) AS n_late_partitions,
       CASE WHEN n_rows > 0 THEN CAST(n_late AS DOUBLE) / n_rows END AS late_share
FROM r LEFT JOIN c USING (run_id)
"""
