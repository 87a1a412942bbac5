"""SQL statements of window examples, for checking the Spark jobs in another engine.

They state, over tables registered under their own names, what the jobs in
``targetwise.jobs.training_sets`` return for the default parameters: anchor
2020-10-31, ten days, the five categories with label columns, two negatives
per positive, seed 42. Draws use the same MD5 rule as ``functions.draws``.
"""

# Window rows of the ten days ending 2020-10-31, one row per snapshot row and category,
# with NULL profile values read as 'unknown'.
WINDOW_ROWS_SQL = """
WITH w AS (
  SELECT user_id, snapshot_date, COALESCE(age_range, 'unknown') AS age_range,
         COALESCE(gender, 'unknown') AS gender,
         label_beauty, label_electronics, label_fashion, label_home_living, label_sports
  FROM user_snapshots
  WHERE snapshot_date BETWEEN DATE '2020-10-22' AND DATE '2020-10-31'
)
SELECT user_id, snapshot_date, age_range, gender, 'beauty' AS category, label_beauty AS label FROM w
UNION ALL SELECT user_id, snapshot_date, age_range, gender, 'electronics', label_electronics FROM w
UNION ALL SELECT user_id, snapshot_date, age_range, gender, 'fashion', label_fashion FROM w
UNION ALL SELECT user_id, snapshot_date, age_range, gender, 'home_living', label_home_living FROM w
UNION ALL SELECT user_id, snapshot_date, age_range, gender, 'sports', label_sports FROM w
"""

# Deduplicated examples of that window, with their latest day and row count.
WINDOW_EXAMPLES_SQL = f"""
SELECT category, user_id, label, age_range, gender, MAX(snapshot_date) AS day,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM ({WINDOW_ROWS_SQL}) r
GROUP BY category, user_id, label, age_range, gender
"""


def draw_sql(salt: str, key: str = "e") -> str:
    """Uniform draw in [0, 1) of an example for decision ``salt`` (anchor 2020-10-31, seed 42)."""
    text = (f"concat_ws('|', '42', '{salt}', '2020-10-31', {key}.category, CAST({key}.user_id AS VARCHAR), "
            f"COALESCE(CAST({key}.label AS VARCHAR), '\\N'), {key}.age_range, {key}.gender)")
    return f"(CAST('0x' || substr(md5({text}), 1, 8) AS BIGINT) / 4294967296e0)"


# Examples with the window's sampling fraction min(1, 2 P / N), 1 when N = 0.
EXAMPLES_WITH_FRACTION_SQL = f"""
WITH e AS ({WINDOW_EXAMPLES_SQL}),
b AS (
  SELECT category, COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS n
  FROM e GROUP BY category
)
SELECT e.*, CASE WHEN b.n = 0 THEN 1.0 ELSE LEAST(1.0, 2.0 * b.p / b.n) END AS fraction
FROM e JOIN b USING (category)
"""

# Pooled training sets: holdout, downsampling and train/validation by the draw rules.
POOLED_TRAINING_SETS_SQL = f"""
SELECT category, user_id, label, age_range, gender, day, split FROM (
  SELECT e.*, CASE
      WHEN {draw_sql('test')} >= 0.95 THEN 'test'
      WHEN e.label IS NULL OR e.label NOT IN (0, 1) THEN NULL
      WHEN e.label = 0 AND {draw_sql('sample')} >= e.fraction THEN NULL
      WHEN {draw_sql('validation')} >= 0.8 THEN 'validation'
      ELSE 'train' END AS split
  FROM ({EXAMPLES_WITH_FRACTION_SQL}) e
) WHERE split IS NOT NULL
"""

# Positives and negatives per category and split of the pooled sets, with the fraction.
SPLIT_CLASS_COUNTS_SQL = f"""
WITH s AS ({POOLED_TRAINING_SETS_SQL}),
f AS (SELECT DISTINCT category, fraction FROM ({EXAMPLES_WITH_FRACTION_SQL}) x),
g AS (SELECT c.category, sp.split FROM (VALUES ('beauty'), ('electronics'), ('fashion'), ('home_living'), ('sports')) c(category)
      CROSS JOIN (VALUES ('train'), ('validation'), ('test')) sp(split))
SELECT g.category, g.split,
       CAST(COUNT(s.label) FILTER (WHERE s.label = 1) AS BIGINT) AS n_positive,
       CAST(COUNT(s.label) FILTER (WHERE s.label = 0) AS BIGINT) AS n_negative,
       COALESCE(ANY_VALUE(f.fraction), 1.0) AS fraction
FROM g LEFT JOIN s ON s.category = g.category AND s.split = g.split
LEFT JOIN f ON f.category = g.category
GROUP BY g.category, g.split
"""

# Distinct examples with their latest day and row count.
WINDOW_DEDUP_SQL = WINDOW_EXAMPLES_SQL

# Rows, examples and users per category of the window.
WINDOW_DEDUP_STATS_SQL = f"""
WITH e AS ({WINDOW_EXAMPLES_SQL}),
u AS (SELECT category, user_id, COUNT(*) AS n_ex, SUM(n_rows) AS n_rows,
             MAX(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS has_pos, MAX(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS has_neg
      FROM e GROUP BY category, user_id)
SELECT category, CAST(SUM(n_rows) AS BIGINT) AS n_rows, CAST(SUM(n_ex) AS BIGINT) AS n_examples,
       CAST(COUNT(*) AS BIGINT) AS n_users, CAST(COUNT(*) FILTER (WHERE n_ex >= 2) AS BIGINT) AS n_users_multi,
       CAST(COUNT(*) FILTER (WHERE has_pos = 1 AND has_neg = 1) AS BIGINT) AS n_users_label_change
FROM u GROUP BY category
"""

# Examples, positives, negatives and P/N per category of the window.
WINDOW_CLASS_BALANCE_SQL = f"""
SELECT category, CAST(COUNT(*) AS BIGINT) AS n_examples,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
       CASE WHEN COUNT(*) FILTER (WHERE label = 0) > 0
            THEN CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / COUNT(*) FILTER (WHERE label = 0)
            WHEN COUNT(*) FILTER (WHERE label = 1) > 0 THEN CAST('Infinity' AS DOUBLE) ELSE 0.0 END AS ratio
FROM ({WINDOW_EXAMPLES_SQL}) e GROUP BY category
"""

# Holdout of 5% of the examples, label ignored.
HOLDOUT_SPLIT_SQL = f"""
SELECT category, user_id, label, age_range, gender, day,
       CASE WHEN {draw_sql('test')} >= 0.95 THEN 'test' ELSE 'rest' END AS split
FROM ({WINDOW_EXAMPLES_SQL}) e
"""

# Every positive and each negative whose sampling draw falls below the fraction.
NEGATIVE_DOWNSAMPLE_SQL = f"""
SELECT category, user_id, label, age_range, gender, day
FROM ({EXAMPLES_WITH_FRACTION_SQL}) e
WHERE e.label = 1 OR (e.label = 0 AND {draw_sql('sample')} < e.fraction)
"""

# Labelled examples split 80/20 into train and validation.
TRAIN_VALIDATION_SPLIT_SQL = f"""
SELECT category, user_id, label, age_range, gender, day,
       CASE WHEN {draw_sql('validation')} >= 0.8 THEN 'validation' ELSE 'train' END AS split
FROM ({WINDOW_EXAMPLES_SQL}) e WHERE e.label IN (0, 1)
"""

# Positive rate by raw age range and gender over labelled window examples.
POSITIVE_RATE_BY_PROFILE_SEGMENT_SQL = f"""
SELECT category, age_range, gender, CAST(COUNT(*) AS BIGINT) AS n_examples,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / COUNT(*) AS rate
FROM ({WINDOW_EXAMPLES_SQL}) e WHERE label IN (0, 1)
GROUP BY category, age_range, gender
"""

_TWO_WINDOWS = """
SELECT DATE '2020-10-31' AS anchor_day, * FROM ({cur}) c
UNION ALL SELECT DATE '2020-10-21', * FROM ({prev}) p
"""

# Labelled-example positive rate of the window ending 2020-10-31 against the one ending 2020-10-21.
WINDOW_LABEL_DRIFT_SQL = f"""
WITH e AS ({_TWO_WINDOWS.format(cur=WINDOW_EXAMPLES_SQL,
                                prev=WINDOW_EXAMPLES_SQL.replace("DATE '2020-10-22' AND DATE '2020-10-31'",
                                                                 "DATE '2020-10-12' AND DATE '2020-10-21'"))}),
r AS (SELECT anchor_day, category, COUNT(*) AS n, COUNT(*) FILTER (WHERE label = 1) AS p FROM e
      WHERE label IN (0, 1) GROUP BY ALL),
g AS (SELECT c.category, COALESCE(a.n, 0) AS n1, COALESCE(a.p, 0) AS p1, COALESCE(b.n, 0) AS n0, COALESCE(b.p, 0) AS p0
      FROM (VALUES ('beauty'), ('electronics'), ('fashion'), ('home_living'), ('sports')) c(category)
      LEFT JOIN r a ON a.category = c.category AND a.anchor_day = DATE '2020-10-31'
      LEFT JOIN r b ON b.category = c.category AND b.anchor_day = DATE '2020-10-21'),
k AS (SELECT *, CASE WHEN n1 > 0 THEN CAST(p1 AS DOUBLE) / n1 END AS r1, CASE WHEN n0 > 0 THEN CAST(p0 AS DOUBLE) / n0 END AS r0,
             CAST(p1 + p0 AS DOUBLE) / NULLIF(n1 + n0, 0) AS pooled FROM g)
SELECT category, DATE '2020-10-31' AS anchor_day, DATE '2020-10-21' AS previous_anchor_day, CAST(n1 AS BIGINT) AS n_labelled,
       r1 AS positive_rate, CAST(n0 AS BIGINT) AS previous_n_labelled, r0 AS previous_positive_rate, r1 - r0 AS rate_change,
       CASE WHEN n1 > 0 AND n0 > 0 AND pooled > 0 AND pooled < 1
            THEN (r1 - r0) / sqrt(pooled * (1 - pooled) * (1.0 / n1 + 1.0 / n0)) END AS z_score
FROM k
"""
