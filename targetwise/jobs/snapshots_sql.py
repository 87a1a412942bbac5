"""SQL statements of the snapshot jobs for their default parameters, over tables
registered under their own names; used to check the Spark jobs in another engine."""

ALL_COLUMNS = ("user_id, region, snapshot_date, load_id, age_range, gender, membership_tier, acquisition_channel, "
               "tenure_days, sessions_7d, orders_90d, spend_30d, label_beauty, label_electronics, label_fashion, "
               "label_home_living, label_sports")

# One region's rows of 2020-10-31.
SNAPSHOT_SCAN_SQL = f"SELECT {ALL_COLUMNS} FROM user_snapshots WHERE region = 'SG' AND snapshot_date = DATE '2020-10-31'"

# Rows of the ten days ending 2020-10-31.
ROLLING_WINDOW_SCAN_SQL = (f"SELECT {ALL_COLUMNS} FROM user_snapshots "
                           "WHERE snapshot_date BETWEEN DATE '2020-10-22' AND DATE '2020-10-31'")

# Rows of ten days three days apart, back from 2020-10-31.
STRIDED_WINDOW_SCAN_SQL = (f"SELECT {ALL_COLUMNS} FROM user_snapshots WHERE snapshot_date IN ("
                           "DATE '2020-10-31', DATE '2020-10-28', DATE '2020-10-25', DATE '2020-10-22', DATE '2020-10-19', "
                           "DATE '2020-10-16', DATE '2020-10-13', DATE '2020-10-10', DATE '2020-10-07', DATE '2020-10-04')")

# Rows and ok loads per load region and window day.
WINDOW_COVERAGE_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-10-22', DATE '2020-11-01', INTERVAL 1 DAY) t(d)),
regions AS (SELECT DISTINCT region FROM snapshot_loads),
r AS (SELECT region, snapshot_date AS day, COUNT(*) AS n FROM user_snapshots GROUP BY ALL),
o AS (SELECT region, snapshot_date AS day, COUNT(*) AS n FROM snapshot_loads WHERE status = 'ok' GROUP BY ALL),
g AS (SELECT regions.region, days.day, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_rows, CAST(COALESCE(o.n, 0) AS BIGINT) AS n_ok_loads
      FROM regions CROSS JOIN days LEFT JOIN r ON r.region = regions.region AND r.day = days.day
      LEFT JOIN o ON o.region = regions.region AND o.day = days.day)
SELECT region, day, n_rows, n_ok_loads, n_rows > 0 AS present, MAX(n_rows) OVER (PARTITION BY region) = 0 AS window_empty FROM g
"""

# One row per snapshot row and category with the integer label and raw profile.
CATEGORY_PROJECTION_SQL = """
SELECT user_id, snapshot_date, 'beauty' AS category, label_beauty AS label, age_range, gender FROM user_snapshots
UNION ALL SELECT user_id, snapshot_date, 'electronics', label_electronics, age_range, gender FROM user_snapshots
UNION ALL SELECT user_id, snapshot_date, 'fashion', label_fashion, age_range, gender FROM user_snapshots
UNION ALL SELECT user_id, snapshot_date, 'home_living', label_home_living, age_range, gender FROM user_snapshots
UNION ALL SELECT user_id, snapshot_date, 'sports', label_sports, age_range, gender FROM user_snapshots
"""

# Snapshot rows with NULL age_range and gender read as 'unknown'.
FILL_MISSING_PROFILE_SQL = """
SELECT user_id, region, snapshot_date, load_id, COALESCE(age_range, 'unknown') AS age_range,
       COALESCE(gender, 'unknown') AS gender, membership_tier, acquisition_channel, tenure_days, sessions_7d,
       orders_90d, spend_30d, label_beauty, label_electronics, label_fashion, label_home_living, label_sports
FROM user_snapshots
"""

# Positive fashion rows of the ten days ending 2020-10-31.
CLASS_FILTER_SQL = """
SELECT user_id, snapshot_date, region, label_fashion AS label, age_range, gender FROM user_snapshots
WHERE snapshot_date BETWEEN DATE '2020-10-22' AND DATE '2020-10-31' AND label_fashion = 1
"""

# Fashion examples of 2020-10-31.
LOAD_EXAMPLES_SQL = """
SELECT user_id, label_fashion AS label, COALESCE(age_range, 'unknown') AS age_range, COALESCE(gender, 'unknown') AS gender
FROM user_snapshots WHERE snapshot_date = DATE '2020-10-31'
"""


def _ratio(p: str, n: str) -> str:
    return (f"CASE WHEN {n} > 0 THEN CAST({p} AS DOUBLE) / {n} WHEN {p} > 0 THEN CAST('Infinity' AS DOUBLE) "
            "ELSE 0.0 END")


_ANCHOR_LONG = """
SELECT 'beauty' AS category, label_beauty AS label FROM d
UNION ALL SELECT 'electronics', label_electronics FROM d
UNION ALL SELECT 'fashion', label_fashion FROM d
UNION ALL SELECT 'home_living', label_home_living FROM d
UNION ALL SELECT 'sports', label_sports FROM d
"""

# Anchor-day P/N of every catalog category; categories without a label column fail.
ANCHOR_DAY_CLASS_RATIO_SQL = f"""
WITH d AS (SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2020-10-31'),
l AS ({_ANCHOR_LONG}),
c AS (SELECT category, CAST(COUNT(label) FILTER (WHERE label = 1) AS BIGINT) AS p,
             CAST(COUNT(label) FILTER (WHERE label = 0) AS BIGINT) AS n FROM l GROUP BY category),
t AS (SELECT CAST(COUNT(*) AS BIGINT) AS n_rows FROM d)
SELECT k.category, DATE '2020-10-31' AS anchor_day,
       CASE WHEN c.category IS NULL THEN NULL ELSE COALESCE(t.n_rows, 0) END AS n_rows,
       CASE WHEN c.category IS NULL THEN NULL ELSE COALESCE(c.p, 0) END AS n_positive,
       CASE WHEN c.category IS NULL THEN NULL ELSE COALESCE(c.n, 0) END AS n_negative,
       CASE WHEN c.category IS NULL THEN 0.0 ELSE {_ratio('COALESCE(c.p, 0)', 'COALESCE(c.n, 0)')} END AS ratio,
       CASE WHEN k.label_column IN ('label_beauty', 'label_electronics', 'label_fashion', 'label_home_living', 'label_sports')
            THEN 'ok' ELSE 'failed' END AS status
FROM category_catalog k CROSS JOIN t
LEFT JOIN c ON c.category = k.category
  AND k.label_column IN ('label_beauty', 'label_electronics', 'label_fashion', 'label_home_living', 'label_sports')
"""

# Legacy anchor-day positive share per category.
POSITIVE_RATE_BY_CATEGORY_SQL = f"""
WITH d AS (SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2020-10-31'), l AS ({_ANCHOR_LONG})
SELECT category, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
       CASE WHEN COUNT(*) > 0 THEN CAST(COUNT(*) FILTER (WHERE label = 1) AS DOUBLE) / COUNT(*) END AS rate
FROM (SELECT k.category, l.label FROM (VALUES ('beauty'), ('electronics'), ('fashion'), ('home_living'), ('sports')) k(category)
      LEFT JOIN l ON l.category = k.category) x
GROUP BY category
"""

_REGION_LONG = """
SELECT 'beauty' AS category, label_beauty AS label, region FROM d
UNION ALL SELECT 'electronics', label_electronics, region FROM d
UNION ALL SELECT 'fashion', label_fashion, region FROM d
UNION ALL SELECT 'home_living', label_home_living, region FROM d
UNION ALL SELECT 'sports', label_sports, region FROM d
"""

# Anchor-day P/N per category and region.
CLASS_RATIO_BY_REGION_SQL = f"""
WITH d AS (SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2020-10-31'), l AS ({_REGION_LONG}),
c AS (SELECT category, region, CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
             CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative FROM l GROUP BY category, region)
SELECT category, region, n_positive, n_negative, {_ratio('n_positive', 'n_negative')} AS ratio FROM c
"""

_ALL_LONG = """
SELECT 'beauty' AS category, label_beauty AS label, region, snapshot_date FROM user_snapshots
UNION ALL SELECT 'electronics', label_electronics, region, snapshot_date FROM user_snapshots
UNION ALL SELECT 'fashion', label_fashion, region, snapshot_date FROM user_snapshots
UNION ALL SELECT 'home_living', label_home_living, region, snapshot_date FROM user_snapshots
UNION ALL SELECT 'sports', label_sports, region, snapshot_date FROM user_snapshots
"""

# Label counts per category and day with P/N.
DAILY_CLASS_BALANCE_SQL = f"""
WITH c AS (SELECT category, snapshot_date, CAST(COUNT(*) AS BIGINT) AS n_rows,
             CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive,
             CAST(COUNT(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative,
             CAST(COUNT(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_null,
             CAST(COUNT(*) FILTER (WHERE label NOT IN (0, 1)) AS BIGINT) AS n_invalid
           FROM ({_ALL_LONG}) l GROUP BY category, snapshot_date)
SELECT *, {_ratio('n_positive', 'n_negative')} AS ratio FROM c
"""

# Region-day partitions with NULL or invalid labels.
PARTITION_LABEL_AUDIT_SQL = f"""
WITH t AS (SELECT region, snapshot_date, CAST(COUNT(*) AS BIGINT) AS n_rows FROM user_snapshots GROUP BY ALL),
c AS (SELECT region, snapshot_date, category,
             CAST(COUNT(*) FILTER (WHERE label IS NULL) AS BIGINT) AS n_null,
             CAST(COUNT(*) FILTER (WHERE label NOT IN (0, 1)) AS BIGINT) AS n_invalid,
             COALESCE(list_sort(list_distinct(list(label) FILTER (WHERE label NOT IN (0, 1)))), []) AS invalid_values
      FROM ({_ALL_LONG}) l GROUP BY region, snapshot_date, category)
SELECT c.region, c.snapshot_date, c.category, t.n_rows, c.n_null, c.n_invalid, c.invalid_values
FROM c JOIN t USING (region, snapshot_date) WHERE c.n_null > 0 OR c.n_invalid > 0
"""

# Readiness of every catalog category for 2020-10-31.
CATEGORY_READINESS_CHECK_SQL = f"""
WITH d AS (SELECT * FROM user_snapshots WHERE snapshot_date = DATE '2020-10-31'), l AS ({_ANCHOR_LONG}),
n AS (SELECT 'label_' || category AS label_column, CAST(COUNT(*) FILTER (WHERE label IN (0, 1)) AS BIGINT) AS n_labelled
      FROM l GROUP BY category),
k AS (SELECT c.*, c.label_column IN ('label_beauty', 'label_electronics', 'label_fashion', 'label_home_living', 'label_sports') AS has_col,
             COALESCE(n.n_labelled, 0) AS n_lab
      FROM category_catalog c LEFT JOIN n USING (label_column)),
r AS (SELECT *, CASE WHEN NOT active THEN 'inactive' WHEN launched_on > DATE '2020-10-31' THEN 'not_launched'
                     WHEN NOT has_col THEN 'no_label_column' WHEN n_lab = 0 THEN 'no_labels' END AS reason FROM k)
SELECT category, active, has_col AS has_label_column, CAST(n_lab AS BIGINT) AS n_labelled, reason, reason IS NULL AS ready FROM r
"""

# Missing values per day and feature.
FEATURE_NULL_RATES_SQL = """
WITH f AS (
  SELECT snapshot_date, 'age_range' AS feature, age_range IS NULL AS is_null, age_range = 'unknown' AS is_unknown FROM user_snapshots
  UNION ALL SELECT snapshot_date, 'gender', gender IS NULL, gender = 'unknown' FROM user_snapshots
  UNION ALL SELECT snapshot_date, 'membership_tier', membership_tier IS NULL, membership_tier = 'unknown' FROM user_snapshots
  UNION ALL SELECT snapshot_date, 'acquisition_channel', acquisition_channel IS NULL, acquisition_channel = 'unknown' FROM user_snapshots
  UNION ALL SELECT snapshot_date, 'sessions_7d', sessions_7d IS NULL, FALSE FROM user_snapshots
  UNION ALL SELECT snapshot_date, 'spend_30d', spend_30d IS NULL, FALSE FROM user_snapshots)
SELECT snapshot_date, feature, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) FILTER (WHERE is_null) AS BIGINT) AS n_null,
       CAST(COUNT(*) FILTER (WHERE is_unknown) AS BIGINT) AS n_unknown,
       CAST(COUNT(*) FILTER (WHERE is_null) AS DOUBLE) / COUNT(*) AS null_share
FROM f GROUP BY snapshot_date, feature
"""

# Exact repeats per region and day.
DUPLICATE_ROWS_REPORT_SQL = f"""
WITH d AS (SELECT {ALL_COLUMNS}, COUNT(*) AS cnt FROM user_snapshots GROUP BY ALL)
SELECT region, snapshot_date, CAST(SUM(cnt) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct,
       CAST(SUM(cnt) - COUNT(*) AS BIGINT) AS n_repeated
FROM d GROUP BY region, snapshot_date
"""

# The ten users with most rows in the ten days ending 2020-10-31.
HEAVIEST_USERS_TOP_K_SQL = """
WITH w AS (SELECT * FROM user_snapshots WHERE snapshot_date BETWEEN DATE '2020-10-22' AND DATE '2020-10-31'),
u AS (SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT snapshot_date) AS n_days FROM w GROUP BY user_id),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY n_rows DESC, user_id ASC) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, user_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_days AS BIGINT) AS n_days,
       CAST(n_rows AS DOUBLE) / n_days AS rows_per_day, CAST(n_rows AS DOUBLE) / (SELECT COUNT(*) FROM w) AS share
FROM r WHERE rank <= 10
"""

# User-days with several distinct rows, load_id ignored.
MULTI_ROW_USER_DAYS_SQL = """
WITH d AS (SELECT user_id, region, snapshot_date, age_range, gender, membership_tier, acquisition_channel, tenure_days,
                  sessions_7d, orders_90d, spend_30d, label_beauty, label_electronics, label_fashion, label_home_living,
                  label_sports, COUNT(*) AS cnt FROM user_snapshots GROUP BY ALL)
SELECT user_id, snapshot_date, CAST(SUM(cnt) AS BIGINT) AS n_rows, CAST(COUNT(*) AS BIGINT) AS n_distinct,
       CAST(COUNT(DISTINCT region) AS BIGINT) AS n_regions
FROM d GROUP BY user_id, snapshot_date HAVING COUNT(*) >= 2
"""

# Late rows per region and day, by the load that wrote them.
LATE_ROWS_REPORT_SQL = """
WITH j AS (SELECT s.region, s.snapshot_date, l.loaded_at, date_diff('day', s.snapshot_date, CAST(l.loaded_at AS DATE)) AS lag
           FROM user_snapshots s LEFT JOIN snapshot_loads l USING (load_id))
SELECT region, snapshot_date, CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) FILTER (WHERE lag > 1) AS BIGINT) AS n_late,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days, CAST(COUNT(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS n_unmatched
FROM j GROUP BY region, snapshot_date
"""

# State of every region-day partition over the load table's day span.
PARTITION_LOAD_STATUS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range((SELECT MIN(snapshot_date) FROM snapshot_loads),
                                                    (SELECT MAX(snapshot_date) FROM snapshot_loads) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
regions AS (SELECT DISTINCT region FROM snapshot_loads),
l AS (SELECT region, snapshot_date AS day, COUNT(*) FILTER (WHERE status = 'ok') AS n_ok,
             COUNT(*) FILTER (WHERE status = 'failed') AS n_failed,
             MIN(loaded_at) FILTER (WHERE status = 'ok') AS first_ok_at, MAX(loaded_at) FILTER (WHERE status = 'ok') AS last_ok_at
      FROM snapshot_loads GROUP BY ALL),
r AS (SELECT region, snapshot_date AS day, COUNT(*) AS n_rows FROM user_snapshots GROUP BY ALL),
g AS (SELECT regions.region, days.day, CAST(COALESCE(l.n_ok, 0) AS BIGINT) AS n_ok, CAST(COALESCE(l.n_failed, 0) AS BIGINT) AS n_failed,
             CAST(COALESCE(r.n_rows, 0) AS BIGINT) AS n_rows, l.first_ok_at, l.last_ok_at
      FROM regions CROSS JOIN days LEFT JOIN l ON l.region = regions.region AND l.day = days.day
      LEFT JOIN r ON r.region = regions.region AND r.day = days.day)
SELECT *, CASE WHEN n_ok = 0 THEN 'missing' WHEN n_rows = 0 THEN 'empty' ELSE 'loaded' END AS state FROM g
"""
