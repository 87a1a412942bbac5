"""SQL statements of the model jobs whose results are fixed without a fitted model,
over tables registered under their own names."""

from targetwise.jobs.examples_sql import POOLED_TRAINING_SETS_SQL

# Fashion pooled-set rows with age_range and gender indexed by code-point order of the
# distinct train values; values absent from train get the number of train values.
FEATURE_ASSEMBLY_SQL = f"""
WITH s AS (SELECT * FROM ({POOLED_TRAINING_SETS_SQL}) p WHERE category = 'fashion'),
a AS (SELECT age_range, CAST(ROW_NUMBER() OVER (ORDER BY age_range) - 1 AS DOUBLE) AS idx
      FROM (SELECT DISTINCT age_range FROM s WHERE split = 'train') t),
g AS (SELECT gender, CAST(ROW_NUMBER() OVER (ORDER BY gender) - 1 AS DOUBLE) AS idx
      FROM (SELECT DISTINCT gender FROM s WHERE split = 'train') t)
SELECT s.user_id, s.split, s.label, s.age_range, s.gender,
       COALESCE(a.idx, CAST((SELECT COUNT(*) FROM a) AS DOUBLE)) AS age_range_idx,
       COALESCE(g.idx, CAST((SELECT COUNT(*) FROM g) AS DOUBLE)) AS gender_idx
FROM s LEFT JOIN a ON a.age_range = s.age_range LEFT JOIN g ON g.gender = s.gender
"""
