"""DuckDB SQL equivalents of the final tables produced by the `grading` jobs."""

from gradeflow.plans.common_sql import OUTPUTS, SCORES, kappa, utc_day

STREAM_CONFUSION_COUNTS = f"""
WITH {OUTPUTS}
SELECT model_id, dataset, true_grade, prediction, count(*) AS n_images FROM last_graded GROUP BY ALL"""

STREAM_DAILY_QUALITY = f"""
WITH {OUTPUTS}
SELECT model_id, dataset, {utc_day("scored_at")} AS scored_on, count(*) AS n, avg(correct::INT) AS accuracy,
       avg((abs(true_grade - prediction) <= 1)::INT) AS within_one, {kappa()} AS qwk
FROM graded GROUP BY ALL"""

STREAM_GRADE_IMAGES = f"""
WITH {SCORES}
SELECT dataset, id_code, feature_id, model_id, prediction FROM scores
WHERE feature_id IN (SELECT feature_id FROM last_vectors)
  AND model_id = (SELECT model_id FROM heads WHERE len(head_bias) = 4 ORDER BY saved_at DESC, model_id DESC LIMIT 1)"""
