"""DuckDB SQL equivalents of the exact, single-pass jobs in `confidence`."""

from gradeflow.plans.common_sql import EXPONENTIALS, GRADE_NAMES, OUTPUTS, histogram

_CONFIDENCES = f"""{OUTPUTS},
confidences AS (SELECT *, 1 / list_sum({EXPONENTIALS}) AS value FROM graded WHERE len(logits) = 5)"""

CONFIDENCE_REPORT = f"""
WITH {_CONFIDENCES},
banded AS (
    SELECT *, CASE WHEN value > 0.8 THEN 'high' WHEN value >= 0.5 THEN 'medium' ELSE 'low' END AS own,
           unnest(['high', 'medium', 'low', 'all']) AS band
    FROM confidences
)
SELECT model_id, dataset, band, count(*) FILTER (WHERE band IN (own, 'all')) AS n, n / count(*) AS share,
       avg(correct::INT) FILTER (WHERE band IN (own, 'all')) AS accuracy
FROM banded GROUP BY model_id, dataset, band"""

CONFIDENCE_BY_GRADE = f"""
WITH {_CONFIDENCES},
grid AS (SELECT DISTINCT model_id, dataset, unnest(range(5))::INT AS true_grade FROM confidences)
SELECT model_id, dataset, true_grade, {GRADE_NAMES}[true_grade + 1] AS grade_name, count(output_id) AS n,
       count(*) FILTER (WHERE correct) AS n_correct, coalesce(avg(correct::INT), 0) AS accuracy,
       coalesce(avg(value) FILTER (WHERE correct), 0) AS conf_correct,
       coalesce(avg(value) FILTER (WHERE NOT correct), 0) AS conf_wrong
FROM grid LEFT JOIN confidences USING (model_id, dataset, true_grade) GROUP BY ALL"""

CONFIDENCE_HISTOGRAM = (
    f"WITH {_CONFIDENCES}, {histogram('confidences', 'model_id, dataset, correct')}"
)
