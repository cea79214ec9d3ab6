"""DuckDB SQL equivalents of the exact, single-pass `scoring` jobs."""

from gradeflow.plans.common_sql import EXPONENTIALS, GRADE_NAMES, OUTPUTS, SCORES

_CORRECT = "CASE WHEN true_grade BETWEEN 0 AND 4 THEN prediction = true_grade END"

SCORE_FEATURES = f"WITH {SCORES} FROM scores"

DECODE_ORDINAL_OUTPUTS = f"""
WITH {OUTPUTS}
SELECT output_id, model_id,
       list_transform(logits, lambda z: exp(least(z::DOUBLE, 0)) / (1 + exp(-abs(z::DOUBLE)))) AS probabilities,
       prediction, coalesce(list_max(logits[prediction + 1:]) <= 0, true) AS in_order, {_CORRECT} AS correct
FROM usable WHERE len(logits) = 4"""

DECODE_CLASS_OUTPUTS = f"""
WITH {OUTPUTS}
SELECT output_id, model_id, list_transform(odds, lambda e: e / list_sum(odds)) AS probabilities, prediction,
       {GRADE_NAMES}[prediction + 1] AS grade_name, list_max(probabilities) AS confidence, {_CORRECT} AS correct
FROM (SELECT *, {EXPONENTIALS} AS odds FROM usable WHERE len(logits) = 5)"""
