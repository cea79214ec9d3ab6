"""DuckDB SQL equivalents of the jobs in `evaluation`."""

from gradeflow.plans.common_sql import (
    SCORES,
    SPLIT_A,
    kappa,
    per_grade,
    compare_per_grade,
)

_PREDICTIONS = f"""{SPLIT_A}, {SCORES},
ordinal_heads AS (SELECT model_id FROM heads WHERE len(head_bias) = 4),
predictions AS (
    SELECT model_id, dataset, split, diagnosis AS true_grade, prediction
    FROM (
        FROM split_a WHERE split = 'val'
        UNION ALL BY NAME
        FROM listed_labels WHERE split IN ('train', 'test') AND diagnosis BETWEEN 0 AND 4
    )
    JOIN (FROM scores WHERE feature_id IN (SELECT feature_id FROM last_vectors)) USING (dataset, id_code)
)"""

EVALUATE_CROSS_DOMAIN = f"""
WITH {_PREDICTIONS}, {per_grade("predictions", "model_id, split")}
{compare_per_grade("ordinal_heads", "split = 'val'", "split = 'test'")}"""

EVALUATE_FULL_EXTERNAL = f"""
WITH {_PREDICTIONS}
SELECT model_id, count(*) FILTER (WHERE split = 'val') AS n_a, count(*) FILTER (WHERE split = 'train') AS n_b_train,
       count(*) FILTER (WHERE split = 'test') AS n_b_test,
       {kappa(where="dataset = 'A'")} AS qwk_a, {kappa(where="dataset = 'B'")} AS qwk_b,
       100 * qwk_b / nullif(qwk_a, 0) AS retention_pct
FROM ordinal_heads LEFT JOIN predictions USING (model_id) GROUP BY model_id"""
