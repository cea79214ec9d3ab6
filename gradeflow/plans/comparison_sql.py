"""DuckDB SQL equivalents of the jobs in `comparison`."""

from gradeflow.plans.common_sql import OUTPUTS, kappa

_MODEL_KAPPAS = f"""{OUTPUTS},
kappas AS (
    SELECT model_id, model_name, backbone, m.prep, mixup, count(*) FILTER (WHERE dataset = 'A') AS n_a,
           count(*) FILTER (WHERE dataset = 'B') AS n_b,
           {kappa(where="dataset = 'A'")} AS qwk_a, {kappa(where="dataset = 'B'")} AS qwk_b
    FROM saved_models m LEFT JOIN last_graded USING (model_id) GROUP BY ALL
)"""

MODEL_LEADERBOARD = f"""
WITH {_MODEL_KAPPAS}
SELECT model_id, model_name, n_a, n_b, qwk_a, qwk_b, 100 * qwk_b / nullif(qwk_a, 0) AS retention_pct,
       row_number() OVER (ORDER BY round(qwk_b, 9) DESC NULLS LAST, model_id)::INT AS place
FROM kappas"""

RECIPE_EFFECTS = f"""
WITH {_MODEL_KAPPAS}
SELECT factor, setting, count(*) AS n_models, avg(qwk_a) AS mean_qwk_a, avg(qwk_b) AS mean_qwk_b,
       avg(qwk_a - qwk_b) AS mean_drop, max(qwk_b) AS best_qwk_b
FROM (
    SELECT *, unnest(['backbone', 'prep', 'mixup']) AS factor, unnest([backbone, prep, mixup::VARCHAR]) AS setting
    FROM kappas WHERE qwk_a + qwk_b IS NOT NULL
) GROUP BY ALL"""

PREP_MISMATCH_EFFECT = f"""
WITH {OUTPUTS}
SELECT model_id, dataset,
       CASE WHEN o.prep IS NULL THEN 'unknown' WHEN o.prep = m.prep THEN 'same' ELSE 'different' END AS prep_state,
       count(*) AS n, n / sum(n) OVER (PARTITION BY model_id, dataset) AS share, avg(correct::INT) AS accuracy,
       {kappa()} AS qwk
FROM graded o JOIN saved_models m USING (model_id) GROUP BY 1, 2, 3"""

MODEL_AGREEMENT = f"""
WITH {OUTPUTS}
SELECT dataset, x.model_id AS model_low, y.model_id AS model_high, count(*) AS n_images,
       avg((x.prediction = y.prediction)::INT) AS agreement, {kappa("x.prediction", "y.prediction")} AS qwk
FROM last_usable x JOIN last_usable y USING (dataset, id_code) WHERE x.model_id < y.model_id GROUP BY ALL"""

HARDEST_IMAGES = f"""
WITH {OUTPUTS},
images AS (
    SELECT dataset, id_code, count(*) AS n_models, count(*) FILTER (WHERE NOT correct) AS n_wrong,
           sum(abs(true_grade - prediction)) / count(*) AS mean_error
    FROM last_graded GROUP BY ALL HAVING n_models >= 3
)
SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY mean_error DESC, n_models DESC, id_code)::INT AS place,
       id_code, n_models, n_wrong, mean_error
FROM images QUALIFY place <= 100"""
