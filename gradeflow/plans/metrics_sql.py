"""DuckDB SQL equivalents of the jobs in `metrics`."""

from gradeflow.plans.common_sql import (
    EXPONENTIALS,
    GRADE_NAMES,
    LABELS,
    OUTPUTS,
    kappa,
    per_grade,
    compare_per_grade,
    utc_day,
)

_THRESHOLD_SCORES = f"""{OUTPUTS},
answers AS (
    SELECT output_id, model_id, dataset, true_grade, unnest([1, 2, 3, 4]) AS threshold, unnest(logits)::DOUBLE AS z
    FROM graded WHERE len(logits) = 4
)"""

OVERALL_METRICS = f"""
WITH {OUTPUTS},
pooled AS (SELECT model_id, unnest([dataset, 'all']) AS dataset, true_grade, prediction, correct FROM graded),
{per_grade("pooled", "model_id, dataset")},
macro AS (
    SELECT model_id, dataset, avg(prec) AS macro_precision, avg(recall) AS macro_recall, avg(f1) AS macro_f1
    FROM per_grade WHERE support + n_predicted > 0 GROUP BY ALL
)
SELECT model_id, dataset, count(*) AS n, avg(correct::INT) AS accuracy, macro_precision, macro_recall, macro_f1,
       {kappa()} AS qwk
FROM pooled JOIN macro USING (model_id, dataset) GROUP BY ALL"""

GRADE_METRICS = f"""
WITH {OUTPUTS}, {per_grade("graded", "model_id, dataset")}
SELECT model_id, dataset, grade, {GRADE_NAMES}[grade + 1] AS grade_name, support AS n, n_correct,
       recall AS sensitivity, prec, f1
FROM per_grade"""

CROSS_DOMAIN_COMPARISON = f"""
WITH {OUTPUTS}, {per_grade("graded", "model_id, dataset")}
{compare_per_grade("graded", "dataset = 'A'", "dataset = 'B'")}"""

CONFUSION_MATRIX = f"""
WITH {OUTPUTS},
grid AS (FROM (SELECT DISTINCT model_id, dataset FROM graded), range(5) t(true_grade), range(5) p(prediction))
SELECT model_id, dataset, true_grade::INT AS true_grade, prediction::INT AS prediction, count(output_id) AS n,
       n / nullif(sum(n) OVER (PARTITION BY model_id, dataset, true_grade), 0) AS row_share
FROM grid LEFT JOIN graded USING (model_id, dataset, true_grade, prediction)
GROUP BY model_id, dataset, true_grade, prediction"""

CONFUSION_ON_OBSERVED_GRADES = f"""
WITH {OUTPUTS},
dated AS (SELECT *, {utc_day("scored_at")} AS scored_on FROM graded),
seen AS (
    SELECT model_id, dataset, scored_on, list_sort(list_distinct(list(true_grade) || list(prediction))) AS grades
    FROM dated GROUP BY ALL
),
days AS (
    SELECT model_id, dataset, scored_on, grades, list([true_grade, prediction]) AS pairs, {kappa()} AS qwk,
           {kappa("list_position(grades, true_grade)", "list_position(grades, prediction)")} AS qwk_observed
    FROM dated JOIN seen USING (model_id, dataset, scored_on) GROUP BY ALL
)
SELECT model_id, dataset, scored_on, grades,
       list_transform(grades, lambda t: list_transform(grades, lambda p: len(list_filter(pairs, lambda x: x = [t, p]))))
           AS counts,
       qwk_observed, qwk
FROM days"""

ORDINAL_ERROR_HISTOGRAM = f"""
WITH {OUTPUTS}
SELECT model_id, dataset, distance, count(*) FILTER (WHERE miss = distance) AS n,
       100 * avg((miss <= distance)::INT) AS within_pct
FROM (SELECT *, abs(true_grade - prediction) AS miss, unnest(range(5))::INT AS distance FROM graded) GROUP BY ALL"""

TOP_CONFUSIONS = f"""
WITH matrix AS ({CONFUSION_MATRIX})
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY b.row_share DESC, true_grade, prediction)::INT AS place,
       true_grade, prediction, b.n AS n_b, b.row_share AS share_b, a.row_share AS share_a
FROM (FROM matrix WHERE dataset = 'B' AND n > 0 AND true_grade <> prediction) b
LEFT JOIN (FROM matrix WHERE dataset = 'A') a USING (model_id, true_grade, prediction)
QUALIFY place <= 3"""

GRADE_MIX_OR_SHIFT = f"""
WITH {OUTPUTS},
overall AS (SELECT model_id, avg(correct::INT) AS accuracy_a FROM graded WHERE dataset = 'A' GROUP BY ALL),
recalls AS (SELECT model_id, true_grade, avg(correct::INT) AS recall FROM graded WHERE dataset = 'A' GROUP BY ALL)
SELECT model_id, accuracy_a, avg(correct::INT) AS accuracy_b, avg(coalesce(recall, 0)) AS expected_b,
       accuracy_a - expected_b AS mix_effect, expected_b - accuracy_b AS shift_effect
FROM graded JOIN overall USING (model_id) LEFT JOIN recalls USING (model_id, true_grade)
WHERE dataset = 'B' GROUP BY model_id, accuracy_a"""

ORDINAL_VIOLATIONS = f"""
WITH {OUTPUTS}
SELECT model_id, dataset, count(*) AS n, count(*) FILTER (WHERE violates) AS n_violations,
       avg(violates::INT) AS violation_share, avg(correct::INT) FILTER (WHERE violates) AS accuracy_violating,
       avg(correct::INT) FILTER (WHERE NOT violates) AS accuracy_in_order
FROM (SELECT *, coalesce(list_max(logits[prediction + 1:]) > 0, false) AS violates FROM graded WHERE len(logits) = 4)
GROUP BY ALL"""

ORDINAL_LOSS = f"""
WITH {_THRESHOLD_SCORES},
inverse AS (SELECT diagnosis, 1 / count(*) AS w FROM labels_a WHERE diagnosis BETWEEN 0 AND 4 GROUP BY ALL),
weights AS (
    SELECT threshold, sum(w * (diagnosis >= threshold)::INT) / sum(w) AS w
    FROM inverse, range(1, 5) t(threshold) GROUP BY ALL
),
costs AS (
    SELECT *, true_grade >= threshold AS positive,
           greatest(CASE WHEN positive THEN -z ELSE z END, 0) + ln(1 + exp(-abs(z))) AS cost
    FROM answers LEFT JOIN weights USING (threshold)
)
SELECT model_id, dataset, count(DISTINCT output_id) AS n, avg(cost) AS loss,
       avg(cost * (1 + (w - 1) * positive::INT)) AS weighted_loss
FROM costs GROUP BY ALL"""

CROSS_ENTROPY_LOSS = f"""
WITH {OUTPUTS},
costs AS (
    SELECT *, ln(list_sum({EXPONENTIALS})) + (list_max(logits)::DOUBLE - logits[true_grade + 1]) AS cost,
           1 / count(*) OVER (PARTITION BY model_id, dataset, true_grade) AS w
    FROM graded WHERE len(logits) = 5
)
SELECT model_id, dataset, count(*) AS n, avg(cost) AS loss, sum(cost * w) / sum(w) AS balanced_loss
FROM costs GROUP BY ALL"""

THRESHOLD_AUC = f"""
WITH {_THRESHOLD_SCORES},
ranked AS (
    SELECT *, true_grade >= threshold AS positive, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM answers WINDOW by_score AS (PARTITION BY model_id, dataset, threshold ORDER BY z)
)
SELECT model_id, dataset, threshold, count(*) FILTER (WHERE positive) AS n_positive,
       count(*) FILTER (WHERE NOT positive) AS n_negative, avg((z > 0)::INT) FILTER (WHERE positive) AS sensitivity,
       avg((z <= 0)::INT) FILTER (WHERE NOT positive) AS specificity,
       (avg(mid_rank) FILTER (WHERE positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked GROUP BY model_id, dataset, threshold"""

EXTERNAL_CLASSIFICATION_REPORT = f"""
WITH {OUTPUTS}, {LABELS},
matches AS (
    SELECT model_id, diagnosis AS true_grade, prediction FROM last_usable JOIN all_labels USING (dataset, id_code)
    WHERE dataset = 'B' AND diagnosis BETWEEN 0 AND 4
),
{per_grade("matches", "model_id")},
seen AS (FROM per_grade WHERE support + n_predicted > 0)
SELECT model_id, grade::VARCHAR AS report_line, prec, recall, f1, support FROM seen
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, avg((true_grade = prediction)::INT), count(*) FROM matches GROUP BY 1
UNION ALL
SELECT model_id, 'macro avg', avg(prec), avg(recall), avg(f1), sum(support)::BIGINT FROM seen GROUP BY 1
UNION ALL
SELECT model_id, 'weighted avg', weighted_avg(prec, support), weighted_avg(recall, support), weighted_avg(f1, support),
       sum(support)::BIGINT
FROM seen GROUP BY 1"""
