"""DuckDB SQL equivalents of the `sampling` jobs that do not use random sampling."""

from gradeflow.plans.common_sql import GRADE_NAMES, LABELS, OUTPUTS

_LOADERS = f"""{LABELS},
loaded AS (
    SELECT concat_ws('_', dataset, split) AS loader, row_no, diagnosis,
           row_number() OVER (PARTITION BY dataset, split ORDER BY row_no) - 1 AS place
    FROM all_labels WHERE diagnosis BETWEEN 0 AND 4
)"""

GRADE_DISTRIBUTION = f"""
WITH {LABELS},
counts AS (
    SELECT label_set, grade::INT AS grade, (
        SELECT count(*) FROM all_labels WHERE diagnosis = grade AND label_set IN (dataset, dataset || '_' || split)
    ) AS n
    FROM unnest(['A', 'B', 'B_train', 'B_test']) s(label_set), range(5) g(grade)
)
SELECT label_set, grade, {GRADE_NAMES}[grade + 1] AS grade_name, n,
       n / nullif(sum(n) OVER (PARTITION BY label_set), 0) AS share,
       row_number() OVER (PARTITION BY label_set ORDER BY n DESC, grade)::INT AS freq_rank
FROM counts"""

IMBALANCE_WEIGHTS = f"""
WITH {LABELS},
counts AS (
    SELECT d.dataset, grade::INT AS grade, count(row_no) AS n, coalesce(1 / nullif(n, 0), 0) AS class_weight
    FROM (FROM unnest(['A', 'B']) s(dataset), range(5) g(grade)) d
    LEFT JOIN all_labels l ON l.dataset = d.dataset AND diagnosis = grade
    GROUP BY 1, 2
),
stages AS (
    SELECT *, coalesce(class_weight / nullif(sum(class_weight) OVER (PARTITION BY dataset), 0), 0) AS stage_weight
    FROM counts
)
SELECT *, (
    SELECT sum(stage_weight) FROM stages h WHERE h.dataset = s.dataset AND h.grade >= s.grade AND s.grade > 0
) AS threshold_weight
FROM stages s"""

ASSIGN_BATCHES = f"""
WITH {_LOADERS}
SELECT loader, row_no, place // 32 AS batch_no, (place % 32)::INT AS slot,
       count(*) OVER (PARTITION BY loader, place // 32)::INT AS batch_size
FROM loaded"""

BATCH_GRADE_COUNTS = f"""
WITH {_LOADERS}
SELECT loader, batch_no, len(members)::INT AS batch_size, list_sort(list_distinct(members)) AS grades,
       list_transform(range(5), lambda g: len(list_filter(members, lambda m: m = g))::INT) AS grade_counts
FROM (SELECT loader, place // 16 AS batch_no, list(diagnosis) AS members FROM loaded GROUP BY ALL)"""

PICK_RIGHT_AND_WRONG = f"""
WITH {LABELS}, {OUTPUTS}
SELECT model_id, split, prediction = diagnosis AS correct,
       row_number() OVER (PARTITION BY model_id, split, prediction = diagnosis ORDER BY row_no)::INT AS pick_no,
       row_no, id_code, diagnosis AS truth, prediction
FROM last_usable JOIN all_labels USING (dataset, id_code)
WHERE dataset = 'B' AND diagnosis BETWEEN 0 AND 4
QUALIFY pick_no <= 3"""

PICK_BY_POSITION = f"""
WITH {LABELS}
SELECT row_number() OVER (ORDER BY split = 'test', row_no) - 1 AS set_index, row_no, split, id_code,
       file_path AS full_path, CASE WHEN diagnosis BETWEEN 0 AND 4 THEN {GRADE_NAMES}[diagnosis + 1] END AS grade_name
FROM all_labels WHERE split IN ('train', 'test')
QUALIFY set_index IN (0, 50, 100, 150, 200, 250, 300, 400)"""
