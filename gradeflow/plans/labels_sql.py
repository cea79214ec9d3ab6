"""DuckDB SQL equivalents of the jobs in `labels`."""

from gradeflow.plans.common_sql import GRADE_NAMES, LABELS, SPLIT_A, strip_whitespace

_THRESHOLDS = "list_transform([1, 2, 3, 4], lambda t: (diagnosis >= t)::INT)"

_UNQUOTED = """CASE WHEN starts_with(f, '"')
    THEN replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"(?:[^"]|"")*"?', '')
    ELSE f END"""

_SHEET_LINES = rf"""
texts AS (
    SELECT sheet_id, dataset, graded_at,
           regexp_split_to_array(regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', ''), '\r?\n') AS parts
    FROM label_sheets
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1), lambda f: {strip_whitespace(_UNQUOTED)}
    ) AS fields
    FROM (SELECT * EXCLUDE (parts), unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM texts)
),
headers AS (
    SELECT sheet_id, least(list_position(fields, 'id_code'), list_position(fields, 'Image name')) AS id_at,
           least(list_position(fields, 'diagnosis'), list_position(fields, 'Retinopathy grade')) AS grade_at,
           id_at + grade_at IS NOT NULL AS understood
    FROM records WHERE line_no = 1
),
sheet_lines AS (
    SELECT sheet_id, line_no::INT AS line_no, dataset, graded_at,
           CASE WHEN understood THEN nullif(fields[id_at], '') END AS id_code,
           CASE WHEN understood AND regexp_full_match(fields[grade_at], '[0-4](\.0)?')
                THEN left(fields[grade_at], 1)::INT END AS diagnosis,
           CASE WHEN NOT understood THEN 'bad_header' WHEN id_code IS NULL THEN 'no_id'
                WHEN diagnosis IS NULL THEN 'bad_grade' ELSE 'ok' END AS status
    FROM records JOIN headers USING (sheet_id)
    WHERE CASE WHEN understood THEN line_no > 1 AND line <> '' ELSE line_no = 1 END
)"""

PREPARE_TRAINING_SET = f"""
WITH {SPLIT_A}
SELECT row_no, id_code, diagnosis, file_path, {_THRESHOLDS} AS thresholds, split,
       CASE WHEN split = 'train' THEN 1 / count(*) OVER (PARTITION BY split, diagnosis) END AS sample_weight
FROM split_a"""

BUILD_EXTERNAL_SET = f"""
WITH {LABELS}
SELECT row_no, row_number() OVER (ORDER BY split = 'test', row_no) - 1 AS set_index, split, id_code, diagnosis,
       {GRADE_NAMES}[diagnosis + 1] AS grade_name, {_THRESHOLDS} AS thresholds, file_path AS full_path, file_found
FROM listed_labels
WHERE split IN ('train', 'test') AND id_code <> '' AND diagnosis BETWEEN 0 AND 4"""

INGEST_LABEL_SHEETS = (
    f"WITH {_SHEET_LINES} SELECT * EXCLUDE (graded_at) FROM sheet_lines"
)

MERGE_LABEL_SHEETS = f"""
WITH {LABELS}, {_SHEET_LINES},
original AS (
    SELECT dataset, {strip_whitespace("id_code")} AS id_code, arg_max(diagnosis, row_no) AS old
    FROM all_labels WHERE {strip_whitespace("id_code")} <> '' AND diagnosis BETWEEN 0 AND 4 GROUP BY 1, 2
),
delivered AS (
    SELECT dataset, id_code, diagnosis AS new, sheet_id FROM sheet_lines WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY dataset, id_code ORDER BY graded_at DESC, sheet_id DESC, line_no DESC) = 1
)
SELECT dataset, id_code, coalesce(new, old) AS diagnosis, sheet_id,
       CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
            WHEN new = old THEN 'confirmed' ELSE 'updated' END AS outcome
FROM original FULL JOIN delivered USING (dataset, id_code)"""

LABEL_AUDIT = f"""
WITH {LABELS},
facts AS (
    SELECT *, coalesce({strip_whitespace("id_code")}, '') <> '' AS named, row_no > min(row_no) OVER same AS repeated,
           count(DISTINCT CASE WHEN diagnosis BETWEEN 0 AND 4 THEN diagnosis END) OVER same AS n_grades
    FROM all_labels WINDOW same AS (PARTITION BY dataset, id_code)
)
FROM (
    SELECT dataset, row_no, unnest([
        CASE WHEN NOT named THEN 'no_id' END,
        CASE WHEN diagnosis IS NULL THEN 'no_grade' END,
        CASE WHEN diagnosis NOT BETWEEN 0 AND 4 THEN 'grade_out_of_range' END,
        CASE WHEN named AND repeated THEN 'repeated_id' END,
        CASE WHEN named AND n_grades > 1 THEN 'conflicting_grades' END
    ]) AS problem, id_code, diagnosis AS grade
    FROM facts
) WHERE problem IS NOT NULL"""

MATCH_OUTPUTS_TO_LABELS = f"""
WITH {LABELS},
known AS (
    SELECT dataset, id_code, list(diagnosis) AS grades
    FROM all_labels WHERE id_code <> '' AND diagnosis BETWEEN 0 AND 4 GROUP BY ALL
),
logged AS (
    SELECT *, count(*) OVER (PARTITION BY model_id, dataset, id_code) AS times
    FROM (SELECT DISTINCT output_id, model_id, dataset, id_code, true_grade FROM model_outputs)
    LEFT JOIN known USING (dataset, id_code)
)
SELECT model_id, dataset, count(*) AS n_outputs, count(DISTINCT id_code) AS n_images,
       count(DISTINCT id_code) FILTER (WHERE times > 1) AS n_rescored,
       count(DISTINCT id_code) FILTER (WHERE grades IS NULL) AS n_unlabelled,
       count(DISTINCT id_code) FILTER (WHERE len(grades) > 1) AS n_ambiguous,
       (SELECT count(*) FROM known WHERE known.dataset = logged.dataset)
           - count(DISTINCT id_code) FILTER (WHERE grades IS NOT NULL) AS n_unscored,
       count(*) FILTER (WHERE NOT list_contains(grades, coalesce(true_grade, -1))) AS n_stale
FROM logged GROUP BY model_id, dataset"""
