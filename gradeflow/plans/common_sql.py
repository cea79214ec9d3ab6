"""DuckDB expressions and CTEs shared by the SQL queries of several jobs."""

GRADE_NAMES = "['No DR', 'Mild', 'Moderate', 'Severe', 'Proliferative']"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    return rf"regexp_replace({text}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def is_finite_list(values: str, lengths: str) -> str:
    """Build a predicate that checks that a list has one of the given lengths and only finite values."""
    return f"(len({values}) IN ({lengths}) AND len(list_filter({values}, lambda v: isfinite(v))) = len({values}))"


def finite_or_null(value: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def utc_day(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def kappa(x: str = "true_grade", y: str = "prediction", where: str = "true") -> str:
    """Build the quadratic weighted kappa (QWK) aggregate: 1 - observed / expected squared disagreement."""
    row_filter = f"FILTER (WHERE {where})"
    observed = f"count({x}) {row_filter} * sum(({x} - {y}) * ({x} - {y})) {row_filter}"
    expected = f"count({x}) {row_filter} * sum({x} * {x} + {y} * {y}) {row_filter} - 2 * sum({x}) {row_filter} * sum({y}) {row_filter}"
    return f"(1 - ({observed}) / nullif({expected}, 0))"


def histogram(source: str, group_cols: str) -> str:
    """Build the final CTEs and SELECT for a 30-bin density histogram of `value` per group in `source`."""
    return f"""
ranges AS (
    SELECT {group_cols}, count(*) AS size, min(value) = max(value) AS flat,
           min(value) - 0.5 * flat::INT AS low, max(value) + 0.5 * flat::INT AS high, (high - low) / 30 AS width
    FROM {source} GROUP BY {group_cols}
),
bins AS (
    SELECT *, low + bin_no * width AS lower_edge,
           CASE WHEN bin_no = 29 THEN high ELSE low + (bin_no + 1) * width END AS upper_edge
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM ranges)
)
SELECT {group_cols}, bin_no, lower_edge, upper_edge,
       count(*) FILTER (
           WHERE CASE WHEN flat THEN bin_no = 15 ELSE value >= lower_edge AND (value < upper_edge OR bin_no = 29) END
       ) AS n,
       n / (size * width) AS density
FROM bins JOIN {source} USING ({group_cols})
GROUP BY {group_cols}, bin_no, lower_edge, upper_edge, size, width"""


PREDICTION = """(CASE WHEN len(logits) = 4 THEN len(list_filter(logits, lambda z: z > 0))
                      ELSE list_position(logits, list_max(logits)) - 1 END)::INT"""

LABELS = f"""
all_labels AS (
    SELECT 'A' AS dataset, row_no, NULL::VARCHAR AS split, id_code, diagnosis, 'a/images' AS folder,
           'a/images/' || id_code || '.png' AS file_path
    FROM labels_a
    UNION ALL
    SELECT 'B', row_no, split, {strip_whitespace("image_name")} AS id_code, retinopathy_grade, 'b/' || split,
           'b/' || split || '/' || id_code || '.jpg'
    FROM labels_b
),
listed_labels AS (
    SELECT l.*, f.file_path IS NOT NULL AS file_found
    FROM all_labels l LEFT JOIN file_listing f ON f.file_path = l.file_path
)"""

SPLIT_A = f"""{LABELS},
kept AS (SELECT * EXCLUDE (split) FROM listed_labels WHERE dataset = 'A' AND diagnosis BETWEEN 0 AND 4 AND file_found),
strata AS (
    SELECT diagnosis, count(*) AS n, sum(count(*)) OVER () AS n_all, (n_all + 4) // 5 AS n_held FROM kept GROUP BY 1
),
quotas AS (
    SELECT diagnosis, n * n_held // n_all + (
        row_number() OVER (ORDER BY n * n_held % n_all DESC, diagnosis) <= n_held - sum(n * n_held // n_all) OVER ()
    )::INT AS quota
    FROM strata
),
split_a AS (
    SELECT kept.*,
           CASE WHEN row_number() OVER (PARTITION BY diagnosis ORDER BY md5('78:' || id_code), row_no) <= quota
                THEN 'val' ELSE 'train' END AS split
    FROM kept JOIN quotas USING (diagnosis)
)"""

OUTPUTS = f"""
usable AS (SELECT DISTINCT *, {PREDICTION} AS prediction FROM model_outputs WHERE {is_finite_list("logits", "4, 5")}),
graded AS (SELECT *, prediction = true_grade AS correct FROM usable WHERE true_grade BETWEEN 0 AND 4),
last_usable AS (FROM usable QUALIFY output_id = max(output_id) OVER (PARTITION BY model_id, dataset, id_code)),
last_graded AS (FROM graded QUALIFY output_id = max(output_id) OVER (PARTITION BY model_id, dataset, id_code))"""

EXPONENTIALS = "list_transform(logits, lambda z: exp(z::DOUBLE - list_max(logits)))"

VECTORS = f"""
vectors AS (FROM image_features WHERE {is_finite_list("features", "32")}),
last_vectors AS (FROM vectors QUALIFY feature_id = max(feature_id) OVER (PARTITION BY dataset, id_code))"""

SCORES = f"""{VECTORS},
heads AS (
    FROM saved_models
    WHERE {is_finite_list("head_bias", "4, 5")} AND len(head_weights) = len(head_bias)
      AND len(list_filter(head_weights, lambda w: {is_finite_list("w", "32")})) = len(head_bias)
),
scores AS (
    SELECT *, {PREDICTION} AS prediction
    FROM (
        SELECT model_id, feature_id, dataset, id_code,
               list_transform(
                   head_weights, lambda w, i: list_dot_product(w::DOUBLE[], features::DOUBLE[]) + head_bias[i]
               ) AS logits
        FROM heads, vectors
    )
)"""

PIXELS = """
readable AS (
    FROM photos
    WHERE height > 0 AND width > 0 AND channels IN (1, 3, 4)
      AND octet_length(pixels) = height::HUGEINT * width * channels
),
pixel_digits AS (
    SELECT file_path, unnest(range(height * width)) AS pixel_no,
           repeat(unnest(regexp_extract_all(hex(pixels), repeat('..', channels))), 3) AS digits
    FROM readable
),
rgb AS (
    SELECT file_path, pixel_no, ('0x' || digits[5:6])::INT AS r, ('0x' || digits[3:4])::INT AS g,
           ('0x' || digits[1:2])::INT AS b, (299 * r + 587 * g + 114 * b + 500) // 1000 AS luma
    FROM pixel_digits
),
measured AS (
    SELECT file_path, dataset, id_code, taken_at, sum(r + g + b) / (3 * count(*)) AS brightness,
           stddev_pop(r + g + b) / 3 AS contrast, sum(r) / count(*) AS r_mean, sum(g) / count(*) AS g_mean,
           sum(b) / count(*) AS b_mean
    FROM rgb JOIN readable USING (file_path) GROUP BY ALL
)"""


def per_grade(source: str, group_cols: str) -> str:
    """Build the `per_grade` CTE: counts, precision, recall and F1 for grades 0-4 per group in `source`."""
    return f"""
per_grade AS (
    SELECT {group_cols}, grade, count(*) FILTER (WHERE true_grade = grade) AS support,
           count(*) FILTER (WHERE prediction = grade) AS n_predicted,
           count(*) FILTER (WHERE true_grade = grade AND prediction = grade) AS n_correct,
           coalesce(n_correct / nullif(n_predicted, 0), 0) AS prec,
           coalesce(n_correct / nullif(support, 0), 0) AS recall,
           coalesce(2 * prec * recall / nullif(prec + recall, 0), 0) AS f1
    FROM (SELECT *, unnest(range(5))::INT AS grade FROM {source}) GROUP BY {group_cols}, grade
)"""


def compare_per_grade(models: str, filter_a: str, filter_b: str) -> str:
    """Build the final SELECT that compares two subsets of `per_grade` for every grade of the given models."""
    return f"""
SELECT model_id, grade, coalesce(a.support, 0) AS n_a, coalesce(a.recall, 0) AS sens_a, coalesce(a.prec, 0) AS prec_a,
       coalesce(b.support, 0) AS n_b, coalesce(b.recall, 0) AS sens_b, coalesce(b.prec, 0) AS prec_b,
       100 * (sens_a - sens_b) AS sens_drop_pct
FROM (SELECT DISTINCT model_id, unnest(range(5))::INT AS grade FROM {models})
LEFT JOIN (FROM per_grade WHERE {filter_a}) a USING (model_id, grade)
LEFT JOIN (FROM per_grade WHERE {filter_b}) b USING (model_id, grade)"""
