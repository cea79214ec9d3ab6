"""DuckDB SQL equivalents of the `shift` jobs."""

from gradeflow.plans.common_sql import OUTPUTS, PIXELS, VECTORS, histogram

_STAT_NAMES = "['brightness', 'contrast', 'r_mean', 'g_mean', 'b_mean']"

_STAT_VALUES = f"""{PIXELS},
stat_names AS (SELECT unnest({_STAT_NAMES}) AS stat),
stat_values AS (
    SELECT file_path, dataset, unnest({_STAT_NAMES}) AS stat,
           unnest([brightness, contrast, r_mean, g_mean, b_mean]) AS value
    FROM measured
)"""

PHOTO_STATS = f"""
WITH {PIXELS}
SELECT file_path, dataset, brightness IS NOT NULL AS readable, brightness, contrast, r_mean, g_mean, b_mean
FROM photos LEFT JOIN measured USING (file_path, dataset)"""

DOMAIN_SHIFT_REPORT = f"""
WITH {_STAT_VALUES},
sides AS (
    SELECT stat, dataset, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std FROM stat_values GROUP BY ALL
)
SELECT stat, coalesce(a.n, 0) AS n_a, a.mean AS mean_a, a.std AS std_a, coalesce(b.n, 0) AS n_b, b.mean AS mean_b,
       b.std AS std_b, 100 * (b.mean - a.mean) / nullif(a.mean, 0) AS gap_pct
FROM stat_names
LEFT JOIN (FROM sides WHERE dataset = 'A') a USING (stat)
LEFT JOIN (FROM sides WHERE dataset = 'B') b USING (stat)"""

PHOTO_STAT_HISTOGRAMS = (
    f"WITH {_STAT_VALUES}, {histogram('stat_values', 'dataset, stat')}"
)

QUICK_SHIFT_CHECK = f"""
WITH {_STAT_VALUES}
SELECT dataset, stat, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std
FROM (FROM stat_values QUALIFY row_number() OVER (PARTITION BY dataset, stat ORDER BY file_path) <= 200) GROUP BY ALL"""

SHIFT_DISTANCES = f"""
WITH {_STAT_VALUES},
steps AS (
    SELECT stat, round(value, 6) AS x, count(*) FILTER (WHERE dataset = 'A') AS a,
           count(*) FILTER (WHERE dataset = 'B') AS b
    FROM stat_values GROUP BY ALL
),
gaps AS (
    SELECT *, coalesce(lead(x) OVER rising, x) - x AS span,
           abs(sum(a) OVER rising / nullif(sum(a) OVER whole, 0) - sum(b) OVER rising / nullif(sum(b) OVER whole, 0))
               AS gap
    FROM steps WINDOW whole AS (PARTITION BY stat), rising AS (PARTITION BY stat ORDER BY x)
)
SELECT stat, coalesce(sum(a), 0)::BIGINT AS n_a, coalesce(sum(b), 0)::BIGINT AS n_b, max(gap) AS max_gap,
       sum(gap * span) AS area_gap
FROM stat_names LEFT JOIN gaps USING (stat) GROUP BY stat"""

CHANNEL_NORMALIZATION_CHECK = f"""
WITH {PIXELS},
normalized AS (
    SELECT *, (value / 255 - mean) / std AS z
    FROM (
        SELECT dataset, unnest(['R', 'G', 'B']) AS channel, unnest([r, g, b]) AS value,
               unnest([0.485, 0.456, 0.406]) AS mean, unnest([0.229, 0.224, 0.225]) AS std
        FROM rgb JOIN readable USING (file_path)
    )
)
SELECT dataset, channel, count(*) AS n_pixels, favg(z) AS norm_mean, stddev_pop(z) AS norm_std, min(z) AS norm_min,
       max(z) AS norm_max, favg(least(greatest(z * std + mean, 0), 1)) AS restored_mean
FROM normalized GROUP BY ALL"""

CAMERA_BORDER_PROFILE = f"""
WITH {PIXELS}
SELECT dataset, coalesce(camera, 'unknown') AS camera, count(DISTINCT file_path) AS n_photos,
       avg(width / height) FILTER (WHERE pixel_no = 0) AS mean_aspect,
       fsum((luma <= 10)::INT / (height * width)) / n_photos AS border_share,
       avg(luma) FILTER (WHERE luma <= 10) AS border_luma, avg(luma) FILTER (WHERE luma > 10) AS lit_luma
FROM rgb JOIN readable USING (file_path) GROUP BY 1, 2"""

FEATURE_SHIFT = f"""
WITH {VECTORS},
sides AS (
    SELECT dataset, feature_no, avg(value) AS mean, stddev_pop(value) AS std
    FROM (SELECT dataset, unnest(range(32)) AS feature_no, unnest(features)::DOUBLE AS value FROM last_vectors)
    GROUP BY ALL
)
SELECT feature_no::INT AS feature_no, a.mean AS mean_a, a.std AS std_a, b.mean AS mean_b, b.std AS std_b,
       (b.mean - a.mean) / nullif(sqrt((a.std * a.std + b.std * b.std) / 2), 0) AS effect_size
FROM range(32) f(feature_no)
LEFT JOIN (FROM sides WHERE dataset = 'A') a USING (feature_no)
LEFT JOIN (FROM sides WHERE dataset = 'B') b USING (feature_no)"""

ACCURACY_BY_CONTRAST = f"""
WITH {PIXELS}, {OUTPUTS},
images AS (SELECT dataset, id_code, arg_min(contrast, file_path) AS contrast FROM measured GROUP BY ALL)
SELECT dataset, (floor(contrast / 10) * 10)::INT AS contrast_from, count(DISTINCT id_code) AS n_images,
       count(*) AS n_outputs, avg(correct::INT) AS accuracy, avg(abs(true_grade - prediction)) AS mean_error
FROM images JOIN graded USING (dataset, id_code) GROUP BY ALL"""
