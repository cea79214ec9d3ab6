"""DuckDB SQL equivalents of the final tables produced by the `intake` jobs."""

from gradeflow.plans.common_sql import PIXELS, utc_day

STREAM_UPLOAD_INTAKE = f"""
WITH files AS (
    SELECT DISTINCT *,
           CASE WHEN hex(file_bytes) LIKE '89504E470D0A1A0A%0000000049454E44AE426082' THEN '.png'
                WHEN hex(file_bytes) LIKE 'FFD8%FFD9' THEN '.jpg' END AS kind
    FROM uploads
)
SELECT coalesce(camera, 'unknown') AS camera, {utc_day("sent_at")} AS sent_on,
       count(*) FILTER (WHERE kind = '.png') AS n_png, count(*) FILTER (WHERE kind = '.jpg') AS n_jpeg,
       count(*) FILTER (WHERE kind IS NULL) AS n_rejected,
       count(*) FILTER (WHERE NOT ends_with(file_name, kind)) AS n_misnamed,
       coalesce(sum(octet_length(file_bytes)) FILTER (WHERE kind IS NOT NULL), 0)::BIGINT AS total_bytes
FROM files GROUP BY 1, 2"""

STREAM_CONTRAST_DRIFT = f"""
WITH {PIXELS}
SELECT dataset, {utc_day("taken_at")} AS taken_on, count(*) AS n, avg(contrast) AS mean_contrast,
       stddev_pop(contrast) AS std_contrast,
       100 * (avg(contrast) / nullif((SELECT avg(contrast) FROM measured WHERE dataset = 'A'), 0) - 1) AS gap_pct
FROM measured WHERE taken_at IS NOT NULL GROUP BY 1, 2"""
