"""DuckDB SQL equivalents of the jobs in `files`."""

from gradeflow.plans.common_sql import LABELS

_FILES = """
files AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM file_listing
)"""

MISSING_IMAGES_REPORT = f"""
WITH {LABELS}
SELECT folder, count(*) AS n_labels, count(*) FILTER (WHERE NOT file_found) AS n_missing,
       count(*) FILTER (WHERE file_found) AS n_found,
       coalesce(list(id_code ORDER BY row_no) FILTER (WHERE NOT file_found AND id_code IS NOT NULL), [])[:10]
           AS first_missing
FROM listed_labels GROUP BY folder"""

RESOLVE_IMAGE_PATHS = f"""
WITH {LABELS}
SELECT dataset, row_no, id_code, coalesce(png.file_path, jpg.file_path, bare.file_path) AS file_path,
       CASE WHEN png.file_path IS NOT NULL THEN 'png' WHEN jpg.file_path IS NOT NULL THEN 'jpg'
            WHEN bare.file_path IS NOT NULL THEN 'as_given' ELSE 'missing' END AS matched_by
FROM all_labels
LEFT JOIN file_listing png ON png.file_path = folder || '/' || id_code || '.png'
LEFT JOIN file_listing jpg ON jpg.file_path = folder || '/' || id_code || '.jpg'
LEFT JOIN file_listing bare ON bare.file_path = folder || '/' || id_code"""

IMAGE_FOLDER_INVENTORY = rf"""
WITH {LABELS}, {_FILES},
named AS (SELECT folder || '/' || id_code AS path FROM all_labels WHERE id_code IS NOT NULL)
SELECT folder, regexp_extract(file_name, '\.([^.]*)$', 1) AS extension, count(*) AS n_files,
       count(*) FILTER (
           WHERE file_path NOT IN (FROM named) AND regexp_replace(file_path, '\.[^./]*$', '') NOT IN (FROM named)
       ) AS n_unlabelled,
       count(*) FILTER (WHERE size_bytes = 0) AS n_empty, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM files WHERE folder IN ('a/images', 'b/train', 'b/test') GROUP BY 1, 2"""

CHECKPOINT_INVENTORY = f"""
WITH {_FILES}
SELECT file_path, folder, file_name, size_bytes / 1048576 AS size_mb, modified_at
FROM files WHERE ends_with(file_path, '.pth')"""
