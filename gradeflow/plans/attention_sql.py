"""DuckDB SQL reference implementation of `background_attention`."""

from gradeflow.plans.common_sql import PIXELS, is_finite_list

_N_VALUES = "n_maps::HUGEINT * side * side"

BACKGROUND_ATTENTION = f"""
WITH {PIXELS},
captures AS (
    FROM layer_captures
    WHERE n_maps > 0 AND side > 0 AND {is_finite_list("activations", _N_VALUES)} AND {is_finite_list("gradients", _N_VALUES)}
),
weighted AS (
    SELECT capture_id, place % (side * side) AS cell,
           activation * avg(gradient) OVER (PARTITION BY capture_id, place // (side * side)) AS heat
    FROM (
        SELECT capture_id, side, unnest(range(len(activations))) AS place, unnest(activations)::DOUBLE AS activation,
               unnest(gradients)::DOUBLE AS gradient
        FROM captures
    )
),
cells AS (SELECT capture_id, cell, greatest(sum(heat), 0) AS heat FROM weighted GROUP BY ALL),
first_photos AS (FROM readable QUALIFY file_path = min(file_path) OVER (PARTITION BY dataset, id_code)),
covered AS (
    SELECT capture_id, model_id, dataset, 299 * r + 587 * g + 114 * b < 10500 AS dark,
           side * (pixel_no // width) // height * side + side * (pixel_no % width) // width AS cell
    FROM captures
    JOIN first_photos USING (dataset, id_code)
    JOIN rgb USING (file_path)
),
shares AS (
    SELECT capture_id, model_id, dataset, sum(heat * dark::INT) / sum(heat) AS heat_share, avg(dark::INT) AS area_share
    FROM covered JOIN cells USING (capture_id, cell) GROUP BY ALL HAVING sum(heat) > 0
)
SELECT model_id, dataset, count(*) AS n, avg(heat_share) AS heat_share, avg(area_share) AS area_share
FROM shares GROUP BY ALL"""
