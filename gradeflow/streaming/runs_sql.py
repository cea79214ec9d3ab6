"""DuckDB SQL equivalents of the final tables produced by the `runs` jobs."""

STREAM_BEST_CHECKPOINT = """
SELECT run_id, count(*) AS n_entries, arg_max(epoch, entry_id) AS last_epoch,
       min(val_loss) FILTER (WHERE isfinite(val_loss)) AS best_val_loss,
       first(entry_id ORDER BY val_loss, entry_id) FILTER (WHERE isfinite(val_loss)) AS best_entry_id,
       first(epoch ORDER BY val_loss, entry_id) FILTER (WHERE isfinite(val_loss)) AS best_epoch
FROM (SELECT DISTINCT * FROM epoch_log) GROUP BY run_id"""

STREAM_TRAINING_SESSIONS = """
WITH paused AS (
    SELECT *, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER (PARTITION BY run_id ORDER BY logged_at) AS pause
    FROM (SELECT DISTINCT * FROM step_log)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE pause > 600000000) OVER (PARTITION BY run_id ORDER BY logged_at) AS session_no
    FROM paused
)
SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_steps,
       sum(n_images)::BIGINT AS n_images, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       count(*) FILTER (WHERE isfinite(loss) IS NOT TRUE) AS n_bad_losses
FROM numbered GROUP BY run_id, session_no"""
