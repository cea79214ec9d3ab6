"""DuckDB SQL equivalents of the jobs in `runs`."""

from gradeflow.plans.common_sql import finite_or_null

_EPOCHS = f"""
epochs AS (
    SELECT * REPLACE (
        {finite_or_null("train_loss")} AS train_loss, {finite_or_null("val_loss")} AS val_loss,
        {finite_or_null("val_acc")} / CASE WHEN val_acc > 1 THEN 100 ELSE 1 END AS val_acc
    )
    FROM epoch_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY entry_id DESC) = 1
)"""

EPOCH_LOSSES = """
SELECT run_id, epoch, phase, count(*) AS n_steps, sum(n_images)::BIGINT AS n_images,
       weighted_avg(loss, n_images) AS loss_by_image, avg(loss) AS loss_by_batch,
       sum(n_correct) / sum(n_images) FILTER (WHERE n_correct IS NOT NULL) AS accuracy
FROM (FROM step_log QUALIFY row_number() OVER (PARTITION BY run_id, epoch, phase, step ORDER BY entry_id DESC) = 1)
WHERE isfinite(loss) AND n_images > 0 GROUP BY ALL"""

RUNNING_BEST = f"""
WITH {_EPOCHS}
SELECT run_id, epoch, train_loss, val_loss, min(val_loss) OVER (PARTITION BY run_id ORDER BY epoch) AS best_val_loss,
       val_loss IS NOT NULL AND NOT EXISTS (
           FROM epochs past WHERE past.run_id = e.run_id AND past.epoch < e.epoch AND past.val_loss <= e.val_loss
       ) AS improved
FROM epochs e"""

EPOCH_DURATIONS = f"""
WITH {_EPOCHS}
SELECT e.run_id, e.epoch, e.model_id, (epoch_us(e.logged_at) - epoch_us(p.logged_at)) / 60e6 AS minutes
FROM epochs e LEFT JOIN epochs p ON p.run_id = e.run_id AND p.epoch = e.epoch - 1 AND p.logged_at <= e.logged_at"""

BEST_EPOCHS = f"""
WITH {_EPOCHS}
SELECT run_id, count(*) AS n_epochs,
       first(epoch ORDER BY val_loss, epoch) FILTER (WHERE val_loss IS NOT NULL) AS epoch_by_loss,
       min(val_loss) AS best_val_loss,
       first(epoch ORDER BY val_acc DESC, epoch) FILTER (WHERE val_acc > 0) AS epoch_by_acc,
       max(val_acc) FILTER (WHERE val_acc > 0) AS best_val_acc
FROM epochs GROUP BY run_id"""

RESUME_POINTS = f"""
WITH {_EPOCHS},
saved AS (FROM epochs QUALIFY entry_id = max(entry_id) OVER (PARTITION BY run_id))
SELECT s.run_id, s.model_id, s.epoch AS last_epoch, s.logged_at AS saved_at, s.epoch >= s.planned_epochs AS finished,
       CASE WHEN s.epoch < s.planned_epochs THEN s.epoch + 1 END AS next_epoch,
       list(e.train_loss ORDER BY e.epoch) AS train_losses, list(e.val_loss ORDER BY e.epoch) AS val_losses,
       min(e.val_loss) AS best_val_loss
FROM saved s JOIN epochs e ON e.run_id = s.run_id AND e.epoch <= s.epoch GROUP BY ALL"""

LEARNING_RATE_HISTORY = f"""
WITH RECURSIVE {_EPOCHS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS place FROM epochs),
walk(run_id, place, epoch, learning_rate, best, bad_epochs, next_rate) AS (
    SELECT DISTINCT run_id, 0::BIGINT, 0, 0::DOUBLE, 'inf'::DOUBLE, 0, 1e-4 FROM epochs
    UNION ALL
    SELECT run_id, place, epoch, rate, CASE WHEN better THEN val_loss ELSE best END,
           CASE WHEN better OR bad_epochs = 3 THEN 0 ELSE bad_epochs + 1 END,
           CASE WHEN NOT better AND bad_epochs = 3 AND rate / 2 > 1e-8 THEN rate / 2 ELSE rate END
    FROM (
        SELECT n.*, w.next_rate AS rate, w.best, w.bad_epochs, coalesce(val_loss < 0.9999 * w.best, false) AS better
        FROM walk w JOIN numbered n ON n.run_id = w.run_id AND n.place = w.place + 1
    )
)
SELECT run_id, epoch, learning_rate, bad_epochs, next_rate < learning_rate AS halved FROM walk WHERE place > 0"""

COSINE_RATE_HISTORY = f"""
WITH {_EPOCHS}
SELECT run_id, epoch, model_id, 1e-4 * cos(pi() * (epoch - 1) / 30) ** 2 AS learning_rate,
       1e-4 * cos(pi() * epoch / 30) ** 2 AS next_rate, train_loss, val_loss
FROM epochs"""
