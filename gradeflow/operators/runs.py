"""Training logs: epoch losses, best epochs, resume points, learning rates and sessionization.

Log entries are first aggregated to one row per epoch, step or time bucket. Windows and collected
arrays are therefore bounded by a run's number of epochs or buckets, regardless of logging frequency.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.constants import LEARNING_RATE
from gradeflow.functions.numeric import finite_or_null, is_finite
from gradeflow.functions.times import MICROS_PER_MINUTE
from gradeflow.operators.ranking import latest_per_key

# An inactivity gap longer than this ends a session.
SESSION_GAP_MICROS = 10 * MICROS_PER_MINUTE

# The plateau scheduler halves the learning rate when validation loss has not fallen below PLATEAU_THRESHOLD_FACTOR
# times its best for more than PLATEAU_PATIENCE epochs. Changes of MIN_LR_CHANGE or less are skipped.
PLATEAU_THRESHOLD_FACTOR = 0.9999
PLATEAU_PATIENCE = 3
MIN_LR_CHANGE = 1e-8

# The cosine schedule reaches 0 after this many epochs.
COSINE_EPOCHS = 15


def aggregate_steps(step_log: DataFrame) -> DataFrame:
    """Compute loss and accuracy per run, epoch and phase, using the latest entry for each step.

    `loss_by_image` is weighted by batch size and `loss_by_batch` is not, so they differ when
    the last batch is partial. Steps with no images or without a finite loss are excluded.
    """
    n_images, loss = F.col("n_images"), F.col("loss")
    n_evaluated = F.when(F.col("n_correct").isNotNull(), n_images)
    return (
        latest_per_key(step_log, ["run_id", "epoch", "phase", "step"], "entry_id")
        .filter(is_finite(loss) & (n_images > 0))
        .groupBy("run_id", "epoch", "phase")
        .agg(
            F.count("*").alias("n_steps"),
            F.sum(n_images).alias("n_images"),
            (F.sum(loss * n_images) / F.sum(n_images)).alias("loss_by_image"),
            F.avg(loss).alias("loss_by_batch"),
            F.try_divide(F.sum("n_correct"), F.sum(n_evaluated)).alias("accuracy"),
        )
    )


def clean_epoch_log(epoch_log: DataFrame) -> DataFrame:
    """Keep the latest entry per run and epoch, null out non-finite values and normalize `val_acc` to a fraction."""
    accuracy = finite_or_null(F.col("val_acc"))
    return latest_per_key(epoch_log, ["run_id", "epoch"], "entry_id").withColumns(
        {
            "train_loss": finite_or_null(F.col("train_loss")),
            "val_loss": finite_or_null(F.col("val_loss")),
            "val_acc": F.when(accuracy > 1, accuracy / 100).otherwise(accuracy),
        }
    )


def with_running_best(epochs: DataFrame) -> DataFrame:
    """Add the running minimum `best_val_loss` to `clean_epoch_log` output, and flag strict decreases as `improved`."""
    preceding_window = (
        Window.partitionBy("run_id")
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    loss = F.col("val_loss")
    previous_best = F.min("val_loss").over(preceding_window)
    return epochs.withColumns(
        {
            "best_val_loss": F.least(loss, previous_best),
            "improved": F.coalesce(loss < previous_best, loss.isNotNull()),
        }
    )


def with_durations(epochs: DataFrame) -> DataFrame:
    """Add `minutes` since the previous epoch to `clean_epoch_log` output; null if it is missing or was logged later."""
    starts = epochs.select(
        "run_id",
        F.try_add("epoch", F.lit(1)).alias("epoch"),
        F.col("logged_at").alias("start"),
    )
    micros = F.unix_micros("logged_at") - F.unix_micros("start")
    joined = epochs.join(starts, ["run_id", "epoch"], "left")
    return joined.withColumn(
        "minutes", F.when(micros >= 0, micros / MICROS_PER_MINUTE)
    ).drop("start")


def lowest(value: Column, *extra_cols: str) -> Column:
    """Aggregate to a struct of the minimum non-null `value` and that row's `extra_cols`, which also break ties."""
    return F.min(F.when(value.isNotNull(), F.struct(value.alias("value"), *extra_cols)))


def select_best_epochs(epochs: DataFrame) -> DataFrame:
    """Select each run's best epochs by lowest loss and by highest positive accuracy.

    Expects `clean_epoch_log` output. Ties go to the earliest epoch.
    """
    accuracy = F.when(F.col("val_acc") > 0, F.col("val_acc"))
    return epochs.groupBy("run_id").agg(
        F.count("*").alias("n_epochs"),
        lowest(F.col("val_loss"), "epoch")["epoch"].alias("epoch_by_loss"),
        F.min("val_loss").alias("best_val_loss"),
        lowest(-accuracy, "epoch")["epoch"].alias("epoch_by_acc"),
        F.max(accuracy).alias("best_val_acc"),
    )


def find_resume_points(epochs: DataFrame) -> DataFrame:
    """Return each run's latest checkpoint, next epoch and loss history from `clean_epoch_log` output.

    After a restart, the latest checkpoint may be from an earlier epoch. Later epochs are then excluded from the history.
    """
    runs = epochs.groupBy("run_id").agg(
        F.max_by(
            F.struct("model_id", "epoch", "planned_epochs", "logged_at"), "entry_id"
        ).alias("last"),
        F.sort_array(F.collect_list(F.struct("epoch", "train_loss", "val_loss"))).alias(
            "logged"
        ),
    )
    last_epoch = F.col("last.epoch")
    finished = last_epoch >= F.col("last.planned_epochs")
    return runs.withColumn(
        "history", F.filter("logged", lambda entry: entry["epoch"] <= last_epoch)
    ).select(
        "run_id",
        "last.model_id",
        last_epoch.alias("last_epoch"),
        F.col("last.logged_at").alias("saved_at"),
        finished.alias("finished"),
        F.when(~finished, last_epoch + 1).alias("next_epoch"),
        F.col("history.train_loss").alias("train_losses"),
        F.col("history.val_loss").alias("val_losses"),
        F.array_min("history.val_loss").alias("best_val_loss"),
    )


def _scheduler_state(
    best: Column, bad_epochs: Column, lr: Column, history: Column
) -> Column:
    return F.struct(
        best.alias("best"),
        bad_epochs.alias("bad_epochs"),
        lr.alias("rate"),
        history.alias("history"),
    )


def _step_plateau_scheduler(schedule: Column, entry: Column) -> Column:
    improved = entry["val_loss"] < PLATEAU_THRESHOLD_FACTOR * schedule["best"]
    lr = schedule["rate"]
    plateau_epochs = F.when(improved, 0).otherwise(schedule["bad_epochs"] + 1)
    bad_epochs = plateau_epochs % (PLATEAU_PATIENCE + 1)
    should_halve = (plateau_epochs > PLATEAU_PATIENCE) & (lr / 2 > MIN_LR_CHANGE)
    record = {
        "epoch": entry["epoch"],
        "learning_rate": lr,
        "bad_epochs": bad_epochs,
        "halved": should_halve,
    }
    return _scheduler_state(
        F.when(improved, entry["val_loss"]).otherwise(schedule["best"]),
        bad_epochs,
        F.when(should_halve, lr / 2).otherwise(lr),
        F.array_append(
            schedule["history"],
            F.struct(*[value.alias(name) for name, value in record.items()]),
        ),
    )


def replay_learning_rates(epochs: DataFrame) -> DataFrame:
    """Return the learning rate used in each epoch and the plateau scheduler's state after it.

    Expects `clean_epoch_log` output. Whether an epoch is an improvement depends on all earlier outcomes,
    which a window function cannot express, so each run's sorted epochs are folded with `F.aggregate`.
    """
    empty_history = F.array().cast(
        "array<struct<epoch: int, learning_rate: double, bad_epochs: int, halved: boolean>>"
    )
    initial_state = _scheduler_state(
        F.lit(math.inf), F.lit(0), F.lit(LEARNING_RATE), empty_history
    )
    runs = epochs.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("epoch", "val_loss"))).alias("logged")
    )
    return runs.select(
        "run_id",
        F.inline(
            F.aggregate("logged", initial_state, _step_plateau_scheduler)["history"]
        ),
    )


def cosine_learning_rate(
    completed_epochs: Column, initial_lr: float = LEARNING_RATE
) -> Column:
    """Return the cosine annealing learning rate after `completed_epochs`. It rises again past `COSINE_EPOCHS`."""
    return initial_lr * (1 + F.cos(math.pi * completed_epochs / COSINE_EPOCHS)) / 2


def _session_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_steps").alias("n_steps"),
        F.sum("n_images").alias("n_images"),
        F.min("first_epoch").alias("first_epoch"),
        F.max("last_epoch").alias("last_epoch"),
        F.sum("n_bad_losses").alias("n_bad_losses"),
    ]


def build_partial_sessions(steps: DataFrame) -> DataFrame:
    """Aggregate deduplicated step entries per run and time bucket.

    Buckets are one session gap wide, so a bucket never spans two sessions.
    """
    bucketed_steps = steps.select(
        "run_id",
        F.floor(F.unix_micros("logged_at") / SESSION_GAP_MICROS).alias("slot"),
        F.col("logged_at").alias("started_at"),
        F.col("logged_at").alias("ended_at"),
        F.lit(1).alias("n_steps"),
        "n_images",
        F.col("epoch").alias("first_epoch"),
        F.col("epoch").alias("last_epoch"),
        (~is_finite(F.col("loss"))).cast("int").alias("n_bad_losses"),
    )
    return (
        bucketed_steps.groupBy("run_id", "slot")
        .agg(*_session_aggregates())
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each run's partial or existing sessions that are separated by at most the session gap."""
    run_window = Window.partitionBy("run_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "pause", F.unix_micros("started_at") - F.unix_micros(previous_end)
        )
        .withColumn(
            "session", F.count_if(F.col("pause") > SESSION_GAP_MICROS).over(run_window)
        )
        .groupBy("run_id", "session")
        .agg(*_session_aggregates())
        .drop("session")
    )
