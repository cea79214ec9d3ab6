"""Jobs that analyze training run logs. Epochs and steps rerun after a restart supersede their earlier entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.constants import LEARNING_RATE
from gradeflow.operators import runs
from gradeflow.sources.tables import read_table


def _epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.clean_epoch_log(read_table(spark, data_dir, "epoch_log"))


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate step logs into per-epoch loss and accuracy, averaging the loss both by image and by batch."""
    return runs.aggregate_steps(read_table(spark, data_dir, "step_log"))


def running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's loss curves with the running minimum validation loss, flagging epochs that improved it."""
    loss_curves = runs.with_running_best(_epochs(spark, data_dir))
    return loss_curves.select(
        "run_id", "epoch", "train_loss", "val_loss", "best_val_loss", "improved"
    )


def epoch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute epoch durations in minutes from consecutive log timestamps, for estimating training job runtime."""
    return runs.with_durations(_epochs(spark, data_dir)).select(
        "run_id", "epoch", "model_id", "minutes"
    )


def best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best epoch by lowest validation loss and by highest validation accuracy."""
    return runs.select_best_epochs(_epochs(spark, data_dir))


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's completion status, the epoch to resume from, and the loss history up to that point."""
    return runs.find_resume_points(_epochs(spark, data_dir))


def learning_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged validation losses to find when each run plateaued and its learning rate was halved."""
    return runs.replay_learning_rates(_epochs(spark, data_dir))


def cosine_rate_history(
    spark: SparkSession, data_dir: str, *, start_rate: float = LEARNING_RATE
) -> DataFrame:
    """Compute each logged epoch's learning rate under the cosine schedule, alongside its losses."""
    epoch = F.col("epoch").cast("double")
    return _epochs(spark, data_dir).select(
        "run_id",
        "epoch",
        "model_id",
        runs.cosine_learning_rate(epoch - 1, start_rate).alias("learning_rate"),
        runs.cosine_learning_rate(epoch, start_rate).alias("next_rate"),
        "train_loss",
        "val_loss",
    )
