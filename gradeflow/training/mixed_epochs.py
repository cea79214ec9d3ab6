"""Class-balanced mixup batches for each epoch, sampled from the full training set."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.constants import BATCH_SIZE
from gradeflow.functions.grades import decode_thresholds, encode_thresholds
from gradeflow.operators.sampling import TRAIN, sample_balanced, batch_index, mixup
from gradeflow.sources.output import OutputFolder
from gradeflow.training.blocks import Sums, merge_sums, tree_sum

_ALL_EPOCHS = 0


def build_mixup_batches(train_df: DataFrame, epochs: int, seed: int) -> DataFrame:
    """Return the source `row_no` and the mixup `features` and threshold `targets` for each `epoch` and sample."""
    samples = sample_balanced(
        train_df.select("row_no", F.col("grade").alias("diagnosis"), "features"),
        epochs,
        seed=seed,
    )
    batched = samples.withColumns(
        {
            "batch_no": batch_index(F.col("draw_no"), BATCH_SIZE),
            "targets": encode_thresholds(F.col("diagnosis")),
        }
    )
    return mixup(
        batched,
        "draw_no",
        ["features", "targets"],
        batch=["epoch", "batch_no"],
        carry=["row_no"],
        seed=seed,
    )


class MixupEpochs:
    """Training batches from `build_mixup_batches` plus the unmodified validation rows, partitioned by epoch."""

    def __init__(self, df: DataFrame, epochs: int, seed: int):
        mixup_df = build_mixup_batches(
            df.filter(F.col("split") == TRAIN), epochs, seed
        ).select(
            "epoch",
            F.lit(TRAIN).alias("split"),
            decode_thresholds(F.col("targets")).alias("grade"),
            F.col("features").cast("array<float>"),
            "targets",
        )
        val_df = (
            df.filter(F.col("split") != TRAIN)
            .drop("row_no")
            .withColumn("epoch", F.lit(_ALL_EPOCHS))
        )
        combined_df = mixup_df.unionByName(val_df, allowMissingColumns=True).hint(
            "rebalance", "epoch"
        )
        self._rows = OutputFolder(df.sparkSession, None, "mixed_epochs").save(
            "rows", combined_df, "epoch"
        )

    def sum(self, map_fn: Callable[[pa.Table], Sums], epoch: int) -> Sums:
        """Apply `map_fn` to the rows of one epoch (1-based) and the validation rows, and sum the results."""
        epoch_df = self._rows.filter(F.col("epoch").isin(epoch, _ALL_EPOCHS))
        return tree_sum(
            epoch_df,
            lambda batches: merge_sums(map_fn(pa.table(batch)) for batch in batches),
        )
