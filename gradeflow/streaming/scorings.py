"""Track each image's latest prediction records in Spark's state store and derive confusion matrix deltas."""

import json
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gradeflow.constants import GRADES, IMAGE_KEY
from gradeflow.functions.logits import prediction
from gradeflow.operators.outputs import graded

# Spark builds a pandas Series for every column of every group, which costs far more than processing the group.
# Each image is therefore passed as just two columns: its key, and its prediction records packed into bytes.
# The dtype and the struct format describe the same binary layout of one record.
_SCORING_DTYPE = np.dtype(
    [("no_model", "?"), ("model_id", "<i8"), ("output_id", "<i8"), ("cell", "i1")]
)
_SCORING_STRUCT_FORMAT = "<?qqb"

_TRANSITION_COLUMNS = pd.Index(["dataset", "left", "entered"])
_TRANSITIONS_SCHEMA = "dataset string, left binary, entered binary"
_CHANGES_SCHEMA = "model_id bigint, dataset string, cell tinyint, change bigint"


def _pack_latest_scorings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each Arrow batch to one row per image, with each model's latest record packed into bytes."""
    for batch in filter(len, batches):
        images = batch["image"].dictionary_encode()
        fields = [
            batch[name].to_numpy(zero_copy_only=False) for name in _SCORING_DTYPE.names
        ]
        sort_indices = np.lexsort([*reversed(fields), images.indices.to_numpy()])
        keys = np.stack([images.indices.to_numpy(), *fields[:2]])[:, sort_indices]
        latest_indices = sort_indices[
            np.append((keys[:, 1:] != keys[:, :-1]).any(axis=0), True)
        ]
        packed = np.rec.fromarrays(
            [field[latest_indices] for field in fields], _SCORING_DTYPE
        ).tobytes()
        offsets = (
            np.bincount(images.indices.to_numpy()[latest_indices]).cumsum()
            * _SCORING_DTYPE.itemsize
        ).tolist()
        records_per_image = [
            packed[start:end] for start, end in zip([0, *offsets], offsets)
        ]
        yield pa.record_batch(
            {"image": images.dictionary, "scorings": records_per_image}
        )


def _update_image_state(
    image: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge an image's new prediction records into its state, and emit the records that were removed and added."""
    previous = current = (
        set(struct.iter_unpack(_SCORING_STRUCT_FORMAT, state.get[0]))
        if state.exists
        else set()
    )
    for frame in frames:
        new_records = struct.iter_unpack(
            _SCORING_STRUCT_FORMAT, b"".join(frame.to_numpy()[:, 1])
        )
        current = set(
            {record[:2]: record for record in sorted([*current, *new_records])}.values()
        )
    if current != previous:
        record_sets = current, previous - current, current - previous
        new_state, removed, added = (
            b"".join(
                [struct.pack(_SCORING_STRUCT_FORMAT, *record) for record in records]
            )
            for records in record_sets
        )
        state.update((new_state,))
        transitions = np.array([[json.loads(image[0])[0], removed, added]], object)
        yield pd.DataFrame(
            transitions,
            columns=_TRANSITION_COLUMNS,
            dtype=transitions.dtype,
            copy=False,
        )


def _aggregate_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each Arrow batch's transitions into decrements and increments per model, dataset and cell."""
    key = ["model_id", "dataset", "cell"]
    for batch in batches:
        for column, delta in (("left", -1), ("entered", 1)):
            records = np.frombuffer(b"".join(batch[column].to_pylist()), _SCORING_DTYPE)
            indices = np.arange(len(batch)).repeat(
                pc.binary_length(batch[column]).to_numpy() // _SCORING_DTYPE.itemsize
            )
            model_ids = pa.array(
                records["model_id"].copy(), mask=records["no_model"].copy()
            )
            arrays = [
                model_ids,
                batch["dataset"].take(indices),
                records["cell"].copy(),
                np.full(len(indices), delta),
            ]
            sums = (
                pa.table(arrays, [*key, "change"])
                .group_by(key, use_threads=False)
                .aggregate([("change", "sum")])
            )
            yield from sums.select([*key, "change_sum"]).rename_columns(
                [*key, "change"]
            ).to_batches()


def compute_confusion_deltas(model_outputs: DataFrame) -> DataFrame:
    """Convert a stream of model outputs into count deltas (`change`) per confusion matrix cell.

    The state has one entry per image, holding the highest `output_id` and its cell for each model that scored
    the image, so a micro-batch looks up only its own images. State never expires, because late predictions
    must always be counted. Repeated predictions for an image are reduced to one record per model and Arrow
    batch before the shuffle.
    """
    predictions = graded(model_outputs).select(
        F.to_json(F.array(*IMAGE_KEY)).alias("image"),
        F.col("model_id").isNull().alias("no_model"),
        F.zeroifnull("model_id").alias("model_id"),
        F.coalesce("output_id", F.lit(-(2**63))).alias("output_id"),
        (F.col("true_grade") * len(GRADES) + prediction(F.col("logits"))).alias("cell"),
    )
    grouped_by_image = predictions.mapInArrow(
        _pack_latest_scorings, "image string, scorings binary"
    ).groupBy("image")
    transitions = grouped_by_image.applyInPandasWithState(
        _update_image_state,
        _TRANSITIONS_SCHEMA,
        "scorings binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return transitions.mapInArrow(_aggregate_transitions, _CHANGES_SCHEMA).select(
        "model_id",
        "dataset",
        F.floor(F.col("cell") / len(GRADES)).cast("int").alias("true_grade"),
        (F.col("cell") % len(GRADES)).cast("int").alias("prediction"),
        "change",
    )
