"""Feature extraction from photos, using a saved image network or a built-in descriptor."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gradeflow.constants import BATCH_SIZE, INPUT_SIZE
from gradeflow.imaging.spots import (
    DESCRIPTOR_WIDTH,
    describe_blobs,
    extract_spot_features,
)
from gradeflow.operators.arrow import as_lists
from gradeflow.operators.photos import (
    PHOTO_KEY,
    PICTURE_COLUMNS,
    map_pictures,
    readable,
    decode_picture,
)
from gradeflow.operators.tensors import network_input, prepare
from gradeflow.storage import resolve_arrow_path

# Built-in backbones. The spot descriptor takes a raw photo; the blob descriptor takes a tensor, like a network.
SPOT_DESCRIPTOR = "spot_descriptor"
BLOB_DESCRIPTOR = "blob_descriptor"
NO_PREPROCESSING = "none"

# Maps a batch of 3 x 224 x 224 tensors to one feature vector per tensor.
Network = Callable[[np.ndarray], np.ndarray]


def spot_features(photos: DataFrame, keep: Sequence[str] = PHOTO_KEY) -> DataFrame:
    """Compute `features` for each readable photo with `extract_spot_features`."""
    return map_pictures(
        readable(photos),
        lambda picture: {"features": extract_spot_features(picture).astype(np.float32)},
        "features array<float>",
        keep=keep,
    )


def load_network(backbone: str) -> Network:
    """Return the blob descriptor, or load an ONNX network from a path (requires `onnxruntime`)."""
    if backbone == BLOB_DESCRIPTOR:
        return describe_blobs
    import onnxruntime

    file_system, path = resolve_arrow_path(backbone)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    with file_system.open_input_stream(path) as stream:
        session = onnxruntime.InferenceSession(stream.read(), options)
    (graph_input,) = session.get_inputs()
    fixed_batch_size = (
        graph_input.shape[0]
        if graph_input.shape and isinstance(graph_input.shape[0], int)
        else None
    )

    def run_batch(tensors: np.ndarray) -> np.ndarray:
        padded = (
            np.resize(tensors, (fixed_batch_size, *tensors.shape[1:]))
            if fixed_batch_size
            else tensors
        )
        return session.run(None, {graph_input.name: padded})[0].reshape(
            len(padded), -1
        )[: len(tensors)]

    batch_size = fixed_batch_size or BATCH_SIZE
    return lambda tensors: np.vstack(
        [
            run_batch(tensors[start : start + batch_size])
            for start in range(0, len(tensors), batch_size)
        ]
    )


def extract_network_features(
    photos: DataFrame,
    backbone: str,
    preps: Sequence[str],
    keep: Sequence[str] = PHOTO_KEY,
) -> DataFrame:
    """Extract `features` for each readable photo and preprocessing method `prep`, in one scan of the pixel data.

    The network may output vectors of any width. Each task loads its own copy, so model size does not affect task size.
    """

    def iter_tensors(batch: pa.RecordBatch) -> Iterator[tuple[int, str, np.ndarray]]:
        for row_index in range(batch.num_rows):
            picture = decode_picture(
                *(batch[column][row_index].as_py() for column in PICTURE_COLUMNS)
            )
            yield from (
                (row_index, prep, network_input(prepare(picture, prep)[0]))
                for prep in preps
            )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = load_network(backbone)
        for batch in batches:
            for minibatch in itertools.batched(iter_tensors(batch), BATCH_SIZE):
                row_indices, row_preps, tensors = map(list, zip(*minibatch))
                features = as_lists(
                    network(np.stack(tensors, dtype=np.float32)).astype(np.float32)
                )
                yield pa.record_batch(
                    [
                        *batch.select(keep).take(row_indices).columns,
                        row_preps,
                        features,
                    ],
                    schema.names,
                )

    schema = StructType(
        [
            *photos.select(*keep).schema,
            *StructType.fromDDL("prep string, features array<float>"),
        ]
    )
    return (
        readable(photos)
        .select(*keep, *PICTURE_COLUMNS)
        .mapInArrow(extract_features, schema)
    )


@dataclass(frozen=True)
class FeatureExtractor:
    """A model's feature extractor: a `backbone` (built-in name or ONNX file path) and a preprocessing method `prep`."""

    backbone: str = SPOT_DESCRIPTOR
    prep: str = NO_PREPROCESSING

    def features(self, photos: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and extracted `features` for each readable photo."""
        if self.backbone == SPOT_DESCRIPTOR:
            return spot_features(photos, keep)
        return extract_network_features(photos, self.backbone, [self.prep], keep).drop(
            "prep"
        )

    def width(self) -> int:
        """Return the feature vector length. For a network, it is inferred by running one all-zero tensor."""
        if self.backbone == SPOT_DESCRIPTOR:
            return DESCRIPTOR_WIDTH
        return load_network(self.backbone)(
            np.zeros((1, 3, INPUT_SIZE, INPUT_SIZE), np.float32)
        ).shape[1]
