"""Training batches of photos. Sampling and pairing use only keys; mixup runs in the task that assembles each batch.

A tensor takes 600 kB and mixup needs two, so tensors are never shuffled. Instead, each photo is shuffled as
preprocessed bytes (at most 150 kB), once per batch group that uses it, however often that group samples it.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from gradeflow.constants import BATCH_SIZE, INPUT_SIZE, SEED
from gradeflow.functions.draws import KeyedRandom
from gradeflow.functions.grades import encode_thresholds
from gradeflow.imaging.colour import to_bytes, to_tensor
from gradeflow.imaging.geometry import block_means, resize
from gradeflow.operators import tensors
from gradeflow.operators.arrow import as_lists
from gradeflow.operators.extraction import Network
from gradeflow.operators.joins import salted_join
from gradeflow.operators.photos import map_pictures, readable
from gradeflow.operators.sampling import sample_balanced, batch_index, mixup

# Number of batches whose photos a task holds in memory at once: up to 77 MB at a batch size of 32.
BATCHES_PER_GROUP = 16

_GROUP = ["epoch", "group_no"]


def preprocess_photos(photos: DataFrame, prep: str) -> DataFrame:
    """Return each readable photo's preprocessed image (`height`, `rgb`) and its tensor's `pooled` block means.

    Images larger than the network input are downscaled to that size and rounded to bytes.
    """

    def preprocess(picture: np.ndarray) -> dict:
        preprocessed, _ = tensors.prepare(picture, prep)
        resized = resize(preprocessed, INPUT_SIZE)
        rgb = to_bytes(min(preprocessed, resized, key=np.size))
        pooled = block_means(to_tensor(resized), tensors.POOL_BLOCK).ravel()
        return {"height": len(rgb), "rgb": rgb.tobytes(), "pooled": pooled}

    result = map_pictures(
        readable(photos), preprocess, "height int, rgb binary, pooled array<double>"
    )
    return result.withColumn("settings", tensors.preparation_settings(prep))


def sample_batches(
    labels: DataFrame, epochs: int, *, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample class-balanced batches per epoch, with `mixup` partners and mixed labels. `labels` needs a `file_path`."""
    label_cols = ["row_no", "diagnosis", "file_path"]
    draws = sample_balanced(labels.select(*label_cols), epochs, seed=seed).withColumns(
        {
            "batch_no": batch_index(F.col("draw_no"), batch_size),
            "soft_thresholds": encode_thresholds(F.col("diagnosis")),
        }
    )
    pairs = mixup(
        draws,
        "draw_no",
        ["soft_thresholds"],
        batch=["epoch", "batch_no"],
        carry=label_cols,
        seed=seed,
    )
    return pairs.withColumnRenamed("partner_id", "partner_draw_no")


def with_augmentation(draws: DataFrame, seed: int = SEED) -> DataFrame:
    """Add random `augmentation` parameters per sample, so a photo is augmented differently each time it is drawn."""
    return draws.withColumn(
        "augmentation",
        tensors.augmentation_draws(KeyedRandom(seed, "epoch", "draw_no")),
    )


def _make_tensor(draw: dict, photo: dict, out: np.ndarray) -> None:
    preprocessed = np.frombuffer(photo["rgb"], np.uint8).reshape(photo["height"], -1, 3)
    picture = resize(preprocessed, INPUT_SIZE, np.float32)
    to_tensor(
        (
            tensors.augment(picture, **draw["augmentation"])
            if "augmentation" in draw
            else picture
        ),
        out,
    )


def _mixup_in_place(batch: np.ndarray, partners: Sequence[int], lam: float) -> None:
    """Apply mixup in place, following the cycles of the `partners` permutation to avoid copying the batch."""
    pending = set(range(len(batch)))
    while pending:
        start = current = min(pending)
        weighted_start = batch[start] * (1 - lam)
        while current in pending:
            pending.remove(current)
            partner = partners[current]
            for channel, plane in enumerate(batch[current]):
                plane *= lam
                plane += (
                    weighted_start[channel]
                    if partner == start
                    else batch[partner, channel] * (1 - lam)
                )
            current = partner


def _iter_mixup_batches(
    photos: Iterable[dict],
) -> Iterator[tuple[list[dict], np.ndarray]]:
    """Yield the samples and their stacked mixup tensors for each batch in a group."""
    samples = sorted(
        ((draw, photo) for photo in photos for draw in photo["draws"]),
        key=lambda pair: pair[0]["draw_no"],
    )
    for _, pairs in itertools.groupby(samples, lambda pair: pair[0]["batch_no"]):
        draws, batch_photos = map(list, zip(*pairs))
        batch = np.empty((len(draws), 3, INPUT_SIZE, INPUT_SIZE), np.float32)
        for draw, photo, tensor in zip(draws, batch_photos, batch):
            _make_tensor(draw, photo, tensor)
        if (lam := draws[0]["lam"]) < 1:
            _mixup_in_place(
                batch,
                [draw["partner_draw_no"] - draws[0]["draw_no"] for draw in draws],
                lam,
            )
        yield draws, batch


def map_mixup_batches(
    draws: DataFrame,
    preprocessed: DataFrame,
    load_network: Callable[[], Network],
    output_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Run a network on each sample's mixup tensor, returning the `keep` columns and the output vector as `output_col`.

    `draws` must hold complete batches from `sample_batches`, optionally passed through `with_augmentation`.
    `preprocessed` holds their photos from `preprocess_photos`. Each task calls `load_network` once.
    """
    spark = draws.sparkSession
    keep_schema = draws.select(*keep).schema.toNullable()
    required_cols = {
        "draw_no",
        "batch_no",
        "lam",
        "partner_draw_no",
        "augmentation",
        *keep,
    }
    arrow_schema = to_arrow_schema(keep_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        network = load_network()
        photos = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        for _, group in itertools.groupby(
            photos, lambda photo: [photo[column] for column in _GROUP]
        ):
            for batch_draws, inputs in _iter_mixup_batches(group):
                vectors = as_lists(network(inputs).astype(np.float32, copy=False))
                yield pa.RecordBatch.from_pylist(
                    batch_draws, arrow_schema
                ).append_column(output_col, vectors)

    grouped = draws.groupBy(
        "epoch",
        batch_index(F.col("batch_no"), BATCHES_PER_GROUP).alias("group_no"),
        "file_path",
    ).agg(
        F.collect_list(
            F.struct(*(column for column in draws.columns if column in required_cols))
        ).alias("draws")
    )
    pictures = salted_join(
        grouped,
        preprocessed.select("file_path", "height", "rgb"),
        ["file_path"],
        spread_by=_GROUP,
    )
    # This stage is compute-heavy relative to its input size, so Spark must not coalesce these partitions.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        2 * spark.sparkContext.defaultParallelism,
    )
    # Assign each epoch's groups round-robin, since hash partitioning would spread them unevenly across tasks.
    partition_id = F.pmod(
        F.col("group_no") + F.hash("epoch"), F.lit(n_partitions)
    ).cast("int")
    partitioned = pictures.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions(*_GROUP)
    return partitioned.mapInArrow(
        process_partition,
        StructType([*keep_schema, StructField(output_col, ArrayType(FloatType()))]),
    )


def build_mixup_tensors(
    draws: DataFrame, preprocessed: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return each sample's mixup `tensor` via `map_mixup_batches`, flattened in channel, row, column order."""
    return map_mixup_batches(
        draws,
        preprocessed,
        lambda: lambda batch: batch.reshape(len(batch), -1),
        "tensor",
        keep,
    )
