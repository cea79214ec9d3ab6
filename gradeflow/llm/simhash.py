"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot distance tables.

Each fingerprint gets a table of its Hamming distances to fixed pivots. By the triangle inequality, the
largest difference between corresponding entries of two tables is a lower bound on the distance between
the fingerprints. This bound prunes pairs without a direct comparison. The remaining candidates are verified.

Pivot tables do not determine which fingerprints must be co-located in a partition. For that, fingerprints
are bucketed by blocks of bits, such that every close pair shares at least one bucket.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.buffers import align_batches_to_groups
from gradeflow.llm.columns import typed_literal
from gradeflow.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from gradeflow.llm.tables import repartition_if_small, stored
from gradeflow.operators.joins import salted_join, flag_probable_matches, anti_join_keys

SEED = 42
PIVOTS = np.array(
    [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64
)
BUCKET_SIZE = 1024

_BITS = 64
_SHINGLES_PER_BATCH = 1 << 15
_BUCKET_KEY = ["mask", "bits"]


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(SEED))
    bit_votes = np.zeros(_BITS, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and the 64-bit SimHash `fingerprint` of its `text`.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, counting duplicates. A text shorter than a shingle is treated as a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": pa.array(fingerprints, pa.int64()),
                }
            )

    texts = repartition_if_small(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", fingerprint)


def _expand_mask(mask: int, max_distance: int) -> list[int]:
    """Return wider masks such that any close pair that matches on `mask` also matches on at least one of them.

    The remaining bits are split into `max_distance` + 2 blocks, so at least two blocks have no differing bits.
    """
    free_bits = [
        1 << bit if bit < _BITS - 1 else -(1 << bit)
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    blocks = [
        sum(free_bits[offset :: max_distance + 2]) for offset in range(max_distance + 2)
    ]
    return sorted(
        {
            mask | block_a | block_b
            for block_a, block_b in itertools.combinations(blocks, 2)
        }
    )


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Assign distinct fingerprints to buckets, splitting any larger than `bucket_size` on their unmasked bits."""
    members, masks, finalized = fingerprints.withColumn("mask", F.lit(0)), [0], []
    while True:
        expanded = typed_literal(
            {mask: _expand_mask(mask, max_distance) for mask in masks},
            "map<string, array<bigint>>",
        )
        members = members.select(
            "node",
            "fingerprint",
            F.explode(expanded[F.col("mask").cast("string")]).alias("mask"),
        )
        # Deduplicate, because two oversized buckets can produce the same sub-bucket.
        members = members.distinct() if finalized else members
        members = members.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = stored(
            members.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > bucket_size),
            "crowded-buckets",
        )
        (masks,) = oversized.agg(F.collect_set("mask")).first()
        if not masks:
            return reduce(DataFrame.unionByName, [*finalized, members])
        flagged = stored(
            salted_join(members, oversized, _BUCKET_KEY, "left", spread_by=["node"]),
            "bucket-members",
        )
        finalized.append(flagged.filter(F.col("count").isNull()).drop("count"))
        members = flagged.filter(F.col("count").isNotNull())


def _find_close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the indices of same-bucket fingerprint pairs within `max_distance`, as an array of shape (2, n).

    Fingerprints are sorted by distance to the first pivot, so only pairs that satisfy its bound are examined.
    """
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    keys = buckets * (4 * _BITS) + distances[:, 0]
    order = np.argsort(keys)
    fingerprints = fingerprints[order]
    distances = distances[order]
    keys = np.append(keys[order], np.iinfo(np.int64).max)
    left, pairs = np.arange(len(order)), []
    for gap in itertools.count(1):
        left = left[keys[left + gap] - keys[left] <= max_distance]
        candidates = left[
            np.abs(distances[left] - distances[left + gap]).max(axis=1) <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + gap])
            <= max_distance
        ]
        pairs.append(order[np.stack([verified, verified + gap])])
        if not len(left):
            return np.hstack(pairs)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int = 2, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Build edges that connect each `node` to all nodes whose `fingerprint` differs in at most `max_distance` bits.

    The fingerprints must be distinct. Each task reduces the pairs it finds to one edge per node before
    emitting them.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("bucket_size must be at least 2 ** max_distance")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buckets in align_batches_to_groups(batches, _BUCKET_KEY):
            pairs = _find_close_pairs(
                batch["fingerprint"].to_numpy().view(np.uint64), buckets, max_distance
            )
            yield to_star_edges(*batch["node"].to_numpy()[pairs])

    members = _assign_buckets(fingerprints, max_distance, bucket_size)
    return (
        members.repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(build_edges, EDGE_SCHEMA)
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per doc_id, choosing the greatest text. Only rows with a possibly duplicated id are shuffled."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = stored(
        docs.groupBy("doc_id").count().filter("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return docs
    flagged = flag_probable_matches(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicate_ids,
        ["doc_id"],
        "may_repeat",
    )
    deduplicated = (
        flagged.filter("may_repeat")
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
    )
    return (
        flagged.filter(~F.col("may_repeat"))
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprints",
    )
    roots = connected_components(build_similarity_edges(nodes, max_distance))
    component_id = F.coalesce("root", "node").alias("component_id")
    components = nodes.join(roots, "node", "left").select("fingerprint", component_id)
    return salted_join(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"]
    ).select(*fingerprints.columns, "component_id")


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are deduplicated before the search, so its cost does not depend on the number of exact
    copies. Texts are never truncated. Null and empty texts have fingerprint 0 and are matched like any
    other. Rows are deduplicated by doc_id, keeping the greatest text. Rows with a null doc_id and all
    other columns are ignored. Empty input returns an empty result.
    """
    return _assign_components(
        _deduplicate_by_id(docs.select("doc_id", "text")), shingle_words, max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest doc_id in each `group_near_duplicates` group, preserving all columns.

    If rows share a doc_id, the one with the greatest text is both fingerprinted and kept, regardless of row
    order; null texts sort lowest. Rows with a null doc_id are dropped. Very few retained texts are shuffled.
    """
    docs = _deduplicate_by_id(docs)
    duplicates = _assign_components(docs, shingle_words, max_distance).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return anti_join_keys(docs, stored(duplicates.select("doc_id"), "near-duplicates"))
