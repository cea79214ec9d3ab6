"""Document quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

Term counts are weighted by IDF and projected onto their leading singular vectors (Deerwester et al., 1990).
The labelled vectors are broadcast, and each task multiplies blocks of its documents by all of them, so the
neighbour search is exact and scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.buffers import flatten_bytes, slices_by_size
from gradeflow.llm.matrices import normalize_rows
from gradeflow.llm.shared import PortableBroadcast
from gradeflow.llm.tables import repartition_if_small
from gradeflow.llm.terms import (
    TERM_FAMILIES,
    TERM_COUNT,
    count_terms,
    count_terms_chunked,
)
from gradeflow.operators.arrow import as_lists, as_matrix

# Fallback score for a text with no similar labelled documents.
NEUTRAL_SCORE = 0.5

_BLOCK_BYTES, _BLOCK_ROWS = 1 << 19, 256
# Floating-point error in matrix products varies with block shape. Rounding keeps scores deterministic.
_ROUNDING_DIGITS = 9


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, scaling each term family's norm to its weight."""
    sizes, weights = zip(*TERM_FAMILIES.values())
    families = np.split(
        np.sqrt(counts, dtype=np.float64) * idf, np.cumsum(sizes)[:-1], axis=1
    )
    return np.hstack(
        [weight * normalize_rows(family) for family, weight in zip(families, weights)]
    )


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted k-NN model: `idf` weights, LSA components (`axes`), and normalized training `vectors` with `labels`."""

    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors in the latent space."""
        return normalize_rows(_compute_tfidf(counts, self.idf) @ self.axes)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's k nearest neighbours, including ties at rank k."""
        if not len(self.labels):
            return np.full(len(vectors), NEUTRAL_SCORE)
        similarities = vectors @ self.vectors.T
        kth = max(len(self.labels) - self.neighbours, 0)
        threshold = (
            np.partition(similarities, kth, axis=1)[:, kth, None]
            - 10.0**-_ROUNDING_DIGITS
        )
        row_idx, train_idx = np.nonzero(similarities > np.maximum(threshold, 0))
        weights = np.bincount(row_idx, similarities[row_idx, train_idx], len(vectors))
        label_sums = np.bincount(
            row_idx,
            similarities[row_idx, train_idx] * self.labels[train_idx],
            len(vectors),
        )
        return np.divide(
            label_sums,
            weights,
            out=np.full(len(vectors), NEUTRAL_SCORE),
            where=weights > 0,
        ).round(_ROUNDING_DIGITS)


def _iter_term_count_blocks(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield term counts for each block of texts. A text that exceeds the block size is processed on its own."""
    for rows in slices_by_size(texts, _BLOCK_BYTES, _BLOCK_ROWS):
        data, _ = flatten_bytes(texts[rows])
        yield (
            count_terms(texts[rows])
            if len(data) <= _BLOCK_BYTES
            else count_terms_chunked(data, _BLOCK_BYTES)
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample the labelled documents with the lowest id hashes and return their term counts and labels."""

    @F.arrow_udf("array<float>")
    def term_counts(texts: pa.Array) -> pa.Array:
        return as_lists(np.vstack(list(_iter_term_count_blocks(texts))))

    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = (
        deduplicated.select("doc_id", "label", term_counts("text").alias("counts"))
        .toArrow()
        .sort_by("doc_id")
    )
    counts = (
        as_matrix(examples["counts"])
        if examples.num_rows
        else np.empty((0, TERM_COUNT))
    )
    return counts, examples["label"].to_numpy()


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4096,
    dimensions: int = 64,
    neighbours: int = 15
) -> KnnClassifier:
    """Fit the k-NN classifier on documents (`doc_id`, `text`) that have a label (`doc_id`, `quality` 0 or 1).

    Uses a deterministic uniform sample of at most `max_examples`, which bounds the data collected (4.4 kB per
    example) and broadcast (0.5 kB per example). Labels with other values or no matching document are ignored.
    For a duplicated doc_id, labels are averaged and the lexicographically greatest text is used.
    """
    counts, example_labels = _sample_training_examples(docs, labels, max_examples)
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _compute_tfidf(counts, idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    components = eigenvectors[:, eigenvalues > 10.0**-_ROUNDING_DIGITS][
        :, -dimensions:
    ].copy()
    return KnnClassifier(
        idf, components, normalize_rows(tfidf @ components), example_labels, neighbours
    )


def score_documents(docs: DataFrame, classifier: KnnClassifier) -> DataFrame:
    """Add a quality `score` between 0 and 1 to each row, based only on its full `text`.

    Null text is treated as an empty string and scored like any other text. Identical texts get identical
    scores. With no training examples, every score is `NEUTRAL_SCORE`. Other columns pass through, and an
    existing `score` is overwritten. Empty input produces empty output.
    """
    broadcast_model = PortableBroadcast(docs.sparkSession, classifier)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = broadcast_model.value
        return pa.array(
            np.concatenate(
                [
                    model.vote(model.embed(counts))
                    for counts in _iter_term_count_blocks(texts)
                ]
            )
        )

    return repartition_if_small(docs).withColumn("score", score("text"))
