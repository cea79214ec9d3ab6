"""Tests for the k-NN quality classifier against brute force and held-out documents. Low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from gradeflow.llm.quality import (
    NEUTRAL_SCORE,
    KnnClassifier,
    _iter_term_count_blocks,
    fit_classifier,
    score_documents,
)
from gradeflow.llm.terms import count_terms, count_terms_chunked
from tests.compare import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

LABELS_SCHEMA = "doc_id long, quality int"


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 40 + seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:3] * 30)][
        seed // 2 % 3
    ]


def test_classifier_separates_held_out_prose_from_low_quality_text(spark):
    texts = {
        seed: (
            generate_prose(seed, 40 + seed)
            if seed % 2
            else generate_low_quality_text(seed)
        )
        for seed in range(400)
    }
    labels = [(seed, seed % 2) for seed in range(300)] + [
        (1, 1),
        (None, 0),
        (301, None),
        (302, 7),
        (9999, 0),
    ]
    docs = documents(spark, [*texts.items(), (1, texts[1])])
    classifier = fit_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=200
    )
    scores = index_by_key(
        score_documents(documents(spark, texts), classifier), "doc_id"
    )
    assert len(classifier.labels) == 200
    assert all((scores[seed]["score"] >= 0.7) == seed % 2 for seed in range(300, 400))

    edge_case_docs = documents(
        spark,
        [(None, text) for text in EDGE_CASE_TEXTS * 2],
        score=["mine"] * (2 * len(EDGE_CASE_TEXTS)),
    )
    rows = score_documents(edge_case_docs, classifier).collect()
    unbatched_scores = {
        text
        or "": classifier.vote(
            classifier.embed(count_terms(pa.array([text], pa.string())))
        )[0]
        for text in EDGE_CASE_TEXTS
    }
    assert len(rows) == edge_case_docs.count() and all(
        0 <= row.score == unbatched_scores[row.text or ""] <= 1 for row in rows
    )
    assert score_documents(documents(spark, {}), classifier).isEmpty()

    long_texts = {
        1: generate_prose(1, 200_000),
        0: f"{generate_prose(1, 80_000)} {generate_low_quality_text(6) * 20_000}",
    }
    assert all(
        (row.score >= 0.7) == row.doc_id
        for row in score_documents(documents(spark, long_texts), classifier).collect()
    )


def test_term_counts_are_independent_of_batching():
    batched_counts = count_terms(pa.array(EDGE_CASE_TEXTS))
    assert np.array_equal(
        batched_counts,
        np.vstack(
            [count_terms(pa.array([text], pa.string())) for text in EDGE_CASE_TEXTS]
        ),
    )


def test_term_counts_are_preserved_for_texts_longer_than_a_block():
    texts = pa.array(
        [
            "short",
            generate_prose(1, 90_000) * 2,
            None,
            "x" * 1_200_000,
            " " * 600_000,
            "ab " * 174_763,
        ]
    )
    assert np.array_equal(
        np.vstack(list(_iter_term_count_blocks(texts))), count_terms(texts)
    )


@pytest.mark.parametrize("part_bytes", [1, 2, 7, 100])
def test_term_counts_are_independent_of_chunk_boundaries(part_bytes):
    for text in ((text or "")[:500] for text in EDGE_CASE_TEXTS):
        chunked_counts = count_terms_chunked(
            np.frombuffer(text.encode(), np.uint8), part_bytes
        )
        assert np.array_equal(chunked_counts, count_terms(pa.array([text])))


def test_knn_vote_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(250, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    examples = vectors[50:]
    labels = rng.integers(0, 2, 200)
    expected = []
    for vector in vectors[:50]:
        nearest = sorted(zip(examples @ vector, labels))[-7:]
        expected.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    assert KnnClassifier(None, None, examples, labels, 7).vote(
        vectors[:50]
    ) == pytest.approx(expected, abs=1e-8)


def test_knn_vote_includes_ties_and_ignores_negative_similarities():
    classifier = KnnClassifier(
        None, None, np.array([[1.0, 0]] * 4), np.array([1, 0, 0, 0]), 1
    )
    assert classifier.vote(np.array([[1.0, 0], [-1.0, 0]])).tolist() == [
        0.25,
        NEUTRAL_SCORE,
    ]


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, {1: "some text", 2: None})
    classifier = fit_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in score_documents(docs, classifier).collect()] == [
        NEUTRAL_SCORE
    ] * 2
