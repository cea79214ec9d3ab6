"""Tests for closed syncmers against a brute-force reference, plus fingerprinting and shared passage detection."""

import itertools
import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from gradeflow.llm.queries import fingerprint_report
from gradeflow.llm.syncmers import (
    Syncmers,
    characters,
    fingerprint_documents,
    fingerprint_similarity,
    find_shared_passages,
    to_hex,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, uses_python_udf


def chained_hash(values: list[bytes]) -> int:
    """Reproduce Spark's multi-column xxhash64, where each hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed - (seed >> 63 << 64)


def brute_force(symbols: list[bytes], k: int, s: int) -> list[tuple[int, int]]:
    anchors = []
    for start in range(max(len(symbols) - k + 1, bool(symbols))):
        kmer = symbols[start : start + k]
        smer_hashes = [
            chained_hash(kmer[offset : offset + s])
            for offset in range(max(len(kmer) - s + 1, 1))
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]) or start in (
            0,
            len(symbols) - k,
        ):
            anchors.append(
                (
                    start,
                    chained_hash([struct.pack("<q", value) for value in smer_hashes]),
                )
            )
    return anchors


@pytest.mark.parametrize(
    ("scheme", "split"),
    [
        (Syncmers(), lambda text: text.encode().split()),
        (
            Syncmers(9, 4, characters),
            lambda text: [character.encode() for character in text],
        ),
    ],
    ids=["words", "characters"],
)
def test_anchors_match_brute_force_and_have_bounded_gaps(spark, scheme, split):
    texts = [text for text in EDGE_CASE_TEXTS if "漢" not in (text or "")] + [
        generate_prose(seed, seed) for seed in range(12)
    ]
    actual = dict(
        documents(spark, dict(enumerate(texts)))
        .select("doc_id", scheme.anchors(F.col("text")))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, actual[doc_id])) == brute_force(
            split(text or ""), scheme.k, scheme.s
        )
        assert all(
            b.position - a.position <= scheme.k - scheme.s
            for a, b in zip(actual[doc_id], actual[doc_id][1:])
        )


def test_similarity_reflects_text_overlap(spark):
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F90)))
    pairs = [
        (generate_prose(1, 400), generate_prose(1, 400)),
        (None, " "),
        (generate_prose(1, 400), generate_prose(2, 400)),
        ("", "word"),
        (generate_prose(1, 400), f"{generate_prose(3, 100)} {generate_prose(1, 300)}"),
        (cjk_text, cjk_text[:240]),
    ]
    left, right = (Syncmers().fingerprint(F.col(side)) for side in ("left", "right"))
    actual = (
        spark.createDataFrame(pairs, "left string, right string")
        .select(fingerprint_similarity(left, right))
        .collect()
    )
    assert [row[0] for row in actual] == [
        1,
        1,
        0,
        0,
        pytest.approx(0.6, abs=0.06),
        pytest.approx(0.6, abs=0.06),
    ]


def test_similarity_matches_multiset_jaccard_of_adjacent_anchor_pairs(spark):
    def count_anchor_pairs(text: str) -> Counter:
        anchors = brute_force(text.encode().split(), 5, 2)
        return Counter(
            (a[1], b[0] - a[0], b[1]) for a, b in zip([(0, None), *anchors], anchors)
        )

    def reference_similarity(left: str, right: str) -> float:
        union_size = (count_anchor_pairs(left) | count_anchor_pairs(right)).total()
        return (
            (count_anchor_pairs(left) & count_anchor_pairs(right)).total() / union_size
            if union_size
            else 1.0
        )

    phrases = [generate_prose(seed, 5) for seed in range(100)]
    texts = [
        generate_prose(1, 400),
        " ".join([generate_prose(1, 400)] * 20),
        " ".join(phrases),
        " ".join(phrases[::-1]),
        "",
        "a b",
    ]
    docs = documents(spark, dict(enumerate(texts)))
    report = fingerprint_report(
        docs, lambda text_col, next_text_col: F.concat_ws(" ", next_text_col, text_col)
    )
    rows = report.orderBy("doc_id").collect()
    for row, text, next_text in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        expected = reference_similarity(
            text, f"{next_text} {text}"
        ), reference_similarity(text, next_text)
        assert (row.near_edited, row.near_next) == pytest.approx(expected)
        positions = itertools.accumulate(
            int(digit, 16) for digit in row.fingerprint[::6]
        )
        assert list(positions) == [
            position for position, _ in brute_force(text.encode().split(), 5, 2)
        ]
    assert (
        rows[0].near_next < 0.06
        and rows[2].near_next == 0
        and not uses_python_udf(report)
    )


def test_every_row_gets_a_fingerprint(spark):
    docs = documents(
        spark, [(1, "a b"), (1, "a b"), (None, None)], fingerprint=["mine"] * 3
    )
    fingerprints = fingerprint_documents(docs).select(to_hex(F.col("fingerprint")))
    first, second, empty = [row[0] for row in fingerprints.collect()]
    assert first == second and len(first) == 6 and empty == ""
    assert not uses_python_udf(fingerprints)
    assert fingerprint_documents(documents(spark, {})).isEmpty()


def test_finds_shifted_passage(spark):
    passage = generate_prose(9, 80)
    texts = {
        1: f"{generate_prose(1, 30)} {passage}",
        2: f"{generate_prose(2, 200)}\n{passage} {generate_prose(3, 50)}",
    }
    texts[3] = texts[4] = "x " * 500
    pairs = spark.createDataFrame(
        [(1, 2), (1, 2), (1, 3), (3, 4), (1, None), (1, 99)],
        "left_id long, right_id long",
    )
    shifted, repetitive = (
        find_shared_passages(documents(spark, texts), pairs)
        .orderBy("left_id")
        .collect()
    )
    assert (
        shifted.right_start - shifted.left_start == 170
        and 30 <= shifted.left_start <= 32
        and 76 <= shifted.length <= 80
    )
    assert tuple(repetitive) == (3, 4, 0, 0, 500)


def test_finds_full_passage_at_every_occurrence(spark):
    passage = generate_prose(9, 80)
    texts = {
        1: passage,
        2: f"{passage} {generate_prose(2, 100)} {passage}",
        3: f"{generate_prose(9, 40)} {generate_prose(3, 100)} {passage}",
    }
    pairs = spark.createDataFrame(
        [(1, 2), (2, 1), (1, 3)], "left_id long, right_id long"
    )
    passages = (
        find_shared_passages(documents(spark, texts), pairs)
        .filter("length >= 76")
        .collect()
    )
    shifts = sorted(
        (row.left_id, row.right_id, row.right_start - row.left_start)
        for row in passages
    )
    assert shifts == [(1, 2, 0), (1, 2, 180), (1, 3, 140), (2, 1, -180), (2, 1, 0)]


def find_passages_brute_force(
    left: str, right: str, k: int = 5, s: int = 2
) -> list[list[int]]:
    anchor_pairs = itertools.product(
        *(brute_force(text.encode().split(), k, s) for text in (left, right))
    )
    passages = []
    for shift, start in sorted(
        (b - a, a)
        for (a, left_hash), (b, right_hash) in anchor_pairs
        if left_hash == right_hash
    ):
        if (
            passages
            and passages[-1][1] - passages[-1][0] == shift
            and start <= passages[-1][0] + passages[-1][2]
        ):
            passages[-1][2] = start + k - passages[-1][0]
        else:
            passages.append([start, start + shift, k])

    def is_nested(passage: list[int], side: int) -> bool:
        return any(
            other[2] > passage[2]
            and 0 <= passage[side] - other[side] <= other[2] - passage[2]
            for other in passages
        )

    return [
        passage
        for passage in passages
        if not (is_nested(passage, 0) and is_nested(passage, 1))
    ]


def test_shared_passages_match_brute_force_on_repetitive_texts(spark):
    rng = random.Random(0)
    phrases = ["x", "x y", "x x x x x x", generate_prose(1, 7), generate_prose(2, 12)]
    texts = {doc_id: " ".join(rng.choices(phrases, k=25)) for doc_id in range(6)}
    pairs = list(itertools.product(texts, repeat=2))
    actual = find_shared_passages(
        documents(spark, texts),
        spark.createDataFrame(pairs, "left_id long, right_id long"),
    )
    expected = [
        (a, b, *passage)
        for a, b in pairs
        for passage in find_passages_brute_force(texts[a], texts[b])
    ]
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
