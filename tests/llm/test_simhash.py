"""Tests comparing SimHash fingerprints, near-duplicate search and connected components with brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gradeflow.llm import simhash
from gradeflow.llm.components import EDGE_SCHEMA, connected_components
from gradeflow.operators import joins
from tests.compare import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= max_distance)
    return label_connected_components(fingerprints, ids[pairs].tolist())


def test_groups_match_brute_force(spark):
    near_duplicates = [
        f"{generate_prose(seed % 5, 400)} {generate_prose(seed, seed // 5)}"
        for seed in range(60)
    ]
    texts = dict(
        enumerate(EDGE_CASE_TEXTS + near_duplicates + ["two words"] * 30, start=-3)
    )
    groups = simhash.group_near_duplicates(
        documents(spark, texts, fingerprint=list(texts.values()))
    )
    actual = index_by_key(
        groups.withColumn("fingerprint", simhash.to_hex(F.col("fingerprint"))), "doc_id"
    )
    expected = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    components = brute_force(expected, 2)
    assert {key: row["fingerprint"] for key, row in actual.items()} == {
        key: f"{v:016x}" for key, v in expected.items()
    }
    assert {key: row["component_id"] for key, row in actual.items()} == components
    assert len(set(components.values())) < len(set(expected.values()))


@pytest.mark.parametrize(("max_distance", "bucket_size"), [(2, 24), (3, 1024)])
def test_splitting_oversized_buckets_preserves_connectivity(
    spark, max_distance, bucket_size
):
    rng = random.Random(0)
    centres = [2**64 - 1, rng.getrandbits(64)]
    variable_bits = [63, *rng.sample(range(63), 21)]
    fingerprints = sorted(
        {
            rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(variable_bits, 5))
            for _ in range(1200)
        }
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame(
        list(enumerate(signed)), "node long, fingerprint long"
    ).cache()
    edges = simhash.build_similarity_edges(nodes, max_distance, bucket_size).collect()
    assert label_connected_components(range(len(fingerprints)), edges) == brute_force(
        dict(enumerate(fingerprints)), max_distance
    )


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(150), 150)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, EDGE_SCHEMA), links_per_task=40
        ).collect()
    )
    expected = label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert roots == {node: root for node, root in expected.items() if node != root}


def test_deduplication_keeps_one_row_per_group(spark):
    pairs = [
        (5, "A b c d"),
        (3, "a B  c\td"),
        (3, "a B  c\td"),
        (None, "no id"),
        (8, None),
        (9, " "),
        (1, "other"),
    ]
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, pairs, component_id=["mine"] * 7)
    )
    assert sorted(map(tuple, deduplicated.collect())) == [
        (1, "other", "mine"),
        (3, "a B  c\td", "mine"),
        (8, None, "mine"),
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_row_retained_for_duplicate_id_is_independent_of_input_order(spark, step):
    pairs = [(1, "apple"), (1, None), (1, "zebra"), (1, "mango")][::step]
    docs = documents(spark, pairs, **{"row": ["mine"] * 4, "a.b": [7] * 4}).select(
        "text", "doc_id", "row", "`a.b`"
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.collect() == [
        ("zebra", 1, "mine", 7)
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 0], ids=["broadcast", "filtered"]
)
def test_duplicate_id_is_matched_on_its_retained_text(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    first = f"a {generate_prose(1, 50)}"
    last = f"z {generate_prose(2, 50)}"
    deduplicated = simhash.drop_near_duplicates(
        documents(spark, [(1, first), (1, last), (2, first), (3, last)])
    )
    assert sorted(deduplicated.collect()) == [(1, last), (2, first)]


def test_empty_input_produces_no_groups(spark):
    assert simhash.group_near_duplicates(documents(spark, {})).isEmpty()
