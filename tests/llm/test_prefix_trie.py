"""Tests comparing the burst trie with an in-memory reference trie. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from gradeflow.llm import prefix_trie
from gradeflow.llm.digests import digest_members
from gradeflow.llm.prefix_trie import build_trie, encode_turns, deduplicate_prefixes
from gradeflow.llm.queries import trie_report
from gradeflow.operators import joins
from tests.compare import assert_same_rows, index_by_key, collect_records

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def create_turns_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def hash_members(members: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, sorted(members))).encode()).hexdigest()


def build_reference_trie(rows: list[tuple]) -> list[dict]:
    turns = defaultdict(list)
    members = defaultdict(list)
    ends = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, conv_turns in turns.items():
        path = tuple(turn[2:] for turn in sorted(conv_turns))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    child_counts = {
        node: sum(other[:-1] == node for other in members if other) for node in members
    }
    subtrees = {
        node: [other for other in members if other[: len(node)] == node]
        for node in members
    }
    return [
        {
            "conv_id": min(conv_ids),
            "depth": len(node),
            "parent_conv_id": min(members[node[:-1]]) if node else None,
            "n_convs": len(conv_ids),
            "n_children": child_counts[node],
            "n_leaves": sum(not child_counts[prefix] for prefix in subtrees[node]),
            "saved_tokens": sum(
                (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
                for prefix in subtrees[node]
                if prefix
            ),
            "ends_sha256": hash_members(ends[node]),
        }
        for node, conv_ids in members.items()
    ]


def generate_branching_rows() -> list[tuple]:
    """Generate turns for short overlapping conversations, many duplicates, and long ones diverging at every depth."""
    rng = random.Random(0)
    paths = [
        rng.choices(["hi", "héllo", "bye"], [6, 2, 1], k=rng.randint(1, 7))
        for _ in range(150)
    ]
    paths += [["hi", "same", "again"]] * 100
    paths += [
        [f"shot {depth}" for depth in range(length)] + ["own"] * (length % 3)
        for length in range(1, 34)
    ]
    ids = rng.sample(range(-500, 500), len(paths))
    return [
        (conv_id, 3 * turn, "user", text)
        for conv_id, path in zip(ids, paths)
        for turn, text in enumerate(path)
    ]


@pytest.mark.parametrize(
    ("stretch_turns", "container_suffixes"), [(16, 3), (3, 1), (1, 50)]
)
def test_trie_is_independent_of_burst_threshold_and_chunk_size(
    spark, monkeypatch, stretch_turns, container_suffixes
):
    original_sweep = prefix_trie._sweep
    container_sizes = []

    def sweep_spy(containers, *args):
        container_sizes.extend(
            row["count"] for row in containers.groupBy("node_id").count().collect()
        )
        return original_sweep(containers, *args)

    monkeypatch.setattr(prefix_trie, "_sweep", sweep_spy)
    rows = generate_branching_rows()
    encoded_turns = encode_turns(create_turns_df(spark, rows))
    trie = build_trie(
        encoded_turns,
        stretch_turns=stretch_turns,
        container_suffixes=container_suffixes,
    )
    expected = [
        {name: value for name, value in node.items() if name != "ends_sha256"}
        for node in build_reference_trie(rows)
    ]
    assert_same_rows(trie.nodes.drop("node_id", "parent_id"), expected)
    assert max(container_sizes) <= container_suffixes
    nodes = index_by_key(trie.nodes, "node_id")
    assert all(
        nodes[node["parent_id"]]["depth"] == node["depth"] - 1
        for node in nodes.values()
        if node["depth"]
    )
    for end in collect_records(trie.ends):
        assert nodes[end["node_id"]]["depth"] == sum(
            row[0] == end["conv_id"] for row in rows
        )


def test_trie_handles_edge_case_turns(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a"),
        (2, 5, "", ""),
        (2, 6, "user", "a"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 1, "user", long_text + "b"),
        (3, 1, "user", long_text + "a"),
        (3, 1, "assistant", "z"),
        (3, 1, "assistant", "z"),
    ]
    rows += [
        (4, 1, "assistant", "z"),
        (4, 2, "assistant", "z"),
        (4, 3, "user", long_text + "a"),
    ]
    rows += [
        (5, 0, "ab", "c"),
        (6, 0, "a", "bc"),
        (-(2**63), 0, "a", "bc"),
        (2**63 - 1, 0, "a", "bc"),
    ]
    with_name_collisions = create_turns_df(spark, rows).selectExpr(
        "*", "'mine' AS depth", "1 AS turn_id", "2 AS may_tie", "3 AS count"
    )
    assert_same_rows(
        trie_report(encode_turns(with_name_collisions)), build_reference_trie(rows)
    )


def test_prefix_deduplication_round_trips_every_conversation(spark, monkeypatch):
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 5)
    rows = [
        *generate_branching_rows(),
        (900, None, None, None),
        (900, 1, "user", "é" * 100_000),
        *[(900, 2, "user", "hi")] * 2,
    ]
    turns = create_turns_df(spark, [*rows, (None, 0, "user", "lost")]).selectExpr(
        "*", "1 AS turn_id", "2 AS node_id"
    )
    trie = deduplicate_prefixes(turns)
    expected = defaultdict(tuple)
    nodes = index_by_key(trie.nodes, "node_id")
    for conv_id, _, role, text in rows:
        expected[conv_id] += ((role or "", text or ""),)

    def reconstruct_turns(node: dict) -> tuple:
        return (
            (*reconstruct_turns(nodes[node["parent_id"]]), (node["role"], node["text"]))
            if node["depth"]
            else ()
        )

    assert {
        end["conv_id"]: reconstruct_turns(nodes[end["node_id"]])
        for end in collect_records(trie.ends)
    } == expected
    (root,) = (node for node in nodes.values() if node["text"] is None)
    stored_bytes = sum(
        len(node["text"].encode()) for node in nodes.values() if node is not root
    )
    assert stored_bytes + root["saved_tokens"] == sum(
        len((text or "").encode()) for *_, text in rows
    )


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(encode_turns(create_turns_df(spark, []))).isEmpty()


def test_large_group_members_are_hashed_in_numeric_order(spark):
    members = spark.range(-100_000, 200_000).selectExpr(
        "int(id % 1000 = 7) AS key", "id"
    )
    digests = dict(digest_members(members, "key", "id").collect())
    small_group = set(range(7, 200_000, 1000))
    assert digests == {
        0: hash_members(list(set(range(-100_000, 200_000)) - small_group)),
        1: hash_members(list(small_group)),
    }
