"""Tests for line deduplication against a brute-force reference, and for the hash store's sorted runs."""

import random
from collections import defaultdict

import pytest

from gradeflow.llm.line_dedup import LineHashStore, dedup_lines, hash_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_prose,
    uses_python_udf,
)

LINE = "A line that is just forty characters: é."


def brute_force(pairs: list) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in pairs:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 40:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids) for line, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    results = []
    for doc_id, text in pairs:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if doc_id is None or canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return results


@pytest.mark.parametrize(("batches", "hash_table_bytes"), [(1, 100), (7, 1 << 20)])
def test_matches_brute_force_for_any_batch_count(
    spark, monkeypatch, batches, hash_table_bytes
):
    monkeypatch.setattr("gradeflow.llm.line_dedup.HASH_TABLE_BYTES", hash_table_bytes)
    monkeypatch.setattr("gradeflow.llm.line_dedup._MIN_LINES_PER_BUCKET", 100)
    rng = random.Random(0)
    line_pool = [
        LINE,
        f"\t{LINE} \r",
        LINE.upper(),
        LINE.replace("line", "LINE"),
        LINE[1:],
        "",
    ]
    line_pool += [generate_prose(seed, 12) for seed in range(60)]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))) for _ in range(90)
    ]
    pairs = [(rng.randint(-(2**62), 2**62), text) for text in texts]
    pairs += [
        pairs[-1],
        (pairs[-2][0], f"other\n{LINE}"),
        (None, LINE),
        (2**63 - 1, f"{LINE}\n{LINE}"),
    ]
    deduped_df = dedup_lines(documents(spark, pairs), batches=batches)
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        brute_force(pairs), key=repr
    )
    assert not uses_python_udf(deduped_df)
    assert (
        "SortMergeJoin" if hash_table_bytes == 100 else "ShuffledHashJoin"
    ) in get_physical_plan(deduped_df)


def test_ignores_duplicates_within_a_document_and_preserves_extra_columns(spark):
    pairs = [(doc_id, f"{LINE}\n{LINE}") for doc_id in (1, 2, 3, 4, 4)]
    docs_df = documents(
        spark,
        pairs,
        **{name: ["mine"] * 5 for name in ("n_lines", "row", "text_hash", "dropped")},
    )
    rows = (
        dedup_lines(docs_df, batches=1)
        .select("n_lines", "n_dropped", "row", "dropped")
        .collect()
    )
    assert rows == [(2, 0, "mine", "mine")] * 5


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, {})).collect() == []


def test_hash_store_compacts_runs_resumes_and_avoids_shuffle(spark, tmp_path):
    def make_batch(doc_id):
        return hash_lines(
            documents(spark, {doc_id: f"{LINE}\n{generate_prose(doc_id, 20)}"})
        )

    store = LineHashStore(spark, str(tmp_path), buckets=3, fan_in=2)
    store.add_batch(0, make_batch(7))
    store.add_batch(1, make_batch(9))
    resumed_store = LineHashStore(spark, str(tmp_path), buckets=5, fan_in=2)
    resumed_store.add_batch(1, make_batch(9))
    resumed_store.add_batch(3, make_batch(8))
    assert [run.level for run in resumed_store.runs] == [1, 0]
    assert [row["keeper"] for row in resumed_store.shared_lines(3).collect()] == [7]
    assert resumed_store.shared_lines(4).isEmpty()
    assert "Exchange" not in get_physical_plan(resumed_store.shared_lines(3))
    with pytest.raises(ValueError, match="comes after"):
        resumed_store.add_batch(2, make_batch(1))
