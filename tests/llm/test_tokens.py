"""Tests for text encoding, token files and sequence packing, using the tokenizer's output as the reference."""

import functools
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from gradeflow.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from gradeflow.llm.token_files import SequenceFile, read_token_files, write_token_files
from gradeflow.llm.tokenizing import TextEncoder, vocabulary_path
from tests.compare import index_by_key, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    documents,
    generate_prose,
    encode_texts,
)

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "The",
    "'s",
    "'",
    "é",
    "12",
    "!",
    "<",
    "<|endoftext|>",
    "漢",
    "\U0001f600",
]
FRAGMENTS += ["\x00", "\x1c", "\x7f", "\x85", "\xa0", " ", " ", " ", "　", "﻿"]


@functools.cache
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path, 2)


def encode(texts: list, path: str = TOKENIZER_PATH) -> list[list[int]]:
    ids, offsets = encoder(path).encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=15, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_per_word_encoding_matches_full_text_encoding(rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 9))) for _ in range(500)]
    assert encode(texts) == encode_texts(texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None, ""]], ids=["odd", "empty"])
def test_encodes_edge_cases_with_byte_and_word_bpe(name, texts):
    assert encode(texts, vocabulary_path(name)) == encode_texts(
        texts, vocabulary_path(name)
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    texts = EDGE_CASE_TEXTS + [generate_prose(seed, seed) for seed in range(80)]
    pairs = list(zip(random.Random(0).sample(range(-500, 10**12), len(texts)), texts))
    pairs = [(None, "no id"), *sorted([*pairs, pairs[-1]], key=lambda pair: pair[0])]
    docs = documents(spark, pairs[::-1], shard=["mine"] * len(pairs))
    manifest = write_token_files(
        docs, str(tmp_path), TOKENIZER_PATH, end_id=2, sequence_length=24, batch_rows=5
    )
    expected = encode_texts([text for _, text in pairs])
    actual = collect_records(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in pairs]
    assert [unpack_token_ids(row["ids"]) for row in actual] == expected
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        itertools.accumulate(map(len, expected))
    )

    allocated_before = pa.total_allocated_bytes()
    files = [
        SequenceFile(str(tmp_path / row["file"]))
        for row in manifest.orderBy("shard").collect()
    ]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(files) == 8 and {len(ids) for ids, _ in sequences} == {24}
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == sum(expected, [])
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), TOKENIZER_PATH, end_id=2)


def test_empty_input_produces_no_files_or_pieces(spark, tmp_path):
    assert write_token_files(
        documents(spark, {}), str(tmp_path), TOKENIZER_PATH, end_id=2
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack_pieces(
        tokenize_and_split(documents(spark, {}), TOKENIZER_PATH, end_id=2), 1
    ).isEmpty()


def test_packed_sequences_contain_every_token_exactly_once(spark):
    texts = EDGE_CASE_TEXTS + [generate_prose(seed, seed % 50) for seed in range(300)]
    texts += ["a" + " a" * count for count in (62, 63, 126)]
    pieces = tokenize_and_split(
        documents(spark, dict(enumerate(texts)), start=texts),
        TOKENIZER_PATH,
        end_id=2,
        max_tokens=64,
    )
    packed = pack_pieces(pieces, 2, SequenceCapacity(tokens=64)).cache()
    sequences = {
        row["sequence_id"]: unpack_token_ids(row["ids"])
        for row in collect_records(assemble_sequences(packed))
    }
    tokens_by_doc = defaultdict(list)
    for row in collect_records(packed.orderBy("doc_id", "piece")):
        assert row["start"] == len(tokens_by_doc[row["doc_id"]]) and (
            row["length"] == 64 or row["piece"] == 0
        )
        tokens_by_doc[row["doc_id"]] += sequences[row["sequence_id"]][row["offset"] :][
            : row["length"]
        ]
    assert list(tokens_by_doc.values()) == encode_texts(texts)
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= math.ceil(total_tokens / 64) + 6


def pack_best_fit(
    lengths: list[int], capacity: SequenceCapacity
) -> dict[int, tuple[int, int]]:
    remaining_capacities, placements = [], {}
    for doc_id in sorted(range(len(lengths)), key=lambda doc_id: -lengths[doc_id]):
        demand = np.array([lengths[doc_id], 1, lengths[doc_id] ** 2])
        norms = {
            sequence_id: np.dot(
                capacity.weights, ((remaining - demand) / capacity.limits) ** 2
            )
            for sequence_id, remaining in enumerate(remaining_capacities)
            if (remaining >= demand).all()
        }
        best_id = min(norms, key=norms.get, default=len(remaining_capacities))
        remaining_capacities += [np.array(capacity.limits)] * (not norms)
        placements[doc_id] = best_id, capacity.tokens - remaining_capacities[best_id][0]
        remaining_capacities[best_id] -= demand
    return placements


def create_pieces_df(spark, lengths: list):
    rows = [
        (doc_id, 0, length, "mine", "mine") for doc_id, length in enumerate(lengths)
    ]
    return spark.createDataFrame(
        rows, "doc_id long, piece int, length long, pool string, offset string"
    )


def test_packing_matches_reference_best_fit_under_all_capacity_limits(spark):
    capacity = SequenceCapacity(
        tokens=100, documents=4, attention=3700, weights=(1.0, 0.5, 0.25)
    )
    lengths = random.Random(1).choices(range(1, capacity.longest_piece + 1), k=500)
    packed = index_by_key(
        pack_pieces(create_pieces_df(spark, lengths), 1, capacity), "doc_id"
    )
    assert {
        key: (row["sequence_id"], row["offset"]) for key, row in packed.items()
    } == pack_best_fit(lengths, capacity)
    assert packed[0]["pool"] == "mine"


def test_packing_keeps_duplicates_and_rejects_oversized_pieces(spark):
    duplicated_pieces = create_pieces_df(spark, [400, 400]).union(
        create_pieces_df(spark, [400, 400])
    )
    assert sorted(
        index_by_key(pack_pieces(duplicated_pieces, 1), "sequence_id", "offset")
    ) == [(0, 0), (0, 400), (1, 0), (1, 400)]
    with pytest.raises(PythonException, match="fits no sequence"):
        pack_pieces(create_pieces_df(spark, [1025]), 1).collect()
