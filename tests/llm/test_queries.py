"""The corpus queries and the pipeline on the generated tables."""

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeflow.llm import packing, queries, queries_sql
from gradeflow.llm.tables import read_corpus_table, stored
from tests.compare import assert_same_rows, index_by_key, collect_records, run_sql
from tests.llm import test_licenses, test_simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, encode_texts


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(sorted(zip(rows.column(0).to_pylist(), rows[column].to_pylist())))


def test_line_dedup_report_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.DEDUPLICATED_LINES, sample_dir)
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(queries.line_dedup_report(spark, sample_dir), expected)


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.URL_VERDICTS, sample_dir)
    assert len({row["rule"] for row in expected}) == len(queries.URL_RULES) + 1
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)


def test_top_collocations_match_reference_sql(spark, sample_dir):
    expected = run_sql(queries_sql.TOP_COLLOCATIONS, sample_dir)
    assert len(expected) > 100
    assert_same_rows(queries.top_collocations(spark, sample_dir), expected)


def test_checksums_of_exported_and_packed_tokens(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    token_ids = {
        doc_id: np.array(tokens, "<u4")
        for doc_id, tokens in zip(texts, encode_texts(list(texts.values())))
    }
    offsets = itertools.accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), offset in zip(token_ids.items(), offsets)
    ]
    assert (
        sorted(map(tuple, queries.token_export_report(spark, sample_dir).collect()))
        == expected
    )
    chunks = queries.packing_report(spark, sample_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in chunks) == total_tokens
    assert len({row.sequence_id for row in chunks}) < 1.02 * total_tokens / 1024


def test_long_documents_are_packed_across_multiple_partitions(spark, monkeypatch):
    texts = {seed: generate_prose(seed, 20_000) for seed in range(3)}
    monkeypatch.setattr(
        packing, "BYTES_PER_POOL", len("".join(texts.values()).encode()) // 4 + 1
    )
    packed = queries.pack_documents(documents(spark, texts), keep_ids=True)
    chunks = packed.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in chunks}) == 4
    token_bytes = b"".join(
        row.ids for row in sorted(chunks, key=lambda row: (row.doc_id, row.piece))
    )
    assert np.array_equal(
        np.frombuffer(token_bytes, "<u4"),
        np.concatenate(encode_texts(list(texts.values()))),
    )


def test_quality_accuracy_on_held_out_labels(spark, sample_dir):
    scores = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    labels = read_column_by_id(sample_dir, "labels", "quality")
    is_correct = [
        scores[key]["predicted"] == label
        for key, label in labels.items()
        if scores[key]["held_out"]
    ]
    assert np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    labels.assign(quality=labels["quality"] ^ is_held_out).astype(
        labels.dtypes
    ).to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, sample_dir),
    )


def test_base_license_findings_match_naive_scan(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    for row in collect_records(queries.license_findings(spark, sample_dir)):
        words = test_licenses.split_words(texts[row["doc_id"]])
        candidates = itertools.product(range(len(words)), phrases)
        matches = {
            pos: label
            for pos, label in candidates
            if words[pos : pos + len(phrases[label])] == phrases[label]
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        key: test_simhash.fingerprint(text)
        for key, text in read_column_by_id(sample_dir, "documents", "text").items()
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", root)
        for key, root in test_simhash.brute_force(fingerprints, 2).items()
    ]
    assert sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_mixed_sample_matches_reference_raking(spark, sample_dir):
    mixed = queries.mixed_sample(spark, sample_dir).toPandas().fillna({"topic": ""})
    tokens = mixed["n_tokens"]

    def compute_quotas(df, column: str, exponent: float, budget: float):
        available_tokens = df.groupby(column)["n_tokens"].sum()
        low = 0.0
        high = budget
        for _ in range(80):
            quota = np.minimum(
                available_tokens, (low + high) / 2 * available_tokens**exponent
            )
            low, high = (
                ((low + high) / 2, high)
                if quota.sum() < budget
                else (low, (low + high) / 2)
            )
        return df[column].map(quota)

    quotas = {
        name: compute_quotas(mixed, name, exponent, tokens.sum() / 2)
        for name, exponent in (("lang", 0.7), ("source", 0.5))
    }
    topic_quotas = [
        compute_quotas(group, "topic", 0.7, quotas["lang"][group.index[0]])
        for _, group in mixed.groupby("lang")
    ]
    weights = pd.Series(1.0, mixed.index)
    for column, quota in [("topic", pd.concat(topic_quotas)), *quotas.items()] * 100:
        weights *= quota / (weights.clip(upper=1) * tokens).groupby(
            mixed[column]
        ).transform("sum")
    assert mixed["topic"].nunique() > 16
    assert np.allclose(
        mixed["probability"][tokens > 0], weights.clip(upper=1)[tokens > 0], rtol=0.01
    )


def test_recall_of_nearest_embeddings(spark, sample_dir):
    matrix = np.array(
        list(read_column_by_id(sample_dir, "embeddings", "embedding").values())
    )
    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert len(results) == len(matrix)
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-dot_products[row.query_id])[:20]
                for row in results
            ]
        )
        >= 0.9
    )


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    edge_case_rows = [
        (5000 + i // 2 if i else None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = docs.union(
        spark.createDataFrame(edge_case_rows * 2, docs.schema)
    ).withColumn("score", F.lit("mine"))
    results = [collect_records(docs)]
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sample_dir), name)
        results.append(collect_records(docs))
    raw, filtered, trimmed, deduplicated, mixed, chunks = results
    assert {tuple(rows[0]) for rows in (filtered, trimmed, deduplicated, mixed)} == {
        corpus_pipeline.DOCUMENT_COLUMNS
    }
    assert (
        len(raw)
        > len(filtered)
        == len(trimmed)
        > len(deduplicated)
        > len(mixed)
        > 0.3 * len(raw)
    )
    assert sum(len(row["text"]) for row in trimmed) < sum(
        len(row["text"] or "") for row in filtered
    )
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert len({row["text"] for row in deduplicated}) == len(deduplicated)
    words_before, words_after = (
        sum(len(row["text"].split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert words_after / words_before == pytest.approx(queries.MIX_KEEP_SHARE, abs=0.08)
    assert (
        {row["doc_id"] for row in chunks}
        == {row["doc_id"] for row in mixed}
        < {row["doc_id"] for row in deduplicated}
    )
    assert sum(row["length"] for row in chunks) == sum(
        map(len, encode_texts([row["text"] for row in mixed]))
    )


@pytest.fixture
def empty_corpus(sample_dir, tmp_path) -> str:
    for table in ("documents", "labels"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    return str(tmp_path)


def test_pipeline_handles_empty_tables(spark, empty_corpus):
    with pytest.warns(UserWarning, match="labelled as good"):
        assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_quality_filter_keeps_all_documents_when_labels_are_empty(
    spark, sample_dir, empty_corpus
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    with pytest.warns(UserWarning, match="labelled as good"):
        assert (
            corpus_pipeline.keep_good_documents(spark, docs, empty_corpus).count()
            == docs.count()
        )
