"""Tests that document ID ranges are balanced by row count and byte size."""

from pyspark.sql import functions as F

from gradeflow.llm.ranges import (
    BYTES_PER_DOCUMENT,
    compute_id_ranges,
    compute_size_weighted_ranges,
)
from tests.compare import index_by_key
from tests.llm.corpus import documents


def test_id_ranges_are_ordered_and_balanced_for_skewed_ids(spark):
    ids = spark.range(20_000).select(
        (F.col("id") * F.col("id") * F.col("id") - 999).alias("doc_id")
    )
    ranges = compute_id_ranges(ids, 4, 2000)
    sizes = ids.groupBy(ranges.index_of(F.col("doc_id")).alias("range")).agg(
        F.count("*"), F.min("doc_id")
    )
    range_stats = index_by_key(sizes.toDF("range", "size", "start"), "range")
    assert [range_stats[index]["start"] for index in range(10)] == ranges.starts
    assert max(row["size"] for row in range_stats.values()) < 3200


def test_consecutive_large_documents_are_spread_across_ranges(spark):
    text_length = F.when(
        F.col("id").between(5000, 5059), 250 * BYTES_PER_DOCUMENT
    ).otherwise(10)
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), text_length).alias("text")
    )
    ranges = compute_size_weighted_ranges(docs, 4, 1000)
    range_stats = (
        docs.groupBy(ranges.index_of(F.col("doc_id")))
        .agg(F.count("*"), F.sum(F.octet_length("text")))
        .collect()
    )
    assert len(range_stats) == ranges.count == 35
    assert max(n_docs for _, n_docs, _ in range_stats) < 2000
    assert max(n_bytes for _, _, n_bytes in range_stats) <= 1250 * BYTES_PER_DOCUMENT


def test_ranges_start_at_existing_ids_and_never_split_an_id(spark):
    long_text = "x" * 100 * BYTES_PER_DOCUMENT
    docs = documents(
        spark,
        [
            (None, long_text),
            (-(2**63), None),
            (3, long_text),
            (3, long_text),
            (4, ""),
            (2**63 - 1, long_text),
        ],
    )
    assert compute_size_weighted_ranges(docs, 1, 1).starts == [
        -(2**63),
        3,
        4,
        2**63 - 1,
    ]
    assert compute_size_weighted_ranges(docs, 1, 10_000).starts == [-(2**63)]
    assert compute_size_weighted_ranges(docs.filter("doc_id IS NULL"), 4, 1).starts == [
        0
    ]
