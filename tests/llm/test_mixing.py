"""Tests for raking-based sampling to target marginals and for topic assignment."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gradeflow.llm import mixing, topics
from gradeflow.llm.mixing import SmoothedTarget, mix_documents
from gradeflow.llm.topics import assign_document_topics
from gradeflow.operators import joins
from tests.compare import index_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, uses_python_udf

SCHEMA = "doc_id long, source string, lang string, n_tokens long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus whose dominant source is skewed towards one language."""
    rng = np.random.default_rng(0)
    source = rng.choice(["web", "books", "code"], 20_000, p=[0.6, 0.25, 0.15])
    lang = np.where(
        rng.random(20_000) < np.where(source == "web", 0.8, 0.5), "en", "de"
    )
    topic = rng.integers(0, 2, 20_000)
    n_tokens = rng.integers(1, 99, 20_000)
    columns = {"source": source, "lang": lang, "topic": topic, "n_tokens": n_tokens}
    return spark.createDataFrame(
        pd.DataFrame(columns).reset_index(names="doc_id")
    ).cache()


def shares(mixed: pd.DataFrame, group_column: str, weight_column: str) -> dict:
    tokens = (
        (mixed["n_tokens"] * mixed[weight_column]).groupby(mixed[group_column]).sum()
    )
    return (tokens / tokens.sum()).to_dict()


def test_weights_match_reference_raking_and_sample_meets_marginals(corpus):
    targets = {
        "source": {"web": 0.4, "books": 0.4, "code": 0.2},
        "lang": {"en": 0.5, "de": 0.5},
    }
    targets["topic"] = {"0": 3, "1": 2}
    result = mix_documents(corpus, targets, keep_share=0.25, tolerance=1e-5)
    mixed = result.toPandas().astype({"topic": str})
    weights = pd.Series(1.0, mixed.index)
    for column, target in list(targets.items()) * 20:
        quota = (
            mixed[column].map(target)
            / sum(target.values())
            * 0.25
            * mixed["n_tokens"].sum()
        )
        weights *= quota / (weights * mixed["n_tokens"]).groupby(
            mixed[column]
        ).transform("sum")
    assert np.allclose(mixed["probability"], weights, rtol=1e-4)
    for column in ("source", "lang"):
        assert shares(mixed, column, "selected") == pytest.approx(
            targets[column], abs=0.02
        )
    assert not uses_python_udf(result)


def test_scarce_source_is_fully_sampled_and_unlisted_source_is_excluded(corpus):
    mixed = mix_documents(
        corpus, {"source": {"web": 1, "code": 1, "absent": 1}}, keep_share=0.5
    ).toPandas()
    sampling_rates = mixed.groupby("source")["selected"].mean().to_dict()
    assert sampling_rates == {
        "books": 0,
        "code": 1,
        "web": pytest.approx(0.58, abs=0.02),
    }
    assert (mixed["n_tokens"] * mixed["probability"]).sum() == pytest.approx(
        mixed["n_tokens"].sum() / 2
    )


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 100], ids=["broadcast", "salted"]
)
def test_high_cardinality_sources_match_reference_raking(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(1)
    source = ["hot"] * 5000 + [f"site {i % 2500}" for i in range(10_000)]
    columns = {"source": source, "lang": rng.choice(["en", "de"], 15_000, p=[0.7, 0.3])}
    docs = pd.DataFrame(
        {**columns, "n_tokens": rng.integers(20, 99, 15_000)}
    ).reset_index(names="doc_id")
    targets = {"source": SmoothedTarget(0.5), "lang": SmoothedTarget(0.7)}
    mixed = mix_documents(
        spark.createDataFrame(docs), targets, keep_share=0.1
    ).toPandas()
    weights = pd.Series(1.0, mixed.index)
    for column, target in list(targets.items()) * 20:
        smoothed = mixed.groupby(column)["n_tokens"].sum() ** target.exponent
        quota = (
            mixed[column].map(smoothed / smoothed.sum()) * 0.1 * mixed["n_tokens"].sum()
        )
        weights *= quota / (weights * mixed["n_tokens"]).groupby(
            mixed[column]
        ).transform("sum")
    assert sorted(mixed["doc_id"]) == list(docs["doc_id"])
    assert np.allclose(mixed["probability"], weights, rtol=1e-3)


def test_smoothed_target_applies_per_value_and_sampling_is_deterministic(corpus):
    targets = {"source": SmoothedTarget(0)}
    mixed = mix_documents(corpus, targets, keep_share=0.3).toPandas()
    assert shares(mixed, "source", "probability") == pytest.approx(
        dict.fromkeys(["web", "books", "code"], 1 / 3)
    )
    resampled = mix_documents(
        corpus.orderBy(F.desc("doc_id")), targets, keep_share=0.3
    ).where("selected")
    assert set(index_by_key(resampled, "doc_id")) == set(
        mixed["doc_id"][mixed["selected"]]
    )


def test_conflicting_targets_warn_and_first_takes_precedence(spark):
    docs = spark.createDataFrame([(1, "a", "en", 100), (2, "b", "de", 100)], SCHEMA)
    with pytest.warns(UserWarning, match="contradict"):
        mixed = mix_documents(
            docs,
            {"source": {"a": 3, "b": 1}, "lang": SmoothedTarget(0)},
            keep_share=0.4,
        )
    assert [row.probability for row in mixed.collect()] == pytest.approx([0.6, 0.2])


def test_conflicting_targets_are_reported_and_remaining_targets_converge(spark):
    cells = [("a", "fi", 1000), ("b", "hu", 1000)]
    cells += [("c", "en", 850), ("c", "de", 150), ("d", "en", 150), ("d", "de", 850)]
    docs = spark.createDataFrame(
        [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    targets = {
        "source": {"a": 9, "b": 1, "c": 5, "d": 5},
        "lang": {"fi": 1, "hu": 9, "en": 7, "de": 3},
    }
    with pytest.warns(UserWarning, match="contradict") as caught:
        mixed = mix_documents(docs, targets, keep_share=0.1).toPandas()
    expected = {"fi": 0.45, "hu": 0.05, "en": 0.35, "de": 0.15}
    assert shares(mixed, "lang", "probability") == pytest.approx(expected, rel=1e-3)
    message = str(caught.pop(UserWarning).message)
    assert (
        message.startswith("2 targets")
        and "lang 'hu' gets 20 of 180" in message
        and "lang 'fi'" in message
    )


@pytest.mark.filterwarnings("error::UserWarning")
def test_slow_raking_converges_with_one_job_per_sweep(spark, monkeypatch):
    original_sweep = mixing._sweep
    job_counts = []
    sc = spark.sparkContext

    def sweep_spy(*args):
        sc.setJobGroup(f"sweep {len(job_counts)}", "")
        progress = original_sweep(*args)
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"sweep {len(job_counts)}"))
        )
        sc.setJobGroup("after the sweep", "")
        return progress

    monkeypatch.setattr(mixing, "_sweep", sweep_spy)
    cells = [("a", "en", 9400), ("a", "de", 600), ("b", "en", 600), ("b", "de", 9400)]
    docs = spark.createDataFrame(
        [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    targets = {"source": SmoothedTarget(0), "lang": {"en": 52, "de": 48}}
    mixed = mix_documents(docs, targets, keep_share=0.1, tolerance=1e-5).toPandas()
    assert shares(mixed, "lang", "probability") == pytest.approx(
        {"en": 0.52, "de": 0.48}, rel=1e-5
    )
    assert len(job_counts) > 30 and max(job_counts) == 1


@pytest.mark.filterwarnings("error::UserWarning")
def test_nested_targets_match_parent_and_smoothed_conflicts_resolve_without_warning(
    spark,
):
    cells = [("a", "en", 900), ("b", "en", 100), ("c", "de", 400)]
    docs = spark.createDataFrame(
        [(doc_id, *cell) for doc_id, cell in enumerate(cells)], SCHEMA
    )
    nested = mix_documents(
        docs,
        {"lang": SmoothedTarget(0), "source": SmoothedTarget(0.5, "lang")},
        keep_share=0.1,
    ).toPandas()
    assert shares(nested, "source", "probability") == pytest.approx(
        {"a": 3 / 8, "b": 1 / 8, "c": 1 / 2}
    )
    conflicting = mix_documents(
        docs, {"source": SmoothedTarget(0), "lang": SmoothedTarget(0)}, keep_share=0.1
    ).toPandas()
    assert shares(conflicting, "source", "probability") == pytest.approx(
        dict.fromkeys("abc", 1 / 3)
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, 30),
        (1, "", None, 30),
        (None, "a", "en", 20),
        (3, "a", "en", None),
        (4, "a", "en", -5),
    ]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["weight", "margin_0"], F.lit("mine"))
    )
    mixed = mix_documents(
        docs, {"source": SmoothedTarget(0)}, keep_share=0.25
    ).collect()
    assert [row.probability for row in mixed] == pytest.approx(
        [1 / 6, 1 / 6, 0.5, 0.5, 0.5]
    )
    assert mixed[0].selected == mixed[1].selected and mixed[0].margin_0 == "mine"
    assert mix_documents(
        docs.limit(0), {"source": SmoothedTarget(0), "lang": {"en": 1}}, keep_share=1
    ).isEmpty()


def test_topic_and_token_count_depend_only_on_words(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "b a c a", "c\nb  a"]))
    docs = documents(
        spark,
        texts,
        topic=list(texts.values()),
        lang=[None, *["en"] * (len(texts) - 1)],
    )
    assignments = index_by_key(assign_document_topics(docs), "doc_id")
    assert all(
        assignments[key]["n_tokens"] == len((text or "").encode().split())
        for key, text in texts.items()
    )
    assert (
        assignments[0]["topic"] is None
        and assignments[len(texts) - 1]["topic"] == assignments[len(texts) - 2]["topic"]
    )


def test_topics_recover_ground_truth_subjects_per_language(spark):
    rng = random.Random(0)
    zipf = [1 / rank for rank in range(1, 301)]

    def generate_text(lang: str, subject: int) -> str:
        common = rng.choices([f"{lang}{rank}" for rank in range(300)], zipf, k=140)
        return " ".join(
            common
            + rng.choices(
                [f"{lang}{subject}x{rank}" for rank in range(300)], zipf, k=60
            )
        )

    ground_truth = [
        (rng.choice(["en", "de"]), rng.choice([0, 0, 1, 2, 3])) for _ in range(1200)
    ]
    langs, subjects = map(list, zip(*ground_truth))
    result = assign_document_topics(
        documents(
            spark,
            [(None, generate_text(*pair)) for pair in ground_truth],
            lang=langs,
            subject=subjects,
        )
    )
    assignments = result.toPandas()
    assert (
        assignments["topic"].str[:2] == assignments["lang"]
    ).all() and not uses_python_udf(result)
    assert pd.crosstab(assignments["topic"], assignments["subject"]).max(
        axis=1
    ).sum() > 0.95 * len(ground_truth)


def test_rare_words_determine_topic_of_long_texts(spark):
    def generate_text(doc_id: int) -> str:
        return " ".join(
            ["filler"] * 20_000
            + [f"subject{doc_id // 2}x{rank}" for rank in range(20)]
            + [f"own{doc_id}"]
        )

    docs = documents(
        spark, {key: generate_text(key) for key in range(24)}, lang=["en"] * 24
    )
    assert assign_document_topics(docs).select("topic").distinct().count() >= 4


def test_term_vector_counts_every_word(spark):
    words = [f"word{rank}" for rank in range(1000) for _ in range(1 + rank % 3)] + [
        "common"
    ] * 70_000
    terms = spark.createDataFrame(pd.DataFrame({"word": words})).groupBy(
        F.pmod(F.hash("word"), F.lit(topics.TERMS))
    )
    vector = (
        topics._build_term_vectors(documents(spark, {1: " ".join(words)}))
        .first()
        .vector
    )
    assert {entry % topics.TERMS: entry // topics.TERMS for entry in vector} == dict(
        terms.count().collect()
    )


def test_vectors_are_not_reshuffled_during_k_means_iterations(
    spark, monkeypatch, capsys
):
    original_stored = topics.stored

    def explain_and_store(df, purpose):
        df.explain("formatted")
        return original_stored(df, purpose)

    monkeypatch.setattr(topics, "stored", explain_and_store)
    assign_document_topics(
        documents(
            spark, {key: generate_prose(key, 40) for key in range(50)}, lang=["en"] * 50
        ),
        steps=2,
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "vector#" in columns
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 100], ids=["broadcast", "salted"]
)
def test_topics_match_k_means_with_full_centroid_recomputation(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    words = [f"word{rank}" for rank in range(60)]
    texts = [
        *(" ".join(rng.choices(words, k=rng.randint(20, 70))) for _ in range(300)),
        "unheard",
    ]
    terms = F.transform(
        F.split("text", " "), lambda word: F.pmod(F.hash(word), F.lit(topics.TERMS))
    )
    initial_topic = F.pmod(F.hash(F.sort_array(F.array_distinct(terms))), F.lit(8))
    hashed = (
        documents(spark, dict(enumerate(texts)))
        .orderBy("doc_id")
        .select(terms, initial_topic)
        .collect()
    )
    counts = np.array(
        [np.bincount(term_ids, minlength=topics.TERMS) for term_ids, _ in hashed]
    )
    weights = np.ceil(65536 * np.sqrt(counts / counts.sum(axis=1, keepdims=True)))[
        :, (counts > 0).sum(axis=0) > 1
    ]
    doc_freq = (weights > 0).sum(axis=0)
    weights *= np.log((1 + doc_freq.max()) / doc_freq)
    history = [np.array([topic for _, topic in hashed])]
    for _ in range(3):
        cluster_sums = np.eye(8)[history[-1]].T @ weights
        history.append(
            np.argmax(
                weights @ cluster_sums.T / np.linalg.norm(cluster_sums, axis=1), axis=1
            )
        )
    assert (history[0] != history[1]).any() and (history[1] != history[2]).any()

    expected = [f"en:{topic}" for topic in history[-1]]
    docs = documents(
        spark,
        dict(enumerate([*texts, *texts[:40], None])),
        lang=["en"] * (len(texts) + 41),
    )
    assignments = assign_document_topics(docs, steps=3).orderBy("doc_id").collect()
    assert [row.topic for row in assignments] == [*expected, *expected[:40], None]
