"""Tests for the license scan against a sliding-window reference. Texts are synthetic but include real notices."""

import random
import re

from gradeflow.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES, LicenseTemplate
from gradeflow.llm.licenses import RareWordIndex, scan_licenses, template_word_idf
from tests.compare import index_by_key, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, uses_python_udf


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_exact_matches(words: list[str]) -> list[tuple[int, int]]:
    phrases = {
        index: split_words(template.text)
        for index, template in enumerate(TEMPLATES)
        if not template.key_phrases
    }
    return [
        (index, start)
        for index, phrase in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]


def test_finds_all_exact_phrase_matches(spark):
    rng = random.Random(0)
    vocab = [
        "MIT",
        "mit",
        "License",
        "LICENSE",
        "licenses",
        "Apache",
        "general",
        "Public",
        "émit",
        "cc",
        "by",
        "nc",
    ]
    separators = [" ", "\n", "_", "-", "\x00", ", ", " "]
    texts = EDGE_CASE_TEXTS + [f"{generate_prose(2, 20_000)} MIT License"]
    texts += [
        "".join(rng.choice(vocab) + rng.choice(separators) for _ in range(60))
        for _ in range(100)
    ]
    scanned_df = scan_licenses(documents(spark, dict(enumerate(texts))))
    for doc_id, row in index_by_key(scanned_df, "doc_id").items():
        words = split_words(texts[doc_id])
        expected = find_exact_matches(words)
        assert [
            (match["template"], match["start"]) for match in row["matches"]
        ] == expected
        assert row["labels"] == sorted(
            {TEMPLATES[index].label for index, _ in expected}
        )
        assert (row["n_words"], row["score"]) == (len(words), float(bool(expected)))
    assert not uses_python_udf(scanned_df)


def test_fuzzy_match_allows_rewording_but_requires_key_phrases(spark):
    notice = NOTICE_TEMPLATES[0].text
    texts = {
        1: f"{generate_prose(1, 7)}\n{notice}",
        2: notice.replace("any person", "any natural or legal person").replace(
            "documentation", "help"
        ),
        3: notice.replace("without restriction", "with restriction"),
        4: f"Permission is hereby granted {generate_prose(2, 24)} without restriction",
    }
    results = index_by_key(scan_licenses(documents(spark, texts)), "doc_id")
    assert [
        (match["label"], match["start"], match["score"])
        for match in results[1]["matches"]
    ] == [("mit", 7, 1.0)]
    assert len(results[2]["matches"]) == 1 and 0.9 < results[2]["score"] < 1
    assert results[3]["labels"] == results[4]["labels"] == []


def test_index_contains_highest_idf_words(spark):
    templates = [LicenseTemplate("own", "alpha beta gamma")]
    idf = template_word_idf(
        documents(spark, {1: "alpha alpha gamma", 2: "alpha", 3: None}), templates
    )
    assert list(RareWordIndex(templates, idf).postings) == ["beta", "gamma"]


def test_handles_overlaps_single_word_templates_duplicate_rows_and_extra_columns(spark):
    templates = [
        LicenseTemplate("twice", "free free"),
        LicenseTemplate("once", "WTFPL"),
    ]
    docs_df = documents(
        spark,
        [(None, "wtfpl free free free")] * 2,
        score=["mine"] * 2,
        result=["mine"] * 2,
    )
    first, second = collect_records(scan_licenses(docs_df, templates))
    assert first == second and (first["score"], first["result"]) == (1.0, "mine")
    assert [(match["label"], match["start"]) for match in first["matches"]] == [
        ("twice", 1),
        ("twice", 2),
        ("once", 0),
    ]
    assert scan_licenses(documents(spark, {}), templates).isEmpty()
