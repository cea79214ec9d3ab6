"""Tests for URL rules against a brute-force reference that checks every URL-rule pair. All URLs are synthetic."""

import random
import re

import pytest

from gradeflow.llm.url_filters import UrlRules
from gradeflow.operators import joins
from tests.compare import index_by_key
from tests.llm.corpus import uses_python_udf

RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "no scheme/a.test/",
    "://",
    "x://A.Test",
    "x://a.test?/en/1",
    "x://a.test#/en/1",
    "x://É.A.TEST/en/12?q=y://b.test/",
    "x://a.test:80/en/1",
    "x://nota.test/en/1",
    "x://.a.test/EN/1",
    "x://a.test./en/1",
    "x://b.test/é\n/",
    "x://" + "sub." * 20_000 + "a.test/en/1" + "/long" * 200_000,
]


def get_reference_verdict(
    url: str | None, rules: list[tuple], default: str = "allow"
) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(rule_host + rule_path),
            verdict == "block",
            len(rule_host),
            rule_host + rule_path,
            verdict,
        )
        for rule_host, rule_path, verdict in (
            (raw_host.lower(), raw_path or "", verdict)
            for raw_host, raw_path, verdict in rules
        )
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[-2:] if matching_rules else (None, default)),
    )


def assert_verdicts_match_reference(
    spark, urls: list, rules: list[tuple], default: str = "allow", **options
) -> None:
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = UrlRules(spark.createDataFrame(rules, RULES_SCHEMA), **options).judge(
        pages, default
    )
    actual = {
        key: tuple(row.values())[2:]
        for key, row in index_by_key(verdicts, "page_id").items()
    }
    assert actual == {
        key: get_reference_verdict(url, rules, default) for key, url in enumerate(urls)
    }
    assert not uses_python_udf(verdicts)


@pytest.mark.parametrize(
    "broadcast_rows", [joins.BROADCAST_ROWS, 10], ids=["broadcast", "shuffled"]
)
def test_full_digest_resolves_hash_prefix_collisions(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "b", "ab", "c", "d", "e"], k=rng.randint(1, max_labels)
        )
        return ".".join([*labels, "test"]), "/" + "".join(
            rng.choices("xyz/", k=rng.randint(1, max_path_length))
        )

    rules = [
        (*generate_host_and_path(2, 4), rng.choice(["allow", "block"]))
        for _ in range(600)
    ]
    urls = ["https://" + "".join(generate_host_and_path(3, 7)) for _ in range(1500)]
    assert_verdicts_match_reference(
        spark, urls + urls[:1] * 2500, rules, prefix_bytes=1
    )


def test_edge_case_urls_and_rule_tie_breaking(spark):
    rules = [
        ("test", "/", "allow"),
        ("A.test", "/en/1", "block"),
        ("a.test", None, "allow"),
        ("a.test", "", "allow"),
    ]
    rules += [
        ("b.test", "/é", "allow"),
        ("test", "/é\n/", "block"),
        ("c.test", "/", "block"),
        ("c.test", "/", "allow"),
    ]
    assert_verdicts_match_reference(
        spark, [*EDGE_CASE_URLS, "x://c.test/"], rules, default="block"
    )


def test_preserves_input_columns_and_allows_all_without_rules(spark):
    rules = spark.createDataFrame([("a.test", "", "block")], RULES_SCHEMA)
    urls = [("x://a.test/",), ("x://b.test/",), ("x://b.test/",)]
    pages = spark.createDataFrame(urls, "url string").selectExpr(
        "*", "1 AS verdict", "2 AS url_key", "3 AS row"
    )
    url_rules = UrlRules(rules)
    assert sorted(row.verdict for row in url_rules.judge(pages).collect()) == [
        "allow",
        "allow",
        "block",
    ]
    assert url_rules.allowed(pages).collect() == [("x://b.test/", 1, 2, 3)] * 2
    assert url_rules.judge(pages.limit(0)).isEmpty()
    assert UrlRules(rules.limit(0)).allowed(pages).count() == 3


@pytest.mark.parametrize(
    "rule",
    [(None, "/", "block"), ("a/b", "", "block"), ("a", "b", "block"), ("a", "/", None)],
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        UrlRules(spark.createDataFrame([rule], RULES_SCHEMA))
