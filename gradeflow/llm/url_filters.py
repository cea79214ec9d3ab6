"""Filter pages by URL using allowlists and blocklists of any size.

Each URL is expanded into expressions that combine a host suffix with a path prefix. These are joined to the rules
on a SHA-256 hash prefix. Candidate matches are verified against the full digest, and the longest matching rule
takes precedence. A URL is only compared with rules that share one of its hash prefixes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.columns import ascii_lower, typed_literal, or_empty, unpack_result
from gradeflow.llm.tables import LookupTable
from gradeflow.operators.joins import prefilter_by_keys

ALLOW, BLOCK = VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> Column:
    """Parse a URL into its ASCII-lowercased `host` and its `path`. Both are empty if it is null or has no `://`.

    The host runs from the first `://` to a `/`, `?` or `#`, and the path from there to a `?` or `#`. No other
    normalization is applied: the port remains part of the host, and percent-encoding is preserved.
    """
    host, path = (
        F.regexp_extract(or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return F.struct(ascii_lower(host).alias("host"), path.alias("path"))


def _digest(expression: Column) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower(or_empty("host"))
    path = or_empty("path")
    is_valid = (
        host.rlike(r"\A[^/?#]+\z")
        & path.rlike(r"\A(/[^?#]*)?\z")
        & F.col("verdict").isin(*VERDICTS)
    )
    if (
        invalid_rule := rules.filter(~is_valid.eqNullSafe(True))
        .select("host", "path", "verdict")
        .first()
    ):
        raise ValueError(
            f"a rule needs a host, an empty path or one from /, and one of {VERDICTS}: {invalid_rule}"
        )
    return rules.select(host.alias("host"), path.alias("path"), "verdict")


class UrlRules:
    """URL rules (`host`, `path`, `verdict`) indexed by hash prefix, reusable across DataFrames of pages.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. A null path is treated
    as empty and matches every path. The longest rule takes precedence; ties go to 'block', then to the longer host.
    Rules are deduplicated, other columns are ignored, and an invalid rule raises `ValueError`.
    """

    def __init__(self, rules: DataFrame, prefix_bytes: int = PREFIX_BYTES):
        rules = _validate_rules(rules)
        self._prefix_bytes = prefix_bytes
        # Only these label counts and path lengths can match. Both lists are bounded by the longest rule's length.
        lengths = rules.agg(
            F.collect_set(F.size(F.split("host", r"\."))),
            F.collect_set(F.length("path")),
        ).first()
        self._label_counts, self._path_lengths = (
            typed_literal(sorted(values), "array<int>") for values in lengths
        )
        rule = F.concat("host", "path")
        entry = F.struct(
            F.struct(F.length(rule), F.col("verdict") == BLOCK, F.length("host")).alias(
                "precedence"
            ),
            rule.alias("rule"),
            "verdict",
            _digest(rule).alias("digest"),
        )
        rules_by_prefix = rules.groupBy(self._prefix(_digest(rule))).agg(
            F.collect_set(entry).alias("entries")
        )
        self._index = LookupTable(rules_by_prefix, "prefix")

    def _prefix(self, digest: Column) -> Column:
        return F.substring(digest, 1, self._prefix_bytes).alias("prefix")

    def expressions(self, host: Column, path: Column) -> Column:
        """Combine every host suffix (in whole labels) with every path prefix, at the lengths used by the rules."""
        labels = F.split(host, r"\.")
        suffixes = F.transform(
            F.filter(self._label_counts, lambda count: count <= F.size(labels)),
            lambda count: F.array_join(F.slice(labels, -count, count), "."),
        )
        lengths = F.filter(self._path_lengths, lambda length: length <= F.length(path))

        def append_path_prefixes(suffix: Column) -> Column:
            return F.transform(
                lengths, lambda length: F.concat(suffix, F.left(path, length))
            )

        return F.flatten(F.transform(suffixes, append_path_prefixes))

    def _deciding_rules(self, urls: DataFrame) -> DataFrame:
        """Return the highest-precedence `rule` and its `verdict` for each `url_key` that has a match."""
        expanded = urls.select(
            "url_key",
            F.explode(self.expressions(F.col("host"), F.col("path"))).alias(
                "expression"
            ),
        )
        hashed = expanded.select(
            "url_key", _digest(F.col("expression")).alias("digest")
        )
        candidates = prefilter_by_keys(
            hashed.select("*", self._prefix(F.col("digest"))),
            self._index.rows,
            ["prefix"],
        )
        verified = F.filter(
            "listed.entries", lambda entry: entry["digest"] == F.col("digest")
        )
        matches = self._index.attach(candidates, "listed", ["url_key"]).withColumn(
            "hit", F.explode(verified)
        )
        return (
            matches.groupBy("url_key")
            .agg(F.max("hit").alias("best"))
            .select("url_key", "best.rule", "best.verdict")
        )

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add the `host` and `path` parsed from `url`, the best matching `rule`, and the `verdict` to each row.

        If no rule matches, as for a null or empty URL, the rule is null and the verdict is `default`. URLs may be
        any length. They are truncated to the parts a rule could match and deduplicated before the lookup, so
        frequent hosts and URLs add no lookup cost. Duplicate rows each get a verdict. Other columns are passed
        through unless an output column has the same name. Empty input produces empty output.
        """
        if default not in VERDICTS:
            raise ValueError(f"default must be one of {VERDICTS}")
        max_labels, max_path_len = (
            F.zeroifnull(F.array_max(col))
            for col in (self._label_counts, self._path_lengths)
        )
        host = F.call_function(
            "substring_index", F.col("url.host"), F.lit("."), -max_labels
        )
        path = F.left("url.path", max_path_len)
        parsed = pages.select(
            F.struct("*").alias("row"), split_url(F.col("url")).alias("url")
        )
        keyed = parsed.withColumn("url_key", F.concat(host, path))
        urls = keyed.select(
            "url_key", host.alias("host"), path.alias("path")
        ).distinct()
        rule_lookup = LookupTable(self._deciding_rules(urls), "url_key")
        joined = rule_lookup.attach(
            keyed.withColumn("split_no", F.spark_partition_id()),
            "by",
            ["url", "split_no"],
        )
        verdict = F.coalesce("by.verdict", F.lit(default)).alias("verdict")
        return unpack_result(
            joined.select("row", F.struct("url.*", "by.rule", verdict).alias("result"))
        )

    def allowed(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Filter `pages` to the rows that `judge` allows, keeping the original columns."""
        classified = self.judge(
            pages.select("url", F.struct("*").alias("page")), default
        )
        return classified.filter(F.col("verdict") == ALLOW).select("page.*")
