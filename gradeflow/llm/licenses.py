"""Licence detection with a positional inverted index of rare words, using only built-in Spark functions.

The index maps each template's highest-IDF words in the corpus to their positions in the template.
Each occurrence of an indexed word in a document votes for the template start offset it implies. Offsets with
at least two votes are verified against the template's key phrases and scored by word overlap.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.columns import (
    evaluate_once,
    typed_literal,
    indices,
    or_empty,
    with_struct_fields,
)
from gradeflow.llm.license_templates import TEMPLATES, LicenseTemplate
from gradeflow.llm.tables import repartition_if_small

# Word characters are digits, a-z and all non-ASCII characters. A-Z are lowercased; the rest of ASCII are delimiters.
_NORMALIZATION_TABLE = {
    code: chr(code).lower() if chr(code).isalnum() else " "
    for code in range(128)
    if not chr(code).islower()
}

# Words indexed per fuzzy template, chosen so that two votes still agree after six edits.
RARE_WORDS_PER_TEMPLATE = 8
# Matched words may be offset by up to SLACK positions and must cover MIN_SCORE of the template's total IDF.
SLACK = 6
MIN_SCORE = 0.7

# A vote is packed into a long: the template id in the high 32 bits, the start offset (possibly negative) in the low 32.
_HALF_BITS = 32
_START_BIAS = 1 << 31
_TEMPLATE_TYPE = "array<struct<label: string, slack: int, key_phrases: array<string>, words: array<string>, shares: array<double>>>"


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z. Null text yields an empty array."""
    normalized = F.translate(
        or_empty(text),
        "".join(map(chr, _NORMALIZATION_TABLE)),
        "".join(_NORMALIZATION_TABLE.values()),
    )
    return F.array_remove(F.split(normalized, " "), "")


def _tokenize_template(text: str) -> list[str]:
    return [word for word in text.translate(_NORMALIZATION_TABLE).split(" ") if word]


def template_word_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the corpus IDF of every template word. Only one count per word is collected to the driver."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )
    doc_terms = F.array_distinct(
        F.filter(tokenize_words(F.col("text")), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    doc_freqs = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


class RareWordIndex:
    """Inverted index of each template's rarest words. Postings are query plan literals, so a scan needs no join."""

    def __init__(self, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]):
        self.postings: dict[str, list[int]] = defaultdict(list)
        self._templates = []
        for template_id, template in enumerate(templates):
            words = _tokenize_template(template.text)
            if not words:
                raise ValueError(f"a template of {template.label} has no words")
            positions_by_idf = sorted(
                range(len(words)), key=lambda pos: (-idf[words[pos]], -len(words[pos]))
            )
            # An exact match contains every word, so indexing two is enough. A single-word template votes twice.
            for pos in (
                positions_by_idf[
                    : RARE_WORDS_PER_TEMPLATE if template.key_phrases else 2
                ]
                if len(words) > 1
                else [0, 0]
            ):
                self.postings[words[pos]].append(
                    (template_id << _HALF_BITS) + _START_BIAS - pos
                )
            phrases = [
                _tokenize_template(phrase)
                for phrase in template.key_phrases or [template.text]
            ]
            self._templates.append(
                {
                    "label": template.label,
                    "slack": SLACK if template.key_phrases else 0,
                    "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases],
                    "words": words,
                    "shares": [idf[word] / sum(map(idf.get, words)) for word in words],
                }
            )

    def matches(self, words: Column) -> Column:
        """Return all template matches as a sorted array of `template` (its id), `start`, `label` and `score`."""
        verified = F.filter(
            F.transform(
                self._candidates(words), lambda vote: self._verify(words, vote)
            ),
            lambda match: match["score"] >= MIN_SCORE,
        )

        def deduplicate_matches(matches: Column) -> Column:
            # Words before and after an insertion vote for different start offsets of the same notice.
            def is_distinct(match: Column, i: Column) -> Column:
                previous = F.get(matches, i - 1)
                exceeds_slack = (
                    match["start"] - previous["start"]
                    > self._template(match["template"])["slack"]
                )
                return (
                    (i == 0)
                    | (previous["template"] != match["template"])
                    | exceeds_slack
                )

            return F.filter(matches, is_distinct)

        return evaluate_once(verified, deduplicate_matches)

    def _template(self, template_id: Column) -> Column:
        return typed_literal(self._templates, _TEMPLATE_TYPE)[template_id]

    def _candidates(self, words: Column) -> Column:
        """Intersect the postings by relative position, returning the votes that occur at least twice."""
        postings = typed_literal(self.postings, "map<string, array<bigint>>")
        positions = F.filter(
            indices(F.size(words)), lambda pos: words[pos].isin(list(self.postings))
        )
        votes = F.transform(
            positions,
            lambda pos: F.transform(
                postings[words[pos]], lambda posting: posting + pos
            ),
        )
        return evaluate_once(
            F.sort_array(F.flatten(votes)),
            lambda sorted_votes: F.array_distinct(
                F.filter(
                    sorted_votes, lambda vote, i: vote == F.get(sorted_votes, i + 1)
                )
            ),
        )

    def _verify(self, words: Column, vote: Column) -> Column:
        template_id = F.shiftright(vote, _HALF_BITS).cast("int")
        start = (vote.bitwiseAND((1 << _HALF_BITS) - 1) - _START_BIAS).cast("int")
        template = self._template(template_id)

        def get_word_window(pos: Column, length: Column) -> Column:
            # Inside a lambda, `slice` would copy the entire word array on every call.
            positions = F.sequence(
                pos - template["slack"], pos + length - 1 + template["slack"]
            )
            return F.transform(positions, lambda i: or_empty(F.get(words, i)))

        def score_word(word: Column, pos: Column) -> Column:
            return (
                F.array_contains(get_word_window(start + pos, F.lit(1)), word).cast(
                    "int"
                )
                * template["shares"][pos]
            )

        passage = F.concat(
            F.lit(" "),
            F.array_join(get_word_window(start, F.size(template["words"])), " "),
            F.lit(" "),
        )
        has_key_phrases = F.forall(
            template["key_phrases"], lambda phrase: passage.contains(phrase)
        )
        score = F.aggregate(
            F.transform(template["words"], score_word),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
        return F.struct(
            template_id.alias("template"),
            F.greatest(start, F.lit(0)).cast("long").alias("start"),
            template["label"].alias("label"),
            F.when(has_key_phrases, F.round(score, 9)).otherwise(0.0).alias("score"),
        )


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels of an array of matches."""
    return F.sort_array(F.array_distinct(matches["label"]))


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan each row's full `text` for licence templates, adding `n_words`, `matches`, `labels` and `score`.

    A match's score is the fraction of its template's IDF that was found. A document gets its best match's score, or 0.
    The text is read twice, once for the IDF and once for the scan, and is never shuffled.

    Null or empty text has no words and no matches. Overlapping occurrences of a phrase all count. Duplicate
    rows are scanned and counted separately. Other columns pass through unless an output column has the same
    name. Empty input yields empty output.
    """
    docs = repartition_if_small(docs)
    index = RareWordIndex(templates, template_word_idf(docs, templates))

    def build_result(words: Column) -> Column:
        return evaluate_once(
            index.matches(words),
            lambda matches: F.struct(
                F.size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                distinct_labels(matches).alias("labels"),
                F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
            ),
        )

    return with_struct_fields(
        docs, evaluate_once(tokenize_words(F.col("text")), build_result)
    )
