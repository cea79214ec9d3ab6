"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark functions.

A text is tokenized into symbols, words by default. A k-mer is an anchor if the s-mer with the smallest
hash is its first or its last. This depends only on the k-mer itself, so a passage has the same anchors
in every text that contains it. Any k - s consecutive k-mers include an anchor, so anchors cover every
symbol, and two texts that share 2k - s - 1 consecutive symbols share an anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.columns import evaluate_once, indices, or_empty
from gradeflow.operators.joins import salted_join

# Thai, kana and Chinese characters, which are written without spaces.
_UNSPACED = r"[\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}]"

# Bit widths of an encoded anchor's two fields: the distance from the previous anchor, and the hash.
_STEP_BITS, _HASH_BITS = 4, 20


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. In scripts without spaces, each character is a word."""
    return F.array_remove(F.split(F.regexp_replace(text, _UNSPACED, " $0 "), r"\s"), "")


def characters(text: Column) -> Column:
    """Split text into Unicode code points."""
    return F.array_remove(F.split(text, ""), "")


@dataclass(frozen=True)
class Syncmers:
    """An anchor selection scheme with k-mer length `k`, s-mer length `s` and tokenizer `symbols`.

    The first and last k-mers are always anchors, so both ends of a text are covered. A text with fewer than
    k symbols is a single anchor. Null texts and texts without symbols have no anchors. If s-mers tie for
    the smallest hash, the k-mer is an anchor when any of them is first or last. Texts are never truncated.
    """

    k: int = 5
    s: int = 2
    symbols: Callable[[Column], Column] = words

    def __post_init__(self):
        if not 0 < self.s < self.k < self.s + (1 << _STEP_BITS):
            raise ValueError(
                f"s must lie between 0 and k, and k - s below {1 << _STEP_BITS}"
            )

    def anchors(self, text: Column) -> Column:
        """Return the anchors in order, as structs of `position` (in symbols) and 64-bit `hash`."""
        return self._select(
            text,
            lambda position, kmer_hash: F.struct(
                position.alias("position"), kmer_hash.alias("hash")
            ),
        )

    def fingerprint(self, text: Column) -> Column:
        """Encode each anchor, in order, as one integer: its distance from the previous anchor, then 20 hash bits."""

        def encode_anchors(anchors: Column) -> Column:
            def encode_anchor(anchor: Column, index: Column) -> Column:
                delta = anchor["position"] - F.zeroifnull(
                    F.get(anchors, index - 1)["position"]
                )
                return F.shiftleft(delta, _HASH_BITS) + F.shiftrightunsigned(
                    anchor["hash"], 64 - _HASH_BITS
                ).cast("int")

            return F.transform(anchors, encode_anchor)

        return evaluate_once(self.anchors(text), encode_anchors)

    def _select(
        self, text: Column, build_anchor: Callable[[Column, Column], Column]
    ) -> Column:
        last_offset = self.k - self.s

        def hash_smers(symbols: Column) -> Column:
            n_smers = F.greatest(
                F.size(symbols) - self.s + 1, F.least(F.size(symbols), F.lit(1))
            )
            return F.transform(
                indices(n_smers),
                lambda start: F.xxhash64(*_window_elements(symbols, start, self.s)),
            )

        def select_anchors(smer_hashes: Column) -> Column:
            n_kmers = F.greatest(
                F.size(smer_hashes) - last_offset,
                F.least(F.size(smer_hashes), F.lit(1)),
            )

            def is_anchor(start: Column) -> Column:
                first, *middle, last = _window_elements(
                    smer_hashes, start, last_offset + 1
                )
                is_closed = (
                    F.least(first, last) <= F.least(first, *middle)
                    if middle
                    else F.lit(True)
                )
                return (
                    is_closed
                    | (start == 0)
                    | (start == F.size(smer_hashes) - (last_offset + 1))
                )

            return F.transform(
                F.filter(indices(n_kmers), is_anchor),
                lambda start: build_anchor(
                    start,
                    F.xxhash64(*_window_elements(smer_hashes, start, last_offset + 1)),
                ),
            )

        return evaluate_once(
            evaluate_once(self.symbols(or_empty(text)), hash_smers), select_anchors
        )


def _window_elements(values: Column, start: Column, length: int) -> list[Column]:
    return [
        F.get(values, start + offset if offset else start) for offset in range(length)
    ]


def positional_anchors(fingerprint: Column) -> Column:
    """Hash each anchor with its predecessor, the distance between them and that combination's occurrence index."""

    def disambiguate_duplicates(pair_hashes: Column) -> Column:
        def rehash_if_duplicate(pair_hash: Column, index: Column) -> Column:
            def binary_search_step(acc: Column, step: Column) -> Column:
                return F.when(
                    F.get(pair_hashes, index - acc - step) == pair_hash, acc + step
                ).otherwise(acc)

            occurrence = F.aggregate(
                F.lit([1 << bit for bit in reversed(range(30))]),
                F.lit(0),
                binary_search_step,
            )
            return F.when(
                F.get(pair_hashes, index - 1) == pair_hash,
                F.xxhash64(pair_hash, occurrence),
            ).otherwise(pair_hash)

        return F.transform(pair_hashes, rehash_if_duplicate)

    def hash_adjacent_pairs(encoded_anchors: Column) -> Column:
        def hash_with_previous(anchor: Column, index: Column) -> Column:
            return F.xxhash64(
                F.get(encoded_anchors, index - 1) % (1 << _HASH_BITS), anchor
            )

        return F.sort_array(F.transform(encoded_anchors, hash_with_previous))

    return evaluate_once(
        evaluate_once(fingerprint, hash_adjacent_pairs), disambiguate_duplicates
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two `positional_anchors` arrays. Returns 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return evaluate_once(
        F.size(F.array_intersect(left, right)),
        lambda n_common: F.coalesce(
            F.try_divide(n_common, total_size - n_common), F.lit(1.0)
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Compute the similarity of two fingerprints, from 0 to 1, using positional matching.

    Two equal anchors match if their predecessors are also equal and the same distance away. Matching is
    one-to-one. As a result, moved passages match, while scattered common phrases and extra repetitions do not.
    """
    return jaccard_similarity(positional_anchors(left), positional_anchors(right))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as hexadecimal, with one distance digit and five hash digits per anchor."""
    return F.array_join(
        F.transform(fingerprint, lambda anchor: F.lpad(F.hex(anchor), 6, "0")), ""
    )


def fingerprint_documents(docs: DataFrame, scheme: Syncmers = Syncmers()) -> DataFrame:
    """Add or replace the `fingerprint` column, computed from `text`. Keeps duplicate rows and does not shuffle."""
    return docs.withColumn("fingerprint", scheme.fingerprint(F.col("text")))


def find_shared_passages(
    docs: DataFrame, pairs: DataFrame, scheme: Syncmers = Syncmers()
) -> DataFrame:
    """Find the passages shared by each (`left_id`, `right_id`) document pair.

    Matching anchors with the same relative offset are merged into a passage if they touch or overlap. Each
    passage has `left_start`, `right_start` and `length`, in symbols. Every occurrence is reported, unless it
    is contained in a longer passage in both documents. Only the endpoints of runs of matching anchors are
    paired, so the cost scales with the number of runs rather than their length. Pairs are deduplicated, and
    the greatest text is used for a duplicate doc_id. Pairs with a null or unknown id produce no rows. Other
    columns are ignored.
    """
    pair_key = ["left_id", "right_id"]
    pairs = pairs.select(*pair_key).distinct()
    paired_ids = pairs.select(F.explode(F.array(*pair_key)).alias("doc_id")).distinct()
    texts = (
        docs.join(paired_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    def collect_anchor_positions(side: str) -> DataFrame:
        """Collect each anchor's positions, grouped by its previous neighbour if `is_start`, else by its next."""
        with_text = salted_join(
            pairs, texts.toDF(f"{side}_id", "text"), [f"{side}_id"], spread_by=pair_key
        )
        anchors = with_text.select(*pair_key, F.inline(scheme.anchors(F.col("text"))))
        anchor = F.struct("position", "hash")
        window = Window.partitionBy(*pair_key).orderBy("position")
        neighbour = F.when(F.col("is_start"), F.col("before")).otherwise(F.col("after"))
        neighbour_key = F.struct(
            neighbour["hash"].alias("hash"),
            (neighbour["position"] - F.col("position")).alias("distance"),
        )
        return (
            anchors.withColumns(
                {
                    "before": F.lag(anchor).over(window),
                    "after": F.lead(anchor).over(window),
                }
            )
            .withColumn("is_start", F.explode(F.lit([True, False])))
            .groupBy(
                *pair_key,
                "hash",
                "is_start",
                F.when(neighbour.isNotNull(), neighbour_key).alias(f"{side}_neighbour"),
            )
            .agg(F.collect_list("position").alias(side))
        )

    run_endpoints = (
        collect_anchor_positions("left")
        .join(collect_anchor_positions("right"), [*pair_key, "hash", "is_start"])
        .filter(
            F.coalesce(F.col("left_neighbour") != F.col("right_neighbour"), F.lit(True))
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
    )
    shift_window = Window.partitionBy(*pair_key, "shift").orderBy(
        "left", F.desc("is_start")
    )
    passages = (
        run_endpoints.withColumn("shift", F.col("right") - F.col("left"))
        .withColumn(
            "after_gap",
            F.col("is_start")
            & (F.col("left") - F.lag("left").over(shift_window) > scheme.k),
        )
        .withColumn("passage", F.count_if("after_gap").over(shift_window))
        .groupBy(*pair_key, "shift", "passage")
        .agg(
            F.min("left").alias("left_start"),
            F.min("right").alias("right_start"),
            (F.max("left") - F.min("left") + scheme.k).alias("length"),
        )
        .drop("shift", "passage")
    )
    is_nested = _is_contained_in_longer_passage(
        pair_key, "left_start"
    ) & _is_contained_in_longer_passage(pair_key, "right_start")
    return (
        passages.withColumn("is_nested", is_nested)
        .filter(~F.col("is_nested"))
        .drop("is_nested")
    )


def _is_contained_in_longer_passage(pair_key: list[str], start_col: str) -> Column:
    end = F.col(start_col) + F.col("length")
    window = Window.partitionBy(*pair_key).orderBy(start_col)
    prev_max_end, max_end = (
        F.max(end).over(window.rangeBetween(Window.unboundedPreceding, bound))
        for bound in (-1, 0)
    )
    return (F.zeroifnull(prev_max_end) >= end) | (max_end > end)
