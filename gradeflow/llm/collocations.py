"""Mine collocations (phrases whose words occur together far more often than apart) from exact corpus-wide counts.

Phrases are counted within the distinct chunks of a prefix-free parse, weighted by chunk frequency. Nearly all
phrases are rare, and shuffling them as text would move many times the corpus size. They are therefore first
counted as hashes, one n-gram length at a time, and an n-gram is a candidate only if both of its (n-1)-grams may be
frequent. The few remaining candidates are then counted exactly, by their words.
"""

import itertools
import pickle
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.buffers import coalesce_batches
from gradeflow.llm.chunk_dictionary import PERIOD, build_chunk_dictionary
from gradeflow.llm.chunk_words import Words, mix_bits
from gradeflow.llm.shared import PortableBroadcast
from gradeflow.llm.sieves import ShardedBloomFilter, build_bloom_filter
from gradeflow.llm.tables import LookupTable, stored
from gradeflow.operators.joins import salted_join
from gradeflow.operators.ranking import top_n_per_group
from gradeflow.storage import materialize

# The score of a phrase whose parts never occur outside it.
MAX_SCORE = 1_000_000

_BLOCK_BYTES = 1 << 22
_BANDS_PER_DOUBLING = 32
_PHRASE_KEY = ["lang", "phrase"]
_WIDE_DECIMAL_TYPE = "decimal(28, 0)"


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode dictionary entries as blocks of word ids, so later passes do not have to tokenize the text again."""
    for chunks in coalesce_batches(batches, _BLOCK_BYTES):
        words, langs = Words.of(chunks["chunk"]), chunks["lang"].dictionary_encode()
        block = {
            name: chunks[name].to_numpy() for name in ("own_words", "frequency", "seed")
        }
        block |= {
            name: getattr(words, name)
            for name in ("firsts", "ids", "vocabulary", "hashes")
        }
        block |= {"langs": langs, "ends_piece": np.packbits(words.ends_piece())}
        yield pa.record_batch(
            {"n_words": [len(words.ids)], "block": [pickle.dumps(block)]}
        )


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        pickle.loads(block.as_buffer()) for batch in batches for block in batch["block"]
    )


def _repeat_per_word(block: dict, chunk_values: np.ndarray) -> np.ndarray:
    return np.repeat(chunk_values, np.diff(block["firsts"]))


def _weights(block: dict) -> np.ndarray:
    """Return the weight of an n-gram starting at each word: its chunk's frequency, or 0 if the next chunk counts it."""
    own_words = block["own_words"]
    frequencies = block["frequency"]
    lengths = np.column_stack([own_words, np.diff(block["firsts"]) - own_words])
    return np.repeat(
        np.column_stack([frequencies, np.zeros_like(frequencies)]), lengths.ravel()
    )


def _iter_candidate_ngrams(
    block: dict, sieves: Sequence[PortableBroadcast[ShardedBloomFilter]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and hashes of potentially frequent n-grams within a segment, for n = 1, 2, 3, ...

    `sieves` holds the Bloom filters built so far, one per n-gram length starting at bigrams.
    """
    word_hashes = block["hashes"][block["ids"]]
    has_next_word = np.unpackbits(block["ends_piece"]) == 0
    positions = np.arange(len(word_hashes))
    seeds = _repeat_per_word(block, block["seed"]).view(np.uint64)
    hashes = mix_bits(seeds + word_hashes)
    yield positions, hashes
    for offset, bloom_filter in enumerate([*sieves, None], start=1):
        overlaps_next = np.flatnonzero(
            (np.diff(positions) == 1) & has_next_word[positions[:-1]]
        )
        positions = positions[overlaps_next]
        hashes = mix_bits(hashes[overlaps_next] + word_hashes[offset:][positions])
        if bloom_filter is not None:
            matches = np.flatnonzero(bloom_filter.value.passes(hashes))
            positions = positions[matches]
            hashes = hashes[matches]
        yield positions, hashes


def _hash_next_ngrams(
    sieves: Sequence[PortableBroadcast[ShardedBloomFilter]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the hashes and weights of the shortest n-grams that have no Bloom filter yet."""
    for block in _deserialize_blocks(batches):
        *_, (positions, hashes) = _iter_candidate_ngrams(block, sieves)
        weights = _weights(block)[positions]
        yield [hashes[weights > 0], weights[weights > 0]]


def _count_block_phrases(
    sieves: Sequence[PortableBroadcast[ShardedBloomFilter]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weighted counts per block: total words, each word, and each phrase that passes its Bloom filter."""
    separator = pa.scalar(b" ", pa.large_binary())
    for block in _deserialize_blocks(batches):
        langs = _repeat_per_word(block, block["langs"].indices.to_numpy())
        weights = _weights(block)
        starts = [
            positions
            for positions, _ in itertools.islice(
                _iter_candidate_ngrams(block, sieves), len(sieves) + 1
            )
        ]
        for n_words, positions in enumerate([starts[0], *starts]):
            ids = {
                f"word_{offset}": block["ids"][offset:][positions]
                for offset in range(n_words)
            }
            ngrams = pa.table(
                {"lang": langs[positions], **ids, "n": weights[positions]}
            )
            sums = ngrams.group_by(["lang", *ids], use_threads=False).aggregate(
                [("n", "sum")]
            )
            words = [block["vocabulary"].take(sums[name]) for name in ids]
            phrases = (
                pc.binary_join_element_wise(*words, separator)
                if words
                else pa.array([b""] * len(sums))
            )
            decoded_columns = (
                block["langs"].dictionary.take(sums["lang"]),
                phrases.cast(pa.binary()),
                sums["n_sum"],
            )
            yield from pa.table(
                list(decoded_columns), [*_PHRASE_KEY, "count"]
            ).to_batches()


def count_phrases(
    docs: DataFrame, *, max_words: int = 4, min_count: int = 30, period: int = PERIOD
) -> DataFrame:
    """Return the exact `count` of each `phrase` of up to `max_words` words seen at least `min_count` times in a `lang`.

    A-Z are lowercased. Words are split on spaces and tabs, and phrases never span `.,;:!?` or a line break.
    Overlapping occurrences are all counted. The empty phrase holds the total word count of its language.

    A null text is treated as empty and a null lang as 'und'. Each text is loaded in full regardless of length, using
    about fifteen times its size in memory. Duplicate rows are all counted. Other columns are ignored. Empty input
    produces empty output.
    """
    if max_words < 2 or min_count < 1 or period < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and period positive"
        )
    dictionary = build_chunk_dictionary(docs, max_words - 1, period).withColumn(
        "seed", F.xxhash64("lang")
    )
    blocks = materialize(
        dictionary.mapInArrow(_encode_blocks, "n_words bigint, block binary")
    )
    bloom_filters = ()
    (n_words,) = blocks.agg(F.zeroifnull(F.sum("n_words"))).first()
    for _ in range(max_words - 1):
        bloom_filters += (
            PortableBroadcast(
                docs.sparkSession,
                build_bloom_filter(
                    blocks,
                    partial(_hash_next_ngrams, bloom_filters),
                    n_words,
                    min_count,
                ),
            ),
        )
    partial_counts = blocks.mapInArrow(
        partial(_count_block_phrases, bloom_filters),
        "lang string, phrase binary, count bigint",
    )
    counts = partial_counts.groupBy(*_PHRASE_KEY).agg(F.sum("count").alias("count"))
    return counts.filter(F.col("count") >= min_count).withColumn(
        "phrase", F.col("phrase").cast("string")
    )


def _subphrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the `score` of its lowest-scoring split and the counts `l` and `r` of its parts."""
    split, n_words = F.col("cut"), F.size("words")
    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
    joined = splits = splits.select(
        *_PHRASE_KEY,
        "a",
        split,
        _subphrase(1, split).alias("first"),
        _subphrase(split + 1, n_words).alias("rest"),
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        joined = salted_join(
            joined,
            counts.toDF("lang", part_col, count_col),
            ["lang", part_col],
            spread_by=["phrase"],
            keys_like=splits,
        )
    score = F.call_function(
        "div",
        2 * MAX_SCORE * F.col("a").cast(_WIDE_DECIMAL_TYPE),
        F.col("l").cast(_WIDE_DECIMAL_TYPE) + F.col("r"),
    )
    weakest = F.min(F.struct(score.alias("score"), split, "l", "r")).alias("weakest")
    return (
        joined.groupBy(*_PHRASE_KEY, "a")
        .agg(weakest)
        .select(*_PHRASE_KEY, "a", "weakest.l", "weakest.r", "weakest.score")
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """For each phrase contained in longer candidates, return the maximum count among them as `enclosed`.

    A phrase is at least as frequent as any phrase containing it, so only candidates one word longer matter.
    """
    subphrases = F.array(*(_subphrase(start, F.size("words") - 1) for start in (1, 2)))
    exploded = candidates.filter(F.size("words") > 2).select(
        "lang", F.explode(subphrases).alias("phrase"), "a"
    )
    return exploded.groupBy(*_PHRASE_KEY).agg(F.max("a").alias("enclosed"))


def score_phrases(counts: DataFrame, enclosed_percent: int = 80) -> DataFrame:
    """Score multi-word phrases from `count_phrases`, returning `lang`, `phrase`, its count `a`, `l`, `r` and `score`.

    Each phrase is split in two at every word boundary. The score is the minimum Dice coefficient 2a / (l + r) over
    all splits, in millionths, rounded down; `l` and `r` are the counts of the parts at the first such split. A phrase
    is dropped if a longer one accounts for at least `enclosed_percent` of its occurrences. All arithmetic is exact.
    """
    phrases = counts.select(
        *_PHRASE_KEY, F.col("count").alias("a"), F.split("phrase", " ").alias("words")
    )
    candidates = phrases.filter(F.col("phrase").contains(" "))
    scored = _score_weakest_splits(candidates, counts).join(
        _max_superphrase_counts(candidates), _PHRASE_KEY, "left"
    )
    is_standalone = 100 * F.zeroifnull("enclosed").cast(
        _WIDE_DECIMAL_TYPE
    ) < enclosed_percent * F.col("a").cast(_WIDE_DECIMAL_TYPE)
    return scored.filter(is_standalone).drop("enclosed")


def _prefilter_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Keep the score buckets that contain each language's `top` phrases. A language has fewer than 1,000 buckets."""
    bucket = F.floor(_BANDS_PER_DOUBLING * F.log2(F.col("score") + 1))
    bucketed = stored(scored.withColumn("band", bucket), "phrase-scores")
    n_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    ) - F.col("count")
    top_buckets = (
        bucketed.groupBy("lang", "band")
        .count()
        .withColumn("n_above", n_above)
        .filter(F.col("n_above") < top)
    )
    return (
        LookupTable(top_buckets, "lang", "band")
        .attach(bucketed, "reached", ["phrase"])
        .dropna(subset="reached")
    )


def mine_collocations(
    docs: DataFrame,
    *,
    top: int = 2000,
    max_words: int = 4,
    min_count: int = 30,
    enclosed_percent: int = 80,
) -> DataFrame:
    """Return each language's `top` phrases from `score_phrases`, with a one-based `rank` and its total word count `n`.

    Score ties are broken by descending count, then by phrase in UTF-8 byte order. Nulls and duplicates are handled
    as in `count_phrases`. A language with no frequent phrases produces no rows.
    """
    counts = stored(
        count_phrases(docs, max_words=max_words, min_count=min_count), "phrase-counts"
    )
    sort_order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = top_n_per_group(
        _prefilter_top_phrases(score_phrases(counts, enclosed_percent), top),
        ["lang"],
        sort_order,
        top,
        "rank",
    )
    totals = counts.filter(F.col("phrase") == "").select(
        "lang", F.col("count").alias("n")
    )
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
