"""Prefix-free parsing (Boucher et al., 2019): deduplicate a corpus into distinct chunks and their frequencies.

A window of a few words slides over each text. A window whose hash is below a threshold (a trigger) ends one chunk
and starts the next. Boundaries are content-defined, so a passage is split the same way wherever it appears, and
duplicates and boilerplate only increase the frequencies of existing dictionary entries.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.buffers import slices_by_size
from gradeflow.llm.chunk_words import Words, mix_bits
from gradeflow.llm.tables import repartition_if_small

UNKNOWN_LANG = "und"
# The mean number of words from one trigger to the next.
PERIOD = 32

# Force a split after this many periods without a trigger, e.g. in text that repeats a single word.
_MAX_PERIODS = 16
_BLOCK_BYTES = 1 << 20


def _find_chunk_starts(words: Words, window: int, period: int) -> np.ndarray:
    """Return each chunk's first word index: text starts, triggers, and forced splits in long gaps between them."""

    def filter_full_windows(positions: np.ndarray) -> np.ndarray:
        return positions[
            positions + window
            <= words.firsts[np.searchsorted(words.firsts, positions, side="right")]
        ]

    word_hashes = words.hashes[words.ids]
    max_gap = _MAX_PERIODS * period
    hashes = mix_bits(word_hashes)
    for offset in range(1, window):
        hashes = mix_bits(hashes[:-1] + word_hashes[offset:])
    triggers = filter_full_windows(
        np.flatnonzero(hashes <= np.iinfo(np.uint64).max // period)
    )
    bounds = np.union1d(words.firsts, triggers)
    long_gaps = np.flatnonzero(np.diff(bounds) > max_gap)
    forced_starts = [
        filter_full_windows(np.arange(bounds[i] + max_gap, bounds[i + 1], max_gap))
        for i in long_gaps
    ]
    return np.sort(np.concatenate([bounds[:-1], *forced_starts]))


def _split_into_chunks(
    block: pa.RecordBatch, window: int, period: int
) -> pa.RecordBatch:
    words = Words.of(block["text"])
    starts = _find_chunk_starts(words, window, period)
    data = words.data.tobytes()
    next_starts = np.append(starts, len(words.ids))[1:]
    rows = np.searchsorted(words.firsts, starts, side="right") - 1
    last_word_indices = (
        np.where(
            next_starts == words.firsts[rows + 1], next_starts, next_starts + window
        )
        - 1
    )
    spans = zip(words.starts[starts].tolist(), words.ends[last_word_indices].tolist())
    chunks = pa.array([data[start:end] for start, end in spans], pa.binary())
    own_words = next_starts - starts
    return pa.record_batch(
        {
            "lang": block["lang"].take(rows),
            "chunk": chunks,
            "own_words": own_words.astype(np.int32),
        }
    )


def build_chunk_dictionary(
    docs: DataFrame, window: int, period: int = PERIOD
) -> DataFrame:
    """Split `text` into chunks and return `frequency` and `own_words` for each distinct `lang` and `chunk`.

    A chunk owns its first `own_words` words. The remaining `window` words overlap the next chunk; a text's last
    chunk has no overlap. Every n-gram of up to `window` + 1 words therefore starts at a word owned by exactly one
    chunk and is fully contained in it. A null lang becomes `UNKNOWN_LANG`; a text without words yields no chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(batch["text"], _BLOCK_BYTES, len(batch)):
                yield _split_into_chunks(batch[row_slice], window, period)

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang")
    texts = repartition_if_small(docs).select(lang, F.col("text").cast("binary"))
    chunks = texts.mapInArrow(chunk_batches, "lang string, chunk binary, own_words int")
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("frequency"))
