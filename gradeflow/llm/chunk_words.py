"""Tokenize a batch of texts into words, stored as flat arrays."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradeflow.llm.buffers import to_binary_array, flatten_bytes

# Spaces and tabs end a word. Segment delimiters end both a word and a segment; phrases never span segments.
WORD_DELIMITERS = b" \t"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

_BLANK = WORD_DELIMITERS[0]
_PIECE_END = SEGMENT_DELIMITERS[0]
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + WORD_DELIMITERS + SEGMENT_DELIMITERS,
    string.ascii_lowercase.encode()
    + WORD_DELIMITERS[:1] * len(WORD_DELIMITERS)
    + SEGMENT_DELIMITERS[:1] * len(SEGMENT_DELIMITERS),
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> 32
    return mixed


@dataclass(frozen=True)
class Words:
    """Tokenized texts, concatenated in `data` with A-Z lowercased and word and segment delimiters normalized.

    For each word, `starts` and `ends` hold its byte offsets in `data`, and `ids` holds its index in `vocabulary`.
    `hashes` has a 64-bit hash per vocabulary entry. `firsts` holds the index of each text's first word, followed
    by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize a string or binary column, treating nulls as empty."""
        # Append a segment delimiter to each text so that no word or segment spans two texts.
        terminator, separator = (
            pa.scalar(value, pa.large_binary())
            for value in (SEGMENT_DELIMITERS[:1], b"")
        )
        raw, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                texts.cast(pa.large_binary()).fill_null(b""), terminator, separator
            )
        )
        data = np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
        in_word = (data != _BLANK) & (data != _PIECE_END)
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = bounds[::2].copy(), bounds[1::2]
        encoded = (
            to_binary_array(data, np.append(bounds, len(data)))
            .take(np.arange(0, len(bounds), 2))
            .dictionary_encode()
        )
        vocabulary = encoded.dictionary
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets),
            encoded.indices.to_numpy(),
            vocabulary,
            hashes,
        )

    def ends_piece(self) -> np.ndarray:
        """Return a boolean mask marking the last word of each segment."""
        is_segment_end = self.data[self.ends] == _PIECE_END
        # If whitespace precedes a segment delimiter, look up the previous word from the delimiter's position.
        trailing_spaces = np.flatnonzero(
            (self.data[1:] == _PIECE_END) & (self.data[:-1] == _BLANK)
        )
        prev_word_indices = np.searchsorted(self.starts, trailing_spaces) - 1
        is_segment_end[prev_word_indices[prev_word_indices >= 0]] = True
        return is_segment_end
