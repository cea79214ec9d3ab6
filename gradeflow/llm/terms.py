"""Term count features for text quality scoring, vectorized over a batch of texts.

Word counts alone do not capture all-caps text, symbol noise, navigation menus or repetition, so five more
term families are included. None of them depends on the language or on a list of known defects.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradeflow.llm.buffers import flatten_bytes

_WORD_BUCKETS = 512
_BANDS = 16
_NUM_CHAR_CLASSES = 8


class TermFamily(NamedTuple):
    """A group of `size` related terms and their combined `weight` in the feature vector."""

    size: int
    weight: float


# Listed in `count_terms` column order. Words and text length say more about topic than about quality.
TERM_FAMILIES = {
    "hashed words": TermFamily(_WORD_BUCKETS, 0.5),
    "runs of three kinds of characters": TermFamily(_NUM_CHAR_CLASSES**3, 1.0),
    "word lengths": TermFamily(_BANDS, 0.7),
    "distances back to the same word": TermFamily(_BANDS, 0.7),
    "distances back to the same three words": TermFamily(_BANDS, 0.7),
    "text length": TermFamily(_BANDS, 0.3),
}
TERM_COUNT = sum(family.size for family in TERM_FAMILIES.values())

_FIRST_WORD_CHAR_CLASS = 2
_PAIR_HASHES = np.random.default_rng(0).integers(1 << 32, size=1 << 16, dtype=np.uint32)


def _build_char_class_table() -> np.ndarray:
    """Map each byte to a character class. Non-ASCII bytes count as lowercase letters, and unlisted ones as symbols."""
    class_members = [
        b"\n",
        bytes(range(ord(" ") + 1)).replace(b"\n", b""),
        string.ascii_lowercase.encode() + bytes(range(128, 256)),
        string.ascii_uppercase.encode(),
        string.digits.encode(),
        b".,;:'\"-()",
        b"!?",
    ]
    table = np.full(256, len(class_members), np.uint16)
    for char_class, members in enumerate(class_members):
        table[list(members)] = char_class
    return table


_CHAR_CLASS_TABLE = _build_char_class_table()


def _log2_band(values: np.ndarray) -> np.ndarray:
    """Bin values on a log2 scale: band 0 for zero, then one band per power of two."""
    return np.minimum(np.frexp(values)[1], _BANDS - 1)


def _repeat_distances(row_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's distance from its previous occurrence in the same text, or 0 if there is none."""
    keys = row_ids << 32 | hashes
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys), np.int64)
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)
    return distances


def _pair_hashes(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Hash adjacent byte pairs, giving the contribution of each byte after the first to its word's hash."""
    word_bytes = data.astype(np.uint16) * in_word
    return _PAIR_HASHES[word_bytes[:-1] << 8 | word_bytes[1:]] * in_word[1:]


def _trigram_hashes(word_hashes: np.ndarray) -> np.ndarray:
    return word_hashes[:-2] * 961 + word_hashes[1:-1] * 31 + word_hashes[2:]


def _char_class_trigrams(char_classes: np.ndarray) -> np.ndarray:
    return (
        char_classes[:-2] * _NUM_CHAR_CLASSES + char_classes[1:-1]
    ) * _NUM_CHAR_CLASSES + char_classes[2:]


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return a term count matrix with one row per text. Texts are not truncated, and nulls are treated as empty."""
    data, offsets = flatten_bytes(texts)
    # Insert two newlines at every text boundary so that no term spans adjacent texts.
    data = np.insert(data, np.repeat(offsets, 2), ord("\n"))
    byte_rows = np.repeat(np.arange(len(texts)), np.diff(offsets) + 2)
    char_classes = _CHAR_CLASS_TABLE[data]
    in_word = char_classes >= _FIRST_WORD_CHAR_CLASS
    before_word, word_ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    )
    pair_hashes = _pair_hashes(data, in_word)
    word_hashes = np.add.reduceat(pair_hashes, before_word, dtype=np.uint32)
    word_rows = byte_rows[before_word]
    in_same_text = word_rows[:-2] == word_rows[2:]
    trigrams = _trigram_hashes(word_hashes)[in_same_text]
    trigram_rows = word_rows[2:][in_same_text]
    families = [
        (word_rows, word_hashes % _WORD_BUCKETS),
        (byte_rows, _char_class_trigrams(char_classes)),
        (word_rows, np.minimum(word_ends - before_word, _BANDS) - 1),
        (word_rows, _log2_band(_repeat_distances(word_rows, word_hashes))),
        (trigram_rows, _log2_band(_repeat_distances(trigram_rows, trigrams))),
        (
            np.arange(len(texts)),
            _log2_band(np.bincount(word_rows, minlength=len(texts))),
        ),
    ]
    counts = [
        np.bincount(rows * size + terms, minlength=len(texts) * size).reshape(-1, size)
        for (rows, terms), (size, _) in zip(
            families, TERM_FAMILIES.values(), strict=True
        )
    ]
    return np.hstack(counts, dtype=np.float32)


class _LastSeenIndex:
    """Tracks the last position of each hash among the `count` hashes read so far from one text."""

    def __init__(self):
        self.count = 0
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int64)

    def read(self, hashes: np.ndarray) -> np.ndarray:
        """Index the next hashes and return each one's distance from its previous occurrence, or 0 if there is none."""
        distances = _repeat_distances(np.zeros(len(hashes), np.int64), hashes)
        distinct, first_indices = np.unique(hashes, return_index=True)
        last_positions = (
            self.count + len(hashes) - 1 - np.unique(hashes[::-1], return_index=True)[1]
        )
        slots = np.searchsorted(self._hashes, distinct)
        seen = np.searchsorted(self._hashes, distinct, side="right") > slots
        distances[first_indices[seen]] = (
            self.count + first_indices[seen] - self._places[slots[seen]]
        )
        self._places[slots[seen]] = last_positions[seen]
        self._hashes = np.insert(self._hashes, slots[~seen], distinct[~seen])
        self._places = np.insert(self._places, slots[~seen], last_positions[~seen])
        self.count += len(hashes)
        return distances


def count_terms_chunked(text: np.ndarray, chunk_bytes: int) -> np.ndarray:
    """Compute `count_terms` for the bytes of one text, processing `chunk_bytes` at a time to limit memory use."""
    data = np.pad(text, 2, constant_values=ord("\n"))
    counts = [np.zeros(size, np.int64) for size, _ in TERM_FAMILIES.values()]
    word_index = _LastSeenIndex()
    trigram_index = _LastSeenIndex()
    # State carried across chunks: the hash and length of a partial word, and the last word hashes for trigrams.
    carry = np.zeros((2, 1), np.int64)
    recent_hashes = np.empty(0, np.uint32)
    for start in range(0, len(data) - 2, chunk_bytes):
        chunk = data[start : start + chunk_bytes + 2]
        char_classes = _CHAR_CLASS_TABLE[chunk]
        in_word = char_classes >= _FIRST_WORD_CHAR_CLASS
        prefix_sums = carry + np.cumsum(
            [_pair_hashes(chunk, in_word)[:-1], in_word[1:-1]], axis=1, dtype=np.int64
        )
        word_ends = np.flatnonzero(in_word[1:-1] & ~in_word[2:])
        sums = np.diff(prefix_sums[:, np.append(word_ends, -1)], prepend=0)
        word_hashes = sums[0, :-1].astype(np.uint32)
        word_lengths = sums[1, :-1]
        carry = sums[:, -1:]
        recent_hashes = np.append(recent_hashes[-2:], word_hashes)
        families = [
            word_hashes % _WORD_BUCKETS,
            _char_class_trigrams(char_classes),
            np.minimum(word_lengths, _BANDS) - 1,
            _log2_band(word_index.read(word_hashes)),
            _log2_band(trigram_index.read(_trigram_hashes(recent_hashes))),
        ]
        for family_counts, terms in zip(counts[:-1], families, strict=True):
            family_counts += np.bincount(terms, minlength=len(family_counts))
    counts[-1][_log2_band(word_index.count)] = 1
    return np.hstack(counts, dtype=np.float32)[None]
