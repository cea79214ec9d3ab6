"""Tokenize text inside Spark tasks using a `tokenizers` vocabulary."""

import itertools
import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gradeflow.llm.buffers import to_binary_array, flatten_bytes, slices_by_size

# Each worker caches token ids for the first words it sees, up to this many bytes of word text.
MAX_CACHE_BYTES = 2 << 20

_TEXT_BATCH_BYTES = 2 << 20
# The tokenizer is fastest on strings of a few words.
_WORDS_PER_STRING = 16

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether a tokenizer is a lossless byte-level BPE with the standard pre-tokenization regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    extras = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    extras += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    extras += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    kind = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        model.get("type"),
    )
    return (
        kind == ("ByteLevel", True, "BPE")
        and not any(extras)
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
    )


class _WordSplitter:
    """Finds word boundaries that no token of a plain byte-level tokenizer can span, regardless of context."""

    def __init__(self, added_tokens: list[bytes]):
        is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        is_visible = np.arange(256) > ord(" ")
        is_visible[[*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]] = (
            False
        )
        is_separator = np.isin(
            np.arange(256), list(set(b" \n") - set(b"".join(added_tokens)))
        )
        # Lookup tables indexed by byte pair: whether a word begins or ends with the pair's first byte.
        self._begins = np.outer(is_separator, is_visible).ravel()
        self._ends = np.outer(is_letter, ~is_letter & (np.arange(256) < 128)).ravel()
        for token in added_tokens:
            self._ends[
                [first << 8 | second for first, second in itertools.pairwise(token)]
            ] = False

    def word_limits(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the word boundaries in a buffer of concatenated texts."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(byte_pairs)] = self._begins[byte_pairs]
        # Ignore byte pairs that span two texts.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= self._ends[byte_pairs]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def string_limits(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Return offsets that group unrelated words into short strings without changing how each is tokenized."""
        starts = word_offsets[:-1]
        first_pairs = data[starts].astype(np.uint16) << 8 | data.take(
            starts + 1, mode="clip"
        )
        can_append = self._begins[first_pairs] & (np.diff(word_offsets) > 1)
        can_append[::_WORDS_PER_STRING] = False
        return np.append(starts[~can_append], word_offsets[-1])


class TextEncoder:
    """Encodes each text as token ids, without adding special tokens, and appends `end_id`.

    Most words in a corpus are repeats. For a byte-level BPE, texts are therefore split at boundaries that no
    token can span, and only words missing from the worker's cache are tokenized. The result is identical to
    tokenizing the whole text. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._cutter = (
            _WordSplitter(list(self._added.values()))
            if _is_plain_byte_level(config)
            else None
        )
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._end_id = end_id

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """The length in bytes of each byte-level token, indexed by token id."""
        id_to_token = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        } | self._added
        return np.array(
            [
                len(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )

    @cached_property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        return np.dtype(
            "<u2" if max(self._end_id + 1, len(self._token_sizes)) <= 1 << 16 else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n texts and their n + 1 offsets. Null texts are treated as empty."""
        data, offsets = flatten_bytes(texts)
        ids, id_offsets = (
            self._encode_by_word(data, offsets)
            if self._cutter
            else self._encode_strings(data, offsets)
        )
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(offsets)
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the `text` column in size-bounded slices, yielding each slice with its token ids and offsets."""
        for batch in batches:
            for row_slice in slices_by_size(
                batch["text"], _TEXT_BATCH_BYTES, batch.num_rows
            ):
                yield batch[row_slice], *self.encode(batch["text"][row_slice])
            pa.default_memory_pool().release_unused()

    def _encode_strings(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        content, ids, id_offsets = data.tobytes(), [], [0]
        for start, stop in itertools.pairwise(offsets.tolist()):
            text = content[start:stop].decode()
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
            id_offsets.append(len(ids))
        return np.array(ids, self.id_type), np.array(id_offsets)

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        word_offsets = self._cutter.word_limits(data, offsets)
        n_cached = len(self._known_words)
        # Dictionary encoding assigns indices in order of first appearance, so cached words keep their indices.
        words = pa.concat_arrays(
            [self._known_words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._known_ids, self._encode_new(words.dictionary[n_cached:])]
        )
        n_to_cache = np.searchsorted(
            flatten_bytes(words.dictionary)[1][1:], MAX_CACHE_BYTES
        )
        self._known_words, self._known_ids = (
            words.dictionary[:n_to_cache],
            ids_by_word[:n_to_cache],
        )
        id_bytes, byte_offsets = flatten_bytes(
            ids_by_word.take(words.indices[n_cached:])
        )
        return (
            id_bytes.view(self.id_type),
            byte_offsets[np.searchsorted(word_offsets, offsets)]
            // self.id_type.itemsize,
        )

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words are encoded in groups, then separated by byte length."""
        data, offsets = flatten_bytes(words)
        ids, _ = self._encode_strings(data, self._cutter.string_limits(data, offsets))
        return to_binary_array(
            ids,
            np.searchsorted(np.cumsum(self._token_sizes[ids]), offsets, side="right"),
        )
