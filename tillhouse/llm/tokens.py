"""Tokenize text inside a Spark task."""

from __future__ import annotations

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    to_binary_array,
    is_space,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)

# Token ids are passed between Spark and Python as binary values of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHED_WORDS = 750_000
_WORDS_PER_CALL = 256


class Encoder:
    """Encode text with a ``tokenizers`` file, adding no special tokens except a final ``end_id``.

    The file is read on the driver and serialized with the tasks. A byte-level BPE never merges
    across word boundaries, so for such tokenizers, texts are split into words and each distinct
    word is encoded once per task and cached. This yields the same ids several times faster.
    """

    def __init__(self, tokenizer_file: str | os.PathLike, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _splits_on_word_boundaries(json.loads(self._definition))
        self._tokenizer: Tokenizer | None = None
        self.end_id = end_id

    def highest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._tokenizer is None:
            self._load()
        if self._by_word:
            ids, offsets = self._encode_by_word(*to_utf8_buffer(texts))
        else:
            ids, counts = self._encode_each(texts.fill_null("").to_pylist())
            offsets = lengths_to_offsets(counts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _load(self) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Each task gets a single core.
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids, self._offsets = np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = (encode([text], add_special_tokens=False)[0].ids for text in texts)
        id_arrays = [np.array(ids, TOKEN_ID_DTYPE) for ids in id_lists]
        counts = np.array([len(ids) for ids in id_arrays], np.int64)
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *id_arrays]), counts

    def _encode_by_word(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_word_end(data)[:-1] & is_space(data)[1:]
        is_boundary[1:-2] |= _is_clause_end(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        slots = self._slots_of(words.dictionary)
        starts = self._offsets[slots]
        counts = self._offsets[slots + 1] - self._offsets[slots]
        word_indices = words.indices.to_numpy()
        starts = starts[word_indices]
        counts = counts[word_indices]
        return (
            self._ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[boundaries.searchsorted(offsets)],
        )

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct word, encoding and caching any misses."""
        if len(self._slots) > _CACHED_WORDS:
            self._forget()
        word_bytes = words.to_numpy(zero_copy_only=False)
        get_slot = self._slots.get
        slots = np.array([get_slot(word, -1) for word in word_bytes], np.int64)
        data, offsets = to_utf8_buffer(words)
        # Interior words are safe to concatenate; those at the start or end of a text may not be.
        is_interior = is_space(data[offsets[:-1]]) & _is_word_end(data)[offsets[1:] - 1]

        misses = np.flatnonzero((slots < 0) & is_interior)
        joined_words = [
            b"".join(group).decode()
            for group in batched(word_bytes[misses], _WORDS_PER_CALL)
        ]
        ids, _ = self._encode_each(joined_words)
        ends = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
            lengths_to_offsets(np.diff(offsets)[misses])
        )
        slots[misses] = self._remember(word_bytes[misses], ids, np.diff(ends))

        misses = np.flatnonzero(slots < 0)
        ids, counts = self._encode_each([word.decode() for word in word_bytes[misses]])
        slots[misses] = self._remember(word_bytes[misses], ids, counts)
        return slots

    def _remember(
        self, words: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        slots = len(self._slots) + np.arange(len(words))
        self._slots.update(zip(words, slots.tolist()))
        self._offsets = np.concatenate(
            [self._offsets, len(self._ids) + np.cumsum(counts)]
        )
        self._ids = np.concatenate([self._ids, ids])
        return slots


def _is_word_end(data: np.ndarray) -> np.ndarray:
    """Flag bytes that are guaranteed not to end an ASCII or Unicode whitespace character."""
    is_non_space = data > 0x20
    is_non_space[1:] &= (data[:-1] != 0xC2) | (data[1:] > 0xA0)
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    return is_non_space


def _is_clause_end(data: np.ndarray) -> np.ndarray:
    """Flag bytes of ``data[1:-1]`` that are a comma or period between an ASCII letter and whitespace."""
    prev_lower, current = data[:-2] | 0x20, data[1:-1]
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return (
        follows_letter
        & ((current == ord(",")) | (current == ord(".")))
        & is_space(data[2:])
    )


def _splits_on_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            all("!" <= char <= "~" and char not in ".," for char in token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config.get("added_tokens", [])
        )
    )
