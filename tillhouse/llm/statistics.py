"""Whole-text statistics used by the quality rules and the quality classifier.

Words are delimited by ASCII whitespace and lines by line feeds. A null text is treated as empty,
so all of its counts are 0.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    mix64,
    split_words,
    iter_text_chunks,
    to_utf8_buffer,
    hash_windows,
)

REPEAT_WINDOW = 8

# The bytes in each character class. In UTF-8, a byte >= 0xC0 starts a non-ASCII character.
_CHARACTER_CLASSES = {
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".",
    "n_commas": b",;:",
    "n_exclamations": b"!?",
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
_SPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_distinct_words",
    "n_top_word",
    "n_doubled_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
)


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with ``COUNT_COLUMNS``, in one pass without a shuffle."""

    def compute_batch_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            passthrough = {
                name: chunk[name] for name in chunk.column_names if name != "text"
            }
            counts = compute_text_counts(chunk["text"])
            yield pa.record_batch(
                {**passthrough, **{name: counts[name] for name in COUNT_COLUMNS}}
            )

    placeholders = {name: lit(0).cast("bigint") for name in COUNT_COLUMNS}
    return df.mapInArrow(
        compute_batch_counts,
        df.drop("text").withColumns(placeholders).schema.toNullable(),
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text.

    In addition to character class, word and non-blank line counts, these include:

    * ``word_chars``: code points in words;
    * ``n_top_word``: occurrences of the most frequent word;
    * ``n_doubled_words``: words equal to the previous word;
    * ``n_repeat_words``: words in an 8-gram that occurs more than once in the text;
    * ``n_dup_lines``: lines that duplicate an earlier line;
    * ``n_sentence_lines``: lines that end with terminal punctuation.
    """
    data, offsets = to_utf8_buffer(texts)
    words = split_words(data, offsets)
    return {
        **_count_characters(data, offsets),
        **_count_words(words),
        **_count_lines(texts),
    }


def _count_characters(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    bin_indices = get_parent_indices(np.diff(offsets)) * 256 + data
    histogram = np.bincount(bin_indices, minlength=(len(offsets) - 1) * 256).reshape(
        -1, 256
    )
    counts = {
        name: histogram[:, list(class_bytes)].sum(axis=1)
        for name, class_bytes in _CHARACTER_CLASSES.items()
    }
    excluded_bytes = histogram[:, list(_SPACE_AND_CONTINUATION_BYTES)].sum(axis=1)
    return {**counts, "word_chars": np.diff(offsets) - excluded_bytes}


def _count_words(words: TokenizedTexts) -> dict[str, np.ndarray]:
    num_texts = len(words.counts)
    text_indices = get_parent_indices(words.counts)
    text_word_keys = text_indices << 32 | words.ids
    run_offsets = find_run_offsets(np.sort(text_word_keys))
    top_word_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(top_word_counts, text_indices[run_offsets[:-1]], np.diff(run_offsets))
    is_doubled = text_word_keys[1:] == text_word_keys[:-1]

    starts = concat_ranges(
        lengths_to_offsets(words.counts)[:-1],
        np.maximum(words.counts - REPEAT_WINDOW + 1, 0),
    )
    ngram_hashes = hash_windows(mix64(text_word_keys), REPEAT_WINDOW)[starts]
    ngram_ids = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(
            text_indices[run_offsets[:-1]], minlength=num_texts
        ),
        "n_top_word": top_word_counts,
        "n_doubled_words": np.bincount(
            text_indices[1:][is_doubled], minlength=num_texts
        ),
        "n_repeat_words": np.bincount(text_indices[is_repeated], minlength=num_texts),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines), -1)
    is_nonblank = pc.binary_length(last_chars).to_numpy() > 0
    ends_sentence = pc.is_in(last_chars, pa.array(list('.!?"”»。'))).to_numpy(
        zero_copy_only=False
    )
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    distinct_keys = np.unique(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[is_nonblank]
    )
    line_counts = np.bincount(text_indices[is_nonblank], minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(distinct_keys >> 32, minlength=len(texts)),
        "n_sentence_lines": np.bincount(
            text_indices[ends_sentence], minlength=len(texts)
        ),
    }
