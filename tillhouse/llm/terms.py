"""Extract and count terms in texts: lowercased words and their stems.

A word is a run of letters, marks and digits. Its stem is its first four characters plus a hyphen,
which lets unseen inflections match in any language. Repeats of a stem within a text are counted as
a separate term with two hyphens, since repetition may be predictive when one occurrence is not.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    split_words,
    to_utf8_buffer,
)
from tillhouse.llm.block_max import Postings

STEM_LENGTH = 4

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def count_all_terms(texts: pa.Array) -> tuple[Postings, pa.Array]:
    """Return the term frequencies of each text, and the vocabulary that maps term ids to terms."""
    words, word_ids, terms = _tokenize(texts)
    encoded = terms.dictionary_encode()
    vocabulary = encoded.dictionary
    return (
        _build_postings(words, word_ids, encoded.indices.to_numpy(), vocabulary),
        vocabulary,
    )


def count_known_terms(texts: pa.Array, vocabulary: pa.Array) -> Postings:
    """Return the term frequencies of each text, restricted to terms in ``vocabulary``."""
    words, word_ids, terms = _tokenize(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    return _build_postings(
        words, word_ids[term_ids >= 0], term_ids[term_ids >= 0], vocabulary
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, pa.Array]:
    """Split texts on ASCII punctuation and whitespace, and list each distinct token's terms."""
    data, offsets = to_utf8_buffer(texts)
    words = split_words(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    )
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    parts = pc.split_pattern_regex(lowercased, r"[^\pL\pM\pN]+")
    word_terms = parts.flatten()
    word_ids = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(word_terms).to_numpy()
    is_nonempty = lengths > 0
    has_stem = lengths >= STEM_LENGTH
    stems = pc.utf8_slice_codeunits(word_terms.filter(has_stem), 0, STEM_LENGTH)
    stem_terms = (
        pc.binary_join_element_wise(stems, suffix, "") for suffix in ("-", "--")
    )
    terms = pa.concat_arrays([word_terms.filter(is_nonempty), *stem_terms])
    return (
        words,
        np.concatenate([word_ids[is_nonempty], word_ids[has_stem], word_ids[has_stem]]),
        terms,
    )


def _build_postings(
    words: TokenizedTexts,
    word_ids: np.ndarray,
    term_ids: np.ndarray,
    vocabulary: pa.Array,
) -> Postings:
    terms_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    term_ids_by_word = term_ids[np.argsort(word_ids, kind="stable")]
    lengths = terms_per_word[words.ids]
    terms = term_ids_by_word[
        concat_ranges(lengths_to_offsets(terms_per_word)[words.ids], lengths)
    ]
    text_term_keys = np.sort(
        np.repeat(get_parent_indices(words.counts), lengths) << 32 | terms
    )
    run_offsets = find_run_offsets(text_term_keys)
    rows, terms = np.divmod(text_term_keys[run_offsets[:-1]], 1 << 32)
    counts = (
        np.diff(run_offsets)
        - pc.ends_with(vocabulary, "--").to_numpy(zero_copy_only=False)[terms]
    )
    return Postings(rows[counts > 0], terms[counts > 0], counts[counts > 0])
