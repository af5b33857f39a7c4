"""Tests for line deduplication against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import count
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    get_texts_by_id,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.llm.line_dedup import _HASH_BITS, deduplicate_lines, drop_duplicate_lines


def brute_force_line_dedup(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen = []
    for doc_id, text in get_texts_by_id(rows).items():
        lines, removed = [] if text is None else text.split("\n"), []
        for line_no, words in enumerate(set(tokenize_words(line)) for line in lines):
            if words and any(
                len(words & prev) * denominator >= len(words | prev) * numerator
                for prev in seen
            ):
                removed.append(line_no)
            seen.append(words)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, None if text is None else deduped_text, len(lines), removed


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_removes_only_lines_matching_an_earlier_line(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rng = Random(7)
    templates = [generate_text(n, n, 40).split() for n in (1, 2, 4, 5, 9, 10, 20)]
    templates += [generate_text(n, n).split() for n in (12, 12, 12, 12, 45, 400)]

    def make_variant():
        drop_rate = rng.choice([0.02, 0.1, 0.25])
        words = [word for word in rng.choice(templates) if rng.random() > drop_rate]
        return " ".join(
            words + generate_text(rng.random(), rng.randrange(3), 90).split()
        )

    rows = [
        (n * 5 - 99, "\n".join(make_variant() for _ in range(n % 12)))
        for n in range(400)
    ]
    result = deduplicate_lines(create_documents_df(spark, rows), threshold).orderBy(
        "doc_id"
    )
    assert collect_rows(result) == list(brute_force_line_dedup(rows, threshold))


def test_large_near_duplicate_group_keeps_only_first_line(spark):
    template = " ".join(generate_text(0, 28).split())
    rows = [(doc_id, f"{template} v{doc_id}\nown{doc_id}") for doc_id in range(3000)]
    result = deduplicate_lines(create_documents_df(spark, rows)).orderBy("doc_id")
    assert collect_rows(result, "removed_lines") == [([],)] + [([0],)] * 2999


def test_handles_edge_cases_threshold_ties_and_long_lines(spark):
    long_line = " ".join(f"w{i}" for i in range(20_000))
    rows = [
        *make_edge_case_rows(),
        (80, long_line),
        (81, f"\n{long_line} more\n \nend"),
    ]
    rows += [(90, "p q r s t\nt s\tr q\np q r")]
    result = deduplicate_lines(create_documents_df(spark, rows)).orderBy("doc_id")
    assert collect_rows(result) == list(brute_force_line_dedup(rows, 0.8))


def find_hash_collision():
    word_by_hash = {}
    for word in (f"w{i}" for i in count()):
        first_word = word_by_hash.setdefault(
            xxh64_intdigest(word.encode(), seed=42) >> 64 - _HASH_BITS, word
        )
        if first_word != word:
            return first_word, word


def test_hash_collisions_cause_no_false_matches_or_self_matches(spark):
    word_a, word_b = find_hash_collision()
    rows = [
        (1, f"{word_a} {word_b} x y z"),
        (2, f"z y x {word_b} {word_a}"),
        (3, word_a),
        (4, word_b),
    ]
    rows += [(doc_id, "x y z p q r s t u v") for doc_id in range(5, 30)]
    result = deduplicate_lines(create_documents_df(spark, rows)).orderBy("doc_id")
    assert collect_rows(result) == list(brute_force_line_dedup(rows, 0.8))


def test_pairs_at_threshold_match_for_every_line_length(spark):
    rows = []
    for size in range(2, 140):
        for extra_dropped in (0, 1):
            words = [f"s{size}-{extra_dropped}-{i}" for i in range(size)]
            subset = words[size // 5 + extra_dropped :]
            rows.append((len(rows), " ".join(words) + "\n" + " ".join(subset)))
    result = deduplicate_lines(create_documents_df(spark, rows)).orderBy("doc_id")
    assert collect_rows(result, "removed_lines") == [([1],), ([],)] * 138


def test_filter_drops_emptied_documents_and_preserves_columns(spark):
    rows = [(1, "a b\nc"), (2, "b a\n"), (3, "c\nd"), (4, None), (5, " ")]
    documents = with_conflicting_columns(
        create_documents_df(spark, rows), "row own lines line_no emptied removed_lines"
    )
    deduped_df = drop_duplicate_lines(documents)
    assert deduped_df.columns == documents.columns
    expected = [(1, "a b\nc"), (3, "d"), (4, None), (5, " ")]
    assert_same_rows(deduped_df, [(*row, None, None, *["own"] * 7) for row in expected])


def test_empty_input_returns_empty_result(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).isEmpty()
