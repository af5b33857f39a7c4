"""Line-level deduplication using an exact set-similarity join that runs in the JVM.

Each line is treated as a set of words, compared exactly. A line is removed if its Jaccard
similarity with any earlier line in the corpus, ordered by doc_id and line number, meets the
threshold. The join is PPJoin (Xiao et al., 2008):

1. Sort each line's words by ascending frequency, and deduplicate lines with the same words.
2. Index and join only the prefixes, since two similar sets must share a prefix word. The length
   and positional filters partition each posting list into bands and, together with a parity
   bitmap (Sandes et al., 2020), prune pairs inside the join. The first pass only identifies
   candidates: lines that have a possible match.
3. Verify candidates on their actual words. Each is first compared with the first and the previous
   line in its posting lists, which resolves a group of near duplicates in linear time. The
   remaining candidates are compared with all their possible matches.

Edge cases: lines with no words are always kept, as are null and empty texts. Rows with a null id
are dropped, and for duplicate ids the greatest text is used. Lines may be of any length. Empty
input produces empty output. Other columns pass through regardless of their names.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    greatest,
    inline_outer,
    isnull,
    lag,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.frames import KeySalter, deduplicate_by_key, workspace
from tillhouse.scratch import materialize
from tillhouse.session import configured

SIMILARITY_THRESHOLD = 0.8

# Hash buckets for word counts. Any fixed token order is correct; rarest-first makes the join fast.
_FREQUENCY_BUCKETS = 1 << 18
# A token is an int: a signed frequency level in the high bits, then this many bits of word hash.
_HASH_BITS = 26
# Narrower overlap bands shorten the posting lists but replicate more postings.
_BANDS_PER_DOUBLING = 1.5
# Fraction of lines sampled to detect hot posting lists. Affects load balancing, never results.
_SAMPLE_FRACTION = 0.02
_SPARK_CONF = {
    # The frequency table is an uncorrelated subquery, which is safe to use inside a lambda.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Size the codegen aggregate hash map to fit all buckets.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(
        _FREQUENCY_BUCKETS.bit_length()
    ),
}
# Sizes times the threshold's terms stay below 2**53, so the filters need no overflow checks.
_ANSI_DISABLED_CONF = {"spark.sql.ansi.enabled": "false"}
_LINE_KEY = ["doc_id", "line_no"]
_POSTING_COLUMNS = [*_LINE_KEY, "size", "rest", "parity_a", "parity_b"]
_OTHER_IS_EARLIER = "(other.doc_id, other.line_no) < (one.doc_id, one.line_no)"


def deduplicate_lines(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return doc_id, the deduplicated text, the original n_lines and 0-based ``removed_lines``."""
    return _remove_duplicate_lines(documents, threshold).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def drop_duplicate_lines(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove duplicate lines from ``documents``, dropping documents that lose all their words."""
    deduplicated = _remove_duplicate_lines(documents, threshold).filter("NOT emptied")
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(documents: DataFrame, threshold: float) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    documents = deduplicate_by_key(documents, "doc_id", "text")
    spark = documents.sparkSession
    with workspace(spark) as persist_result, configured(spark, _ANSI_DISABLED_CONF):
        ratio = Fraction(threshold).limit_denominator(10**6)
        kept_lines = persist_result(
            _find_lines_to_keep(documents.select("doc_id", "text"), ratio)
        )

    df = documents.select("doc_id", struct("*").alias("row"))
    df = df.join(kept_lines.hint("shuffle_hash"), "doc_id", "left")
    df = df.withColumn("lines", split("row.text", "\n"))
    line_numbers = sequence(lit(0), F.size("lines") - 1)
    duplicate_or_blank = array_except(line_numbers, coalesce("own", array()))
    removed = F.filter(
        duplicate_or_blank, lambda line_no: col("lines")[line_no].rlike(r"\S")
    )
    df = df.withColumn("removed_lines", coalesce(removed, array()))
    remaining = transform(
        array_except(line_numbers, "removed_lines"),
        lambda line_no: col("lines")[line_no],
    )
    return df.select(
        "doc_id",
        "row",
        array_join(remaining, "\n").alias("text"),
        zeroifnull(array_size("lines")).cast("bigint").alias("n_lines"),
        "removed_lines",
        (isnull("own") & col("row.text").rlike(r"\S").eqNullSafe(True)).alias(
            "emptied"
        ),
    )


def _find_lines_to_keep(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return doc_id and ``own``, the numbers of the non-blank lines that match no earlier line."""
    with configured(texts.sparkSession, _SPARK_CONF):
        sets = materialize(
            _build_distinct_token_sets(
                texts, _estimate_frequency_levels(texts), threshold
            )
        )
    sample_counts = (
        _postings(sets.sample(_SAMPLE_FRACTION, seed=0)).groupBy("token").count()
    )
    salter = KeySalter.from_counts(
        sample_counts.withColumn("count", col("count") / _SAMPLE_FRACTION), "token"
    )
    candidates = materialize(
        _find_candidate_postings(_postings(sets), salter, threshold)
    )
    line_texts = materialize(_lookup_line_texts(candidates, texts))

    predecessor_pairs = _pair_with_predecessors(candidates, salter, threshold)
    known_dups = materialize(_verify_pairs(predecessor_pairs, line_texts, threshold))
    other_dups = _verify_pairs(
        _find_remaining_pairs(candidates, known_dups, salter, threshold),
        line_texts,
        threshold,
    )
    dups = (
        known_dups.unionByName(other_dups)
        .withColumn("later", col("line_no"))
        .drop("line_no")
    )
    by_doc = (
        sets.select(*_LINE_KEY)
        .unionByName(dups, allowMissingColumns=True)
        .groupBy("doc_id")
    )
    kept_lines = array_except(collect_list("line_no"), collect_set("later"))
    return by_doc.agg(kept_lines.alias("own")).filter("size(own) > 0")


def _normalize_whitespace(text: Column) -> Column:
    """Replace each ASCII whitespace character other than a line feed with a space."""
    whitespace = "\t\v\f\r"
    # Most texts contain none of these, and checking is far cheaper than replacing.
    has_match = reduce(or_, map(text.contains, whitespace))
    return when(has_match, regexp_replace(text, f"[{whitespace}]", " ")).otherwise(text)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = split(_normalize_whitespace(col("text")), "\n")
    return texts.select("doc_id", posexplode_outer(lines).alias("line_no", "line"))


def _estimate_frequency_levels(texts: DataFrame) -> Column:
    """Return an array of each bucket's mean-centered log count, shifted to a token's high bits."""
    cap = (1 << 31 - _HASH_BITS) - 1
    level = f"shiftleft(int(greatest(least(cell % 256 - mean, {cap}), -{cap})), {_HASH_BITS})"
    words = _explode_lines(texts).select(
        explode_outer(split("line", " ")).alias("word")
    )
    bucket = xxhash64("word").bitwiseAND(_FREQUENCY_BUCKETS - 1).alias("id")
    counts = words.groupBy(bucket).count()
    levels_df = (
        texts.sparkSession.range(_FREQUENCY_BUCKETS)
        .join(counts, "id", "left")
        .selectExpr("id", "count", "bigint(2 * log2(coalesce(count, 1))) AS log")
        .selectExpr(
            "sort_array(collect_list(id * 256 + log)) AS cells",
            "coalesce(sum(count * log) div sum(count), 0) AS mean",
        )
        .selectExpr(f"transform(cells, cell -> {level}) AS levels")
    )
    return materialize(levels_df).scalar()


def _build_distinct_token_sets(
    texts: DataFrame, levels: Column, threshold: Fraction
) -> DataFrame:
    """Return the first line per list of distinct words, with its size, parity bitmaps and prefix.

    Tokens sort rarest first. If two words in a line hash to the same token, it is listed twice, so
    sizes and positions stay correct and a collision only adds pairs to verify. The rarer half of
    the tokens is negative, and each half has its own parity bitmap.
    """

    def to_token(word_hash: Column) -> Column:
        hash_bits = shiftrightunsigned(word_hash, 64 - _HASH_BITS).cast("int")
        # Coalesce makes the elements non-nullable, so Spark sorts the array without boxing.
        return coalesce(
            levels[word_hash.bitwiseAND(_FREQUENCY_BUCKETS - 1)].bitwiseOR(hash_bits),
            lit(0),
        )

    def compute_parity(tokens_col: str) -> Column:
        # shiftleft uses only the low six bits of the shift amount.
        return expr(
            f"aggregate({tokens_col}, 0L, (bits, t) -> bits ^ shiftleft(1L, t))"
        )

    hashes = array_distinct(transform(split("line", " "), lambda word: xxhash64(word)))
    size = F.size("hashes").cast("bigint")
    slack = floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    prefix = F.slice(concat("rare", "common"), 1, slack + 1)
    return (
        _explode_lines(texts)
        .withColumn("hashes", array_remove(hashes, xxhash64(lit(""))))
        .withColumn(
            "marked", sort_array(concat(transform("hashes", to_token), lit([0])))
        )
        .withColumn("half", array_position("marked", 0).cast("int"))
        .selectExpr("*", "slice(marked, 1, half - 1) AS rare")
        .selectExpr("*", "slice(marked, half + 1, size(marked)) AS common")
        .select(
            xxhash64("hashes").alias("digest"),
            size.alias("size"),
            compute_parity("rare").alias("parity_a"),
            compute_parity("common").alias("parity_b"),
            struct(*_LINE_KEY, prefix.alias("prefix")).alias("line"),
        )
        .groupBy("digest", "size", "parity_a", "parity_b")
        .agg(F.min("line").alias("line"))
        .select("line.*", "size", "parity_a", "parity_b")
        .filter("size(prefix) > 0")
    )


def _postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix token, with ``rest``, the token count from that position on."""
    exploded = sets.select("*", posexplode("prefix").alias("position", "token"))
    return exploded.withColumn("rest", col("size") - col("position")).select(
        "token", *_POSTING_COLUMNS
    )


def _passes_candidate_filters(threshold: Fraction) -> Column:
    """Build the parity, length and positional filters for two postings, ``one`` and ``other``.

    The postings are assumed to be for the first token that their lines share.
    """
    num = threshold.numerator
    denom = threshold.denominator
    size_sum = "(one.size + other.size)"
    hamming = "bit_count(one.parity_a ^ other.parity_a) + bit_count(one.parity_b ^ other.parity_b)"
    parity_ok = f"({hamming}) * {denom + num}L <= {size_sum} * {denom - num}"
    length_ok = f"least(one.size, other.size) * {denom} >= greatest(one.size, other.size) * {num}"
    position_ok = f"least(one.rest, other.rest) * {denom + num} >= {size_sum} * {num}"
    return expr(f"{parity_ok} AND {length_ok} AND {position_ok}")


def _assign_overlap_bands(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Replace each token with one ``list`` join key per overlap band its posting can match in.

    The overlap required of two lines is at least ``threshold`` times either size and at most either
    ``rest``. Postings that pass the filters therefore share that overlap's band, while most other
    pairs are never joined.
    """

    def to_band(overlap: Column) -> Column:
        return (log2(greatest(overlap, lit(1))) * _BANDS_PER_DOUBLING).cast("int")

    min_overlap = expr(f"size * {threshold.numerator} div {threshold.denominator}")
    banded = postings.withColumn(
        "band", explode(sequence(to_band(min_overlap), to_band(col("rest"))))
    )
    return banded.selectExpr(
        "shiftleft(bigint(token), 8) + band AS list", *_POSTING_COLUMNS
    )


def _find_candidate_postings(
    postings: DataFrame, salter: KeySalter, threshold: Fraction
) -> DataFrame:
    """Return postings that pass the filters with another line, plus all postings of hot tokens."""
    with_salts = salter.marked(postings)
    unsalted = _assign_overlap_bands(with_salts.filter("salts = 1"), threshold)
    join_condition = expr(
        "one.list = other.list AND (one.doc_id != other.doc_id OR one.line_no != other.line_no)"
    )
    matched = unsalted.alias("one").join(
        unsalted.alias("other"),
        _passes_candidate_filters(threshold) & join_condition,
        "left_semi",
    )
    matched = matched.selectExpr(
        "int(shiftright(list, 8)) AS token", *_POSTING_COLUMNS
    ).distinct()
    return matched.unionByName(with_salts.filter("salts > 1").drop("salts"))


def _lookup_line_texts(postings: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the whitespace-normalized text of each ``line`` referenced by ``postings``."""
    line_numbers = postings.groupBy("doc_id").agg(
        collect_set("line_no").alias("wanted")
    )
    lines = texts.join(line_numbers.hint("shuffle_hash"), "doc_id")
    lines = lines.withColumn("lines", split("text", "\n"))
    # Referencing ``lines`` twice stops the optimizer from re-splitting the text for every line.
    lookup = "transform(slice(wanted, 1, size(lines)), n -> struct(n AS line_no, lines[n] AS line))"
    lines = lines.select("doc_id", inline_outer(expr(lookup)))
    return lines.withColumn("line", _normalize_whitespace(col("line")))


def _pair_with_predecessors(
    postings: DataFrame, salter: KeySalter, threshold: Fraction
) -> DataFrame:
    salted = salter.split(postings, *_LINE_KEY).withColumn(
        "one", struct(*_POSTING_COLUMNS)
    )
    window = Window.partitionBy("token", "salt").orderBy(*_LINE_KEY)
    predecessors = array(first("one").over(window), lag("one").over(window))
    pairs = salted.withColumn("earlier", predecessors).filter("earlier[1] IS NOT NULL")
    pairs = pairs.withColumn("other", explode("earlier"))
    # Exclude self-pairs, which occur when a line contains the same token twice.
    return _deduplicate_pairs(
        pairs.filter(_passes_candidate_filters(threshold)).filter(_OTHER_IS_EARLIER)
    )


def _find_remaining_pairs(
    postings: DataFrame, known_dups: DataFrame, salter: KeySalter, threshold: Fraction
) -> DataFrame:
    """Pair each line not in ``known_dups`` with every earlier line that passes the filters.

    Postings with the same ``previous`` token are skipped, as their lines were already paired on it.
    """
    previous_token = lag("token").over(
        Window.partitionBy(*_LINE_KEY).orderBy(desc("rest"))
    )
    postings = postings.withColumn("previous", previous_token)
    left = salter.repeat(postings.join(known_dups, _LINE_KEY, "left_anti")).alias("one")
    right = salter.split(postings, *_LINE_KEY).alias("other")
    join_condition = expr(
        "one.token = other.token AND one.salt = other.salt"
        " AND (one.previous = other.previous) IS NOT TRUE"
        f" AND {_OTHER_IS_EARLIER}"
    )
    return _deduplicate_pairs(
        left.join(right, _passes_candidate_filters(threshold) & join_condition)
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "one.doc_id",
        "one.line_no",
        "other.doc_id AS earlier_doc",
        "other.line_no AS earlier_line",
        "one.size + other.size AS sizes",
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the later line of each pair whose exact Jaccard similarity meets the threshold."""
    earlier = line_texts.toDF("earlier_doc", "earlier_line", "earlier_text")
    joined = pairs.join(earlier, ["earlier_doc", "earlier_line"]).join(
        line_texts, _LINE_KEY
    )
    common_words = array_intersect(split("line", " "), split("earlier_text", " "))
    overlap = F.size(array_remove(common_words, "")).cast("bigint")
    num = threshold.numerator
    denom = threshold.denominator
    return joined.filter(overlap * (denom + num) >= col("sizes") * num).select(
        *_LINE_KEY
    )
