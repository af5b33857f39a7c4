"""Group near-duplicate documents using an inverted-index join on their MinHash signatures.

Each document is represented by its set of word shingles, after ASCII lowercasing. A document
shorter than the shingle width forms a single shingle. Edges are verified on the full sets.

1. Deduplicate documents with identical sets, and index one representative of each under every
   (coordinate, value) pair of its signature. Two signatures with enough matches must share one of
   their shortest posting lists, so only that prefix is kept. Most documents have an empty prefix
   and are filtered out here.
2. Partition the rest into blocks of bounded size, keyed by the lowest ids in their prefix lists.
   A task counts a block's collisions by prefix and skip merging, and verifies the pairs that meet
   the match threshold. This connects a group of any size in linear time.
3. Posting lists that still span several components may contain more edges. Compare their documents
   in tiled blocks, so that a pair in a list is skipped only if it is already connected.

Edge cases: a text that is null or has no words has an empty set and matches nothing. Texts may be
of any length. A component is identified by its lowest id. Rows with a null id are dropped, and for
duplicate ids the greatest text is used. Empty input produces empty output. Other columns are
ignored when grouping and pass through when filtering.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import iter_text_chunks
from tillhouse.llm.frames import (
    KeySalter,
    salted_lookup_join,
    deduplicate_by_key,
    workspace,
)
from tillhouse.llm.minhash import (
    SKETCH_BYTES,
    MinHashConfig,
    find_block_edges,
    compute_sketches,
)
from tillhouse.operators.links import connected_groups
from tillhouse.scratch import materialize

# Target block size in shingles. Each document adds a fixed overhead for its signature.
BLOCK_WEIGHT = 400_000
_WEIGHT_PER_DOCUMENT = 1_000

_SKETCH_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
)


def find_near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and ``kept``, true for each group's lowest id."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            compute_sketches(chunk, config)
            for chunk in iter_text_chunks(batches, SKETCH_BYTES)
        )

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    texts = deduplicate_by_key(texts, "doc_id", "text")
    with workspace(documents.sparkSession) as persist_result:
        sketches = materialize(texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA))
        distinct_sketches = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest", "n_shingles", "signature")
            .agg(F.min("doc_id").alias("doc_id"), count("*").alias("count"))
        )
        components = _find_connected_components(
            _prefixes(distinct_sketches, config), texts, config, block_weight
        )
        component_lookup = materialize(
            distinct_sketches.join(components, "doc_id", "left")
            .filter("count > 1 OR component IS NOT NULL")
            .select(
                "digest", "count", coalesce("component", "doc_id").alias("component")
            )
        )
        return persist_result(
            salted_lookup_join(sketches, component_lookup, "digest", "doc_id", "left")
            .selectExpr(
                "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
            )
            .withColumn("kept", expr("doc_id = component_id"))
        )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the row with the lowest id in each group of near duplicates, unchanged."""
    duplicates = (
        find_near_duplicate_groups(documents, config)
        .filter("NOT kept")
        .select("doc_id")
    )
    df = deduplicate_by_key(documents, "doc_id", "text")
    return df.join(duplicates, df["doc_id"] == duplicates["doc_id"], "left_anti")


def _prefixes(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return doc_id, weight, the ``prefix`` posting list keys and ``anchors``.

    The anchors are the two smallest distinct minimum doc ids of the prefix lists. Singleton lists
    sort first in every prefix and cannot produce a match, so they are omitted.
    """
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    list_stats = materialize(
        postings.groupBy("key")
        .agg(count("*").alias("count"), F.min("doc_id").alias("lowest"))
        .filter("count > 1")
    )
    min_matches = config.min_matches
    return materialize(
        salted_lookup_join(postings, list_stats, "key", "doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("count", "key", "lowest")).alias("lists"))
        .filter(size("lists") >= min_matches)
        .withColumn(
            "lists", F.slice(sort_array("lists"), 1, size("lists") - min_matches + 1)
        )
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
        .select(
            "doc_id",
            (col("n_shingles") + _WEIGHT_PER_DOCUMENT).alias("weight"),
            col("lists.key").alias("prefix"),
            F.slice(sort_array(array_distinct("lists.lowest")), 1, 2).alias("anchors"),
        )
    )


def _find_connected_components(
    prefixes: DataFrame, texts: DataFrame, config: MinHashConfig, block_weight: int
) -> DataFrame:
    """Return doc_id and ``component`` for the documents that have at least one edge."""
    texts = materialize(texts.join(prefixes, "doc_id", "left_semi"))

    def find_edges(assignments: DataFrame) -> DataFrame:
        """Find edges between documents assigned to the same ``tile``. Small tiles share a block."""
        assignments = materialize(assignments)
        num_blocks = math.ceil(
            (assignments.agg(F.sum("weight")).first()[0] or 1) / block_weight
        )
        return materialize(
            assignments.groupBy(
                pmod("tile", lit(num_blocks)).alias("block"), "doc_id", "component"
            )
            .agg(F.max("resident").alias("resident"))
            .join(texts, "doc_id")
            .groupBy("block")
            .applyInArrow(
                lambda block: find_block_edges(block, config), "a bigint, b bigint"
            )
        )

    anchor_edges = find_edges(_assign_anchor_blocks(prefixes, block_weight))
    components = connected_groups(anchor_edges).toDF("doc_id", "component")
    cross_postings = materialize(
        _find_cross_component_postings(prefixes, components, block_weight)
    )
    cross_edges = find_edges(_assign_tiled_blocks(cross_postings, block_weight))
    if cross_edges.isEmpty():
        return components
    return connected_groups(cross_edges.union(components)).toDF("doc_id", "component")


def _num_partitions(weight: Column, block_weight: int) -> Column:
    return greatest(ceil(F.sum(weight) / block_weight), lit(1))


def _assign_anchor_blocks(prefixes: DataFrame, block_weight: int) -> DataFrame:
    """Assign documents to tiles by anchor, splitting large anchor groups into partitions.

    Each document is hashed to up to two partitions per anchor to keep a split group connected.
    """
    doc_anchors = prefixes.select(
        "doc_id", "weight", explode("anchors").alias("anchor")
    )
    anchor_stats = doc_anchors.groupBy("anchor").agg(
        count("*").alias("count"),
        _num_partitions(col("weight"), block_weight).alias("parts"),
    )
    partition_ids = (
        pmod(xxhash64("doc_id", lit(seed)), col("parts")) for seed in range(2)
    )
    return (
        salted_lookup_join(
            doc_anchors,
            materialize(anchor_stats.filter("count > 1")),
            "anchor",
            "doc_id",
        )
        .withColumn("part", explode(array_distinct(array(*partition_ids))))
        .selectExpr(
            "xxhash64(anchor, part) AS tile",
            "doc_id",
            "doc_id AS component",
            "weight",
            "true AS resident",
        )
    )


def _find_cross_component_postings(
    prefixes: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Return the prefix postings of lists that span multiple components, with a ``family`` key.

    A component larger than a block forms its own family. Other documents are grouped into
    ``mixed`` families by their first anchor.
    """
    members = materialize(
        prefixes.join(components, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
    )
    large_components = materialize(
        members.groupBy("component")
        .agg(count("*").alias("count"), F.sum("weight").alias("total"))
        .filter(col("total") > block_weight)
    )
    family_expr = (
        "struct(total IS NULL AS mixed, if(total IS NULL, anchors[0], component) AS id)"
    )
    postings = salted_lookup_join(
        members, large_components, "component", "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "component",
        "weight",
        f"{family_expr} AS family",
        "explode(prefix) AS key",
    )
    cross_component_keys = materialize(
        members.select("component", explode("prefix").alias("key"))
        .groupBy("key")
        .agg(
            count("*").alias("count"), expr("min(component) < max(component) AS spans")
        )
        .filter("spans")
    )
    return salted_lookup_join(
        postings, cross_component_keys, "key", "doc_id", "left_semi"
    )


def _assign_tiled_blocks(postings: DataFrame, block_weight: int) -> DataFrame:
    """Assign each pair in a posting list to a tile, unless both are in the same large component.

    Each family (the ``host``) is the build side of a join, flagged ``resident``. The probe side
    holds the documents of later families that share a list with it, plus its own if it is
    ``mixed``. The build side is partitioned into rows and the probe side into columns, and each
    cell of that grid is a tile.
    """
    family_counts = materialize(
        postings.groupBy("key", col("family").alias("host")).count()
    )
    salter = KeySalter.from_counts(
        family_counts.groupBy("key").agg(F.sum("count").alias("count")), "key"
    )
    probe_side = (
        salter.split(postings, "doc_id")
        .join(salter.repeat(family_counts), ["key", "salt"])
        .filter("host < family OR host = family AND host.mixed")
        .selectExpr("host", "doc_id", "component", "weight", "false AS resident")
    )
    build_side = postings.select("family", "doc_id", "component", "weight", lit(True))
    assignments = materialize(probe_side.union(build_side).distinct())
    grid_sizes = assignments.groupBy("host").agg(
        count("*").alias("count"),
        _num_partitions(expr("if(resident, weight, 0)"), block_weight).alias("rows"),
        _num_partitions(expr("if(resident, 0, weight)"), block_weight).alias("columns"),
    )
    return (
        salted_lookup_join(assignments, materialize(grid_sizes), "host", "doc_id")
        .withColumn("own", expr("pmod(xxhash64(doc_id), if(resident, rows, columns))"))
        .withColumn(
            "across", expr("explode(sequence(0L, if(resident, columns, rows) - 1))")
        )
        .selectExpr(
            "xxhash64(host, if(resident, own, across), if(resident, across, own)) AS tile",
            "doc_id",
            "component",
            "weight",
            "resident",
        )
    )
