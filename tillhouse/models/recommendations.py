"""Recommend products that each customer has not yet purchased.

A product's score is its share of purchases scaled by the customer's affinity for its category
relative to the average customer, or alternatively its share within the customer's peer group.
Products are arranged in candidate lists (the ``shelf`` column) sorted by popularity: one per
category, one per peer group and one for the whole catalogue. Each of a customer's lists is read
deep enough to skip everything they own and still yield k candidates, so the top-k result is exact.
The cost scales with the number of purchases, not with customers times products.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.text import fold
from tillhouse.operators.joins import salted_join
from tillhouse.operators.lines import join_orders
from tillhouse.operators.ordering import assign_sequential_keys, with_running_total
from tillhouse.operators.rows import union_all
from tillhouse.scratch import materialize
from tillhouse.session import get_task_count_for_rows

# Fraction of demand attributed to customer affinity; the rest is attributed to overall popularity.
AFFINITY_WEIGHT = 0.6
# Pseudo-counts of average purchases added to each customer and peer group, to smooth the estimates
# from short histories.
PRIOR_PURCHASES = 4
PRIOR_PEER_PURCHASES = 2000
# Products with at least this share of all purchases are too common to indicate a preference.
STAPLE_SHARE = 0.01

_PURCHASE_KEYS = ["customer_id", "product_id"]
_PAGE_KEYS = ["shelf", "page"]
_PAGE_SIZE = 16


def recommend_products(
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    cutoff: date,
    k: int = 10,
) -> DataFrame:
    """Rank the top ``k`` unpurchased products for each customer with a purchase before ``cutoff``.

    A customer gets fewer only if they have already purchased nearly the whole catalogue.
    """
    prior_orders = orders.filter(col("order_date") < lit(cutoff)).select(
        "order_id", "customer_id"
    )
    customer_ids = customers.select("customer_id")
    prior_orders = salted_join(
        prior_orders, customer_ids, "customer_id", "left_semi", spread_by="order_id"
    )
    purchases = materialize(
        join_orders(items, prior_orders).select(_PURCHASE_KEYS).distinct()
    )
    ranked_products = _rank_by_popularity(products, purchases)
    history = materialize(
        salted_join(purchases, ranked_products, "product_id", "inner", "customer_id")
    )
    # Customers are assigned to peer groups by their most popular non-staple purchase.
    non_staple_rank = when(col("share") < STAPLE_SHARE, col("rank"))
    profiles = materialize(
        history.groupBy("customer_id").agg(
            count("*").alias("purchases"), F.min(non_staple_rank).alias("peer_group")
        )
    )

    pages = _select_customer_pages(
        _compute_customer_affinities(history, profiles),
        _build_candidate_pages(ranked_products, history, profiles),
        k,
    )

    # Purchased products score infinity, so the max score per product also flags them for exclusion.
    owned = history.select(
        "customer_id", array("product_id"), lit([math.inf]), lit(1.0)
    )
    scores = _score_candidates(pages.union(owned), profiles, k)
    max_scores = scores.groupBy(*_PURCHASE_KEYS, "part").agg(
        F.max("score").alias("score")
    )
    partial_top_k = _select_top_k(
        max_scores.filter(col("score") < math.inf), k, "customer_id", "part"
    )
    return _select_top_k(partial_top_k, k, "customer_id").select(
        "customer_id", "pick_rank", "product_id"
    )


def _select_top_k(scores: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), "product_id"
    )
    ranked = scores.withColumn("pick_rank", row_number().over(rank_window))
    return ranked.filter(col("pick_rank") <= k)


def _rank_by_popularity(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return every product with its category, ``share`` of all purchases and 1-based ``rank``."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    popularity = materialize(
        products.join(buyer_counts, "product_id", "left")
        .fillna(0, "buyers")
        .select(
            "product_id",
            fold("category").alias("category"),
            (col("buyers") / max(purchases.count(), 1)).alias("share"),
            # Most products tie on a low buyer count; a hash-based tiebreaker avoids partition skew.
            expr("pmod(xxhash64(product_id), 1000000) / 1000000 - buyers AS standing"),
        )
    )
    return materialize(
        assign_sequential_keys(popularity, ["standing", "product_id"], "rank", 0).drop(
            "standing"
        )
    )


def _build_candidate_pages(
    ranked_products: DataFrame, history: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return one row per ``shelf`` and ``page``, with ranked ``products`` and their ``shares``."""
    peer_history = salted_join(
        history, profiles, "customer_id", "inner", spread_by="product_id"
    )
    peer_counts = (
        peer_history.groupBy("peer_group", "product_id", "rank")
        .count()
        .filter("count > 1")
    )
    peer_totals = profiles.groupBy("peer_group").agg(
        F.sum("purchases").alias("peer_purchases")
    )
    peer_candidates = salted_join(
        peer_counts, peer_totals, "peer_group", "inner", "product_id"
    ).selectExpr(
        "'peers ' || peer_group AS shelf",
        "product_id",
        f"count / (peer_purchases + {PRIOR_PEER_PURCHASES}) AS share",
        f"rank / {ranked_products.count() + 1} - count AS standing",
    )
    popular_candidates = ranked_products.selectExpr(
        "explode(array('all', 'category ' || category)) AS shelf",
        "product_id",
        "share",
        "double(rank) AS standing",
    )
    candidates = materialize(
        union_all([popular_candidates, peer_candidates])
        .dropna()
        .withColumn("one", lit(1))
    )
    return materialize(
        with_running_total(candidates, "shelf", "standing", "one", "place")
        .groupBy("shelf", expr(f"(place - 1) div {_PAGE_SIZE} AS page"))
        .agg(
            sort_array(collect_list(struct("place", "product_id", "share"))).alias(
                "listed"
            )
        )
        .selectExpr(
            *_PAGE_KEYS, "listed.product_id AS products", "listed.share AS shares"
        )
    )


def _compute_customer_affinities(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the affinity (``taste``) and an upper bound on ``owned`` per customer and list."""
    category_counts = history.groupBy("customer_id", "category").agg(
        count("*").alias("owned")
    )
    category_shares = history.groupBy("category").agg(
        (count("*") / history.count()).alias("size")
    )
    category_lists = (
        salted_join(
            category_counts,
            materialize(category_shares),
            "category",
            "inner",
            spread_by="customer_id",
        )
        .join(profiles, "customer_id")
        .selectExpr(
            "customer_id",
            "purchases",
            "'category ' || category",
            "owned",
            "owned / size",
        )
    )
    general_lists = profiles.selectExpr(
        "customer_id",
        "purchases",
        "explode(array_compact(array('all', 'peers ' || peer_group))) AS shelf",
        "purchases AS owned",
        "0D AS weighted",
    )
    lift = (col("weighted") + PRIOR_PURCHASES) / (col("purchases") + PRIOR_PURCHASES)
    affinity = (1 - AFFINITY_WEIGHT + AFFINITY_WEIGHT * lift).alias("taste")
    return general_lists.union(category_lists).select(
        "customer_id", "shelf", "owned", affinity
    )


def _select_customer_pages(
    affinities: DataFrame, candidate_pages: DataFrame, k: int
) -> DataFrame:
    """Return the ``products`` to score, their ``shares`` and the affinity per customer and page."""
    page = expr(f"explode(sequence(0L, (owned + {k - 1}) div {_PAGE_SIZE}))")
    length_expr = f"int(least(owned + {k} - page * {_PAGE_SIZE}, {_PAGE_SIZE}))"
    slice_exprs = (
        f"slice({name}, 1, {length_expr}) AS {name}" for name in ("products", "shares")
    )
    customer_pages = salted_join(
        affinities.withColumn("page", page),
        candidate_pages,
        _PAGE_KEYS,
        "inner",
        "customer_id",
    )
    return customer_pages.selectExpr("customer_id", *slice_exprs, "taste")


def _score_candidates(pages: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    """Compute a ``score`` for every product in ``pages``, partitioned by customer and ``part``.

    Pages are shuffled as arrays and exploded only in the task that ranks them. A customer has a
    single ``part`` unless they have too many rows for one task; then it is salted by product hash.
    """
    # Each purchase adds its own row and one row in each of three lists, and may add another list.
    max_rows = col("purchases") * (4 + k) + 2 * k
    total_rows = profiles.agg(F.sum(max_rows)).first()[0] or 0
    num_tasks = get_task_count_for_rows(pages.sparkSession, total_rows)
    # Safe to collect: fewer than num_tasks customers can exceed one task's share of the rows.
    hot_customers = (
        profiles.filter(max_rows > total_rows / num_tasks)
        .select("customer_id")
        .collect()
    )
    is_hot = col("customer_id").isin([row.customer_id for row in hot_customers])
    slice_start = explode(sequence(lit(1), when(is_hot, size("products")).otherwise(1)))
    slice_length = when(is_hot, 1).otherwise(_PAGE_SIZE)
    # The optimizer would constant-fold a literal salt, which would cause an extra shuffle.
    hash_bucket = pmod(F.hash("products"), lit(num_tasks))
    salt = when(is_hot, hash_bucket).otherwise(col("customer_id"))
    return (
        pages.withColumn("start", slice_start)
        .withColumns(
            {
                name: F.slice(name, "start", slice_length)
                for name in ("products", "shares")
            }
        )
        .withColumn("part", salt)
        .repartition(num_tasks, "customer_id", "part")
        .selectExpr("*", "posexplode(products) AS (place, product_id)")
        .selectExpr(*_PURCHASE_KEYS, "part", "shares[place] * taste AS score")
    )
