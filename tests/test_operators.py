"""Test the distributed operators against sequential versions, using low size thresholds."""

from collections import Counter
from itertools import accumulate, combinations, product
from random import Random
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.tables import assert_same_rows, collect_rows
from tillhouse.operators import admission
from tillhouse.operators.admission import ClaimQueue, find_rejected_tickets
from tillhouse.operators.balances import apply_movements
from tillhouse.operators.links import (
    connected_groups,
    find_cycles,
    resolve_parent_chains,
    aggregate_subtrees,
)
from tillhouse.operators.ordering import (
    assign_sequential_keys,
    with_running_total,
    with_range_slices,
)
from tillhouse.operators.pairs import unordered_pairs, with_partners
from tillhouse.operators.rows import diff_cells

CLAIM_SCHEMA = "ticket bigint, resource string, amount bigint, capacity bigint"
MOVEMENT_SCHEMA = "account bigint, position bigint, change bigint, opening int"
EDGE_SCHEMA = "node bigint, parent bigint"


def allocate_sequentially(claims):
    remaining, rejected = {
        resource: capacity for _, resource, _, capacity in claims
    }, []
    for ticket in sorted({claim[0] for claim in claims}):
        requested = {
            resource: amount for owner, resource, amount, _ in claims if owner == ticket
        }
        if all(amount <= remaining[resource] for resource, amount in requested.items()):
            remaining |= {
                resource: remaining[resource] - amount
                for resource, amount in requested.items()
            }
        else:
            rejected.append((ticket,))
    return rejected


def compute_balances_sequentially(movements, ceiling=2**61):
    balances, rows = {}, []
    for account, position, change, opening in sorted(movements):
        balance = balances.get(account, opening)
        applied = 0 <= balance + change <= ceiling
        balances[account] = balance + change * applied
        rows.append((account, position, change, opening, applied, balances[account]))
    return rows


@pytest.mark.parametrize("least_share", [1, 150, 10_000])
def test_admission_matches_sequential_allocation(spark, least_share):
    rng = Random(least_share)
    capacity = {f"r{index}": rng.randrange(40) for index in range(15)}
    claims = [
        (ticket * 7 - 100, resource, rng.randint(1, 6), capacity[resource])
        for ticket in range(120)
        for resource in rng.sample(sorted(capacity), rng.randint(1, 4))
    ]
    rejected_df = find_rejected_tickets(
        spark.createDataFrame(claims, CLAIM_SCHEMA), "ticket", "resource", least_share
    )
    assert_same_rows(rejected_df, allocate_sequentially(claims))


def test_admission_resolves_chain_of_dependent_tickets(spark):
    claims = [
        (ticket, f"r{ticket + offset}", 1, 1)
        for ticket in range(400)
        for offset in (0, 1)
    ]
    rejected_df = find_rejected_tickets(
        spark.createDataFrame(claims, CLAIM_SCHEMA), "ticket", "resource", 300
    )
    assert_same_rows(rejected_df, [(ticket,) for ticket in range(1, 400, 2)])


@pytest.mark.parametrize("shape", ["hot product", "separate chains", "one long chain"])
def test_admission_balances_contested_claims_across_partitions(spark, shape):
    claims = {
        "hot product": [
            (ticket, "bag", 1 + ticket % 7, 5000) for ticket in range(8000)
        ],
        "separate chains": [
            (t, f"r{t + offset}", 1, 1) for t in range(4000) for offset in (0, 40)
        ],
        "one long chain": [
            (t, f"r{t + offset}", 1, 1) for t in range(4000) for offset in (0, 1)
        ],
    }[shape]
    queue = ClaimQueue(["ticket"], ["resource"])
    claims_df = spark.createDataFrame(claims, CLAIM_SCHEMA)
    served_df = queue.serve(queue.in_pieces(queue.contested(claims_df), least_share=1))
    partition_sizes = Counter(
        served_df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    assert len(partition_sizes) == 4 and max(partition_sizes.values()) < 0.45 * len(
        claims
    )
    assert_same_rows(
        find_rejected_tickets(claims_df, "ticket", "resource"),
        allocate_sequentially(claims),
    )


def test_admission_skips_connected_components_while_passes_make_progress(spark):
    claims = [(ticket, "bag", 1 + ticket % 7, 500) for ticket in range(800)]
    with patch.object(
        admission, "connected_groups", wraps=connected_groups
    ) as grouping_spy:
        rejected_df = find_rejected_tickets(
            spark.createDataFrame(claims, CLAIM_SCHEMA), "ticket", "resource", 1
        )
    assert_same_rows(rejected_df, allocate_sequentially(claims))
    assert grouping_spy.call_count == 0


def test_admission_processes_stalled_chains_in_parallel(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 100)
    claims = [(t, f"r{t + offset}", 1, 1) for t in range(1000) for offset in (0, 40)]
    with patch.object(
        ClaimQueue, "serve", autospec=True, side_effect=ClaimQueue.serve
    ) as serve_spy:
        rejected_df = find_rejected_tickets(
            spark.createDataFrame(claims, CLAIM_SCHEMA), "ticket", "resource", 100
        )
    assert_same_rows(rejected_df, allocate_sequentially(claims))
    assert serve_spy.call_count <= 4


def test_sufficient_or_depleted_balances_need_no_python_udf(spark, capsys):
    movements = [(i % 2, i, -1, 1000 * (i % 2) + 5) for i in range(100)]
    balances_df = apply_movements(
        spark.createDataFrame(movements, MOVEMENT_SCHEMA), "account", "position"
    )
    balances_df.explain()
    assert "Arrow" not in capsys.readouterr().out
    assert_same_rows(balances_df, compute_balances_sequentially(movements))


@pytest.mark.parametrize("busy_moves", [50, 5000])
def test_movement_exceeding_ceiling_is_rejected(spark, busy_moves):
    rng = Random(3)
    movements = [(min(i % 9, 2), i, rng.randint(-9, 11), 8) for i in range(900)]
    source_df = spark.createDataFrame(movements, MOVEMENT_SCHEMA)
    balances_df = apply_movements(
        source_df, "account", "position", ceiling=20, busy_moves=busy_moves
    )
    assert_same_rows(balances_df, compute_balances_sequentially(movements, ceiling=20))


def test_rejected_movement_does_not_block_later_smaller_movement(spark):
    movements_df = spark.createDataFrame(
        [(1, i, -n, 10) for i, n in enumerate([6, 7, 3, 1, 1])], MOVEMENT_SCHEMA
    )
    balances_df = apply_movements(movements_df, "account", "position").orderBy(
        "position"
    )
    expected = [(True, 4), (False, 4), (True, 1), (True, 0), (False, 0)]
    assert collect_rows(balances_df, "applied", "balance") == expected


@pytest.mark.parametrize(
    "opening, changes",
    [
        (10**6, [-3, -1]),
        (700, [-9, -2, -1]),
        (301, [-2]),
        (5, [-7, -3, -1, 6]),
        (-40, [-5, 5, 60]),
    ],
    ids=[
        "never short",
        "runs out",
        "strands a unit",
        "hovers at zero",
        "starts negative",
    ],
)
def test_hot_account_processed_in_slices_matches_sequential_balances(
    spark, opening, changes
):
    rng = Random(opening)
    movements = [
        (
            rng.choice([1, 1, 1, 2, 2, rng.randrange(3, 50)]),
            i**3,
            rng.choice(changes),
            opening,
        )
        for i in range(1500)
    ]
    balances_df = apply_movements(
        spark.createDataFrame(movements, MOVEMENT_SCHEMA),
        "account",
        "position",
        busy_moves=50,
    )
    assert_same_rows(balances_df, compute_balances_sequentially(movements))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-9, 5) | st.integers(-(2**31), 2**31))
    )
)
def test_arbitrary_movements_match_sequential_balances(spark, changes):
    movements = [
        (account, i, change, 7 * account) for i, (account, change) in enumerate(changes)
    ]
    balances_df = apply_movements(
        spark.createDataFrame(movements, MOVEMENT_SCHEMA), "account", "position"
    )
    assert_same_rows(balances_df, compute_balances_sequentially(movements))


def test_range_slices_are_balanced_for_skewed_ids(spark):
    ids = [*range(900), *range(5 * 10**9, 5 * 10**9 + 99), 2**62]
    sliced_df = with_range_slices(
        spark.createDataFrame([(i,) for i in ids], "id bigint"), "id"
    )
    slice_ids = [slice_id for _, slice_id in sorted(collect_rows(sliced_df))]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) <= 0.3 * len(ids)


def test_running_totals_carry_across_slices(spark):
    rows = [(min(index % 5, 2), index, index % 7 - 2) for index in range(300)]
    expected = []
    for key in range(3):
        key_rows = [row for row in rows if row[0] == key]
        expected += [
            (*row, total)
            for row, total in zip(key_rows, accumulate(r[2] for r in key_rows))
        ]
    source_df = spark.createDataFrame(rows, "k int, position bigint, amount int")
    assert_same_rows(
        with_running_total(source_df, "k", "position", "amount", "total"), expected
    )


def test_assigned_keys_are_consecutive_and_follow_sort_order(spark):
    positions = [-(2**63), -4, 0, *range(2**60, 2**60 + 50), 2**63 - 1]
    source_df = spark.createDataFrame(
        [(p,) for p in positions], "position bigint"
    ).repartition(3)
    assert_same_rows(
        assign_sequential_keys(source_df, "position", "id", 2**40),
        enumerate(positions, 2**40 + 1),
    )


def test_parent_chains_resolve_to_any_depth(spark):
    depth = 3000
    edges = [(node, node + 1) for node in range(depth)] + [(depth, None)]
    edges += [(-1, -2), (-2, -3), (-4, -5), (-5, -4), (-6, -6), (-7, -4)]
    chains_df = resolve_parent_chains(spark.createDataFrame(edges, EDGE_SCHEMA))
    expected = [(node, "root", depth, depth - node) for node in range(depth + 1)]
    expected += [(-1, "missing", -3, 2), (-2, "missing", -3, 1)]
    assert_same_rows(chains_df.filter("ending != 'ring'"), expected)
    assert_same_rows(
        chains_df.filter("ending = 'ring'").select("node"), [(-4,), (-5,), (-6,), (-7,)]
    )


def test_cycle_id_is_smallest_member_excluding_descendants(spark):
    cycle = [(100 + index, 100 + (index + 1) % 37) for index in range(37)]
    tail = [(index, index + 1) for index in range(60)] + [(60, 120)]
    cycles_df = find_cycles(
        spark.createDataFrame([*cycle, *tail, (500, 500)], EDGE_SCHEMA)
    )
    expected = [(node, 100, node >= 100) for node, _ in cycle + tail] + [
        (500, 500, True)
    ]
    assert_same_rows(cycles_df, expected)


def test_subtree_aggregation_handles_deep_and_wide_forest(spark):
    rng = Random(5)
    parents = {0: None, 1: None} | {
        n: rng.choice([n - 1] * 30 + [0, n // 2]) for n in range(2, 400)
    }
    expected = {node: [0, 0] for node in parents}
    for node in parents:
        ancestor, distance = node, 0
        while ancestor is not None:
            expected[ancestor] = [
                max(expected[ancestor][0], distance),
                expected[ancestor][1] + node,
            ]
            ancestor = parents[ancestor]
            distance = distance + 1
    forest_df = spark.createDataFrame(list(parents.items()), EDGE_SCHEMA).selectExpr(
        "*", "node AS weight"
    )
    assert_same_rows(
        aggregate_subtrees(forest_df, ["weight"]),
        [(n, *v) for n, v in expected.items()],
    )


@pytest.mark.parametrize("few_tasks", [True, False])
def test_connected_groups_handles_long_chains_and_large_stars(
    spark, configure, few_tasks
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": few_tasks})
    chain = Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(1000, 1200)),
        (-7, -7),
    ]
    expected = [(node, 0) for node in chain] + [
        (node, 1000) for node in [9999, *range(1000, 1200)]
    ]
    assert_same_rows(
        connected_groups(spark.createDataFrame(edges, "a bigint, b bigint")), expected
    )


def test_tiled_group_yields_each_ordered_pair_once(spark):
    groups = {1: range(41), 2: range(3), 3: range(1)}
    members = [(group, key) for group, keys in groups.items() for key in keys]
    tiled_df = with_partners(
        spark.createDataFrame(members, "g int, k bigint"), "g", "k", tile_size=5
    )
    expected = [
        (group, *pair) for group, keys in groups.items() for pair in product(keys, keys)
    ]
    assert_same_rows(
        tiled_df.selectExpr("g", "member.k", "explode(partners.k)"), expected
    )
    assert tiled_df.filter("size(partners) > 15").isEmpty()


def test_unordered_pairs_yields_each_pair_once(spark):
    groups = {1: range(41), 2: range(50, 53), 3: range(60, 61)}
    members = [(group, key) for group, keys in groups.items() for key in keys]
    members_df = spark.createDataFrame(members, "g int, k bigint")
    pairs_df = unordered_pairs(members_df, "g", "k", tile_size=5)
    normalized_df = pairs_df.selectExpr(
        "least(member.k, partner.k)", "greatest(member.k, partner.k)"
    )
    assert_same_rows(
        normalized_df,
        [pair for keys in groups.values() for pair in combinations(keys, 2)],
    )


def test_diff_cells_includes_inserted_rows_deleted_rows_and_new_columns(spark):
    before_df = spark.createDataFrame([(1, 5), (2, None), (3, 7)], "id bigint, a int")
    after_df = spark.createDataFrame(
        [(1, 5, "x"), (2, None, None), (4, 8, None)], "id bigint, a int, b string"
    )
    expected = [(1, "b", None, "x"), (3, "a", "7", None), (4, "a", None, "8")]
    assert_same_rows(diff_cells(before_df, after_df, "id"), expected)
