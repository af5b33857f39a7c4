"""Build and search the robust-pruned graph index of one shard (Vamana; Subramanya et al., 2019).

Points are unit vectors, so one minus the inner product is half the squared Euclidean distance.
They are inserted in batches of increasing size, with search and pruning vectorized per batch.
Node lists are padded with a sentinel equal to the number of points, which is not a valid node id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import get_parent_indices, concat_ranges, find_run_offsets

BATCH_SIZE = 256
_NUM_ENTRY_POINTS = 32
# Beam entries are packed integers that sort by distance: distance bits, node id, "expanded" flag.
_EMPTY_BEAM_SLOT = np.int64(0x7F800000) << 32


@dataclass(frozen=True)
class GraphParams:
    """Build parameters. Pruning keeps up to ``degree`` edges; reverse edges may add 50% more.

    Candidate neighbours come from greedy searches of width ``build_beam``. A candidate is pruned
    if a nearer neighbour is ``alpha`` times closer to it than the node itself is.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2


@dataclass(frozen=True)
class Graph:
    """Unit vectors, their padded adjacency lists, and the search entry points."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return each query's nearest nodes found and all expanded nodes."""
        num_points = len(self.points)
        visited = np.zeros((len(queries), num_points + 1), bool)
        visited[:, num_points] = True
        beams = np.full(
            (len(queries), beam_width), _EMPTY_BEAM_SLOT | num_points << 1 | 1
        )
        active, expanded = np.arange(len(queries)), []
        candidates = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        while len(active):
            nodes = np.where(
                visited[active[:, None], candidates], num_points, candidates
            ).astype(np.int64)
            visited[active[:, None], candidates] = True
            distances = self.distances(queries[active], nodes)
            distance_bits = distances.view(np.int32).astype(np.int64)
            packed_candidates = distance_bits << 32 | nodes << 1 | (nodes == num_points)
            beams[active] = np.sort(
                np.hstack([beams[active], packed_candidates]), axis=1
            )[:, :beam_width]
            next_slots = (beams[active] & 1).argmin(axis=1)
            has_unexpanded = beams[active, next_slots] & 1 == 0
            active = active[has_unexpanded]
            next_slots = next_slots[has_unexpanded]
            beams[active, next_slots] |= 1
            expanded.append(np.full(len(queries), num_points))
            expanded[-1][active] = _unpack_node_ids(beams[active, next_slots])
            candidates = self.edges[expanded[-1][active]]
        return _unpack_node_ids(beams), np.column_stack(expanded)

    def distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the distances from each query to its row of ``nodes``, with infinity for padding."""
        similarities = (
            self.points.take(nodes, axis=0, mode="clip") @ queries[:, :, None]
        )[:, :, 0]
        return np.where(
            nodes < len(self.points), np.abs(1 - similarities), np.float32(np.inf)
        )


def build_graph(points: np.ndarray, params: GraphParams) -> Graph:
    """Insert all ``points`` in random order. Every node is reachable from the entry points."""
    num_points = len(points)
    order = np.random.default_rng(0).permutation(num_points)
    edges = np.full((num_points, params.degree * 3 // 2), num_points, np.int32)
    num_inserted = 1
    while num_inserted < num_points:
        graph = Graph(points, edges, order[: min(num_inserted, _NUM_ENTRY_POINTS)])
        batch = order[
            num_inserted : num_inserted + min(BATCH_SIZE, num_inserted // 4 + 1)
        ]
        _, candidates = graph.search(points[batch], params.build_beam)
        _robust_prune(graph, batch, candidates, params)
        _add_reverse_edges(graph, batch, params)
        num_inserted += len(batch)
    return Graph(points, edges, _ensure_reachability(edges, order[:_NUM_ENTRY_POINTS]))


def _unpack_node_ids(beam_values: np.ndarray) -> np.ndarray:
    return (beam_values & 0xFFFFFFFF) >> 1


def _robust_prune(
    graph: Graph, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> None:
    """Select diverse edges for ``nodes``: unoccluded candidates first, then those within alpha."""
    num_points = len(graph.points)
    rows = np.arange(len(nodes))
    distances = graph.distances(graph.points[nodes], candidates)
    nearest = distances.argsort(axis=1)[:, : 2 * max(params.build_beam, params.degree)]
    candidates, distances = (
        np.take_along_axis(array, nearest, 1) for array in (candidates, distances)
    )
    vectors = graph.points.take(candidates, axis=0, mode="clip")
    similarities = vectors @ vectors.transpose(0, 2, 1)
    # 0: not occluded. 1: occluded, but within alpha. 2: pruned or already selected.
    tiers = np.where(candidates < num_points, 0, 2).astype(np.int8)
    graph.edges[nodes] = num_points
    for slot in range(params.degree):
        selected = tiers.argmin(axis=1)
        graph.edges[nodes, slot] = np.where(
            tiers[rows, selected] < 2, candidates[rows, selected], num_points
        )
        dist_to_selected = 1 - similarities[rows, selected]
        occlusion = (dist_to_selected < distances).astype(np.int8) + (
            params.alpha**2 * dist_to_selected < distances
        )
        np.maximum(
            tiers,
            occlusion * (np.arange(tiers.shape[1]) > selected[:, None]),
            out=tiers,
        )
        tiers[rows, selected] = 2


def _add_reverse_edges(graph: Graph, batch: np.ndarray, params: GraphParams) -> None:
    """Add reverse edges for the batch, and prune any node that exceeds the maximum degree."""
    num_points, max_degree = graph.edges.shape
    packed_edges = np.sort(
        graph.edges[batch].astype(np.int64) << 32 | batch[:, None], axis=None
    )
    packed_edges = packed_edges[packed_edges >> 32 < num_points]
    run_offsets = find_run_offsets(packed_edges >> 32)
    targets = packed_edges[run_offsets[:-1]] >> 32
    added_counts = np.diff(run_offsets)
    degrees = (graph.edges[targets] < num_points).sum(axis=1)
    adjacency = np.full(
        (len(targets), max(max_degree, (degrees + added_counts).max())),
        num_points,
        np.int32,
    )
    adjacency[:, :max_degree] = graph.edges[targets]
    adjacency[
        get_parent_indices(added_counts), concat_ranges(degrees, added_counts)
    ] = (packed_edges & 0xFFFFFFFF)
    graph.edges[targets] = adjacency[:, :max_degree]
    new_degrees = degrees + added_counts
    overflow_rows = np.argsort(-new_degrees, kind="stable")[
        : np.count_nonzero(new_degrees > max_degree)
    ]
    for start in range(0, len(overflow_rows), BATCH_SIZE):
        rows = overflow_rows[start : start + BATCH_SIZE]
        _robust_prune(
            graph, targets[rows], adjacency[rows, : new_degrees[rows[0]]], params
        )


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    """Add entry points until every node is reachable, including those disconnected by pruning."""
    visited = np.zeros(len(edges) + 1, bool)
    visited[-1], frontier = True, entry_points
    while True:
        visited[frontier] = True
        if visited.all():
            return entry_points
        frontier = np.unique(edges[frontier])
        frontier = frontier[~visited[frontier]]
        if not len(frontier):
            frontier = visited.argmin(keepdims=True)
            entry_points = np.concatenate([entry_points, frontier])
