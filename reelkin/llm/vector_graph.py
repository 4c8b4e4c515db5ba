"""A directed graph index with robust pruning for one shard's vectors (Subramanya et al., "DiskANN", 2019).

Search and pruning are vectorized over batches of points, so each step is a single array operation. ``edges`` is an
adjacency list with one row of out-neighbors per point, padded with -1.
"""

import numpy as np

from reelkin.llm.arrays import sizes_to_segment_ids, concat_ranges, find_runs

_NUM_ENTRY_POINTS = 16
_EXPANDED_PER_STEP = 4
_POINT_BATCH_SIZE = 256


def build_graph(
    vectors: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> tuple[np.ndarray, np.ndarray]:
    """Build the ``edges`` and entry points for inner product search. The vectors must be distinct and shuffled.

    Points are inserted in batches of increasing size. A greedy search of the partial graph finds candidate neighbors,
    pruning selects a diverse subset, and reverse edges are added and pruned. Unreachable points become entry points.
    """
    points = _mobius_transform(vectors)
    # Add a dimension to both sides so that maximizing the inner product minimizes the Euclidean distance.
    augmented_points = np.column_stack([points, np.square(points).sum(axis=1) / -2])
    queries = np.column_stack([points, np.ones(len(points), np.float32)])
    edges = np.full((len(points), max_degree), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        end = min(
            n_inserted + min(n_inserted, max(len(points) // 16, _NUM_ENTRY_POINTS)),
            len(points),
        )
        new_nodes = np.arange(n_inserted, end)
        candidates = beam_search(
            augmented_points,
            edges,
            np.arange(min(n_inserted, _NUM_ENTRY_POINTS)),
            queries[new_nodes],
            beam_width,
        )
        edges[new_nodes] = robust_prune(
            points, new_nodes, candidates, max_degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, alpha)
        n_inserted = end
    return edges, _select_entry_points(edges)


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return each query's top ``beam_width`` visited points by descending inner product, padded with -1."""
    batches = np.split(
        queries, range(_POINT_BATCH_SIZE, len(queries), _POINT_BATCH_SIZE)
    )
    return np.concatenate(
        [_search(points, edges, entry_points, batch, beam_width) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbors from each node's distinct ``candidates``, nearest first.

    A candidate is occluded if it is closer to an already selected neighbor than to the node. The first pass selects
    only unoccluded candidates, leaving room for long-range edges. The second pass relaxes the rule: the neighbor must
    be ``alpha`` times closer to occlude it.
    """
    neighbors = np.full((len(nodes), max_degree), -1, np.int32)
    for start in range(0, len(nodes), _POINT_BATCH_SIZE):
        batch = slice(start, start + _POINT_BATCH_SIZE)
        candidate_ids = candidates[batch]
        deltas = points[candidate_ids] - points[nodes[batch], None]
        gram = deltas @ deltas.transpose(0, 2, 1)
        sq_dist = np.einsum("nii->ni", gram)
        rows = np.arange(len(candidate_ids))
        is_available = candidate_ids >= 0
        min_sq_dist = np.full(candidate_ids.shape, np.inf, np.float32)
        degrees = np.zeros(len(candidate_ids), int)
        for slack in (1, alpha**2):
            while (
                eligible := is_available
                & (slack * min_sq_dist > sq_dist)
                & (degrees < max_degree)[:, None]
            ).any():
                nearest = np.where(eligible, sq_dist, np.inf).argmin(axis=1)
                active = rows[eligible[rows, nearest]]
                selected = active, nearest[active]
                neighbors[start + active, degrees[active]], is_available[selected] = (
                    candidate_ids[selected],
                    False,
                )
                min_sq_dist[active] = np.minimum(
                    min_sq_dist[active],
                    sq_dist[active] + sq_dist[selected][:, None] - 2 * gram[selected],
                )
                degrees[active] += 1
    return neighbors


def scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors by their maximum absolute value so that products cannot overflow, and cast to float32."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _mobius_transform(vectors: np.ndarray) -> np.ndarray:
    """Invert the norm of each vector (Zhou et al., "Mobius transformation", 2019).

    High-norm vectors, which have the largest inner products, end up close together, so distance-based edges link them.
    """
    points = vectors / np.abs(vectors).max()
    return (
        points / np.maximum(np.square(points).sum(axis=1, keepdims=True), 1e-12)
    ).astype(np.float32)


def _search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    # The last column is a sentinel that makes the -1 padding count as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, entry_points] = visited[:, -1] = True
    beam = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full((len(queries), beam_width), -np.inf, np.float32)
    unexpanded = np.zeros(beam.shape, bool)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    while len(active):
        candidate_scores = np.where(
            candidates >= 0,
            (points.take(candidates, axis=0) @ queries[active, :, None])[..., 0],
            -np.inf,
        )
        merged_scores = np.hstack([scores[active], candidate_scores])
        top_idx = (
            np.arange(len(active))[:, None],
            np.argsort(-merged_scores, axis=1)[:, :beam_width],
        )
        scores[active], beam[active] = (
            merged_scores[top_idx],
            np.hstack([beam[active], candidates])[top_idx],
        )
        unexpanded[active] = np.hstack([unexpanded[active], candidates >= 0])[top_idx]
        active = active[unexpanded[active].any(axis=1)]
        discovered = []
        for _ in range(_EXPANDED_PER_STEP):
            beam_idx = unexpanded[active].argmax(axis=1)
            neighbors, unexpanded[active, beam_idx] = (
                edges[beam[active, beam_idx]],
                False,
            )
            discovered.append(
                np.where(visited[active[:, None], neighbors], -1, neighbors)
            )
            visited[active[:, None], neighbors] = True
        candidates = np.hstack(discovered)
    return beam


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, alpha: float
) -> None:
    """Add edges back to the new nodes from their neighbors, pruning any node that exceeds the maximum degree."""
    max_degree = edges.shape[1]
    sources = np.repeat(new_nodes, max_degree)
    targets = edges[new_nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    sources, targets = sources[order], targets[order]
    while len(targets):
        starts, sizes = find_runs(targets)
        nodes = targets[starts]
        positions = concat_ranges(0, sizes)
        in_batch = positions < max_degree
        candidates = np.hstack(
            [
                edges[nodes],
                np.full((len(nodes), min(sizes.max(), max_degree)), -1, np.int32),
            ]
        )
        candidates[
            sizes_to_segment_ids(sizes)[in_batch], max_degree + positions[in_batch]
        ] = sources[in_batch]
        candidates = -np.sort(-candidates, axis=1)
        needs_pruning = candidates[:, max_degree] >= 0
        edges[nodes] = candidates[:, :max_degree]
        edges[nodes[needs_pruning]] = robust_prune(
            points, nodes[needs_pruning], candidates[needs_pruning], max_degree, alpha
        )
        sources = sources[~in_batch]
        targets = targets[~in_batch]


def _select_entry_points(edges: np.ndarray) -> np.ndarray:
    """Select the first points as entry points, adding more until every point is reachable."""
    visited = np.append(np.zeros(len(edges), bool), True)
    entry_points = []
    while len(frontier := np.flatnonzero(~visited)[:_NUM_ENTRY_POINTS]):
        entry_points.append(frontier)
        while len(frontier):
            visited[frontier] = True
            frontier = np.unique(edges[frontier])
            frontier = frontier[~visited[frontier]]
    return np.concatenate(entry_points)
