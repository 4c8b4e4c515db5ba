"""Graph algorithms on the pair table, treated as an undirected title graph weighted by each pair's maximum score."""

from collections.abc import Iterator, Sequence
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from reelkin.operators.pair_store import (
    PAIR_KEY,
    dedup_pairs,
    symmetrize_pairs,
    filter_pairs_by_seeds,
    normalize_pair_order,
)
from reelkin.operators.skew import (
    Salting,
    join_spread,
    materialize_if_large,
    estimate_task_count,
)
from reelkin.sources.scratch import (
    append_rows,
    checkpoint_with_aggregates,
    truncate_lineage,
    materialize,
    get_in_memory_bytes,
    new_scratch_path,
)

RESTART_PROBABILITY = 0.15

# Maximum number of Arrow batches of edges that a task merges at a time.
_MAX_BUFFERED_BATCHES = 32


class Links:
    """Directed edges from ``node`` to ``neighbor``, partitioned and cached once for iterative joins.

    Use as a context manager to unpersist the cache on exit. Lost partitions are recomputed from a materialized table.
    """

    def __init__(self, edges: DataFrame):
        table = materialize(edges)
        self._salting = Salting(table, ["node"])
        self._tasks = estimate_task_count(table)
        self._layout = (
            self._salting.split(table)
            .repartition(self._tasks, *self._salting.join_keys)
            .persist()
        )

    def leaving(self, state: DataFrame) -> DataFrame:
        """Join one row per ``node`` to its outgoing edges. Only ``state`` is shuffled; hubs are salted across tasks."""
        keys = self._salting.join_keys
        salted_state = self._salting.replicate(state).repartition(self._tasks, *keys)
        return self._layout.join(salted_state.hint("shuffle_hash"), keys).drop("_salt")

    def __enter__(self) -> "Links":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._layout.unpersist()


def build_directed_edges(pairs: DataFrame) -> DataFrame:
    """Return ``node``, ``neighbor`` and maximum ``score`` for each pair in both directions, excluding self-loops."""
    return symmetrize_pairs(dedup_pairs(pairs)).toDF("node", "neighbor", "score")


def get_distinct_titles(pairs: DataFrame) -> DataFrame:
    """Return each distinct ``title`` from either side of the pairs."""
    return pairs.selectExpr("stack(2, title_i, title_j) AS title").distinct()


def find_title_components(pairs: DataFrame, min_score: float = 5) -> DataFrame:
    """Label titles with their connected component's lowest title (``family``) and size, over edges >= ``min_score``."""
    edges = dedup_pairs(pairs.where(col("score") >= min_score)).select(*PAIR_KEY)
    roots = materialize(connected_components(edges))
    components = roots.groupBy("root").agg(
        F.min("title").alias("family"), F.count("*").alias("family_size")
    )
    return (
        get_distinct_titles(pairs)
        .join(join_spread(roots, components, ["root"]), "title", "left")
        .selectExpr(
            "title",
            "coalesce(family, title) AS family",
            "coalesce(family_size, 1) AS family_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``title`` that has an edge to a ``root`` identifying its connected component.

    Each pass contracts every title into a nearby one using a new pseudo-random order. This shrinks any graph, even a
    long chain, by a constant factor, so the number of passes is logarithmic in the size of the largest component
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, root_mappings = materialize(edges), []
    while not root_mappings or get_in_memory_bytes(edges):
        root_mappings.append(_find_local_roots(edges, step=len(root_mappings)))
        edges = materialize(
            normalize_pair_order(relabel_endpoints(edges, root_mappings[-1]))
            .where("title_i <> title_j")
            .distinct()
        )
    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = join_spread(
            mapping, roots.toDF("root", "final_root"), ["root"], "left"
        )
        roots = joined.selectExpr("title", "coalesce(final_root, root) AS root")
    return roots


def _find_local_roots(edges: DataFrame, step: int) -> DataFrame:
    """Map each title to the lowest-hash title it is connected to within any one batch of edges."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _MAX_BUFFERED_BATCHES)):
            endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[endpoints.indices] = pa.concat_arrays(batch.columns[2:])
            order = np.argsort(hashes)
            (left, right), root = np.argsort(order)[endpoints.indices].reshape(
                2, -1
            ), np.arange(len(order))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            titles = endpoints.dictionary.take(order)
            yield pa.record_batch(
                {
                    "title": titles,
                    "place": hashes[order][root],
                    "root": titles.take(root),
                }
            )

    title_type = edges.schema["title_i"].dataType.simpleString()
    hashed = edges.select(
        *PAIR_KEY,
        *(xxhash64(column, lit(step)).alias(f"{column}_place") for column in PAIR_KEY),
    )
    local_roots = hashed.mapInArrow(
        union_find, f"title {title_type}, place long, root {title_type}"
    )
    return materialize(
        local_roots.groupBy("title").agg(expr("min(struct(place, root)).root AS root"))
    )


def relabel_endpoints(
    edges: DataFrame, mapping: DataFrame, endpoints: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Relabel both endpoints of each edge using a two-column ``mapping`` from old to new labels."""
    columns = edges.columns
    for endpoint in endpoints:
        edges = (
            join_spread(
                materialize_if_large(edges), mapping.toDF(endpoint, "_new"), [endpoint]
            )
            .drop(endpoint)
            .withColumnRenamed("_new", endpoint)
        )
    return edges.select(*columns)


def compute_hop_distances(
    pairs: DataFrame, start: str, min_score: float = 4
) -> DataFrame:
    """Return ``hops`` and ``previous_title`` for each title reachable from ``start`` over edges >= ``min_score``.

    Runs a breadth-first search that appends each level as a partition of one table. Each hop reads only the last two.
    """
    spark = pairs.sparkSession
    schema = "title string, previous_title string"
    start_pair = filter_pairs_by_seeds(pairs, [start]).limit(1)
    frontier = start_pair.select(
        lit(start).alias("title"), expr("string(NULL) AS previous_title")
    )
    path = new_scratch_path(spark, "levels")
    recent_levels = []
    with Links(build_directed_edges(pairs.where(col("score") >= min_score))) as links:
        for hops in count():
            if not append_rows(frontier, f"{path}/hops={hops}"):
                break
            recent_levels = [
                *recent_levels[-1:],
                spark.read.schema(schema).parquet(f"{path}/hops={hops}"),
            ]
            outgoing_edges = links.leaving(
                recent_levels[-1].selectExpr("title AS node")
            )
            candidates = outgoing_edges.selectExpr("neighbor AS title", "node AS via")
            # In an undirected graph, a visited neighbor can only be on the current or previous level.
            for visited in recent_levels:
                candidates = candidates.union(visited.selectExpr("title", "NULL"))
            reached = candidates.groupBy("title").agg(
                F.min("via").alias("previous_title"), expr("any(via IS NULL) AS seen")
            )
            frontier = reached.where("NOT seen").drop("seen")
    return (
        spark.read.schema(f"{schema}, hops int")
        .parquet(path)
        .select("title", "hops", "previous_title")
    )


def _build_transition_graph(pairs: DataFrame) -> tuple[DataFrame, Links]:
    """Return ``node`` ids and edge transition probabilities (``chance``) for the positive-score subgraph."""
    edges = materialize(
        build_directed_edges(pairs.where("score > 0")).withColumnRenamed(
            "node", "title"
        )
    )
    degrees = edges.groupBy("title").agg(
        F.count("*").alias("n_links"), F.sum("score").alias("strength")
    )
    nodes = materialize(degrees.withColumn("node", monotonically_increasing_id()))
    indexed = join_spread(
        edges, nodes.selectExpr("title AS neighbor", "node AS target"), ["neighbor"]
    )
    probability = f"(1 - {RESTART_PROBABILITY}D) * score / strength AS chance"
    return nodes, Links(
        join_spread(indexed, nodes, ["title"]).selectExpr(
            "node", "target AS neighbor", probability
        )
    )


def compute_walk_affinity(
    pairs: DataFrame, seeds: Sequence[str], steps: int = 10
) -> DataFrame:
    """Compute each title's exact probability (``affinity``) after ``steps`` of a random walk restarting at the seeds."""
    is_seed = col("title").isin(list(seeds))
    nodes, links = _build_transition_graph(pairs)
    with links:
        seed_nodes = nodes.where(is_seed)
        distribution = seed_nodes.selectExpr(
            "node", f"1D / {max(seed_nodes.count(), 1)} AS affinity"
        )
        restart = distribution.selectExpr("node", f"affinity * {RESTART_PROBABILITY}D")
        for _ in range(steps):
            contributions = links.leaving(distribution).selectExpr(
                "neighbor AS node", "affinity * chance AS affinity"
            )
            distribution = truncate_lineage(
                contributions.union(restart)
                .groupBy("node")
                .agg(F.sum("affinity").alias("affinity"))
            )
    return distribution.join(nodes, "node").select(
        "title", is_seed.alias("is_seed"), "affinity"
    )


def centrality(
    pairs: DataFrame, tolerance: float = 1e-8, max_steps: int = 200
) -> DataFrame:
    """Compute weighted PageRank over positive-score edges, returning ``title``, ``n_links`` and ``centrality``.

    On an undirected graph PageRank solves a symmetric linear system, so the conjugate gradient method needs less than
    half the passes of power iteration. This is the variant with one reduction per pass (Chronopoulos and Gear, 1989).
    It stops once the residual guarantees that every value is within the relative ``tolerance``.
    """
    nodes, links = _build_transition_graph(pairs)
    with links:
        n_nodes, total_strength = nodes.selectExpr(
            "greatest(count(*), 1)", "coalesce(sum(strength), 1D)"
        ).first()
        min_centrality = RESTART_PROBABILITY / n_nodes
        # Without restarts, PageRank is proportional to strength. Starting there removes the slowest-decaying error term.
        state = nodes.selectExpr(
            "node",
            "strength",
            f"strength / double({total_strength}) AS centrality",
            f"double({min_centrality}) - {RESTART_PROBABILITY}D * centrality AS residual",
            "0D AS heading",
            "0D AS pull",
        )
        step_size = previous_norm = None
        for _ in range(max_steps):
            state, metrics = checkpoint_with_aggregates(
                _apply_system_matrix(state, links),
                "sum(residual * residual / strength) AS norm",
                "sum(residual * response / strength) AS curvature",
                "max(abs(residual)) AS worst",
            )
            if (metrics.worst or 0) <= tolerance * min_centrality:
                return state.join(nodes, "node").select(
                    "title", "n_links", "centrality"
                )
            beta = metrics.norm / previous_norm if previous_norm else 0.0
            step_size = metrics.norm / (
                metrics.curvature - (beta * metrics.norm / step_size if beta else 0.0)
            )
            state, previous_norm = (
                _update_solver_state(state, step_size, beta),
                metrics.norm,
            )
    raise RuntimeError(
        f"centrality did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def _apply_system_matrix(state: DataFrame, links: Links) -> DataFrame:
    """Multiply ``residual`` by the system matrix, which subtracts the inflow from one random walk step."""
    messages = links.leaving(state.select("node", "residual"))
    inflow = messages.groupBy(expr("neighbor AS node")).agg(
        expr("sum(residual * chance) AS inflow")
    )
    return state.join(inflow.hint("shuffle_hash"), "node").selectExpr(
        "*", "residual - inflow AS response"
    )


def _update_solver_state(state: DataFrame, step_size: float, beta: float) -> DataFrame:
    """Step along the new search direction (``heading``). Tracking its matrix product (``pull``) saves a pass."""
    direction = f"(residual + double({beta}) * heading)"
    matvec = f"(response + double({beta}) * pull)"
    return state.selectExpr(
        "node",
        "strength",
        f"centrality + double({step_size}) * {direction} AS centrality",
        f"residual - double({step_size}) * {matvec} AS residual",
        f"{direction} AS heading",
        f"{matvec} AS pull",
    )
