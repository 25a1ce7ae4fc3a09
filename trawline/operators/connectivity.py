"""Shortest distances and connected components of the link graph. Vertex tables have a unique bigint `id`.

A link graph has a dense core, which converges in a few iterations, and tails that can be very long. The searches
therefore traverse the core breadth-first, then cover the rest with shortcut edges whose length doubles each iteration.
"""

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.plans.components import (
    compose_label_mappings,
    find_connected_components,
    with_endpoint_columns,
)
from trawline.plans.iteration import GraphLoop
from trawline.plans.joins import with_group_aggregates
from trawline.plans.ordering import top_k
from trawline.plans.staging import CountedRows, stage, stage_counted, compute_and_stage

# The core traversal ends once the frontier stops growing and holds at most this fraction of the vertices.
TAIL_SHARE = 0.05
# Two shortcuts per vertex are enough to follow a chain in both directions.
SHORTCUTS_PER_VERTEX = 2
# Each extra random vertex ordering partitions the graph more finely in the same iterations, saving whole passes.
ORDERS_PER_PASS = 8
# A graph may have several cores, and hubs outside them. This many pivots share one traversal via a bigint bitmask.
PIVOTS = 32


def _is_frontier_small(loop: GraphLoop, frontier: int, previous_frontier: int) -> bool:
    return frontier <= min(previous_frontier, TAIL_SHARE * loop.vertices.count)


def _iter_pointer_jumping_edges(edges: CountedRows) -> Iterator[DataFrame]:
    """Yield the edges with their `length` indefinitely, each time adding shortcuts twice the previous maximum length.

    This is pointer jumping. Each shortcut represents a real path, so it can only speed up convergence. A path is
    flagged `untried` the first time it is yielded.
    """
    paths = edges.rows.select("src", "dst", F.lit(1).alias("length"))
    yield paths.withColumn("untried", F.lit(True))
    longest_paths = edges.rows.join(
        edges.rows.selectExpr("src AS dst").distinct(), "dst", "left_semi"
    )
    for doublings in range(min(edges.count.bit_length(), 30)):
        sampled = top_k(
            longest_paths, ["src"], [F.xxhash64("dst")], SHORTCUTS_PER_VERTEX
        )
        doubled = sampled.selectExpr("src", "dst AS via").join(
            sampled.selectExpr("src AS via", "dst"), "via"
        )
        shortcuts = stage_counted(
            doubled.where("src != dst").select("src", "dst").distinct()
        )
        if not shortcuts.count:
            break
        longest_paths = shortcuts.rows
        paths = paths.union(longest_paths.withColumn("length", F.lit(2 << doublings)))
        yield paths.withColumn("untried", F.col("length") == 2 << doublings)
    yield from itertools.repeat(paths.withColumn("untried", F.lit(False)))


def _propagate_min_values(
    state: DataFrame,
    edges: CountedRows,
    send_messages: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Lower each vertex value to the minimum it receives from `send_messages(state, paths)`, until convergence.

    A vertex is `new` if the last iteration lowered one of its values. Others only need to send along `untried` paths.
    """
    value_cols = state.drop("id").columns
    is_lowered = " OR ".join(
        f"NOT (min({name}) <=> min(if(is_own, {name}, NULL)))" for name in value_cols
    )
    aggregates = *[F.min(name).alias(name) for name in value_cols], F.expr(
        f"{is_lowered} AS new"
    )

    def run_to_convergence() -> DataFrame:
        current = state.withColumn("new", F.lit(True))
        for paths in _iter_pointer_jumping_edges(edges):
            candidates = (
                current.drop("new")
                .withColumn("is_own", F.lit(True))
                .unionByName(send_messages(current, paths), True)
            )
            step = stage_counted(
                candidates.groupBy("id").agg(*aggregates), lowered=F.count_if("new")
            )
            current = step.rows
            if not step.measures["lowered"]:
                return current.drop("new")

    return compute_and_stage(state.sparkSession, run_to_convergence).rows


def distances(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each vertex's hop count from the nearest `is_start` vertex, and that vertex's id (the lowest on ties).

    Both are null for unreachable vertices.
    """
    initial_cols = (
        "if(is_start, 0, NULL) AS distance",
        "if(is_start, id, NULL) AS nearest_start_id",
    )
    loop = GraphLoop(vertices.selectExpr("id", *initial_cols), edges)
    bfs_result, frontier_distance = _bfs_through_core(loop)
    unreached = bfs_result.where("distance IS NULL").selectExpr("id AS dst")
    remaining_edges = stage_counted(
        loop.stored_edges.join(unreached, "dst", "left_semi")
    )

    def send_messages(state: DataFrame, paths: DataFrame) -> DataFrame:
        reached_paths = paths.join(
            state.where("route IS NOT NULL").withColumnRenamed("id", "src"), "src"
        )
        return reached_paths.selectExpr(
            "dst AS id",
            "struct(route.distance + length AS distance, route.start) AS route",
        )

    route_expr = "if(distance IS NULL, NULL, struct(bigint(distance) AS distance, nearest_start_id AS start)) AS route"
    tails = _propagate_min_values(
        bfs_result.where(
            f"distance IS NULL OR distance = {frontier_distance}"
        ).selectExpr("id", route_expr),
        remaining_edges,
        send_messages,
    )
    return bfs_result.where(f"distance < {frontier_distance}").union(
        tails.selectExpr("id", "int(route.distance)", "route.start")
    )


def _bfs_through_core(loop: GraphLoop) -> tuple[DataFrame, int]:
    """Run a breadth-first search through the core. Returns the vertices and the distance of the final frontier."""
    adjacency = loop.forward()
    current = loop.vertices.rows.repartition("id")
    previous_frontier = 0
    for distance in itertools.count():
        state = loop.step(current, frontier=F.expr(f"count_if(distance = {distance})"))
        if _is_frontier_small(loop, state.measures["frontier"], previous_frontier):
            return loop.finish(state.rows), distance
        previous_frontier = state.measures["frontier"]
        frontier = state.rows.where(f"distance = {distance}").select(
            "id", "nearest_start_id"
        )
        messages = (
            adjacency.send(frontier)
            .groupBy("id")
            .agg(F.expr("min(nearest_start_id) AS offer"))
        )
        current = state.rows.join(messages, "id", "left").selectExpr(
            "id",
            f"coalesce(distance, if(offer IS NULL, NULL, {distance + 1})) AS distance",
            "coalesce(nearest_start_id, offer) AS nearest_start_id",
        )


def _with_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    return vertices.join(labels, "id", "left").withColumn(
        "label", F.coalesce("label", "id")
    )


def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `label`, the minimum id in each vertex's weakly connected component."""
    return _with_labels(
        vertices,
        compute_and_stage(
            vertices.sparkSession, lambda: find_connected_components(edges)
        ).rows,
    )


def weak_component_stats(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum id, size and host count of each vertex's weak component. Vertices must have a `host`."""
    aggregates = {
        "component_id": F.min("id"),
        "n_docs": F.count("*"),
        "n_hosts": F.count_distinct("host"),
    }
    return with_group_aggregates(
        weak_components(vertices, edges), "label", "id", **aggregates
    ).select("id", *aggregates)


def strong_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` that identifies each vertex's strongly connected component.

    The core is contracted first. Each later pass contracts more components and colours the remaining vertices so that
    no component spans two colours. Only same-colour edges that may lie on a cycle are kept for the next pass.
    """
    loop = GraphLoop(vertices.select("id"), edges)
    label_mappings = [_merge_core(loop)]
    edges = loop.stored_edges
    while True:
        same_colour_edges = with_endpoint_columns(edges, label_mappings[-1]).where(
            "src_colour = dst_colour AND src_label != dst_label"
        )
        remaining_edges = _without_loose_ends(
            stage(
                same_colour_edges.selectExpr(
                    "src_label AS src", "dst_label AS dst"
                ).distinct()
            )
        )
        if not remaining_edges.count:
            labels = reduce(
                lambda acc, mapping: compose_label_mappings(mapping, acc),
                reversed(label_mappings),
            )
            return _with_labels(vertices, labels.select("id", "label"))
        label_mappings.append(
            _merge_and_colour(remaining_edges, seed=len(label_mappings))
        )
        edges = remaining_edges.rows


def _without_loose_ends(edges: DataFrame) -> CountedRows:
    internal_vertices = edges.selectExpr("src AS id").intersect(edges.select("dst"))
    return stage_counted(
        with_endpoint_columns(edges, internal_vertices, "left_semi").select(
            "src", "dst"
        )
    )


def _merge_core(loop: GraphLoop) -> DataFrame:
    """Set `label` to a pivot's id for the vertices that both its forward and its backward search reach.

    The pivots are the highest-degree vertices, which nearly always lie in the large components (Slota, Rajamanickam and
    Madduri, 2014). `down` is a bitmask of the pivots that reach a vertex, and `up` of those that the vertex reaches.
    """
    forward = loop.forward()
    backward = loop.backward()
    degrees = forward.out_weights.join(
        backward.out_weights.withColumnRenamed("out_weight", "in_weight"), "id"
    )
    pivot_rows = degrees.orderBy(
        F.expr("double(in_weight) * out_weight").desc(), "id"
    ).take(PIVOTS)
    pivots_expr = (
        f"CAST(array({', '.join(f'{row.id}L' for row in pivot_rows)}) AS array<bigint>)"
    )
    pivot_bit = F.expr(
        f"shiftright(shiftleft(1L, int(array_position({pivots_expr}, id))), 1)"
    )
    initial_cols = dict.fromkeys(["down", "up", "new_down", "new_up"], pivot_bit)
    current, max_frontier = loop.vertices.rows.repartition("id").withColumns(
        initial_cols
    ), {"new_down": 0, "new_up": 0}
    while True:
        state = loop.step(
            current,
            **{
                direction: F.count_if(F.col(direction) != 0)
                for direction in max_frontier
            },
        )
        # A home page has high in-degree and low out-degree, so one search can finish before the other starts to expand.
        if all(
            _is_frontier_small(loop, state.measures[direction], max_frontier[direction])
            for direction in max_frontier
        ):
            lowest_bit = "bit_count((down & up) ^ ((down & up) - 1))"
            label_expr = f"if((down & up) = 0, id, element_at({pivots_expr}, {lowest_bit})) AS label"
            return loop.finish(state.rows.selectExpr("id", label_expr, "0 AS colour"))
        max_frontier = {
            direction: max(max_frontier[direction], state.measures[direction])
            for direction in max_frontier
        }
        forward_messages = forward.send(
            state.rows.where("new_down != 0").selectExpr("id", "new_down AS below")
        )
        backward_messages = backward.send(
            state.rows.where("new_up != 0").selectExpr("id", "new_up AS above")
        )
        aggregates = F.bit_or("below").alias("below"), F.bit_or("above").alias("above")
        messages = (
            forward_messages.unionByName(backward_messages, True)
            .groupBy("id")
            .agg(*aggregates)
        )
        current = state.rows.join(messages, "id", "left").selectExpr(
            "id",
            "down | coalesce(below, 0) AS down",
            "up | coalesce(above, 0) AS up",
            "~down & coalesce(below, 0) AS new_down",
            "~up & coalesce(above, 0) AS new_up",
        )


def _merge_and_colour(edges: CountedRows, seed: int) -> DataFrame:
    """Assign each vertex a `colour` derived from the minimum hashes of its ancestors and of its descendants.

    If both minima come from the same vertex under some hash function, that vertex is the `label`. Hashing a bigint is
    a permutation, so there are no collisions.
    """
    orderings = range(ORDERS_PER_PASS)
    hash_exprs = [f"xxhash64({seed}, {n}, id)" for n in orderings]
    ancestor_cols = [f"ancestor_{n}" for n in orderings]
    descendant_cols = [f"descendant_{n}" for n in orderings]

    def send_messages(state: DataFrame, paths: DataFrame) -> DataFrame:
        forward, backward = (
            paths.join(state.withColumnRenamed("id", key), key).where("new OR untried")
            for key in ("src", "dst")
        )
        return forward.selectExpr("dst AS id", *ancestor_cols).unionByName(
            backward.selectExpr("src AS id", *descendant_cols), True
        )

    endpoints = edges.rows.selectExpr("explode(array(src, dst)) AS id").distinct()
    min_hashes = _propagate_min_values(
        endpoints.selectExpr("id", *hash_exprs, *hash_exprs).toDF(
            "id", *ancestor_cols, *descendant_cols
        ),
        edges,
        send_messages,
    )
    root_hash = F.coalesce(
        *[
            F.expr(f"if({anc} = {desc}, {anc}, NULL)")
            for anc, desc in zip(ancestor_cols, descendant_cols)
        ]
    )
    coloured = min_hashes.select(
        "id",
        root_hash.alias("anchor"),
        F.xxhash64(*ancestor_cols, *descendant_cols).alias("colour"),
    )
    roots = coloured.where(f"anchor IN ({', '.join(hash_exprs)})").withColumnRenamed(
        "id", "root"
    )
    labelled = coloured.join(roots, ["anchor", "colour"], "left")
    return stage(labelled.selectExpr("id", "coalesce(root, id) AS label", "colour"))


def find_rank_traps(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's strong component, its size, and `is_trap`: multiple pages with no edge leaving them."""
    edges = stage(edges)
    labels = stage(strong_components(vertices, edges))
    cross_component_edges = with_endpoint_columns(edges, labels).where(
        "src_label != dst_label"
    )
    exit_vertices = cross_component_edges.selectExpr(
        "src AS id", "true AS is_exit"
    ).distinct()
    is_trap = (F.count("*") > 1) & (F.count("is_exit") == 0)
    aggregates = {
        "component_id": F.min("id"),
        "n_docs": F.count("*"),
        "is_trap": is_trap,
    }
    return with_group_aggregates(
        labels.join(exit_vertices, "id", "left"), "label", "id", **aggregates
    ).select("id", *aggregates)
