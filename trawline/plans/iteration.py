"""Iterative graph processing with one shuffle per step."""

import math
from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.plans.staging import (
    CountedRows,
    checkpoint_counted,
    remove_checkpoint,
    stage,
    stage_counted,
)
from trawline.session import create_child_session

MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 4_000_000
MIN_TARGETS_PER_LIST = 20_000
STEPS_PER_SIZE_RESET = 12
RETAINED_STEPS = 2

_LOOP_SETTINGS = {
    # Checkpoints preserve their partitioning only when AQE is disabled. A step does not need its skew handling:
    # long adjacency lists are split up front, and messages to a hot vertex are combined before the shuffle.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
}


class Adjacency:
    """Adjacency lists (`targets`, plus `weights` for weighted edges), checkpointed once and partitioned by `id`.

    A vertex with too many targets for one task has its list split across all tasks. The degree threshold grows with
    the graph, so there are at most four such high-degree vertices per partition and their state is safe to broadcast.
    """

    def __init__(self, edges: DataFrame, edge_count: int, num_partitions: int):
        self._lists_of = (
            {"targets": "dst", "weights": "weight"}
            if "weight" in edges.columns
            else {"targets": "dst"}
        )
        edges = edges.withColumnRenamed("src", "id")
        out_weight = F.sum("weight") if "weight" in edges.columns else F.count("*")
        degrees = edges.groupBy("id").agg(
            F.count("*").alias("degree"), out_weight.alias("out_weight")
        )
        degree_stats = checkpoint_counted(degrees, widest=F.max("degree"))
        self.out_weights = degree_stats.rows.drop("degree")

        threshold = max(MIN_TARGETS_PER_LIST, edge_count // (4 * num_partitions))
        self._is_wide = self._wide_lists = None
        if (degree_stats.measures["widest"] or 0) > threshold:
            self._is_wide = F.col("id").isin(
                [
                    row.id
                    for row in degree_stats.rows.where(
                        F.col("degree") > threshold
                    ).collect()
                ]
            )
            block = F.pmod(F.xxhash64("dst"), F.lit(4 * num_partitions)).alias("_block")
            self._wide_lists = self._collect(edges.where(self._is_wide), block)
            edges = edges.where(~self._is_wide)
        self._lists = self._collect(edges)

    def _collect(self, edges: DataFrame, *block: Column) -> DataFrame:
        list_aggs = [
            F.collect_list(column).alias(name)
            for name, column in self._lists_of.items()
        ]
        grouped = edges.groupBy("id", *block).agg(*list_aggs).drop("_block")
        return checkpoint_counted(grouped.sortWithinPartitions("id")).rows

    def send(self, state: DataFrame) -> DataFrame:
        """Send each `state` row along its vertex's out-edges: `id` becomes the target and `weight` the edge weight."""
        joined = self._lists.join(state, "id")
        if self._wide_lists is not None:
            joined = joined.unionByName(
                self._wide_lists.join(F.broadcast(state.where(self._is_wide)), "id")
            )
        is_weighted = "weights" in self._lists_of
        edge_expr = (
            "inline(arrays_zip(targets, weights)) AS (id, weight)"
            if is_weighted
            else "explode(targets) AS id"
        )
        return joined.selectExpr(
            edge_expr, *[name for name in state.columns if name != "id"]
        )


class GraphLoop:
    """A graph prepared for iteration: `vertices` with a unique `id`, and distinct `edges` between them.

    The loop runs in its own session, with a partition count sized for the graph. Vertex state and adjacency lists
    are co-partitioned, so a step shuffles only its messages. Only `stored_edges` and the result of `finish` belong
    to the caller's session. Checkpoints are removed for all but the last `kept_steps` steps.
    """

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        settings: dict | None = None,
        **vertex_measures: Column,
    ):
        self._home = vertices.sparkSession
        session = create_child_session(self._home, _LOOP_SETTINGS | (settings or {}))
        self.vertices = stage_counted(vertices, **vertex_measures).in_session(session)
        staged_edges = stage_counted(edges)
        self.stored_edges = staged_edges.rows
        self._edges = staged_edges.in_session(session)
        row_count = self.vertices.count + self._edges.count
        parallelism = min(
            session.sparkContext.defaultParallelism,
            math.ceil(row_count / MIN_ROWS_PER_TASK),
        )
        self._partitions = max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))
        session.conf.set("spark.sql.shuffle.partitions", self._partitions)
        self._steps, self._states = 0, deque()
        self.kept_steps = RETAINED_STEPS

    def forward(self) -> Adjacency:
        return Adjacency(self._edges.rows, self._edges.count, self._partitions)

    def backward(self) -> Adjacency:
        reversed_edges = self._edges.rows.withColumns(
            {"src": F.col("dst"), "dst": F.col("src")}
        )
        return Adjacency(reversed_edges, self._edges.count, self._partitions)

    def step(self, state: DataFrame, **measures: Column) -> CountedRows:
        """Checkpoint the next state to truncate its lineage, computing `measures` along the way."""
        self._steps += 1
        if self._steps % STEPS_PER_SIZE_RESET == 0:
            # A checkpoint inherits the planner's size estimate, whose digits double with every self-join until
            # planning stalls. Staging the state resets the estimate to its actual size.
            state = stage(state).repartition("id")
        checkpoint = checkpoint_counted(state, **measures)
        self._states.append(checkpoint.rows)
        self._keep_last(self.kept_steps)
        return checkpoint

    def finish(self, result: DataFrame) -> DataFrame:
        """Return `result` in the caller's session and remove all state checkpoints. No state is usable afterwards."""
        staged_result = stage_counted(result).in_session(self._home).rows
        self._keep_last(0)
        return staged_result

    def _keep_last(self, steps: int) -> None:
        while len(self._states) > steps:
            remove_checkpoint(self._states.popleft())
