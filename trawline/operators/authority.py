"""Static authority scores from the link graph. Vertex tables have a unique `id`."""

import logging
import math
from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.plans.iteration import Adjacency, GraphLoop
from trawline.plans.staging import CountedRows
from trawline.settings import DAMPING, PAGERANK_ITERATIONS

log = logging.getLogger(__name__)

# Closed subsets of pages produce error terms that decay by exactly the damping factor per iteration. Extrapolating
# from ranks 6 iterations apart cancels the terms of period 1, 2, 3 and 6 (Haveliwala, Kamvar, Klein, Manning and
# Golub, 2003). The regular iterations in between offset any amplification of other periods.
EXTRAPOLATION_SPAN = 6
# The estimated error must fall below the requested tolerance by this factor.
SAFETY_FACTOR = 3
MIN_TOLERANCE = 1e-10
# log2 of the number of registers in a HyperLogLog reachability sketch; 11 gives a standard error of 2.3%.
SKETCH_BITS = 11


@dataclass(frozen=True)
class Ranking:
    """PageRank result: the vertices with their `authority`, the iteration count, and the last total rank change."""

    ranks: DataFrame
    steps: int
    last_change: float


def valid_authority(score: Column) -> Column:
    """Return the score if it is positive and finite, otherwise null. Spark orders NaN above infinity."""
    return F.when((score > 0) & (score < float("inf")), score)


class _PowerIteration:
    """PageRank power iteration. Dangling-node rank is summed while an iteration is saved, and used in the next."""

    def __init__(
        self,
        vertices: DataFrame,
        edges: DataFrame,
        damping: float,
        restart: Column | None,
        start: Column | None,
    ):
        if not 0 < damping < 1:
            raise ValueError("damping must lie strictly between 0 and 1")
        restart = F.lit(1.0) if restart is None else restart.cast("double")
        weighted = vertices.withColumns(
            {"_restart": restart, "_start": restart if start is None else start}
        )
        self._loop = GraphLoop(
            weighted, edges, restarts=F.sum("_restart"), largest=F.max("_start")
        )
        self._links = self._loop.forward()
        self._vertices = _normalize_distributions(
            self._loop.vertices, warm=start is not None
        )
        self._inflow = F.sum(
            F.col("share") * F.col("weight") if "weight" in edges.columns else "share"
        ).alias("inflow")
        self._damping = damping
        self.steps = 0
        self._save(
            self._vertices.join(self._links.out_weights, "id", "left"),
            "start_rank",
            change="0D",
        )

    def step(self) -> None:
        contributions = self._links.send(
            self.state.rows.selectExpr("id", "authority / out_weight AS share")
        )
        teleport_mass = (
            1 - self._damping + self._damping * self.state.measures["stranded"]
        )
        rank_expr = (
            f"{teleport_mass!r}D * _restart + {self._damping!r}D * coalesce(inflow, 0)"
        )
        with_inflow = self.state.rows.join(
            contributions.groupBy("id").agg(self._inflow), "id", "left"
        )
        self._save(with_inflow, rank_expr, change=f"abs({rank_expr} - authority)")
        self.steps += 1

    def remember(self, steps: int) -> None:
        """Retain the states of the previous `steps` iterations so that they can still be read."""
        self._loop.kept_steps = steps + 1

    def extrapolate(self, earlier_ranks: DataFrame, steps_ago: int) -> None:
        """Remove the error term that has decayed by the damping factor in each iteration since `earlier_ranks`."""
        decay = self._damping**steps_ago
        joined = self.state.rows.join(
            earlier_ranks.selectExpr("id", "authority AS earlier"), "id"
        )
        self._save(
            joined,
            f"(authority - {decay!r}D * earlier) / {1 - decay!r}D",
            change="change",
        )

    def estimated_error(self) -> float:
        """Estimate the maximum relative error, assuming that future changes decay by the damping factor."""
        return self.state.measures["worst_change"] * self._damping / (1 - self._damping)

    def finish(self) -> Ranking:
        change = self.state.measures["total_change"]
        log.info(
            "PageRank took %d steps; the last changed the ranks by %.3g in total",
            self.steps,
            change,
        )
        ranks = self._vertices.drop("_restart", "_start").join(
            self.state.rows.select("id", "authority"), "id"
        )
        return Ranking(self._loop.finish(ranks), self.steps, change)

    def _save(self, df: DataFrame, rank_expr: str, change: str) -> None:
        self.state = self._loop.step(
            df.selectExpr(
                "id",
                "_restart",
                "out_weight",
                f"{rank_expr} AS authority",
                f"{change} AS change",
            ),
            stranded=F.expr("coalesce(sum(if(out_weight IS NULL, authority, 0)), 0)"),
            total_change=F.expr("coalesce(sum(change), 0)"),
            worst_change=F.expr("coalesce(max(try_divide(change, abs(authority))), 0)"),
        )


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    steps: int = PAGERANK_ITERATIONS,
    damping: float = DAMPING,
    restart: Column | None = None,
    start: Column | None = None,
) -> Ranking:
    """Run PageRank for a fixed number of iterations, weighted if the edges have a `weight`. Ranks sum to 1.

    Teleportation and dangling-node rank are distributed in proportion to `restart`, which is uniform by default.
    The initial ranks, returned as `start_rank`, are proportional to `start`, with nulls imputed as its mean.
    `start` defaults to `restart`.
    """
    solver = _PowerIteration(vertices, edges, damping, restart, start)
    for _ in range(steps):
        solver.step()
    return solver.finish()


def converged_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    tolerance: float,
    damping: float = DAMPING,
    start: Column | None = None,
) -> Ranking:
    """Run `pagerank` until every vertex, however low its rank, converges to within the relative `tolerance`."""
    if tolerance < MIN_TOLERANCE:
        raise ValueError(f"a tolerance below {MIN_TOLERANCE} is lost in rounding")
    solver = _PowerIteration(vertices, edges, damping, None, start)
    solver.remember(EXTRAPOLATION_SPAN)
    extrapolation_interval = _extrapolation_cycle(damping)
    recent_states = deque(maxlen=EXTRAPOLATION_SPAN)
    while True:
        recent_states.append(solver.state.rows)
        solver.step()
        if solver.estimated_error() * SAFETY_FACTOR <= tolerance:
            return solver.finish()
        if solver.steps % extrapolation_interval == 0:
            solver.extrapolate(recent_states[0], EXTRAPOLATION_SPAN)


def _extrapolation_cycle(damping: float) -> int:
    """Return the minimum extrapolation interval over which even the most amplified error term decays to a third."""
    amplification = 2 / (1 - damping**EXTRAPOLATION_SPAN)
    return max(EXTRAPOLATION_SPAN, math.ceil(math.log(3 * amplification, 1 / damping)))


def _normalize_distributions(vertices: CountedRows, warm: bool) -> DataFrame:
    """Normalize `_restart`, and `_start` as `start_rank`, to sum to 1. All-zero weights remain zero."""
    restart = start = F.col("_restart") / (vertices.measures["restarts"] or 1.0)
    if warm and vertices.measures["largest"]:
        # Divide by the largest weight first so that summing very large scores cannot overflow.
        scaled_start = F.col("_start") / vertices.measures["largest"]
        mean = vertices.rows.agg(F.avg(scaled_start)).first()[0]
        start = F.coalesce(scaled_start, F.lit(mean)) / (mean * vertices.count)
    return vertices.rows.withColumns({"_restart": restart, "start_rank": start})


def hits(
    vertices: DataFrame, edges: DataFrame, steps: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute Kleinberg's HITS `hub` and `authority` scores, each normalized to sum to 1."""
    if steps < 1:
        raise ValueError("at least one step is needed")
    loop = GraphLoop(vertices, edges)
    forward = loop.forward()
    backward = loop.backward()

    def propagate(scores: DataFrame, adjacency: Adjacency) -> DataFrame:
        return adjacency.send(scores).groupBy("id").agg(F.expr("sum(score) AS score"))

    def normalize(scores: DataFrame) -> DataFrame:
        staged = loop.step(scores, total=F.sum("score"))
        return staged.rows.selectExpr(
            "id", f"score / {staged.measures['total'] or 1.0!r}D AS score"
        )

    # The scale of the authority scores cancels out in the hub scores, so only the final ones need normalizing.
    hubs = loop.vertices.rows.selectExpr("id", "1D AS score")
    for _ in range(steps - 1):
        hubs = normalize(propagate(propagate(hubs, forward), backward))
    authorities = normalize(propagate(hubs, forward))
    hubs = normalize(propagate(authorities, backward))
    return loop.finish(
        loop.vertices.rows.join(hubs.withColumnRenamed("score", "hub"), "id", "left")
        .join(authorities.withColumnRenamed("score", "authority"), "id", "left")
        .fillna(0.0, ["hub", "authority"])
    )


def harmonic_centrality(
    vertices: DataFrame, edges: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Estimate, for each vertex, the sum of 1/distance over all vertices that reach it (Boldi and Vigna, 2013).

    Each vertex holds a HyperLogLog sketch of the vertices within an increasing radius. Vertices added to the sketch
    in iteration `d` are at distance `d`, and only sketches that grew are propagated.
    """
    hash_agg_conf = {
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 ** (26 - sketch_bits)
        )
    }
    loop = GraphLoop(vertices.select("id"), edges.select("src", "dst"), hash_agg_conf)
    adjacency = loop.forward()
    initial = loop.vertices.rows.groupBy("id").agg(
        F.hll_sketch_agg(F.xxhash64("id"), sketch_bits).alias("ball")
    )
    state = loop.step(
        initial.selectExpr("*", "1L AS size", "0D AS centrality", "true AS grew"),
        grew=F.count_if("grew"),
    )
    distance = 0
    while state.measures["grew"]:
        distance += 1
        messages = adjacency.send(state.rows.where("grew").select("id", "ball"))
        received = messages.groupBy("id").agg(F.hll_union_agg("ball").alias("received"))
        merged = (
            state.rows.join(received, "id", "left")
            .withColumn("ball", F.expr("coalesce(hll_union(ball, received), ball)"))
            .withColumn("gain", F.expr("greatest(hll_sketch_estimate(ball) - size, 0)"))
        )
        centrality_expr = f"centrality + gain / {distance} AS centrality"
        updated = merged.selectExpr(
            "id", "ball", "size + gain AS size", centrality_expr, "gain > 0 AS grew"
        )
        state = loop.step(updated, grew=F.count_if("grew"))
    return loop.finish(state.rows.select("id", "centrality"))
