"""Approximate nearest neighbours by cosine similarity, using binary codes, a distributed multi-index and reranking.

Every vector is encoded once. The index stores only the codes; exact cosines are computed only for candidate pairs.

No fixed search radius suits all data. Codes at an angle t differ in each bit with probability about t / pi. Each query
therefore first probes its own buckets for any k neighbours, widening the probe if needed, and then retrieves every code
within the Hamming radius likely to contain anything nearer than the k-th of them. This is fast when neighbours are
close. When all vectors are nearly orthogonal, it maintains recall by probing most buckets, and reranks several percent
of all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.llm.cells import CellQueryHandler, cogroup_by_cell, slice_by_cost
from trawline.llm.examples import bounded_sample
from trawline.llm.multi_index import MultiIndex, learn_rotation, pack_codes
from trawline.llm.texts import concat_ranges
from trawline.llm.vectors import (
    BLOCK_VALUES,
    rowwise_cosine,
    unit_vectors,
    filter_valid_vectors,
)
from trawline.plans.compute import repartition_by_row_count
from trawline.plans.ordering import top_k
from trawline.plans.staging import CountedRows, stage, stage_counted

CODE_BITS = 256
# Standard deviations added to the expected Hamming distance of the k-th neighbour; 2 misses about 2% of them.
RADIUS_Z_SCORE = 2.0
TRAINING_VECTORS = 8192
# The probe radius grows by this factor each round, until the search radius is within this factor of the probed radius.
WIDENING_FACTOR = 3


@dataclass(frozen=True)
class _Reranker:
    """Computes exact cosines between staged `queries` and `vectors` by routing queries to the vectors' blocks."""

    vectors: CountedRows
    queries: DataFrame
    dimensions: int
    k: int

    @property
    def blocks(self) -> int:
        return 1 + self.vectors.count * self.dimensions // BLOCK_VALUES

    def best(self, candidates: DataFrame) -> DataFrame:
        """Score the candidate `rows` listed per `query` and `block`.

        Returns at least the top `k` for each query, with `vec_id`, `query_id` and `score`.
        """
        dimensions, k = self.dimensions, self.k

        def build_handler(block: pa.Table) -> CellQueryHandler:
            block = block.sort_by("row")
            row_keys = block["row"].to_numpy()
            vec_ids = block["vec_id"].to_numpy()
            normalized = unit_vectors(block["embedding"], dimensions)

            def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
                for chunk in slice_by_cost(
                    pc.list_value_length(batch["rows"]).to_numpy(),
                    BLOCK_VALUES // dimensions + 1,
                ):
                    key_lists, query_ids = (
                        batch["rows"][chunk],
                        batch["vec_id"][chunk].to_numpy(),
                    )
                    starts, ends = (
                        np.searchsorted(row_keys, key_lists.flatten(), side)
                        for side in ("left", "right")
                    )
                    query_idx = np.repeat(
                        pc.list_parent_indices(key_lists).to_numpy(), ends - starts
                    )
                    vec_idx = concat_ranges(starts, ends - starts)
                    is_not_self = vec_ids[vec_idx] != query_ids[query_idx]
                    query_idx = query_idx[is_not_self]
                    vec_idx = vec_idx[is_not_self]
                    scores = rowwise_cosine(
                        normalized[vec_idx],
                        unit_vectors(batch["embedding"][chunk], dimensions)[query_idx],
                    )
                    top_idx = np.lexsort((vec_ids[vec_idx], -scores, query_idx))[
                        concat_ranges(0, np.bincount(query_idx)) < k
                    ]
                    query_cols = {
                        "query": batch["query"][chunk].take(query_idx[top_idx]),
                        "query_id": query_ids[query_idx[top_idx]],
                    }
                    yield pa.record_batch(
                        query_cols
                        | {
                            "vec_id": vec_ids[vec_idx[top_idx]],
                            "score": scores[top_idx],
                        }
                    )

            return score_batch

        candidate_keys = F.array_distinct(F.flatten(F.collect_list("rows"))).alias(
            "rows"
        )
        cell_queries = (
            candidates.groupBy("query", F.col("block").alias("cell"))
            .agg(candidate_keys)
            .join(self.queries, "query")
        )
        cell_vectors = self.vectors.rows.drop("code").withColumn(
            "cell", F.pmod("row", F.lit(self.blocks))
        )
        schema = "query bigint, query_id bigint, vec_id bigint, score double"
        return cogroup_by_cell(
            cell_vectors, cell_queries.drop("code"), build_handler, schema
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    code_bits: int = CODE_BITS,
    z_score: float = RADIUS_Z_SCORE,
    training_vectors: int = TRAINING_VECTORS,
) -> DataFrame:
    """Return each query's approximate top `k`: `query_id`, 1-based `rank`, `vec_id` and the exact cosine as `score`.

    Both inputs have a `vec_id` and an `embedding`. A query never matches its own id, and gets all vectors if there are
    fewer than `k`. Ties are broken by the smaller id. Rows with a null id, or whose vector is null, zero, or has a null
    or non-finite component, are ignored. Vectors with duplicate ids are matched separately, while queries with
    duplicate ids share one result list. Shorter vectors are treated as zero-padded, so one very long vector makes all
    blocks smaller and the search slower, but does not increase memory per task.

    The rotation is learned from at most `training_vectors` vectors, or fewer if they are very long. Every distinct
    vector is indexed; duplicates are indexed only under their k + 1 smallest ids, since no other id can win a tie.
    """
    valid_vectors = filter_valid_vectors(vectors)
    valid_queries = filter_valid_vectors(queries)
    dimensions = max(
        valid_vectors.measures["dimensions"], valid_queries.measures["dimensions"]
    )
    sample = bounded_sample(
        valid_vectors.rows,
        valid_vectors.count,
        min(training_vectors, 8 * BLOCK_VALUES // dimensions),
        "vec_id",
    )
    rotation = learn_rotation(
        unit_vectors(sample.toArrow()["embedding"], dimensions), code_bits
    )

    def encode(embeddings: pa.Array) -> pa.Array:
        blocks = (
            embeddings[chunk]
            for chunk in slice_by_cost(
                np.full(len(embeddings), dimensions), BLOCK_VALUES
            )
        )
        return pa.concat_arrays(
            [
                pack_codes(unit_vectors(block, dimensions) @ rotation > 0)
                for block in blocks
            ]
        )

    code = F.arrow_udf(encode, "binary")("embedding")
    duplicate_rank = F.dense_rank().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    eligible = repartition_by_row_count(
        valid_vectors.rows.withColumn("copy", duplicate_rank).where(
            F.col("copy") <= k + 1
        ),
        valid_vectors.count,
    )
    # Hash collisions are harmless: a query that matches one of the colliding rows just scores both.
    encoded_vectors = stage_counted(
        eligible.drop("copy").withColumns(
            {"code": code, "row": F.xxhash64("vec_id", "embedding")}
        )
    )
    encoded_queries = stage(
        valid_queries.rows.distinct().withColumns(
            {"code": code, "query": F.monotonically_increasing_id()}
        )
    )

    index = MultiIndex.build(encoded_vectors, code_bits)
    reranker = _Reranker(encoded_vectors, encoded_queries, dimensions, k)
    queries_with_radius = _with_search_radius(
        encoded_queries.select("query", "code"), index, reranker, z_score
    )
    hits = reranker.best(index.search(queries_with_radius, reranker.blocks))
    return top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _with_search_radius(
    queries: DataFrame, index: MultiIndex, reranker: _Reranker, z_score: float
) -> DataFrame:
    """Add a `radius` estimated from each query's k-th best probed neighbour, or the full code width if it has none."""
    bits = index.substrings.bits
    probe_limit = index.substrings.tables
    pending = queries.withColumn("radius", F.lit(bits))
    resolved = pending.limit(0)
    while True:
        probes = pending.withColumn("radius", F.lit(probe_limit - 1))
        hits = reranker.best(
            index.search(probes, reranker.blocks, nearest=reranker.k + 1)
        )
        kth_hits = top_k(hits, ["query"], [F.desc("score")], reranker.k).where(
            F.col("rank") == reranker.k
        )
        radius = F.least(
            "radius", _hamming_radius(F.col("score"), bits, z_score)
        ).alias("radius")
        probe_limit *= WIDENING_FACTOR
        exceeds_limit = F.col("radius") >= probe_limit
        estimates = pending.join(kth_hits, "query", "left").select(
            "query", "code", radius
        )
        staged = stage_counted(estimates, far=F.count_if(exceeds_limit))
        # Another round shuffles every hash table, which costs more than a wide search for a handful of queries.
        if staged.measures["far"] <= index.substrings.tables or 2 * probe_limit >= bits:
            return resolved.union(staged.rows)
        resolved = resolved.union(staged.rows.where(~exceeds_limit))
        pending = staged.rows.where(exceeds_limit)


def _hamming_radius(cosine: Column, bits: int, z_score: float) -> Column:
    flip_prob = (
        F.acos(F.when(cosine > 1, 1.0).when(cosine < -1, -1.0).otherwise(cosine))
        / math.pi
    )
    return F.ceil(
        bits * flip_prob + z_score * F.sqrt(bits * flip_prob * (1 - flip_prob))
    ).cast("int")
