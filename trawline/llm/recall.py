"""Measure nearest-neighbour recall for a set of queries against a blocked brute-force scan of all vectors."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.vectors import (
    BLOCK_VALUES,
    rowwise_cosine,
    unit_vectors,
    filter_valid_vectors,
)
from trawline.plans.ordering import top_k
from trawline.plans.staging import CountedRows
from trawline.session import get_shuffle_partitions

# Minimum query block size, in vector components, that justifies another pass over the vectors.
MIN_QUERY_BLOCK_VALUES = 2**16
TASKS_PER_CORE = 4

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Takes unit vectors, unit queries and per-query masks of rows to skip; yields each query's top row indices and cosines.
SearchFunction = Callable[
    [np.ndarray, np.ndarray, Iterator[np.ndarray]],
    Iterator[tuple[np.ndarray, np.ndarray]],
]


def _brute_force_search(
    k: int, units: np.ndarray, queries: np.ndarray, skipped: Iterator[np.ndarray]
) -> Iterator[tuple]:
    for query, skip_mask in zip(queries, skipped):
        rows = np.flatnonzero(~skip_mask)
        cosines = rowwise_cosine(units[rows], query)
        order = np.lexsort((rows, -cosines))[:k]
        yield rows[order], cosines[order]


def block_counts(vector_values: int, query_values: int, cores: int) -> tuple[int, int]:
    """Return the number of vector blocks and query blocks, given the total component count of each side.

    Each query block shuffles all vectors again, so query blocks are kept full unless that would leave cores idle.
    """
    vector_blocks = 1 + vector_values // BLOCK_VALUES
    blocks_to_fill_cores = min(
        math.ceil(TASKS_PER_CORE * cores / vector_blocks),
        1 + query_values // MIN_QUERY_BLOCK_VALUES,
    )
    return vector_blocks, max(1 + query_values // BLOCK_VALUES, blocks_to_fill_cores)


def _search_blocks(
    vectors: CountedRows,
    queries: CountedRows,
    dimensions: int,
    k: int,
    search: SearchFunction,
) -> DataFrame:
    def search_block_pair(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(vector_table):
            return _HITS_SCHEMA.empty_table()
        vector_table = vector_table.sort_by("vec_id")
        ids = vector_table["vec_id"].to_numpy()
        query_ids = query_table["vec_id"].to_numpy()
        units, query_units = (
            unit_vectors(side["embedding"], dimensions)
            for side in (vector_table, query_table)
        )
        rows, cosines = zip(
            *search(units, query_units, (ids == query_id for query_id in query_ids))
        )
        hit_query_ids = np.repeat(query_ids, [len(hit_rows) for hit_rows in rows])
        return pa.table(
            [hit_query_ids, ids[np.concatenate(rows)], np.concatenate(cosines)],
            schema=_HITS_SCHEMA,
        )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1)))

    cores = vectors.rows.sparkSession.sparkContext.defaultParallelism
    vector_blocks, query_blocks = block_counts(
        vectors.count * dimensions, queries.count * dimensions, cores
    )
    vector_side = vectors.rows.select(
        "*",
        hash_to_block(vector_blocks).alias("block"),
        explode_blocks(query_blocks).alias("query_block"),
    )
    query_side = queries.rows.select(
        "*",
        explode_blocks(vector_blocks).alias("block"),
        hash_to_block(query_blocks).alias("query_block"),
    )
    # Block pairs are small but CPU-heavy, so assign them round-robin: hash partitioning would skew the load across
    # tasks, and adaptive query execution would coalesce partitions by size.
    num_tasks = min(
        vector_blocks * query_blocks, get_shuffle_partitions(vector_side.sparkSession)
    )
    task_id = ((F.col("block") * query_blocks + F.col("query_block")) % num_tasks).cast(
        "int"
    )
    partitioned = (
        side.withColumn("task", task_id).repartitionById(num_tasks, "task")
        for side in (query_side, vector_side)
    )
    query_side, vector_side = (
        side.groupBy("task", "block", "query_block") for side in partitioned
    )
    hits = query_side.cogroup(vector_side).applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score double"
    )
    return top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(
    results: DataFrame, vectors: DataFrame, queries: DataFrame, k: int
) -> float:
    """Return recall@k: the fraction of the exact `k` nearest neighbours of `queries` that appear in `results`."""
    valid_vectors = filter_valid_vectors(vectors)
    valid_queries = filter_valid_vectors(queries)
    dimensions = max(
        valid_vectors.measures["dimensions"], valid_queries.measures["dimensions"]
    )
    join_keys = ["query_id", "vec_id"]
    ground_truth = _search_blocks(
        valid_vectors, valid_queries, dimensions, k, partial(_brute_force_search, k)
    ).select(*join_keys)
    num_expected, num_matched = (
        ground_truth.join(results.select(*join_keys, "rank"), join_keys, "left")
        .agg(F.count("*"), F.count("rank"))
        .first()
    )
    return num_matched / num_expected if num_expected else 1.0
