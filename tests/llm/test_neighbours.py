import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from tests.llm.corpus import data_dir, read_table_rows, with_conflicting_columns
from tests.support.meters import shuffling
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.llm import multi_index, neighbours, queries, recall
from trawline.llm.multi_index import MultiIndex, learn_rotation, pack_codes
from trawline.plans.staging import CountedRows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(matrix, query_ids, k):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines, {
        (query, neighbour)
        for query in query_ids
        for neighbour in np.argsort(-cosines[query])[:k].tolist()
    }


@pytest.mark.parametrize(
    ("count", "bits"), [(1, 8), (300, 21), (5000, 64), (2000, 128)]
)
def test_search_returns_exactly_the_codes_within_hamming_radius(
    spark, monkeypatch, count, bits
):
    for name, value in {
        "SHARD_BITS": 8,
        "MAX_CELL_CODES": 200,
        "PAIRS_AT_ONCE": 3000,
    }.items():
        monkeypatch.setattr(multi_index, name, value)
    codes = np.random.default_rng(1).random((count, bits)) < 0.3
    radii = np.arange(0, bits + 2, 3)
    query_codes = codes[radii % count] ^ (np.arange(bits) == radii[:, None] % 5)
    codes_df = spark.createDataFrame(
        pa.table({"row": np.arange(count), "code": pack_codes(codes)})
    )
    queries_df = spark.createDataFrame(
        pa.table({"query": radii, "code": pack_codes(query_codes), "radius": radii})
    )
    result = to_tuples(
        MultiIndex.build(CountedRows(codes_df, count), bits).search(
            queries_df, blocks=3
        )
    )
    assert all(row % 3 == block for _, block, rows in result for row in rows)
    query, row = np.nonzero(
        (codes != query_codes[:, None]).sum(axis=2) <= radii[:, None]
    )
    assert sorted((radius, row) for radius, _, rows in result for row in rows) == list(
        zip(radii[query], row)
    )


def test_small_radius_probes_few_shards_of_large_index():
    layout = multi_index.SubstringLayout.suiting(256, 100_000_000)
    query = pa.record_batch(
        {"code": pack_codes(np.ones((1, 256), bool)), "radius": [17]}
    )
    num_shards = layout.tables * 2 ** (layout.width - layout.local)
    assert sum(map(len, layout.probes(query))) < num_shards / 100


def test_shuffle_size_scales_linearly_on_clustered_vectors(spark):
    rng, shuffle_bytes = np.random.default_rng(2), []
    for count in (5000, 20_000):
        matrix = rng.standard_normal((count, 32)) + 4 * rng.standard_normal(
            (count // 25, 32)
        ).repeat(25, axis=0)
        vectors = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
        with shuffling(spark) as metrics:
            result = to_tuples(
                neighbours.nearest_neighbours(
                    vectors, vectors.where("vec_id % 20 = 0"), 5
                )
            )
        assert len(result) == count // 4 and all(
            query // 25 == neighbour // 25 for query, _, neighbour, _ in result
        )
        shuffle_bytes.append(metrics.bytes)
    assert 3 < shuffle_bytes[1] / shuffle_bytes[0] < 4.5


def test_learned_rotation_preserves_angles_and_reduces_quantization_error():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6, 16))[
        rng.integers(6, size=500)
    ] + 0.1 * rng.standard_normal((500, 16))
    learned = learn_rotation(points, 32)
    untrained = learn_rotation(points[:0], 32)
    assert np.allclose(learned @ learned.T, np.eye(16))
    assert np.abs(points @ learned).sum() > 1.1 * np.abs(points @ untrained).sum()


@pytest.mark.parametrize("cluster_pull", [0.0, 3.0])
def test_recall_across_multiple_blocks(spark, monkeypatch, cluster_pull):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 2**16)
    monkeypatch.setattr(recall, "BLOCK_VALUES", 2**16)
    monkeypatch.setattr(recall, "MIN_QUERY_BLOCK_VALUES", 2**12)
    monkeypatch.setattr(multi_index, "SHARD_BITS", 11)
    rng = np.random.default_rng(1)
    matrix = (
        rng.standard_normal((6000, 32))
        + cluster_pull * rng.standard_normal((20, 32))[np.arange(6000) % 19]
    )
    vectors = make_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
    queries_df = vectors.where("vec_id % 20 = 0")
    result = neighbours.nearest_neighbours(vectors, queries_df, 5)
    _, ground_truth = brute_force_neighbours(matrix, range(0, 6000, 20), 5)
    recall_at_k = len(
        ground_truth & set(to_tuples(result.select("query_id", "vec_id")))
    ) / len(ground_truth)
    assert (
        recall_at_k >= 0.95
        and recall.measure_recall(result, vectors, queries_df, 5) == recall_at_k
    )


def test_query_blocks_use_max_size_unless_cores_would_be_idle():
    block_size = neighbours.BLOCK_VALUES
    assert recall.block_counts(
        5000 * block_size - 1, 100 * block_size - 1, cores=4000
    ) == (5000, 100)
    assert recall.block_counts(4 * block_size - 1, block_size - 1, cores=8) == (4, 8)
    assert recall.block_counts(0, 0, cores=8) == (1, 1)


def test_block_pairs_are_evenly_distributed_across_tasks(spark, monkeypatch):
    def emit_partition_id(*args):
        """Stub the search to emit one hit per block pair, with the task's partition id as its score."""
        *_, query_vectors, _ = args
        yield np.array([0]), np.array([float(TaskContext.get().partitionId())])
        yield from [(np.empty(0, np.int64), np.empty(0))] * (len(query_vectors) - 1)

    monkeypatch.setattr(recall, "block_counts", lambda *_: (6, 4))
    vectors = CountedRows(
        make_df(spark, [(n, [1.0, float(n)]) for n in range(200)], VECTORS_SCHEMA), 200
    )
    result = recall._search_blocks(vectors, vectors, 2, 6, emit_partition_id)
    assert dict(to_tuples(result.groupBy("score").count())) == dict.fromkeys(
        range(8), 3
    )


def test_handles_ties_invalid_vectors_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (9, [1e300, 1e300]),
        (4, [1e300, 1e300]),
        (5, [-1e-300]),
        (5, [-1e-300]),
    ]
    vectors = with_conflicting_columns(
        make_df(
            spark,
            [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 20)],
            VECTORS_SCHEMA,
        )
    )
    result = neighbours.nearest_neighbours(
        vectors, vectors.where("vec_id NOT IN (4, 5, 9)"), 5
    )
    assert_same_rows(
        result,
        [
            (1, 1, 4, math.sqrt(0.5)),
            (1, 2, 9, math.sqrt(0.5)),
            (1, 3, 5, -1.0),
            (1, 4, 5, -1.0),
        ],
    )
    empty_df = vectors.where("vec_id < 0")
    assert neighbours.nearest_neighbours(empty_df, vectors, 5).collect() == []
    assert neighbours.nearest_neighbours(vectors, empty_df, 5).collect() == []


def test_very_long_vector_is_not_truncated(spark):
    rows = [(n, [1.0, n / 50]) for n in range(1, 40)] + [(0, [1.0, *[0.0] * 998, 0.01])]
    vectors = make_df(spark, rows, VECTORS_SCHEMA)
    result = neighbours.nearest_neighbours(
        vectors, vectors.where("vec_id = 0"), 1, code_bits=64
    )
    assert_same_rows(result, [(0, 1, 1, 1 / math.hypot(1, 0.01) / math.hypot(1, 0.02))])


def test_duplicate_vectors_are_ranked_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 1000)
    vectors = make_df(
        spark, [(n, [0.1, 0.7, 0.3]) for n in range(2000)], VECTORS_SCHEMA
    )
    result = neighbours.nearest_neighbours(vectors, vectors.where("vec_id = 1"), 3)
    assert_same_rows(result, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_query_returns_exact_cosine_similarities_with_high_recall(spark):
    rows = sorted(read_table_rows("embeddings", "sf0.1"), key=lambda row: row["vec_id"])
    cosines, ground_truth = brute_force_neighbours(
        np.array([row["embedding"] for row in rows]), range(0, len(rows), 50), 5
    )
    result = to_tuples(queries.embedding_neighbours(spark, data_dir("sf0.1")))
    assert len(result) == len(ground_truth) and all(
        abs(cosines[query, vec] - score) < 1e-12 for query, _, vec, score in result
    )
    assert len(
        ground_truth & {(query, vec) for query, _, vec, _ in result}
    ) >= 0.95 * len(ground_truth)
