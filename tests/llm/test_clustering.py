import hashlib
import math
import random

import numpy as np
import pytest

from tests.llm.corpus import data_dir, read_table_rows, with_conflicting_columns
from tests.support.rows import assert_same_rows, make_df
from trawline.llm import clustering
from trawline.llm.queries import embedding_clusters


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point, centroids):
    return min(
        (sum((x - c) ** 2 for x, c in zip(point, centroid)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_k_means(vectors, dimensions, num_clusters, num_iterations, seed):
    valid_vectors = [
        (key, v) for key, v in vectors if v and len(v) == dimensions and None not in v
    ]
    points = [
        (key, [math.floor(1024 * x) for x in v])
        for key, v in valid_vectors
        if all(map(math.isfinite, v))
    ]
    shuffled = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [point for _, point in shuffled[:num_clusters]]
    for _ in range(num_iterations):
        members = [[] for _ in centroids]
        for _, point in points:
            members[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(xs) for xs in zip(*group)] or old
            for group, old in zip(members, centroids)
        ]
    assignments = [(key, *nearest(point, centroids)) for key, point in points]
    inertias = [
        sum(distance for _, distance, n in assignments if n == cluster)
        for cluster in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return [
        (
            key,
            n,
            *[
                value if value < 2**63 else None
                for value in (distance, inertias[n], sum(inertias))
            ],
            digests[n],
        )
        for key, distance, n in assignments
    ]


def run_clustering(spark, vectors, dimensions, num_clusters, num_iterations, seed):
    df = with_conflicting_columns(
        make_df(spark, vectors, "vec_id bigint, embedding array<double>")
    )
    points = clustering.quantize_embeddings(
        df.selectExpr("*", "'extra' AS point", "'extra' AS cluster"), dimensions
    )
    centroids = clustering.fit_centroids(points, num_clusters, num_iterations, seed)
    return clustering.assign_clusters(points, centroids).withColumn(
        "digest", clustering.centroid_digest(centroids)
    )


def test_query_matches_reference_k_means(spark):
    vectors = [
        (row["vec_id"], row["embedding"]) for row in read_table_rows("embeddings")
    ]
    result = embedding_clusters(spark, data_dir())
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert_same_rows(result, reference_k_means(vectors, 64, 8, 10, 3))


@pytest.mark.parametrize("spread", [1, 2**28, 2**31, 2**62])
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(spread):
    rng = random.Random(spread)
    centroids, points = (
        [[rng.randint(-1, 1) * spread for _ in range(3)] for _ in range(n)]
        for n in (12, 300)
    )
    bisectors = clustering.Bisectors.of(centroids)
    assignments = bisectors.winners(np.array(points).astype(bisectors.centroids.dtype))
    assert assignments.tolist() == [nearest(point, centroids)[1] for point in points]


INVALID_VECTORS = [
    (1, None),
    (2, []),
    (3, [1.0]),
    (4, [1.0, None]),
    (5, [math.nan, 0.0]),
    (6, [0.0, -math.inf]),
    (7, [0.5] * 9999),
]
CASES = {
    "empty": [],
    "nothing usable": INVALID_VECTORS,
    "fewer points than clusters": [
        *INVALID_VECTORS,
        (8, [-0.0001, 0.3]),
        (9, [0.0, 0.0]),
    ],
    "equal points leave clusters empty": [(n, [0.25, -0.25]) for n in range(20)],
    "repeated and null ids": [
        (n % 3 or None, [n % 5 / 7, -(n % 4) / 3]) for n in range(60)
    ],
    "distances beyond 64 bits": [
        (n, [n * 1e12 * (n % 7 == 0), n / 3]) for n in range(40)
    ],
}


@pytest.mark.parametrize("case", CASES)
def test_edge_cases_match_reference_k_means(spark, monkeypatch, case):
    monkeypatch.setattr(clustering, "PORTION_COMPONENTS", 4)
    assert_same_rows(
        run_clustering(spark, CASES[case], 2, 4, 3, 1),
        reference_k_means(CASES[case], 2, 4, 3, 1),
    )
