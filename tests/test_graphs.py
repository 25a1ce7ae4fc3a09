import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import expected, naive
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.operators import authority, connectivity
from trawline.operators.graph import build_id_graph
from trawline.plans.staging import stage_counted


def graph(spark, size, edges):
    return spark.range(size), make_df(spark, edges, "src bigint, dst bigint")


def make_graph_tables(size, edges, start_ids=()):
    return SimpleNamespace(
        page_docs=[SimpleNamespace(doc_id=n, url=f"http://h/{n}") for n in range(size)],
        page_links=[SimpleNamespace(src_id=src, dst_id=dst) for src, dst in edges],
        start_urls=[SimpleNamespace(url=f"http://h/{n}") for n in start_ids],
    )


def test_pagerank_converges_with_short_closed_cycles(spark):
    edges, size = [], 1
    for period in (2, 3, 4, 5, 7, 12):
        edges += [
            (0, size),
            *((size + n, size + (n + 1) % period) for n in range(period)),
        ]
        size += period
    edges += [(n, 0) for n in range(size, 200)]
    result = authority.converged_pagerank(*graph(spark, 200, edges), tolerance=0.001)
    expected_ranks = naive.pagerank(
        naive.uniform(range(200)), dict.fromkeys(edges, 1), 300
    )
    assert_same_rows(
        result.ranks.select("id", "authority"), expected_ranks.items(), tolerance=0.001
    )
    assert result.steps > 10 and 0 < result.last_change < 0.001


def test_warm_start_does_not_overflow_on_large_doubles(spark):
    initial_rank = F.when(F.col("id") > 0, F.col("id") * 5e307)
    ranks = authority.pagerank(
        *graph(spark, 4, [(0, 1)]), steps=0, start=initial_rank
    ).ranks
    assert_same_rows(
        ranks.select("id", "start_rank"),
        [(0, 2 / 8), (1, 1 / 8), (2, 2 / 8), (3, 3 / 8)],
    )


def test_scores_are_zero_without_trusted_pages_or_edges(spark):
    trust_ranks = authority.pagerank(
        *graph(spark, 3, [(0, 1)]), steps=2, restart=F.lit(False)
    ).ranks
    assert to_tuples(trust_ranks.select("authority")) == [(0.0,)] * 3
    assert (
        to_tuples(authority.hits(*graph(spark, 3, []), steps=1).drop("id"))
        == [(0.0, 0.0)] * 3
    )


def test_long_path_is_one_weak_component(spark):
    size = 5000
    components = connectivity.weak_components(
        *graph(spark, size + 1, [(n, n + 1) for n in range(size - 1)])
    )
    assert sorted(to_tuples(components.groupBy("label").count().select("count"))) == [
        (1,),
        (size,),
    ]


def test_strong_components_of_sparse_random_graph(spark):
    rng, size = random.Random(1), 400
    edges = {
        (src, min(size - 1, max(0, src + rng.randrange(-6, 7))))
        for src in rng.choices(range(size), k=650)
    }
    edges = [(src, dst) for src, dst in edges if src != dst]
    components = connectivity.find_rank_traps(*graph(spark, size, edges))
    assert_same_rows(
        components, expected.link_strong_components(make_graph_tables(size, edges))
    )


@pytest.mark.parametrize("tail", [400, 9])
def test_components_and_distances_of_dense_core_with_long_tails(spark, tail):
    rng = random.Random(1)
    core_size = 600
    start_ids = (7, 3)
    size = core_size + 3 * tail
    loop_path, out_path, in_path = (
        range(first_id, first_id + tail) for first_id in range(core_size, size, tail)
    )
    edges = {
        (src, dst)
        for src in range(core_size)
        for dst in rng.sample(range(core_size), 30)
        if dst != src
    }
    for path in (
        [0, *loop_path, 1],
        [2, *out_path, out_path[-3]],
        [*in_path, 4],
        [loop_path[5], out_path[6]],
    ):
        edges.update(itertools.pairwise(path))
    vertices, links = graph(spark, size, edges)
    tables = make_graph_tables(size, edges, start_ids)
    assert_same_rows(
        connectivity.find_rank_traps(vertices, links),
        expected.link_strong_components(tables),
    )
    distances = connectivity.distances(
        vertices.withColumn("is_start", F.col("id").isin(*start_ids)), links
    )
    assert_same_rows(distances, expected.link_distance(tables))


@pytest.mark.parametrize(
    ("cores", "hub_links_back"), [(1, True), (1, False), (2, True)]
)
def test_cores_are_contracted_before_coloring_regardless_of_highest_degree_page(
    spark, monkeypatch, cores, hub_links_back
):
    rng = random.Random(1)
    hub = 2000
    sink = 2001
    trim_results = []
    edges = {
        (src, dst)
        for src in range(hub)
        for dst in rng.sample(range(src % cores, hub, cores), 4)
        if dst != src
    }
    edges |= {(src, hub) for src in range(0, hub, cores)} | {
        (hub, 0 if hub_links_back else sink)
    }
    trim = connectivity._without_loose_ends
    monkeypatch.setattr(
        connectivity,
        "_without_loose_ends",
        lambda df: trim_results.append(trim(df)) or trim_results[-1],
    )
    components = connectivity.find_rank_traps(*graph(spark, sink + 1, edges))
    assert_same_rows(
        components, expected.link_strong_components(make_graph_tables(sink + 1, edges))
    )
    assert trim_results[0].count < 0.05 * len(edges)


def test_distances_on_bidirectional_chain_take_logarithmic_steps(spark, monkeypatch):
    size, stage_calls = 3000, []
    monkeypatch.setattr(
        connectivity,
        "stage_counted",
        lambda *a, **kw: stage_calls.append(a) or stage_counted(*a, **kw),
    )
    vertices, links = graph(
        spark,
        size,
        [edge for n in range(size - 1) for edge in [(n, n + 1), (n + 1, n)]],
    )
    distances = connectivity.distances(
        vertices.withColumn("is_start", F.col("id") == 700), links
    )
    assert_same_rows(distances, [(n, abs(n - 700), 700) for n in range(size)])
    assert len(stage_calls) < 3 * size.bit_length()


def test_harmonic_centrality_is_within_tolerance_when_sketches_are_approximate(spark):
    size = 20_000
    leaves = range(3, size)
    edges = [
        (0, 1),
        (1, 2),
        *((leaf, 0) for leaf in leaves),
        *((0, leaf) for leaf in leaves[:5]),
    ]
    estimates = authority.harmonic_centrality(*graph(spark, size, edges)).where(
        "id < 10"
    )
    predecessors = naive.build_adjacency_list((dst, src) for src, dst in edges)
    exact = [
        (
            n,
            float(
                sum(1 / d for d in naive.bfs_distances([n], predecessors).values() if d)
            ),
        )
        for n in range(10)
    ]
    assert_same_rows(estimates, exact, tolerance=0.1)


def test_id_graph_assigns_dense_ids_and_drops_links_with_unknown_urls(spark, at_scale):
    links = make_df(spark, ["ab", "ca", "cx", "xa", "dc"], "src string, dst string")
    vertices, edges = build_id_graph(make_df(spark, "dbeca", "url string"), links)
    assert_same_rows(vertices, zip("abcde", range(1, 6)))
    assert_same_rows(edges, [(1, 2), (3, 1), (4, 3)])
    assert edges.dtypes == [("src", "bigint"), ("dst", "bigint")]
