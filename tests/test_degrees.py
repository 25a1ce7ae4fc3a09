"""Tests that degree computation keeps shuffle volume low and is correct for edge cases and skewed pages."""

import pytest
from pyspark.sql import functions as F

from tests.support.meters import shuffling
from tests.support.rows import assert_same_rows, make_df, run_sql
from tests.support.settings import spark_settings
from trawline.operators.graph import compute_degrees
from trawline.plans import sizing
from trawline.queries.ranking import DEGREES_SQL, link_degrees
from trawline.session import get_shuffle_partitions

DOCS = "doc_id bigint, host string"
LINKS = "src_id bigint, dst_id bigint"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

EDGE_CASE_GRAPHS = {
    "no documents": ([], [(1, 2)], []),
    "no links": ([(1, "a")], [], [(1, 0, 0, 0, 0)]),
    "repeated, null and stray links": (
        [(1, "a"), (2, "a"), (3, "A"), (4, "")],
        [
            (1, 2),
            (1, 2),
            (3, 2),
            (4, 2),
            (1, 1),
            (1, 9),
            (1, 9),
            (9, 1),
            (None, 1),
            (1, None),
        ],
        [(1, 0, 1, 0, 1), (2, 3, 0, 2, 0), (3, 0, 1, 0, 0), (4, 0, 1, 0, 0)],
    ),
    "null hosts and ids": (
        [(1, "a"), (2, None), (None, "b")],
        [(1, 2), (2, 1)],
        [(1, 1, 0, 0, 1), (2, 0, 1, 0, 0), (0, 0, 0, 0, 0)],
    ),
    "a document twice": (
        [(1, "a"), (1, "a"), (2, "b")],
        [(1, 2), (2, 1), (1, 9)],
        [(1, 2, 2, 1, 2), (1, 2, 2, 1, 2), (2, 2, 2, 1, 0)],
    ),
    "an id on several hosts": (
        [(1, "a"), (1, "b"), (1, None), (2, "b"), (3, "c")],
        [(2, 1), (1, 3)],
        [*[(1, 2, 3, 1, 0)] * 3, (2, 0, 2, 0, 1), (3, 3, 0, 2, 0)],
    ),
}


@pytest.mark.parametrize("case", EDGE_CASE_GRAPHS)
def test_degrees_of_edge_case_graphs(spark, at_scale, case):
    docs, links, expected = EDGE_CASE_GRAPHS[case]
    assert_same_rows(
        compute_degrees(make_df(spark, docs, DOCS), make_df(spark, links, LINKS)),
        expected,
    )


def test_links_are_shuffled_about_twice_without_host_names(spark, at_scale):
    docs = spark.range(1000).selectExpr(
        "id AS doc_id", "sha2(string(id % 500), 256) AS host"
    )
    links = spark.range(100_000).selectExpr(
        "id % 1000 AS src_id", "pmod(xxhash64(id), 1100) AS dst_id"
    )
    with shuffling(spark) as baseline_shuffle:
        links.repartition("dst_id").toArrow()
    with shuffling(spark) as degrees_shuffle:
        compute_degrees(docs, links).toArrow()
    assert degrees_shuffle.bytes < 3 * baseline_shuffle.bytes


def test_degrees_of_skewed_page_split_across_tasks(spark, at_scale):
    docs = spark.range(20_001).selectExpr("id AS doc_id", "string(id % 100) AS host")
    outlinks = spark.range(1, 20_006, numPartitions=8).selectExpr(
        "0L AS src_id", "id AS dst_id"
    )
    links = outlinks.union(outlinks).union(outlinks.select("dst_id", "src_id"))
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        ADVISORY_PARTITION_SIZE_KEY: "1k",
    }
    with spark_settings(spark, settings):
        degrees = compute_degrees(docs, links).withColumn(
            "doc_id", F.col("doc_id") == 0
        )
        counts = degrees.groupBy(*degrees.columns).count().toArrow()
    assert_same_rows(
        counts,
        [
            (True, 20_000, 20_000, 99, 5, 1),
            (False, 1, 1, 0, 0, 200),
            (False, 1, 1, 1, 0, 19_800),
        ],
    )


def test_large_graph_uses_more_and_smaller_partitions(spark, awkward, monkeypatch):
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 1000)
    with spark_settings(
        spark, {"spark.sql.shuffle.partitions": "1", ADVISORY_PARTITION_SIZE_KEY: "2m"}
    ):
        degrees = link_degrees(spark, awkward.folder)
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_KEY) == "2m"
    assert_same_rows(degrees, run_sql(DEGREES_SQL, awkward.folder))
    assert get_shuffle_partitions(degrees.sparkSession) > 1
    assert degrees.sparkSession.conf.get(ADVISORY_PARTITION_SIZE_KEY) == str(2**20)
