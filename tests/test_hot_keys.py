"""Data skew tests: with broadcast joins disabled, a hot key holding half of all rows must not land in a single task."""

import pytest
from pyspark.sql import functions as F

from tests.support.rows import at, make_df, to_tuples
from tests.support.settings import spark_settings
from trawline.operators import fetch, frontier, pacing
from trawline.operators.robots import parse_host_policies
from trawline.plans import compute

NUM_ROWS = 40_000


@pytest.fixture(autouse=True)
def small_partitions_count_as_hot(spark, at_scale, monkeypatch):
    monkeypatch.setattr(compute, "FULL_TASK_ROWS", 0)
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.files.minPartitionNum": "8",
    }
    with spark_settings(spark, settings):
        yield


@pytest.fixture
def rows(spark):
    host = F.when(F.col("id") % 2 == 0, "hot").otherwise(
        F.concat(F.lit("h"), F.col("id").cast("string"))
    )
    return spark.range(NUM_ROWS, numPartitions=8).withColumns(
        {"host": host, "url": F.format_string("http://%s/", host)}
    )


@pytest.fixture
def policies(spark):
    files = make_df(
        spark,
        [(host, at(), "User-agent: *\nDisallow: /x") for host in ("hot", "h1")],
        "robots_files",
    )
    return parse_host_policies(files)


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition. Hashes every column so the optimizer prunes no step."""
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.xxhash64(*df.columns))
    )
    counts = [count for _, count, _ in to_tuples(partition_stats)]
    return max(counts) / sum(counts)


def test_partition_share_detects_skew_when_skew_join_is_disabled(spark, rows, policies):
    with spark_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        assert (
            largest_partition_share(frontier.check_urls_against_robots(rows, policies))
            >= 0.5
        )


def test_robots_check_splits_hot_host_across_partitions(rows, policies):
    assert (
        largest_partition_share(frontier.check_urls_against_robots(rows, policies))
        < 0.2
    )


def test_schedule_splits_hot_host_across_partitions(rows, policies):
    pending = rows.selectExpr(
        "host", "url || string(id) AS url", "1 AS depth", "1 AS inlinks"
    )
    assert (
        largest_partition_share(frontier.build_host_schedule(pending, policies)) < 0.2
    )


def test_crawl_splits_hot_url_across_partitions(spark, rows):
    archive = make_df(
        spark,
        [(f"http://{h}/", 200, None, None, "page", None) for h in ("hot", "h1")],
        "web_responses",
    )
    assert (
        largest_partition_share(
            fetch.crawl(rows.selectExpr("id", "url AS source_url"), archive)
        )
        < 0.2
    )


def test_results_for_hot_url_are_counted_without_join_explosion(rows):
    traffic = rows.selectExpr(
        "url",
        "id AS msg_id",
        "timestamp_seconds(0) AS sent_at",
        "id % 4 = 0 AS is_result",
    )
    outcomes = pacing.match_requests_to_results(traffic).where("url = 'http://hot/'")
    assert to_tuples(outcomes.groupBy("n_results", "result_msg_id").count()) == [
        (NUM_ROWS // 4, 0, NUM_ROWS // 4)
    ]
