"""Tests that index-publishing queries split postings into partitions of bounded size without losing any."""

import pytest
from pyspark.sql import functions as F

from tests.support import expected
from tests.support.rows import assert_same_rows, run_sql, to_tuples
from tests.support.settings import spark_settings
from tests.test_queries import SQL_BY_QUERY
from trawline.cli import QUERIES
from trawline.plans import seeks
from trawline.sources import postings

INDEX_PUBLISHING_QUERIES = [
    "stream_search_requests",
    "publish_sharded_index",
    "scatter_gather_top_k",
    "search_top_results",
    "purge_denied_documents",
    "crawl_to_search",
]


@pytest.mark.parametrize("query", INDEX_PUBLISHING_QUERIES)
def test_postings_partitions_have_bounded_size(spark, awkward, monkeypatch, query):
    partition_sizes = []
    original_with_bucket = seeks.with_bucket

    def record_partition_sizes(df):
        if "tf" in df.columns:
            partition_sizes.extend(
                size
                for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())
            )
        return original_with_bucket(df)

    monkeypatch.setattr(seeks, "with_bucket", record_partition_sizes)
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 50)
    with spark_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        result = QUERIES[query](spark, awkward.folder).toArrow()
    sql = SQL_BY_QUERY.get(QUERIES[query])
    assert_same_rows(
        result,
        run_sql(sql, awkward.folder) if sql else getattr(expected, query)(awkward),
    )
    assert max(partition_sizes) <= 100 < sum(partition_sizes)
