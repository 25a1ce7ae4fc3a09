"""Queries that train a model with the last week held out and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from trawline.jobs import learning
from trawline.queries.workspace import Workspace


def learned_relevance_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each rated search result in the last week was graded relevant."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "search_log": workspace.source("search_log"),
        "docs": workspace.source("page_docs"),
    }
    return learning.train_relevance(spark, **sources, model=workspace.output("model"))


def fetch_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each fetch in the last week."""
    workspace = Workspace(spark, data_dir)
    return learning.train_fetch_failure(
        spark,
        results=workspace.source("crawl_results"),
        model=workspace.output("model"),
    )


def frontier_fetch_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the fetch failure probability of each pending URL."""
    workspace = Workspace(spark, data_dir)
    locations = {
        "results": workspace.source("crawl_results"),
        "model": workspace.output("model"),
    }
    learning.train_fetch_failure(spark, **locations)
    return learning.score_frontier(
        spark,
        **locations,
        crawl_state=workspace.source("crawl_state"),
        output=workspace.output("risks")
    )


def page_change_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recrawl in the last week found changed content."""
    workspace = Workspace(spark, data_dir)
    return learning.train_page_change(
        spark,
        results=workspace.source("crawl_results"),
        model=workspace.output("model"),
    )
