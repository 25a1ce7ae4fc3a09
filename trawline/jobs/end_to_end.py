"""End-to-end pipeline from seed URLs to search results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.status import SUCCESS, has_kind, stored_code
from trawline.functions.urls import url_host
from trawline.jobs.crawl_loops import crawl_exhaustively
from trawline.jobs.indexing import index_pages
from trawline.operators.authority import pagerank
from trawline.operators.fetch import classify_responses
from trawline.operators.graph import build_id_graph
from trawline.operators.pages import summarize_content
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.operators.search import search
from trawline.plans.sizing import session_for_tables
from trawline.plans.staging import staging_scope
from trawline.sources.archive import read_archive
from trawline.sources.folders import PartFolder
from trawline.sources.index_store import open_index
from trawline.sources.tables import publish, read_table


def crawl_and_answer(
    spark: SparkSession, *, start_urls: str, archive: str, queries: str, state: str
) -> DataFrame:
    """Crawl an archive, index and rank the crawled pages, and run the queries from the search log.

    Each stage publishes under `state` (crawl, pages, links, metadata, index, answers). A rerun skips completed stages
    but always recomputes the search results.
    """
    spark = session_for_tables(spark, start_urls, archive, queries)

    def is_complete(stage: str) -> bool:
        return bool(PartFolder(spark, f"{state}/{stage}").parts())

    def read_or_build(stage: str, build: Callable[[], DataFrame]) -> DataFrame:
        return (
            read_table(spark, f"{state}/{stage}")
            if is_complete(stage)
            else publish(build(), f"{state}/{stage}")
        )

    with staging_scope(spark):
        results_df = crawl_exhaustively(
            spark, start_urls=start_urls, archive=archive, state=f"{state}/crawl"
        )
        live_df = results_df.where(has_kind(SUCCESS))
        pages_df = read_or_build(
            "pages", lambda: _build_page_rows(results_df, read_archive(spark, archive))
        )
        links_df = read_or_build(
            "links", lambda: _get_links_between_live_pages(live_df)
        )
        metadata_df = read_or_build(
            "metadata", lambda: _build_ranked_metadata(live_df, pages_df, links_df)
        )
        if not is_complete("index"):
            index_pages(spark, pages=f"{state}/pages", index=f"{state}/index")
        queries_df = get_distinct_queries(read_table(spark, queries, "search_log"))
        authority_df = metadata_df.select(F.col("url").alias("doc"), "authority")
        hits_df = search(
            QueryBatch(open_index(spark, f"{state}/index"), queries_df), authority_df
        )
        return publish(hits_df.withColumnRenamed("doc", "url"), f"{state}/answers")


def _build_page_rows(results_df: DataFrame, archive: DataFrame) -> DataFrame:
    fetched_df = results_df.join(
        classify_responses(archive).select("url", "content"), "url", "left"
    )
    return fetched_df.select(
        F.col("url").alias("source_url"),
        "content",
        stored_code().alias("http_status_code"),
    )


def _get_links_between_live_pages(live_df: DataFrame) -> DataFrame:
    links_df = live_df.select(
        F.col("url").alias("src"), F.explode("discovered_urls").alias("dst")
    ).where("src != dst")
    return links_df.join(
        live_df.select(F.col("url").alias("dst")), "dst", "left_semi"
    ).select("src", "dst")


def _build_ranked_metadata(
    live_df: DataFrame, pages_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    ranks_df = pagerank(*build_id_graph(live_df.select("url"), links_df)).ranks.select(
        "url", "authority"
    )
    contents_df = pages_df.select(F.col("source_url").alias("url"), "content")
    summaries_df = summarize_content(
        live_df.select("url", "depth", "discovered_urls").join(contents_df, "url")
    )
    return summaries_df.join(ranks_df, "url").withColumn("host", url_host(F.col("url")))
