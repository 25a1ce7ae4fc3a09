"""End-to-end queries that connect multiple streams and jobs as in a deployed search engine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.markup import with_page_text
from trawline.functions.status import content_hash
from trawline.functions.terms import terms
from trawline.functions.wire import POINTER_FIELDS
from trawline.jobs.ranking import rank_crawl
from trawline.jobs.searching import answer_queries
from trawline.jobs.upkeep import purge_streamed
from trawline.operators.robots import build_robots_url
from trawline.plans.staging import stage
from trawline.queries.workspace import Workspace
from trawline.sources.content_store import ContentStore
from trawline.sources.index_store import open_index
from trawline.sources.queues import RESULT_TOPIC, URL_TOPIC
from trawline.streaming.crawl_loop import crawl_unknown_sites
from trawline.streaming.indexer import run_indexer
from trawline.streaming.replay import replay_coordinator
from trawline.streaming.stores import start_link_writer
from trawline.streaming.worker import read_results, start_worker

REPLAY_START = "2025-03-29T00:00:00Z"


def _stream_state_locations(workspace: Workspace, stream_name: str) -> dict[str, str]:
    return {
        name: workspace.output(f"{stream_name}-{name}")
        for name in ("quarantine", "progress")
    }


def _indexer_locations(workspace: Workspace) -> dict[str, str]:
    return workspace.outputs("segments", "index", "metadata") | _stream_state_locations(
        workspace, "indexer"
    )


def _populate_stores(spark: SparkSession, workspace: Workspace) -> None:
    queue = workspace.source("result_messages")
    link_writer = start_link_writer(
        spark,
        queue=queue,
        graph=workspace.output("graph"),
        **_stream_state_locations(workspace, "links"),
    )
    try:
        run_indexer(spark, queue=queue, **_indexer_locations(workspace))
        link_writer.awaitTermination()
    finally:
        link_writer.stop()


def _index_and_rank(spark: SparkSession, workspace: Workspace) -> DataFrame:
    _populate_stores(spark, workspace)
    return rank_crawl(spark, **workspace.outputs("graph", "metadata"))


def _search_stores(spark: SparkSession, workspace: Workspace) -> DataFrame:
    stores = {
        "index": workspace.output("index"),
        "docs": workspace.output("metadata"),
        "output": workspace.output("answers"),
    }
    return answer_queries(spark, **stores, queries=workspace.source("search_log")).drop(
        "doc_id"
    )


def rank_streamed_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result queue into the link graph and document store, then write PageRank back to the document store."""
    documents = _index_and_rank(spark, Workspace(spark, data_dir))
    return documents.select(
        "url", "title", "fetched_at", "in_links", "out_links", "authority"
    )


def search_streamed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result queue into the index, link graph and document store, rank the pages, and run the logged queries."""
    workspace = Workspace(spark, data_dir)
    _index_and_rank(spark, workspace)
    return _search_stores(spark, workspace)


def purge_streamed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge pages disallowed by robots.txt from the streamed stores, then rank and search.

    Return each page's removal status and its remaining term count, authority and search hits.
    """
    workspace = Workspace(spark, data_dir)
    _populate_stores(spark, workspace)
    stores = workspace.outputs("segments", "index", "metadata", "graph", "removed")
    removed = purge_streamed(spark, robots=workspace.source("robots_files"), **stores)
    remaining = rank_crawl(spark, **workspace.outputs("graph", "metadata")).select(
        "url", "authority"
    )
    postings_by_url = open_index(spark, stores["index"]).postings.groupBy(
        F.col("doc").alias("url")
    )
    return (
        remaining.unionByName(
            removed.selectExpr("url", "true AS removed", "pattern"),
            allowMissingColumns=True,
        )
        .join(postings_by_url.agg(F.count("*").alias("n_terms")), "url", "left")
        .join(
            _search_stores(spark, workspace)
            .groupBy("url")
            .agg(F.count("*").alias("hits")),
            "url",
            "left",
        )
        .fillna({"removed": False, "n_terms": 0, "authority": 0.0, "hits": 0})
        .select("url", "removed", "pattern", "n_terms", "authority", "hits")
    )


def pointer_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl and index with page bodies offloaded to the content store, and summarize the content each pointer references."""
    workspace = Workspace(spark, data_dir)
    queue = workspace.output(RESULT_TOPIC.name)
    store = workspace.output("content")
    state = _stream_state_locations(workspace, "worker")
    sources = {
        "queue": workspace.source("url_messages"),
        "archive": workspace.source("web_responses"),
    }
    start_worker(
        spark, **sources, output=queue, content_store=store, **state
    ).awaitTermination()
    run_indexer(
        spark, queue=queue, content_store=store, **_indexer_locations(workspace)
    )

    bodies = with_page_text(
        ContentStore(spark, store).bodies().selectExpr("*", "string(content) AS html"),
        "html",
    )
    summary_cols = {
        "content_bytes": F.octet_length("content").cast("bigint"),
        "content_sha256": content_hash(),
        "title": F.col("title"),
        "dl": F.size(terms(F.col("indexable_text"))).cast("bigint"),
    }
    join_keys = ["location", "content_key"]
    summaries = stage(
        bodies.withColumns(summary_cols).select(*join_keys, *summary_cols)
    )
    results = read_results(spark, queue, state["quarantine"]).join(
        summaries, join_keys, "left"
    )
    return results.select(
        "msg_id", "source_url", "status.kind", *POINTER_FIELDS, *summary_cols
    )


def robots_gated_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl sites whose robots.txt must be fetched first, and return each candidate URL as fetched, denied or held."""
    workspace = Workspace(spark, data_dir)
    urls = crawl_unknown_sites(
        spark,
        start_urls=workspace.source("start_urls"),
        archive=workspace.source("web_responses"),
        robots_archive=workspace.source("robots_responses"),
        state=workspace.output("state"),
    )
    robots_url = build_robots_url(F.col("url")).alias("robots_url")
    return urls.select("url", robots_url, "state", "status.kind", "status.http_code")


def retry_held_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the result queue while robots.txt fetches fail and recover, and return each link's final coordinator state."""
    workspace = Workspace(spark, data_dir)
    return replay_coordinator(
        spark,
        queue=workspace.source("result_messages"),
        robots_archive=workspace.source("robots_responses"),
        recovered_robots=workspace.source("robots_files"),
        output=workspace.output(URL_TOPIC.name),
        clock=REPLAY_START,
        **workspace.outputs("state", "progress"),
    )
