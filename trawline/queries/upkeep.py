"""Maintenance queries that recover, refresh and clean up crawl state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.jobs import lookups, upkeep
from trawline.jobs.indexing import index_documents
from trawline.plans.sizing import session_for_tables
from trawline.queries.workspace import Workspace
from trawline.sources.index_store import open_index
from trawline.sources.queues import RESULT_TOPIC, URL_TOPIC
from trawline.sources.tables import publish, read_table

RECRAWL_TIME = "2025-04-25T00:00:00Z"


def recover_crawl_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the crawl state from its snapshot and both queues; each URL is seen, pending, or lost and requeued."""
    workspace = Workspace(spark, data_dir)
    urls = upkeep.recover_state(
        spark,
        crawl_state=workspace.source("crawl_state"),
        url_queue=workspace.source("url_messages"),
        result_queue=workspace.source("result_messages"),
        state=workspace.output("state"),
        output=workspace.output(URL_TOPIC.name),
        label="recovery",
    )
    return urls.select("url", "state", "last_sent_at", "last_answered_at", "inlinks")


def recrawl_due_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recrawl the pages due as of `RECRAWL_TIME`, and return what changed and each page's next due time."""
    workspace = Workspace(spark, data_dir)
    return upkeep.recrawl_due(
        spark,
        results=workspace.source("crawl_results"),
        robots=workspace.source("robots_files"),
        archive=workspace.source("web_responses"),
        state=workspace.output("state"),
        queue=workspace.output(RESULT_TOPIC.name),
        now=RECRAWL_TIME,
    )


def purge_denied_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge denied pages from copies of the search stores; return each document's remaining term and link counts."""
    spark = session_for_tables(
        spark, *map(Workspace(spark, data_dir).source, ("page_docs", "page_links"))
    )
    workspace = Workspace(spark, data_dir)
    store_paths = workspace.outputs("docs", "links", "index")
    publish(workspace.read("page_docs"), store_paths["docs"])
    publish(
        workspace.read("page_links").select("src_id", "dst_id").distinct(),
        store_paths["links"],
    )
    index_documents(spark, docs=store_paths["docs"], index=store_paths["index"])
    removed = upkeep.purge_denied(
        spark,
        robots=workspace.source("robots_files"),
        removed=workspace.output("removed"),
        **store_paths
    )

    def count_by_doc(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
        return df.groupBy(F.col(key_col).alias("doc_id")).agg(
            F.count("*").alias(count_col)
        )

    links = read_table(spark, store_paths["links"])
    return (
        workspace.read("page_docs")
        .select("doc_id")
        .join(
            removed.selectExpr("doc_id", "true AS removed", "pattern"), "doc_id", "left"
        )
        .join(
            count_by_doc(
                open_index(spark, store_paths["index"]).postings, "doc", "n_terms"
            ),
            "doc_id",
            "left",
        )
        .join(count_by_doc(links, "src_id", "out_links"), "doc_id", "left")
        .join(count_by_doc(links, "dst_id", "in_links"), "doc_id", "left")
        .fillna({"removed": False, "n_terms": 0, "out_links": 0, "in_links": 0})
    )


def lookup_url_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build URL-keyed lookup tables from the crawl stores and return the crawl status of each seed URL."""
    workspace = Workspace(spark, data_dir)
    store_paths = workspace.outputs("seen", "stores")
    sources = {
        "crawl_state": "crawl_state",
        "results": "crawl_results",
        "docs": "page_docs",
    }
    lookups.store_url_facts(
        spark,
        **{name: workspace.source(table) for name, table in sources.items()},
        **store_paths
    )
    return lookups.look_up_urls(
        spark,
        start_urls=workspace.source("start_urls"),
        output=workspace.output("answers"),
        **store_paths
    )
