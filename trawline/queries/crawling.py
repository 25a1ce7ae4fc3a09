"""Queries that fetch pages, extract links, and produce and consume messages on the URL and result queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.links import with_discovered_urls
from trawline.functions.status import stored_code
from trawline.functions.urls import url_host, url_scheme, with_parsed_url
from trawline.jobs import crawl_loops, crawling
from trawline.operators import fetch
from trawline.plans.compute import spread
from trawline.queries.workspace import Workspace
from trawline.sources.queues import RESULT_TOPIC, URL_TOPIC, read_queue
from trawline.streaming.crawl_loop import crawl_continuously
from trawline.streaming.worker import read_results, start_worker


def _flatten_results(results: DataFrame, id_col: str) -> DataFrame:
    error_prefix = F.substring_index("status.error", ":", 1).alias("error_prefix")
    return results.select(
        id_col,
        "source_url",
        "status.kind",
        "status.http_code",
        error_prefix,
        "content",
        "discovered_urls",
    )


def _decode_messages_as_text(messages: DataFrame, id_col: str) -> DataFrame:
    text_cols = [F.col(name).cast("string") for name in ("msg_key", "payload")]
    return messages.select(F.col("msg_id").alias(id_col), *text_cols, "partition_no")


def seed_url_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the URL queue with the start URLs and return its messages."""
    workspace = Workspace(spark, data_dir)
    queue = workspace.output(URL_TOPIC.name)
    crawling.seed_queue(
        spark,
        start_urls=workspace.source("start_urls"),
        queue=queue,
        rejects=workspace.output("rejects"),
    )
    return _decode_messages_as_text(read_queue(spark, queue), "entry_id")


def triage_url_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each URL message, marking it as accepted or as having a missing or non-UTF-8 payload."""
    workspace = Workspace(spark, data_dir)
    messages = crawling.triage_queue(
        spark,
        queue=workspace.source("url_messages"),
        quarantine=workspace.output("quarantine"),
    )
    verdict = F.coalesce("reason", F.lit("accepted"))
    return messages.select(
        "msg_id", verdict.alias("verdict"), F.col("source_url").alias("url")
    )


MESSAGE_VALIDATION_SQL = """
SELECT msg_id,
       CASE WHEN payload IS NULL THEN 'no_payload' WHEN url IS NULL THEN 'not_utf8' ELSE 'accepted' END AS verdict,
       url
FROM (SELECT *, try(decode(payload)) AS url FROM url_messages)
"""


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical form, scheme and host of each start URL, or the parse error if it is invalid."""
    entries = with_parsed_url(
        Workspace(spark, data_dir).read("start_urls"), "url", "url_norm"
    )
    url = F.col("url_norm")
    url_parts = url_scheme(url).alias("scheme"), url_host(url).alias("host")
    return entries.select(
        "entry_id", url.isNotNull().alias("valid"), url, *url_parts, "url_error"
    )


def classify_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each archived response as a success, HTTP error or fetch error, with the code stored in the page table."""
    responses = fetch.classify_responses(
        Workspace(spark, data_dir).read("web_responses")
    )
    message = F.col("status.error").alias("message")
    code = stored_code().alias("stored_code")
    return responses.select(
        "url", "status.kind", "status.http_code", message, "content", code
    )


FETCH_STATUSES_SQL = """
SELECT url, kind,
       CASE kind WHEN 'HttpError' THEN http_status END AS http_code,
       CASE kind WHEN 'FetchError' THEN 'Request error: ' || coalesce(error, '') END AS message,
       CASE kind WHEN 'Success' THEN coalesce(body, '') END AS content,
       CASE kind WHEN 'Success' THEN 200 WHEN 'HttpError' THEN http_status END AS stored_code
FROM (SELECT *, CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'HttpError'
                     WHEN http_status IS NULL OR error IS NOT NULL THEN 'FetchError'
                     ELSE 'Success' END AS kind
      FROM web_responses)
"""


def extract_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw href values of each successfully fetched page."""
    return fetch.page_hrefs(Workspace(spark, data_dir).read("web_responses"))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each link on each successfully fetched page to its canonical URL."""
    return fetch.resolve_link_targets(Workspace(spark, data_dir).read("web_responses"))


def page_outlink_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, distinct outlinks of each stored raw page without refetching it."""
    pages = with_discovered_urls(
        spread(Workspace(spark, data_dir).read("pages")), "url", "html"
    )
    return pages.select(
        "page_id", "discovered_urls", F.size("discovered_urls").alias("n_links")
    )


def crawl_url_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one crawl result for each entry in the start URL list."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "start_urls": workspace.source("start_urls"),
        "archive": workspace.source("web_responses"),
    }
    return _flatten_results(
        crawling.crawl_list(spark, **sources, output=workspace.output("results")),
        "entry_id",
    )


def crawl_worker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl worker over the URL queue and return its published and quarantined results."""
    workspace = Workspace(spark, data_dir)
    locations = {
        "output": workspace.output(RESULT_TOPIC.name),
        "quarantine": workspace.output("quarantine"),
    }
    sources = {
        "queue": workspace.source("url_messages"),
        "archive": workspace.source("web_responses"),
    }
    start_worker(
        spark, **sources, **locations, progress=workspace.output("progress")
    ).awaitTermination()
    return _flatten_results(read_results(spark, **locations), "msg_id")


def encode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the crawl history to the result queue and read the messages back."""
    workspace = Workspace(spark, data_dir)
    queue = workspace.output(RESULT_TOPIC.name)
    crawling.publish_results(
        spark,
        results=workspace.source("crawl_results"),
        queue=queue,
        **workspace.outputs("quarantine")
    )
    return _decode_messages_as_text(read_queue(spark, queue), "result_id").drop(
        "partition_no"
    )


def decode_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each result queue message into a typed crawl result, setting `valid` to false for rejected messages."""
    workspace = Workspace(spark, data_dir)
    results, rejected = crawling.decode_results(
        spark,
        queue=workspace.source("result_messages"),
        **workspace.outputs("output", "quarantine")
    )
    valid = results.select(
        "msg_id",
        F.lit(True).alias("valid"),
        "source_url",
        "status.*",
        "content",
        "discovered_urls",
    )
    return valid.unionByName(
        rejected.select("msg_id", F.lit(False).alias("valid")), allowMissingColumns=True
    )


def crawl_until_exhausted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl every URL reachable from the start URLs and return its minimum depth and fetch status."""
    workspace = Workspace(spark, data_dir)
    results = crawl_loops.crawl_exhaustively(
        spark,
        start_urls=workspace.source("start_urls"),
        archive=workspace.source("web_responses"),
        state=workspace.output("state"),
    )
    return results.select("url", "depth", "status.kind", "status.http_code")


def _polite_crawl_locations(workspace: Workspace) -> dict[str, str]:
    tables = {
        "start_urls": "start_urls",
        "archive": "web_responses",
        "robots": "robots_files",
    }
    return {
        parameter: workspace.source(table) for parameter, table in tables.items()
    } | workspace.outputs("state")


def polite_crawl_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five rounds of a polite crawl and return each fetched URL with its round, slot and fetch status."""
    results = crawl_loops.crawl_politely(
        spark, **_polite_crawl_locations(Workspace(spark, data_dir)), rounds=5
    )
    return results.select(
        "url", "host", "round", "slot", "depth", "inlinks", "status.kind"
    )


def continuous_crawl_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the worker and coordinator streams in a feedback loop until both are idle, and return the fetched URLs."""
    results = crawl_continuously(
        spark, **_polite_crawl_locations(Workspace(spark, data_dir))
    )
    url = F.col("source_url")
    return results.select(
        url.alias("url"), url_host(url).alias("host"), "status.kind", "status.http_code"
    )
