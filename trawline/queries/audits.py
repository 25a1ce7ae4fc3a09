"""Crawl audit queries: failing hosts, broken links, politeness violations, crawler traps and index coverage gaps."""

from pyspark.sql import DataFrame, SparkSession

from trawline.operators import audits
from trawline.operators.robots import parse_host_policies
from trawline.queries.workspace import Workspace
from trawline.streaming.monitors import read_error_report, start_error_monitor


def host_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes and volume per host to identify failing or expensive sites."""
    return audits.host_health(Workspace(spark, data_dir).read("crawl_results"))


HOST_HEALTH_SQL = """
SELECT coalesce(host, '') AS host, count(*) AS fetches, count(DISTINCT source_url) AS urls,
       count(*) FILTER (status.kind = 'Success') AS successes,
       count(*) FILTER (status.kind = 'HttpError') AS http_errors,
       fetches - successes - http_errors AS fetch_errors,
       count(*) FILTER (status.kind = 'HttpError' AND status.http_code = 429) AS throttled,
       count(*) FILTER (status.kind = 'HttpError' AND status.http_code BETWEEN 500 AND 599) AS server_errors,
       successes / fetches AS success_rate,
       coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes,
       max(fetched_at) FILTER (status.kind = 'Success') AS last_success_at
FROM (SELECT DISTINCT * FROM crawl_results) GROUP BY 1
"""


def stream_host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the crawl history and compute per-host failure rates over one-day sliding windows."""
    workspace = Workspace(spark, data_dir)
    locations = workspace.outputs("report", "progress")
    start_error_monitor(
        spark, results=workspace.source("crawl_results"), **locations
    ).awaitTermination()
    return read_error_report(spark, locations["report"])


ERROR_RATES_SQL = """
SELECT host, to_timestamp((floor(epoch_us(fetched_at) / 21600e6) - back) * 21600) AS window_start, count(*) AS fetches,
       count(*) FILTER (status.kind IS DISTINCT FROM 'Success') AS failures,
       count(*) FILTER (status.kind = 'HttpError' AND status.http_code = 429) AS throttled,
       failures / fetches AS failure_rate
FROM (SELECT DISTINCT result_id, host, fetched_at, status, unnest(range(4)) AS back FROM crawl_results)
WHERE host IS NOT NULL GROUP BY host, window_start
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links on live pages whose targets failed on their latest fetch."""
    return audits.links_to_failures(Workspace(spark, data_dir).read("crawl_results"))


def politeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per host, the past fetches that violate its current robots.txt rules or crawl delay."""
    workspace = Workspace(spark, data_dir)
    return audits.politeness_violations(
        workspace.read("crawl_results"),
        parse_host_policies(workspace.read("robots_files")),
    )


def crawl_trap_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawler traps: patterns that flood the frontier with URLs differing only in their numbers."""
    return audits.trap_patterns(Workspace(spark, data_dir).read("crawl_state"))


TRAP_PATTERNS_SQL = """
SELECT host, regexp_replace(url, '[0-9]+', '{n}', 'g') AS pattern, count(DISTINCT url) AS urls,
       urls / sum(urls) OVER (PARTITION BY host) AS host_share, max(depth) AS max_depth, min(url) AS example_url
FROM crawl_state GROUP BY host, pattern QUALIFY urls >= 10
"""


def url_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages duplicated in the page table under different variants of the same URL."""
    return audits.alias_groups(Workspace(spark, data_dir).read("crawled_pages"))


def index_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL as indexed, missing from the index, stale, failed, or unknown to the crawler."""
    workspace = Workspace(spark, data_dir)
    return audits.index_coverage(
        workspace.read("crawled_pages"), workspace.read("page_docs")
    )
