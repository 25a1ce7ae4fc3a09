"""Iterative offline crawls of an archive, run in rounds of fetches.

Each step of a round is checkpointed as a labeled write under `state`, which the next step reads. This truncates the
lineage and lets an interrupted crawl resume on rerun: committed steps return their existing output.
"""

import itertools
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.operators.fetch import create_archive_fetcher, to_crawl_results
from trawline.operators.frontier import (
    advance_frontier,
    priority,
    build_initial_frontier,
    explode_web_links,
)
from trawline.operators.robots import parse_host_policies, keep_allowed
from trawline.plans.ordering import top_k
from trawline.plans.staging import stage, staging_scope
from trawline.settings import USER_AGENT, MAX_URLS_PER_HOST
from trawline.sources.folders import TableFolder
from trawline.sources.keyed import KeyedTable
from trawline.sources.schemas import STATUS_TYPE
from trawline.sources.tables import read_table

_OUTCOME_SCHEMA = f"status {STATUS_TYPE}, discovered_urls array<string>"
_FRONTIER_SCHEMA = "url string, host string, depth int, inlinks bigint"
_SCHEDULED_URLS_SCHEMA = f"{_FRONTIER_SCHEMA}, round int, slot int"


def crawl_exhaustively(
    spark: SparkSession, *, start_urls: str, archive: str, state: str
) -> DataFrame:
    """Crawl breadth-first from the seed URLs, fetching each reachable URL once, and return the results.

    `state/frontier` stores each round's URLs, which together form the seen set, and `state/results` stores their
    statuses and links. Bodies stay in the archive, keyed by each result's `url`. Each round looks up its URLs in the
    archive and the seen set, and only reads and parses the pages it fetches.
    """
    frontier_table = KeyedTable(
        spark, f"{state}/frontier", "url string, depth int", "url"
    )
    results_table = TableFolder(
        spark, f"{state}/results", f"url string, depth int, {_OUTCOME_SCHEMA}"
    )
    get_fetcher = cache(lambda: create_archive_fetcher(spark, archive))
    with staging_scope(spark):
        candidates_df = build_initial_frontier(
            read_table(spark, start_urls, "start_urls")
        ).select("url")
        for depth in itertools.count():
            label = f"round-{depth}"
            frontier = frontier_table.upsert(
                frontier_table.unknown(candidates_df).withColumn("depth", F.lit(depth)),
                label,
            )
            if not frontier.count:
                return results_table.read()
            if not (fetched := results_table.written(label)):
                fetched = results_table.append(
                    to_crawl_results(get_fetcher()(frontier)).drop(
                        "content", "content_type"
                    ),
                    label,
                )
            candidates_df = explode_web_links(fetched.rows).distinct()


def crawl_politely(
    spark: SparkSession,
    *,
    start_urls: str,
    archive: str,
    robots: str,
    state: str,
    rounds: int = 5,
    host_cap: int = MAX_URLS_PER_HOST,
    agent: str = USER_AGENT,
) -> DataFrame:
    """Crawl each host's highest-priority URLs for up to `rounds` rounds, obeying robots.txt, and return the results.

    `state/frontier` stores the allowed URLs that are still pending, `state/seen` the URLs already scheduled, and
    `state/results` the crawl results. Rerunning with a higher `rounds` continues the crawl.
    """
    frontier_table = TableFolder(spark, f"{state}/frontier", _FRONTIER_SCHEMA)
    seen_table = KeyedTable(spark, f"{state}/seen", _SCHEDULED_URLS_SCHEMA, "url")
    results_table = TableFolder(
        spark,
        f"{state}/results",
        f"{_SCHEDULED_URLS_SCHEMA}, content_type string, content string, {_OUTCOME_SCHEMA}",
    )
    with staging_scope(spark):
        fetch = create_archive_fetcher(spark, archive)
        policies_df = stage(
            parse_host_policies(read_table(spark, robots, "robots_files"), agent)
        )
        seeds_df = keep_allowed(
            build_initial_frontier(read_table(spark, start_urls, "start_urls")),
            policies_df,
        )
        frontier = frontier_table.append(
            seeds_df.drop("delay_s"), "round-0", replace=True
        )
        for round_number in range(1, rounds + 1):
            if not frontier.count:
                break
            label = f"round-{round_number}"
            top_urls_df = top_k(frontier.rows, ["host"], priority(), host_cap, "slot")
            scheduled = seen_table.upsert(
                top_urls_df.withColumn("round", F.lit(round_number)), label
            )
            fetched = results_table.append(to_crawl_results(fetch(scheduled)), label)
            pending_df = advance_frontier(
                frontier.rows, fetched.rows, seen_table.unknown, policies_df
            )
            frontier = frontier_table.append(pending_df, label, replace=True)
    return results_table.read()
