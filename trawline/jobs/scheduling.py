"""Jobs that maintain the coordinator's state: robots rules, the seen set and the frontier."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.clock import timestamp_literal, iso_to_micros
from trawline.functions.urls import with_parsed_url
from trawline.functions.wire import filter_web_url_messages
from trawline.operators import sketches
from trawline.operators.fetch import create_fetcher
from trawline.operators.frontier import (
    select_round_urls,
    filter_dispatched,
    pending_urls,
    get_seen_urls,
    with_fetch_times,
)
from trawline.operators.robots import (
    parse_host_policies,
    find_hosts_to_refresh,
    update_robots_cache,
    explode_rules,
    with_robots_outcome,
)
from trawline.plans.staging import stage_counted, staging_scope, write_counted
from trawline.settings import USER_AGENT, BUDGET_PERCENT, MAX_URLS_PER_HOST
from trawline.sources.folders import PartFolder
from trawline.sources.http import ClientFactory, standard_client
from trawline.sources.queues import read_queue
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import publish, read_table

log = logging.getLogger(__name__)

FILTER_BLOCKS_PER_FILE = 1_000_000


def compile_robots(
    spark: SparkSession, *, robots: str, output: str, agent: str = USER_AGENT
) -> DataFrame:
    """Publish the Allow and Disallow rules that apply to a user agent."""
    return publish(
        explode_rules(
            parse_host_policies(read_table(spark, robots, "robots_files"), agent)
        ),
        output,
    )


def refresh_robots(
    spark: SparkSession,
    *,
    crawl_state: str,
    robots: str,
    output: str,
    archive: str | None = None,
    now: str | None = None,
    open_client: ClientFactory = standard_client,
) -> DataFrame:
    """Fetch robots.txt for frontier hosts whose cache entry is missing or stale, and publish the full cache.

    Files are read from the response `archive` if given, otherwise from the live hosts. `now` is an ISO 8601 timestamp
    and defaults to the current time. The result is a robots table with each host's `outcome`, which a running
    coordinator picks up.
    """
    cache_df = read_table(spark, robots, "robots_files")
    now_ts = timestamp_literal(iso_to_micros(now))
    pending_df = with_parsed_url(
        pending_urls(read_table(spark, crawl_state, "crawl_state")), "url"
    )
    with staging_scope(spark):
        requests = stage_counted(
            find_hosts_to_refresh(pending_df, cache_df, now_ts).selectExpr(
                "host", "robots_url AS url"
            )
        )
        responses_df = create_fetcher(spark, archive, not archive, open_client)(
            requests
        )
        return publish(
            update_robots_cache(
                cache_df, with_robots_outcome(responses_df, live=not archive), now_ts
            ),
            output,
        )


def merge_seen(
    spark: SparkSession, *, crawl_state: str, queue: str, seen: str
) -> DataFrame:
    """Merge the dispatched URLs from the crawl state, then the queued URLs, into the seen set.

    Only URLs that are new or have an earlier timestamp are written, so replays are idempotent. Returns the full set,
    with `is_new` flagging the URLs added from the queue.
    """
    seen_set = SeenSet(spark, seen)
    seen_set.merge(filter_dispatched(read_table(spark, crawl_state, "crawl_state")))
    existing_df = seen_set.read().select("url", F.lit(False).alias("is_new"))
    seen_set.merge(
        filter_web_url_messages(read_queue(spark, queue)).withColumnRenamed(
            "sent_at", "dispatched_at"
        )
    )
    return seen_set.read().join(existing_df, "url", "left").fillna({"is_new": True})


def dispatch_next(
    spark: SparkSession,
    *,
    crawl_state: str,
    robots: str,
    seen: str,
    queue: str,
    frontier: str,
    denied: str,
    label: str,
    host_cap: int = MAX_URLS_PER_HOST,
    budget_percent: int = BUDGET_PERCENT,
    agent: str = USER_AGENT,
) -> DataFrame:
    """Dispatch one round of unseen, allowed URLs, and publish the remaining frontier and the denied URLs.

    `label` is the round's idempotency key: rerunning with it, e.g. after an interruption, dispatches no duplicates.
    Returns the round's URLs with their schedule.
    """
    seen_set = SeenSet(spark, seen)
    with staging_scope(spark):
        pending_df = seen_set.unknown(
            pending_urls(read_table(spark, crawl_state, "crawl_state"))
        )
        policies = parse_host_policies(read_table(spark, robots, "robots_files"), agent)
        selected_df, verdicts_df = select_round_urls(
            pending_df, policies, host_cap, budget_percent
        )
        scheduled_df = with_fetch_times(selected_df, seen_set.busy_hosts())
        dispatched_df = seen_set.dispatch(scheduled_df, queue, label).rows
        publish(
            verdicts_df.where("allowed")
            .drop("allowed")
            .join(dispatched_df, "url", "left_anti"),
            frontier,
        )
        publish(verdicts_df.where("NOT allowed").drop("allowed"), denied)
    return dispatched_df


def build_seen_filter(spark: SparkSession, *, crawl_state: str, output: str) -> dict:
    """Publish a Bloom filter of the seen URLs. Returns its counts of `urls`, `blocks` and stored `bytes`."""
    seen_urls = stage_counted(
        get_seen_urls(read_table(spark, crawl_state, "crawl_state"))
    )
    stats = {
        "urls": seen_urls.count,
        "blocks": sketches.compute_bloom_block_count(seen_urls.count),
    }
    fs = HadoopFileSystem(spark, output)

    def write_filter(path: str) -> int:
        bloom_df = sketches.build_bloom_filter(seen_urls.rows, stats["blocks"])
        coalesced_df = bloom_df.coalesce(
            math.ceil(stats["blocks"] / FILTER_BLOCKS_PER_FILE)
        ).sortWithinPartitions("block")
        row_count = write_counted(coalesced_df, f"{path}/blocks")
        stats["bytes"] = fs.size(path)
        fs.write_json(f"{path}/filter.json", stats)
        return row_count

    PartFolder(spark, output).add_part(write_filter, replace=True)
    log.info("the filter holds %(urls)d URLs in %(bytes)d bytes", stats)
    return stats


def probe_seen_filter(urls_df: DataFrame, filter_path: str) -> DataFrame:
    """Add a `maybe_seen` column to distinct URLs, using the Bloom filter published by `build_seen_filter`."""
    spark = urls_df.sparkSession
    path = PartFolder(spark, filter_path).current().path
    bloom_df = spark.read.schema(sketches.BLOOM_SCHEMA).parquet(f"{path}/blocks")
    return sketches.with_maybe_seen(
        urls_df,
        bloom_df,
        HadoopFileSystem(spark, path).read_json(f"{path}/filter.json")["blocks"],
    )


def sketch_hosts(spark: SparkSession, *, crawl_state: str, output: str) -> DataFrame:
    """Publish a bounded-size sketch of the distinct URLs for each host and day."""
    return publish(
        sketches.build_daily_url_sketches(
            read_table(spark, crawl_state, "crawl_state")
        ),
        output,
    )
