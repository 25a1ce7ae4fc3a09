"""Runs the live coordinator against recorded responses and a simulated clock to evaluate its retry policy."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.clock import iso_to_micros
from trawline.functions.urls import url_host
from trawline.operators.fetch import Fetcher, create_archive_fetcher
from trawline.operators.robots import build_robots_url
from trawline.plans.staging import CountedRows, stage, staging_scope
from trawline.session import get_shuffle_partitions
from trawline.settings import INITIAL_RETRY_BACKOFF_S, MAX_ROBOTS_REQUESTS
from trawline.sources.queues import KAFKA_PREFIX
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import read_table
from trawline.streaming.coordinator import Coordinator
from trawline.streaming.permissions import RobotsFilter
from trawline.streaming.retries import ExponentialBackoff, ReplayClock, RetryScheduler
from trawline.streaming.runtime import Pace

# Only failing origins have timers, one each regardless of link count, so there are far fewer timers than links.
QUEUE_BYTES_PER_TIMER_PARTITION = 2**25


def replay_coordinator(
    spark: SparkSession,
    *,
    queue: str,
    robots_archive: str,
    recovered_robots: str,
    state: str,
    output: str,
    progress: str,
    clock: str,
    first_wait_s: int = INITIAL_RETRY_BACKOFF_S,
    max_requests: int = MAX_ROBOTS_REQUESTS,
    archived_requests: int = 2,
    batch_limit: int | None = None,
) -> DataFrame:
    """Dispatch the links in a result queue, retrying failed robots.txt requests and holding the affected URLs.

    An origin's first `archived_requests` requests are served from `robots_archive`, and later ones from its host's file
    in `recovered_robots`, if present. `clock` is the start time in ISO 8601. Whenever the stream is idle, the clock
    advances to the next retry, until none remain. The seen set, robots cache, held URLs and quarantine are stored
    under `state`.

    Returns each candidate `url` as dispatched, denied or held, with its origin's `attempts` and total `backoff_s`.
    """
    replay_clock = ReplayClock(spark, f"{state}/clock", iso_to_micros(clock))
    seen_set = SeenSet(spark, f"{state}/seen")
    retry_scheduler = RetryScheduler(
        spark,
        f"{state}/timers",
        ExponentialBackoff(first_wait_s, max_requests),
        replay_clock,
    )
    with staging_scope(spark):
        fetcher = _make_recovering_fetcher(
            spark, robots_archive, recovered_robots, archived_requests
        )
        robots_filter = RobotsFilter(
            spark, f"{state}/robots", fetcher, retries=retry_scheduler
        )
        coordinator = Coordinator(robots_filter, seen_set, output, paced=False)
        trigger_config = Pace("50 milliseconds", batch_limit)
        query = coordinator.follow(
            queue,
            f"{state}/quarantine",
            progress,
            trigger_config,
            _estimate_timer_partitions(spark, queue),
        )
        try:
            while True:
                # Wait twice: the first call may return after a source poll that began before the last tick was sent.
                query.processAllAvailable()
                query.processAllAvailable()
                if (
                    next_due_micros := robots_filter.origins()
                    .agg(F.min(F.unix_micros("due_at")))
                    .first()[0]
                ) is None:
                    break
                replay_clock.advance(next_due_micros)
        finally:
            query.stop()
    urls_df = (
        seen_set.read()
        .selectExpr("url", "'dispatched' AS state")
        .union(seen_set.unknown(robots_filter.withheld()))
    )
    origins_df = stage(
        robots_filter.origins().select("robots_url", "attempts", "backoff_s")
    )
    candidates_df = urls_df.withColumn(
        "robots_url", build_robots_url(F.col("url"))
    ).join(origins_df, "robots_url")
    return candidates_df.select("url", "robots_url", "state", "attempts", "backoff_s")


def _estimate_timer_partitions(spark: SparkSession, queue: str) -> int | None:
    """Estimate the number of timer partitions from a recorded queue's size, or return None if the size is unknown.

    Each partition costs a Python task and a state store commit in every micro-batch, even when it holds no timers.
    """
    if queue.startswith(KAFKA_PREFIX) or not (
        fs := HadoopFileSystem(spark, queue)
    ).exists(queue):
        return None
    return min(
        math.ceil(fs.size(queue) / QUEUE_BYTES_PER_TIMER_PARTITION) or 1,
        get_shuffle_partitions(spark),
    )


def _make_recovering_fetcher(
    spark: SparkSession, archive: str, recovered: str, archived_requests: int
) -> Fetcher:
    archive_fetcher = create_archive_fetcher(spark, archive)
    recovered_files_df = read_table(spark, recovered, "robots_files").selectExpr(
        "host", "200 AS http_status", "body"
    )

    def fetch(requests: CountedRows) -> DataFrame:
        use_archive = F.col("attempts") <= archived_requests
        recovered_df = (
            requests.rows.where(~use_archive)
            .withColumn("host", url_host(F.col("url")))
            .join(recovered_files_df, "host", "left")
        )
        archived_df = archive_fetcher(
            CountedRows(requests.rows.where(use_archive), requests.count)
        )
        return archived_df.unionByName(
            recovered_df.drop("host"), allowMissingColumns=True
        )

    return fetch
