"""Crawl coordinator: consumes the result queue and dispatches new URLs to the URL queue."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.functions.urls import is_web_url, url_host, with_parsed_url
from trawline.functions.wire import decode_result_messages, filter_web_url_messages
from trawline.operators.fetch import create_fetcher
from trawline.operators.frontier import filter_dispatched, with_fetch_times
from trawline.plans.ordering import OrderedGroups, running_row_number
from trawline.plans.staging import (
    CountedRows,
    StagedTable,
    stage_counted,
    staging_scope,
)
from trawline.session import create_child_session, configure
from trawline.settings import USER_AGENT, INITIAL_RETRY_BACKOFF_S, MAX_ROBOTS_REQUESTS
from trawline.sources import queues
from trawline.sources.http import ClientFactory, standard_client
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import read_table
from trawline.streaming.permissions import RobotsRulesCache, RobotsFilter
from trawline.streaming.retries import ExponentialBackoff, RetryScheduler, WallClock
from trawline.streaming.runtime import Pace, deduplicate_stream, start


class Coordinator:
    """Deduplicates candidate web URLs and dispatches those allowed by `rules` to an `output` queue, a `schedule`, or both.

    If `paced` is enabled, each URL is recorded with a `not_before` time that respects its host's crawl delay. Each
    batch looks up its URLs in the seen set and reads one row per host that is still busy.
    """

    def __init__(
        self,
        rules: RobotsRulesCache | RobotsFilter,
        seen: SeenSet,
        output: str | None,
        schedule: str | None = None,
        paced: bool = True,
    ):
        self._spark = seen.spark
        self._rules = rules
        self._seen = seen
        self._output = output
        self._schedule = schedule
        self._paced = paced
        for location in filter(None, (output, schedule)):
            queues.create_queue(self._spark, location)

    def offer(self, candidates: CountedRows, label: str) -> None:
        """Dispatch unseen candidate URLs and any released by retry timers (`alarms`). `url` must be canonical or null."""
        url = F.col("url")
        urls_df = candidates.rows.where(is_web_url(url)).select("url")
        if num_timers := candidates.measures.get("alarms"):
            due_retries = CountedRows(
                candidates.rows.select("robots_url", "due").dropna(), num_timers
            )
            urls_df = urls_df.union(self._rules.retry(due_retries, label))
        unseen_df = self._seen.unknown(urls_df.distinct())
        allowed_df = self._rules.keep_allowed(
            unseen_df.withColumn("host", url_host(url)), label
        )
        recorded = self._seen.dispatch(
            self._timed(allowed_df) if self._paced else allowed_df, self._output, label
        )
        if self._schedule and recorded.count:
            schedule_exprs = [
                "xxhash64(url) AS schedule_id",
                "url",
                "host",
                "dispatched_at AS scheduled_at",
                "not_before",
            ]
            queues.send(
                recorded.rows.selectExpr(*schedule_exprs), self._schedule, label
            )

    def offer_list(self, urls_df: DataFrame, label: str) -> None:
        """Canonicalize a table's `url` values and submit them for dispatch. Idempotent per `label`."""
        with staging_scope(self._spark):
            self.offer(stage_counted(with_parsed_url(urls_df, "url")), label)

    def follow(
        self,
        queue: str,
        quarantine: str,
        progress: str,
        pace: Pace,
        timer_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that submits the links from valid result messages and retries held origins when they are due.

        `timer_partitions` is fixed on the first start and defaults to the session's number of shuffle partitions.
        """
        # The queue may not exist yet, because the workers that write to it are idle until this coordinator has run.
        queues.create_queue(self._spark, queue)
        session = self._spark
        if timer_partitions:
            session = create_child_session(
                configure(session),
                {"spark.sql.shuffle.partitions": str(timer_partitions)},
            )
        results_df = decode_result_messages(
            queues.stream_queue(session, queue, pace.batch_limit)
        )
        links_df = queues.drop_valid_message_bytes(results_df).select(
            *queues.ENVELOPE_COLUMNS,
            "reason",
            F.explode_outer("discovered_urls").alias("link"),
        )
        candidates_df = with_parsed_url(links_df, "link").drop("link", "url_error")
        if not self._rules.retries:
            return start(candidates_df, self.offer, progress, pace, quarantine)
        combined_df = candidates_df.unionByName(
            self._rules.retries.alarms(), allowMissingColumns=True
        )
        return start(
            combined_df,
            self._offer_at_full_width,
            progress,
            pace,
            quarantine,
            alarms=F.count("due"),
        )

    def _offer_at_full_width(self, batch: StagedTable, label: str) -> None:
        """Process a batch in the coordinator's own session. Rejected messages are also staged, but have no `url`."""
        self.offer(batch.in_session(self._spark), label)

    def _timed(self, urls_df: DataFrame) -> DataFrame:
        slots_df = (
            OrderedGroups.of(urls_df, ["host"], ["url"])
            .scan(slot=running_row_number())
            .rows
        )
        return with_fetch_times(slots_df, self._seen.busy_hosts())


def start_coordinator(
    spark: SparkSession,
    *,
    queue: str,
    robots: str,
    seen: str,
    quarantine: str,
    progress: str,
    output: str | None = None,
    schedule: str | None = None,
    start_urls: str | None = None,
    crawl_state: str | None = None,
    live: bool = False,
    first_wait_s: int = INITIAL_RETRY_BACKOFF_S,
    max_requests: int = MAX_ROBOTS_REQUESTS,
    agent: str = USER_AGENT,
    open_client: ClientFactory = standard_client,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that dispatches each newly discovered, allowed URL once, scheduled by its host's crawl delay.

    URLs go to the `output` queue immediately, or to a `schedule` from which `start_releaser` sends them when due.

    `robots` is a table of robots.txt files; newly published versions are picked up automatically. With `live`, it is
    instead a cache directory, and the coordinator fetches each site's robots.txt before dispatching any of its URLs.
    A failing fetch is attempted up to `max_requests` times, with exponential backoff starting at `first_wait_s`, and
    the site's held URLs are released as soon as it responds. URLs that are still withheld are resubmitted on each start.

    On the first start, `start_urls` are submitted as seeds, and the dispatched URLs of an earlier `crawl_state` are
    merged into the seen set.
    """
    seen_set = SeenSet(spark, seen)
    robots_filter = None
    if live:
        retry_scheduler = RetryScheduler(
            spark,
            f"{robots}/timers",
            ExponentialBackoff(first_wait_s, max_requests),
            WallClock(spark),
        )
        robots_filter = RobotsFilter(
            spark,
            robots,
            create_fetcher(spark, None, live, open_client),
            live,
            agent,
            retry_scheduler,
        )
    coordinator = Coordinator(
        robots_filter or RobotsRulesCache(spark, robots, agent),
        seen_set,
        output,
        schedule,
    )
    if crawl_state:
        seen_set.merge(
            filter_dispatched(read_table(spark, crawl_state, "crawl_state")),
            "crawl-state",
        )
    if robots_filter and not robots_filter.withheld().isEmpty():
        coordinator.offer_list(robots_filter.withheld(), f"withheld-{uuid.uuid4().hex}")
    if start_urls:
        coordinator.offer_list(read_table(spark, start_urls, "start_urls"), "seeds")
    return coordinator.follow(queue, quarantine, progress, pace)


def start_deduplicator(
    spark: SparkSession, *, queue: str, output: str, progress: str, pace: Pace = Pace()
) -> StreamingQuery:
    """Start a query that canonicalizes and deduplicates a queue's web URLs and sends them to `output`, keyed by host."""

    def forward_batch(batch: CountedRows, label: str) -> None:
        keyed_df = batch.rows.withColumn("host", url_host(F.col("url")))
        queues.send(
            queues.url_messages(
                keyed_df, F.col("msg_id"), F.col("url"), F.current_timestamp()
            ),
            output,
            label,
        )

    queues.create_queue(spark, output)
    messages_df = filter_web_url_messages(
        queues.stream_queue(spark, queue, pace.batch_limit)
    )
    return start(
        deduplicate_stream(messages_df, ["url"], msg_id=F.min("msg_id")),
        forward_batch,
        progress,
        pace,
    )
