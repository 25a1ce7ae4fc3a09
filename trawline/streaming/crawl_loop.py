"""The crawler in its deployed topology: a worker and a coordinator that communicate only through the two queues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.operators.fetch import create_archive_fetcher
from trawline.plans.staging import staging_scope
from trawline.sources import queues
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import read_table
from trawline.streaming.coordinator import Coordinator
from trawline.streaming.permissions import RobotsRulesCache, RobotsFilter
from trawline.streaming.runtime import Pace
from trawline.streaming.worker import read_results, start_worker


def crawl_continuously(
    spark: SparkSession, *, start_urls: str, archive: str, robots: str, state: str
) -> DataFrame:
    """Seed the URL queue, then run a worker and a coordinator until both are idle.

    Both queues, the seen set and the stream checkpoints are stored under `state`, so rerunning resumes a stopped
    crawl. Returns the crawl results, including those that cannot be serialized to the wire format.
    """
    with staging_scope(spark):
        return _crawl(
            spark, start_urls, archive, RobotsRulesCache(spark, robots), state
        )


def crawl_unknown_sites(
    spark: SparkSession,
    *,
    start_urls: str,
    archive: str,
    robots_archive: str,
    state: str,
) -> DataFrame:
    """Like `crawl_continuously`, but fetch each site's robots.txt first and hold its URLs until the rules are known.

    Returns every candidate `url` with its `state` (`fetched`, `denied` or `held`) and its fetch `status`.
    """
    with staging_scope(spark):
        robots_filter = RobotsFilter(
            spark, f"{state}/robots", create_archive_fetcher(spark, robots_archive)
        )
        results_df = _crawl(spark, start_urls, archive, robots_filter, state)
    fetched_df = results_df.select(
        F.col("source_url").alias("url"), F.lit("fetched").alias("state"), "status"
    )
    return fetched_df.unionByName(robots_filter.withheld(), allowMissingColumns=True)


def _crawl(
    spark: SparkSession,
    start_urls: str,
    archive: str,
    rules: RobotsRulesCache | RobotsFilter,
    state: str,
) -> DataFrame:
    url_queue, result_queue = (
        f"{state}/{topic.name}" for topic in (queues.URL_TOPIC, queues.RESULT_TOPIC)
    )
    coordinator = Coordinator(
        rules, SeenSet(spark, f"{state}/seen"), url_queue, paced=False
    )
    coordinator.offer_list(read_table(spark, start_urls, "start_urls"), "seeds")

    def get_stream_options(name: str) -> dict:
        quarantine_path = f"{state}/{name}-quarantine"
        checkpoint_path = f"{state}/{name}-progress"
        return {
            "quarantine": quarantine_path,
            "progress": checkpoint_path,
            "pace": Pace("50 milliseconds"),
        }

    queries: list[StreamingQuery] = []
    try:
        queries.append(
            start_worker(
                spark,
                queue=url_queue,
                archive=archive,
                output=result_queue,
                **get_stream_options("worker"),
            )
        )
        queries.append(
            coordinator.follow(result_queue, **get_stream_options("coordinator"))
        )
        _run_until_idle(queries)
    finally:
        for query in queries:
            query.stop()
    return read_results(spark, result_queue, get_stream_options("worker")["quarantine"])


def _run_until_idle(queries: list[StreamingQuery]) -> None:
    """Block until a full pass over the queries advances no offsets, so that none can produce more input for another."""
    offsets, previous_offsets = [], None
    while offsets != previous_offsets:
        for query in queries:
            query.processAllAvailable()
        progress_reports = [query.lastProgress for query in queries]
        offsets, previous_offsets = [
            report and report.sources[0].endOffset for report in progress_reports
        ], offsets
