"""Robots.txt filtering for the coordinator, using files published by another job or fetched on demand."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import SECOND, add_micros, micros_between
from trawline.operators import robots
from trawline.operators.fetch import Fetcher
from trawline.plans.joins import push_down_keys
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import (
    CountedRows,
    stage,
    stage_outside_scope,
    stage_counted,
)
from trawline.settings import USER_AGENT
from trawline.sources.folders import PartFolder, TableFolder
from trawline.sources.keyed import KeyedTable
from trawline.sources.tables import read_table
from trawline.streaming.retries import ExponentialBackoff, RetryScheduler, WallClock

_ROBOTS_FILES_SCHEMA = (
    "robots_url string, fetched_at timestamp, outcome string, body string, "
    "attempts int, backoff_s bigint, due_at timestamp"
)


class RobotsRulesCache:
    """Caches the parsed rules of a `robots_files` table and refreshes them when a new version is published."""

    retries = None

    def __init__(self, spark: SparkSession, location: str, agent: str = USER_AGENT):
        self._table = PartFolder(spark, location)
        self._agent = agent
        self._version = self._policies = None

    def keep_allowed(self, urls: DataFrame, label: str) -> DataFrame:
        """Return rows whose `url` is allowed, with their `delay_s`. A `host` with no robots.txt allows all URLs."""
        if (version := self._table.parts()) != self._version:
            files = read_table(self._table.spark, self._table.location, "robots_files")
            self._version, self._policies = version, stage_outside_scope(
                robots.parse_host_policies(files, self._agent)
            )
        return robots.keep_allowed(urls, self._policies, repeated=True)


class RobotsFilter:
    """Filters URLs by robots.txt, fetching each origin's file on first use before allowing any of its URLs.

    Cached files and withheld URLs are stored under `location`. With `retries`, an unreachable origin is retried each
    time its timer fires. In a `live` crawl, a cached file expires after a day and is refetched the next time its origin
    is seen, and a throttled request counts as unreachable.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fetcher: Fetcher,
        live: bool = False,
        agent: str = USER_AGENT,
        retries: RetryScheduler | None = None,
    ):
        self._files = KeyedTable(
            spark,
            f"{location}/files",
            _ROBOTS_FILES_SCHEMA,
            "robots_url",
            _get_latest_robots_files,
        )
        self._withheld = TableFolder(
            spark,
            f"{location}/withheld",
            "url string, robots_url string",
            _deduplicate_and_sort_by_origin,
        )
        self._fetch = fetcher
        self._live = live
        self._agent = agent
        self.retries = retries
        self._clock = retries.clock if retries else WallClock(spark)
        self._back_off = (
            retries.back_off if retries else ExponentialBackoff(max_requests=1)
        )

    def keep_allowed(self, urls: DataFrame, label: str) -> DataFrame:
        """Return rows whose `url` is allowed, with their `delay_s`. An unreachable origin allows no URLs."""
        candidates = stage_counted(
            urls.withColumn("robots_url", robots.build_robots_url(F.col("url")))
        )
        origins_df = (
            candidates.rows.select("robots_url")
            .distinct()
            .join(self._cached(candidates), "robots_url", "left")
        )
        exceeds_ttl = (
            micros_between(F.col("fetched_at"), self._clock.now())
            > robots.ROBOTS_CACHE_TTL
        )
        has_expired = F.lit(self._live) & exceeds_ttl & F.col("due_at").isNull()
        self._request(origins_df.where(F.col("outcome").isNull() | has_expired), label)

        policies_df = robots.parse_host_policies(
            self._cached(candidates), self._agent, "robots_url"
        )
        verdicts_df = robots.with_robots_verdict(
            candidates.rows, stage(policies_df), site="robots_url"
        )
        evaluated = stage_counted(verdicts_df, withheld=F.count_if(~F.col("allowed")))
        if evaluated.measures["withheld"]:
            self._withheld.upsert(
                _deduplicate_and_sort_by_origin(
                    evaluated.rows.where("NOT allowed").select("url", "robots_url")
                ),
                label,
            )
        return evaluated.rows.where("allowed").select("url", "host", "delay_s")

    def retry(self, fired_timers: CountedRows, label: str) -> DataFrame:
        """Retry the origins whose timers fired and return the withheld `url` values of those that recovered."""
        due_origins_df = self._cached(fired_timers).join(
            fired_timers.rows, "robots_url"
        )
        self._request(
            due_origins_df.where(F.unix_micros("due_at") == F.col("due")),
            f"{label}-retry",
        )
        reachable_df = (
            self._cached(fired_timers)
            .where(~_is_unreachable())
            .join(fired_timers.rows, "robots_url", "left_semi")
        )
        recovered = stage_counted(reachable_df.select("robots_url"))
        withheld_df = push_down_keys(self._withheld.scan(), recovered, "robots_url")
        return withheld_df.join(recovered.rows, "robots_url", "left_semi").select("url")

    def origins(self) -> DataFrame:
        """Return the latest response for each `robots_url`, with its `attempts`, `backoff_s` and next `due_at`."""
        return self._files.read()

    def withheld(self) -> DataFrame:
        """Return each `url` that was filtered out, with `state` `held` if its origin is unreachable, else `denied`."""
        state = F.when(_is_unreachable(), "held").otherwise("denied")
        return (
            self._withheld.read()
            .join(self.origins(), "robots_url")
            .select("url", state.alias("state"))
        )

    def _cached(self, origins: CountedRows) -> DataFrame:
        return _get_latest_robots_files(self._files.matching(origins))

    def _request(self, origins_df: DataFrame, label: str) -> None:
        """Fetch robots.txt for origins already joined to their cached row, if any, and schedule retries on failure."""
        if not (responses := self._files.written(label)):
            retry_counters = [
                F.when(_is_unreachable(), F.col(name)).otherwise(0).alias(name)
                for name in ("attempts", "backoff_s")
            ]
            attempts_df = origins_df.select("robots_url", *retry_counters).withColumn(
                "attempts", F.col("attempts") + 1
            )
            requests = stage_counted(attempts_df.withColumn("url", F.col("robots_url")))
            if not requests.count:
                return
            responses = self._files.upsert(
                self._answers(requests), label, requests.count
            )
        if self.retries:
            # An origin that recovers after exhausting its retries also needs a timer, so that its URLs are released.
            has_recovered = ~_is_unreachable() & (
                F.col("attempts") > self._back_off.max_requests
            )
            self.retries.set_timers(
                responses.rows,
                F.coalesce("due_at", F.when(has_recovered, F.col("fetched_at"))),
                label,
            )

    def _answers(self, requests: CountedRows) -> DataFrame:
        now = self._clock.now()
        wait_s = F.when(_is_unreachable(), self._back_off.wait_s(F.col("attempts")))
        timing_columns = {
            "fetched_at": now,
            "due_at": add_micros(now, wait_s * SECOND),
            "backoff_s": F.col("backoff_s") + F.coalesce(wait_s, F.lit(0)),
        }
        responses_df = robots.with_robots_outcome(self._fetch(requests), self._live)
        return responses_df.withColumns(timing_columns).select(
            *self._files.scan([]).columns
        )


def _is_unreachable() -> Column:
    return F.col("outcome") == robots.UNREACHABLE


def _get_latest_robots_files(files: DataFrame) -> DataFrame:
    return get_latest_records(files, ["robots_url"], ["fetched_at", "attempts"])


def _deduplicate_and_sort_by_origin(urls: DataFrame) -> DataFrame:
    return urls.distinct().sortWithinPartitions("robots_url")
