"""Timers that notify the coordinator when a failed robots.txt request is due for a retry.

Failures are sent to a small queue that the coordinator's own stream reads. Each becomes keyed state with an event-time
timeout, and clock ticks advance the watermark. As a result, retries need neither new input nor a restart, pending
origins add no reads to a batch, and Spark's checkpoint preserves the timers across restarts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trawline.functions.clock import timestamp_literal
from trawline.settings import INITIAL_RETRY_BACKOFF_S, MAX_ROBOTS_REQUESTS
from trawline.sources import queues

# Times in this module are in microseconds, whereas Spark watermarks are in milliseconds.
_TIMER_SCHEMA = "robots_url string, due bigint"
_TICK_SCHEMA = "clock timestamp"


@dataclass(frozen=True)
class ExponentialBackoff:
    """A retry policy that doubles the delay after each failure, up to `max_requests` attempts per origin."""

    first_wait_s: int = INITIAL_RETRY_BACKOFF_S
    max_requests: int = MAX_ROBOTS_REQUESTS

    def wait_s(self, failure_count: Column) -> Column:
        """Return the delay in seconds after `failure_count` consecutive failures, or null if retries are exhausted."""
        return F.when(
            failure_count < self.max_requests,
            (self.first_wait_s * F.pow(2, failure_count - 1)).cast("bigint"),
        )


class WallClock:
    """A real-time clock that emits one tick per micro-batch."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def now(self) -> Column:
        return F.current_timestamp()

    def ticks(self) -> DataFrame:
        heartbeat = self._spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        # Keep the time non-constant, or Catalyst would infer that no tick is a timer and prune the ticks and watermark.
        return heartbeat.select(F.when(F.col("value") >= 0, self.now()).alias("clock"))


class ReplayClock:
    """A manually advanced clock. Its ticks are persisted in a queue, so it resumes from the same time on restart."""

    def __init__(self, spark: SparkSession, location: str, start: int):
        self._spark, self._location = spark, location
        queues.create_queue(spark, location)
        ticks_df = spark.read.schema(_TICK_SCHEMA).parquet(
            location, recursiveFileLookup=True
        )
        self._micros = max(
            ticks_df.agg(F.max(F.unix_micros("clock"))).first()[0] or start, start
        )

    def now(self) -> Column:
        return timestamp_literal(self._micros)

    def ticks(self) -> DataFrame:
        return queues.stream_files(self._spark, self._location, _TICK_SCHEMA)

    def advance(self, micros: int) -> None:
        self._micros = 1000 * _ceil_to_millis(max(micros, self._micros))
        tick_df = self._spark.range(0, 1, numPartitions=1).select(
            self.now().alias("clock")
        )
        queues.send(tick_df, self._location, f"at{self._micros}")


class RetryScheduler:
    """Schedules retries for failed origins using a backoff policy, a clock and a timer queue at `location`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        backoff: ExponentialBackoff,
        clock: WallClock | ReplayClock,
    ):
        self._spark = spark
        self._location = location
        self.back_off = backoff
        self.clock = clock
        queues.create_queue(spark, location)

    def set_timers(self, origins_df: DataFrame, due_at: Column, label: str) -> None:
        """Set a timer for each `robots_url` with a non-null `due_at`, replacing any earlier timer for that origin."""
        timers = origins_df.select(
            "robots_url", F.unix_micros(due_at).alias("due")
        ).dropna()
        if not timers.isEmpty():
            queues.send(timers, self._location, label)

    def alarms(self) -> DataFrame:
        """Return a stream that emits each timer's `robots_url` and `due` time when the timer fires."""
        combined_stream = queues.stream_files(
            self._spark, self._location, _TIMER_SCHEMA
        ).unionByName(self.clock.ticks(), True)
        # Timers have no event time of their own, so the watermark can never drop one as late.
        timers_by_origin = (
            combined_stream.withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
            .groupBy("robots_url")
        )
        timeout = GroupStateTimeout.EventTimeTimeout
        return timers_by_origin.applyInPandasWithState(
            _update_timer_state, _TIMER_SCHEMA, "due bigint", "update", timeout
        )


def _ceil_to_millis(micros: int) -> int:
    return -(-micros // 1000)


def _update_timer_state(
    origin: tuple[str], timers: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    due_times = [int(pdf["due"].max()) for pdf in timers if not state.hasTimedOut]
    due_micros = max([*due_times, *(state.getOption or ())])
    if _ceil_to_millis(due_micros) <= state.getCurrentWatermarkMs():
        state.remove()
        yield pd.DataFrame({"robots_url": origin, "due": [due_micros]})
    else:
        state.update((due_micros,))
        state.setTimeoutTimestamp(_ceil_to_millis(due_micros) - 1)
