"""Publishes scheduled URLs to the URL queue when they are due, enforcing per-host crawl delays in a live crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.files import HadoopFileSystem
from trawline.functions.clock import (
    SECOND,
    add_micros,
    floor_time,
    timestamp_literal,
    iso_to_micros,
)
from trawline.plans.staging import CountedRows
from trawline.sources import queues
from trawline.sources.folders import Part, PartFolder, TableFolder
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.streaming.runtime import Pace, deduplicate_stream, start

_SCHEDULE_ENTRY_SCHEMA = "schedule_id bigint, host string, url string, due_at timestamp"


def _is_released_by(tick: dict | None) -> Column:
    """Match entries that are due by the tick's `clock` and whose write number is below its `writes` count."""
    return (
        (F.col("write") < tick["writes"])
        & (F.col("due_at") <= timestamp_literal(tick["clock"]))
        if tick
        else F.lit(False)
    )


class DelayQueue:
    """A persistent delay queue that tracks waiting and released schedule entries.

    Each tick is written to a write-ahead log before anything is sent, and releases exactly the entries that it covers
    and the previous tick did not. An interrupted tick can therefore be resumed, and no tick scans the release history.
    Released entries are removed from the waiting table on compaction, and until then are skipped using file statistics.
    """

    def __init__(self, spark: SparkSession, state: str):
        self._files = HadoopFileSystem(spark, state)
        self._ticks = PartFolder(spark, f"{state}/ticks")
        self._waiting = TableFolder(
            spark,
            f"{state}/waiting",
            f"{_SCHEDULE_ENTRY_SCHEMA}, write int",
            self._still_waiting,
        )
        self._released = TableFolder(spark, f"{state}/released", _SCHEDULE_ENTRY_SCHEMA)

    def admit(self, entries_df: DataFrame, label: str) -> None:
        """Enqueue entries, each due at the later of `scheduled_at` and `not_before`, rounded up to a whole second."""
        due_at = floor_time(
            add_micros(F.greatest("scheduled_at", "not_before"), SECOND - 1), SECOND
        )
        numbered_df = entries_df.withColumns(
            {"due_at": due_at, "write": F.lit(self._waiting.next_number())}
        )
        self._waiting.upsert(
            numbered_df.drop("scheduled_at", "not_before").sortWithinPartitions(
                "due_at"
            ),
            label,
        )

    def tick(self, clock: int, queue: str) -> None:
        """Publish entries due by `clock`, in epoch microseconds. The time is clamped so it never moves backwards."""
        previous_tick = self._last_tick()
        current_tick = {
            "clock": max(clock, previous_tick["clock"]) if previous_tick else clock,
            "writes": self._waiting.next_number(),
        }

        def write_tick(path: str) -> int:
            self._files.write_json(
                f"{path}/tick.json", {"before": previous_tick, "now": current_tick}
            )
            return 1

        self._finish(self._ticks.add_part(write_tick, replace=True), queue)

    def resume(self, queue: str) -> None:
        """Finish the last tick, in case it was interrupted."""
        for part in self._ticks.parts():
            self._finish(part, queue)

    def entries(self) -> DataFrame:
        """Return all entries with their `state`. Released entries also have their due time as `released_at`."""
        released_df = self._released.read().selectExpr(
            "*", "'released' AS state", "due_at AS released_at"
        )
        waiting_df = (
            self._waiting.scan()
            .where(~_is_released_by(self._last_tick()))
            .withColumn("state", F.lit("waiting"))
        )
        return released_df.unionByName(waiting_df, allowMissingColumns=True).drop(
            "due_at", "write"
        )

    def _finish(self, part: Part, queue: str) -> None:
        tick = self._files.read_json(f"{part.path}/tick.json")
        label = f"tick-{part.last}-{part.path[-8:]}"
        due_df = self._waiting.scan().where(
            _is_released_by(tick["now"]) & ~_is_released_by(tick["before"])
        )
        released = self._released.upsert(due_df.drop("write"), label)
        if released.count:
            messages_df = queues.url_messages(
                released.rows, F.col("schedule_id"), F.col("url"), F.col("due_at")
            )
            queues.send(messages_df, queue, label)

    def _last_tick(self) -> dict | None:
        return next(
            (
                self._files.read_json(f"{part.path}/tick.json")["now"]
                for part in self._ticks.parts()
            ),
            None,
        )

    def _still_waiting(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.where(
            ~_is_released_by(self._last_tick())
        ).sortWithinPartitions("due_at")


def start_releaser(
    spark: SparkSession,
    *,
    schedule: str,
    output: str,
    state: str,
    progress: str,
    clock: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Publish each schedule entry once, when its `not_before` time is reached.

    `clock` fixes the current time at an ISO 8601 timestamp; by default the wall clock is used. Every micro-batch
    releases due entries, even without new input, so delays are accurate to within one micro-batch duration.
    """
    delay_queue = DelayQueue(spark, state)

    def release_due_entries(batch: CountedRows, label: str) -> None:
        if batch.measures["entries"]:
            delay_queue.admit(batch.rows.where("schedule_id IS NOT NULL"), label)
        delay_queue.tick(iso_to_micros(clock), output)

    queues.create_queue(spark, output)
    delay_queue.resume(output)
    entry_stream = deduplicate_stream(
        queues.stream_files(
            spark, schedule, TABLE_SCHEMAS["scheduled_urls"], pace.batch_limit
        )
    )
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select()
    combined_stream = entry_stream.unionByName(heartbeat, allowMissingColumns=True)
    return start(
        combined_stream,
        release_due_entries,
        progress,
        pace,
        entries=F.count("schedule_id"),
    )
