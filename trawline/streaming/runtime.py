"""Shared streaming utilities: micro-batch staging, labels for idempotent writes, quarantine and deduplication."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.files import HadoopFileSystem
from trawline.plans.staging import CountedRows, stage_counted, staging_scope
from trawline.session import configure
from trawline.sources import queues
from trawline.sources.folders import TableFolder
from trawline.sources.schemas import MESSAGE_SCHEMA

QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, reason string"

# Receives a micro-batch and a label that is stable across replays. Pass the label to every write as an idempotency key.
BatchHandler = Callable[[CountedRows, str], object]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming query.

    Without an `interval`, such as "10 seconds", the query processes all available data and stops. `batch_limit` is the
    maximum number of files (for a directory) or records (for a topic) per micro-batch.
    """

    interval: str | None = None
    batch_limit: int | None = None


def start(
    stream: DataFrame,
    handler: BatchHandler,
    progress: str,
    pace: Pace,
    quarantine: str | None = None,
    **measures: Column,
) -> StreamingQuery:
    """Run `handler` on each non-empty micro-batch. Spark commits the batch only after the handler returns.

    The batch is staged first, so the source is read once regardless of the number of sinks. If `quarantine` is set,
    the stream must contain decoded messages, and those with a `reason` are quarantined instead of passed to `handler`.
    """
    spark = configure(stream.sparkSession)
    if quarantine:
        stream, measures = queues.drop_valid_message_bytes(stream), measures | {
            "rejected": F.count("reason")
        }

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint location, so the label also includes the query ID.
        label = f"{HadoopFileSystem(spark, progress).read_json(f'{progress}/metadata')['id'][:8]}-{batch_id}"
        with staging_scope(spark):
            # Handlers rely on adaptive query execution, which may be disabled in the stream's own session.
            batch = stage_counted(batch_df, **measures).in_session(spark)
            if quarantine:
                if rejected_count := batch.measures["rejected"]:
                    TableFolder(spark, quarantine, QUARANTINE_SCHEMA).upsert(
                        queues.get_rejected_messages(batch.rows), label
                    )
                batch = replace(
                    batch,
                    rows=queues.accepted_messages(batch.rows),
                    count=batch.count - rejected_count,
                )
            if batch.count:
                handler(batch, label)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=progress)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the quarantined messages with their raw bytes and rejection `reason`."""
    return TableFolder(spark, quarantine, QUARANTINE_SCHEMA).read()


def deduplicate_stream(
    stream: DataFrame, keys: list[str] | None = None, **agg_exprs: Column
) -> DataFrame:
    """Emit each distinct row, or each value of `keys` with its `agg_exprs`, only in the first batch that contains it.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task. An aggregation combines duplicates before
    the shuffle, and a key is new if and only if its first and last occurrences are in the same batch. Unless a key
    column has a watermark, state is kept on disk indefinitely, so no row is dropped as late.
    """
    aggregates = [expr.alias(name) for name, expr in agg_exprs.items()]
    return (
        stream.withColumn("_batch_at", F.current_timestamp())
        .groupBy(*(keys or stream.columns))
        .agg((F.min("_batch_at") == F.max("_batch_at")).alias("_is_new"), *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )
