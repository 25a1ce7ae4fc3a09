"""Readers and writers for the URL queue and the result queue.

A queue location is either `kafka://host:port,host:port/topic`, which requires Spark's Kafka connector, or a directory
of Parquet messages on a file system with atomic renames. Delivery of labelled batches is exactly-once for directories
and at-least-once for Kafka.
"""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.wire import result_payload
from trawline.plans.staging import write_counted
from trawline.session import get_shuffle_partitions
from trawline.sources.folders import validate_label
from trawline.sources.schemas import MESSAGE_SCHEMA

log = logging.getLogger(__name__)

KAFKA_PREFIX = "kafka://"
MAX_KAFKA_PARTITIONS = 2**16
# Default micro-batch size limits per shuffle partition, used when a stream has no explicit limit.
BATCH_BYTES_PER_PARTITION = 2**29
BATCH_RECORDS_PER_PARTITION = 100_000
ENVELOPE_COLUMNS = ("msg_id", "partition_no", "sent_at", "msg_key", "payload")


@dataclass(frozen=True)
class Topic:
    name: str
    partitions: int

    def messages(
        self,
        df: DataFrame,
        msg_id: Column,
        key: Column,
        payload: Column,
        sent_at: Column,
    ) -> DataFrame:
        """Convert rows to messages. The partition is computed as a column without a shuffle, so hot keys cause no skew."""
        return df.select(
            msg_id.alias("msg_id"),
            (F.crc32(key.cast("binary")) % self.partitions)
            .cast("int")
            .alias("partition_no"),
            sent_at.alias("sent_at"),
            key.cast("binary").alias("msg_key"),
            payload.cast("binary").alias("payload"),
        )


# Topic names and partition counts of the two queues.
URL_TOPIC = Topic("urls-to-crawl", 160)
RESULT_TOPIC = Topic("crawl-results", 16)


def url_messages(
    df: DataFrame, msg_id: Column, url: Column, sent_at: Column
) -> DataFrame:
    """Build URL queue messages, keyed by `host` so that all URLs of a host go to the same partition."""
    return URL_TOPIC.messages(df, msg_id, F.col("host"), url, sent_at)


def result_messages(
    results_df: DataFrame, msg_id: Column, sent_at: Column, *extra_fields: str
) -> DataFrame:
    """Build result queue messages, keyed by source URL."""
    return RESULT_TOPIC.messages(
        results_df, msg_id, F.col("source_url"), result_payload(*extra_fields), sent_at
    )


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages to quarantine (those with a rejection `reason`), including their raw bytes."""
    return decoded.where(F.col("reason").isNotNull()).select(
        *ENVELOPE_COLUMNS, "reason"
    )


def accepted_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop(
        "partition_no", "msg_key", "payload", "reason"
    )


def drop_valid_message_bytes(decoded: DataFrame) -> DataFrame:
    """Null out the raw key and payload of valid messages, so that staging does not write each body twice."""
    is_rejected = F.col("reason").isNotNull()
    return decoded.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("msg_key", "payload")}
    )


def send(messages_df: DataFrame, location: str, label: str | None = None) -> None:
    """Publish a batch of messages. For directory queues, the write is idempotent per `label`."""
    if location.startswith(KAFKA_PREFIX):
        to_kafka_records(messages_df).write.format("kafka").options(
            **kafka_options(location, "topic")
        ).save()
        return
    fs = HadoopFileSystem(messages_df.sparkSession, location)
    batch_path = f"{location}/{validate_label(label or uuid.uuid4().hex)}"
    if not fs.exists(batch_path):
        # Readers skip names that start with an underscore, so the batch becomes visible atomically on rename.
        pending_path = f"{location}/_pending/{uuid.uuid4().hex}"
        count = write_counted(messages_df, pending_path)
        fs.rename(pending_path, batch_path)
        log.info("sent %d messages to %s", count, batch_path)


def create_queue(spark: SparkSession, location: str) -> None:
    """Create a directory queue if it does not exist, so that readers can start before the first message arrives."""
    if not location.startswith(KAFKA_PREFIX) and not (
        fs := HadoopFileSystem(spark, location)
    ).exists(location):
        fs.make_folder(location)


def read_queue(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in a queue as a batch DataFrame."""
    if location.startswith(KAFKA_PREFIX):
        reader = spark.read.format("kafka").options(
            minPartitions=get_shuffle_partitions(spark)
        )
        return from_kafka_records(
            reader.options(**kafka_options(location, "subscribe")).load()
        )
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(location)
    )


def stream_queue(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream a queue from its earliest message. `batch_limit` counts files for a directory and records for Kafka."""
    if not location.startswith(KAFKA_PREFIX):
        return stream_files(spark, location, MESSAGE_SCHEMA, batch_limit)
    max_offsets = batch_limit or BATCH_RECORDS_PER_PARTITION * get_shuffle_partitions(
        spark
    )
    reader = spark.readStream.format("kafka").options(
        startingOffsets="earliest", minPartitions=get_shuffle_partitions(spark)
    )
    return from_kafka_records(
        reader.options(
            maxOffsetsPerTrigger=max_offsets, **kafka_options(location, "subscribe")
        ).load()
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: str,
    batch_limit: int | None = None,
    partition_bytes: int | None = None,
) -> DataFrame:
    """Read a Parquet file or an append-only directory as a stream."""
    size_limit = {
        "maxBytesPerTrigger": (partition_bytes or BATCH_BYTES_PER_PARTITION)
        * get_shuffle_partitions(spark)
    }
    limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else size_limit
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **limit_options)
        .parquet(location)
    )


def kafka_options(location: str, topic_option: str) -> dict[str, str]:
    servers, _, topic = location.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_PREFIX}servers/topic, got {location!r}")
    producer_options = (
        {"kafka.compression.type": "lz4"} if topic_option == "topic" else {}
    )
    return {"kafka.bootstrap.servers": servers, topic_option: topic} | producer_options


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias("msg_id"),
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("payload").alias("value"),
        F.col("partition_no").alias("partition"),
    )
