"""Batch jobs that publish to the crawler's queues, consume from them, or crawl without them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.urls import is_web_url, url_host, with_parsed_url
from trawline.functions.wire import (
    decode_result_messages,
    decode_url_messages,
    unencodable_reason,
)
from trawline.operators.fetch import prepare_requests, crawl, fetch_live
from trawline.plans.compute import spread
from trawline.plans.ordering import earliest
from trawline.plans.staging import stage, stage_counted
from trawline.sources import queues
from trawline.sources.archive import pack, read_archive
from trawline.sources.folders import TableFolder
from trawline.sources.http import ClientFactory, standard_client
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import publish, read_table

LIVE_RESPONSES_SCHEMA = f"msg_id bigint, source_url string, url_error string, {TABLE_SCHEMAS['web_responses']}"


def seed_queue(
    spark: SparkSession,
    *,
    start_urls: str,
    queue: str,
    rejects: str,
    seen: str | None = None,
    label: str | None = None,
) -> None:
    """Publish HTTP(S) seed URLs to the URL queue, and write the other entries to `rejects` with a reason.

    URLs are sent verbatim. Pass the coordinator's `seen` set so that it does not enqueue them again when a page links
    to them, and pass a `label` to make reruns idempotent.
    """
    raw_df = read_table(spark, start_urls, "start_urls").withColumnRenamed(
        "url", "entry"
    )
    reason = F.coalesce(
        "url_error", F.when(~is_web_url(F.col("url")), "not http or https")
    )
    entries_df = stage(with_parsed_url(raw_df, "entry").withColumn("reason", reason))
    publish(
        entries_df.where(F.col("reason").isNotNull()).selectExpr(
            "entry_id", "entry AS url", "reason"
        ),
        rejects,
    )
    valid_df = entries_df.where(F.col("reason").isNull()).withColumn(
        "host", url_host(F.col("url"))
    )
    if seen:
        SeenSet(spark, seen).merge(
            valid_df.withColumn("dispatched_at", F.current_timestamp())
        )
    queues.send(
        queues.url_messages(
            valid_df, F.col("entry_id"), F.col("entry"), F.current_timestamp()
        ),
        queue,
        label,
    )


def triage_queue(spark: SparkSession, *, queue: str, quarantine: str) -> DataFrame:
    """Quarantine URL messages whose payload is null or invalid UTF-8, and return all decoded messages."""
    decoded_df = decode_url_messages(queues.read_queue(spark, queue))
    publish(queues.get_rejected_messages(decoded_df), quarantine)
    return decoded_df


def pack_archive(spark: SparkSession, *, responses: str, output: str) -> None:
    """Optimize a large response table's layout for lookups, so workers and crawl loops need not do so on startup."""
    pack(spark, responses, output)


def crawl_list(
    spark: SparkSession, *, start_urls: str, archive: str, output: str
) -> DataFrame:
    """Crawl every entry of a URL list once against the archive and publish the results, including failures."""
    entries_df = (
        read_table(spark, start_urls, "start_urls")
        .withColumnRenamed("url", "source_url")
        .dropna()
    )
    return publish(crawl(entries_df, read_archive(spark, archive)), output)


def fetch_queue(
    spark: SparkSession,
    *,
    queue: str,
    output: str,
    connections: int = 8,
    open_client: ClientFactory = standard_client,
) -> DataFrame:
    """Send one live HTTP GET request for each valid message in the URL queue, and store the responses.

    Messages that already have a stored response are skipped. Returns all stored responses.
    """
    responses_table = TableFolder(spark, output, LIVE_RESPONSES_SCHEMA)
    pending_df = (
        queues.accepted_messages(decode_url_messages(queues.read_queue(spark, queue)))
        .select("msg_id", "source_url")
        .join(responses_table.scan(), ["msg_id", "source_url"], "left_anti")
    )
    responses_table.append(
        fetch_live(
            stage_counted(prepare_requests(pending_df)), open_client, connections
        )
    )
    return responses_table.read()


def publish_results(
    spark: SparkSession,
    *,
    results: str,
    queue: str,
    quarantine: str,
    label: str | None = None,
) -> None:
    """Publish deduplicated crawl results to the result queue, and quarantine those with an unserializable status."""
    validated_df = read_table(spark, results, "crawl_results").withColumn(
        "reason", unencodable_reason()
    )
    publish(validated_df.where(F.col("reason").isNotNull()), quarantine)
    deduplicated_df = earliest(
        validated_df.where(F.col("reason").isNull()), ["result_id"], ["fetched_at"]
    )
    queues.send(
        queues.result_messages(
            deduplicated_df, F.col("result_id"), F.col("fetched_at")
        ),
        queue,
        label,
    )


def decode_results(
    spark: SparkSession, *, queue: str, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Decode the result queue into a typed table and quarantine malformed messages. Returns both tables."""
    decoded_df = stage(
        queues.drop_valid_message_bytes(
            decode_result_messages(spread(queues.read_queue(spark, queue)))
        )
    )
    return publish(queues.accepted_messages(decoded_df), output), publish(
        queues.get_rejected_messages(decoded_df), quarantine
    )
