"""Crawl worker that fetches URLs from the URL queue and publishes to the result queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.functions import wire
from trawline.operators.fetch import prepare_requests, create_fetcher, to_crawl_results
from trawline.plans.staging import CountedRows, stage_counted
from trawline.sources import queues
from trawline.sources.content_store import ContentStore
from trawline.sources.folders import TableFolder
from trawline.sources.http import ClientFactory, standard_client
from trawline.sources.schemas import STATUS_TYPE
from trawline.streaming.runtime import Pace, start

_RESULT_COLUMNS = ("msg_id", *wire.RESULT_FIELDS)


def _open_result_quarantine_table(spark: SparkSession, quarantine: str) -> TableFolder:
    fields = f"msg_id bigint, source_url string, status {STATUS_TYPE}, content string, discovered_urls array<string>"
    return TableFolder(spark, f"{quarantine}/results", f"{fields}, reason string")


def start_worker(
    spark: SparkSession,
    *,
    queue: str,
    output: str,
    quarantine: str,
    progress: str,
    archive: str | None = None,
    live: bool = False,
    content_store: str | None = None,
    open_client: ClientFactory = standard_client,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Fetch each queued URL, from an `archive` or `live`, and publish one result per URL, including failures.

    Each result keeps the `msg_id` of its request. Results whose status cannot be serialized go to
    `<quarantine>/results` instead. With a `content_store`, bodies are written there first and results carry only a
    pointer. If publishing fails, the batch is replayed and nothing is skipped.
    """
    fetcher = create_fetcher(spark, archive, live, open_client)
    quarantine_table = _open_result_quarantine_table(spark, quarantine)
    body_store = ContentStore(spark, content_store) if content_store else None

    def crawl_batch(requests: CountedRows, label: str) -> None:
        validated_df = to_crawl_results(fetcher(requests)).withColumn(
            "reason", wire.unencodable_reason()
        )
        results = stage_counted(validated_df, refused=F.count("reason"))
        if results.measures["refused"]:
            quarantine_table.upsert(
                results.rows.where("reason IS NOT NULL").select(
                    *_RESULT_COLUMNS, "reason"
                ),
                label,
            )
        valid_df = results.rows.where("reason IS NULL")
        extra_fields = ()
        if body_store:
            valid_df = body_store.offload(valid_df, label)
            extra_fields = wire.POINTER_FIELDS
        messages_df = queues.result_messages(
            valid_df, F.col("msg_id"), F.current_timestamp(), *extra_fields
        )
        queues.send(messages_df, output, label)

    queues.create_queue(spark, output)
    request_stream = prepare_requests(
        wire.decode_url_messages(queues.stream_queue(spark, queue, pace.batch_limit))
    )
    return start(request_stream, crawl_batch, progress, pace, quarantine)


def read_results(spark: SparkSession, output: str, quarantine: str) -> DataFrame:
    """Return all of a worker's published and quarantined results, with content pointers where present."""
    published_df = wire.with_pointer_fields(
        wire.decode_result_messages(queues.read_queue(spark, output))
    )
    quarantined_df = (
        _open_result_quarantine_table(spark, quarantine).read().drop("reason")
    )
    return published_df.select(*_RESULT_COLUMNS, *wire.POINTER_FIELDS).unionByName(
        quarantined_df, allowMissingColumns=True
    )
