"""Streaming jobs that update the page table and the link graph from the result queue.

Both resolve conflicts with last-write-wins on send time, regardless of the order in which messages arrive.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.functions.status import SUCCESS, has_kind
from trawline.functions.urls import is_web_url, filter_valid_urls, with_canonical_links
from trawline.functions.wire import decode_result_messages
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import CountedRows
from trawline.sources.link_store import open_link_sets
from trawline.sources.page_table import DEFAULT_NAME, PageTable
from trawline.sources.queues import stream_queue
from trawline.sources.tables import read_table
from trawline.streaming.runtime import Pace, start


def start_page_writer(
    spark: SparkSession,
    *,
    queue: str,
    table: str,
    quarantine: str,
    progress: str,
    name: str = DEFAULT_NAME,
    initial_pages: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Create the page table if it does not exist and upsert every valid crawl result into it."""
    page_table = PageTable(spark, table, name)
    page_table.create_if_absent(
        read_table(spark, initial_pages, "crawled_pages") if initial_pages else None
    )

    def upsert_pages(batch: CountedRows, label: str) -> None:
        page_table.upsert(batch.rows, "sent_at", "msg_id", label)

    result_stream = decode_result_messages(stream_queue(spark, queue, pace.batch_limit))
    return start(
        result_stream.drop("discovered_urls"), upsert_pages, progress, pace, quarantine
    )


def start_link_writer(
    spark: SparkSession,
    *,
    queue: str,
    graph: str,
    quarantine: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Replace a page's stored web links whenever it is fetched, and delete them when a fetch fails."""
    link_table = open_link_sets(spark, graph)

    def upsert_links(batch: CountedRows, label: str) -> None:
        pages_df = filter_valid_urls(batch.rows, "source_url", "src").withColumnRenamed(
            "sent_at", "updated_at"
        )
        latest_df = with_canonical_links(
            get_latest_records(pages_df, ["src"], ["updated_at", "msg_id"]),
            "discovered_urls",
        )
        targets = F.filter(
            "discovered_urls",
            lambda dst: has_kind(SUCCESS) & is_web_url(dst) & (dst != F.col("src")),
        )
        link_table.upsert(
            latest_df.select("src", "updated_at", "msg_id", targets.alias("targets")),
            label,
        )

    result_stream = decode_result_messages(stream_queue(spark, queue, pace.batch_limit))
    return start(
        result_stream.drop("content"), upsert_links, progress, pace, quarantine
    )
