"""Jobs that load crawl results into the stores used for indexing and ranking."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import timestamp_literal, iso_to_micros
from trawline.operators.graph import build_url_graph
from trawline.operators.pages import get_latest_metadata, with_upsert_action
from trawline.operators.retention import (
    DELETED,
    body_retention_state,
    with_unused_since,
)
from trawline.plans.compute import spread
from trawline.plans.staging import stage_counted, staging_scope
from trawline.settings import BODY_GRACE_S
from trawline.sources.content_store import ContentStore
from trawline.sources.page_table import DEFAULT_NAME, PageTable
from trawline.sources.tables import publish, read_table

log = logging.getLogger(__name__)


class SweepResult(NamedTuple):
    """The retention state of each body in the store, with the number and total size of the deleted bodies."""

    report: DataFrame
    deleted_bodies: int
    deleted_bytes: int


def upsert_pages(
    spark: SparkSession,
    *,
    results: str,
    table: str,
    name: str = DEFAULT_NAME,
    initial_pages: str | None = None,
) -> DataFrame:
    """Upsert crawl results into the page table, creating it if absent. Returns its rows with an `action` column."""
    page_table = PageTable(spark, table, name)
    page_table.create_if_absent(
        read_table(spark, initial_pages, "crawled_pages") if initial_pages else None
    )
    before_df = page_table.read()
    page_table.upsert(
        read_table(spark, results, "crawl_results"), "fetched_at", "result_id"
    )
    return with_upsert_action(page_table.read(), before_df)


def offload_content(
    spark: SparkSession, *, results: str, store: str, pointers: str
) -> DataFrame:
    """Write each URL's latest body to the content store, and publish results with pointers in place of bodies."""
    content_store = ContentStore(spark, store)
    content_store.put(read_table(spark, results, "crawl_results"))
    return publish(content_store.pointers(), pointers)


def sweep_content(
    spark: SparkSession,
    *,
    results: str,
    store: str,
    pointers: str,
    report: str,
    now: str | None = None,
    grace_s: int = BODY_GRACE_S,
) -> SweepResult:
    """Garbage-collect bodies that no document has referenced for `grace_s` seconds, along with their pointers.

    `now` is an ISO 8601 timestamp and defaults to the current time. Keys are hashes, so nearly every file contains
    unreferenced bodies, and the retained bodies are rewritten to new files. No file is deleted: old files are listed by
    `superseded`, and their space is reclaimed once a retention policy expires them. If no body has expired, only the
    report is written. The store supports one writer at a time, so pause the workers first.
    """
    content_store = ContentStore(spark, store)
    is_deleted = F.col("state") == DELETED
    with staging_scope(spark):
        bodies_df = (
            content_store.bodies()
            .withColumn("content_bytes", F.octet_length("content").cast("bigint"))
            .drop("content")
        )
        usage_df = with_unused_since(
            bodies_df, read_table(spark, results, "crawl_results")
        )
        classified = stage_counted(
            usage_df.withColumn(
                "state",
                body_retention_state(timestamp_literal(iso_to_micros(now)), grace_s),
            ),
            deleted_bodies=F.count_if(is_deleted),
            deleted_bytes=F.coalesce(
                F.sum(F.when(is_deleted, F.col("content_bytes"))), F.lit(0)
            ),
        )
        if classified.measures["deleted_bodies"]:
            content_store.keep_only(
                classified.rows.where(~is_deleted),
                lambda pointers_df: publish(pointers_df, pointers),
            )
        log.info(
            "swept %(deleted_bodies)d bodies of %(deleted_bytes)d bytes",
            classified.measures,
        )
        return SweepResult(
            publish(classified.rows.drop("location"), report), **classified.measures
        )


def write_metadata(spark: SparkSession, *, results: str, output: str) -> DataFrame:
    """Publish the metadata of every page whose latest fetch succeeded."""
    return publish(
        get_latest_metadata(spread(read_table(spark, results, "crawl_results"))), output
    )


def write_link_graph(
    spark: SparkSession, *, results: str, vertices: str, edges: str
) -> DataFrame:
    """Publish the vertices and edges of the current link graph. Returns the edges."""
    vertices_df, edges_df = build_url_graph(read_table(spark, results, "crawl_results"))
    publish(vertices_df, vertices)
    return publish(edges_df, edges)
