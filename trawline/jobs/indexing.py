"""Jobs that build and publish search indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.operators import indexing
from trawline.plans.staging import write_counted
from trawline.sources.folders import PartFolder
from trawline.sources.index_store import PublishedIndex, open_index, publish_index
from trawline.sources.page_table import read_pages
from trawline.sources.tables import publish, read_table


def index_documents(
    spark: SparkSession, *, docs: str, index: str, shards: int | None = None
) -> PublishedIndex:
    """Build and publish a sharded index of the body text in the document store."""
    entries_df = indexing.build_text_entries(
        read_table(spark, docs, "page_docs"), "doc_id", "body_text"
    )
    return publish_index(entries_df, index, shards=shards)


def index_corpus(
    spark: SparkSession, *, corpus: str, index: str, shards: int | None = None
) -> PublishedIndex:
    """Index any table with the columns `doc_id` and `text`."""
    entries_df = indexing.build_text_entries(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    return publish_index(entries_df, index, shards=shards)


def index_pages(
    spark: SparkSession, *, pages: str, index: str, shards: int | None = None
) -> PublishedIndex:
    """Rebuild the index from the raw HTML of live (HTTP 200) pages in the page table, without recrawling."""
    live_df = read_pages(spark, pages).where(F.col("http_status_code") == 200)
    return publish_index(
        indexing.build_html_entries(live_df, "source_url", "content"),
        index,
        shards=shards,
    )


def lay_out_index(
    spark: SparkSession, *, index: str, output: str, shards: int | None = None
) -> PublishedIndex:
    """Publish a snapshot of a streaming index with impact-ordered postings, optimized for large query batches."""
    return publish_index(open_index(spark, index).entries, output, shards=shards)


def write_daily_segments(spark: SparkSession, *, results: str, segments: str) -> None:
    """Publish one index segment per day of crawl history, recording failed fetches as deletions."""
    entries_df = indexing.build_daily_segments(
        read_table(spark, results, "crawl_results")
    )
    PartFolder(spark, segments).add_part(
        lambda path: write_counted(entries_df, path, "segment"), replace=True
    )


def merge_daily_segments(
    spark: SparkSession, *, segments: str, index: str
) -> PublishedIndex:
    """Merge the daily segments into a single index, recompute the corpus statistics, and publish it."""
    segments_path = PartFolder(spark, segments).current().path
    entries_df = spark.read.schema(
        f"{indexing.SEGMENT_ENTRY_SCHEMA}, segment date"
    ).parquet(segments_path)
    return publish_index(
        indexing.get_live_entries(indexing.merge_segments(entries_df)), index
    )


def index_anchors(spark: SparkSession, *, links: str, output: str) -> DataFrame:
    """Publish an index of pages by the anchor text of their inbound links."""
    return publish(
        indexing.build_anchor_postings(read_table(spark, links, "page_links")), output
    )
