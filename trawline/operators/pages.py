"""The current state of pages, derived from their fetch history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.markup import with_page_text
from trawline.functions.status import (
    SUCCESS,
    content_hash,
    is_success_with_body,
    has_kind,
)
from trawline.functions.urls import filter_valid_urls, url_host
from trawline.plans.compute import spread
from trawline.plans.ordering import get_latest_records

FETCH_ORDER = ("fetched_at", "result_id")


def page_texts(pages: DataFrame, key_col: str, html_col: str) -> DataFrame:
    """Extract the `title` and plain `text` of each page."""
    return with_page_text(spread(pages.select(key_col, html_col)), html_col).select(
        key_col, "title", "text"
    )


def analyse_content(results: DataFrame) -> DataFrame:
    """Replace each result's `content` and `discovered_urls` with its title, text, size, hash and link count."""
    summary_cols = {
        "content_bytes": F.octet_length("content").cast("bigint"),
        "content_sha256": content_hash(),
        "n_links": F.size(F.array_distinct(F.array_compact("discovered_urls"))),
    }
    parsed_results = with_page_text(results.fillna({"content": ""}), "content")
    return parsed_results.withColumns(summary_cols).drop(
        "content", "discovered_urls", "indexable_text"
    )


def summarize_content(results: DataFrame) -> DataFrame:
    """Return the output of `analyse_content` without the `text` column."""
    return analyse_content(results).drop("text")


def get_latest_metadata(results: DataFrame) -> DataFrame:
    """Return the metadata of every page whose latest fetch succeeded. Bodies are summarised before the shuffle."""
    summaries = filter_valid_urls(summarize_content(results), "source_url")
    return (
        get_latest_records(summaries, ["url"], FETCH_ORDER)
        .where(has_kind(SUCCESS))
        .withColumn("host", url_host(F.col("url")))
        .select(
            "url",
            "host",
            "title",
            "content_type",
            "content_bytes",
            "content_sha256",
            "n_links",
            "fetched_at",
        )
    )


def find_unseen_content(results: DataFrame, stored_pages: DataFrame) -> DataFrame:
    """Return the first fetch of each body missing from `stored_pages`, with its fetch count and distinct URL count."""
    digest = content_hash().alias("content_sha256")
    fetches = (
        results.where(is_success_with_body())
        .select(digest, *FETCH_ORDER, "source_url")
        .distinct()
    )
    stored_hashes = (
        stored_pages.where(F.col("content").isNotNull()).select(digest).distinct()
    )
    return (
        fetches.groupBy("content_sha256")
        .agg(
            F.min(F.struct(*FETCH_ORDER, "source_url")).alias("first"),
            F.count("*").alias("n_fetches"),
            F.count_distinct("source_url").alias("n_urls"),
        )
        .join(stored_hashes, "content_sha256", "left_anti")
        .select(
            "content_sha256",
            "first.result_id",
            "first.source_url",
            "n_fetches",
            "n_urls",
        )
    )


def with_upsert_action(
    current_pages: DataFrame, previous_pages: DataFrame
) -> DataFrame:
    """Label each row of a page table as inserted, updated or unchanged relative to an earlier snapshot."""
    state = F.struct(content_hash().alias("digest"), "http_status_code")
    previous_state = F.col("_earlier")
    action = (
        F.when(previous_state.isNull(), "inserted")
        .when(previous_state == state, "unchanged")
        .otherwise("updated")
    )
    joined = current_pages.join(
        previous_pages.select("source_url", state.alias("_earlier")),
        "source_url",
        "left",
    )
    return joined.withColumn("action", action).drop("_earlier")
