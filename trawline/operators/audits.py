"""Crawl health and politeness reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import seconds_between
from trawline.functions.status import (
    FETCH_ERROR,
    HTTP_ERROR,
    SUCCESS,
    content_hash,
    has_kind,
    is_throttled,
)
from trawline.functions.urls import filter_valid_urls
from trawline.operators.frontier import check_urls_against_robots
from trawline.operators.graph import get_latest_pages, out_links
from trawline.operators.pages import FETCH_ORDER
from trawline.plans.joins import with_group_aggregates
from trawline.plans.ordering import OrderedGroups, previous_value
from trawline.plans.staging import stage

MIN_TRAP_URLS = 10
ERROR_WINDOW = "24 hours"
ERROR_WINDOW_SLIDE = "6 hours"


def host_health(results: DataFrame) -> DataFrame:
    """Aggregate fetch outcomes and volume per host. Fetches of invalid URLs are grouped under an empty host."""
    fetches = results.select(
        F.coalesce("host", F.lit("")).alias("host"),
        "source_url",
        *FETCH_ORDER,
        F.struct("status.kind", "status.http_code").alias("status"),
        F.coalesce(F.octet_length("content"), F.lit(0)).alias("size"),
    ).distinct()
    successes = F.count_if(has_kind(SUCCESS))
    http_errors = F.count_if(has_kind(HTTP_ERROR))
    return fetches.groupBy("host").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("source_url").alias("urls"),
        successes.alias("successes"),
        http_errors.alias("http_errors"),
        (F.count("*") - successes - http_errors).alias("fetch_errors"),
        F.count_if(is_throttled()).alias("throttled"),
        F.count_if(
            has_kind(HTTP_ERROR) & F.col("status.http_code").between(500, 599)
        ).alias("server_errors"),
        (successes / F.count("*")).alias("success_rate"),
        F.sum("size").alias("content_bytes"),
        F.max(F.when(has_kind(SUCCESS), F.col("fetched_at"))).alias("last_success_at"),
    )


def fetch_outcomes(results: DataFrame) -> DataFrame:
    """Return `failed` and `throttled` flags for each result that has a host."""
    flags = (~has_kind(SUCCESS)).alias("failed"), is_throttled().alias("throttled")
    return results.where(F.col("host").isNotNull()).select("host", *FETCH_ORDER, *flags)


def windowed_errors(
    outcomes: DataFrame, duration: str = ERROR_WINDOW, slide: str = ERROR_WINDOW_SLIDE
) -> DataFrame:
    """Aggregate already deduplicated `fetch_outcomes` rows per host and sliding window."""
    counts = outcomes.select(
        "host",
        F.window("fetched_at", duration, slide)["start"].alias("window_start"),
        F.lit(1).alias("fetches"),
        F.col("failed").cast("int").alias("failures"),
        F.col("throttled").cast("int"),
    )
    return add_up_errors(counts)


def add_up_errors(counts: DataFrame) -> DataFrame:
    """Sum partial counts per host and window, and compute the failure rate."""
    totals = [F.sum(name).alias(name) for name in ("fetches", "failures", "throttled")]
    failure_rate = F.col("failures") / F.col("fetches")
    return (
        counts.groupBy("host", "window_start")
        .agg(*totals)
        .withColumn("failure_rate", failure_rate)
    )


def links_to_failures(results: DataFrame) -> DataFrame:
    """Find broken links: links on live pages whose target failed on its latest fetch."""
    pages = stage(get_latest_pages(results))
    successes = filter_valid_urls(
        results.where(has_kind(SUCCESS)).select("source_url", "fetched_at"),
        "source_url",
    )
    last_success = successes.groupBy("url").agg(F.max("fetched_at").alias("last_ok_at"))
    failures = (
        pages.where(has_kind(HTTP_ERROR) | has_kind(FETCH_ERROR))
        .join(last_success, "url", "left")
        .select("url", "status.kind", "status.http_code", "fetched_at", "last_ok_at")
        .withColumnsRenamed({"url": "dst", "fetched_at": "checked_at"})
    )
    return (
        out_links(pages).join(stage(failures), "dst").select("src", *failures.columns)
    )


def politeness_violations(results: DataFrame, policies: DataFrame) -> DataFrame:
    """Count, per host, the fetches disallowed by robots.txt and the fetches that violated the crawl delay."""
    fetches = results.where(F.col("host").isNotNull()).select(
        "host", "source_url", *FETCH_ORDER
    )
    checked_df = (
        check_urls_against_robots(fetches, policies, "source_url")
        .select("host", *FETCH_ORDER, "allowed", "delay_s")
        .distinct()
    )
    gap_s = seconds_between(F.col("previous_at"), F.col("fetched_at"))
    return (
        OrderedGroups.of(checked_df, ["host"], FETCH_ORDER)
        .scan(previous_at=previous_value(F.col("fetched_at")))
        .rows.groupBy("host")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("allowed")).alias("denied_fetches"),
            F.max("delay_s").alias("delay_s"),
            F.count_if(gap_s < F.col("delay_s")).alias("early_fetches"),
            F.min(gap_s).alias("min_gap_s"),
        )
    )


def trap_patterns(crawl_state: DataFrame, min_urls: int = MIN_TRAP_URLS) -> DataFrame:
    """Find likely crawler traps, such as infinite calendars, where many URLs on a host differ only in their digits."""
    patterns = (
        crawl_state.groupBy("host", "url")
        .agg(F.max("depth").alias("depth"))
        .groupBy("host", F.regexp_replace("url", "[0-9]+", "{n}").alias("pattern"))
        .agg(
            F.count("*").alias("urls"),
            F.max("depth").alias("max_depth"),
            F.min("url").alias("example_url"),
        )
    )
    host_share = (F.col("urls") / F.col("host_urls")).alias("host_share")
    return (
        with_group_aggregates(patterns, "host", "pattern", host_urls=F.sum("urls"))
        .where(F.col("urls") >= min_urls)
        .select("host", "pattern", "urls", host_share, "max_depth", "example_url")
    )


def alias_groups(stored_pages: DataFrame) -> DataFrame:
    """Find pages stored under multiple variants of the same canonical URL.

    Only the URL variants are collected into a list; distinct contents are counted by hash.
    """
    variants = stage(
        filter_valid_urls(
            stored_pages.select("source_url", content_hash().alias("digest")),
            "source_url",
        )
    )
    counts = variants.groupBy("url").agg(
        F.count("*").alias("n_spellings"),
        F.count_distinct("digest").alias("n_contents"),
        F.bool_or(F.col("source_url") == F.col("url")).alias("has_canonical"),
    )
    variant_lists = variants.groupBy("url").agg(
        F.sort_array(F.collect_list("source_url")).alias("spellings")
    )
    return variant_lists.join(counts.where(F.col("n_spellings") > 1), "url")


def index_coverage(stored_pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Reconcile the page table with the search documents, to find pages to index and documents to remove."""
    stored_df = filter_valid_urls(stored_pages, "source_url").select(
        "url",
        F.lit(True).alias("stored"),
        F.col("http_status_code").eqNullSafe(200).alias("live"),
    )
    indexed_df = docs.select(
        "url", F.lit(False).alias("stored"), F.lit(False).alias("live")
    )
    n_stored = F.count_if("stored")
    n_docs = F.count_if(~F.col("stored"))
    is_live = F.bool_or("live")
    state = (
        F.when(n_stored == 0, "unstored")
        .when(is_live, F.when(n_docs > 0, "indexed").otherwise("missing"))
        .otherwise(F.when(n_docs > 0, "stale").otherwise("failed"))
    )
    combined_df = stored_df.unionByName(indexed_df)
    return combined_df.groupBy("url").agg(
        n_stored.alias("n_stored"), n_docs.alias("n_docs"), state.alias("state")
    )
