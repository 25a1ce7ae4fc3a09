"""Recovery of each URL's crawl state from an earlier snapshot and the request and result queues."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.urls import (
    is_web_url,
    filter_web_urls,
    url_host,
    with_canonical_links,
    with_parsed_url,
)
from trawline.operators.frontier import explode_web_links
from trawline.plans.staging import stage


def reconstruct_url_states(
    snapshot: DataFrame, requests: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per URL in the snapshot or the decoded messages, with its `state` and distinct `inlinks` count.

    A URL is `lost` if it has no result since its latest request, otherwise `seen` if it has a result or was ever
    dispatched, and otherwise `pending`.
    """
    requested_urls = filter_web_urls(requests, "source_url").select(
        "url", "sent_at", F.col("sent_at").alias("dispatched_at")
    )
    parsed_results = with_canonical_links(
        with_parsed_url(results, "source_url"), "discovered_urls"
    )
    referrer = F.when(is_web_url(F.col("url")), F.col("url")).alias("referrer")
    staged_results = stage(
        parsed_results.select(
            referrer, F.col("sent_at").alias("answered_at"), "discovered_urls"
        )
    )
    answered_urls = staged_results.selectExpr(
        "referrer AS url", "answered_at", "answered_at AS dispatched_at"
    ).dropna()
    url_sources = [
        snapshot.drop("host", "found_at"),
        requested_urls,
        answered_urls,
        explode_web_links(staged_results, "referrer"),
    ]

    last_sent_at = F.max("sent_at")
    last_answered_at = F.max("answered_at")
    is_lost = last_sent_at.isNotNull() & ~(last_answered_at >= last_sent_at).eqNullSafe(
        True
    )
    state = (
        F.when(is_lost, "lost")
        .when(F.count("dispatched_at") > 0, "seen")
        .otherwise("pending")
    )
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), url_sources
        )
        .groupBy("url")
        .agg(
            state.alias("state"),
            last_sent_at.alias("last_sent_at"),
            last_answered_at.alias("last_answered_at"),
            F.count_distinct("referrer").alias("inlinks"),
            F.min("depth").alias("depth"),
            F.min("dispatched_at").alias("dispatched_at"),
        )
        .withColumn("host", url_host(F.col("url")))
    )
