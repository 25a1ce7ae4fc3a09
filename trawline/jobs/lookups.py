"""Jobs that look up the crawl status of URLs in URL-keyed stores, without full table scans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.urls import is_web_url, filter_valid_urls, with_parsed_url
from trawline.operators.frontier import filter_dispatched
from trawline.operators.pages import FETCH_ORDER
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import stage, stage_counted, staging_scope
from trawline.sources.keyed import KeyedTable
from trawline.sources.seen_set import SeenSet
from trawline.sources.tables import publish, read_table

_FACT_SCHEMAS = {
    "frontier": "first_found_at timestamp",
    "fetches": "last_fetched_at timestamp, kind string",
    "documents": "doc_id bigint",
}


def _fact_tables(spark: SparkSession, stores: str) -> list[KeyedTable]:
    return [
        KeyedTable(spark, f"{stores}/{name}", f"url string, {columns}", "url")
        for name, columns in _FACT_SCHEMAS.items()
    ]


def store_url_facts(
    spark: SparkSession,
    *,
    crawl_state: str,
    results: str,
    docs: str,
    seen: str,
    stores: str,
) -> None:
    """Store each URL's first discovery and dispatch times, latest fetch outcome and document ID.

    Dispatches are merged into the coordinator's `seen` set. The tables under `stores` are overwritten.
    """
    crawl_state_df = read_table(spark, crawl_state, "crawl_state")
    results_df = read_table(spark, results, "crawl_results")
    docs_df = read_table(spark, docs, "page_docs")
    SeenSet(spark, seen).merge(filter_dispatched(crawl_state_df))
    outcomes_df = filter_valid_urls(
        results_df.select("source_url", *FETCH_ORDER, "status.kind"), "source_url"
    )
    fact_dfs = (
        crawl_state_df.groupBy("url").agg(F.min("found_at").alias("first_found_at")),
        get_latest_records(outcomes_df, ["url"], FETCH_ORDER).selectExpr(
            "url", "fetched_at AS last_fetched_at", "kind"
        ),
        docs_df.groupBy("url").agg(F.min("doc_id").alias("doc_id")),
    )
    for table, fact_df, source_df in zip(
        _fact_tables(spark, stores), fact_dfs, (crawl_state_df, results_df, docs_df)
    ):
        table.append(fact_df, replace=True, expected_rows=source_df.count())


def look_up_urls(
    spark: SparkSession, *, start_urls: str, seen: str, stores: str, output: str
) -> DataFrame:
    """Look up each entry of a URL list in the stores written by `store_url_facts`, and publish the results.

    An entry's `state` is seen, pending or unknown, or invalid if it is not a web URL. Stores are queried independently.
    """
    url = F.col("url")
    state = (
        F.when(url.isNull(), "invalid")
        .when(F.col("first_dispatched_at").isNotNull(), "seen")
        .when(F.col("first_found_at").isNotNull(), "pending")
        .otherwise("unknown")
    )
    with staging_scope(spark):
        parsed_df = with_parsed_url(read_table(spark, start_urls, "start_urls"), "url")
        entries_df = stage(
            parsed_df.select("entry_id", F.when(is_web_url(url), url).alias("url"))
        )
        lookup_keys = stage_counted(entries_df.select("url").dropna().distinct())
        dispatches_by_url = SeenSet(spark, seen).matching(lookup_keys).groupBy("url")
        facts_df = lookup_keys.rows.join(
            dispatches_by_url.agg(F.min("dispatched_at").alias("first_dispatched_at")),
            "url",
            "left",
        )
        for table in _fact_tables(spark, stores):
            facts_df = facts_df.join(table.matching(lookup_keys), "url", "left")
        status_df = entries_df.join(stage(facts_df), "url", "left").withColumn(
            "state", state
        )
        timestamp_cols = "first_found_at", "first_dispatched_at", "last_fetched_at"
        return publish(
            status_df.select(
                "entry_id", "url", "state", *timestamp_cols, "kind", "doc_id"
            ),
            output,
        )
