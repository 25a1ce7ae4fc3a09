"""The crawl frontier: tracking, prioritizing and scheduling the URLs that are still to be crawled."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import (
    MAX_TIMESTAMP_MICROS,
    SECOND,
    seconds_to_decimal_micros,
)
from trawline.functions.urls import (
    is_web_url,
    filter_web_urls,
    url_host,
    with_parsed_url,
)
from trawline.operators.robots import (
    keep_allowed,
    with_crawl_delay,
    with_robots_verdict,
)
from trawline.plans.ordering import OrderedGroups, running_row_number, top_k
from trawline.plans.staging import stage_counted
from trawline.settings import BUDGET_PERCENT, MAX_URLS_PER_HOST

# Delays at or above this are rounded up to whole seconds, since their microseconds no longer fit an exact decimal.
COARSE_DELAY_S = 1e11


def priority() -> list[Column]:
    """Return the crawl sort order: breadth-first, then most inlinks, with URL and host as tie-breakers."""
    return [F.asc_nulls_last("depth"), F.desc("inlinks"), F.asc("url"), F.asc("host")]


def compute_crawl_budget(pending_count: int, percent: int) -> int:
    """Return the given percentage of the pending URL count, rounded up."""
    return -(-pending_count * percent // 100)


def filter_dispatched(crawl_state: DataFrame) -> DataFrame:
    """Keep the dispatched crawl state records, whose URLs make up the seen set."""
    return crawl_state.where(F.col("dispatched_at").isNotNull())


def get_seen_urls(crawl_state: DataFrame) -> DataFrame:
    return filter_dispatched(crawl_state).select("url").distinct()


def pending_urls(crawl_state: DataFrame) -> DataFrame:
    """Return the URLs never dispatched, with their minimum `depth` and distinct referrer count as `inlinks`."""
    return (
        crawl_state.groupBy("host", "url")
        .agg(
            F.min("depth").alias("depth"), F.count_distinct("referrer").alias("inlinks")
        )
        .join(get_seen_urls(crawl_state), "url", "left_anti")
        .select("host", "url", "depth", "inlinks")
    )


def find_unseen_urls(results: DataFrame, seen_urls: DataFrame) -> DataFrame:
    """Return the discovered web URLs not in `seen_urls`, with their source page count and first discovery time."""
    links = results.select(
        "source_url", "fetched_at", F.explode("discovered_urls").alias("link")
    )
    return (
        filter_web_urls(links, "link")
        .groupBy("url")
        .agg(
            F.count_distinct("source_url").alias("n_sources"),
            F.min("fetched_at").alias("first_found_at"),
        )
        .join(seen_urls, "url", "left_anti")
        .select(
            "url", url_host(F.col("url")).alias("host"), "n_sources", "first_found_at"
        )
    )


def check_urls_against_robots(
    df: DataFrame, policies: DataFrame, url_col: str = "url"
) -> DataFrame:
    """Apply `with_robots_verdict` to URLs that may not be canonical."""
    return with_robots_verdict(
        with_parsed_url(df, url_col, "_url"), policies, "_url"
    ).drop("_url", "url_error")


def prioritize_urls(
    pending: DataFrame, budget_percent: int = BUDGET_PERCENT
) -> DataFrame:
    """Return the top `budget_percent` percent of the pending URLs, numbered by `priority` from 1."""
    ordered = OrderedGroups.of(pending, [], priority())
    return ordered.scan(priority=running_row_number()).rows.where(
        F.col("priority") <= compute_crawl_budget(ordered.count, budget_percent)
    )


def slot_offset() -> Column:
    """Return the number of seconds that a URL waits for the earlier slots of its host."""
    return F.when(F.col("slot") > 1, (F.col("slot") - 1) * F.col("delay_s")).otherwise(
        0.0
    )


def build_host_schedule(pending: DataFrame, policies: DataFrame) -> DataFrame:
    """Assign each pending URL a `slot` within its host, by priority, and the `offset_s` at which to fetch it."""
    slots = (
        OrderedGroups.of(pending, ["host"], priority())
        .scan(slot=running_row_number())
        .rows
    )
    return with_crawl_delay(slots, policies).select(
        "host", "url", "slot", "delay_s", slot_offset().alias("offset_s")
    )


def select_round_urls(
    pending: DataFrame,
    policies: DataFrame,
    host_cap: int = MAX_URLS_PER_HOST,
    budget_percent: int = BUDGET_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Select the URLs for one crawl round. Returns them with their `slot`, and all pending URLs with `allowed`."""
    robots_checked = stage_counted(check_urls_against_robots(pending, policies))
    capped = top_k(
        robots_checked.rows.where("allowed"), ["host"], priority(), host_cap, "slot"
    )
    ranked = (
        OrderedGroups.of(capped, [], priority()).scan(_place=running_row_number()).rows
    )
    selected = ranked.where(
        F.col("_place") <= compute_crawl_budget(robots_checked.count, budget_percent)
    )
    return selected.select(
        "host", "url", "slot", "delay_s"
    ), robots_checked.rows.select(*pending.columns, "allowed")


def with_fetch_times(slots: DataFrame, busy_hosts: DataFrame) -> DataFrame:
    """Add `not_before`, and `host_free_at` one crawl delay later, continuing the existing schedules of `busy_hosts`.

    A fetch time beyond the timestamp range is clamped to `MAX_TIMESTAMP_MICROS`, and its URL is flagged `never_due`.
    """
    whole_seconds = F.ceil(
        F.least("delay_s", F.lit(MAX_TIMESTAMP_MICROS / SECOND))
    ).cast("decimal(13,0)")
    delay_micros = F.when(
        F.col("delay_s") < COARSE_DELAY_S,
        F.ceil(seconds_to_decimal_micros(F.col("delay_s"))),
    )
    start_micros = F.unix_micros(F.coalesce("_start", F.current_timestamp()))

    def timestamp_after(num_delays: Column) -> Column:
        micros = start_micros + num_delays * delay_micros.otherwise(
            whole_seconds * SECOND
        )
        return F.timestamp_micros(
            F.least(micros, F.lit(MAX_TIMESTAMP_MICROS)).cast("bigint")
        )

    time_cols = {
        "not_before": timestamp_after(F.col("slot") - 1),
        "host_free_at": timestamp_after(F.col("slot")),
    }
    slots_with_start = slots.join(
        busy_hosts.selectExpr("host", "host_free_at AS _start").hint("rebalance"),
        "host",
        "left",
    )
    never_due = F.unix_micros("not_before") == MAX_TIMESTAMP_MICROS
    return (
        slots_with_start.withColumns(time_cols)
        .withColumn("never_due", never_due)
        .drop("_start")
    )


def explode_web_links(results: DataFrame, *columns: str) -> DataFrame:
    """Return one `url` row for each http or https link in `results`. The links must already be canonical."""
    return results.select(*columns, F.explode("discovered_urls").alias("url")).where(
        is_web_url(F.col("url"))
    )


def build_initial_frontier(start_urls: DataFrame) -> DataFrame:
    """Return the distinct web URLs in `start_urls`, at depth 0."""
    urls = filter_web_urls(start_urls, "url").select("url", "host").distinct()
    return urls.withColumns({"depth": F.lit(0), "inlinks": F.lit(0).cast("bigint")})


def advance_frontier(
    frontier: DataFrame,
    results: DataFrame,
    filter_unfetched: Callable[[DataFrame], DataFrame],
    policies: DataFrame,
) -> DataFrame:
    """Update the frontier after a round: add new links allowed by robots.txt and remove all fetched URLs.

    Each page is fetched once and lists each link once, so summing `inlinks` across rounds counts distinct pages.
    """
    discovered = explode_web_links(results, "depth").withColumns(
        {"depth": F.col("depth") + 1, "inlinks": F.lit(1)}
    )
    merged = (
        frontier.select("url", "depth", "inlinks")
        .unionByName(discovered)
        .groupBy("url")
        .agg(F.min("depth").alias("depth"), F.sum("inlinks").alias("inlinks"))
        .transform(filter_unfetched)
        .withColumn("host", url_host(F.col("url")))
    )
    return keep_allowed(merged, policies).select(*frontier.columns)
