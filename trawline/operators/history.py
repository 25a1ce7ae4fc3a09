"""Page change history and recrawl scheduling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import SECOND, add_micros
from trawline.functions.status import content_hash, is_success_with_body
from trawline.operators.pages import FETCH_ORDER
from trawline.plans.ordering import (
    OrderedGroups,
    get_latest_records,
    previous_value,
    running_sum,
)
from trawline.plans.staging import stage

MIN_RECRAWL_S = 3600
MAX_RECRAWL_S = 30 * 24 * 3600


def _build_fetch_history(results: DataFrame, state: Column) -> OrderedGroups:
    """Return each URL's ordered fetches with their `state`, and the previous fetch's time and state as `before`."""
    fetches = results.select(
        "source_url", "host", *FETCH_ORDER, state.alias("state")
    ).distinct()
    return OrderedGroups.of(fetches, ["source_url"], FETCH_ORDER).scan(
        before=previous_value(F.struct(*FETCH_ORDER, "state"))
    )


def build_content_history(results: DataFrame) -> OrderedGroups:
    """Build the history of successful fetches that have a body, using the content hash as `state`."""
    return _build_fetch_history(results.where(is_success_with_body()), content_hash())


def has_state_changed() -> Column:
    """Return whether a fetch's state differs from the previous fetch's. False for a URL's first fetch."""
    return F.col("before").isNotNull() & (F.col("before.state") != F.col("state"))


def build_recrawl_plan(
    results: DataFrame, min_s: int = MIN_RECRAWL_S, max_s: int = MAX_RECRAWL_S
) -> DataFrame:
    """Schedule each page's recrawl at its last fetch plus its mean change interval, clamped to [`min_s`, `max_s`]."""
    mean_interval_s = F.expr(
        f"(unix_micros(last_fetched_at) - unix_micros(first_fetched_at)) DIV (changes * {SECOND})"
    )
    interval = F.when(
        F.col("changes") > 0,
        F.least(F.greatest(mean_interval_s, F.lit(min_s)), F.lit(max_s)),
    ).otherwise(max_s)
    return (
        build_content_history(results)
        .rows.groupBy("source_url")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(has_state_changed()).alias("changes"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("interval_s", interval)
        .withColumn(
            "due_at", add_micros(F.col("last_fetched_at"), F.col("interval_s") * SECOND)
        )
        .drop("first_fetched_at")
    )


def get_due_pages(results: DataFrame, now: Column) -> DataFrame:
    """Return the `source_url` of each page due for a recrawl, with its latest content hash as `last_sha256`."""
    content_hashes = results.where(is_success_with_body()).select(
        "source_url", *FETCH_ORDER, content_hash().alias("last_sha256")
    )
    due_pages = build_recrawl_plan(results).where(F.col("due_at") <= now)
    return (
        get_latest_records(content_hashes, ["source_url"], FETCH_ORDER)
        .join(due_pages, "source_url", "left_semi")
        .drop(*FETCH_ORDER)
    )


def build_version_history(results: DataFrame) -> DataFrame:
    """Collapse consecutive fetches of a URL with the same status and content into numbered versions (SCD Type 2)."""
    state = F.struct(
        "status.kind", "status.http_code", content_hash().alias("content_sha256")
    )
    is_new_version = F.col("before").isNull() | has_state_changed()
    versions = (
        _build_fetch_history(results, state)
        .scan(version_no=running_sum(is_new_version.cast("int")))
        .rows.groupBy(
            "source_url", F.col("version_no").cast("int").alias("version_no"), "state"
        )
        .agg(F.count("*").alias("fetches"), F.min("fetched_at").alias("valid_from"))
        .transform(stage)
    )
    end_times = versions.select(
        "source_url",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, ["source_url", "version_no"], "left").select(
        "source_url", "version_no", "state.*", "fetches", "valid_from", "valid_to"
    )
