"""Retention of stored page bodies, based on whether a current document still references them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import SECOND, micros_between
from trawline.functions.urls import with_parsed_url
from trawline.operators.pages import FETCH_ORDER
from trawline.plans.ordering import OrderedGroups, running_min
from trawline.plans.staging import stage
from trawline.settings import BODY_GRACE_S

LIVE = "live"
RETAINED = "retained"
DELETED = "deleted"


def with_unused_since(bodies: DataFrame, results: DataFrame) -> DataFrame:
    """Add `unused_since`: the time of the page's next fetch, successful or not, after the one that produced the body.

    Pages are keyed by canonical URL, or by raw URL if it is invalid. A body counts as a fetch even if it is missing
    from `results`. Bodies and fetches are unioned and scanned once from newest to oldest, which avoids a join.
    """
    fetch_cols = "source_url", *FETCH_ORDER
    fetches = (
        results.select(*fetch_cols)
        .union(bodies.select(*fetch_cols))
        .distinct()
        .withColumn("is_fetch", F.lit(True))
    )
    combined = bodies.withColumn("is_fetch", F.lit(False)).unionByName(
        fetches, allowMissingColumns=True
    )
    keyed_by_page = with_parsed_url(combined, "source_url", "page").withColumn(
        "page", F.coalesce("page", "source_url")
    )
    newest_first = OrderedGroups.of(
        stage(keyed_by_page.drop("url_error")),
        ["page"],
        [*map(F.desc, FETCH_ORDER), "is_fetch"],
    )
    with_next_fetch = newest_first.scan(
        unused_since=running_min(F.when(F.col("is_fetch"), F.col("fetched_at")))
    )
    return with_next_fetch.rows.where("NOT is_fetch").drop("page", "is_fetch")


def body_retention_state(now: Column, grace_s: int = BODY_GRACE_S) -> Column:
    """Classify a body as live while in use, retained for the first `grace_s` seconds it is unused, and then deleted."""
    unused_us = micros_between(F.col("unused_since"), now)
    return (
        F.when(unused_us.isNull(), LIVE)
        .when(unused_us >= grace_s * SECOND, DELETED)
        .otherwise(RETAINED)
    )
