"""Prediction of whether a page will have changed by its next visit, used to prioritize recrawls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import HOUR, micros_between
from trawline.models.training import (
    Examples,
    log_odds,
    smoothed_rate,
    stage_with_base_rate,
    weeks_ago,
    with_history_stats,
)
from trawline.operators.history import build_content_history, has_state_changed
from trawline.plans.ordering import running_row_number, running_sum


def change_examples(results: DataFrame) -> Examples:
    """Build one example per revisit, from the time since the last visit and the URL, host and section change rates."""
    change_flag = has_state_changed().cast("int")
    url_stats = F.struct(
        (F.col("visit") - 2).alias("n"), (F.col("changes") - change_flag).alias("hits")
    )
    revisits = (
        build_content_history(results)
        .scan(visit=running_row_number(), changes=running_sum(change_flag))
        .rows.where(F.col("visit") > 1)
        .select(
            "result_id",
            "host",
            F.regexp_extract("source_url", r"//[^/]*/([A-Za-z]*)", 1).alias("section"),
            F.log1p(
                micros_between(F.col("before.fetched_at"), F.col("fetched_at")) / HOUR
            ).alias("log_hours"),
            url_stats.alias("of_url"),
            has_state_changed().alias("changed"),
            weeks_ago(results, "fetched_at").alias("weeks_ago"),
        )
    )
    revisits, base_rate = stage_with_base_rate(revisits, "changed")
    history_df = with_history_stats(
        revisits,
        "changed",
        "result_id",
        of_host=F.col("host"),
        of_section=F.col("section"),
    )
    section_rate = smoothed_rate("of_section", base_rate)
    features = {
        "host_odds": log_odds(smoothed_rate("of_host", base_rate)),
        "section_odds": log_odds(section_rate),
        "url_odds": log_odds(smoothed_rate("of_url", section_rate)),
    }
    return Examples(
        history_df.withColumns(features),
        ["result_id"],
        ["log_hours", *features],
        "changed",
        "p_changed",
    )
