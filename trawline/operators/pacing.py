"""Per-host rate limiting for crawl politeness, and matching of requests to results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import (
    HOUR,
    SECOND,
    seconds_to_decimal_micros,
    seconds_between,
)
from trawline.plans.ordering import (
    OrderedGroups,
    running_row_number,
    running_max,
    running_min,
    running_sum,
)

MAX_DELAY_S = 86_400.0
RESULT_TIMEOUT = HOUR


def delay_micros() -> Column:
    """Convert `delay_s` to whole microseconds, capped at one day."""
    return F.floor(
        seconds_to_decimal_micros(F.least("delay_s", F.lit(MAX_DELAY_S)))
    ).cast("bigint")


def with_release_times(messages: DataFrame) -> DataFrame:
    """Add `release_at`: the later of the message's `ready_at` and `delay_us` after the host's previous release.

    This recurrence unrolls to `i * delay + max(ready[j] - j * delay for j <= i)`, a running maximum, so no task has
    to process a host's messages sequentially.
    """
    cumulative_delay = F.col("_place") * F.col("delay_us")
    release_at = F.timestamp_micros(F.col("_origin") + cumulative_delay)
    return (
        OrderedGroups.of(messages, ["host"], ["sent_at", "msg_id"])
        .scan(_place=running_row_number())
        .scan(_origin=running_max(F.unix_micros("ready_at") - cumulative_delay))
        .rows.withColumns(
            {
                "release_at": release_at,
                "wait_s": seconds_between(F.col("sent_at"), release_at),
            }
        )
        .drop("_place", "_origin")
    )


def match_requests_to_results(
    messages: DataFrame, timeout_us: int = RESULT_TIMEOUT
) -> DataFrame:
    """For each request in `messages`, count the results with the same `url` in the next `timeout_us` microseconds.

    Rows have `url`, `sent_at`, `msg_id` and `is_result`. A join would pair every request for a hot URL with every
    result for it. Instead, each request emits a start and an end marker on the URL's timeline, which is scanned in
    reverse: the results between the two markers are its matches, and the last one scanned is the earliest.
    """
    end_marker, result_marker, start_marker = 0, 1, 2
    sent_us = F.unix_micros("sent_at")
    marker = F.col("mark")
    markers = F.when(F.col("is_result"), F.array(F.lit(result_marker))).otherwise(
        F.lit([end_marker, start_marker])
    )
    timeline = messages.select(
        "url", "sent_at", "msg_id", F.explode(markers).alias("mark")
    ).withColumn(
        "at", F.when(marker == end_marker, sent_us + timeout_us).otherwise(sent_us)
    )
    n_results = F.max("passed") - F.min("passed")
    first_result = F.when(n_results > 0, F.min("next_result"))
    return (
        OrderedGroups.of(timeline, ["url"], [F.desc("at"), "mark", "msg_id"])
        .scan(
            passed=running_sum((marker == result_marker).cast("int")),
            next_result=running_min(
                F.when(marker == result_marker, F.struct("at", "msg_id"))
            ),
        )
        .rows.where(marker != result_marker)
        .groupBy("msg_id", "url", "sent_at")
        .agg(
            n_results.alias("n_results"),
            first_result["msg_id"].alias("result_msg_id"),
            ((first_result["at"] - sent_us) / SECOND).alias("turnaround_s"),
        )
    )
