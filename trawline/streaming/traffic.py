"""Streaming jobs that rate-limit URL queue messages and match them to their results.

A late message changes the output for messages close to it in time. Each batch therefore rereads the affected time
range, which file statistics keep cheap, and upserts the corrected rows. There is no watermark, so late data is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.functions.clock import SECOND, add_micros, timestamp_literal
from trawline.functions.wire import filter_web_url_messages
from trawline.operators.pacing import (
    RESULT_TIMEOUT,
    MAX_DELAY_S,
    delay_micros,
    match_requests_to_results,
    with_release_times,
)
from trawline.operators.robots import parse_host_policies, with_crawl_delay
from trawline.plans.joins import prefilter
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import CountedRows, stage
from trawline.settings import USER_AGENT
from trawline.sources.folders import TableFolder
from trawline.sources.queues import stream_queue
from trawline.sources.tables import read_table
from trawline.streaming.runtime import Pace, start


def _build_time_range_aggs() -> dict[str, Column]:
    return {
        "first": F.min(F.unix_micros("sent_at")),
        "last": F.max(F.unix_micros("sent_at")),
    }


def _schedule(spark: SparkSession, location: str) -> TableFolder:
    """Open the schedule table. New messages can only delay a release, so the latest `release_at` is current."""
    schema = "msg_id bigint, host string, sent_at timestamp, release_at timestamp, wait_s double"
    return TableFolder(
        spark,
        location,
        schema,
        lambda df: get_latest_records(df, ["msg_id", "sent_at"], ["release_at"]),
    )


def start_rate_limiter(
    spark: SparkSession,
    *,
    queue: str,
    robots: str,
    schedule: str,
    progress: str,
    agent: str = USER_AGENT,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Maintain a schedule that defers each queued URL until its host's crawl delay has elapsed."""
    schedule_table = _schedule(spark, schedule)
    policies_df = parse_host_policies(read_table(spark, robots, "robots_files"), agent)

    def update_schedule(batch: CountedRows, label: str) -> None:
        lookback_start = timestamp_literal(
            batch.measures["first"] - int(MAX_DELAY_S) * SECOND
        )
        recent_df = schedule_table.scan().where(F.col("release_at") >= lookback_start)
        first_sent_df = batch.rows.groupBy("host").agg(F.min("sent_at").alias("since"))
        hosts_df = stage(
            with_crawl_delay(first_sent_df, policies_df).select(
                "host", "since", delay_micros().alias("delay_us")
            )
        )
        host_history_df = recent_df.join(hosts_df, "host")
        is_unaffected = F.col("sent_at") < F.col("since")
        free_at = F.max(add_micros(F.col("release_at"), F.col("delay_us"))).alias(
            "free_at"
        )
        pending_df = (
            host_history_df.where(~is_unaffected)
            .select(*batch.rows.columns)
            .union(batch.rows)
            .distinct()
            .join(hosts_df, "host")
            .join(
                host_history_df.where(is_unaffected)
                .groupBy("host")
                .agg(free_at)
                .hint("rebalance"),
                "host",
                "left",
            )
            .withColumn("ready_at", F.greatest("sent_at", "free_at"))
        )
        schedule_table.upsert(
            with_release_times(pending_df).select(*recent_df.columns), label
        )

    message_stream = filter_web_url_messages(
        stream_queue(spark, queue, pace.batch_limit)
    ).select("msg_id", "host", "sent_at")
    return start(
        message_stream, update_schedule, progress, pace, **_build_time_range_aggs()
    )


def read_schedule(spark: SparkSession, schedule: str) -> DataFrame:
    return _schedule(spark, schedule).read()


def _open_outcomes_table(spark: SparkSession, location: str) -> TableFolder:
    """Open the outcomes table. Results are append-only, so a request's row with the highest `n_results` is current."""
    schema = "msg_id long, url string, sent_at timestamp, n_results long, result_msg_id long, turnaround_s double"
    return TableFolder(
        spark,
        location,
        schema,
        lambda df: get_latest_records(df, ["msg_id", "sent_at"], ["n_results"]),
    )


def start_outcome_matcher(
    spark: SparkSession,
    *,
    url_queue: str,
    result_queue: str,
    history: str,
    output: str,
    progress: str,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Match each URL message to results sent within the next hour, to detect slow, lost or duplicate fetches."""
    history_table = TableFolder(
        spark,
        history,
        "msg_id bigint, url string, sent_at timestamp, is_result boolean",
    )
    outcomes_table = _open_outcomes_table(spark, output)

    def update_outcomes(batch: CountedRows, label: str) -> None:
        history_table.upsert(batch.rows, label)
        min_sent_micros = batch.measures["first"]
        max_sent_micros = batch.measures["last"]
        upper_bound = F.when(
            F.col("is_result"), timestamp_literal(max_sent_micros + RESULT_TIMEOUT)
        ).otherwise(timestamp_literal(max_sent_micros))
        affected_df = history_table.scan().where(
            F.col("sent_at").between(
                timestamp_literal(min_sent_micros - RESULT_TIMEOUT), upper_bound
            )
        )
        # Hash collisions in the prefilter are harmless: a colliding URL keeps all its rows and is just matched again.
        outcomes_table.upsert(
            match_requests_to_results(prefilter(affected_df, batch, "url")), label
        )

    def read_message_stream(queue: str, url_column: str, is_result: bool) -> DataFrame:
        decoded_url = F.try_validate_utf8(F.col(url_column).cast("string")).alias("url")
        message_stream = stream_queue(spark, queue, pace.batch_limit)
        return message_stream.select(
            "msg_id", decoded_url, "sent_at", F.lit(is_result).alias("is_result")
        ).dropna(subset="url")

    combined_stream = read_message_stream(url_queue, "payload", False).union(
        read_message_stream(result_queue, "msg_key", True)
    )
    return start(
        combined_stream, update_outcomes, progress, pace, **_build_time_range_aggs()
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    return _open_outcomes_table(spark, output).read()
