"""Streaming jobs that maintain monitoring reports. Late events update the event-time window they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trawline.functions.clock import timestamp_literal
from trawline.operators.audits import add_up_errors, fetch_outcomes, windowed_errors
from trawline.operators.queue_stats import (
    extend_timeline,
    select_queue_events,
    with_lag,
)
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import CountedRows
from trawline.sources.folders import TableFolder
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.streaming.ledger import EventDeduplicator, read_log_stream
from trawline.streaming.runtime import Pace, start

_QUEUE_METRICS_SCHEMA = "topic string, tick timestamp, produced bigint, consumed bigint, backlog bigint, revision int"


def _get_latest_queue_metrics(rows: DataFrame) -> DataFrame:
    return get_latest_records(rows, ["topic", "tick"], ["revision"])


def start_queue_monitor(
    spark: SparkSession,
    *,
    events: str,
    report: str,
    progress: str,
    state_ttl: str = "30 minutes",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Report per-second produced, consumed and backlog counts for each topic.

    Each batch reads the stored metrics from its earliest event onward, plus each topic's latest row, which is stored
    separately. Only changed rows are written. Events within `state_ttl` are deduplicated in streaming state; events
    that arrive later than that are checked against a stored table.
    """
    event_stream = read_log_stream(
        spark, events, TABLE_SCHEMAS["queue_events"], progress, pace.batch_limit
    )
    metrics_table = TableFolder(
        event_stream.sparkSession,
        report,
        _QUEUE_METRICS_SCHEMA,
        _get_latest_queue_metrics,
    )
    latest_table = TableFolder(
        event_stream.sparkSession, f"{report}/ends", _QUEUE_METRICS_SCHEMA
    )

    def update_report(batch: CountedRows, label: str) -> None:
        since = timestamp_literal(batch.measures["since"])
        new_events_df = deduplicator.admit(batch, label).rows
        existing_df = _get_latest_queue_metrics(
            metrics_table.scan()
            .where(F.col("tick") >= since)
            .union(latest_table.scan())
        ).drop("revision")
        changed_df = extend_timeline(existing_df, new_events_df, since).join(
            existing_df, existing_df.columns, "left_anti"
        )
        written_df = metrics_table.upsert(
            changed_df.withColumn("revision", F.lit(metrics_table.next_number())), label
        ).rows
        latest_table.append(
            get_latest_records(
                written_df.union(latest_table.scan()), ["topic"], ["tick", "revision"]
            ),
            label,
            replace=True,
        )

    deduplicator = EventDeduplicator(
        select_queue_events(event_stream),
        f"{report}/events",
        "event_id",
        "tick",
        state_ttl,
    )
    return start(
        deduplicator.stream,
        update_report,
        progress,
        pace,
        since=F.min(F.unix_micros("tick")),
    )


def read_queue_report(spark: SparkSession, report: str) -> DataFrame:
    return with_lag(
        TableFolder(spark, report, _QUEUE_METRICS_SCHEMA, _get_latest_queue_metrics)
        .read()
        .drop("revision")
    )


def _open_error_report_table(spark: SparkSession, location: str) -> TableFolder:
    schema = "host string, window_start timestamp, fetches long, failures long, throttled long, failure_rate double"
    return TableFolder(spark, location, schema, add_up_errors)


def start_error_monitor(
    spark: SparkSession,
    *,
    results: str,
    report: str,
    progress: str,
    state_ttl: str = "1 day",
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Report each host's failure rate over one-day windows that slide every six hours, so the crawler can back off."""
    result_stream = read_log_stream(
        spark, results, TABLE_SCHEMAS["crawl_results"], progress, pace.batch_limit
    )
    report_table = _open_error_report_table(result_stream.sparkSession, report)

    def update_report(batch: CountedRows, label: str) -> None:
        report_table.upsert(
            windowed_errors(deduplicator.admit(batch, label).rows), label
        )

    deduplicator = EventDeduplicator(
        fetch_outcomes(result_stream),
        f"{report}/events",
        "result_id",
        "fetched_at",
        state_ttl,
    )
    return start(deduplicator.stream, update_report, progress, pace)


def read_error_report(spark: SparkSession, report: str) -> DataFrame:
    return _open_error_report_table(spark, report).read()
