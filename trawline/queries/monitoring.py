"""Queries that monitor load on the URL and result queues."""

from pyspark.sql import DataFrame, SparkSession

from trawline.operators import queue_stats
from trawline.queries.workspace import Workspace
from trawline.streaming.monitors import read_queue_report, start_queue_monitor
from trawline.streaming.traffic import read_outcomes, start_outcome_matcher

_QUEUE_EVENTS_CTE = """
counted AS (
    SELECT DISTINCT *, date_trunc('second', event_at) AS tick, direction = 'produced' AS written
    FROM queue_events WHERE direction IN ('produced', 'consumed'))
"""


def queue_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute produced and consumed message counts and write bandwidth per topic for each second with activity."""
    return queue_stats.compute_throughput(
        Workspace(spark, data_dir).read("queue_events")
    )


THROUGHPUT_SQL = f"""
WITH {_QUEUE_EVENTS_CTE}
SELECT topic, tick, count(*) FILTER (written) AS produced_per_s, count(*) FILTER (NOT written) AS consumed_per_s,
       coalesce(sum(size_bytes) FILTER (written), 0) / 1048576 AS mib_per_s
FROM counted GROUP BY topic, tick
"""


def queue_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and compute each topic's produce rate, consume rate and consumer lag for every second."""
    workspace = Workspace(spark, data_dir)
    locations = workspace.outputs("report", "progress")
    start_queue_monitor(
        spark, events=workspace.source("queue_events"), **locations
    ).awaitTermination()
    return read_queue_report(spark, locations["report"])


LAG_TIMELINE_SQL = f"""
WITH {_QUEUE_EVENTS_CTE},
seconds AS (
    SELECT topic, unnest(generate_series(min(tick), max(tick), INTERVAL 1 SECOND)) AS tick FROM counted GROUP BY topic)
SELECT topic, tick, count(*) FILTER (written) AS produced, count(*) FILTER (NOT written) AS consumed,
       greatest(sum(produced - consumed) OVER (PARTITION BY topic ORDER BY tick), 0)::BIGINT AS lag
FROM seconds LEFT JOIN counted USING (topic, tick) GROUP BY topic, tick
"""


def queue_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final and peak consumer lag of each partition to identify slow consumers."""
    return queue_stats.compute_partition_lag(
        Workspace(spark, data_dir).read("queue_events")
    )


PARTITION_LAG_SQL = f"""
WITH {_QUEUE_EVENTS_CTE},
lagging AS (
    SELECT *, greatest(sum(if(written, 1, -1)) OVER (PARTITION BY topic, partition_no ORDER BY tick), 0)::BIGINT AS lag
    FROM counted)
SELECT topic, partition_no, count(*) FILTER (written) AS produced, count(*) FILTER (NOT written) AS consumed,
       last(lag ORDER BY tick) AS final_lag, max(lag) AS peak_lag, first(tick ORDER BY lag DESC, tick) AS peak_at
FROM lagging GROUP BY topic, partition_no
"""


def queue_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each host's load on the URL queue, its incorrectly keyed messages, and the partitions it spans."""
    return queue_stats.compute_key_skew(Workspace(spark, data_dir).read("url_messages"))


def approx_queue_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency between producing and consuming a message, per topic."""
    return queue_stats.estimate_wait_quantiles(
        Workspace(spark, data_dir).read("queue_events")
    )


def stream_dispatch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both queues and return each URL message's count of matching results within an hour and its turnaround time."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "url_queue": workspace.source("url_messages"),
        "result_queue": workspace.source("result_messages"),
    }
    start_outcome_matcher(
        spark, **sources, **workspace.outputs("history", "output", "progress")
    ).awaitTermination()
    return read_outcomes(spark, workspace.output("output")).drop("sent_at")


DISPATCH_OUTCOMES_SQL = """
SELECT request.msg_id, try(decode(request.payload)) AS url, count(answer.msg_id) AS n_results,
       first(answer.msg_id ORDER BY answer.sent_at, answer.msg_id) AS result_msg_id,
       min(epoch_us(answer.sent_at) - epoch_us(request.sent_at)) / 1e6 AS turnaround_s
FROM url_messages AS request LEFT JOIN result_messages AS answer
  ON answer.msg_key = request.payload AND epoch_us(answer.sent_at) - epoch_us(request.sent_at) BETWEEN 0 AND 3600e6
WHERE url IS NOT NULL GROUP BY request.msg_id, url
"""
