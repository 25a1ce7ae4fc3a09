"""Queue metrics: throughput, consumer lag, wait times and key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import SECOND, floor_time, seconds_between
from trawline.functions.wire import filter_web_url_messages
from trawline.plans.ordering import OrderedGroups, previous_value, running_sum
from trawline.plans.staging import stage_counted
from trawline.session import get_shuffle_partitions

DIRECTIONS = ("produced", "consumed")
MIB = 2**20
WAIT_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
IDLE_SECONDS_PER_ARRAY = 3600


def select_queue_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select produce and consume events, with the event time floored to the second as `tick`. Duplicates are kept."""
    tick = floor_time(F.col("event_at"), SECOND).alias("tick")
    return events.where(F.col("direction").isin(*DIRECTIONS)).select(
        "event_id", "topic", "direction", tick, *columns
    )


def direction_counts() -> list[Column]:
    return [
        F.count_if(F.col("direction") == direction).alias(direction)
        for direction in DIRECTIONS
    ]


def compute_throughput(events: DataFrame) -> DataFrame:
    """Compute messages produced, messages consumed and MiB produced for each second in which a topic was active."""
    produced_mib = F.coalesce(
        F.sum(F.when(F.col("direction") == "produced", F.col("size_bytes") / MIB)),
        F.lit(0.0),
    )
    return (
        select_queue_events(events, "size_bytes")
        .distinct()
        .groupBy("topic", "tick")
        .agg(*direction_counts(), produced_mib.alias("mib_per_s"))
        .withColumnsRenamed(
            {direction: f"{direction}_per_s" for direction in DIRECTIONS}
        )
    )


def _net_writes() -> Column:
    return F.col("produced") - F.col("consumed")


def _lag(backlog: Column) -> Column:
    """Clamp the backlog at zero, since redelivery can make it negative. Apply to totals only, never to deltas."""
    return F.greatest(backlog, F.lit(0))


def extend_timeline(
    existing_timeline: DataFrame, events: DataFrame, since: Column
) -> DataFrame:
    """Merge `select_queue_events` rows, none before `since`, into a timeline of per-second counts and `backlog`.

    `existing_timeline` holds the rows from `since` onwards, or the last row of a topic that ends earlier. `backlog` is
    measured at the end of each second. Idle seconds are gap-filled, and long gaps are split across tasks.
    """
    initial_backlog = F.when(F.col("tick") <= since, F.col("backlog") - _net_writes())
    new_counts = events.groupBy("topic", "tick").agg(*direction_counts())
    combined = new_counts.unionByName(
        existing_timeline.withColumn("opening", initial_backlog),
        allowMissingColumns=True,
    )
    tick_counts = (
        combined.groupBy("topic", "tick")
        .agg(*[F.sum(name).alias(name) for name in (*DIRECTIONS, "opening")])
        .fillna(0)
    )

    second = F.col("second")
    tick = F.unix_seconds("tick")
    gap_start = F.coalesce(F.unix_seconds("previous_tick") + 1, tick)
    is_active = second == tick
    return (
        OrderedGroups.of(tick_counts, ["topic"], ["tick"])
        .scan(
            backlog=running_sum(_net_writes() + F.col("opening")),
            previous_tick=previous_value(F.col("tick")),
        )
        .rows.withColumn(
            "second",
            F.explode(
                F.sequence(
                    gap_start, tick, F.lit(IDLE_SECONDS_PER_ARRAY).cast("bigint")
                )
            ),
        )
        .repartition(
            get_shuffle_partitions(existing_timeline.sparkSession),
            "topic",
            F.floor(second / IDLE_SECONDS_PER_ARRAY),
        )
        .withColumn(
            "second",
            F.explode(
                F.sequence(second, F.least(second + IDLE_SECONDS_PER_ARRAY - 1, tick))
            ),
        )
        .select(
            "topic",
            F.timestamp_seconds(second).alias("tick"),
            *[
                F.when(is_active, F.col(direction)).otherwise(0).alias(direction)
                for direction in DIRECTIONS
            ],
            (F.col("backlog") - F.when(is_active, 0).otherwise(_net_writes())).alias(
                "backlog"
            ),
        )
    )


def with_lag(timeline: DataFrame) -> DataFrame:
    return timeline.withColumn("lag", _lag(F.col("backlog"))).drop("backlog")


def compute_partition_lag(events: DataFrame) -> DataFrame:
    """Compute each partition's message totals, final lag, peak lag and the first second at which it peaked."""
    partition_keys = ["topic", "partition_no"]
    tick_counts = (
        select_queue_events(events, "partition_no")
        .distinct()
        .groupBy(*partition_keys, "tick")
        .agg(*direction_counts())
    )
    peak = F.min(F.struct((-_lag(F.col("backlog"))).alias("negated_lag"), "tick"))
    return (
        OrderedGroups.of(tick_counts, partition_keys, ["tick"])
        .scan(backlog=running_sum(_net_writes()))
        .rows.groupBy(*partition_keys)
        .agg(
            *[F.sum(direction).alias(direction) for direction in DIRECTIONS],
            _lag(F.sum(_net_writes())).alias("final_lag"),
            (-peak["negated_lag"]).alias("peak_lag"),
            peak["tick"].alias("peak_at"),
        )
    )


def estimate_wait_quantiles(events: DataFrame) -> DataFrame:
    """Estimate per-topic quantiles of the seconds between a message's first produce and first consume events."""
    first_event_times = [
        F.min(F.when(F.col("direction") == name, F.col("event_at"))).alias(name)
        for name in DIRECTIONS
    ]
    wait_s = F.greatest(
        seconds_between(F.col("produced"), F.col("consumed")), F.lit(0.0)
    )
    quantiles = F.percentile_approx(
        wait_s, list(WAIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.groupBy("topic", "trace_id")
        .agg(*first_event_times)
        .dropna(subset=list(DIRECTIONS))
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            *[quantiles[i].alias(name) for i, name in enumerate(WAIT_QUANTILES)],
        )
    )


def compute_key_skew(messages: DataFrame) -> DataFrame:
    """Report each host's share of the URL queue, and whether its messages are keyed by host and in one partition."""
    has_wrong_key = ~F.col("msg_key").eqNullSafe(F.col("host").cast("binary"))
    host_partitions = filter_web_url_messages(messages).groupBy("host", "partition_no")
    host_partitions = stage_counted(
        host_partitions.agg(
            F.count("*").alias("n"), F.count_if(has_wrong_key).alias("wrong")
        ),
        total=F.sum("n"),
    )
    partition_loads = host_partitions.rows.groupBy(
        F.col("partition_no").alias("main_partition")
    ).agg(F.sum("n").alias("load"))
    host_stats = host_partitions.rows.groupBy("host").agg(
        F.sum("n").alias("messages"),
        (F.sum("n") / (host_partitions.measures["total"] or 1)).alias("share"),
        F.sum("wrong").alias("wrong_keys"),
        F.count("*").cast("int").alias("n_partitions"),
        F.min(F.struct(-F.col("n"), "partition_no"))["partition_no"].alias(
            "main_partition"
        ),
        F.max("n").alias("in_main"),
    )
    main_partition_share = (F.col("in_main") / F.col("load")).alias(
        "main_partition_share"
    )
    return host_stats.join(partition_loads, "main_partition").select(
        *host_stats.drop("in_main").columns, main_partition_share
    )
