"""Event deduplication for unbounded streams, with bounded state and support for arbitrarily late events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.plans.staging import CountedRows
from trawline.session import create_child_session, configure, get_shuffle_partitions
from trawline.sources.keyed import KeyedTable
from trawline.sources.queues import stream_files
from trawline.streaming.runtime import deduplicate_stream

# Log input size per task. An event that takes ten bytes on disk takes several hundred in the task's hash tables.
LOG_BYTES_PER_TASK = 3 * 2**20
# A backlog that would need more partitions than this is processed over several micro-batches.
MAX_STATE_PARTITIONS = 256
# Each state store partition keeps an off-heap write buffer, even while no task is running on it.
STATE_BUFFER_MB = 8


def read_log_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    checkpoint_path: str,
    batch_limit: int | None,
) -> DataFrame:
    """Read log files as a stream with a bounded input size per task, regardless of the backlog size.

    The stream runs in its own session, with the number of state partitions sized for the backlog at the first start.
    Spark fixes that number in the checkpoint, so later batches read only as many files as those partitions can hold.
    """
    fs = HadoopFileSystem(configure(spark), location)
    num_partitions = len(
        HadoopFileSystem(spark, checkpoint_path).find(
            f"{checkpoint_path}/state/0", "[0-9]*"
        )
    )
    if not num_partitions:
        backlog_bytes = fs.size(location) if fs.exists(location) else 0
        num_partitions = max(
            get_shuffle_partitions(spark),
            min(math.ceil(backlog_bytes / LOG_BYTES_PER_TASK), MAX_STATE_PARTITIONS),
        )
    spark_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.maxPartitionBytes": str(LOG_BYTES_PER_TASK),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(LOG_BYTES_PER_TASK),
        "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": str(
            STATE_BUFFER_MB
        ),
    }
    return stream_files(
        create_child_session(spark, spark_conf),
        location,
        schema,
        batch_limit,
        LOG_BYTES_PER_TASK,
    )


class EventDeduplicator:
    """Deduplicates an event stream in which rows with the same `key` are duplicates.

    The state store retains only events whose `event_time_col` is within `watermark_delay` of the latest event, and
    flags the new ones as `vouched`. The watermark evicts older events. Unflagged events are either duplicates or
    late data, and only those few rows are looked up in the table of all events at `location`.
    """

    def __init__(
        self,
        events: DataFrame,
        location: str,
        key: str,
        event_time_col: str,
        watermark_delay: str,
    ):
        self._columns = events.columns
        schema = ", ".join(map(" ".join, events.dtypes))
        self._table = KeyedTable(events.sparkSession, location, schema, key)
        deduplicated_df = deduplicate_stream(
            events.withWatermark(event_time_col, watermark_delay)
        ).withColumn("vouched", F.lit(True))
        self.stream = events.withColumn("vouched", F.lit(False)).unionByName(
            deduplicated_df
        )

    def admit(self, batch: CountedRows, label: str) -> CountedRows:
        """Record and return the new events in a micro-batch of `stream`. A replay returns the same events."""
        if committed := self._table.written(label):
            return committed
        distinct_df = batch.rows.groupBy(*self._columns).agg(
            F.max("vouched").alias("vouched")
        )
        late_events_df = self._table.unknown(distinct_df.where("NOT vouched"))
        new_events_df = (
            batch.rows.where("vouched")
            .unionByName(late_events_df)
            .select(*self._columns)
        )
        return self._table.upsert(new_events_df, label, batch.count // 2)
