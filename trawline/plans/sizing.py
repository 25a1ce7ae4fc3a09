"""Size Spark sessions so that the task count, rather than the task size, grows with the data.

A session uses the same partition count for every shuffle, and adaptive query execution only reduces it. Each
post-shuffle sort and hash table therefore holds a fixed fraction of the data, regardless of its total size. Workloads
too large for the session run in a child session, as do any DataFrames the caller derives from their results.
"""

import math

from pyspark.sql import SparkSession

from trawline.files import HadoopFileSystem
from trawline.session import create_child_session, get_shuffle_partitions

ROWS_PER_TASK = 2**20
STORED_BYTES_PER_TASK = 2**23
# Above this partition count, tracking shuffle blocks costs more memory than smaller tasks save.
MAX_SHUFFLE_PARTITIONS = 2**15

# These sizes are in compressed bytes. Narrow rows take about 20x as much space in a sort or hash table.
_SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def session_for_rows(spark: SparkSession, rows: float) -> SparkSession:
    """Return a session sized to shuffle about `rows` narrow rows, or `spark` itself if the row count is small."""
    return _with_shuffle_partitions(spark, math.ceil(rows / ROWS_PER_TASK))


def session_for_tables(spark: SparkSession, *locations: str) -> SparkSession:
    """Return a session sized to shuffle entire stored tables. Missing locations are left for the reader to report."""
    total_bytes = sum(
        fs.size(location)
        for location in locations
        if (fs := HadoopFileSystem(spark, location)).exists(location)
    )
    return _with_shuffle_partitions(
        spark, math.ceil(total_bytes / STORED_BYTES_PER_TASK)
    )


def session_for_ids(spark: SparkSession, *locations: str) -> SparkSession:
    """Return a session sized to shuffle only the ID columns of stored tables.

    ID-only data packs twice as many rows per byte, so a resized session gets half the advisory partition size.
    """
    sized_session = session_for_tables(spark, *locations)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if sized_session is not spark:
        task_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                sized_session.conf.get(key)
            )
        )
        sized_session.conf.set(key, str(math.ceil(task_bytes / 2)))
    return sized_session


def _with_shuffle_partitions(spark: SparkSession, tasks: int) -> SparkSession:
    """Return a session sized for `tasks` tasks, without lowering the partition count or overriding explicit sizes."""
    current_partitions = get_shuffle_partitions(spark)
    if tasks <= min(current_partitions, spark.sparkContext.defaultParallelism):
        return spark
    size_settings = {
        key: value
        for key, value in _SMALL_PARTITION_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    num_partitions = max(current_partitions, min(tasks, MAX_SHUFFLE_PARTITIONS))
    return create_child_session(
        spark, size_settings | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )
