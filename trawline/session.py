"""Spark session configuration that the jobs depend on."""

from pyspark.sql import SparkSession

MAX_PUSHED_VALUES = 400

SQL_DEFAULTS = {
    # Above this threshold, an IN filter is pushed down to Parquet only as a min/max range, which prunes very little.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_VALUES),
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each Arrow batch has several off-heap copies, so a few large batches can exhaust a small executor's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 * 2**20),
    # Unlike INT96, this encoding has column statistics, so timestamp filters can skip old files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Seen keys never expire, so keep streaming state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch generates more classes than the default cache size of 100, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates planning time in the iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to a session without overriding explicitly set values."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "trawline", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. The master and resource settings come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=APPLICATION_SETTINGS | (settings or {})
    )
    return configure(builder.getOrCreate())


def create_child_session(
    parent: SparkSession, overrides: dict[str, str]
) -> SparkSession:
    """Create a session that inherits the configuration of `parent`, with `overrides` applied."""
    child = parent.newSession()
    inherited = child.conf.getAll
    for key, value in (parent.conf.getAll | overrides).items():
        # Keys outside the `spark.` namespace are filesystem options; application-level settings are not modifiable.
        if inherited.get(key) != value and (
            child.conf.isModifiable(key) or not key.startswith("spark.")
        ):
            child.conf.set(key, value)
    return child


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
