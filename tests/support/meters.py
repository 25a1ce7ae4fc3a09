"""Read and shuffle metrics for a local Spark session, based on file system counters and executed plans."""

from contextlib import contextmanager
from types import SimpleNamespace

from tests.support.settings import spark_settings


@contextmanager
def reading(spark):
    """Measure `bytes` read from files, without read-ahead. Vectored reads are disabled as they bypass the counters."""
    settings = {
        "fs.file.impl.disable.cache": "true",
        "io.file.buffer.size": "512",
        "parquet.hadoop.vectored.io.enabled": "false",
    }

    def get_bytes_read():
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    with spark_settings(spark, settings):
        metrics = SimpleNamespace()
        baseline = get_bytes_read()
        yield metrics
        metrics.bytes = get_bytes_read() - baseline


@contextmanager
def shuffling(spark):
    """Measure shuffle write `bytes`."""

    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    metrics = SimpleNamespace()
    baseline = get_shuffle_write_bytes()
    yield metrics
    metrics.bytes = get_shuffle_write_bytes() - baseline


def stored_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def find_scans_exchanged_before_join(df, exchange="Exchange"):
    """Return the paths of Parquet scans whose output is shuffled or broadcast before reaching a join."""

    def walk(node, is_exchanged):
        name = node.nodeName()
        if name.startswith("Scan parquet") and is_exchanged:
            yield node.relation().location().rootPaths().mkString(",")
        for i in range(node.children().size()):
            yield from walk(
                node.children().apply(i),
                exchange in name or (is_exchanged and "Join" not in name),
            )

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), False))
