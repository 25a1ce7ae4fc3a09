"""Helpers to parallelize expensive row-level work and avoid recomputing it."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem

# Below the MIN sizes a task is not worth its overhead; from the FULL sizes up, Spark's own splits keep a core busy.
MIN_TASK_BYTES, FULL_TASK_BYTES = 2**16, 2**27
MIN_TASK_ROWS, FULL_TASK_ROWS = 500, 100_000


def spread(scan: DataFrame) -> DataFrame:
    """Repartition a small scan of a few files across the cores. Inputs that already split well are not shuffled."""
    paths = scan.inputFiles()
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(paths) < cores:
        return scan
    total_bytes = sum(
        HadoopFileSystem(scan.sparkSession, path).size(path)
        for path in map(unquote, paths)
    )
    return (
        scan
        if total_bytes >= cores * FULL_TASK_BYTES
        else _repartition_round_robin(scan, min(cores, total_bytes // MIN_TASK_BYTES))
    )


def repartition_by_row_count(rows: DataFrame, count: int) -> DataFrame:
    """Like `spread`, for a known number of rows that are each expensive to process."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if count >= cores * FULL_TASK_ROWS
        else _repartition_round_robin(rows, min(cores, count // MIN_TASK_ROWS))
    )


def _repartition_round_robin(rows: DataFrame, num_partitions: int) -> DataFrame:
    return rows.repartition(num_partitions) if num_partitions > 1 else rows


def evaluate_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can read without recomputing it.

    Catalyst pushes a filter through a projection by inlining the projected expression. It cannot do so through a
    generator, while filters on the other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it in a branch or inside a lambda."""
    return F.transform(F.array(value), body)[0]
