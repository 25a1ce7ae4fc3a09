"""Truncate lineage in a way that tolerates executor loss.

A staged table is written once to the cluster's shared checkpoint directory. Consumers do not recompute it, and the
planner sees its actual size, so it is broadcast exactly when it is small enough.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.session import create_child_session, is_local

# Readers of these tables do not rely on the _SUCCESS marker to know that a write is complete.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# An open cost equal to the maximum partition size stops Spark from packing several files into one task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)


@dataclass(frozen=True)
class CountedRows:
    """A materialized DataFrame with its row count and any other metrics observed during the write."""

    rows: DataFrame
    count: int
    measures: dict = field(default_factory=dict)


@dataclass(frozen=True, kw_only=True)
class StagedTable(CountedRows):
    """`CountedRows` backed by a Parquet staging directory."""

    folder: str
    rows_per_file: int | None = None

    def in_session(self, spark: SparkSession) -> Self:
        """Return this table read through another session, so that downstream work uses that session's config."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder)
        )


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without and get a temporary one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="trawline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def _observe_metrics(
    rows: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    """Collect metrics during the next action. Use this in the final stage, where retried tasks are counted only once."""
    observation = Observation()
    return (
        rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        ),
        observation,
    )


def write_with_metrics(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    options: dict | None = None,
    **measures: Column,
) -> dict:
    """Write rows to a new Parquet directory and return the metrics computed in the same pass."""
    observed_df, observation = _observe_metrics(rows, measures)
    observed_df.write.options(**_NO_SUCCESS_FILE, **options or {}).parquet(
        folder, partitionBy=partition_by
    )
    return observation.get


def write_counted(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    options: dict | None = None,
) -> int:
    """Write rows to a new Parquet directory and return the row count."""
    return write_with_metrics(
        rows, folder, partition_by, options, count=F.expr("count(1)")
    )["count"]


def new_staging_folder(spark: SparkSession) -> str:
    """Return a new staging directory, deleted when the enclosing `staging_scope` exits or, without one, at shutdown."""
    folder = new_folder_path(spark, "staged")
    scope_folders = _staged_in_scope.get()
    if scope_folders is None:
        fs = HadoopFileSystem(spark, folder)
        fs.make_folder(folder)
        fs.remove_staged(folder, at_exit=True)
    else:
        scope_folders.append(folder)
    return folder


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit, so that long-running jobs do not fill the shared directory."""
    folders: list[str] = []
    token = _staged_in_scope.set(folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in folders:
            HadoopFileSystem(spark, folder).remove_staged(folder, at_exit=False)


def _stage_in(
    parent_dir: str,
    rows: DataFrame,
    measures: dict[str, Column],
    rows_per_file: int | None = None,
) -> StagedTable:
    folder = f"{parent_dir}/rows"
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else None
    metrics = write_with_metrics(
        rows, folder, options=options, count=F.expr("count(1)"), **measures
    )
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return StagedTable(
        staged_df,
        metrics.pop("count"),
        metrics,
        folder=folder,
        rows_per_file=rows_per_file,
    )


def stage_counted(rows: DataFrame, **measures: Column) -> StagedTable:
    """Stage rows, counting them and computing `measures` in the same pass."""
    return _stage_in(new_staging_folder(rows.sparkSession), rows, measures)


def stage_in_chunks(
    rows: DataFrame, rows_per_task: int, **measures: Column
) -> StagedTable:
    """Like `stage_counted`, but limit each file to `rows_per_task` rows for use with `read_in_chunks`."""
    return _stage_in(
        new_staging_folder(rows.sparkSession), rows, measures, rows_per_task
    )


def read_in_chunks(table: CountedRows, rows_per_task: int) -> DataFrame:
    """Read a table with at most `rows_per_task` rows per task, staging it first unless its files are small enough.

    Spark splits a scan by compressed bytes, which can put tens of millions of narrow rows into one task.
    """
    if table.count <= rows_per_task:
        return table.rows
    if (
        not isinstance(table, StagedTable)
        or (table.rows_per_file or table.count) > rows_per_task
    ):
        table = stage_in_chunks(table.rows, rows_per_task)
    return table.in_session(
        create_child_session(table.rows.sparkSession, _ONE_FILE_PER_TASK)
    ).rows


def compute_and_stage(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> StagedTable:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    parent_dir = new_staging_folder(spark)
    with staging_scope(spark):
        return _stage_in(parent_dir, compute(), {})


def stage(rows: DataFrame) -> DataFrame:
    """Materialize rows and return a DataFrame that reads from the staged table."""
    return stage_counted(rows).rows


def stage_outside_scope(rows: DataFrame) -> DataFrame:
    """Stage a table that must outlive the enclosing `staging_scope`."""
    return Context().run(stage, rows)


def checkpoint_counted(rows: DataFrame, **measures: Column) -> CountedRows:
    """Like `stage_counted`, but use a reliable checkpoint, which preserves partitioning but yields no size statistics."""
    get_shared_root(rows.sparkSession)
    observed_df, observation = _observe_metrics(
        rows, measures | {"count": F.expr("count(1)")}
    )
    checkpointed_df = observed_df.checkpoint()
    metrics = observation.get
    return CountedRows(checkpointed_df, metrics.pop("count"), metrics)


def remove_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete the files written by `checkpoint_counted`. Spark only does this if checkpoint cleanup is enabled."""
    spark = checkpointed_df.sparkSession
    if rdd_match := re.search(
        rb"\[(\d+)\][^\n]*\n[^\n]*ReliableCheckpointRDD",
        checkpointed_df.select().rdd.toDebugString(),
    ):
        folder = f"{spark.sparkContext.getCheckpointDir()}/rdd-{int(rdd_match[1])}"
        HadoopFileSystem(spark, folder).remove_staged(folder, at_exit=False)
