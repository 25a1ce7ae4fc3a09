import itertools
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.naive import group_by
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.plans import joins, ordering
from trawline.plans.iteration import RETAINED_STEPS, GraphLoop
from trawline.plans.ordering import OrderedGroups
from trawline.plans.staging import (
    checkpoint_counted,
    get_shared_root,
    stage,
    stage_counted,
    staging_scope,
)

SCHEMA = "key string, n int, value int"


def make_skewed_rows(count=3000):
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", f"k{rng.randrange(40)}"]), n, rng.randrange(-9, 9))
        for n in range(count)
    ]


def test_running_aggregates_carry_across_slices(spark, at_scale):
    rows, value = make_skewed_rows(), F.col("value")
    groups = OrderedGroups.of(make_df(spark, rows, SCHEMA), ["key"], ["n"])
    scanned = groups.scan(
        place=ordering.running_row_number(),
        total=ordering.running_sum(value),
        high=ordering.running_max(value * F.col("n")),
        low=ordering.running_min(value * F.col("n")),
        before=ordering.previous_value(F.col("n")),
    )
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        products = [n * value for _, n, value in group]
        totals = itertools.accumulate(row[2] for row in group)
        extremes = itertools.accumulate(products, max), itertools.accumulate(
            products, min
        )
        running_values = zip(
            itertools.count(1), totals, *extremes, [None, *(row[1] for row in group)]
        )
        expected += [(*row, *values) for row, values in zip(group, running_values)]
    assert_same_rows(scanned.rows, expected)
    assert (
        groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 3
    )


def test_top_k_above_window_group_limit_threshold(spark, at_scale):
    rows = make_skewed_rows()
    groups = group_by(reversed(rows), lambda row: row[0]).values()
    expected = [
        (*row, rank) for group in groups for rank, row in enumerate(group[:1500], 1)
    ]
    assert_same_rows(
        ordering.top_k(make_df(spark, rows, SCHEMA), ["key"], [F.desc("n")], 1500),
        expected,
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, at_scale):
    rows = make_skewed_rows()
    joined = joins.with_group_aggregates(
        make_df(spark, rows, SCHEMA), "key", "n", size=F.count("*")
    )
    assert_same_rows(
        joined,
        [
            (*row, len(group))
            for group in group_by(rows, lambda r: r[0]).values()
            for row in group
        ],
    )
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < len(rows) / 3
    )


def test_prefilter_applies_only_within_broadcast_limit(spark, at_scale):
    df = spark.range(100)
    assert (
        joins.prefilter(
            df, stage_counted(spark.range(3).selectExpr("int(id)")), "id"
        ).count()
        == 3
    )
    assert joins.prefilter(df, stage_counted(spark.range(4)), "id") is df


def test_retried_task_is_staged_and_counted_once(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    for materialize in (stage_counted, checkpoint_counted):
        result = materialize(df, total=F.sum("id"))
        assert (result.count, result.rows.count(), result.measures["total"]) == (
            50_000,
            50_000,
            sum(range(50_000)),
        )


def test_staging_scope_deletes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with staging_scope(spark):
        inner_path = Path(urlsplit(stage(outer_df).inputFiles()[0]).path)
        assert inner_path.is_relative_to(urlsplit(get_shared_root(spark)).path)
    assert not inner_path.exists()
    assert len(to_tuples(outer_df)) == 3


def test_graph_loop_deletes_superseded_checkpoints(spark):
    loop = GraphLoop(
        spark.range(3), spark.range(2).selectExpr("id AS src", "id + 1 AS dst")
    )
    checkpoint_dir = Path(urlsplit(spark.sparkContext.getCheckpointDir()).path)
    unrelated = checkpoint_counted(spark.range(7))
    states = [loop.vertices.rows]
    initial_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    for _ in range(5):
        states.append(loop.step(states[-1].selectExpr("id + 1 AS id")).rows)
    assert (
        len(set(checkpoint_dir.glob("rdd-*")) - initial_checkpoints) == RETAINED_STEPS
    )
    assert_same_rows(loop.finish(states[-1]), [(5,), (6,), (7,)])
    assert (
        set(checkpoint_dir.glob("rdd-*")) <= initial_checkpoints
        and len(to_tuples(unrelated.rows)) == 7
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
