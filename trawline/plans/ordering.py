"""Running aggregates and ranking over ordered groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trawline.plans.staging import stage_counted

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over preceding rows, decomposed so that it can be computed per range partition (slice)."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    fold_summaries: Callable[[str], Column]
    add_carry: Callable[[Column, Column], Column]


def _cumulative_window(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _add_carry(own: Column, carry: Column) -> Column:
    return own + F.coalesce(carry, F.lit(0))


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within the group."""
    return RunningAggregate(
        lambda window: F.row_number().over(window).cast("bigint"),
        F.count("*"),
        F.sum,
        _add_carry,
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the sum of a non-null value up to and including the current row."""
    return RunningAggregate(
        _cumulative_window(F.sum(value)), F.sum(value), F.sum, _add_carry
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum value up to and including the current row."""
    return RunningAggregate(
        _cumulative_window(F.max(value)), F.max(value), F.max, F.greatest
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum value up to and including the current row."""
    return RunningAggregate(
        _cumulative_window(F.min(value)), F.min(value), F.min, F.least
    )


def previous_value(value: Column) -> RunningAggregate:
    """Return the previous row's value. It must be non-null and ascending, e.g. a struct starting with the sort key."""
    return RunningAggregate(
        lambda window: F.lag(value).over(window), F.max(value), F.max, F.coalesce
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window calculations that split a large group across many tasks.

    Rows are range-partitioned by group keys and sort order into slices of similar size. Each slice is scanned
    independently, and a group that continues from earlier slices receives their aggregate as a carry. Only the first
    group of a slice can have one, so there are fewer carries than slices and they are safe to broadcast.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Order
    slices: int
    count: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Order) -> Self:
        """Range-partition `df`. `keys` must be non-null and `order` have no ties. Without keys there is one group."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        # Range bounds are sampled, so materialize the slices before anything depends on them.
        staged = stage_counted(partitioned, last_slice=F.max("_slice"))
        return cls(
            staged.rows,
            keys,
            order,
            (staged.measures["last_slice"] or 0) + 1,
            staged.count,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def scan(self, **aggregates: RunningAggregate) -> Self:
        """Add one column for each running aggregate."""
        window = Window.partitionBy("_slice", *self.keys).orderBy(*self.order)
        partial_cols = {
            name: agg.within_slice(window) for name, agg in aggregates.items()
        }
        if self.slices == 1:
            return replace(self, sliced=self.sliced.withColumns(partial_cols))
        scanned = self.sliced.repartitionById(self.slices, "_slice").withColumns(
            partial_cols
        )
        final_cols = {
            name: agg.add_carry(F.col(name), F.col("_carry")[name])
            for name, agg in aggregates.items()
        }
        joined = scanned.join(
            F.broadcast(self._carries(aggregates)), ["_slice", *self.keys], "left"
        )
        return replace(self, sliced=joined.withColumns(final_cols).drop("_carry"))

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        preceding = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry = F.struct(
            *[
                agg.fold_summaries(name).over(preceding).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        return (
            self.sliced.groupBy("_slice", *self.keys)
            .agg(*[agg.slice_summary.alias(name) for name, agg in aggregates.items()])
            .select(
                "_slice",
                *self.keys,
                carry.alias("_carry"),
                F.count("*").over(preceding).alias("_earlier")
            )
            .where(F.col("_earlier") > 0)
            .drop("_earlier")
        )


def top_k(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first `k` rows of each group, ranked from 1.

    Spark applies a small window group limit on both sides of the shuffle, so each task emits at most `k` rows of a
    hot group. If `k` exceeds the threshold for that optimisation, `OrderedGroups` is used instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)
    ranked = (
        OrderedGroups.of(df, keys, order).scan(**{rank_col: running_row_number()}).rows
    )
    return ranked.where(F.col(rank_col) <= k).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def earliest(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order, 1, "_rank").drop("_rank")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row of each group by the `order` columns, treating null as older than any value."""
    return earliest(df, keys, [F.desc(name) for name in order])
