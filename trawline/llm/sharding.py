"""Size-balanced sharding by sample-based range partitioning, using only built-in Spark functions.

Records are sorted by group hash and then by ID hash, which randomises their order but keeps each group contiguous.
A size-weighted sample of those keys gives quantile boundaries for many more ranges than there are shards. Range sizes
are computed exactly, oversized ranges are resampled and split, and each shard is assigned consecutive ranges.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trawline.llm.examples import uniform
from trawline.plans.staging import stage_counted, staging_scope, write_counted
from trawline.sources.folders import PartFolder

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# Bytes a record takes in a shard in addition to its text, such as a length prefix.
RECORD_OVERHEAD = 8
MIN_BIGINT = -(2**63)

SortKey = tuple[int, int]


def record_size(text: Column | str = "text") -> Column:
    """Return the UTF-8 byte length of the text (0 if null) plus the per-record overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array column that the optimiser constant-folds into a single literal, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(key: Column, sorted_values: Sequence, element_type: str) -> Column:
    """Count the values less than or equal to `key` by binary search. `sorted_values` must be in ascending order."""
    values = constant_array(sorted_values, element_type)
    steps = F.array(
        *[F.lit(1 << power) for power in range(len(sorted_values).bit_length(), -1, -1)]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(values, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def _range_id(splitters: Sequence[SortKey]) -> Column:
    bounds = [{"major": major, "minor": minor} for major, minor in splitters]
    return search_sorted(
        F.struct("major", "minor"), bounds, "struct<major bigint, minor bigint>"
    )


def _quantile_splitters(
    sample: Iterator[Row], sample_step: float, range_size: float
) -> Iterator[SortKey]:
    """Yield range boundaries about `range_size` apart. A group is split only after it has filled a range."""
    current_size, last_group = 0.0, None
    for record in sample:
        weight = max(record.size, sample_step)
        if current_size and current_size + weight > range_size:
            yield record.major, (
                record.minor if record.major == last_group else MIN_BIGINT
            )
            current_size, last_group = 0.0, record.major
        current_size += weight


def _compute_balanced_ranges(
    keys: DataFrame, total: int, num_ranges: int
) -> tuple[list[SortKey], list[Row]]:
    """Return splitters for about `num_ranges` ranges, none oversized, and the size of each non-empty range."""
    range_size = total / num_ranges
    sample_step = range_size / SAMPLES_PER_RANGE
    splitters, keys_to_split = [], keys
    for attempt in count():
        sampled_keys = keys_to_split.where(
            uniform("major", "minor", F.lit(attempt)) * sample_step < F.col("size")
        )
        sample = sorted(sampled_keys.distinct().collect())
        by_range = groupby(
            sample, lambda record: bisect_right(splitters, (record.major, record.minor))
        )
        new_splitters = [
            key
            for _, records in by_range
            for key in _quantile_splitters(records, sample_step, range_size)
        ]
        splitters = sorted({*splitters, *new_splitters})

        key = F.struct("major", "minor")
        is_oversized = (F.sum("size") - F.max("size") > 2 * range_size) & (
            F.min(key) < F.max(key)
        )
        totals = F.sum("size").alias("size"), F.count("*").alias("records")
        grouped = keys.withColumn("range", _range_id(splitters)).groupBy("range")
        ranges = sorted(
            grouped.agg(
                *totals, F.when(is_oversized, F.max(key)).alias("excess")
            ).collect()
        )
        oversized = [stats for stats in ranges if stats.excess]
        if not oversized:
            return splitters, ranges
        keys_to_split = keys.where(
            _range_id(splitters).isin([stats.range for stats in oversized])
        )
        # Splitting off the last key guarantees progress even if the next sample misses the range.
        splitters = sorted({*splitters, *(tuple(stats.excess) for stats in oversized)})


def assign_shards(
    rows: DataFrame,
    shards: int,
    size: Column | None = None,
    group: Column | None = None,
    record_id: Column | str = "doc_id",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns. Both are zero-based, and slots have no gaps.

    `size` defaults to `record_size()` and `group` to the text; sizes that are null or below 1 count as 1. A shard
    deviates from the mean shard size by at most the largest record plus `2 / ranges_per_shard` of that mean. A group
    occupies consecutive slots and is split only where a range would overflow. Rows with the same group and ID,
    including nulls, count as one record. With fewer records than shards, some shards stay empty.

    Rows are shuffled once. About `shards * ranges_per_shard * SAMPLES_PER_RANGE` keys are collected to the driver.
    """
    keyed = rows.select(
        F.xxhash64(F.coalesce("text", F.lit("")) if group is None else group).alias(
            "major"
        ),
        F.xxhash64(record_id).alias("minor"),
        F.greatest(record_size() if size is None else size, F.lit(1))
        .cast("bigint")
        .alias("size"),
        F.struct("*").alias("row"),
    )
    with staging_scope(rows.sparkSession):
        keys = stage_counted(keyed.drop("row"), total=F.sum("size"))
        total = keys.measures["total"] or 0
        splitters, ranges = _compute_balanced_ranges(
            keys.rows, total, shards * ranges_per_shard
        )

    assignments = [None] * (len(splitters) + 1)
    cumulative_size = 0
    shard_counts = [0] * shards
    for stats in ranges:
        shard = (2 * cumulative_size + stats.size) * shards // (2 * total)
        assignments[stats.range] = {"shard": shard, "first_slot": shard_counts[shard]}
        cumulative_size += stats.size
        shard_counts[shard] += stats.records

    assignment = constant_array(assignments, "struct<shard int, first_slot bigint>")[
        _range_id(splitters)
    ]
    offset_in_range = (
        F.row_number().over(Window.partitionBy("seat").orderBy("major", "minor")) - 1
    )
    assigned = keyed.withColumn("seat", assignment).withColumn(
        "slot", F.col("seat.first_slot") + offset_in_range
    )
    row = (
        F.col("row")
        .withField("shard", F.col("seat.shard"))
        .withField("slot", F.col("slot"))
    )
    return assigned.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, shards: int, location: str) -> str:
    """Write documents as one Parquet file per shard, sorted by slot, and return the output directory."""
    ordered = (
        assign_shards(docs, shards)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "slot")
    )
    folder = PartFolder(docs.sparkSession, location)
    return folder.add_part(
        lambda path: write_counted(ordered, path, "shard"), replace=True
    ).path
