"""Join strategies for tables of very different sizes and for skewed keys.

When the row count of each key is known, `salted_join` splits the hot keys. Otherwise the operators join materialized
tables, never the direct output of an aggregation on the join key, because adaptive query execution needs that plan
shape to split a skewed partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.plans.staging import CountedRows, stage, stage_counted
from trawline.session import MAX_PUSHED_VALUES

MAX_BROADCAST_HASHES = 2_000_000
ROWS_PER_SALT = 200_000


def prefilter(table: DataFrame, probes: CountedRows, on: str) -> DataFrame:
    """Filter a large table during its scan to the rows that may match `probes`.

    Only 8-byte key hashes are broadcast, and at most `MAX_BROADCAST_HASHES` of them. Above that limit the table is
    returned unfiltered, so callers must always follow up with an exact join.
    """
    if probes.count > MAX_BROADCAST_HASHES:
        return table
    hashes = probes.rows.select(
        F.xxhash64(F.col(on).try_cast(table.schema[on].dataType)).alias("_probe")
    )
    return table.join(
        F.broadcast(hashes), F.xxhash64(on) == F.col("_probe"), "left_semi"
    )


def push_down_keys(table: DataFrame, probes: CountedRows, on: str) -> DataFrame:
    """Like `prefilter`, for a table sorted by the key. Small key sets are pushed down so the scan can skip pages."""
    if probes.count > MAX_PUSHED_VALUES:
        return prefilter(table, probes, on)
    return table.where(
        F.col(on).isin([key for (key,) in probes.rows.select(on).collect()])
    )


def broadcast_if_small(table: DataFrame, max_rows: int) -> DataFrame:
    """Mark a narrow table of integers for broadcast if `max_rows`, an upper bound on its row count, is small enough."""
    return F.broadcast(table) if max_rows <= MAX_BROADCAST_HASHES else table


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the table is not broadcast through the driver.

    Spark's size threshold applies to each broadcast separately. A join repeated for every micro-batch of a stream
    could therefore send an unbounded amount of data through the driver over time.
    """
    return table.hint("merge")


def lookup_join(
    probes: CountedRows, table: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join `probes` to a potentially much larger table, avoiding a full shuffle of it when `probes` is small."""
    return probes.rows.join(prefilter(table, probes, on), on, how)


def anti_join(table: DataFrame, excluded: CountedRows, on: str) -> DataFrame:
    """Return the rows of a large table whose integer key is not in `excluded`, without a shuffle if that is small."""
    keys = excluded.rows.select(on)
    return table.join(
        broadcast_if_small(keys, excluded.count), table[on] == keys[on], "left_anti"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    weight: str,
    heaviest: int,
    salt_by: Column | str,
) -> DataFrame:
    """Inner join with salting of hot keys. `table[weight]` is each key's row count in `rows`, at most `heaviest`.

    The rows of each hot key are distributed over as many salts as it needs, by a hash of `salt_by`, and its rows in
    `table` are replicated for each salt. `table` is read twice and should be materialized.
    """
    if heaviest <= ROWS_PER_SALT:
        return rows.join(table, on)
    hot_keys = F.broadcast(_salts_by_key_hash(table, on, weight))
    is_hot_key = F.xxhash64(on) == F.col("_heavy")
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), num_salts)
    )
    replicated = table.join(hot_keys, is_hot_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop(*hot_keys.columns)
        .join(replicated.drop(*hot_keys.columns), [on, "_salt"])
        .drop("_salt")
    )


def _salts_by_key_hash(table: DataFrame, on: str, weight: str) -> DataFrame:
    """Return the salt count of each key above both `ROWS_PER_SALT` and 1/`MAX_BROADCAST_HASHES` of such keys' weight.

    At most `MAX_BROADCAST_HASHES` keys can qualify, and any smaller key has far less than one task's share of rows.
    """
    candidates = table.where(F.col(weight) > ROWS_PER_SALT).groupBy(
        F.xxhash64(on).alias("_heavy")
    )
    weights = stage_counted(
        candidates.agg(F.max(weight).alias("_weight")), total=F.sum("_weight")
    )
    hot_keys = weights.rows.where(
        F.col("_weight") > (weights.measures["total"] or 0) / MAX_BROADCAST_HASHES
    )
    return hot_keys.select(
        "_heavy", F.ceil(F.col("_weight") / ROWS_PER_SALT).alias("_salts")
    )


def salted_join_summaries(
    rows: DataFrame, summaries: DataFrame, on: str, weight: str, salt_by: str
) -> DataFrame:
    """Materialize `summaries`, then join it to `rows` with `salted_join`."""
    table = stage_counted(summaries, heaviest=F.max(weight))
    return salted_join(
        rows, table.rows, on, weight, table.measures["heaviest"] or 0, salt_by
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window function, this does not put a whole group in one task."""
    rows = stage(rows)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = rows.groupBy(key).agg(F.count("*").alias("_rows"), *agg_exprs)
    return salted_join_summaries(rows, groups, key, "_rows", salt_by).drop("_rows")
