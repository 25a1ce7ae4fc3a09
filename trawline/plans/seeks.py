"""Point lookups on a Parquet table sorted by an integer column, reading only the pages that contain the values.

Parquet stores min/max statistics for every page, and Spark skips the pages that a filter rules out. A table written
with small pages can therefore be read at the cost of one page per value. Only a short list of values can be pushed
down to a scan, so longer lists are split into batches, each scanning only the files that contain its values.

A table with an `address` column is sorted by it and partitioned by `bucket`, the upper 32 bits of the address.
"""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.session import MAX_PUSHED_VALUES

ROWS_PER_PAGE = 1024
# Maximum number of values collected to the driver. Larger lookups fall back to a join or scan, with the same result.
MAX_SEEKS = 2**17


def rows_per_page(row_weight: int = 1) -> int:
    return max(ROWS_PER_PAGE // row_weight, 1)


def seek_write_options(column: str, page_rows: int) -> dict[str, str]:
    """Return Parquet write options tuned for seeks. Dictionaries are kept small because each seek also reads them."""
    return {
        "parquet.page.row.count.limit": str(page_rows),
        "parquet.page.size.row.check.min": str(min(page_rows, 100)),
        "parquet.dictionary.page.size": str(2**16),
        f"parquet.enable.dictionary#{column}": "false",
    }


def max_useful_seeks(pages: int) -> int:
    """Return the seek limit for a table. Seeking only pays off if it skips at least half of the pages."""
    return min(MAX_SEEKS, pages // 2)


def is_in_integers(column: str, values: Iterable[int]) -> Column:
    """Build an `isin` predicate for many integers, passing them to Spark in a single call."""
    in_list = ", ".join(map(str, values))
    return F.expr(f"{column} IN ({in_list})" if in_list else "false")


def seek(
    table: DataFrame, values: list[int], build_filter: Callable[[list[int]], Column]
) -> DataFrame:
    """Return the rows matching `build_filter` for batches of distinct `values`, which should be grouped by file."""
    starts = range(0, max(len(values), 1), MAX_PUSHED_VALUES)
    return reduce(
        DataFrame.union,
        [
            table.where(build_filter(values[start : start + MAX_PUSHED_VALUES]))
            for start in starts
        ],
    )


def address(bucket: Column, offset: Column) -> Column:
    """Pack a bucket and a 32-bit offset into a 64-bit address."""
    return (F.shiftleft(bucket.cast("bigint"), 32) + offset).alias("address")


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.shiftright("address", 32).cast("int"))


def read_by_address(
    table: DataFrame, pages: int, probes: DataFrame, min_addresses: int = 0
) -> DataFrame:
    """Read the rows at the `address` values in `probes`, or their entire buckets if there are too many to seek.

    `min_addresses` is a lower bound on the expected number of addresses. The data collected to the driver is bounded
    by `MAX_SEEKS` or the table's partition count.
    """

    def build_filter(batch: list[int]) -> Column:
        return is_in_integers(
            "bucket", {addr >> 32 for addr in batch}
        ) & is_in_integers("address", batch)

    limit = max_useful_seeks(pages)
    if (
        min_addresses <= limit
        and len(addresses := probes.select("address").distinct().take(limit + 1))
        <= limit
    ):
        return seek(table, sorted(addr for (addr,) in addresses), build_filter)
    buckets = with_bucket(probes).select("bucket").distinct().collect()
    return table.where(is_in_integers("bucket", [bucket for (bucket,) in buckets]))
