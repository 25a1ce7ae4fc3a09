"""Probabilistic sketches for approximate membership, distinct counts and heavy hitters over large URL sets."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import utc_date
from trawline.session import get_shuffle_partitions

# A Bloom filter block has four 64-bit words, and a URL sets two bits in each. At 11 bits per URL, the false
# positive rate is just under 1%.
BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
BLOOM_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *BLOOM_WORD_COLUMNS))
BLOOM_BITS_PER_URL = 11

# log2 of the register count of a HyperLogLog sketch: at most 8 KiB, with a standard error of 1.1%.
URL_SKETCH_BITS = 13

HEAVY_HITTER_SHARE = 0.0002
# A frequent-items sketch with n counters overestimates by at most FREQUENT_ITEMS_ERROR / n of the total row count.
FREQUENT_ITEMS_ERROR = 3.5


def compute_bloom_block_count(url_count: int) -> int:
    return max(
        1, math.ceil(url_count * BLOOM_BITS_PER_URL / (64 * len(BLOOM_WORD_COLUMNS)))
    )


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(num_blocks))


def _masks() -> dict[str, Column]:
    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftrightunsigned(xxhash64('bits', url), {6 * index}) & 63))"

    return {
        word: F.expr(f"{bit_mask_sql(2 * i)} | {bit_mask_sql(2 * i + 1)}")
        for i, word in enumerate(BLOOM_WORD_COLUMNS)
    }


def build_bloom_filter(urls: DataFrame, num_blocks: int) -> DataFrame:
    """Build a blocked Bloom filter as a table. It is built and probed by block, so no machine holds all of it."""
    words = [F.bit_or(mask).alias(word) for word, mask in _masks().items()]
    return urls.groupBy(_block(num_blocks).alias("block")).agg(*words)


def with_maybe_seen(urls: DataFrame, bloom: DataFrame, num_blocks: int) -> DataFrame:
    """Add `maybe_seen`, which is true for every `url` in the Bloom filter and for a few false positives."""
    all_bits_set = F.lit(True)
    for word, mask in _masks().items():
        all_bits_set &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    probed = urls.withColumn("block", _block(num_blocks)).join(bloom, "block", "left")
    return probed.select(*urls.columns, all_bits_set.alias("maybe_seen"))


def build_daily_url_sketches(crawl_state: DataFrame) -> DataFrame:
    """Return the row count (`sightings`) and a HyperLogLog sketch of the URLs for each host and UTC day."""
    sketch = F.hll_sketch_agg("url_hash", URL_SKETCH_BITS)
    hashed = crawl_state.select(
        "host",
        utc_date(F.col("found_at")).alias("day"),
        F.xxhash64("url").alias("url_hash"),
    )
    return hashed.groupBy("host", "day").agg(
        F.count("*").alias("sightings"), sketch.alias("sketch")
    )


def estimate_host_urls(sketches: DataFrame) -> DataFrame:
    """Estimate distinct URLs per host by merging the output of `build_daily_url_sketches` across days."""
    return sketches.groupBy("host").agg(
        F.sum("sightings").alias("sightings"),
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_urls"),
    )


def find_heavy_hitter_targets(
    links: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all targets with at least `min_share` of the link rows, and none with under half of that, in bounded memory.

    Each task aggregates its rows into one frequent-items sketch. The sketches are merged in two levels, so that no
    single task receives all of them. They never underestimate, so no heavy hitter is missed.
    """
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / (min_share / 2))
    num_merge_groups = math.isqrt(get_shuffle_partitions(links.sparkSession)) + 1
    sketch = F.expr(f"approx_top_k_accumulate(dst_id, {num_counters})")
    # Group by a constant instead of aggregating globally, so that empty input yields no rows, not an empty sketch.
    merged = (
        links.groupBy((F.spark_partition_id() % num_merge_groups).alias("merger"))
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total_links"),
        )
    )
    estimates = F.expr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (dst_id, approx_links)"
    )
    return merged.select(estimates, "total_links").where(
        F.col("approx_links") / F.col("total_links") >= min_share
    )
