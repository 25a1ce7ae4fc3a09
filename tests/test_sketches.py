"""Tests for probabilistic sketches, using inputs large enough that the results are approximate."""

from pyspark.sql import functions as F

from tests.support.rows import at, to_tuples
from trawline.jobs.scheduling import build_seen_filter, probe_seen_filter
from trawline.operators import sketches


def sightings(spark, row_count):
    row_id = F.col("id")
    return spark.range(row_count).select(
        F.concat(
            F.lit("https://a.example/"), (row_id % (row_count // 2)).cast("string")
        ).alias("url"),
        F.lit("a.example").alias("host"),
        F.timestamp_add("DAY", row_id % 7, F.lit(at())).alias("found_at"),
        F.when(row_id < row_count // 4, F.lit(at())).alias("dispatched_at"),
    )


def test_seen_filter_is_compact_with_about_one_percent_false_positives(spark, tmp_path):
    state_df = sightings(spark, 400_000)
    state_df.write.parquet(str(tmp_path / "state"))
    report = build_seen_filter(
        spark, crawl_state=str(tmp_path / "state"), output=str(tmp_path / "filter")
    )
    assert report["urls"] == 100_000 and report["bytes"] < 2 * report["urls"]
    urls_df = state_df.groupBy("url").agg((F.count("dispatched_at") > 0).alias("seen"))
    positive_rates_df = (
        probe_seen_filter(urls_df, str(tmp_path / "filter"))
        .groupBy("seen")
        .agg(F.avg(F.col("maybe_seen").cast("int")))
    )
    positive_rates = dict(to_tuples(positive_rates_df))
    assert positive_rates[True] == 1 and 0.005 < positive_rates[False] < 0.012


def test_daily_sketches_have_bounded_size_and_estimate_distinct_urls(spark):
    daily_sketches_df = sketches.build_daily_url_sketches(sightings(spark, 400_000))
    assert daily_sketches_df.agg(F.max(F.octet_length("sketch"))).first()[0] < 9000
    [(_, row_count, day_count, estimated_urls)] = to_tuples(
        sketches.estimate_host_urls(daily_sketches_df)
    )
    assert (row_count, day_count) == (400_000, 7) and abs(
        estimated_urls - 200_000
    ) < 0.05 * 200_000


def test_heavy_hitter_estimates_stay_within_error_bounds_on_long_tail_data(spark):
    total_links, row_id = 2_000_000, F.col("id")
    target_col = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 3 == 1, F.floor(F.sqrt(row_id)))
        .otherwise(row_id + total_links)
    )
    links_df = spark.range(total_links, numPartitions=9).select(
        target_col.alias("dst_id")
    )
    exact_counts = dict(
        to_tuples(links_df.groupBy("dst_id").count().where("count >= 200"))
    )
    estimates = dict(
        to_tuples(
            sketches.find_heavy_hitter_targets(links_df)
            .where(f"total_links = {total_links}")
            .drop("total_links")
        )
    )
    assert (
        {target for target, count in exact_counts.items() if count >= 400}
        <= estimates.keys()
        <= exact_counts.keys()
    )
    assert all(
        abs(estimate - exact_counts[target]) <= 200
        for target, estimate in estimates.items()
    )
