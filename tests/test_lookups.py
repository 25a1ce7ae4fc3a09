"""Tests for keyed table and archive lookups: correctness, bytes read, and shuffle and broadcast behavior."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.meters import find_scans_exchanged_before_join, reading, stored_bytes
from tests.support.rows import assert_same_rows, at, make_df, write_table
from tests.support.settings import spark_settings
from trawline.jobs.crawling import pack_archive
from trawline.operators.fetch import create_archive_fetcher
from trawline.plans import joins, seeks
from trawline.plans.staging import stage_counted
from trawline.sources import folders, keyed
from trawline.sources.archive import read_archive
from trawline.sources.keyed import KeyedTable
from trawline.sources.seen_set import SeenSet
from trawline.streaming.permissions import RobotsRulesCache

NUM_PAGES = 40_000


def urls(spark, *bounds):
    return spark.range(*bounds).select(
        F.concat(F.lit("http://h/"), F.sha1(F.col("id").cast("string"))).alias("url")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    rng = random.Random(1)
    bodies = {f"http://h/{n}": rng.randbytes(1000).hex() for n in range(NUM_PAGES)}
    pages = [(url, 200, None, None, body, None) for url, body in bodies.items()]
    for file_index in range(4):
        write_table(
            folder / "plain" / f"{file_index}.parquet",
            "web_responses",
            pages[file_index::4],
        )
    pack_archive(spark, responses=str(folder / "plain"), output=str(folder / "packed"))
    return folder / "packed", bodies


def measure_read_fraction(spark, archive, page_ids):
    (folder, bodies), request_urls = archive, [f"http://h/{n}" for n in page_ids]
    requests = stage_counted(make_df(spark, zip(request_urls), "url string"))
    fetch = create_archive_fetcher(spark, str(folder))
    with reading(spark) as meter:
        assert_same_rows(
            fetch(requests).select("url", "body"),
            [(url, bodies.get(url)) for url in request_urls],
        )
    return meter.bytes / stored_bytes(folder)


def test_archive_bytes_read_scale_with_batch_size_not_file_size(spark, archive):
    assert len(list(archive[0].rglob("bucket=*/*.parquet"))) <= 8
    fractions = [
        measure_read_fraction(
            spark, archive, random.Random(n).sample(range(NUM_PAGES), n)
        )
        for n in (50, 500)
    ]
    assert fractions[0] < 0.05 and 4 * fractions[0] < fractions[1] < 0.25


def test_missing_and_duplicate_urls_read_no_extra_bodies(spark, archive):
    assert (
        measure_read_fraction(
            spark, archive, [*range(NUM_PAGES, 2 * NUM_PAGES), *[7] * 5000]
        )
        < 0.04
    )
    assert measure_read_fraction(spark, archive, []) < 0.04


def test_batch_over_seek_limit_returns_same_responses(spark, archive, monkeypatch):
    monkeypatch.setattr(seeks, "MAX_SEEKS", 10)
    assert 0.2 < measure_read_fraction(spark, archive, range(0, NUM_PAGES, 400)) < 0.6
    assert read_archive(spark, str(archive[0])).count() == NUM_PAGES


@pytest.fixture(scope="module")
def seen(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("it's seen")
    SeenSet(spark, str(folder)).dispatch(
        urls(spark, 1_200_000), None, "unexpectedly-large"
    )
    return folder


def test_small_batch_reads_small_fraction_of_seen_set(spark, seen):
    with reading(spark) as meter:
        unseen = (
            SeenSet(spark, str(seen))
            .unknown(urls(spark, 1_199_975, 1_200_025))
            .collect()
        )
    assert_same_rows(unseen, urls(spark, 1_200_000, 1_200_025))
    assert meter.bytes < 0.08 * stored_bytes(next(seen.glob("*merged*")))
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("keyed")
    ]


@pytest.mark.parametrize("batch", [5000, 2_500_000])
def test_large_lookup_shuffles_batch_but_not_seen_set(spark, seen, batch):
    candidates = urls(spark, 1_199_000, 1_199_000 + batch)
    store = SeenSet(spark, str(seen))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df, count in (
            (store.unknown(candidates), batch - 1000),
            (store.matching(stage_counted(candidates)), 1000),
        ):
            exchanged_scans = find_scans_exchanged_before_join(df)
            assert exchanged_scans and not any(
                "buckets-" in location for location in exchanged_scans
            )
            assert df.count() == count


@pytest.mark.parametrize(
    ("page_rows", "keys_per_task"), [(1, 1000), (1000, 1000), (1000, 1)]
)
def test_lookups_cover_all_parts_regardless_of_layout(
    spark, tmp_path, monkeypatch, page_rows, keys_per_task
):
    monkeypatch.setattr(keyed, "ROWS_PER_BUCKET", 50)
    monkeypatch.setattr(keyed, "MAX_KEYS_PER_TASK", keys_per_task)
    monkeypatch.setattr(seeks, "ROWS_PER_PAGE", page_rows)
    monkeypatch.setattr(seeks, "MAX_PUSHED_VALUES", 3)
    monkeypatch.setattr(folders, "MERGE_FANOUT", 2)
    table = KeyedTable(spark, str(tmp_path), "id bigint", "id")
    for start in range(0, 280, 40):
        table.upsert(spark.range(start, start + 40, numPartitions=1))
    assert table.read().count() == 280
    assert_same_rows(table.unknown(spark.range(5, 400, 50)), [(305,), (355,)])
    assert_same_rows(
        table.matching(stage_counted(spark.range(5, 400, 50))), zip(range(5, 280, 50))
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    assert_same_rows(
        table.unknown(spark.range(279, 281).union(spark.range(279, 281))),
        [(280,), (280,)],
    )
    assert table.unknown(spark.range(0)).isEmpty()


def test_fetched_bodies_are_not_broadcast(spark, tmp_path, capsys):
    pages = [(f"http://h/{n}", 200, None, None, f"page {n}", None) for n in range(3)]
    fetch = create_archive_fetcher(
        spark, write_table(tmp_path / "responses.parquet", "web_responses", pages)
    )
    fetched = fetch(
        stage_counted(make_df(spark, [("http://h/1",), ("http://h/9",)], "url string"))
    )
    fetched.explain()
    (join_node,) = [
        line for line in capsys.readouterr().out.splitlines() if "LeftOuter" in line
    ]
    assert "Broadcast" not in join_node
    assert_same_rows(
        fetched.select("url", "body"), [("http://h/1", "page 1"), ("http://h/9", None)]
    )


def test_seen_set_is_not_broadcast(spark, tmp_path, seen):
    SeenSet(spark, str(tmp_path)).dispatch(
        urls(spark, 1_199_000, 1_200_000), None, "small"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        for folder in (tmp_path, seen):
            unseen = SeenSet(spark, str(folder)).unknown(
                urls(spark, 1_199_000, 1_204_000)
            )
            assert not any(
                folder.name in location
                for location in find_scans_exchanged_before_join(
                    unseen, "BroadcastExchange"
                )
            )
            assert_same_rows(unseen, urls(spark, 1_200_000, 1_204_000))


def test_full_robots_rules_table_is_not_broadcast(spark, tmp_path):
    robots_path = write_table(
        tmp_path / "robots.parquet",
        "robots_files",
        [("h", at(), "User-agent: *\nDisallow: /x")],
    )
    candidates = make_df(
        spark,
        [("h", "http://h/x"), ("h", "http://h/y"), ("i", "http://i/x")],
        "host string, url string",
    )
    allowed = RobotsRulesCache(spark, robots_path).keep_allowed(candidates, "first")
    assert not find_scans_exchanged_before_join(allowed, "BroadcastExchange")
    assert_same_rows(allowed.select("url"), [("http://h/y",), ("http://i/x",)])
