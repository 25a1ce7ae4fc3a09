"""Tests that inputs too large for the session's shuffle partitions use more tasks and give the same results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import expected, naive
from tests.support.meters import stored_bytes
from tests.support.rows import assert_same_rows, at, make_df, to_tuples
from tests.support.settings import spark_settings
from trawline.jobs.searching import get_query_results
from trawline.operators import pruning
from trawline.operators.indexing import build_text_entries
from trawline.operators.scoring import QueryBatch
from trawline.plans import sizing
from trawline.queries.searching import crawl_to_search
from trawline.queries.upkeep import purge_denied_documents
from trawline.session import get_shuffle_partitions
from trawline.sources import tables
from trawline.sources.index_store import publish_index

TEXTS = {n: f"all a{n % 20} b{n % 23} own{n}" + " all" * (n % 5) for n in range(600)}
QUERY_TEXTS = [f"a{n % 20} b{n % 23}" for n in range(60)] + ["all", "all own7"]


@pytest.fixture
def narrow(spark, monkeypatch):
    """Yield a session configured with a single shuffle partition."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with spark_settings(spark, settings):
        yield spark


@pytest.fixture
def written(monkeypatch):
    """Record the columns and per-file row counts of each published table, to measure what each task wrote."""
    write_stats = []
    original_write_counted = tables.write_counted

    def spy_write_counted(df, folder):
        row_count = original_write_counted(df, folder)
        file_counts_df = (
            df.sparkSession.read.parquet(folder).groupBy(F.input_file_name()).count()
        )
        write_stats.append(
            (df.columns, [count for _, count in to_tuples(file_counts_df)])
        )
        return row_count

    monkeypatch.setattr(tables, "write_counted", spy_write_counted)
    return write_stats


def count_rows_per_partition(df):
    return [count for _, count in to_tuples(df.groupBy(F.spark_partition_id()).count())]


def published(spark, index_dir):
    return publish_index(
        build_text_entries(
            make_df(spark, TEXTS.items(), "id bigint, text string"), "id", "text"
        ),
        str(index_dir),
    )


def asked(spark):
    return make_df(spark, [(text,) for text in QUERY_TEXTS], "query_text string")


def test_shuffle_partitions_scale_with_row_count(narrow):
    assert sizing.session_for_rows(narrow, 500) is narrow
    assert [
        get_shuffle_partitions(sizing.session_for_rows(narrow, row_count))
        for row_count in (5000, 50_000)
    ] == [10, 100]
    assert get_shuffle_partitions(narrow) == 1


def test_preserves_caller_split_size_and_higher_shuffle_partition_count(narrow):
    caller_settings = {
        "spark.sql.shuffle.partitions": "5000",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with spark_settings(narrow, caller_settings):
        sized_session = sizing.session_for_rows(narrow, 10**6)
    assert {
        key: sized_session.conf.get(key) for key in caller_settings
    } == caller_settings
    assert (
        sized_session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "8m"
    )


def test_large_query_batch_is_ranked_in_parallel(narrow, tmp_path):
    hits_df = (
        QueryBatch(published(narrow, tmp_path), asked(narrow))
        .best(10)
        .select("query_text", "rank", "doc", "bm25")
    )
    expected_rows = [
        (query, rank, doc, scores[doc])
        for query, scores in zip(
            QUERY_TEXTS, map(naive.BM25Corpus(TEXTS).scores, QUERY_TEXTS)
        )
        for rank, doc in enumerate(naive.ranked(scores)[:10], 1)
    ]
    assert_same_rows(hits_df, expected_rows)
    assert max(count_rows_per_partition(hits_df)) < len(expected_rows) / 3


@pytest.mark.parametrize("terms", [1500, 6000])
def test_terms_per_task_stay_bounded_as_vocabulary_grows(narrow, tmp_path, terms):
    docs_df = narrow.range(terms).selectExpr("id", "concat('w', id, ' w', id) AS text")
    dictionary_df = publish_index(
        build_text_entries(docs_df, "id", "text"), str(tmp_path)
    ).dictionary
    assert_same_rows(
        dictionary_df.drop("idf"), [(f"w{n}", 1, 2, 2) for n in range(terms)]
    )
    assert (
        max(
            count
            for _, count in to_tuples(
                dictionary_df.groupBy(F.input_file_name()).count()
            )
        )
        < 1000
    )


def test_total_hits_of_large_query_batch_are_counted_in_parallel(
    narrow, tmp_path, monkeypatch
):
    partition_sizes = []
    original_stage = pruning.stage

    def spy_stage(df):
        if "repeats" in df.columns:
            partition_sizes.extend(count_rows_per_partition(df))
        return original_stage(df)

    monkeypatch.setattr(pruning, "stage", spy_stage)
    hits_df = QueryBatch(published(narrow, tmp_path), asked(narrow)).best_with_totals(1)
    corpus = naive.BM25Corpus(TEXTS)
    assert_same_rows(
        hits_df.select("query_text", "total_hits"),
        [(query, len(corpus.scores(query))) for query in QUERY_TEXTS],
    )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_large_document_store_is_joined_to_hits_in_parallel(
    narrow, tmp_path, monkeypatch
):
    docs_dir = tmp_path / "docs"
    index_dir = tmp_path / "index"
    pages = [(n, f"u{n}", "h", None, text, at(), None) for n, text in TEXTS.items()]
    make_df(narrow, pages, "page_docs").write.parquet(str(docs_dir))
    published(narrow, index_dir)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10**6)
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", stored_bytes(docs_dir) // 8)
    results_df = get_query_results(asked(narrow), str(index_dir), str(docs_dir)).select(
        "query_text", "rank", "url", "snippet"
    )
    corpus = naive.BM25Corpus(TEXTS)
    expected_rows = [
        (query, rank, f"u{doc}", TEXTS[doc])
        for query in QUERY_TEXTS
        for rank, doc in enumerate(naive.ranked(corpus.scores(query))[:10], 1)
    ]
    assert_same_rows(results_df, expected_rows)
    assert max(count_rows_per_partition(results_df)) < len(expected_rows) / 3


def test_large_link_graph_is_written_and_counted_in_parallel(
    narrow, awkward, written, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "STORED_BYTES_PER_TASK",
        Path(awkward.folder, "page_docs.parquet").stat().st_size // 3,
    )
    report_df = purge_denied_documents(narrow, awkward.folder)
    assert_same_rows(report_df, expected.purge_denied_documents(awkward))
    for rows_per_task in count_rows_per_partition(report_df), next(
        counts for columns, counts in written if "src_id" in columns
    ):
        assert max(rows_per_task) < sum(rows_per_task) / 2


def test_large_archive_bodies_are_joined_to_crawl_in_parallel(
    narrow, awkward, written, monkeypatch
):
    archive_path = Path(awkward.folder, "web_responses.parquet")
    monkeypatch.setattr(
        sizing, "STORED_BYTES_PER_TASK", archive_path.stat().st_size // 4
    )
    assert_same_rows(
        crawl_to_search(narrow, awkward.folder), expected.crawl_to_search(awkward)
    )
    rows_per_task = next(counts for columns, counts in written if "content" in columns)
    assert max(rows_per_task) < sum(rows_per_task) / 2
