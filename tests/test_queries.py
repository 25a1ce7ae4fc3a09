"""Check every query on full datasets against its reference SQL, a brute-force implementation, or its guaranteed bounds.

The edge-case (`awkward`) dataset runs with the plans intended for very large inputs. Select others with `--tables`.
"""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import bounds, expected
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.columns import EXPECTED_SCHEMAS
from tests.support.naive import Tables
from tests.support.rows import assert_same_rows, run_sql, to_tuples
from tests.support.settings import large_scale_plans
from trawline.cli import QUERIES
from trawline.queries import (
    audits,
    crawling,
    indexing,
    monitoring,
    ranking,
    scheduling,
    searching,
    storage,
)

MAX_CONCURRENT_QUERIES = 6

SQL_BY_QUERY = {
    crawling.triage_url_messages: crawling.MESSAGE_VALIDATION_SQL,
    crawling.classify_fetches: crawling.FETCH_STATUSES_SQL,
    scheduling.parse_robots_rules: scheduling.ROBOTS_RULES_SQL,
    scheduling.robots_crawl_delays: scheduling.CRAWL_DELAYS_SQL,
    scheduling.robots_refresh_list: scheduling.ROBOTS_TO_REFRESH_SQL,
    scheduling.filter_unseen_content: scheduling.UNSEEN_CONTENT_SQL,
    scheduling.prioritize_frontier: scheduling.FRONTIER_PRIORITIES_SQL,
    scheduling.rate_limit_schedule: scheduling.HOST_SCHEDULE_SQL,
    scheduling.recrawl_schedule: scheduling.RECRAWL_PLAN_SQL,
    storage.page_table_upsert: storage.UPSERTED_PAGES_SQL,
    storage.page_version_history: storage.PAGE_VERSIONS_SQL,
    indexing.tokenize_documents: indexing.TERM_POSITIONS_SQL,
    indexing.build_index_segment: indexing.CORPUS_POSTINGS_SQL,
    indexing.publish_sharded_index: indexing.TERM_DICTIONARY_SQL,
    indexing.anchor_text_index: indexing.ANCHOR_POSTINGS_SQL,
    searching.bm25_scores: searching.BM25_SCORES_SQL,
    searching.scatter_gather_top_k: searching.TOP_MATCHES_SQL,
    searching.all_terms_search: searching.TOP_CONJUNCTIVE_MATCHES_SQL,
    searching.lookup_best_postings: searching.TOP_POSTINGS_SQL,
    searching.phrase_search: searching.PHRASE_MATCHES_SQL,
    searching.blend_scores: searching.RERANKED_CANDIDATES_SQL,
    searching.stream_search_requests: searching.REQUEST_RESULTS_SQL,
    searching.ranking_quality: searching.RANKING_QUALITY_SQL,
    searching.tune_blend_weight: searching.WEIGHT_EVALUATION_SQL,
    searching.unanswered_queries: searching.OUT_OF_VOCABULARY_QUERIES_SQL,
    ranking.link_degrees: ranking.DEGREES_SQL,
    ranking.host_link_graph: ranking.HOST_LINKS_SQL,
    audits.host_crawl_health: audits.HOST_HEALTH_SQL,
    audits.stream_host_error_rates: audits.ERROR_RATES_SQL,
    audits.crawl_trap_patterns: audits.TRAP_PATTERNS_SQL,
    monitoring.queue_throughput: monitoring.THROUGHPUT_SQL,
    monitoring.queue_monitor_stream: monitoring.LAG_TIMELINE_SQL,
    monitoring.queue_partition_lag: monitoring.PARTITION_LAG_SQL,
    monitoring.stream_dispatch_outcomes: monitoring.DISPATCH_OUTCOMES_SQL,
}


def pytest_generate_tests(metafunc):
    metafunc.parametrize(
        "tables",
        metafunc.config.getoption("tables").split(","),
        indirect=True,
        scope="module",
    )


@pytest.fixture(scope="module")
def tables(request, spark, tmp_path_factory):
    name, _, seed = request.param.partition(":")
    with ExitStack() as stack:
        if name == "awkward":
            write_edge_case_tables(
                folder := tmp_path_factory.mktemp(name), int(seed or 1)
            )
            stack.enter_context(large_scale_plans(spark))
            yield Tables(folder)
        elif name == "empty":
            write_empty_tables(folder := tmp_path_factory.mktemp(name))
            yield Tables(folder)
        else:
            yield Tables(Path(os.environ["TEST_DATA_DIR"], name), has_signal=True)


@pytest.fixture(scope="module")
def answers(request, spark, tables):
    """Map each selected query to a future of its schema and rows.

    Small queries are dominated by scheduling overhead, so several run concurrently.
    """

    def run_query(name):
        df = QUERIES[name](spark, tables.folder)
        return ", ".join(map(" ".join, df.dtypes)), df.toArrow()

    selected = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", QUERIES)
def test_query(query, tables, answers):
    schema, actual = answers[query].result()
    assert schema == EXPECTED_SCHEMAS[query]
    if sql := SQL_BY_QUERY.get(QUERIES[query]):
        sql_result = run_sql(sql, tables.folder)
        assert actual.column_names == sql_result.column_names
        assert_same_rows(actual, sql_result)
    elif hasattr(bounds, query):
        getattr(bounds, query)(tables, to_tuples(actual))
    else:
        assert_same_rows(actual, getattr(expected, query)(tables))
