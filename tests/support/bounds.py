"""Assertions for approximate or nondeterministic queries. Each is named after its query and takes tables and rows."""

import math
import zlib
from collections import Counter
from datetime import timedelta

from tests.support import expected, naive
from tests.support.naive import canonical, group_by, host_of, sha256, web_url
from tests.support.rows import assert_same_rows


def seed_url_queue(t, rows):
    entry_hosts = [
        (entry, host_of(url)) for entry in t.start_urls if (url := web_url(entry.url))
    ]
    assert_same_rows(
        rows,
        [
            (e.entry_id, host, e.url, zlib.crc32(host.encode()) % 160)
            for e, host in entry_hosts
        ],
    )


def normalize_urls(t, rows):
    urls = {entry.entry_id: canonical(entry.url) for entry in t.start_urls}
    expected_rows = [
        (entry_id, bool(url), url, url and url.split(":")[0], url and host_of(url))
        for entry_id, url in urls.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    assert all(error is None if valid else error for _, valid, *_, error in rows)


def coordinator_stream(t, rows):
    robots = naive.Robots(t.robots_files)
    discovered_urls = {
        web_url(link)
        for _, result in expected.valid_result_messages(t)
        for link in result.links
    }
    expected_urls = filter(robots.allows, discovered_urls - expected.seen(t) - {None})
    assert_same_rows(
        [row[:-1] for row in rows],
        [(url, host_of(url), robots.delay(host_of(url))) for url in expected_urls],
    )
    for host, group in group_by(rows, lambda row: row[1]).items():
        times = sorted(row[-1] for row in group)
        assert all(
            (later - earlier).total_seconds() >= robots.delay(host)
            for earlier, later in zip(times, times[1:])
        )


def stream_first_seen_urls(t, rows):
    candidates = {
        (url, host_of(url), message.msg_id)
        for message, url in expected.web_url_messages(t)
    }
    assert set(rows) <= candidates
    assert sorted(row[0] for row in rows) == sorted(
        {candidate[0] for candidate in candidates}
    )


def content_store_offload(t, rows):
    latest = {
        r.source_url: r
        for r in expected.fetches(t)
        if expected.succeeded(r) and r.content is not None
    }
    expected_rows = [
        (
            url,
            r.result_id,
            r.content_type,
            sha256(url),
            len(r.content.encode()),
            sha256(r.content),
        )
        for url, r in latest.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected_rows)
    assert all(row[-1] for row in rows)


def pointer_results_stream(t, rows):
    def get_content_metadata(url, content):
        page = naive.Page(content)
        content_type = expected.archive(t)[canonical(url)].content_type
        content_stats = (
            len(content.encode()),
            sha256(content),
            page.title,
            len(naive.terms(page.text)),
        )
        return content_type, sha256(url), *content_stats

    expected_rows = [
        (
            msg_id,
            url,
            kind,
            *(get_content_metadata(url, content) if kind == "Success" else [None] * 6),
        )
        for msg_id, url, kind, _, _, content, _ in expected.crawl_worker_stream(t)
    ]
    assert_same_rows([row[:5] + row[6:] for row in rows], expected_rows)
    assert all((row[2] == "Success") == bool(row[5]) for row in rows)


def approx_seen_filter(t, rows):
    seen_urls = expected.seen(t)
    positives = {url for url, maybe_seen in rows if maybe_seen}
    assert sorted(url for url, _ in rows) == sorted({row.url for row in t.crawl_state})
    assert seen_urls <= positives and all(
        maybe_seen is not None for _, maybe_seen in rows
    )
    assert len(positives - seen_urls) <= 0.02 * (len(rows) - len(seen_urls)) + 5


def approx_host_url_counts(t, rows):
    by_host = group_by(t.crawl_state, lambda row: row.host)
    exact = [
        (host, len(group), len({row.found_at.date() for row in group}))
        for host, group in by_host.items()
    ]
    assert_same_rows([row[:-1] for row in rows], exact)
    for host, *_, estimate in rows:
        url_count = len({row.url for row in by_host[host]})
        assert abs(estimate - url_count) <= max(2, 0.05 * url_count)


def approx_top_link_targets(t, rows):
    counts = Counter(link.dst_id for link in t.page_links)
    total = len(t.page_links)
    assert {target for target, count in counts.items() if count >= 0.0002 * total} <= {
        row[0] for row in rows
    }
    for target, estimate, total_links in rows:
        assert (
            total_links == total
            and abs(estimate - counts[target]) <= 0.0001 * total <= counts[target]
        )


def approx_queue_wait_quantiles(t, rows):
    waits = []
    for (topic, _), events in group_by(
        t.queue_events, lambda event: (event.topic, event.trace_id)
    ).items():
        produced, consumed = (
            [e.event_at for e in events if e.direction == direction]
            for direction in ("produced", "consumed")
        )
        if produced and consumed:
            waits.append(
                (topic, max(0.0, (min(consumed) - min(produced)).total_seconds()))
            )
    waits_by_topic = group_by(sorted(waits), lambda wait: wait[0])
    assert_same_rows(
        [row[:2] for row in rows],
        [(topic, len(group)) for topic, group in waits_by_topic.items()],
    )
    for topic, n, *estimates in rows:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = max(1, math.floor((q - 0.002) * n))
            high = min(n, math.ceil((q + 0.002) * n))
            assert (
                waits_by_topic[topic][low - 1][1]
                <= estimate
                <= waits_by_topic[topic][high - 1][1]
            )


def approx_pruned_search(t, rows):
    corpus = naive.BM25Corpus({doc.doc_id: doc.body_text for doc in t.page_docs})
    hits_by_query = group_by(rows, lambda row: row[0])
    assert hits_by_query.keys() <= expected.logged_queries(t)
    for query in expected.logged_queries(t):
        scores = corpus.scores(query)
        ranking = naive.ranked(
            {doc: scores[doc] for _, doc, *_ in hits_by_query[query]}
        )
        assert (
            len(ranking) == min(10, len(scores))
            and ranking[:9] == naive.ranked(scores)[:9]
        )
        assert_same_rows(
            hits_by_query[query],
            [(query, doc, scores[doc], rank) for rank, doc in enumerate(ranking, 1)],
        )


def pagerank_converged(t, rows):
    exact = naive.pagerank(
        naive.uniform(expected.documents(t)), expected.page_edges(t), 120
    )
    assert_same_rows(rows, exact.items(), tolerance=0.001)
    assert not rows or math.isclose(sum(authority for _, authority in rows), 1)


def approx_harmonic_centrality(t, rows):
    sources = naive.build_adjacency_list(
        (dst, src) for src, dst in expected.host_edges(t)
    )
    hosts = {doc.host for doc in t.page_docs}
    exact = [
        (
            host,
            math.fsum(
                1 / d for d in naive.bfs_distances([host], sources).values() if d
            ),
        )
        for host in hosts
    ]
    assert_same_rows(rows, exact, tolerance=0.1)


def _check_predictions(t, rows, held_out, min_auc):
    assert_same_rows([row[:-1] for row in rows], held_out)
    assert all(0 <= row[-1] <= 1 for row in rows)
    if t.has_signal and len(rows) >= 50:
        assert naive.area_under_roc([row[-2:] for row in rows]) >= min_auc


def _make_last_week_filter(timestamps):
    end = max(timestamps, default=None)
    return lambda timestamp: timestamp > end - timedelta(days=7)


def learned_relevance_ranker(t, rows):
    is_recent = _make_last_week_filter(request.searched_at for request in t.search_log)
    docs = expected.documents(t)
    held_out = {
        (request.request_id, request.rated_doc_id, request.grade >= 2)
        for request in t.search_log
        if request.query_text is not None
        and request.grade in range(4)
        and request.rated_doc_id in docs
        if is_recent(request.searched_at)
    }
    _check_predictions(t, rows, held_out, 0.78 if len(rows) >= 500 else 0.7)


def fetch_failure_model(t, rows):
    is_recent = _make_last_week_filter(result.fetched_at for result in t.crawl_results)
    held_out = [
        (r.result_id, not expected.succeeded(r))
        for r in expected.fetches(t)
        if is_recent(r.fetched_at)
    ]
    _check_predictions(t, rows, held_out, 0.7)


def frontier_fetch_risk(t, rows):
    seen = expected.seen(t)
    assert_same_rows(
        [row[:2] for row in rows],
        {(row.host, row.url) for row in t.crawl_state if row.url not in seen},
    )
    assert all(0 <= risk <= 1 for *_, risk in rows)
    by_host = group_by(expected.fetches(t), lambda result: result.host)
    is_flaky = {
        host: sum(map(expected.succeeded, history)) < len(history) / 2
        for host, history in by_host.items()
        if history[4:]
    }
    labeled_scores = [
        (is_flaky[host], risk) for host, _, risk in rows if host in is_flaky
    ]
    if t.has_signal and len(labeled_scores) >= 50:
        assert naive.area_under_roc(labeled_scores) >= 0.9


def page_change_model(t, rows):
    is_recent = _make_last_week_filter(result.fetched_at for result in t.crawl_results)
    successful_fetches = [
        r
        for r in expected.fetches(t)
        if expected.succeeded(r) and r.content is not None
    ]
    held_out = [
        (later.result_id, later.content != earlier.content)
        for history in group_by(successful_fetches, lambda r: r.source_url).values()
        for earlier, later in zip(history, history[1:])
        if is_recent(later.fetched_at)
    ]
    _check_predictions(t, rows, held_out, 0.75)
