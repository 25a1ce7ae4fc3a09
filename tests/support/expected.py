"""Brute-force reference implementations for queries not expressible in SQL. Each yields its query's expected rows."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import cache
from types import SimpleNamespace
from urllib.parse import urlsplit

from tests.support import naive
from tests.support.html_model import Page
from tests.support.naive import (
    BM25Corpus,
    Robots,
    canonical,
    group_by,
    host_of,
    sha256,
    decode_utf8,
    web_url,
)


def archive(t):
    return {response.url: response for response in t.web_responses}


def fetches(t):
    """Return crawl results deduplicated by result_id, oldest first."""
    return sorted(
        {r.result_id: r for r in t.crawl_results}.values(),
        key=lambda r: (r.fetched_at, r.result_id),
    )


def succeeded(result):
    return result.status["kind"] == "Success"


def latest_fetches(t):
    return {
        url: result for result in fetches(t) if (url := canonical(result.source_url))
    }


def live_pages(t):
    return {
        url: result for url, result in latest_fetches(t).items() if succeeded(result)
    }


def valid_result_messages(t):
    """Return a (message, decoded result) pair for each valid result message, oldest first."""
    ordered = sorted(t.result_messages, key=lambda m: (m.sent_at, m.msg_id))
    return [
        (message, result)
        for message in ordered
        if (result := naive.decode_result(message.payload))
    ]


def latest_successes(t):
    latest = {
        url: (message, result)
        for message, result in valid_result_messages(t)
        if (url := canonical(result.source_url))
    }
    return {url: pair for url, pair in latest.items() if pair[1].kind == "Success"}


def web_url_messages(t):
    return [
        (message, url)
        for message in t.url_messages
        if (url := web_url(decode_utf8(message.payload)))
    ]


def seen(t):
    return {row.url for row in t.crawl_state if row.dispatched_at}


def seed_urls(t):
    return {web_url(entry.url) for entry in t.start_urls} - {None}


def logged_queries(t):
    return {request.query_text for request in t.search_log} - {None}


def sanitize_score(score):
    return score if score is not None and 0 < score < math.inf else 0.0


def documents(t):
    return {doc.doc_id: doc for doc in t.page_docs}


def page_edges(t):
    docs = documents(t)
    pairs = {(link.src_id, link.dst_id) for link in t.page_links}
    return {
        (src, dst): 1
        for src, dst in pairs
        if src != dst and src in docs and dst in docs
    }


def host_edges(t):
    docs = documents(t)
    return Counter(
        (docs[src].host, docs[dst].host)
        for src, dst in page_edges(t)
        if docs[src].host != docs[dst].host
    )


def seed_doc_ids(t):
    urls = {canonical(entry.url) for entry in t.start_urls}
    return {doc.doc_id for doc in t.page_docs if doc.url in urls}


def reachable_urls(t, is_allowed=lambda url: True):
    """Crawl breadth-first from the seed URLs and return the depth and outcome of each fetched URL."""
    responses, fetched, frontier, depth = archive(t), {}, seed_urls(t), 0
    while frontier := set(filter(is_allowed, frontier - fetched.keys())):
        fetched |= {url: (depth, naive.fetch(url, responses)) for url in frontier}
        frontier, depth = {
            link for url in frontier for link in fetched[url][1][4] if web_url(link)
        }, depth + 1
    return fetched


def extract_hrefs(t):
    ok_responses = [
        r
        for r in t.web_responses
        if r.http_status in range(200, 300) and r.error is None
    ]
    return [
        (response.url, href)
        for response in ok_responses
        for href in Page(response.body).hrefs
    ]


def resolve_links(t):
    for url, href in extract_hrefs(t):
        if canonical(url) and (target := canonical(href, url)):
            yield url, href, target, target.split(":")[0]


def page_outlink_sets(t):
    for page in t.pages:
        links = naive.page_links(page.html, page.url)
        yield page.page_id, links, len(links)


def crawl_url_list(t):
    responses = archive(t)
    return [
        (e.entry_id, e.url, *naive.fetch(e.url, responses))
        for e in t.start_urls
        if e.url is not None
    ]


def crawl_worker_stream(t):
    responses = archive(t)
    for message in t.url_messages:
        if (url := decode_utf8(message.payload)) is not None:
            yield message.msg_id, url, *naive.fetch(url, responses)


def encode_result_messages(t):
    for result in fetches(t):
        kind, code, error = result.status.values()
        if kind == "Success":
            status = kind
        elif (kind == "HttpError" and code in range(65536)) or (
            kind == "FetchError" and error is not None
        ):
            status = {kind: code if kind == "HttpError" else error}
        else:
            continue
        links = [link for link in result.discovered_urls if link is not None]
        fields = dict(
            source_url=result.source_url,
            status=status,
            content=result.content,
            discovered_urls=links,
        )
        yield result.result_id, result.source_url, json.dumps(
            fields, separators=(",", ":"), ensure_ascii=False
        )


def decode_result_messages(t):
    for message in t.result_messages:
        result = naive.decode_result(message.payload)
        yield message.msg_id, bool(result), *(
            vars(result).values() if result else [None] * 6
        )


def crawl_until_exhausted(t):
    return [
        (url, depth, *outcome[:2])
        for url, (depth, outcome) in reachable_urls(t).items()
    ]


def continuous_crawl_loop(t):
    crawled = reachable_urls(t, Robots(t.robots_files).allows)
    return [(url, host_of(url), *outcome[:2]) for url, (_, outcome) in crawled.items()]


def polite_crawl_rounds(t, rounds=5, host_cap=20):
    responses = archive(t)
    robots = Robots(t.robots_files)
    depths = dict.fromkeys(seed_urls(t), 0)
    inlinks = Counter()
    fetched = set()
    for round_no in range(1, rounds + 1):
        batch = [
            (url, host, round_no, slot, depths[url], inlinks[url])
            for host, urls in group_by(
                filter(robots.allows, depths.keys() - fetched), host_of
            ).items()
            for slot, url in enumerate(
                sorted(urls, key=lambda u: (depths[u], -inlinks[u], u))[:host_cap], 1
            )
        ]
        for row in batch:
            kind, *_, links = naive.fetch(row[0], responses)
            fetched.add(row[0])
            for link in filter(web_url, links):
                depths[link] = min(depths.get(link, math.inf), row[4] + 1)
                inlinks[link] += 1
            yield *row, kind


def apply_robots_rules(t):
    robots = Robots(t.robots_files)
    return [
        (*pair, *robots.verdict(*pair))
        for pair in {(row.host, row.url) for row in t.crawl_state}
    ]


def filter_unseen_urls(t):
    excluded = seen(t) | {None}
    inlinks = group_by(
        ((web_url(link), r) for r in t.crawl_results for link in r.discovered_urls),
        lambda pair: pair[0],
    )
    for url in inlinks.keys() - excluded:
        yield url, host_of(url), len({r.source_url for _, r in inlinks[url]}), min(
            r.fetched_at for _, r in inlinks[url]
        )


def update_seen_set(t):
    already_seen = seen(t)
    dispatches = [
        (row.url, row.dispatched_at) for row in t.crawl_state if row.dispatched_at
    ]
    dispatches += [(url, message.sent_at) for message, url in web_url_messages(t)]
    return [
        (*min(rows), url not in already_seen)
        for url, rows in group_by(dispatches, lambda row: row[0]).items()
    ]


def dispatch_round(t):
    robots = Robots(t.robots_files)
    seen_urls = seen(t)
    pending = []
    for (host, url), rows in group_by(
        t.crawl_state, lambda row: (row.host, row.url)
    ).items():
        if url not in seen_urls:
            depth = min(
                (row.depth for row in rows if row.depth is not None), default=math.inf
            )
            pending.append(
                (depth, -len({row.referrer for row in rows} - {None}), url, host)
            )
    slots, scheduled = Counter(), []
    for *_, url, host in sorted(pending):
        if robots.verdict(host, url)[0] and slots[host] < 20:
            slots[host] += 1
            scheduled.append(
                (host, url, slots[host], (slots[host] - 1) * robots.delay(host))
            )
    return scheduled[: math.ceil(len(pending) / 10)]


def stream_host_rate_limit(t):
    robots = Robots(t.robots_files)
    next_allowed_at = {}
    for message, url in sorted(
        web_url_messages(t), key=lambda pair: (pair[0].sent_at, pair[0].msg_id)
    ):
        host = host_of(url)
        release_at = max(message.sent_at, next_allowed_at.get(host, message.sent_at))
        next_allowed_at[host] = release_at + timedelta(
            microseconds=int(Decimal(str(min(robots.delay(host), 86400))) * 10**6)
        )
        yield message.msg_id, host, release_at, (
            release_at - message.sent_at
        ).total_seconds()


def page_table_upsert_stream(t):
    pages = {
        page.source_url: (page.content, page.http_status_code)
        for page in t.crawled_pages
    }
    pages |= {
        r.source_url: (r.content, 200 if r.kind == "Success" else r.code)
        for _, r in valid_result_messages(t)
    }
    return [(url, *row) for url, row in pages.items()]


def document_metadata(t):
    for url, result in live_pages(t).items():
        content = result.content or ""
        links = set(result.discovered_urls) - {None}
        content_stats = len(content.encode()), sha256(content), len(links)
        yield url, host_of(url), Page(
            content
        ).title, result.content_type, *content_stats, result.fetched_at


def build_link_graph(t):
    pages = live_pages(t)
    for src, result in pages.items():
        for dst in set(map(canonical, result.discovered_urls)) - {None}:
            yield src, dst, dst in pages and dst != src


def stream_link_graph_upsert(t):
    for src, (message, result) in latest_successes(t).items():
        for dst in set(map(web_url, result.links)) - {None, src}:
            yield src, dst, message.sent_at


def extract_page_text(t):
    for row in t.pages:
        page = Page(row.html)
        yield row.page_id, page.title, None if row.html is None else page.text


def merge_index_segments(t):
    pages = live_pages(t)
    corpus = BM25Corpus(
        {url: Page(result.content).text for url, result in pages.items()}
    )
    for url, counts in corpus.counts.items():
        for term, tf in counts.items():
            yield term, url, tf, len(corpus.holders[term]), pages[url].fetched_at.date()


def indexer_stream(t):
    corpus = BM25Corpus(
        {
            url: Page(result.content).text
            for url, (_, result) in latest_successes(t).items()
        }
    )
    return [
        (term, url, tf, counts.total())
        for url, counts in corpus.counts.items()
        for term, tf in counts.items()
    ]


def result_snippets(t):
    docs = documents(t)
    for query, doc_id in {
        (request.query_text, request.rated_doc_id) for request in t.search_log
    }:
        if query is not None and doc_id in docs:
            yield query, doc_id, docs[doc_id].title, *naive.snippet(
                query, docs[doc_id].body_text
            )


def search_top_results(t):
    docs = documents(t)
    corpus = BM25Corpus({doc.doc_id: doc.body_text for doc in t.page_docs})
    authority = {doc.doc_id: sanitize_score(doc.prior_authority) for doc in t.page_docs}
    for query in logged_queries(t):
        for rank, doc_id, *scores in corpus.search(query, authority):
            _, snippet = naive.snippet(query, docs[doc_id].body_text)
            yield query, rank, doc_id, docs[doc_id].url, docs[
                doc_id
            ].title, *scores, snippet


def search_page_table(t):
    corpus = BM25Corpus(
        {
            p.source_url: Page(p.content).text
            for p in t.crawled_pages
            if p.http_status_code == 200
        }
    )
    for query in logged_queries(t):
        scores = corpus.scores(query)
        yield from (
            (query, rank, url, scores[url])
            for rank, url in enumerate(naive.ranked(scores)[:10], 1)
        )


def crawl_to_search(t):
    pages = {
        url: outcome
        for url, (_, outcome) in reachable_urls(t).items()
        if outcome[0] == "Success"
    }
    edges = {
        (src, dst): 1
        for src, outcome in pages.items()
        for dst in outcome[4]
        if dst in pages and dst != src
    }
    authority = naive.pagerank(naive.uniform(pages), edges, 10)
    corpus = BM25Corpus({url: Page(outcome[3]).text for url, outcome in pages.items()})
    return [
        (query, *hit)
        for query in logged_queries(t)
        for hit in corpus.search(query, authority)
    ]


def authority_rank_writeback(t):
    ranks = naive.pagerank(naive.uniform(documents(t)), page_edges(t), 10)
    return [(doc.doc_id, doc.url, ranks[doc.doc_id]) for doc in t.page_docs]


def pagerank_refresh(t):
    priors = [
        score for doc in t.page_docs if (score := sanitize_score(doc.prior_authority))
    ] or [1.0]
    mean = sum(priors) / len(priors)
    initial = {
        doc.doc_id: (sanitize_score(doc.prior_authority) or mean)
        / mean
        / len(t.page_docs)
        for doc in t.page_docs
    }
    ranks = naive.pagerank(naive.uniform(initial), page_edges(t), 5, initial)
    return [(doc_id, initial[doc_id], ranks[doc_id]) for doc_id in initial]


def trusted_authority(t):
    trusted = seed_doc_ids(t)
    ranks = naive.pagerank(
        dict.fromkeys(documents(t), 0.0) | naive.uniform(trusted), page_edges(t), 10
    )
    return [(doc_id, doc_id in trusted, rank) for doc_id, rank in ranks.items()]


def host_authority(t):
    n_docs = Counter(doc.host for doc in t.page_docs)
    return [
        (host, n_docs[host], rank)
        for host, rank in naive.pagerank(
            naive.uniform(n_docs), host_edges(t), 10
        ).items()
    ]


def uncrawled_page_priority(t):
    ranks = naive.pagerank(naive.uniform(documents(t)), page_edges(t), 10)
    edges = {
        (link.src_id, link.dst_id)
        for link in t.page_links
        if link.src_id in ranks and link.src_id != link.dst_id
    }
    out_degrees = Counter(src for src, _ in edges)
    for dst, sources in naive.build_adjacency_list(
        (dst, src) for src, dst in edges if dst not in ranks
    ).items():
        yield dst, len(sources), sum(ranks[src] / out_degrees[src] for src in sources)


def hubs_and_authorities(t):
    def propagate_scores(scores, pairs):
        sums = dict.fromkeys(scores, 0.0)
        for src, dst in pairs:
            sums[dst] += scores[src]
        total = sum(sums.values()) or 1
        return {doc_id: value / total for doc_id, value in sums.items()}

    edges, hubs = page_edges(t), dict.fromkeys(documents(t), 1.0)
    for _ in range(10):
        authorities = propagate_scores(hubs, edges)
        hubs = propagate_scores(authorities, [(dst, src) for src, dst in edges])
    return [(doc_id, hubs[doc_id], authorities[doc_id]) for doc_id in hubs]


def link_distance(t):
    targets = naive.build_adjacency_list(page_edges(t))
    nearest = {doc_id: (0, doc_id) for doc_id in seed_doc_ids(t)}
    queue = sorted(nearest)
    for src in queue:
        candidate = nearest[src][0] + 1, nearest[src][1]
        for dst in targets[src]:
            if dst not in nearest or candidate < nearest[dst]:
                nearest[dst] = candidate
                queue.append(dst)
    return [(doc_id, *nearest.get(doc_id, (None, None))) for doc_id in documents(t)]


def link_components(t):
    docs, edges = documents(t), page_edges(t)
    neighbors = naive.build_adjacency_list(
        [*edges, *((dst, src) for src, dst in edges)]
    )
    unvisited = set(docs)
    while unvisited:
        members = set(naive.bfs_distances([unvisited.pop()], neighbors))
        unvisited -= members
        summary = (
            min(members),
            len(members),
            len({docs[member].host for member in members}),
        )
        yield from ((member, *summary) for member in members)


def link_strong_components(t):
    edges = page_edges(t)
    unvisited = set(documents(t))
    targets = naive.build_adjacency_list(edges)
    sources = naive.build_adjacency_list((dst, src) for src, dst in edges)
    while unvisited:
        members = {doc_id := unvisited.pop()}
        if targets[doc_id] and sources[doc_id]:
            members = (
                naive.bfs_distances([doc_id], targets).keys()
                & naive.bfs_distances([doc_id], sources).keys()
            )
        unvisited -= members
        summary = (
            min(members),
            len(members),
            len(members) > 1 and all(targets[member] <= members for member in members),
        )
        yield from ((member, *summary) for member in members)


def broken_links(t):
    latest = latest_fetches(t)
    last_ok_at = {
        canonical(result.source_url): result.fetched_at
        for result in fetches(t)
        if succeeded(result)
    }
    for src, dst, _ in build_link_graph(t):
        if dst in latest and (status := latest[dst].status)["kind"] in (
            "HttpError",
            "FetchError",
        ):
            yield src, dst, status["kind"], status["http_code"], latest[
                dst
            ].fetched_at, last_ok_at.get(dst)


def politeness_audit(t):
    robots = Robots(t.robots_files)
    for host, rows in group_by(
        [r for r in fetches(t) if r.host is not None], lambda r: r.host
    ).items():
        gaps = [
            (later.fetched_at - earlier.fetched_at).total_seconds()
            for earlier, later in zip(rows, rows[1:])
        ]
        n_denied, delay = sum(
            not robots.verdict(host, row.source_url)[0] for row in rows
        ), robots.delay(host)
        yield host, len(rows), n_denied, delay, sum(gap < delay for gap in gaps), min(
            gaps, default=None
        )


def url_alias_groups(t):
    for url, rows in group_by(
        t.crawled_pages, lambda page: canonical(page.source_url)
    ).items():
        aliases = sorted(row.source_url for row in rows)
        if url and len(rows) > 1:
            yield url, aliases, len(rows), len(
                {row.content for row in rows} - {None}
            ), url in aliases


def index_coverage_audit(t):
    stored = group_by(t.crawled_pages, lambda page: canonical(page.source_url))
    indexed = Counter(doc.url for doc in t.page_docs)
    states = {
        (True, True): "indexed",
        (True, False): "missing",
        (False, True): "stale",
        (False, False): "failed",
    }
    for url in (stored.keys() | indexed.keys()) - {None}:
        is_live = any(page.http_status_code == 200 for page in stored[url])
        yield url, len(stored[url]), indexed[url], (
            states[is_live, url in indexed] if stored[url] else "unstored"
        )


def queue_key_skew(t):
    messages = web_url_messages(t)
    partition_sizes = Counter(message.partition_no for message, _ in messages)
    for host, rows in group_by(messages, lambda pair: host_of(pair[1])).items():
        counts = Counter(message.partition_no for message, _ in rows)
        main_partition = min(
            counts, key=lambda partition: (-counts[partition], partition)
        )
        wrong_keys = sum(message.msg_key != host.encode() for message, _ in rows)
        yield host, len(rows), len(rows) / len(messages), wrong_keys, len(
            counts
        ), main_partition, counts[main_partition] / partition_sizes[main_partition]


def streamed_ranks(t, removed=()):
    pages = {
        url: pair for url, pair in latest_successes(t).items() if url not in removed
    }
    edges = {
        (src, dst): 1
        for src, dst, _ in stream_link_graph_upsert(t)
        if src in pages and dst in pages
    }
    return pages, edges, naive.pagerank(naive.uniform(pages), edges, 10)


def rank_streamed_graph(t):
    pages, edges, ranks = streamed_ranks(t)
    in_degrees = Counter(dst for _, dst in edges)
    out_degrees = Counter(src for src, _ in edges)
    for url, (message, result) in pages.items():
        yield url, Page(result.content).title, message.sent_at, in_degrees[
            url
        ], out_degrees[url], ranks[url]


def search_streamed_index(t):
    messages, _, ranks = streamed_ranks(t)
    pages = {url: Page(result.content) for url, (_, result) in messages.items()}
    corpus = BM25Corpus({url: page.text for url, page in pages.items()})
    for query in logged_queries(t):
        for rank, url, *scores in corpus.search(query, ranks):
            yield query, rank, url, pages[url].title, *scores, naive.snippet(
                query, pages[url].text
            )[1]


def robots_url_of(url):
    return (
        f"{urlsplit(url).scheme}://{urlsplit(url).netloc.rpartition('@')[2]}/robots.txt"
    )


def classify_robots_response(response):
    if response and response.http_status in range(200, 300) and response.error is None:
        return "fetched", response.body or ""
    return (
        "absent"
        if response and response.http_status in range(400, 500)
        else "unreachable"
    ), None


def parse_robots_rules(host, body):
    return Robots([SimpleNamespace(host=host, body=body)])


def robots_gated_crawl(t):
    responses = {response.url: response for response in t.robots_responses}
    states = {}

    def check_robots(url):
        outcome, body = classify_robots_response(responses.get(robots_url_of(url)))
        is_allowed = parse_robots_rules(host_of(url), body).allows(url)
        states[url] = (
            "held"
            if outcome == "unreachable"
            else "fetched" if is_allowed else "denied"
        )
        return states[url] == "fetched"

    fetched = {
        url: outcome[:2]
        for url, (_, outcome) in reachable_urls(t, check_robots).items()
    }
    return [
        (url, robots_url_of(url), state, *fetched.get(url, (None, None)))
        for url, state in states.items()
    ]


def refresh_robots_cache(t):
    responses = {r.url: r for r in t.robots_responses}
    cached = {file.host: file for file in t.robots_files}
    seen_urls = seen(t)
    now = max((row.found_at for row in t.crawl_state), default=None)
    pending = naive.build_adjacency_list(
        (row.host, row.url) for row in t.crawl_state if row.url not in seen_urls
    )

    def select_robots_url(host):
        candidates = [
            robots_url_of(url)
            for url in map(web_url, pending[host])
            if url and host_of(url) == host
        ]
        return min(
            candidates,
            key=lambda url: (
                urlsplit(url).netloc != host,
                url.startswith("http:"),
                url,
            ),
            default=None,
        )

    fresh_hosts = {
        host
        for host, file in cached.items()
        if now and now - file.fetched_at <= timedelta(days=1)
    }
    to_refresh = {
        host: select_robots_url(host) for host in pending.keys() - fresh_hosts
    }

    def count_denied(host, body):
        return sum(
            not parse_robots_rules(host, body).verdict(host, url)[0]
            for url in pending[host]
        )

    for host in cached.keys() | to_refresh.keys():
        previous = (
            (cached[host].fetched_at, cached[host].body)
            if host in cached
            else (None, None)
        )
        outcome, body = (
            classify_robots_response(responses.get(to_refresh[host]))
            if host in to_refresh
            else ("kept", None)
        )
        fetched_at, body = (
            previous if outcome in ("kept", "unreachable") else (now, body)
        )
        denied_after = count_denied(host, body) if fetched_at else len(pending[host])
        yield host, outcome, fetched_at, body, naive.robots_policy(body)[
            1
        ], count_denied(host, previous[1]), denied_after


def release_due_urls(t, clock=None):
    def ceil_to_second(timestamp):
        return timestamp + timedelta(microseconds=-timestamp.microsecond % 10**6)

    clock = clock or max(
        (ceil_to_second(entry.scheduled_at) for entry in t.scheduled_urls), default=None
    )
    for entry in {entry.schedule_id: entry for entry in t.scheduled_urls}.values():
        due_at = ceil_to_second(
            max(entry.scheduled_at, entry.not_before or entry.scheduled_at)
        )
        yield entry.schedule_id, entry.host, entry.url, *(
            ("released", due_at) if due_at <= clock else ("waiting", None)
        )


def recover_crawl_state(t):
    sent = {
        url: message.sent_at
        for message, url in sorted(
            web_url_messages(t), key=lambda pair: pair[0].sent_at
        )
    }
    answered = {
        web_url(result.source_url): message.sent_at
        for message, result in valid_result_messages(t)
    }
    inlinks = [
        (web_url(link), web_url(result.source_url))
        for _, result in valid_result_messages(t)
        for link in result.links
    ]
    referrers = naive.build_adjacency_list(
        [*inlinks, *((row.url, row.referrer) for row in t.crawl_state)]
    )
    dispatched = seen(t)
    for url in {*sent, *answered, *referrers} - {None}:
        is_lost = url in sent and (url not in answered or answered[url] < sent[url])
        state = (
            "lost"
            if is_lost
            else "seen" if url in answered or url in dispatched else "pending"
        )
        yield url, state, sent.get(url), answered.get(url), len(referrers[url] - {None})


def recrawl_due_pages(t, now=datetime(2025, 4, 25, tzinfo=UTC)):
    def compute_due_at(history):
        changes = sum(
            earlier[1] != later[1] for earlier, later in zip(history, history[1:])
        )
        mean_interval_s = (
            (history[-1][0] - history[0][0]) // timedelta(seconds=changes)
            if changes
            else math.inf
        )
        return history[-1][0] + timedelta(
            seconds=min(max(mean_interval_s, 3600), 30 * 86400)
        )

    responses = archive(t)
    robots = Robots(t.robots_files)
    successful_fetches = [
        result
        for result in fetches(t)
        if succeeded(result) and result.content is not None
    ]
    for source_url, results in group_by(
        successful_fetches, lambda result: result.source_url
    ).items():
        history, url = [
            (result.fetched_at, result.content) for result in results
        ], canonical(source_url)
        kind, code, _, content, _ = naive.fetch(source_url, responses)
        if compute_due_at(history) > now:
            continue
        if url and not robots.allows(url):
            yield source_url, "denied", None, None, compute_due_at(history)
        elif kind != "Success":
            yield source_url, "failed", code, None, compute_due_at(history)
        else:
            outcome = "unchanged" if content == history[-1][1] else "changed"
            yield source_url, outcome, 200, sha256(content), compute_due_at(
                [*history, (now, content)]
            )


def purge_denied_documents(t):
    robots = Robots(t.robots_files)
    verdicts = {doc.doc_id: robots.verdict(doc.host, doc.url) for doc in t.page_docs}
    purged = {
        doc_id: pattern
        for doc_id, (allowed, pattern) in verdicts.items()
        if not allowed
    }
    edges = [
        pair
        for pair in {(link.src_id, link.dst_id) for link in t.page_links}
        if purged.keys().isdisjoint(pair)
    ]
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    for doc_id, doc in documents(t).items():
        n_terms = 0 if doc_id in purged else len(set(naive.terms(doc.body_text)))
        yield doc_id, doc_id in purged, purged.get(doc_id), n_terms, out_degrees[
            doc_id
        ], in_degrees[doc_id]


def disallowed_pages(t):
    robots = Robots(t.robots_files)
    verdicts = {
        url: robots.verdict(host_of(url), url)
        for url in filter(web_url, latest_successes(t))
    }
    return {url: pattern for url, (allowed, pattern) in verdicts.items() if not allowed}


def purge_streamed_stores(t):
    purged = disallowed_pages(t)
    pages, _, ranks = streamed_ranks(t, purged)
    corpus = BM25Corpus(
        {url: Page(result.content).text for url, (_, result) in pages.items()}
    )
    hits = Counter(
        hit[1] for query in logged_queries(t) for hit in corpus.search(query, ranks)
    )
    yield from ((url, True, pattern, 0, 0.0, 0) for url, pattern in purged.items())
    yield from (
        (url, False, None, len(corpus.counts[url]), ranks[url], hits[url])
        for url in pages
    )


def retry_held_urls(t, max_requests=6):
    responses = {r.url: r for r in t.robots_responses}
    cached = {file.host: file.body for file in t.robots_files}
    for url in {
        web_url(link) for _, result in valid_result_messages(t) for link in result.links
    } - {None}:
        host, (outcome, body) = host_of(url), classify_robots_response(
            responses.get(robots_url_of(url))
        )
        attempts = (
            1 if outcome != "unreachable" else 3 if host in cached else max_requests
        )
        is_allowed = parse_robots_rules(
            host, body if attempts == 1 else cached.get(host)
        ).allows(url)
        state = (
            "held"
            if attempts > 1 and host not in cached
            else "dispatched" if is_allowed else "denied"
        )
        yield url, robots_url_of(url), state, attempts, sum(
            60 * 2**retry for retry in range(attempts - 1)
        )


def lookup_url_status(t):
    state_by_url = group_by(t.crawl_state, lambda row: row.url)
    latest = latest_fetches(t)
    docs = group_by(t.page_docs, lambda doc: doc.url)
    for entry in t.start_urls:
        url = web_url(entry.url)
        found_at = min((row.found_at for row in state_by_url[url]), default=None)
        sent_at = min(
            (row.dispatched_at for row in state_by_url[url] if row.dispatched_at),
            default=None,
        )
        state = (
            "invalid"
            if not url
            else "seen" if sent_at else "pending" if found_at else "unknown"
        )
        last_fetch = (
            (latest[url].fetched_at, latest[url].status["kind"])
            if url in latest
            else (None, None)
        )
        yield entry.entry_id, url, state, found_at, sent_at, *last_fetch, min(
            (doc.doc_id for doc in docs[url]), default=None
        )


def replay_index_versions(t):
    history = [
        (url, result) for result in fetches(t) if (url := canonical(result.source_url))
    ]
    days = {result.fetched_at.date() for _, result in history}
    extract_text = cache(lambda html: Page(html).text)

    @cache
    def build_snapshot(day):
        latest = {
            url: result for url, result in history if result.fetched_at.date() <= day
        }
        return latest, BM25Corpus(
            {
                url: extract_text(result.content)
                for url, result in latest.items()
                if succeeded(result)
            }
        )

    for request in {request.request_id: request for request in t.search_log}.values():
        if day := max(
            (day for day in days if day < request.searched_at.date()), default=None
        ):
            latest, corpus = build_snapshot(day)
            scores = corpus.scores(request.query_text)
            for rank, url in enumerate(naive.ranked(scores)[:10], 1):
                yield request.request_id, rank, day, url, latest[url].result_id, scores[
                    url
                ]


def sweep_content_store(t):
    history = fetches(t)
    fetches_by_url = group_by(
        history, lambda r: canonical(r.source_url) or r.source_url
    )
    for url, stored in {
        r.source_url: r for r in history if succeeded(r) and r.content is not None
    }.items():
        url_history = fetches_by_url[canonical(url) or url]
        unused_since = next(
            (r.fetched_at for r in url_history[url_history.index(stored) + 1 :]), None
        )
        is_expired = unused_since and history[
            -1
        ].fetched_at - unused_since >= timedelta(weeks=1)
        state = "deleted" if is_expired else "retained" if unused_since else "live"
        content_sha256 = None if is_expired else sha256(stored.content)
        yield url, sha256(url), len(
            stored.content.encode()
        ), state, unused_since, content_sha256
