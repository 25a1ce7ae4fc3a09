"""Single-machine reference implementations of the library's building blocks, written for clarity rather than speed."""

import hashlib
import json
import math
import re
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import regex

from tests.support.html_model import Page
from tests.support.url_model import parse_url

WORD_PATTERN = regex.compile(r"[\p{L}\p{N}]+")


class Tables:
    """Lazily load a data folder's tables as lists of row objects. `has_signal` is False when labels are random."""

    def __init__(self, folder, has_signal=False):
        self.folder = str(folder)
        self.has_signal = has_signal

    def __getattr__(self, table):
        rows = [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]
        setattr(self, table, rows)
        return rows


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@cache
def canonical(text, base=None):
    url = parse_url(text, parse_url(base))
    return str(url) if url else None


def web_url(text):
    url = canonical(text)
    return url if url and url.startswith(("http:", "https:")) else None


def host_of(url):
    host = urlsplit(url).hostname
    return f"[{host}]" if host and ":" in host else host


def decode_utf8(payload):
    try:
        return None if payload is None else payload.decode()
    except UnicodeDecodeError:
        return None


def page_links(html, url):
    return (
        sorted({canonical(href, url) for href in Page(html).hrefs} - {None})
        if canonical(url)
        else []
    )


def fetch(source_url, responses_by_url):
    """Simulate a fetch from archived responses and return (status kind, HTTP code, error prefix, content, links)."""
    url = canonical(source_url)
    response = responses_by_url.get(url)
    if not url:
        return "FetchError", None, "URL parsing error", None, []
    if (
        response
        and response.http_status is not None
        and not 200 <= response.http_status <= 299
    ):
        return "HttpError", response.http_status, None, None, []
    if not response or response.http_status is None or response.error is not None:
        return "FetchError", None, "Request error", None, []
    return "Success", None, None, response.body or "", page_links(response.body, url)


def decode_result(payload):
    """Parse a result message into its fields, or return None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            decode_utf8(payload) or "",
            object_pairs_hook=tuple,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    field_names = ("source_url", "status", "content", "discovered_urls")
    if not isinstance(pairs, tuple) or any(
        [key for key, _ in pairs].count(name) > 1 for name in field_names
    ):
        return None
    url, status, content, links = map(dict(pairs).get, field_names)
    match status:
        case "Success":
            kind, code, error = "Success", None, None
        case tuple([("HttpError", int(code))]) if (
            not isinstance(code, bool) and 0 <= code <= 65535
        ):
            kind, error = "HttpError", None
        case tuple([("FetchError", str(error))]):
            kind, code = "FetchError", None
        case _:
            return None
    if not (
        isinstance(url, str)
        and isinstance(content, str | None)
        and isinstance(links, list)
    ):
        return None
    if not all(isinstance(link, str) for link in links):
        return None
    return SimpleNamespace(
        source_url=url, kind=kind, code=code, error=error, content=content, links=links
    )


@cache
def robots_policy(body, agent="tarnbot"):
    """Parse a robots.txt and return the (allow, pattern) rules and crawl delay for a user agent."""
    groups = []
    for line in re.split(
        r"\r\n|\r|\n", (body or "").removeprefix("\N{BYTE ORDER MARK}")
    ):
        field, colon, value = (
            part.strip(" \t") for part in line.split("#")[0].partition(":")
        )
        field = field.lower() if colon else None
        if field == "user-agent":
            if not groups or groups[-1].rules:
                groups.append(SimpleNamespace(agents=[], rules=[], delays=[]))
            groups[-1].agents.append(value.lower())
        elif groups and field in ("allow", "disallow"):
            groups[-1].rules.append((field == "allow", value))
        elif (
            groups
            and field == "crawl-delay"
            and re.fullmatch(r"[0-9]+(\.[0-9]+)?", value)
        ):
            groups[-1].delays.append(float(value))
    matched = [group for group in groups if agent in group.agents] or [
        group for group in groups if "*" in group.agents
    ]
    rules = {rule for group in matched for rule in group.rules if rule[1]}
    return rules, max(
        (delay for group in matched for delay in group.delays), default=1.0
    )


class Robots:
    def __init__(self, files):
        self._bodies = {file.host: file.body for file in files}

    def delay(self, host):
        return robots_policy(self._bodies.get(host))[1]

    def verdict(self, host, text):
        if not (url := parse_url(text)):
            return False, None
        matching_rules = [
            (-len(pattern.encode()), not allow, pattern)
            for allow, pattern in robots_policy(self._bodies.get(host))[0]
            if _compile_robots_pattern(pattern).match(url.target)
        ]
        _, denied, pattern = min(matching_rules, default=(0, False, None))
        return not denied, pattern

    def allows(self, url):
        return self.verdict(host_of(url), url)[0]


@cache
def _compile_robots_pattern(pattern):
    regex_body = ".*".join(map(re.escape, pattern.removesuffix("$").split("*")))
    return re.compile(regex_body + "$" * pattern.endswith("$"))


def terms(text):
    return [
        token
        for token in WORD_PATTERN.findall((text or "").lower())
        if len(token.encode()) < 40
    ]


class BM25Corpus:
    """In-memory BM25 index over a mapping of document to text."""

    def __init__(self, texts):
        self.counts = {doc: Counter(terms(text)) for doc, text in texts.items()}
        self.lengths = {doc: counts.total() for doc, counts in self.counts.items()}
        self.holders = defaultdict(list)
        for doc, counts in self.counts.items():
            for term in counts:
                self.holders[term].append(doc)

    def scores(self, query):
        scores = Counter()
        total_length = sum(self.lengths.values())
        for term in set(terms(query)):
            doc_freq = len(self.holders[term])
            for doc in self.holders[term]:
                tf = self.counts[doc][term]
                length_ratio = self.lengths[doc] * len(self.counts) / total_length
                idf = math.log(
                    1 + (len(self.counts) - doc_freq + 0.5) / (doc_freq + 0.5)
                )
                scores[doc] += (
                    idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
                )
        return scores

    def search(self, query, authority):
        """Return (rank, document, BM25, authority, blended score) for the top 10 results."""
        bm25 = self.scores(query)
        candidates = ranked(bm25)[:100]
        max_bm25, max_authority = (
            max((scores[doc] for doc in candidates), default=0) or 1
            for scores in (bm25, authority)
        )
        blended = {
            doc: 0.7 * bm25[doc] / max_bm25 + 0.3 * authority[doc] / max_authority
            for doc in candidates
        }
        return [
            (rank, doc, bm25[doc], authority[doc], blended[doc])
            for rank, doc in enumerate(ranked(blended)[:10], 1)
        ]


def ranked(scores):
    return sorted(scores, key=lambda doc: (-round(scores[doc], 6), doc))


def snippet(query, text):
    query_terms = set(terms(query))
    start = next(
        (
            token.start()
            for token in WORD_PATTERN.finditer(text or "")
            if token[0].lower() in query_terms
        ),
        None,
    )
    return start, None if text is None else text[max((start or 0) - 40, 0) :][:160]


def pagerank(restart, weights, steps, ranks=None, damping=0.85):
    """Compute PageRank by power iteration, given per-vertex restart probabilities and (source, target) edge weights."""
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    ranks = ranks or restart
    for _ in range(steps):
        dangling_mass = sum(
            rank for vertex, rank in ranks.items() if vertex not in out_weights
        )
        next_ranks = {
            vertex: (1 - damping + damping * dangling_mass) * prob
            for vertex, prob in restart.items()
        }
        for (src, dst), weight in weights.items():
            next_ranks[dst] += damping * ranks[src] * weight / out_weights[src]
        ranks = next_ranks
    return ranks


def uniform(vertices):
    return {vertex: 1 / len(vertices) for vertex in vertices}


def build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def bfs_distances(sources, adjacency):
    """Return the shortest hop count from any source to each reachable vertex."""
    distances, frontier, distance = {}, set(sources), 0
    while frontier:
        distances |= dict.fromkeys(frontier, distance)
        frontier, distance = (
            set().union(*(adjacency[vertex] for vertex in frontier)) - distances.keys(),
            distance + 1,
        )
    return distances


def area_under_roc(labelled_scores):
    positives, negatives = (
        [score for label, score in labelled_scores if label is target]
        for target in (True, False)
    )
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )
