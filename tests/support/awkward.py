"""Generate a small dataset covering the edge cases the schemas allow, with one hot key per table.

All data is synthetic, including the corrupted payloads and the credentials in URLs.
"""

import json
import random
from pathlib import Path

from tests.support.rows import at, write_table
from trawline.sources.schemas import TABLE_SCHEMAS

HOT_URL = "https://hot.example/"
HOSTS = ["hot.example"] * 3 + [
    "slow.example",
    "shut.example",
    "xn--bcher-kva.example",
    "bare.example",
]
PATHS = [
    "news/{}.html",
    "docs/{}/",
    "find?id={}",
    "private/{}",
    "private/open/{}",
    "caf%C3%A9/{}",
    "cal/2025/{}",
]
INVALID_URLS = [
    "",
    " ",
    "no scheme",
    "//hot.example/",
    "http://",
    "http://hot.example:70000/",
    "mailto:a@hot.example",
]
UNUSUAL_URLS = [
    "ftp://hot.example/f",
    "http://[::1]:8080/",
    "http://0x7f.1/",
    "https://guest:none@hot.example/",
]
WORDS = (
    ["the"] * 9
    + ["of"] * 5
    + ["Spark", "spark", "crawl", "index", "rank", "web", "Über", "ПОИСК", "索引", "42"]
)
EDGE_CASE_WORDS = [
    "İstanbul",
    "ΟΔΟΣ",
    "a_b",
    "it's",
    "e\N{COMBINING ACUTE ACCENT}t",
    "🌱",
    "x" * 39,
    "y" * 40,
    "é" * 20,
    "𝒳½",
]
ROBOTS = {
    "hot.example": "\N{BYTE ORDER MARK}user-agent:* # all\rDisallow: /private/\r\nALLOW : /private/open/\n"
    "Disallow: /*7*.html$\nCrawl-delay: 1.001\nCrawl-delay: -9",
    "slow.example": "Disallow: /\nUser-agent: other\nCrawl-delay: 4000\n\nUser-agent: TarnBot\nDisallow:\n"
    "User-agent: *\nDisallow: /\nUser-agent: tarnbot\nDisallow: /find?\nAllow: /docs/\nDisallow: /docs/",
    "shut.example": "User-agent: tarnbot-images\nAllow: /\nUser-agent: *\nDisallow: /\nAllow: /$\nCrawl-delay: 0",
    "xn--bcher-kva.example": "<html>not found</html>",
    "gone.example": None,
    "": "",
}
EDGE_CASE_HTTP_CODES = [None, -1, 199, 204, 299, 300, 404, 70_000]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff",
    b"\xed\xa0\x80",
    b"null",
    b"[]",
    b'{"source_url":"u","status":"Success"}',
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    for table, rows in _WebDataGenerator(random.Random(seed)).tables().items():
        write_table(output_dir / f"{table}.parquet", table, rows)


def write_empty_tables(output_dir: Path) -> None:
    for table in TABLE_SCHEMAS:
        write_table(output_dir / f"{table}.parquet", table, [])


class _WebDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice
        page_urls = [
            f"https://{self.pick(HOSTS)}/{self.pick(PATHS).format(n)}"
            for n in range(70)
        ]
        self.urls = [f"https://{host}/" for host in dict.fromkeys(HOSTS)] + page_urls

    def sometimes(self, default, *alternatives, chance=0.15):
        return self.pick(alternatives) if self.rng.random() < chance else default

    def with_repeats(self, rows):
        rows = (
            rows
            + self.rng.choices(rows, k=len(rows) // 8)
            + [rows[0]] * (len(rows) // 4)
        )
        return self.rng.sample(rows, len(rows))

    def url(self):
        return self.sometimes(self.pick(self.urls), HOT_URL, chance=0.3)

    def spelling(self):
        url = self.url()
        variants = [
            f"{url}#top",
            f" {url}\t",
            url.replace("https", "HTTPS"),
            url.replace(".example/", ".example:443/./"),
        ]
        variants.append(url.replace("xn--bcher-kva", "Bücher").replace("%C3%A9", "é"))
        return self.sometimes(
            self.sometimes(url, *variants, chance=0.3), *INVALID_URLS, *UNUSUAL_URLS
        )

    def text(self, word_limit=25):
        words = [
            self.sometimes(self.pick(WORDS), *EDGE_CASE_WORDS)
            for _ in range(self.rng.randrange(word_limit))
        ]
        return "".join(
            word + self.sometimes(" ", ", ", "\N{NO-BREAK SPACE}", "\n\n", "-")
            for word in words
        )

    def html(self):
        hrefs = [self.spelling() for _ in range(self.rng.randrange(7))]
        hrefs += self.rng.sample(
            [
                "",
                "#x",
                "../docs/1/",
                "/find?id=2&amp;copy=3",
                "?a=1&copy=3",
                "//bare.example",
            ],
            2,
        )
        anchors = "".join(
            f'<A class=x href="{href}">{self.text(3)}</a>' for href in hrefs
        )
        title = self.sometimes(
            f"<title> {self.text(4)} &amp; <b></title>",
            "",
            "<title></title>",
            chance=0.3,
        )
        ignored_links = '<script>"<a href=/no>"</script><!-- <a href=/no> --><textarea><a href=/no></textarea>'
        page = f"<!DOCTYPE html>{title}{ignored_links}<p>{self.text()}&eacute;&#252; 1 < 2{anchors}"
        return self.sometimes(page, None, "", "plain text", chance=0.1)

    def outcome(self):
        links = [self.spelling() for _ in range(self.rng.randrange(5))]
        content = self.sometimes(
            self.html(), "<p>the same</p>", "<p>The same</p>", chance=0.6
        )
        failures = [("HttpError", code, None) for code in (404, 429, 503)] + [
            ("FetchError", None, 'a "\x1f\\u001F')
        ]
        status = self.sometimes(("Success", None, None), *failures, chance=0.3)
        return (
            (status, content, links)
            if status[0] == "Success" or self.rng.random() < 0.2
            else (status, None, [])
        )

    def result_payload(self, url):
        (kind, code, error), content, links = self.outcome()
        status = kind if kind == "Success" else {kind: code or error}
        fields = {
            "source_url": url,
            "status": status,
            "content": content,
            "discovered_urls": links,
        }
        payload = json.dumps(
            fields, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        ).encode()
        return self.sometimes(
            payload, payload[:-3], payload + b"{}", *MALFORMED_PAYLOADS
        )

    def tables(self):
        return (
            self.crawler_tables()
            | self.queue_tables()
            | self.search_tables()
            | self.politeness_tables()
        )

    def politeness_tables(self):
        responses_by_origin = {
            "https://hot.example": (200, ROBOTS["hot.example"], None),
            "https://slow.example": (
                self.pick([404, 429]),
                "User-agent: *\nDisallow: /",
                "cut",
            ),
            "https://shut.example": (200, "User-agent: *", "cut"),
            "https://xn--bcher-kva.example": (204, None, None),
            "https://bare.example": (self.pick([301, 503, None]), "", None),
            "http://[::1]:8080": (200, ROBOTS["shut.example"], None),
        }
        robots_responses = [
            (f"{origin}/robots.txt", code, None, None, *rest)
            for origin, (code, *rest) in responses_by_origin.items()
        ]
        scheduled_urls = []
        for entry_id in range(120):
            created_offset = self.rng.randrange(60) + self.pick([0, 0.000001, 0.5])
            not_before = self.sometimes(
                at(created_offset + self.pick([-5, 0, 0.25, 1, 30])),
                None,
                at(days=20_000),
            )
            scheduled_urls.append(
                (
                    entry_id,
                    self.spelling(),
                    self.pick(HOSTS),
                    at(created_offset),
                    not_before,
                )
            )
        return {
            "robots_responses": robots_responses,
            "scheduled_urls": self.with_repeats(scheduled_urls),
        }

    def crawler_tables(self):
        edge_case_statuses = [
            (None, None, None),
            ("success", 200, None),
            ("HttpError", None, None),
            ("HttpError", -1, "x"),
        ]
        edge_case_statuses += [("FetchError", 429, None), ("Success", 201, "x")]
        results = []
        for n in range(260):
            url, (status, content, links) = self.spelling(), self.outcome()
            host = self.sometimes(
                url.split("/")[2] if url.count("/") > 2 else None,
                None,
                "",
                "HOT.example",
            )
            fetched_at = at(
                self.pick([0, 0, 0.5, 1.001, 2]), self.rng.randrange(56) / 2
            )
            status = self.sometimes(status, *edge_case_statuses, chance=0.1)
            links = self.sometimes(links, [None, *links, *links])
            results.append(
                (
                    n - 5,
                    url,
                    host,
                    fetched_at,
                    status,
                    self.pick(["text/html", None]),
                    content,
                    links,
                )
            )
        crawl_state = []
        for _ in range(400):
            url = self.sometimes(
                self.spelling(),
                f"{HOT_URL}cal/2025/{self.rng.randrange(60)}",
                chance=0.3,
            )
            host = self.sometimes(
                url.split("/")[2] if url.count("/") > 2 else "", *HOSTS, chance=0.1
            )
            depth = self.pick([None, -1, 0, 1, 2, 2, 3])
            referrer = self.sometimes(self.url(), None)
            dispatched_at = self.sometimes(
                None, at(days=self.rng.randrange(-3, 3)), chance=0.06
            )
            crawl_state.append(
                (
                    url,
                    host,
                    depth,
                    referrer,
                    at(days=self.rng.random() * 4),
                    dispatched_at,
                )
            )
        responses = [
            (
                url,
                self.sometimes(200, *EDGE_CASE_HTTP_CODES),
                HOT_URL,
                "text/html",
                self.html(),
                error,
            )
            for url in [
                *self.urls[:-6],
                "no scheme",
                "mailto:a@hot.example",
                "HTTP://Hot.example/a/b#c",
            ]
            for error in [self.sometimes(None, "", "timed out", chance=0.05)]
        ]
        crawled_urls = dict.fromkeys(self.spelling() for _ in range(90))
        return {
            "start_urls": list(
                enumerate(
                    [
                        None,
                        *INVALID_URLS,
                        *UNUSUAL_URLS,
                        *(self.spelling() for _ in range(12)),
                    ]
                )
            ),
            "web_responses": responses,
            "crawl_results": self.with_repeats(results),
            "crawled_pages": [
                (url, self.outcome()[1], self.sometimes(200, None, 404, chance=0.3))
                for url in crawled_urls
            ],
            "robots_files": [(host, at(), body) for host, body in ROBOTS.items()],
            "crawl_state": self.with_repeats(crawl_state),
            "pages": [
                (n, self.sometimes(self.spelling(), None), self.html())
                for n in range(40)
            ],
        }

    def queue_tables(self):
        def make_envelope(n):
            return (
                n,
                self.rng.randrange(4),
                at(self.rng.randrange(12) * 900 + self.pick([0, 0, 0.25])),
            )

        url_messages, result_messages, events = [], [], []
        for n in range(150):
            url = self.spelling()
            key = self.sometimes(self.pick(HOSTS).encode(), None, b"\xff")
            url_messages.append(
                (
                    *make_envelope(n),
                    key,
                    self.sometimes(url.encode(), *MALFORMED_PAYLOADS[:4], chance=0.1),
                )
            )
            result_messages.append(
                (
                    *make_envelope(n),
                    self.sometimes(url.encode(), None, b"\xff"),
                    self.result_payload(url),
                )
            )
        for n in range(500):
            topic = self.sometimes("urls", "results", "", chance=0.4)
            direction = self.sometimes(
                self.pick(["produced", "consumed"]), "Produced", "dropped", chance=0.1
            )
            event_time = at(self.rng.randrange(80) / 4 + self.pick([0, 60]))
            size = self.sometimes(self.rng.randrange(9000), None)
            events.append(
                (
                    n,
                    topic,
                    self.rng.randrange(3),
                    self.rng.randrange(90),
                    direction,
                    event_time,
                    size,
                )
            )
        return {
            "url_messages": url_messages,
            "result_messages": result_messages,
            "queue_events": self.with_repeats(events),
        }

    def search_tables(self):
        ids = self.rng.sample(range(-50, 900), 150)
        docs = []
        for doc_id in ids:
            text = self.sometimes(
                self.sometimes(self.text(90), "the copy of the spark", chance=0.3),
                None,
                "",
                "?!",
            )
            prior = self.sometimes(
                self.rng.random(),
                None,
                0.0,
                -1.0,
                float("nan"),
                float("inf"),
                chance=0.3,
            )
            url = self.sometimes(
                f"https://hot.example/doc/{doc_id}", self.pick(self.urls), chance=0.4
            )
            host = self.sometimes(f"h{doc_id % 23}", *HOSTS)
            docs.append(
                (doc_id, url, host, self.sometimes("Rank", None), text, at(), prior)
            )
        core = ids[:100]
        chain = ids[100:112]
        cycle = ids[112:116]
        disconnected = ids[116:130]
        edges = [
            (
                self.pick(core),
                self.sometimes(self.pick(core), core[0], 1000, chance=0.4),
            )
            for _ in range(220)
        ]
        edges += [(core[1], doc_id) for doc_id in core[::2]] + [
            (core[2], core[2]),
            (1001, core[3]),
            (1001, ids[-1]),
        ]
        edges += zip([core[0], *chain, *cycle], [*chain, *cycle, cycle[0]])
        edges += [(self.pick(disconnected), self.pick(disconnected)) for _ in range(22)]
        links = [
            (src, dst, self.sometimes(self.text(4), None), at()) for src, dst in edges
        ]
        queries = [
            "the",
            "the of",
            "THE, the",
            "of the spark",
            "",
            "?!",
            None,
            "absent",
            "spark absent",
            *EDGE_CASE_WORDS,
        ]
        queries += [self.text(5) for _ in range(25)]
        searches = [
            (
                n,
                at(days=self.rng.randrange(22)),
                query,
                self.sometimes(self.pick(ids[:40]), None, 1000),
                grade,
            )
            for n in range(300)
            for query in [self.sometimes(self.pick(queries), "spark index", chance=0.3)]
            for grade in [self.sometimes(self.rng.randrange(4), None, -1, 4)]
        ]
        return {
            "page_docs": docs,
            "page_links": self.with_repeats(links),
            "search_log": self.with_repeats(searches),
            "documents": [(doc[0], doc[4], None, None, None) for doc in docs],
        }
