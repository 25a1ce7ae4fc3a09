import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.naive import Robots
from tests.support.rows import assert_same_rows, at, make_df, to_tuples
from trawline.operators import robots
from trawline.operators.frontier import check_urls_against_robots
from trawline.operators.robots import parse_host_policies

VERDICT_CASES = [
    ("Disallow: /a", "/ab", False, "/a"),
    ("Disallow: /A", "/a", True, None),
    ("Disallow:", "/", True, None),
    ("Disallow: /a\nAllow: /a", "/a", True, "/a"),
    ("Allow: /a\nDisallow: /a/b", "/a/b/c", False, "/a/b"),
    ("Disallow: /ab\nDisallow: /*b", "/ab", False, "/*b"),
    ("Disallow: /\nAllow: /$", "/", True, "/$"),
    ("Disallow: /\nAllow: /$", "/?", False, "/"),
    ("Disallow: /*.pdf$", "/a.pdf/b.pdf", False, "/*.pdf$"),
    ("Disallow: /*.pdf$", "/a.pdf?x", True, None),
    ("Disallow: /*.pdf$", "/apdf", True, None),
    ("Disallow: /a$b", "/a$bc", False, "/a$b"),
    ("Disallow: /ab*b$", "/ab", True, None),
    ("Disallow: *?*q=", "/s?a=1&q=2", False, "*?*q="),
    ("Disallow: /é", "/é", True, None),
    ("Disallow: /%C3%A9", "/é", False, "/%C3%A9"),
    (f"Disallow: /{'*a' * 40}b", f"/{'a' * 2000}", True, None),
]
ROBOTS_LINES = [
    *(
        "User-agent: *",
        "user-agent :\tTARNBOT # us",
        "User-agent: tarnbot-news",
        "User-agent:",
        "User-agent",
        "",
    ),
    *(
        "Disallow: /a",
        "disallow:/*b$ ",
        " Allow: /a/",
        "Allow: /*b",
        "Disallow:",
        "Allow: /a:b # c",
        "Sitemap: /a",
    ),
    *(
        "Crawl-delay: 2.5",
        "crawl-delay: 0",
        "Crawl-delay: 7.",
        "Crawl-delay: .9",
        "Crawl-delay: 1e3",
        "#Disallow: /",
    ),
    "Disallow: /a\N{LINE SEPARATOR}Allow: /",
]


def make_host_policies(spark, bodies, **options):
    return parse_host_policies(
        make_df(
            spark, [(host, at(), body) for host, body in bodies.items()], "robots_files"
        ),
        **options,
    )


@pytest.fixture(
    params=[0, 1, robots.MAX_SCANNED_RULES], ids=["looked up", "mixed", "scanned"]
)
def either_plan(request, monkeypatch):
    monkeypatch.setattr(robots, "MAX_SCANNED_RULES", request.param)


def test_longest_matching_pattern_takes_precedence(spark, either_plan):
    bodies = {
        str(n): f"User-agent: *\n{case[0]}" for n, case in enumerate(VERDICT_CASES)
    }
    urls_df = make_df(
        spark,
        [(str(n), f"http://h{case[1]}") for n, case in enumerate(VERDICT_CASES)],
        "host string, url string",
    )
    verdicts_df = check_urls_against_robots(
        urls_df, make_host_policies(spark, bodies)
    ).select("host", "allowed", "pattern")
    assert_same_rows(
        verdicts_df, [(str(n), *case[2:]) for n, case in enumerate(VERDICT_CASES)]
    )


def test_random_robots_files_match_reference_parser(spark, either_plan):
    rng = random.Random(1)
    bodies = {
        str(n): rng.choice(["\n", "\r", "\r\n"]).join(
            rng.choices(ROBOTS_LINES, k=n % 14)
        )
        for n in range(3000)
    }
    host_urls = [
        (host, url)
        for host in [*bodies, "other"]
        for url in ("http://h/a/b", "http://h/a:b", "http://h/", "/a")
    ]
    reference = Robots(
        [SimpleNamespace(host=host, body=body) for host, body in bodies.items()]
    )
    verdicts_df = check_urls_against_robots(
        make_df(spark, host_urls, "host string, url string"),
        make_host_policies(spark, bodies),
    )
    assert_same_rows(
        verdicts_df.select("host", "url", "allowed", "pattern", "delay_s"),
        [
            (host, url, *reference.verdict(host, url), reference.delay(host))
            for host, url in host_urls
        ],
    )


def test_large_robots_file_evaluates_only_rules_with_matching_prefix(
    spark, monkeypatch
):
    def match_with_prefix_check(rule, original_matches=robots._matches):
        return F.when(
            F.col("_target").startswith(rule["prefix"]), original_matches(rule)
        ).otherwise(F.raise_error("scanned"))

    monkeypatch.setattr(robots, "_matches", lambda rule: match_with_prefix_check(rule))
    lines = [
        f"Disallow: /{n}/" if n % 3 else f"Allow: /{n + 1}/*.html$" for n in range(5000)
    ]
    body = "\n".join(["User-agent: *", *lines])
    urls = [f"http://h/{n}/a.{'html' * (n % 2)}" for n in range(0, 6000, 37)]
    urls_df = make_df(
        spark, [("h", url) for url in urls * 2], "host string, url string"
    )
    verdicts_df = check_urls_against_robots(
        urls_df, make_host_policies(spark, {"h": body})
    )
    reference = Robots([SimpleNamespace(host="h", body=body)])
    assert_same_rows(
        verdicts_df.select("url", "allowed", "pattern"),
        [(url, *reference.verdict("h", url)) for url in urls * 2],
    )


def test_user_agent_is_configurable(spark):
    bodies = {
        "h": "User-agent: my.bot\nCrawl-delay: 3\nAllow: /\nUser-agent: my-bot\nCrawl-delay: 9"
    }
    assert to_tuples(
        make_host_policies(spark, bodies, agent="My.Bot").select("matched", "delay_s")
    ) == [("named", 3.0)]
