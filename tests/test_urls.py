import os
import random
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import naive
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.functions import domains, urls
from trawline.functions.links import with_resolved_links
from trawline.functions.url_standard import build_draft_url, is_unfinished
from trawline.operators.fetch import page_hrefs

BASE_URL = "https://a.example/d/p?q=1"

# The credentials in these URLs are dummy test values.
ABSOLUTE_URL_CASES = {
    " \tHTTPS://A.Example:443/Path?B=1&a=2#part\n": "https://a.example/Path?B=1&a=2",
    "http://a.example:0080": "http://a.example/",
    "http://a.example:443/": "http://a.example:443/",
    "http://a.example:0/": "http://a.example:0/",
    "http://a.example:/": "http://a.example/",
    "http:a.example/x": "http://a.example/x",
    "http:\\\\/a.example\\x\\..\\y?\\": "http://a.example/y?\\",
    "http://a.example/a/b/%2E./.%2e/./c/.": "http://a.example/c/",
    "http://a.example/a//../b/...": "http://a.example/a/b/...",
    "http://a.example/\"<>`{|}%zz'?\"<>`{|}'é": "http://a.example/%22%3C%3E%60%7B|%7D%zz'?%22%3C%3E`{|}%27%C3%A9",
    "http://a.example?": "http://a.example/?",
    "http://old_site.a.example./": "http://old_site.a.example./",
    "http://%41.example/": "http://a.example/",
    "https://Bücher.example/": "https://xn--bcher-kva.example/",
    "https://XN--BCHER-KVA.example/": "https://xn--bcher-kva.example/",
    "https://faß.example/": "https://xn--fa-hia.example/",
    "http://Ｇｏ\N{SOFT HYPHEN}\N{IDEOGRAPHIC FULL STOP}example": "http://go.example/",
    "http://☃.example": "http://xn--n3h.example/",
    "http://ΟΔΟΣ.οδος.ẞ/": "http://xn--pxavbq.xn--pxavbm.xn--zca/",
    "http://a\N{HANGUL FILLER}\N{VARIATION SELECTOR-17}b.example/": "http://ab.example/",
    "http://\u0915\u094d\N{ZERO WIDTH JOINER}\u0937.example/": "http://xn--11b2ezcw70k.example/",
    "http://\u05d01.example/": "http://xn--1-zhc.example/",
    "http://0x7F.1": "http://127.0.0.1/",
    "http://0300.168.0.1./": "http://192.168.0.1/",
    "http://[2001:DB8:0:0:1:0:0:1]:80/": "http://[2001:db8::1:0:0:1]/",
    "http://[::ffff:1.2.3.4]/": "http://[::ffff:102:304]/",
    "http://a@b:c:d@a.example/": "http://a%40b:c%3Ad@a.example/",
    "http://guest:@a.example/": "http://guest@a.example/",
    "http://:@a.example/": "http://a.example/",
    "ftp://A.example:21": "ftp://a.example/",
    "file://localhost/a/../b": "file:///b",
    "file:c|\\..\\x": "file:///c:/x",
    "MAILTO:Desk@A.example?subject=a b": "mailto:Desk@A.example?subject=a%20b",
    "javascript:open('é x')": "javascript:open('%C3%A9 x')",
    "data:a #x": "data:a%20",
    "app://Host:80/a/../b\\c": "app://Host:80/b\\c",
    "app://host": "app://host",
    "app:/a/..//b": "app:/.//b",
}
INVALID_URLS = [
    *(
        "",
        " ",
        "a.example/x",
        "//a.example",
        "http//a.example",
        "1http://a.example",
        "http:",
        "http://",
        "http://u@",
    ),
    *(
        "http://a.example:65536",
        "http://a.example:8o",
        "http://a b.example",
        "http://a%2Fb",
        "http://[a.example]",
    ),
    *(
        "http://[::1",
        "http://[1::2::3]",
        "http://1.2.3.256",
        "http://1.2.3.4.5",
        "http://a.09",
        "http://xn--a.example",
    ),
    *(
        "http://xn--.example",
        "http://a\N{NO-BREAK SPACE}b",
        "http://%ff.example",
        "app://a b/",
        "app://:1/",
    ),
    *(
        "http://a\N{ONE DOT LEADER}example",
        "http://⒈example",
        "http://é\N{ZERO WIDTH JOINER}.example",
        "http://⿰.a",
    ),
    *(
        "http://1\u05d0.example",
        "http://\u05d0.1a",
        "http://\u05d0a.example",
        "http://\u0301a.example",
    ),
]
RELATIVE_URL_CASES = {
    "/about": "https://a.example/about",
    "x#one": "https://a.example/d/x",
    "../../x": "https://a.example/x",
    "..": "https://a.example/",
    "": BASE_URL,
    "#top": BASE_URL,
    "?z=2": "https://a.example/d/p?z=2",
    "//b.example": "https://b.example/",
    "/\\/b.example": "https://b.example/",
    "https:x": "https://a.example/d/x",
    "http:x": "http://x/",
    "a//b": "https://a.example/d/a//b",
    "%2e%2e/z": "https://a.example/z",
    "\\x\\y": "https://a.example/x/y",
    "/é b,": "https://a.example/%C3%A9%20b,",
    ":x": "https://a.example/d/:x",
    "//": None,
}
URL_PARTS = [
    *"/./\\?#@:%[] 'é_-",
    "//",
    "..",
    "%2e",
    "a",
    "B",
    "example",
    "xn--",
    "80",
    "443",
    "8080",
    "0x1",
    "\n",
]
DRIVE_LETTER_CASES = {
    "/x": "file:///C:/x",
    "../../x": "file:///C:/x",
    "y": "file:///C:/a/y",
    "/d|/x": "file:///d:/x",
    "file:D|": "file:///D:",
    "//host/x": "file://host/x",
    "///x": "file:///x",
}


def canonicalize_urls(spark, raw_urls, base=None):
    """Map each raw URL to its canonical form, or to None if it is invalid."""
    df = make_df(
        spark, [(raw_url, base) for raw_url in raw_urls], "text string, base string"
    )
    if base is None:
        return dict(to_tuples(urls.with_parsed_url(df, "text").select("text", "url")))
    resolved_df = with_resolved_links(
        df.withColumn("hrefs", F.array("text")), "base", "hrefs"
    )
    return dict(to_tuples(resolved_df.select("text", F.get("links.target", 0))))


def draw_examples(strategy, max_examples):
    """Collect examples from a Hypothesis strategy so that a single Spark job can parse them all."""
    examples = set()

    @settings(max_examples=max_examples, deadline=None, database=None)
    @given(strategy)
    def collect_example(example):
        examples.add("".join(example))

    collect_example()
    return examples


def test_absolute_urls(spark):
    assert canonicalize_urls(spark, ABSOLUTE_URL_CASES) == ABSOLUTE_URL_CASES


def test_invalid_urls(spark):
    assert canonicalize_urls(spark, INVALID_URLS) == dict.fromkeys(INVALID_URLS)


def test_relative_urls(spark):
    assert canonicalize_urls(spark, RELATIVE_URL_CASES, BASE_URL) == RELATIVE_URL_CASES


def test_file_paths_inherit_base_drive_letter(spark):
    assert (
        canonicalize_urls(spark, DRIVE_LETTER_CASES, "file:///C:/a/b")
        == DRIVE_LETTER_CASES
    )


@pytest.mark.parametrize("base", ["nothing", "http://a b.example/"])
def test_invalid_base_url_resolves_no_links(spark, base):
    hrefs = [BASE_URL, "/x", "http://é.example"]
    assert canonicalize_urls(spark, hrefs, base) == dict.fromkeys(hrefs)


def test_encodes_domain_labels_of_any_length(spark):
    cjk_label = "".join(
        random.Random(1).sample(
            [chr(code_point) for code_point in range(0x4E00, 0x9FA0)], 20_000
        )
    )
    raw_urls = f"http://{'a' * 1001}.é.example", f"http://{cjk_label}"
    ascii_label_url, cjk_label_url = map(
        canonicalize_urls(spark, raw_urls).get, raw_urls
    )
    assert ascii_label_url == f"http://{'a' * 1001}.xn--9ca.example/"
    assert (
        cjk_label_url.removeprefix("http://xn--")
        .removesuffix("/")
        .encode()
        .decode("punycode")
        == cjk_label
    )


def test_resolves_long_hrefs_without_truncation(spark):
    hrefs = [
        "a\\" * 50_000,
        "é" * 100_000,
        "a/../" * 20_000,
        "?" + "' " * 50_000,
        " " * 100_000 + "x",
    ]
    assert canonicalize_urls(spark, hrefs, BASE_URL) == {
        href: naive.canonical(href, BASE_URL) for href in hrefs
    }


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("ab-éü索🌱"))
def test_punycode_matches_standard_library(label):
    assert domains.punycode(label) == label.encode("punycode").decode()


def test_character_mapping_matches_uts46_table():
    idna = pytest.importorskip("idna")

    def try_map(map_fn, character):
        try:
            return map_fn(character)
        except ValueError:
            return None

    for character in map(chr, range(0x80, 0xF0000)):
        if unicodedata.category(character) != "Cn":
            expected = try_map(
                lambda text: idna.uts46_remap(text, std3_rules=False), character
            )
            assert try_map(domains.map_character, character) == expected, hex(
                ord(character)
            )


def test_random_urls_match_reference_parser(spark):
    rng = random.Random(1)
    parts = [*URL_PARTS, "c|", "C:", "localhost", "[::1]", "$1", "\N{LINE SEPARATOR}"]
    prefixes = [
        "",
        "",
        "http:",
        "https:",
        "https://a.example",
        "file:",
        "file://",
        "app:",
        "app://",
        "FILE:",
        "WSS:",
    ]
    bases = [
        None,
        BASE_URL,
        "file:///C:/a/b",
        "file://host/C:",
        "file:///a",
        "app://h/a/b",
        "app:/a",
        "mailto:a",
    ]
    for base in [*bases, "app://h?q", "app:/.//a", "wss://guest@É.example:443/a/b"]:
        raw_urls = {
            rng.choice(prefixes) + "".join(rng.choices(parts, k=rng.randrange(6)))
            for _ in range(7500)
        }
        parsed = canonicalize_urls(spark, raw_urls, base)
        assert [
            (url, parsed[url])
            for url in raw_urls
            if parsed[url] != naive.canonical(url, base)
        ] == [], base


def test_only_fragments_resolve_against_opaque_url(spark):
    assert canonicalize_urls(spark, ["#x", "x", ""], "mailto:a?b") == {
        "#x": "mailto:a?b",
        "x": None,
        "": None,
    }


def test_canonicalization_is_idempotent(spark):
    prefixes = st.sampled_from(["http://", "https://a.example", "app:", "app://"])
    raw_urls = draw_examples(
        st.tuples(prefixes, st.lists(st.sampled_from(URL_PARTS)).map("".join)), 2000
    )
    canonical_urls = set(canonicalize_urls(spark, raw_urls).values()) - {None}
    assert canonicalize_urls(spark, canonical_urls) == {
        url: url for url in canonical_urls
    }


def test_arbitrary_input_returns_ascii_url_or_null(spark):
    prefixes = st.sampled_from(["", "http://", "http://xn--", "http://[", "file:"])
    raw_urls = draw_examples(st.tuples(prefixes, st.text() | st.text("az09-.:]")), 3000)
    assert all(
        url is None or url.isascii()
        for url in canonicalize_urls(spark, raw_urls, BASE_URL).values()
    )


def test_url_error_is_set_only_for_invalid_urls(spark):
    rng = random.Random(1)
    prefixes = ["http://", "https://a.", "https://a.example", "https://a.example/"]
    raw_urls = {
        rng.choice(prefixes) + "".join(rng.choices(URL_PARTS, k=rng.randrange(5)))
        for _ in range(20_000)
    }
    expected = (
        {raw_url: naive.canonical(raw_url) for raw_url in raw_urls}
        | ABSOLUTE_URL_CASES
        | dict.fromkeys([None, *INVALID_URLS])
    )
    parsed_df = urls.with_parsed_url(
        make_df(spark, [(raw_url,) for raw_url in expected], "text string"), "text"
    )
    actual_df = parsed_df.select("text", "url", F.length("url_error") > 0)
    assert_same_rows(
        actual_df,
        [(raw_url, url, None if url else True) for raw_url, url in expected.items()],
    )


def test_sql_fast_path_matches_reference_parser(spark):
    rng = random.Random(2)
    parts = [
        *URL_PARTS,
        "../",
        "./",
        "%2E",
        "^",
        "'",
        "\N{KELVIN SIGN}",
        ":21",
        ":65536",
        "🌱",
    ]
    prefixes = [
        "",
        "",
        "",
        "/",
        "//b.example",
        "HTTP://B.example",
        "https://a.example",
        "ftp://a",
        "mailto:",
        " ",
        "?",
    ]
    bases = [BASE_URL, "http://a.example:8080/", "https://a.example/d//e/?x=/y"]
    cases = {
        (rng.choice(prefixes) + "".join(rng.choices(parts, k=n % 7)), rng.choice(bases))
        for n in range(40_000)
    }
    labels = (
        "".join(rng.choices("ab-_", k=n % 30))
        + "-"
        + "".join(rng.choices("abcdz049", k=3))
        for n in range(9000)
    )
    cases |= {(f"//xn--{label}.example", BASE_URL) for label in labels}
    df = make_df(spark, cases, "text string, base string").withColumn(
        "url", build_draft_url(F.col("text"), F.col("base"))
    )
    resolved_rows = to_tuples(df.where(~is_unfinished(F.col("url"))))
    assert [row for row in resolved_rows if row[2] != naive.canonical(*row[:2])] == []
    assert (
        len(resolved_rows) > len(cases) / 3
        and sum("xn--a" in url for *_, url in resolved_rows) > 20
    )


def test_real_links_rarely_need_python_fallback(spark):
    responses_df = spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "web_responses.parquet")
    )
    links_df = page_hrefs(responses_df).select(
        build_draft_url(F.col("href"), F.col("url")).alias("target")
    )
    assert (
        links_df.agg(F.avg(is_unfinished(F.col("target")).cast("int"))).first()[0]
        < 0.02
    )


def test_extracts_canonical_url_components(spark):
    expected = [
        (
            "https://guest@a.example:8080/p@q?x=/y",
            "https",
            "a.example",
            "/p@q?x=/y",
            True,
        ),
        ("http://[::1]:81/", "http", "[::1]", "/", True),
        ("mailto:desk@a.example", "mailto", None, "desk@a.example", False),
        ("file:///a", "file", None, "/a", False),
        ("httpx://a", "httpx", "a", "", False),
    ]
    url = F.col("url")
    columns = [
        url,
        urls.url_scheme(url),
        urls.url_host(url),
        urls.request_target(url),
        urls.is_web_url(url),
    ]
    assert_same_rows(
        make_df(spark, [row[:1] for row in expected], "url string").select(*columns),
        expected,
    )


def test_canonical_links_drop_null_invalid_and_duplicate_urls(spark):
    pages_df = make_df(
        spark,
        [
            (
                [
                    BASE_URL,
                    None,
                    "nothing",
                    f"{BASE_URL}#x",
                    "HTTP://B.example",
                    BASE_URL,
                ],
            ),
            ([],),
        ],
        "to array<string>",
    )
    assert sorted(to_tuples(urls.with_canonical_links(pages_df, "to"))) == [
        ((),),
        ((BASE_URL, "http://b.example/"),),
    ]
