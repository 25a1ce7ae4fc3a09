"""Tests for HTML link, title and text extraction. The malformed markup is synthetic test data."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support.html_model import Page
from tests.support.naive import page_links
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.functions.entities import decode_attribute, decode_text
from trawline.functions.links import with_discovered_urls, with_hrefs
from trawline.operators.pages import page_texts

HREF_CASES = {
    "<A HREF=/u>": ["/u"],
    '<a href="/u" href="/v">': ["/u"],
    "<a href><a href=><a href/>": [""],
    "<a rel=nofollow href=' /n '>": [" /n "],
    '<a title="a>b href=/no"\nhref = "/t">': ["/t"],
    "<a data-href=/no hreflang=en href=/y/>": ["/y/"],
    '<a href="?a=1&amp;b=2&copy=3&copy;&#38;&notit;">': ["?a=1&b=2&copy=3©&&notit;"],
    '<a href="&amp;amp;"><a href="&#38;amp;">': ["&amp;"],
    '<a href="a\r\nb">': ["a\nb"],
    '<a name="x"><link href="/l"><area href="/m"><base href="/b/"><abbr href=/n></a href=/e>': [],
    "<!-- <a href=/c> --><script><a href=/s></script><textarea><a href=/t></textarea><title><a href=/i></title>": [],
    "<!--><a href=/1><!-- --!><a href=/2><!-- <a href=/3>": ["/1", "/2"],
    "<script><!-- <script></script><a href=/no> --></script><a href=/yes>": ["/yes"],
    "<script><!-- </script><a href=/yes>": ["/yes"],
    '<img alt="<a href=/no>"><a href="/cut': [],
    "<a href=/cut": [],
    '<svg><title/></svg><a href="/one">': ["/one"],
    "<svg><style/><script href=s /><a href=/in></a></svg><a href=/out>": [
        "/in",
        "/out",
    ],
    "<math><mi>x</mi><title/><textarea><a href=/m></math>": ["/m"],
    "<svg><![CDATA[ > <a href=/no> ]]></svg><![CDATA[ > <a href=/yes> ]]>": ["/yes"],
    "<SVG><svg></svg><title/></svg><a href=/nested><title/><a href=/no>": ["/nested"],
    "<svg><foreignObject><textarea><a href=/no></textarea></foreignObject><title/></svg><a href=/yes>": [
        "/yes"
    ],
    "<svg/><title/><a href=/no>": [],
    "<svg><p><title/><a href=/no>": [],
    "<!-- <svg> --><img alt='<svg>'><style/><a href=/no>": [],
    "<svg><a href=/cut": [],
    '<button><svg><path/></button><textarea><a href="/no"></textarea>': [],
    "<svg></button><textarea><a href=/stray>": ["/stray"],
    "<div><table><tr><td><svg></div><style/><a href=/cell></tr><style/><a href=/no>": [
        "/cell"
    ],
    "<math><annotation-xml encoding='text/HTML'><xmp><a href=/no></xmp></annotation-xml><xmp><a href=/m>": [
        "/m"
    ],
    "<svg><font><style/><a href=/glyph><font size=2><style/><a href=/no>": ["/glyph"],
    "<svg><<![CDATA[a href=/no>]]><<![CDATA[]]>a href=/no>": [],
    "</desc><style/><a href=/no><svg></svg>": [],
}
TEXT_CASES = {
    "": (None, ""),
    "<title></title>": ("", ""),
    "<TITLE>\n A &amp; <b> </TITLE>x<title>second</title>": (
        "A & <b>",
        "A & <b> x second",
    ),
    "<!-- <title>no</title> --><title>open": ("open", "open"),
    "<!DOCTYPE html>a<b>b</b>c<!-- x -->d<?php e ?>f": (None, "a b c d f"),
    '<style>p{}</style><script>var t="</p>"</script >seen': (None, "seen"),
    "1 < 2 <3 &lt;b&gt; &nbsp;\N{EM SPACE}&#10;x": (None, "1 < 2 <3 <b> x"),
    "&am<b>p; <img alt='not text'>": (None, "&am p;"),
    "<textarea><i>typed</i></textarea>": (None, "<i>typed</i>"),
    "<plaintext></plaintext><b>": (None, "</plaintext><b>"),
    "kept<p class='cut": (None, "kept"),
    "<p>a</p><svg><style/></svg><p>rest of page</p>": (None, "a rest of page"),
    "<svg><title/></svg><p>rest</p>": ("", "rest"),
    "<title>Page</title><svg><title>icon</svg>rest": ("Page", "Page icon rest"),
    "<svg><title a=b/>1 < 2</title><style>.a{}<!-- --></style><script>a<c>d</script>seen": (
        "1 < 2",
        "1 < 2 seen",
    ),
    "<svg><style>.a{}</svg>rest": (None, "rest"),
    "<math><ms>a<![CDATA[<b>&amp;]]]>c</ms></math><![CDATA[hidden]]>": (
        None,
        "a<b>&amp;]c",
    ),
    "<a><svg><style>.a{}</a>seen &am<![CDATA[hidden]]>": (None, "seen &am"),
    "<svg><title>a<![CDATA[</title>]]>b</title>": ("a</title>b", "a</title>b"),
    "<svg>&am<![CDATA[p;é]]>": (None, "&amp;é"),
    "<title/>raw <b>text</title>": ("raw <b>text", "raw <b>text"),
}
HTML_FRAGMENTS = [
    *"<>/=\"' \n!-?&;#",
    *(
        "<a ",
        "<A\t",
        "href",
        " href=",
        "HREF = ",
        "</a>",
        "<p",
        "<!--",
        "-->",
        "x",
        "/y",
        "../z",
        "//b.example",
        "é",
    ),
    *(
        "<title>",
        "</title>",
        "<textarea>",
        "</textarea ",
        "<style>",
        "</STYLE>",
        "&amp;",
        "&copy",
        "&#65",
        "&nbsp;",
    ),
]
FOREIGN_CONTENT_FRAGMENTS = [
    *["<svg>", "</svg>", "<math>", "</MATH>"] * 3,
    *(
        f"<{name}>"
        for name in "g foreignObject desc mi annotation-xml button div table td p li font xmp".split()
    ),
    *(
        f"</{name}>"
        for name in "g foreignobject desc mi annotation-xml button div table td p li br xmp".split()
    ),
    *(
        "<svg/>",
        "<style/>",
        "<title/>",
        "<textarea a='>'/>",
        "<![CDATA[",
        "]]>",
        "<font color>",
        "<a href=/1>",
    ),
    *(
        "<a href='/2'/>",
        "<annotation-xml encoding=text/html>",
        "<style>x</style>",
        "<title>t</title>",
        "long é " * 30,
    ),
]


def pages(spark, documents):
    return make_df(spark, [(html,) for html in documents], "html string").withColumn(
        "key", F.col("html")
    )


def test_extracts_hrefs(spark):
    actual = with_hrefs(pages(spark, [*HREF_CASES, None]), "html").select(
        "html", F.sort_array("hrefs")
    )
    assert_same_rows(actual, [*HREF_CASES.items(), (None, [])])


def test_extracts_title_and_text(spark):
    expected = [(html, *fields) for html, fields in TEXT_CASES.items()] + [
        (None, None, None)
    ]
    assert_same_rows(
        page_texts(pages(spark, [*TEXT_CASES, None]), "key", "html"), expected
    )


@pytest.mark.parametrize(
    ("pieces", "opening"),
    [
        (HTML_FRAGMENTS, "<a href="),
        (HTML_FRAGMENTS + 2 * FOREIGN_CONTENT_FRAGMENTS, "<svg>"),
    ],
)
def test_random_markup_matches_reference_tokenizer(spark, pieces, opening):
    rng = random.Random(1)
    base_url = "https://a.example/d/p?q=1"
    documents = {"".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(8000)}
    documents |= {opening + html for html in documents}
    reference = {html: Page(html) for html in documents}
    df = pages(spark, documents)
    assert_same_rows(
        page_texts(df, "key", "html"),
        [(html, page.title, page.text) for html, page in reference.items()],
    )
    links_df = with_discovered_urls(
        with_hrefs(df, "html").withColumn("url", F.lit(base_url)), "url", "html"
    )
    assert_same_rows(
        links_df.select("html", F.sort_array("hrefs"), "discovered_urls"),
        [
            (html, sorted(page.hrefs), page_links(html, base_url))
            for html, page in reference.items()
        ],
    )


def test_parses_deeply_nested_foreign_content(spark):
    tag_pairs = [
        ("<svg>", "</svg>"),
        ("<math><mi><svg>", "</svg></mi></math>"),
        ("<svg><desc><b><svg>", "</b></svg>"),
    ]
    expected = {}
    for (opening, closing), depth in itertools.product(tag_pairs, (5, 50, 3000)):
        for num_closed, fields in (
            (depth - 1, (("/one",), "rest x")),
            (depth, ((), "")),
        ):
            expected[
                f'{opening * depth}{closing * num_closed}<style/>{closing}<p>rest</p><a href="/one">x</a>'
            ] = fields
    df = pages(spark, expected)
    actual = (
        with_hrefs(df, "html")
        .join(page_texts(df, "key", "html"), "key")
        .select("html", "hrefs", "text")
    )
    assert {html: tuple(fields) for html, *fields in to_tuples(actual)} == expected


def test_large_pathological_pages_are_fully_parsed(spark):
    n = 200_000
    prefixes = [
        "<b>x</b>" * n,
        "<" * n,
        f"<p {'a=b ' * n}>",
        f"<!--{'-x' * n}-->",
        f"<script><!--{'<s' * n}</script>",
    ]
    prefixes += [
        f"<svg>{'<g/><style/>' * (n // 4)}</svg>",
        f"<svg><![CDATA[{']' * n}]]></svg>",
        "<svg>" * n + "<p>",
    ]
    df = pages(
        spark, [f"{prefix} <title>end</title><a href=/last>" for prefix in prefixes]
    )
    assert set(to_tuples(with_hrefs(df, "html").select("hrefs"))) == {(("/last",),)}
    assert set(
        to_tuples(
            page_texts(df, "key", "html").select("title", F.right("text", F.lit(3)))
        )
    ) == {("end", "end")}


def test_decodes_html_entities():
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert (
        decode_text("&notit; &notin; &copy2025 &#x80;&#x81; &#0065; &x; &#;")
        == "¬it; ∉ ©2025 €\x81 A &x; &#;"
    )
    assert decode_text(f"&#0;&#xD800;&#x110000;&#{'9' * 5000};") == replacement * 4
    assert (
        decode_attribute("&copy &copy= &copyx &copy;x\0")
        == f"© &copy= &copyx ©x{replacement}"
    )
