"""Link extraction and resolution. Links stay in array columns, so this needs no shuffle and works on streams."""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from trawline.functions.entities import decode_attribute
from trawline.functions.markup import extract_raw_hrefs
from trawline.functions.url_standard import (
    AUTHORITY_MARK,
    build_draft_url,
    is_unfinished,
)
from trawline.functions.urls import draft_column, finalize_draft_url, finished_list
from trawline.plans.compute import evaluate_once, let


@F.arrow_udf(ArrayType(StringType()))
def _decode_hrefs(pages: pa.Array) -> pa.Array:
    return pa.array(
        [list(map(decode_attribute, hrefs)) for hrefs in pages.to_pylist()],
        pa.list_(pa.string()),
    )


def _needs_entity_decoding(raw: Column) -> Column:
    """Check whether an href needs the decoding UDF. In an attribute, a name followed by `=` is never an entity."""
    return raw.rlike(r"[\x00\r]|&(?!amp;|[A-Za-z0-9]*+=)")


def _decode_ampersands(raw: Column) -> Column:
    return F.replace(raw, F.lit("&amp;"), F.lit("&"))


def with_hrefs(pages: DataFrame, html_col: str, output_col: str = "hrefs") -> DataFrame:
    """Add `output_col` with the distinct decoded `href` values of each page's anchors, neither trimmed nor resolved."""
    simple_hrefs = F.transform(
        F.filter("_raw", lambda raw: ~_needs_entity_decoding(raw)), _decode_ampersands
    )
    hrefs = F.array_union(
        simple_hrefs, _decode_hrefs(F.filter("_raw", _needs_entity_decoding))
    )
    return evaluate_once(
        evaluate_once(pages, "_raw", extract_raw_hrefs(html_col)), output_col, hrefs
    ).drop("_raw")


@cache
def _build_draft_links(hrefs: str) -> Column:
    """Pair each `href` with its draft `target` URL. Cached because every crawl batch reuses this expression."""

    def resolve_against(base: Column) -> Column:
        return F.transform(
            hrefs,
            lambda href: F.struct(
                href.alias("href"), build_draft_url(href, base).alias("target")
            ),
        )

    return let(F.replace("_base", F.lit(AUTHORITY_MARK)), resolve_against)


def with_resolved_links(pages: DataFrame, url_col: str, hrefs: str) -> DataFrame:
    """Add `links`, the (href, target) pairs for the `hrefs` that resolve against a valid base URL in `url_col`."""
    drafts_df = evaluate_once(
        evaluate_once(pages, "_base", draft_column(url_col)),
        "_drafts",
        _build_draft_links(hrefs),
    )
    fast_path_links = F.filter("_drafts", lambda link: ~is_unfinished(link["target"]))
    unfinished_links = F.filter("_drafts", lambda link: is_unfinished(link["target"]))
    fallback_links = F.arrays_zip(
        unfinished_links["href"].alias("href"),
        finished_list(unfinished_links["target"]).alias("target"),
    )
    has_valid_base = (
        F.col("_base").isNotNull()
        & finalize_draft_url(F.col("_base"))["error"].isNull()
    )
    links = F.when(
        has_valid_base,
        F.concat(
            fast_path_links,
            F.filter(fallback_links, lambda link: link["target"].isNotNull()),
        ),
    )
    return evaluate_once(drafts_df, "links", links.otherwise(F.array())).drop(
        "_base", "_drafts"
    )


def with_links(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Add `links`, an array of the distinct (href, target) pairs that resolve against each page's URL.

    `<base>` elements are ignored, and a page whose own URL is invalid has no links.
    """
    return with_resolved_links(
        with_hrefs(pages, html_col, "_hrefs"), url_col, "_hrefs"
    ).drop("_hrefs")


def with_discovered_urls(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """Add `discovered_urls`, each page's distinct canonical link targets of any scheme, sorted in byte order."""
    targets = F.sort_array(F.array_distinct("links.target"))
    return (
        with_links(pages, url_col, html_col)
        .withColumn("discovered_urls", targets)
        .drop("links")
    )
