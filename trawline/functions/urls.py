"""URL canonicalization: WHATWG URL Standard serialization, without the fragment.

All URLs are parsed in the JVM (see `url_standard`). Python UDFs only finalize the few with an unusual authority.
"""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from trawline.functions.authorities import canonicalize_authority
from trawline.functions.url_standard import (
    AUTHORITY_MARK,
    build_draft_url,
    is_unfinished,
)
from trawline.plans.compute import evaluate_once


def _finish(drafts: pa.Array) -> pa.Array:
    encoded_drafts = drafts.dictionary_encode()
    results = []
    for draft in encoded_drafts.dictionary.to_pylist():
        prefix, authority, suffix = draft.split(AUTHORITY_MARK)
        try:
            results.append(
                (
                    prefix
                    + canonicalize_authority(authority, prefix.removesuffix("://"))
                    + suffix,
                    None,
                )
            )
        except ValueError as error:
            results.append((None, str(error)))
    return pa.array(
        results, pa.struct({"url": pa.string(), "error": pa.string()})
    ).take(encoded_drafts.indices)


_finished = F.arrow_udf(
    _finish, StructType().add("url", StringType()).add("error", StringType())
)


def finalize_draft_url(draft: Column) -> Column:
    """Canonicalize an unfinished draft into a struct of `url` and `error`. Both are null for any other draft."""
    return _finished(F.when(is_unfinished(draft), draft))


@F.arrow_udf(ArrayType(StringType()))
def finished_list(drafts: pa.Array) -> pa.Array:
    """Canonicalize an array of unfinished drafts, returning null for each invalid element."""
    return pa.ListArray.from_arrays(drafts.offsets, _finish(drafts.values).field("url"))


@cache
def draft_column(name: str) -> Column:
    """Apply `build_draft_url` to a column. Cached because the expression is large and every micro-batch reuses it."""
    return build_draft_url(F.col(name))


def with_parsed_url(df: DataFrame, source_col: str, name: str = "url") -> DataFrame:
    """Add the canonical form of `source_col` as column `name`. Invalid URLs get null, with a reason in `url_error`."""
    draft = F.col("_draft")
    error = F.when(F.col(source_col).isNull(), "no URL").when(
        draft.isNull(), "not an absolute URL"
    )
    url = F.when(is_unfinished(draft), F.col("_finished.url")).otherwise(draft)
    return (
        evaluate_once(
            evaluate_once(df, "_draft", draft_column(source_col)),
            "_finished",
            finalize_draft_url(draft),
        )
        .withColumns(
            {"url_error": error.otherwise(F.col("_finished.error")), name: url}
        )
        .drop("_draft", "_finished")
    )


def filter_valid_urls(df: DataFrame, source_col: str, name: str = "url") -> DataFrame:
    """Keep rows where `source_col` is a valid URL of any scheme, adding its canonical form as column `name`."""
    return (
        with_parsed_url(df, source_col, name)
        .where(F.col("url_error").isNull())
        .drop("url_error")
    )


def filter_web_urls(df: DataFrame, source_col: str) -> DataFrame:
    """Keep rows where `source_col` is an HTTP(S) URL, adding its canonical `url` and `host`."""
    url = F.col("url")
    return (
        filter_valid_urls(df, source_col)
        .where(is_web_url(url))
        .withColumn("host", url_host(url))
    )


def with_canonical_links(df: DataFrame, links_col: str) -> DataFrame:
    """Canonicalize and deduplicate an array column of URLs, dropping invalid elements."""
    drafts_df = evaluate_once(
        df, "_drafts", F.transform(links_col, lambda url: build_draft_url(url))
    )
    canonical_urls = F.filter("_drafts", lambda draft: ~is_unfinished(draft))
    links = F.array_compact(
        F.array_union(canonical_urls, finished_list(F.filter("_drafts", is_unfinished)))
    )
    return evaluate_once(drafts_df, links_col, links).drop("_drafts")


def is_web_url(canonical_url: Column) -> Column:
    return canonical_url.startswith("https:") | canonical_url.startswith("http:")


def url_scheme(canonical_url: Column) -> Column:
    return F.substring_index(canonical_url, ":", 1)


def url_host(canonical_url: Column) -> Column:
    """Extract the host without its port, or null if the URL has no host."""
    return F.nullif(
        F.regexp_extract(
            canonical_url, r"\A[^:]++://(?:[^/?@]*+@)?(\[[^\]]*+\]|[^/?:]*+)", 1
        ),
        F.lit(""),
    )


def request_target(canonical_url: Column) -> Column:
    """Extract the path and query, which robots.txt rules are matched against."""
    return F.regexp_extract(canonical_url, r"\A[^:]++:(?://[^/?]*+|/\.(?=//))?(.*)", 1)
