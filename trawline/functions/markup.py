"""Extraction of text, titles and link targets from HTML pages.

The HTML5 token syntax is regular, so markup is matched with Spark's built-in regex functions and Python is only used
to decode entities. No DOM tree is built, so a browser's error recovery does not apply. Inline SVG and MathML, whose
tokenization depends on the open elements, are first rewritten as equivalent HTML.
"""

from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trawline.functions.entities import decode_text
from trawline.functions.foreign_content import normalize_foreign_content
from trawline.functions.html_syntax import (
    ATTRIBUTES,
    FIRST_GROUP_AFTER_MARKUP,
    MARKUP,
    TAG_NAME_END,
    WHITESPACE,
    skip_to_attribute_pattern,
)
from trawline.plans.compute import evaluate_once

_UP_TO_HREF = f"<a{skip_to_attribute_pattern('href')}"
_HREF_VALUE = (
    rf"""(?=href(?:[{WHITESPACE}]*+=[{WHITESPACE}]*+["']?+)?+"""
    rf"""((?<=")[^"]*+|(?<=')[^']*+|(?<=[={WHITESPACE}])[^{WHITESPACE}>]*+|))"""
)


def _skip_to_tag_pattern(tag_pattern: str) -> str:
    """Build a pattern that skips text and complete markup, from the previous match to the next `tag_pattern`."""
    return rf"(?is)\G(?:[^<]++|(?!{tag_pattern})(?:{MARKUP}|<))*+{tag_pattern}"


_NEXT_HREF = rf"{_skip_to_tag_pattern(_UP_TO_HREF)}{_HREF_VALUE}{ATTRIBUTES}>"
# The capture group includes the tag's closing `>` to distinguish an empty title from a missing one.
_FIRST_TITLE = rf"{_skip_to_tag_pattern(f'<title{TAG_NAME_END}')}{ATTRIBUTES}(>(?:[^<]++|<(?!/title{TAG_NAME_END}))*+)"

# Matches a run of Unicode whitespace, unless it is already a single ASCII space.
_COLLAPSIBLE_WHITESPACE = r"[\s\x85\p{Z}](?:[\s\x85\p{Z}]++|(?<! ))"


@F.arrow_udf(StringType())
def decode_entities(texts: pa.Array) -> pa.Array:
    """Decode HTML entities in character data."""
    has_ampersand = pc.match_substring(texts, "&").fill_null(False)
    decoded = [decode_text(text) for text in texts.filter(has_ampersand).to_pylist()]
    return pc.replace_with_mask(texts, has_ampersand, pa.array(decoded, texts.type))


def extract_raw_hrefs(html_col: str) -> Column:
    """Return the distinct `href` values of a page's `<a>` elements, with entities still encoded."""
    hrefs = F.regexp_extract_all(
        F.coalesce(_normalized_html_expr(html_col), F.lit("")),
        F.lit(_NEXT_HREF),
        FIRST_GROUP_AFTER_MARKUP,
    )
    return F.array_distinct(hrefs)


def with_page_text(pages: DataFrame, html_col: str) -> DataFrame:
    """Add each page's `title` (null if missing), readable `text` and `indexable_text`.

    Text is the character data outside scripts and styles, with each piece of markup replaced by a space.
    `indexable_text` skips whitespace normalization, which does not affect the tokenizer. Unused columns are pruned.
    """
    title_match = F.regexp_extract("_html", _FIRST_TITLE, FIRST_GROUP_AFTER_MARKUP)
    title = decode_entities(F.substr(F.nullif(title_match, F.lit("")), F.lit(2)))
    text = decode_entities(
        F.regexp_replace("_html", f"(?is){MARKUP}", " ${text}${tail}")
    )
    columns = {
        "title": _collapse_whitespace(title),
        "text": _collapse_whitespace(text),
        "indexable_text": text,
    }
    return (
        evaluate_once(pages, "_html", _normalized_html_expr(html_col))
        .withColumns(columns)
        .drop("_html")
    )


@cache
def _normalized_html_expr(column: str) -> Column:
    """Build the HTML normalization expression. Cached because it is large and every micro-batch reuses it."""
    return normalize_foreign_content(F.col(column))


def _collapse_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, _COLLAPSIBLE_WHITESPACE, " "))
