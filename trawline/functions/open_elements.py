"""The stack of open elements, used to determine whether a position in a page is in HTML or foreign SVG/MathML content.

A stack is encoded as a string with the innermost element first, such as `s/path s/svg h/button `. The prefix is the
element kind:

    h  HTML       b  HTML scope boundary, whose content cannot close outer elements (such as a table cell)
    s  SVG        m  MathML       i  integration point: a foreign element whose children are parsed as HTML

An end tag closes the nearest open element with the same name and all its descendants, unless a `b` or `i` element is
in between. Browser error recovery for misnested HTML, which only moves elements, is not implemented.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.functions.html_syntax import (
    SELF_CLOSING_TAG_END,
    CODE_ELEMENTS,
    TAG_NAME_END,
    WHITESPACE,
    TAG_NAME,
    skip_to_attribute_pattern,
)
from trawline.plans.compute import let

# Element names from the tree construction rules of the HTML Standard.
# Elements whose tags terminate unclosed foreign content:
_BREAKOUT_ELEMENTS = (
    "b|big|blockquote|body|br|center|code|dd|div|dl|dt|em|embed|h[1-6]|head|hr|i|img|li|listing|menu|meta|nobr|ol|p|"
    "pre|ruby|s|small|span|strike|strong|sub|sup|table|tt|u|ul|var|/br|/p"
)
# Void elements, and elements whose end tags do not close their descendants:
_UNTRACKED_ELEMENTS = "area base body br col embed form frame head hr html img input link meta param source track wbr"
# Elements implicitly closed by the next start tag with the same name:
_CLOSED_BY_SIBLING = "a button dd dt li option p td th tr"
_SCOPE_ELEMENTS = "applet caption marquee object table td template th"
_TABLE_ELEMENTS = "caption table tbody td tfoot th thead tr"
_SVG_INTEGRATION_POINTS = "desc foreignobject title"
_MATHML_INTEGRATION_POINTS = "mi mn mo ms mtext"

_BREAKOUT_TAG = rf"(?i)\A<(?:(?:{_BREAKOUT_ELEMENTS}){TAG_NAME_END}|font{skip_to_attribute_pattern('color|face|size')})"
_HTML_ANNOTATION = (
    rf"(?i)\A<annotation-xml{skip_to_attribute_pattern('encoding')}encoding[{WHITESPACE}]*+=[{WHITESPACE}]*+"
    rf"""(["']?+)(?:text/html|application/xhtml\+xml)\1(?:(?<=["'])|[{WHITESPACE}>])"""
)
# Match the stack prefix, up to and including an element's kind letter, when that element is in scope for its end tag.
_IN_SCOPE = r"\A(?:(?:[smi]/[^ ]++ )*+[smi]|(?:[smh]/[^ ]++ )*+[hb])\z"
_IN_TABLE_SCOPE = r"\A(?:(?!b/table |b/template )./[^ ]++ )*+[hb]\z"


def in_foreign_content(stack: Column) -> Column:
    """Return whether a start tag would open a foreign element, which has no raw text and may be self-closing."""
    return stack.startswith("s") | stack.startswith("m")


def in_foreign_element(stack: Column) -> Column:
    """Return whether the innermost element is foreign, in which case CDATA sections are parsed as text."""
    return in_foreign_content(stack) | stack.startswith("i")


def in_foreign_code(stack: Column) -> Column:
    """Return whether any open element is a foreign script or style."""
    return reduce(
        or_,
        [stack.contains(f"{kind}/{name} ") for kind in "sm" for name in CODE_ELEMENTS],
    )


def extract_tag_name(token: Column) -> Column:
    """Return the lowercase name of the token's leading tag, prefixed with `/` for an end tag, or empty if no tag."""
    return F.lower(F.regexp_extract(token, rf"(?i)\A<(/?+{TAG_NAME})", 1))


def update_stack(stack: Column, tag: Column, token: Column) -> Column:
    """Return the stack after consuming `token`, where `tag` is the result of `extract_tag_name(token)`."""

    def apply_tag(stack: Column) -> Column:
        pushed_stack = F.concat(
            _element_kind(stack, tag, token), F.lit("/"), tag, F.lit(" "), stack
        )
        return F.when(tag.startswith("/"), _close_element(stack, tag)).otherwise(
            F.coalesce(pushed_stack, stack)
        )

    html_stack = F.regexp_replace(stack, r"\A(?:[sm]/[^ ]++ )++", "")
    adjusted_stack = F.when(
        in_foreign_content(stack) & token.rlike(_BREAKOUT_TAG), html_stack
    ).otherwise(stack)
    return F.when(tag == "", stack).otherwise(let(adjusted_stack, apply_tag))


def _is_one_of(name: Column, names: str) -> Column:
    return F.contains(F.lit(f" {names} "), F.concat(F.lit(" "), name, F.lit(" ")))


def _element_kind(stack: Column, name: Column, token: Column) -> Column:
    """Return the kind of element that a start tag pushes onto the stack, or null if it pushes none."""
    in_svg = stack.startswith("s")
    in_foreign = in_foreign_content(stack)
    foreign_kind = (
        F.when(token.rlike(rf"(?i)\A<{TAG_NAME}{SELF_CLOSING_TAG_END}"), None)
        .when(
            ~in_foreign | ((name == "svg") & stack.startswith("m/annotation-xml ")),
            F.left(name, F.lit(1)),
        )
        .when(
            in_svg,
            F.when(_is_one_of(name, _SVG_INTEGRATION_POINTS), "i").otherwise("s"),
        )
        .when(
            _is_one_of(name, _MATHML_INTEGRATION_POINTS)
            | token.rlike(_HTML_ANNOTATION),
            "i",
        )
        .otherwise("m")
    )
    is_innermost = F.substring_index(stack, " ", 1).endswith(F.concat(F.lit("/"), name))
    return (
        F.when(in_foreign | name.isin("svg", "math"), foreign_kind)
        .when(
            _is_one_of(name, _UNTRACKED_ELEMENTS)
            | (is_innermost & _is_one_of(name, _CLOSED_BY_SIBLING)),
            None,
        )
        .when(_is_one_of(name, _SCOPE_ELEMENTS), "b")
        .otherwise("h")
    )


def _close_element(stack: Column, tag: Column) -> Column:
    def pop_if_in_scope(prefix: Column) -> Column:
        is_table_element = _is_one_of(F.substr(tag, F.lit(2)), _TABLE_ELEMENTS)
        is_in_scope = prefix.rlike(_IN_SCOPE) | (
            is_table_element & prefix.rlike(_IN_TABLE_SCOPE)
        )
        return F.when(
            is_in_scope, F.substr(stack, F.length(prefix) + F.length(tag) + 2)
        ).otherwise(stack)

    return let(
        F.call_function("substring_index", stack, F.concat(tag, F.lit(" ")), F.lit(1)),
        pop_if_in_scope,
    )
