"""Rewriting of inline SVG and MathML as equivalent HTML.

Foreign content has no raw text elements, allows self-closing tags and treats CDATA as text. Token boundaries therefore
depend on the open elements, so the page is parsed token by token with a stack of open elements of unlimited depth.
Each step matches only a short window of the page, and doubles the window if the token may extend past it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.functions.html_syntax import (
    ATTRIBUTES,
    SELF_CLOSING_TAG_END,
    CODE_ELEMENTS,
    MARKUP,
    TAG_NAME_END,
    PLAIN_MARKUP,
    REST_OF_TAG,
    WHITESPACE,
    TEXT_ELEMENTS,
)
from trawline.functions.open_elements import (
    update_stack,
    in_foreign_code,
    in_foreign_content,
    in_foreign_element,
    extract_tag_name,
)
from trawline.plans.compute import let

INITIAL_WINDOW_BYTES = 256
# Maximum distance that any pattern looks past the end of its token.
LOOKAHEAD_BYTES = 16
# Output is built in chunks of this many steps and concatenated once, to avoid copying all of it at every step.
STEPS_PER_CHUNK = 128

_PARSER_STATE_SCHEMA = "struct<at int, window int, stack string, written string>"
_RAW_TEXT_ELEMENTS = (*CODE_ELEMENTS, *TEXT_ELEMENTS, "plaintext")
_CDATA_SECTION = r"(?-i:<!\[CDATA\[)((?:[^\]]++|\](?!\]>))*+)(?:\]\]>)?+"
_TEXT = r"(?:[^<]++|<(?![a-z!?]|/.))*+"
_TITLE_WITH_CDATA = rf"<title{TAG_NAME_END}{REST_OF_TAG}(?:{_TEXT}{_CDATA_SECTION})*+"

# A raw text element parses the same in HTML and foreign content if it isn't self-closing and has no `<` in its body.
_UNCLOSED_QUOTE = rf"""=[{WHITESPACE}]*+(?:"[^"<>]*+|'[^'<>]*+)>"""
_PLAIN_CONTENT = rf"(?:(?!{_UNCLOSED_QUOTE})[^<>])*+(?<!/)>[^<]*+</\1{TAG_NAME_END}"
_AMBIGUOUS_MARKUP = rf"!\[CDATA\[|plaintext|({'|'.join(_RAW_TEXT_ELEMENTS)}){TAG_NAME_END}(?!{_PLAIN_CONTENT})"
_AMBIGUOUS_AFTER_FOREIGN_ROOT = (
    rf"(?i)\A(?:[^<]++|<(?!svg|math))*+<(?:[^<]++|<(?!{_AMBIGUOUS_MARKUP}))*+<"
)


def normalize_foreign_content(page: Column) -> Column:
    """Rewrite a page so that it tokenizes correctly as HTML. Pages that already do are returned unchanged."""
    rewritten = let(F.make_valid_utf8(page).cast("binary"), _rewrite_page)
    return F.when(page.rlike(_AMBIGUOUS_AFTER_FOREIGN_ROOT), rewritten).otherwise(page)


def _make_parser_state(
    position: Column, window_size: Column, stack: Column, output: Column
) -> Column:
    return F.struct(
        position.alias("at"),
        window_size.alias("window"),
        stack.alias("stack"),
        output.alias("written"),
    )


def _rewrite_page(page: Column) -> Column:
    """Rewrite a page given as binary. Unlike character offsets, byte offsets allow constant-time random access."""
    page_size = F.octet_length(page)
    initial_window_size = F.lit(INITIAL_WINDOW_BYTES)

    def parse_step(state: Column, _: Column) -> Column:
        position, window_size, stack, output = (
            state[name] for name in ("at", "window", "stack", "written")
        )

        def consume_token(token: Column) -> Column:
            def advance(tag: Column, new_stack: Column) -> Column:
                new_output = F.concat(
                    output, _rewrite_token(token, tag, stack, new_stack)
                )
                return _make_parser_state(
                    position + F.octet_length(token),
                    initial_window_size,
                    new_stack,
                    new_output,
                )

            may_be_truncated = (
                F.octet_length(token) > window_size - LOOKAHEAD_BYTES
            ) & (window_size <= page_size - position)
            next_state = let(
                extract_tag_name(token),
                lambda tag: let(
                    update_stack(stack, tag, token),
                    lambda new_stack: advance(tag, new_stack),
                ),
            )
            return F.when(
                may_be_truncated,
                _make_parser_state(position, 2 * window_size, stack, output),
            ).otherwise(next_state)

        window_text = F.substr(page, position, window_size).cast("string")
        return F.when(position > page_size, state).otherwise(
            let(_next_token(window_text, stack), consume_token)
        )

    def parse_chunk(chunk_states: Column, _: Column) -> Column:
        prev_state = F.element_at(chunk_states, -1)
        start_state = _make_parser_state(
            prev_state["at"], prev_state["window"], prev_state["stack"], F.lit("")
        )
        return F.array_append(
            chunk_states,
            F.aggregate(
                F.sequence(F.lit(1), F.lit(STEPS_PER_CHUNK)), start_state, parse_step
            ),
        )

    max_tokens = (
        page_size - F.octet_length(F.replace(page.cast("string"), F.lit("<"))) + 1
    )
    max_resizes = page_size / (INITIAL_WINDOW_BYTES - LOOKAHEAD_BYTES)
    chunk_indices = F.sequence(
        F.lit(0), ((max_tokens + max_resizes) / STEPS_PER_CHUNK).cast("int")
    )
    initial_state = _make_parser_state(
        F.lit(1), initial_window_size, F.lit(""), F.lit("")
    )
    return F.array_join(
        F.aggregate(
            chunk_indices,
            F.array(initial_state).cast(f"array<{_PARSER_STATE_SCHEMA}>"),
            parse_chunk,
        )["written"],
        "",
    )


def _next_token(window_text: Column, stack: Column) -> Column:
    """Extract the next token: one piece of markup and the text that follows it."""

    def extract_token(markup_pattern: str) -> Column:
        return F.regexp_extract(
            window_text, rf"(?is)\A(?:{markup_pattern})?+{_TEXT}", 0
        )

    return (
        F.when(
            in_foreign_content(stack),
            extract_token(f"{_CDATA_SECTION}|{_TITLE_WITH_CDATA}|<(?>{PLAIN_MARKUP})"),
        )
        .when(in_foreign_element(stack), extract_token(f"{_CDATA_SECTION}|{MARKUP}"))
        .otherwise(extract_token(MARKUP))
    )


def _rewrite_token(
    token: Column, tag: Column, stack_before: Column, stack_after: Column
) -> Column:
    """Rewrite a token as HTML. Foreign code keeps only anchors, and a foreign title ends at the next tag or comment."""
    markup, text = (
        F.regexp_extract(token, rf"(?is)\A(<(?>{PLAIN_MARKUP}))(.*+)", group)
        for group in (1, 2)
    )
    segments = F.regexp_extract_all(
        text, F.lit(rf"(?is)(?:{_CDATA_SECTION})?+{_TEXT}"), 0
    )
    title = F.concat(markup, F.array_join(F.transform(segments, _cdata_to_text), ""))
    closed_title = F.regexp_replace(
        title,
        rf"(?is)\A<title(?:{SELF_CLOSING_TAG_END}|{ATTRIBUTES}>(.*+))",
        "<title>$1</title>",
    )
    unknown_element = F.concat(F.lit("<x"), F.substr(token, F.lit(2)))
    return (
        F.when(
            in_foreign_code(stack_after), F.when(tag == "a", markup).otherwise("<!>")
        )
        .when((tag == "") & in_foreign_element(stack_before), _cdata_to_text(token))
        .when(~in_foreign_content(stack_before) | ~tag.isin(*_RAW_TEXT_ELEMENTS), token)
        .when(tag == "title", closed_title)
        .otherwise(unknown_element)
    )


def _cdata_to_text(token: Column) -> Column:
    """Convert a leading CDATA section to text, escaped so that it cannot combine with a preceding `<` or entity."""

    def escape_first_char(text: Column) -> Column:
        with_numeric_entity = F.concat(
            F.lit("&#"),
            F.ascii(text).cast("string"),
            F.lit(";"),
            F.substr(text, F.lit(2)),
        )
        return F.when(text.rlike(r"\A[0-9A-Za-z#;!?/]"), with_numeric_entity).otherwise(
            text
        )

    cdata, trailing_text = (
        F.regexp_extract(token, rf"(?s)\A{_CDATA_SECTION}(.*+)", group)
        for group in (1, 2)
    )
    escaped = F.replace(
        F.replace(cdata, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")
    )
    return F.when(
        token.startswith("<![CDATA["),
        let(F.concat(escaped, trailing_text), escape_first_char),
    ).otherwise(token)
