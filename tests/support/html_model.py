"""Character-by-character HTML5 tokenizer. Python's `html.parser` deviates from the spec in version-dependent ways."""

import html.entities
import string
from typing import NamedTuple

import regex

WHITESPACE = "\t\n\f\r "
HIDDEN_ELEMENTS = ("script", "style")
TEXT_ONLY_ELEMENTS = (
    *HIDDEN_ELEMENTS,
    "title",
    "textarea",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
)
MARKUP_START = regex.compile(r"(?s)<(?:[a-zA-Z?]|/.|!(?!\[CDATA\[))")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Element names from the tree construction rules of the HTML Standard.
BREAKOUT_ELEMENTS = (
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu meta "
    "nobr ol p pre ruby s small span strong strike sub sup table tt u ul var"
).split()
UNTRACKED_ELEMENTS = "area base br col embed frame hr img input link meta param source track wbr html head body form".split()
SCOPE_ELEMENTS = "applet caption table td th marquee object template".split()
TABLE_ELEMENTS = "caption table tbody td tfoot th thead tr".split()
HTML_INTEGRATION_POINTS = {
    "svg": ("foreignobject", "desc", "title"),
    "math": ("mi", "mo", "mn", "ms", "mtext"),
}


def decode(text, in_attribute=False):
    decoded, *chunks = text.split("&")
    for chunk in chunks:
        name = next(
            (chunk[:n] for n in range(33, 1, -1) if chunk[:n] in html.entities.html5),
            None,
        )
        next_char = chunk[len(name or "") :][:1]
        is_ambiguous = (
            name
            and not name.endswith(";")
            and next_char
            and next_char in f"={string.ascii_letters}0123456789"
        )
        decoded += (
            f"&{chunk}" if in_attribute and is_ambiguous else html.unescape(f"&{chunk}")
        )
    return decoded


def collapse_whitespace(text):
    return regex.sub(r"\p{White_Space}+", " ", text).strip(" ")


class Element(NamedTuple):
    name: str
    space: str = "html"
    holds_html: bool = True


class OpenElementStack(list):
    """Stack of open elements per the spec's foreign content rules. HTML elements are closed, never reopened or moved."""

    def start(self, name, attributes, is_self_closing):
        """Process a start tag and return whether the element is in the HTML namespace."""
        if name in BREAKOUT_ELEMENTS or (
            name == "font" and attributes.keys() & {"color", "face", "size"}
        ):
            self._leave_foreign_content()
        if self[-1].holds_html or (
            name == "svg" and self[-1][:2] == ("annotation-xml", "math")
        ):
            namespace = name if name in HTML_INTEGRATION_POINTS else "html"
        else:
            namespace = self[-1].space
        if namespace == "html":
            if (
                name == self[-1].name
                and name in "a button dd dt li option p td th tr".split()
            ):
                self.pop()
            self.extend([Element(name)] * (name not in UNTRACKED_ELEMENTS))
        elif not is_self_closing:
            has_html_encoding = attributes.get("encoding", "").lower() in (
                "text/html",
                "application/xhtml+xml",
            )
            is_html_annotation = has_html_encoding and (name, namespace) == (
                "annotation-xml",
                "math",
            )
            self.append(
                Element(
                    name,
                    namespace,
                    is_html_annotation or name in HTML_INTEGRATION_POINTS[namespace],
                )
            )
        return namespace == "html"

    def end(self, name):
        if name in ("br", "p"):
            self._leave_foreign_content()
        depth = len(self) - 1
        while self[depth].space != "html" and self[depth].name != name:
            depth -= 1
        if self[depth].space == "html":
            depth = len(self) - 1
            while (
                depth
                and self[depth] != Element(name)
                and not self._bars(self[depth], name)
            ):
                depth -= 1
            if not depth or self[depth] != Element(name):
                return
        del self[depth:]

    def hide_text(self):
        return any(
            element.name in HIDDEN_ELEMENTS and element.space != "html"
            for element in self
        )

    def _leave_foreign_content(self):
        while not self[-1].holds_html:
            self.pop()

    @staticmethod
    def _bars(element, name):
        if element.space != "html":
            return element.name == name or (
                element.holds_html and name not in TABLE_ELEMENTS
            )
        return element.name in (
            ("table", "template") if name in TABLE_ELEMENTS else SCOPE_ELEMENTS
        )


class Page:
    """Parse a page into its `hrefs`, `title` and `text`. Scripts that write nested script tags are not supported."""

    def __init__(self, source):
        self._source, self._at = source or "", 0
        self._lower = self._source.translate(ASCII_LOWERCASE_TABLE)
        self.hrefs = set()
        self.title = None
        self._open = OpenElementStack([Element("html")])
        chunks = []
        while self._peek():
            chunk = self._markup() if self._is("<") else decode(self._take_until("<"))
            chunks.append(" " if self._open.hide_text() else chunk)
        self.text = collapse_whitespace("".join(chunks))

    def _peek(self, offset=0):
        return self._source[self._at + offset : self._at + offset + 1]

    def _is(self, characters, offset=0):
        return bool(self._peek(offset)) and self._peek(offset) in characters

    def _take_until(self, delimiters):
        start = self._at
        while self._peek() and not self._is(delimiters):
            self._at += 1
        return self._source[start : self._at]

    def _skip(self, characters):
        start = self._at
        while self._is(characters):
            self._at += 1
        return self._source[start : self._at]

    def _find(self, *terminators):
        """Return the span of the earliest match among the (text, search offset) pairs, or the end of input if none."""
        spans = [
            (pos, pos + len(text))
            for text, offset in terminators
            if (pos := self._lower.find(text, self._at + offset)) >= 0
        ]
        return min(spans, default=(len(self._source), len(self._source)))

    def _markup(self):
        """Consume the markup starting at `<` and return the text it contributes to the page."""
        is_end_tag = self._is("/", 1)
        if self._is(string.ascii_letters, 1 + is_end_tag):
            self._at += 1 + is_end_tag
            return self._tag(is_end_tag)
        if (
            self._source.startswith("<![CDATA[", self._at)
            and self._open[-1].space != "html"
        ):
            start, (end, self._at) = self._at + 9, self._find(("]]>", 9))
            return self._source[start:end]
        if self._source.startswith("<!--", self._at):
            self._at = self._find(("-->", 2), ("--!>", 4))[1]
        elif self._is("!?", 1) or (is_end_tag and self._peek(2)):
            self._at = self._find((">", 0))[1]
        else:
            self._at += 1
            return "<"
        return " "

    def _tag(self, is_end_tag):
        name = self._take_until(f"{WHITESPACE}/>").translate(ASCII_LOWERCASE_TABLE)
        attributes = {}
        separator = self._skip(f"{WHITESPACE}/")
        while self._peek() and not self._is(">"):
            attributes.setdefault(*self._attribute())
            separator = self._skip(f"{WHITESPACE}/")
        is_terminated, self._at = self._is(">"), self._at + 1
        if is_end_tag:
            self._open.end(name)
        if is_end_tag or not is_terminated:
            return " "
        if name == "a" and "href" in attributes:
            self.hrefs.add(
                decode(
                    attributes["href"].replace("\r\n", "\n").replace("\r", "\n"),
                    in_attribute=True,
                )
            )
        is_html = self._open.start(name, attributes, separator.endswith("/"))
        is_page_title = (
            name == "title" and self.title is None and not self._open.hide_text()
        )
        if is_page_title and not is_html:
            text = ""
            while self._peek() and not MARKUP_START.match(self._source, pos=self._at):
                text += (
                    self._markup() if self._is("<") else decode(self._take_until("<"))
                )
            self.title = "" if separator.endswith("/") else collapse_whitespace(text)
            return f" {text}"
        if name not in TEXT_ONLY_ELEMENTS or not is_html:
            return " "
        start, self._at = (
            self._at,
            self._find(
                *[(f"</{name}{delimiter}", 0) for delimiter in f"{WHITESPACE}/>"]
            )[0],
        )
        content = decode(self._source[start : self._at])
        if is_page_title:
            self.title = collapse_whitespace(content)
        return " " if name in HIDDEN_ELEMENTS else f" {content}"

    def _attribute(self):
        first_char, self._at = self._peek(), self._at + 1
        name = (first_char + self._take_until(f"{WHITESPACE}/>=")).translate(
            ASCII_LOWERCASE_TABLE
        )
        self._skip(WHITESPACE)
        if not self._is("="):
            return name, ""
        self._at += 1
        self._skip(WHITESPACE)
        if not self._is("\"'"):
            return name, self._take_until(f"{WHITESPACE}>")
        quote, self._at = self._peek(), self._at + 1
        value, self._at = self._take_until(quote), self._at + 1
        return name, value
