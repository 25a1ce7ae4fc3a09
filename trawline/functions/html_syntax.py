"""Java regular expressions for HTML5 tokens, to be matched with the `i` and `s` flags.

All quantifiers are possessive, which keeps matching time linear and avoids stack overflows on pages of any size.
"""

WHITESPACE = r"\t\n\f\r "
TAG_NAME_END = rf"(?=[{WHITESPACE}/>])"
TAG_NAME = rf"[a-z][^{WHITESPACE}/>]*+"
_ATTRIBUTE_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{WHITESPACE}>]*+)"""
ATTRIBUTE = rf"[^{WHITESPACE}/>][^{WHITESPACE}/>=]*+(?:[{WHITESPACE}]*+=[{WHITESPACE}]*+{_ATTRIBUTE_VALUE})?+"
ATTRIBUTES = rf"(?:[{WHITESPACE}/]++|{ATTRIBUTE})*+"
REST_OF_TAG = rf"(?>>|{ATTRIBUTES}>?+)"
SELF_CLOSING_TAG_END = rf"(?:[{WHITESPACE}/]*+{ATTRIBUTE})*+[{WHITESPACE}/]++(?<=/)>"

# Raw text elements, whose content is not parsed as markup: those containing code and those containing visible text.
CODE_ELEMENTS = ("script", "style")
TEXT_ELEMENTS = ("title", "textarea", "xmp", "iframe", "noembed", "noframes")

# Inside `<!--`, a script may contain a nested script element whose end tag does not close the outer script.
_SCRIPT_END = rf"</script{TAG_NAME_END}"
_DOUBLE_ESCAPED_SCRIPT = (
    rf"<script{TAG_NAME_END}(?:(?!-->|{_SCRIPT_END}).)*+(?:{_SCRIPT_END})?+"
)
_SCRIPT_BODY = rf"(?:[^<]++|<!(?=--)(?:{_DOUBLE_ESCAPED_SCRIPT}|(?!-->|{_SCRIPT_END}).)*+|(?!{_SCRIPT_END})<)*+"

# Matches a tag, comment or declaration after its opening `<`.
PLAIN_MARKUP = (
    rf"/?+{TAG_NAME}{REST_OF_TAG}"
    r"|!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?+)"
    r"|(?:[!?]|/(?!\z))[^>]*+>?+"
)

# Matches one piece of markup. Raw text elements include their content, with visible text captured in `text` or `tail`.
MARKUP = (
    rf"<(?>script{TAG_NAME_END}{REST_OF_TAG}{_SCRIPT_BODY}"
    rf"|style{TAG_NAME_END}{REST_OF_TAG}(?:[^<]++|<(?!/style{TAG_NAME_END}))*+"
    rf"|(?<element>{'|'.join(TEXT_ELEMENTS)}){TAG_NAME_END}{REST_OF_TAG}"
    rf"(?<text>(?:[^<]++|<(?!/\k<element>{TAG_NAME_END}))*+)"
    rf"|plaintext{TAG_NAME_END}{REST_OF_TAG}(?<tail>.*+)"
    rf"|{PLAIN_MARKUP})"
)
FIRST_GROUP_AFTER_MARKUP = 4


def skip_to_attribute_pattern(names_pattern: str) -> str:
    """Build a pattern that skips from the end of a tag name to the first attribute named by `names_pattern`."""
    target_attribute = rf"(?:{names_pattern})[{WHITESPACE}/>=]"
    return rf"{TAG_NAME_END}(?:[{WHITESPACE}/]++|(?!{target_attribute}){ATTRIBUTE})*+(?={target_attribute})"
