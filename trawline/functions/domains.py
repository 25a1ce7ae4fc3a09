"""Conversion of internationalized domain names to ASCII, following UTS 46 as applied by the URL Standard.

The mapping is derived from Unicode properties using the same rule as the standard's own table. Characters newer than
Python's Unicode database are neither case-folded nor normalized.
"""

import unicodedata
from bisect import bisect
from encodings.punycode import generate_integers

import regex

ACE_PREFIX = "xn--"
# Where UTS 46 differs from compatibility case folding: the deviation characters, capital sharp s, and the full stops.
MAPPING_EXCEPTIONS = {
    "ß": "ß",
    "ς": "ς",
    "\u200c": "\u200c",
    "\u200d": "\u200d",
    "ẞ": "ß",
    "。": ".",
    "．": ".",
    "｡": ".",
}
IGNORED_CHARS = regex.compile(
    r"(?V1)[\p{Default_Ignorable_Code_Point}--[\p{Bidi_Control}\p{Block=Tags}\p{Cn}]]"
)
DISALLOWED_CHARS = regex.compile(
    r"(?V1)[[\p{C}\p{Z}.。\u2ff0-\u2fff\u31ef\ufffc\ufffd]--[ ]]"
)
# RFC 5892: a joiner must follow a virama; a non-joiner may also appear between two joining letters.
MISPLACED_JOINER = regex.compile(
    r"(?<!\p{ccc=9})(?:\u200d|(?!(?<=[\p{jt=L}\p{jt=D}]\p{jt=T}*)\u200c\p{jt=T}*[\p{jt=R}\p{jt=D}])\u200c)"
)
# RFC 5893: map the bidi class of a label's first character to the classes allowed in the label and at its end.
_NEUTRAL_BIDI_CLASSES = {"EN", "ES", "CS", "ET", "ON", "BN", "NSM"}
_RTL_BIDI_CLASSES = {"R", "AL", "AN"}
BIDI_RULES = {
    "L": (_NEUTRAL_BIDI_CLASSES | {"L"}, {"L", "EN"}),
    "R": (_NEUTRAL_BIDI_CLASSES | _RTL_BIDI_CLASSES, _RTL_BIDI_CLASSES | {"EN"}),
    "AL": (_NEUTRAL_BIDI_CLASSES | _RTL_BIDI_CLASSES, _RTL_BIDI_CLASSES | {"EN"}),
}


def domain_to_ascii(domain: str) -> str:
    """Convert a domain to lowercase ASCII, with no length limit. Raises ValueError if it cannot be converted."""
    if domain.isascii() and ACE_PREFIX not in domain.lower():
        return domain.lower()
    labels = [_decode_label(label) for label in _apply_idna_mapping(domain).split(".")]
    has_right_to_left = not _RTL_BIDI_CLASSES.isdisjoint(
        map(unicodedata.bidirectional, "".join(labels))
    )
    for label in filter(None, labels):
        starts_with_mark = unicodedata.category(label[0]).startswith("M")
        if (
            starts_with_mark
            or MISPLACED_JOINER.search(label)
            or (has_right_to_left and not _satisfies_bidi_rule(label))
        ):
            raise ValueError("bad international domain name")
    return ".".join(
        label if label.isascii() else ACE_PREFIX + punycode(label) for label in labels
    )


def map_character(character: str) -> str:
    """Return the UTS 46 mapping of a character. Raises ValueError if it is disallowed in a domain."""
    if character.isascii() or character in MAPPING_EXCEPTIONS:
        return MAPPING_EXCEPTIONS.get(character, character.lower())
    folded = unicodedata.normalize(
        "NFKC",
        unicodedata.normalize("NFKC", IGNORED_CHARS.sub("", character)).casefold(),
    )
    if DISALLOWED_CHARS.search(folded):
        raise ValueError("bad character in host")
    return folded


def punycode(label: str) -> str:
    """Encode a label as Punycode (RFC 3492). Sorts once, whereas Python's codec rescans the label per character."""
    encoded_indices = [i for i, character in enumerate(label) if character.isascii()]
    basic = "".join(label[i] for i in encoded_indices)
    deltas = []
    prev_code_point = 0x80
    prev_position = 0
    for code_point, i in sorted(
        (ord(character), i)
        for i, character in enumerate(label)
        if not character.isascii()
    ):
        position = bisect(encoded_indices, i)
        deltas.append(
            (code_point - prev_code_point) * (len(encoded_indices) + 1)
            + position
            - prev_position
        )
        encoded_indices.insert(position, i)
        prev_code_point = code_point
        prev_position = position + 1
    return (basic and f"{basic}-") + generate_integers(len(basic), deltas).decode()


def _apply_idna_mapping(text: str) -> str:
    return unicodedata.normalize("NFC", "".join(map(map_character, text)))


def _decode_label(label: str) -> str:
    if not label.startswith(ACE_PREFIX):
        return label
    decoded = label.removeprefix(ACE_PREFIX).encode("ascii").decode("punycode")
    is_canonical = (
        _apply_idna_mapping(decoded) == decoded
        and ACE_PREFIX + punycode(decoded) == label
    )
    if decoded.isascii() or decoded.startswith(ACE_PREFIX) or not is_canonical:
        raise ValueError("bad international domain name")
    return decoded


def _satisfies_bidi_rule(label: str) -> bool:
    bidi_classes = [
        bidi_class or "L" for bidi_class in map(unicodedata.bidirectional, label)
    ]
    allowed, allowed_at_end = BIDI_RULES.get(bidi_classes[0], (set(), set()))
    last_class = next(
        (bidi_class for bidi_class in reversed(bidi_classes) if bidi_class != "NSM"),
        None,
    )
    return (
        allowed.issuperset(bidi_classes)
        and last_class in allowed_at_end
        and not {"EN", "AN"}.issubset(bidi_classes)
    )
