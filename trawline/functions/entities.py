"""HTML5 entity decoding for a single string. Entity names come from Python's standard library."""

import html.entities
import re

ENTITY_PATTERN = re.compile(
    r"&(?:#0*([0-9]+);?|#[xX]0*([0-9A-Fa-f]+);?|([A-Za-z0-9]+;?))"
)
MAX_LEGACY_ENTITY_LENGTH = 6


def decode_text(text: str) -> str:
    """Decode entities in character data. Legacy names also match as a prefix: `&copy2025` becomes `©2025`."""
    return ENTITY_PATTERN.sub(_decode_text_entity, text)


def decode_attribute(value: str) -> str:
    """Decode entities in an attribute value, preserving anything that looks like a query parameter, e.g. `&copy=3`."""
    return ENTITY_PATTERN.sub(
        _decode_attribute_entity,
        value.replace("\r\n", "\n").replace("\r", "\n").replace("\0", "\ufffd"),
    )


def _decode_text_entity(entity: re.Match) -> str:
    name = entity[3]
    if not name:
        return _decode_numeric_entity(entity)
    for length in (len(name), *range(MAX_LEGACY_ENTITY_LENGTH, 1, -1)):
        if name[:length] in html.entities.html5:
            return html.entities.html5[name[:length]] + name[length:]
    return entity[0]


def _decode_attribute_entity(entity: re.Match) -> str:
    name = entity[3]
    if not name:
        return _decode_numeric_entity(entity)
    is_query_param = not name.endswith(";") and entity.string.startswith(
        "=", entity.end()
    )
    return entity[0] if is_query_param else html.entities.html5.get(name, entity[0])


def _decode_numeric_entity(entity: re.Match) -> str:
    digits = entity[1] or entity[2]
    code_point = int(digits, 10 if entity[1] else 16) if len(digits) <= 7 else 0
    if code_point == 0 or code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
        return "\ufffd"
    if 0x80 <= code_point <= 0x9F:
        return bytes([code_point]).decode("cp1252", "ignore") or chr(code_point)
    return chr(code_point)
