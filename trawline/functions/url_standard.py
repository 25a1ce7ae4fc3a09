"""WHATWG URL Standard parsing for all schemes, using built-in Spark functions. Fragments are always dropped.

Parsing produces a *draft* URL. If the authority is a plain domain and port, the draft is already canonical. Any other
authority is left unchanged between two markers, for the `urls` module to validate and canonicalize.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.plans.compute import let

# Parsing strips all tabs and newlines first, so they are safe to use as markers.
AUTHORITY_MARK, _UNSAFE_MARK = "\n", "\t"

# Web URLs that are already canonical: a plain lowercase domain, no default port, no dot segments and no
# characters that need percent-encoding.
_CANONICAL_URL = (
    r"\Ahttps?://(?:(?!xn--)[a-z0-9_-]++\.)*+(?!xn--)[a-z][a-z0-9_-]*+"
    r"(?::[1-9][0-9]{3})?"
    r"(?:/(?!\.|%2[eE])[a-z0-9A-Z_.%~!$&'()*+,;=:@-]*+)++"
    r"(?:\?[a-z0-9A-Z=&_.%~!$()*+,;:@/?-]*+)?\z"
)
_CANONICAL_OPAQUE_URL = r"""\A(?:mailto|tel|javascript):(?!/)[!-~&&[^"<>]]*+\z"""
_IGNORED = r"(?s)\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z|[\t\n\r]|#.*+"

_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_SPECIAL_SCHEME = r"\A(?i:https?|wss?|ftp|file):"
_OPAQUE_URL_PREFIX = f"{_SCHEME}(?!/)"
# A Windows drive letter, which acts as the path root in a `file:` URL.
_DRIVE_LETTER = "[A-Za-z][:|](?![^/?])"
_URL_ROOT = rf"(?:\Afile://[^/]*+/{_DRIVE_LETTER}|{_SCHEME}(?://[^/?]*+)?+)"
_URL_COMPONENTS = f"(?s)({_SCHEME})(//[^/?]*+|)([^?]*+)(.*+)"

# (pattern, replacement) rules. For special schemes, backslashes become slashes and missing slashes are inserted.
_BACKSLASH_RULE = rf"({_SPECIAL_SCHEME}|\G(?!\A))([^?\\]*+)\\", "$1$2/"
_SLASH_BEFORE_DRIVE_RULE = rf"\Afile:(?={_DRIVE_LETTER})", "$0/"
_SLASHES_BEFORE_HOST_RULE = r"(?i)\A(https?|wss?|ftp):/*+", "$1://"
_EMPTY_FILE_HOST_RULE = rf"\A(?i:file):(?://(?={_DRIVE_LETTER})|(?!//)/?)", "file:///"
_SLASH_AFTER_HOST_RULE = f"{_SPECIAL_SCHEME}//[^/?]*+(?!/)", "$0/"

_SIMPLE_ORIGIN = r"\A(?:https?|ftp)://(?:[a-z0-9_-]++\.)*+[a-z][a-z0-9_-]*+(?::(?:[1-5][0-9]{4}|[1-9][0-9]{0,3}))?\z"
_DEFAULT_PORT = (
    r"\A(?=http:.*:80\z|https:.*:443\z|ftp:.*:21\z)([^:]++:[^:]++):[0-9]++\z"
)
_DOT = "(?:\\.|%2[eE])"
# Percent-encode set for each component: everything outside printable ASCII, plus the listed characters.
_PATH_UNSAFE = r"""[^!-~]++|["<>^`{}]"""
_OPAQUE_PATH_UNSAFE = r"[^ -~]++| \z"
_QUERY_UNSAFE = r"""[^!-~]++|["<>]"""
_PUNYCODE_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"


def build_draft_url(text: Column, base: Column | None = None) -> Column:
    """Parse a URL, or a reference relative to `base`, into a draft URL. Returns null if there is no scheme.

    `base` must be a draft URL with its markers removed.
    """
    without_fragment, trimmed = F.substring_index(text, "#", 1), F.regexp_replace(
        text, _IGNORED, ""
    )
    is_fragment = text.rlike(r"\A[\x00-\x20]*+#")
    absolute_url = (
        trimmed
        if base is None
        else let(
            trimmed, lambda reference: _resolve_reference(reference, base, is_fragment)
        )
    )
    return F.when(
        without_fragment.rlike(f"{_CANONICAL_URL}|{_CANONICAL_OPAQUE_URL}"),
        without_fragment,
    ).otherwise(let(absolute_url, _normalize_url))


def is_unfinished(draft: Column) -> Column:
    return draft.contains(AUTHORITY_MARK)


def _apply_rewrite_rules(text: Column, *rules: tuple[str, str]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)


def _resolve_reference(reference: Column, base: Column, is_fragment: Column) -> Column:
    """Resolve a reference by prepending its missing components from `base`. It may repeat the base's special scheme."""

    def merge_with_base(prefixed_ref: Column) -> Column:
        base_prefix = (
            F.when(prefixed_ref.rlike(rf"{_SCHEME}\z"), base)
            .when(prefixed_ref.rlike(rf"{_SCHEME}\?"), F.substring_index(base, "?", 1))
            .when(prefixed_ref.rlike(f"{_SCHEME}//"), scheme)
            .when(
                prefixed_ref.rlike(rf"\Afile:/{_DRIVE_LETTER}"),
                F.substring_index(base, "/", 3),
            )
            .when(
                prefixed_ref.rlike(f"{_SCHEME}/"), F.regexp_extract(base, _URL_ROOT, 0)
            )
            .otherwise(
                F.concat(
                    F.regexp_extract(base, f"{_URL_ROOT}(?:[^?]*(?=/))?", 0), F.lit("/")
                )
            )
        )
        return F.concat(base_prefix, F.regexp_replace(prefixed_ref, _SCHEME, ""))

    scheme = F.regexp_extract(base, _SCHEME, 0)
    repeated_scheme = rf"({_SPECIAL_SCHEME})(?i:\1)"
    with_scheme = F.concat(scheme, reference)
    return (
        F.when(
            reference.rlike(_SCHEME) & ~with_scheme.rlike(repeated_scheme), reference
        )
        .when(base.rlike(_OPAQUE_URL_PREFIX), F.when(is_fragment, base))
        .otherwise(
            let(
                _apply_rewrite_rules(
                    with_scheme,
                    (repeated_scheme, "$1"),
                    _BACKSLASH_RULE,
                    _SLASH_BEFORE_DRIVE_RULE,
                ),
                merge_with_base,
            )
        )
    )


def _normalize_url(url: Column) -> Column:
    rewritten_url = _apply_rewrite_rules(
        url,
        _BACKSLASH_RULE,
        _SLASHES_BEFORE_HOST_RULE,
        _EMPTY_FILE_HOST_RULE,
        _SLASH_AFTER_HOST_RULE,
    )
    return F.when(url.rlike(_CANONICAL_URL), url).when(
        url.rlike(_SCHEME), let(rewritten_url, _serialise_url)
    )


def _serialise_url(url: Column) -> Column:
    scheme, authority, path, query = (
        F.regexp_extract(url, _URL_COMPONENTS, group) for group in (1, 2, 3, 4)
    )
    simple_origin = let(
        F.regexp_replace(F.lower(F.concat(scheme, authority)), _DEFAULT_PORT, "$1"),
        _simple_origin_or_null,
    )
    marked_authority = F.regexp_replace(
        authority, "(?s)//(.*)", f"//{AUTHORITY_MARK}$1{AUTHORITY_MARK}"
    )

    is_file = url.rlike(r"(?i)\Afile:")
    normalized_path = let(
        path, lambda raw_path: _remove_dot_segments(raw_path, is_file)
    )
    normalized_path = F.regexp_replace(
        normalized_path,
        r"\A(/[A-Za-z])\|(?![^/])",
        F.when(is_file, "$1:").otherwise("$0"),
    )
    # Prepend "/." so that a path starting with "//" is not parsed as an authority.
    normalized_path = F.regexp_replace(
        normalized_path, r"\A//", F.when(authority == "", "/.//").otherwise("//")
    )
    path = F.when(
        url.rlike(_OPAQUE_URL_PREFIX), _mark_unsafe_chars(path, _OPAQUE_PATH_UNSAFE)
    ).otherwise(_mark_unsafe_chars(normalized_path, _PATH_UNSAFE))

    query = _mark_unsafe_chars(
        F.replace(
            query, F.lit("'"), F.when(url.rlike(_SPECIAL_SCHEME), "%27").otherwise("'")
        ),
        _QUERY_UNSAFE,
    )
    return F.concat(
        F.coalesce(simple_origin, F.concat(F.lower(scheme), marked_authority)),
        _percent_encode_marked(F.concat(path, query)),
    )


def _simple_origin_or_null(origin: Column) -> Column:
    punycode_labels = F.regexp_extract_all(origin, F.lit(r"(?<=[./])xn--([^.:]*+)"), 1)
    return F.when(
        origin.rlike(_SIMPLE_ORIGIN)
        & F.forall(punycode_labels, _is_single_latin_letter_punycode),
        origin,
    )


def _is_single_latin_letter_punycode(label: Column) -> Column:
    """Return whether a Punycode (RFC 3492) label inserts exactly one letter in U+00DF..U+00FF, which makes it valid.

    The delta after the last hyphen counts the insertion positions the decoder skips, for each code point from 128 up.
    """
    digits = [
        F.position(F.substr(label, F.lit(offset), F.lit(1)), F.lit(_PUNYCODE_DIGITS))
        - 1
        for offset in (-3, -2, -1)
    ]
    code_point = 128 + F.floor(
        (digits[0] + 35 * digits[1] + 35 * 35 * digits[2]) / (F.length(label) - 3)
    )
    has_single_delta = label.rlike(r"\A(?!xn--).+-[b-z0-9]{2}[a-z]\z")
    return F.when(
        has_single_delta,
        (code_point >= ord("ß")) & (code_point <= ord("ÿ")) & (code_point != ord("÷")),
    ).otherwise(False)


def _remove_dot_segments(path: Column, is_file: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        should_pop = segment.rlike(rf"\A/{_DOT}{_DOT}\z") & ~(
            acc.rlike(rf"\A/{_DRIVE_LETTER}\z") & is_file
        )
        return (
            F.when(~segment.rlike(rf"\A/{_DOT}{{1,2}}\z"), F.concat(acc, segment))
            .when(should_pop, F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(acc)
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(path, rf"/{_DOT}{{1,2}}\z", "$0/"), F.lit("/[^/]*+"), 0
    )
    return F.when(
        path.rlike(f"/{_DOT}"), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def _mark_unsafe_chars(text: Column, unsafe_pattern: str) -> Column:
    return F.regexp_replace(text, unsafe_pattern, f"{_UNSAFE_MARK}$0{_UNSAFE_MARK}")


def _percent_encode_marked(marked_text: Column) -> Column:
    def encode_chunk(chunk: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, chunk).otherwise(
            F.regexp_replace(F.hex(chunk), "..", "%$0")
        )

    return F.array_join(
        F.transform(F.split(marked_text, _UNSAFE_MARK), encode_chunk), ""
    )
