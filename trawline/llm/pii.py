"""Detect and redact personally identifiable information (PII) using only built-in Spark functions.

Regular expressions find candidate spans, validators such as the Luhn and mod-97 checksums confirm them, and context
words raise or lower their score. All work is row-local, so there is no shuffle and duplicate rows get equal results.

The patterns are possessive and start only where a leftmost match can start. They match the same text as their
backtracking equivalents, but in linear time and without recursion, so long runs of digits or letters cannot stall a
task or overflow its stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.llm.texts import whole_text
from trawline.plans.compute import let

MIN_SCORE = 0.5
CONTEXT_CHARS = 32
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.15
# Context words that indicate a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build|checksum|commit|invoice|isbn|order|release|serial|sku|tracking|version"
)
# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}

_SPAN_TYPE = "struct<start: int, rank: int, end: int, kind: string, score: double, first_byte: int, end_byte: int>"
_SCAN_BLOCK_SIZE = 256


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _luhn_validator(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    """Return a validator that requires `min_digits` to `max_digits` digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def is_valid(value: Column) -> Column:
        terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
        total = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.when(
            _digit_count_validator(min_digits, max_digits)(value), total % 10 == 0
        ).otherwise(False)

    return is_valid


def _iban_pattern() -> str:
    """Build a regex that tries the country's IBAN length first, then any length if that fails or is unknown."""
    by_country = [
        rf"(?<=(?:{codes})..)(?:\x20?+[A-Z0-9]){{{length - 4}}}"
        for length, codes in IBAN_COUNTRIES.items()
    ]
    any_length = r"[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[0-9]{1,3})?"
    return rf"[A-Z](?<!\p{{Alnum}}.)[A-Z][0-9]{{2}}(?:{'|'.join(by_country)}|{any_length})\b"


def _has_valid_iban_checksum(value: Column) -> Column:
    """Check ISO 7064: with the first four characters moved to the end and letters mapped to 10-35, mod 97 must be 1."""
    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    numbers = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Leftmost non-overlapping matches of `pattern` that pass the `confirm` validator get the base `score`, which a nearby
    `context` word raises. If `certain` is set, spans are reported regardless of their final score. `clue` is a cheap
    prefilter regex that lets most texts skip `pattern`; every valid match must contain a match of it.
    """

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    certain: bool = False


_CARD_WORDS = (
    "amex|card|carte|credit|cvv|debit|karte|kreditkarte|mastercard|tarjeta|visa"
)
_PHONE_WORDS = "call|cell|fax|mobile|phone|tel|telefon|teléfono|telephone|téléphone"

RECOGNIZERS = (
    Recognizer(
        kind="email",
        clue="@",
        pattern=r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=None,
        score=0.8,
        context="contact|correo|courriel|e-mail|email|mail|mailto",
        certain=True,
    ),
    Recognizer(
        kind="ip",
        clue="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=_has_valid_octets,
        score=0.6,
        context="address|client|host|ip|ipv4|server",
        certain=True,
    ),
    Recognizer(
        kind="card",
        clue="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=_luhn_validator(14, 19),
        score=0.65,
        context=_CARD_WORDS,
        certain=True,
    ),
    Recognizer(
        kind="phone",
        clue="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=_digit_count_validator(10, 15),
        score=0.65,
        context=_PHONE_WORDS,
        certain=True,
    ),
    # A card or phone number adjacent to other digits fails validation as part of the longer match. The next two
    # recognizers cover that case.
    Recognizer(
        kind="listed_card",
        clue="[0-9]",
        pattern=r"[0-9](?<!\p{Alnum}.)(?:[0-9]{14,15}|[0-9]{3}(?:[\x20-][0-9]{4}){3})(?!\p{Alnum})",
        confirm=_luhn_validator(15, 16),
        score=0.55,
        context=_CARD_WORDS,
    ),
    Recognizer(
        kind="national_phone",
        clue="[0-9]",
        pattern=r"(?:\+1\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        confirm=None,
        score=0.55,
        context=_PHONE_WORDS,
    ),
    Recognizer(
        kind="iban",
        clue="[0-9]",
        pattern=_iban_pattern(),
        confirm=_has_valid_iban_checksum,
        score=0.75,
        context="account|bank|compte|cuenta|iban|konto",
    ),
    Recognizer(
        kind="ssn",
        clue="[0-9]",
        pattern=r"[0-9](?<![\p{Alnum}-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\p{Alnum}-])",
        confirm=_matches("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        score=0.3,
        context="social security|ssn|taxpayer",
    ),
    Recognizer(
        kind="secret",
        clue="[0-9]",
        pattern=r"(?<![\w-])[\w-]{24,}+",
        confirm=_matches("^(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])"),
        score=0.3,
        context="apikey|bearer|key|password|secret|token",
    ),
)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of a non-empty integer array, using 0 as the initial value.

    Appending to an array copies it, so long arrays are scanned in blocks, each seeded with the preceding blocks' total.
    """

    def accumulate(numbers: Column, initial: Column) -> Column:
        seed = F.array(initial).cast("array<int>")
        return F.aggregate(
            numbers,
            seed,
            lambda acc, n: F.concat(acc, F.array(combine(F.element_at(acc, -1), n))),
        )

    def split_into_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(numbers, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        carries = accumulate(
            F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), combine)),
            F.lit(0),
        )
        block_scans = F.zip_with(
            blocks, F.slice(carries, 1, F.size(blocks)), accumulate
        )
        return F.flatten(
            F.transform(block_scans, lambda block: F.slice(block, 2, _SCAN_BLOCK_SIZE))
        )

    return let(let(values, split_into_blocks), scan_blocks)


def _candidate_matches(text: Column, rank: int, recognizer: Recognizer) -> Column:
    """Return the pattern's matches, each with the size of the preceding gap and a score (null if validation fails)."""

    def contains_keyword(context: Column, keywords: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})").cast("int")

    def compute_score(before: Column, after: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.right(before, F.lit(CONTEXT_CHARS)),
            F.left(after, F.lit(CONTEXT_CHARS)),
        )
        boosted = recognizer.score + CONTEXT_BONUS * contains_keyword(
            context, recognizer.context
        )
        return F.round(
            F.least(
                boosted
                - CONTEXT_PENALTY * contains_keyword(context, NEGATIVE_CONTEXT_WORDS),
                F.lit(1.0),
            ),
            2,
        )

    def build_candidate(gaps: Column, value: Column, index: Column) -> Column:
        is_valid = recognizer.confirm(value) if recognizer.confirm else F.lit(True)
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(recognizer.kind).alias("kind"),
            F.lit(recognizer.certain).alias("certain"),
            value.alias("value"),
            F.length(gaps[index]).alias("gap_chars"),
            F.octet_length(gaps[index]).alias("gap_bytes"),
            F.when(is_valid, compute_score(gaps[index], gaps[index + 1])).alias(
                "score"
            ),
        )

    def extract_candidates(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
        return F.when(
            F.size(gaps) > 1,
            F.transform(
                values, lambda value, index: build_candidate(gaps, value, index)
            ),
        )

    return let(F.split(text, recognizer.pattern), extract_candidates)


def _locate_spans(candidates: Column, min_score: float) -> Column:
    """Convert one recognizer's candidates to reportable spans. Offsets are prefix sums of gap and match lengths."""

    def compute_ends(gap_field: str, length_fn: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            F.transform(
                candidates, lambda match: match[gap_field] + length_fn(match["value"])
            ),
            lambda a, b: a + b,
        )

    def build_span(match: Column, end_pair: Column) -> Column:
        end, end_byte = end_pair[0], end_pair[1]
        start = end - F.length(match["value"])
        first_byte = end_byte - F.octet_length(match["value"])
        is_reported = match["score"].isNotNull() & (
            match["certain"] | (match["score"] >= min_score)
        )
        span = F.struct(
            start,
            match["rank"],
            end,
            match["kind"],
            match["score"],
            first_byte,
            end_byte,
        )
        return F.when(is_reported, span.cast(_SPAN_TYPE))

    end_pairs = F.zip_with(
        compute_ends("gap_chars", F.length),
        compute_ends("gap_bytes", F.octet_length),
        lambda a, b: F.array(a, b),
    )
    return F.array_compact(F.zip_with(candidates, end_pairs, build_span))


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end_byte` of the spans preceding each span, followed by the maximum over all spans."""
    return F.concat(
        F.array(F.lit(0)),
        _prefix_scan(spans["end_byte"], lambda a, b: F.greatest(a, b)),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    prefilters = sorted({recognizer.clue for recognizer in recognizers})

    def collect_candidates(prefilter_hits: Column) -> Column:
        by_kind = (
            F.when(
                prefilter_hits[prefilters.index(recognizer.clue)],
                _candidate_matches(text, rank, recognizer),
            )
            for rank, recognizer in enumerate(recognizers)
        )
        return F.array_compact(F.array(*by_kind))

    all_candidates = let(
        F.array(*[text.rlike(prefilter) for prefilter in prefilters]),
        collect_candidates,
    )
    return F.sort_array(
        F.flatten(
            F.transform(
                all_candidates, lambda candidates: _locate_spans(candidates, min_score)
            )
        )
    )


def find_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array with the `kind`, `start`, `end` and `score` of each PII span in a text; empty for a null text.

    Offsets are 0-based code points and ends are exclusive. Spans are sorted by start, then by recognizer order. Spans
    of different kinds may overlap, but one whose recognizer is not `certain` is dropped if an earlier span contains it.
    """
    certain_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.certain
    ]

    def drop_contained_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, index: span["kind"].isin(certain_kinds)
                | (span["end_byte"] > max_ends[index]),
            )

        return F.when(
            F.size(spans) > 1, let(_running_max_end(spans), filter_spans)
        ).otherwise(spans)

    spans = let(
        let(
            whole_text(text),
            lambda valid_text: _detect_spans(valid_text, recognizers, min_score),
        ),
        drop_contained_spans,
    )
    fields = "kind", "start", "end", "score"
    return F.transform(
        spans, lambda span: F.struct(*[span[name].alias(name) for name in fields])
    )


def redact(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and take the first span's kind. Null texts and texts without PII are left unchanged.
    """

    def replace_spans(data: Column, spans: Column, max_ends: Column) -> Column:
        # Slice bytes because seeking is constant time; slicing a string would count characters from the start each time.
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        def build_segment(span: Column, index: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[index], span["first_byte"]),
                F.lit("<"),
                F.upper(span["kind"]),
                F.lit(">"),
            )
            return F.when(span["first_byte"] >= max_ends[index], segment)

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(data)),
        )

    def redact_text(valid_text: Column) -> Column:
        def redact_spans(spans: Column) -> Column:
            redacted = let(
                valid_text.cast("binary"),
                lambda data: let(
                    _running_max_end(spans),
                    lambda max_ends: replace_spans(data, spans, max_ends),
                ),
            )
            return F.when(F.size(spans) > 0, redacted)

        return let(_detect_spans(valid_text, recognizers, min_score), redact_spans)

    return F.coalesce(let(whole_text(text), redact_text), text)
