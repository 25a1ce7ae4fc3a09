"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import data_dir, make_docs_df, read_table_rows
from tests.support.rows import assert_same_rows, to_tuples
from trawline.llm import pii, queries

CARD = "4111 1111 1111 1111"
OTHER_CARD = "5500005555555559"
TEXT_FRAGMENTS = [
    *"a1 .-+@()_é🌱\n",
    "0",
    "255",
    "256",
    "007",
    "1.2.3.4",
    "x@y.z",
    "+1 555 010 9999",
    CARD,
    OTHER_CARD,
    "99999",
]


def digits(text):
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: all(int(octet) <= 255 for octet in ip.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda card: 14 <= len(digits(card)) <= 19 and passes_luhn(card),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 10 <= len(digits(phone)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, texts):
    rows = sorted(
        to_tuples(make_docs_df(spark, texts).select("doc_id", pii.find_spans("text")))
    )
    return [list(spans) for _, spans in rows]


def test_possessive_patterns_match_reference_patterns(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(8000)
        ),
    ]
    for text, spans in zip(texts, detect_spans(spark, texts), strict=True):
        assert [
            span[:3] for span in spans if span[0] in REFERENCE_DETECTORS
        ] == reference_spans(text), text


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    cases = {
        f"é {CARD}": [("card", 2, 21, 0.65)],
        f"VISA {CARD}": [("card", 5, 24, 1.0)],
        f"{CARD} is the order": [("card", 0, 19, 0.5)],
        "card 4111 1111 1111 1112": [],
        f"{OTHER_CARD} {OTHER_CARD}": [
            ("listed_card", 0, 16, 0.55),
            ("listed_card", 17, 33, 0.55),
        ],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0, 27, 0.75)],
        "bank GB83WEST12345698765432": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.65)],
        "part 123-45-6789": [],
        "ssn 666-45-6789": [],
        "+1 (555) 010-9999": [("phone", 0, 17, 0.65)],
        "call (555) 010-9999": [("national_phone", 5, 19, 0.9)],
        'api_key = "a1b2c3d4e5f6a7b8c9d0e1f2"': [("secret", 11, 35, 0.65)],
        "commit a1b2c3d4e5f6a7b8c9d0e1f2": [],
    }
    assert dict(zip(cases, detect_spans(spark, cases))) == cases


def test_redaction_merges_overlapping_spans_and_preserves_text_without_pii(spark):
    cases = {
        None: None,
        "": "",
        "nothing in 2025 @ all": "nothing in 2025 @ all",
        f"é🌱 a@b.example, {CARD}.": "é🌱 <EMAIL>, <CARD>.",
        "root@10.0.0.1 and 10.0.0.1": "<EMAIL> and <IP>",
        "1.2.3.4+1 555 010 9999": "<IP><PHONE>",
    }
    docs_df = make_docs_df(spark, [*cases, *cases])
    assert_same_rows(docs_df.select("text", pii.redact("text")), [*cases.items()] * 2)
    assert docs_df.where("doc_id < 0").select(pii.redact("text")).collect() == []
    invalid_utf8_df = spark.range(1).select(
        pii.redact(F.lit(b"\xff a@b.example").cast("string"))
    )
    assert to_tuples(invalid_utf8_df) == [("\N{REPLACEMENT CHARACTER} <EMAIL>",)]


def test_large_and_adversarial_texts_are_fully_scanned(spark):
    fillers = [
        "1" * 500_000,
        "1 " * 300_000,
        "a" * 500_000,
        "1.1" + "1" * 500_000,
        "+1" + "(" * 500_000,
        "@" * 100_000,
    ]
    texts = [f"{filler}; x@y.example" for filler in fillers]
    assert [[span[:3] for span in spans] for spans in detect_spans(spark, texts)] == [
        [("email", len(filler) + 2, len(filler) + 13)] for filler in fillers
    ]
    repetitive_df = make_docs_df(
        spark, ["é a@b.example " * 30_000, "a@b" + ".c" * 100_000]
    )
    assert to_tuples(repetitive_df.select(pii.redact("text"))) == [
        ("é <EMAIL> " * 30_000,),
        ("<EMAIL>",),
    ]


def test_query_scans_all_documents_without_python_udfs(spark, capsys):
    actual_df = queries.personal_data_spans(spark, data_dir())
    expected = []
    actual_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    for doc in read_table_rows("documents"):
        spans = reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                *[
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_DETECTORS
                ],
                digest,
            )
        )
    assert_same_rows(actual_df.drop("spans"), expected)


def test_iban_match_uses_country_specific_length(spark):
    # These are published sample numbers from the IBAN registry; the surrounding text is synthetic.
    samples = (
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "BE68 5390 0754 7034",
        "NO93 8601 1117 947",
    )
    variants = [*samples, *(sample.replace(" ", "") for sample in samples)]
    cases = [
        (f"IBAN {iban}{suffix}", f"IBAN <IBAN>{suffix}")
        for iban in variants
        for suffix in ("", " BANK", ", ok")
    ]
    cases.append(("IBAN BE68 5390 0754 7035 BANK",) * 2)
    assert (
        to_tuples(make_docs_df(spark, dict(cases)).select("text", pii.redact("text")))
        == cases
    )
