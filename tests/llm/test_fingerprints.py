import os.path
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import make_docs_df
from tests.support.rows import make_df, to_tuples
from trawline.llm import fingerprints
from trawline.llm.fingerprints import HASH_PARAMS, ROW_LENGTH, PrefixHashes

TEXTS = st.text("ab\0é🌱", max_size=30)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(0, 30), st.integers(0, 30), st.integers(0, 8))
def test_span_equality_and_extensions_match_string_comparison(
    left, right, i, j, length
):
    i, j = min(i, len(left)), min(j, len(right))
    left_hashes = PrefixHashes(left)
    right_hashes = PrefixHashes(right)
    in_bounds = i + length <= len(left) and j + length <= len(right)
    assert left_hashes.span_equals(i, right_hashes, j, length) == (
        in_bounds and left[i : i + length] == right[j : j + length]
    )
    assert left_hashes.extension(i, right_hashes, j) == len(
        os.path.commonprefix([left[i:], right[j:]])
    )
    assert left_hashes.extension(i, right_hashes, j, backwards=True) == len(
        os.path.commonprefix([left[:i][::-1], right[:j][::-1]])
    )


def test_fingerprint_matches_polynomial_hash_for_long_text_of_max_code_points():
    text = "".join(
        random.Random(1).choices("\U0010ffff\U0010fffe", k=3 * ROW_LENGTH + 5)
    )
    hashes = [
        sum((ord(c) + 1) * pow(base, n, prime) for n, c in enumerate(text)) % prime
        for prime, base in HASH_PARAMS
    ]
    assert PrefixHashes(text).fingerprint == "".join(
        f"{value:08x}" for value in (len(text), *hashes)
    )


def test_only_equal_texts_share_a_fingerprint(spark):
    long_text = "xy" * 1_000_000
    texts = [
        None,
        "",
        "a",
        "a",
        "a\0",
        "\0a",
        "ab",
        "ba",
        long_text,
        long_text,
        long_text[:-1] + "z",
    ]
    actual = dict(
        to_tuples(
            make_docs_df(spark, texts).select(
                "doc_id", fingerprints.fingerprint("text")
            )
        )
    )
    assert [list(actual.values()).index(actual[n]) for n in range(len(texts))] == [
        0,
        0,
        2,
        2,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
    ]


def test_compare_texts_locates_the_edit(spark):
    long_text = "ab" * 500_000
    pairs = [("abcdef", "abXef"), ("aaa", "aaaa"), (None, ""), ("a", None)]
    pairs.append((long_text, f"{long_text[:700_000]}!{long_text[700_001:]}"))
    df = make_df(spark, pairs, "one string, other string")
    matches = to_tuples(
        df.select(
            fingerprints.compare_texts("one", "other")["matches"][0].alias("match")
        ).select("match.*")
    )
    expected = [
        (2, 2, 4 / 6),
        (3, 3, 3 / 4),
        (0, 0, 1.0),
        (0, 0, 0.0),
        (700_000, 299_999, 0.999999),
    ]
    assert [match[1:] for match in matches] == expected
    assert (
        to_tuples(df.limit(0).select(fingerprints.compare_texts("one", "other"))) == []
    )


def test_similarity_includes_text_between_scattered_edits():
    rng = random.Random(2)
    passages = [
        "".join(rng.choices("abcdefgé🌱", k=size))
        for size in (16, 300, 2 * ROW_LENGTH, 40, 900)
    ]
    passages.append(passages[1])
    original = f"<{'1'.join(passages)}>"
    edited = f"[{'234'.join(passages)}]"
    for left, right in ((original, edited), (edited, original)):
        assert PrefixHashes(left).match(PrefixHashes(right))["likeness"] == sum(
            map(len, passages)
        ) / len(edited)
    assert PrefixHashes(original).match(PrefixHashes(edited[::-1]))["likeness"] == 0


def test_handles_null_and_out_of_bounds_positions(spark):
    cases = [
        ("x🌱abc", 2, "abd", 0, 2),
        ("abc", 0, "abd", 0, 3),
        ("abc", 4, "abc", 0, 0),
        ("abc", -1, "c", 0, 1),
    ]
    cases += [(None, 0, "", 0, 0), ("a", None, "a", 0, 1)]
    df = make_df(spark, cases, "a string, i int, b string, j int, n int")
    result = df.select(
        fingerprints.spans_equal("a", "i", "b", "j", "n"),
        fingerprints.common_extension_length(*"aibj"),
    )
    assert to_tuples(result) == [
        (True, 2),
        (False, 2),
        (False, 0),
        (False, 0),
        (True, 0),
        (None, None),
    ]
