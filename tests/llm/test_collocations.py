import random
import re
import string
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.corpus import data_dir, with_conflicting_columns
from tests.support.rows import assert_same_rows, make_df, run_sql
from trawline.llm import collocations, frequent_phrases, phrase_parcels
from trawline.llm.queries import TOP_COLLOCATIONS_SQL, top_collocations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "total_words",
    "score",
)


def documents(spark, rows):
    docs = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string, lang string")
    )
    return docs.selectExpr(
        "*", "'extra' AS shard", "'extra' AS phrase", "'extra' AS count"
    )


def reference_counts(rows, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWERCASE_TABLE)
        ):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (i, i + n)
                for i in range(len(words))
                for n in range(max_words + 1)
                if i + n <= len(words)
            )
            counts.update(
                ("und" if lang is None else lang, tuple(words[start:end]))
                for start, end in spans
            )
    return counts


def reference_collocations(rows, min_count, max_words, k):
    counts = reference_counts(rows, max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), freq in candidates.items()
        for start, end in product(range(len(words) + 1), repeat=2)
        if 0 < end - start < len(words)
        and 100 * freq >= 50 * counts[lang, words[start:end]]
    }
    scored = []
    for (lang, words), freq in candidates.items():
        splits = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 10**6 * freq * freq // (split[0] * split[1])
        )
        if (lang, words) not in subsumed:
            scored.append(
                (
                    lang,
                    " ".join(words),
                    freq,
                    left,
                    right,
                    counts[lang, ()],
                    10**6 * freq * freq // (left * right),
                )
            )
    ranks = Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= k:
            yield lang, ranks[lang], *rest


def make_edge_case_rows(seed):
    rng = random.Random(seed)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "\N{NO-BREAK SPACE}",
        "\0",
        "new York",
        "𝒳",
        "￿",
        "x-y",
        "San Luis Obispo",
    ]
    separators = [*[" "] * 20, "  ", "\t", *".,;:!?\n\v\f\r"]

    def make_text(length):
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )[: -rng.randint(1, 2)]

    langs = ["en", "en", "de", None, "und", "", "a b\n"]
    rows = [
        (rng.choice([n, n, 7, None]), make_text(rng.randrange(40)), rng.choice(langs))
        for n in range(400)
    ]
    return [
        *rows,
        *rows[:30],
        (1, None, "xx"),
        (2, "", "xx"),
        (3, "go " * 30, "yy"),
        (4, make_text(20_000), "en"),
    ]


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        top_collocations(spark, data_dir()), run_sql(TOP_COLLOCATIONS_SQL, data_dir())
    )


@pytest.mark.parametrize(
    ("min_count", "max_words", "k"), [(10, 3, 2000), (3, 4, 25), (2, 2, 25)]
)
def test_collocations_match_brute_force_on_edge_cases(
    spark, at_scale, min_count, max_words, k
):
    rows = make_edge_case_rows(max_words)
    collocations_df = collocations.mine_collocations(
        documents(spark, rows), min_count, max_words
    )
    top_df = collocations.best_collocations(collocations_df, k)
    assert_same_rows(
        top_df.select(*COLUMNS), reference_collocations(rows, min_count, max_words, k)
    )


@pytest.mark.parametrize("shards", [1, 3, 11])
def test_counts_are_independent_of_sharding_bucketing_and_batching(
    spark, monkeypatch, shards
):
    monkeypatch.setattr(frequent_phrases, "BUCKET_BYTES", 5000)
    for name, value in {
        "PORTION_BYTES": 900,
        "PORTION_WORDS": 101,
        "TALLY_LINES": 0,
    }.items():
        monkeypatch.setattr(phrase_parcels, name, value)
    rows = make_edge_case_rows(shards)
    counts = reference_counts(rows, 3).items()
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts
        if count >= 10
    ]
    assert_same_rows(
        frequent_phrases.frequent_phrases(documents(spark, rows), 10, 3, shards),
        expected,
    )


def test_phrases_sharing_a_hot_bigram_do_not_skew_buckets():
    docs = pa.record_batch(
        {"lang": ["AA"] * 9000, "text": [f"of the {n}" for n in range(9000)]}
    )
    line_counts = Counter()
    for batch in phrase_parcels.build_phrase_batches(docs, 3, 10):
        for row, bucket in enumerate(batch["bucket"].to_pylist()):
            line_counts[bucket] += len(
                phrase_parcels.decompress_lines(batch["lines"][row : row + 1])
            )
    assert (
        line_counts.total() == 3 * 9000 + 4
        and max(line_counts.values()) < 0.11 * line_counts.total()
    )


def test_phrase_below_all_local_support_thresholds_is_not_frequent():
    rng = random.Random(1)
    for _ in range(500):
        sizes = {
            shard: rng.choice([1, 5, rng.randrange(1, 10**15)])
            for shard in range(rng.randint(1, 12))
        }
        assert (
            sum(
                support - 1
                for support in frequent_phrases.local_support_thresholds(
                    sizes, 10
                ).values()
            )
            < 10
        )
    assert frequent_phrases.local_support_thresholds({0: 33, 1: 33, 2: 34}, 10) == {
        0: 4,
        1: 4,
        2: 4,
    }


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    freq, left, right = 10**15 - 1, 10**15, 10**15 - 1
    counts = [
        ("en", "", 0, 4 * freq),
        ("en", "x", 1, left),
        ("en", "y", 1, right),
        ("en", "x y", 2, freq),
    ]
    counts_df = make_df(
        spark, counts, "lang string, phrase string, words int, count bigint"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    assert_same_rows(
        collocations.mine_collocations(documents(spark, [])).select("phrase", "score"),
        [("x y", 999_999)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, " .. ", "en"), (4, "word", "en")]]
)
def test_input_without_phrases_returns_no_rows(spark, rows):
    top_df = collocations.best_collocations(
        collocations.mine_collocations(documents(spark, rows)), 2000
    )
    assert (set(top_df.columns), top_df.count()) == (set(COLUMNS), 0)
