"""Tests for the toxicity classifier. The toxic words are invented placeholders."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.corpus import data_dir, make_docs_df, random_text, read_table_rows
from tests.support.rows import make_df, to_tuples
from trawline.llm import block_max, queries
from trawline.llm.block_max import BlockMaxIndex, SparseEntries
from trawline.llm.terms import compute_term_boosts
from trawline.llm.toxicity import ToxicityModel, calibrate_votes

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ["grx", "zzq", "fwp"]


def predict_toxicity(spark, model, texts):
    return [
        row.it
        for row in sorted(
            make_docs_df(spark, texts)
            .select("doc_id", model.assess().alias("it"))
            .collect()
        )
    ]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    toxic_texts = [
        f"{random_text(rng, 40)} {' '.join(rng.choices(TOXIC_WORDS, k=rng.randint(1, 4)))}"
        for _ in range(120)
    ]
    inflected_texts = [
        f"{random_text(rng, 40)} Blörg{random_text(rng, 1)}!" for _ in range(30)
    ]
    near_duplicates = [f"grx bystander wording {n}" for n in range(25)]
    texts = [
        *toxic_texts,
        *inflected_texts,
        *near_duplicates,
        *(random_text(rng, 40) for _ in range(900)),
        None,
        "",
    ]
    return texts, [(n, int(n < 175)) for n in range(len(texts) - 200)]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return ToxicityModel.fit(
        make_docs_df(spark, corpus[0]),
        make_df(spark, [*corpus[1], (None, 1), (5000, 1)], LABELS_SCHEMA),
    )


def to_sparse_entries(matrix):
    return SparseEntries(*matrix.nonzero(), matrix[matrix.nonzero()])


@pytest.mark.parametrize("block_size", [1, 8, 64])
def test_block_max_pruning_matches_exhaustive_search(monkeypatch, block_size):
    monkeypatch.setattr(block_max, "WORK_AT_ONCE", 20_000)
    rng = np.random.default_rng(1)
    matrix, query_matrix = (
        rng.integers(1, 4, (num_rows, 40)) * (rng.random((num_rows, 40)) < 0.08) / 4
        for num_rows in (700, 150)
    )
    precedence = rng.permutation(700)
    actual = BlockMaxIndex(to_sparse_entries(matrix), 40, precedence, block_size).top(
        to_sparse_entries(query_matrix), 150, 7
    )
    expected = [
        (query, row, products[row])
        for query, products in enumerate(query_matrix @ matrix.T)
        for row in np.lexsort((precedence, -products))[:7]
        if products[row] > 0
    ]
    assert list(zip(*actual)) == expected


def test_spurious_matches_do_not_accumulate_in_long_clean_text(spark):
    input_dir = data_dir("sf0.1")
    docs = read_table_rows("documents", "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows("labels", "sf0.1")
    }
    model = ToxicityModel.fit(
        *(
            spark.read.parquet(f"{input_dir}/{table}.parquet")
            for table in ("documents", "labels")
        )
    )

    def concat_texts(lang, label):
        texts = [
            doc["text"]
            for doc in docs
            if (doc["lang"], true_labels.get(doc["doc_id"])) == (lang, label)
        ]
        return " ".join(" ".join(texts).split()[:20_000])

    texts = [
        concat_texts(lang, label) for label in (0, 1) for lang in ("de", "fr", "es")
    ]
    assert all(len(text.split()) == 20_000 for text in texts[:3])
    assert sorted(
        row.doc_id for row in model.keep_clean(make_docs_df(spark, texts)).collect()
    ) == [0, 1, 2]


def test_detects_single_toxic_word_anywhere_and_ignores_benign_words(spark, model):
    rng = random.Random(2)
    toxic_texts = ["ZZQ!", f"{random_text(rng, 300_000)} “fwp”", "a new form: blörgxyz"]
    clean_texts = [
        random_text(rng, 50),
        "bystander wording",
        "grxx is another word",
        None,
        "",
    ]
    predictions = predict_toxicity(spark, model, toxic_texts + clean_texts)
    assert all(pred.score > 0.9 for pred in predictions[:3]) and all(
        pred.score < 0.05 for pred in predictions[3:]
    )
    docs_df = make_docs_df(spark, toxic_texts + clean_texts + clean_texts)
    clean_df = model.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == list(range(3, 13))


def test_learns_toxic_word_that_only_cooccurs_with_more_frequent_ones(spark):
    rng = random.Random(4)
    toxic_texts = [
        f"{random_text(rng, 30)} {'grx' if n % 2 else 'zzq'}{' fwp' * (n % 5 == 0)}"
        for n in range(100)
    ]
    template = " ".join(
        f"{consonant}{vowel}quill" for consonant in "bcdfgh" for vowel in "aeiou"
    )
    near_duplicates = [f"{template} grx {random_text(rng, 1)} {n}" for n in range(150)]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(random_text(rng, 30) for _ in range(700)),
    ]
    labels_df = make_df(
        spark, [(n, int(n < 250)) for n in range(len(texts))], LABELS_SCHEMA
    )
    model = ToxicityModel.fit(make_docs_df(spark, texts), labels_df)
    rare_word_pred, template_pred = predict_toxicity(
        spark, model, [f"{random_text(rng, 30)} fwp", template]
    )
    assert rare_word_pred.score > 0.9 and template_pred.score < 0.05


def test_query_matches_dense_knn_search_over_all_terms(spark):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table_rows("documents")}
    labels_df = queries.training_labels(spark, data_dir(), queries.TOXICITY_FOLD)
    model = ToxicityModel.fit(
        spark.read.parquet(f"{data_dir()}/documents.parquet"), labels_df
    )
    ids = model.electorate.ids
    is_toxic = model.electorate.labels
    examples_df = make_df(
        spark, zip(map(texts.get, ids), is_toxic.tolist()), "text string, label boolean"
    )
    boosts = dict(to_tuples(compute_term_boosts(examples_df)))

    def count_terms(text):
        words = regex.findall(r"[\p{L}\p{M}0-9]+", text.lower())
        stems = [
            f"{word[:n]}*" for word in words for n in range(3, 8) if len(word) >= n
        ]
        return Counter(words + [stem for stem in stems if stem in boosts])

    term_counts = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)
    term_index = {
        term: n
        for n, term in enumerate(
            {term for doc_id in ids for term in term_counts[doc_id]}
        )
    }

    def build_tfidf_vector(doc_id):
        vector = np.zeros(len(term_index))
        squared_norm = 0.0
        for term, count in term_counts[doc_id].items():
            doc_freq = doc_freqs[term] if term in term_index or term in boosts else 1
            weight = (
                math.sqrt(count)
                * (1 + math.log((1 + len(texts)) / (1 + doc_freq)))
                * boosts.get(term, 1)
            )
            squared_norm += weight**2
            if term in term_index:
                vector[term_index[term]] = weight
        return vector / math.sqrt(squared_norm or 1)

    matrix = np.array([build_tfidf_vector(doc_id) for doc_id in ids])
    rows = queries.toxicity_scores(spark, data_dir()).collect()
    assert len(term_index) > 10_000 and len(
        {str(row.evidence) for row in rows}
    ) > 0.8 * len(texts)
    for row, cosines in zip(
        rows, np.array([build_tfidf_vector(row.doc_id) for row in rows]) @ matrix.T
    ):
        nearest = [n for n in np.lexsort((ids, -cosines))[:15] if cosines[n] > 0]
        weights = cosines[nearest] / (1.25 - cosines[nearest])
        vote = (weights @ is_toxic[nearest]) / (weights.sum() + 0.25)
        assert [neighbor.doc_id for neighbor in row.evidence] == ids[
            nearest[:3]
        ].tolist()
        assert [neighbor.cosine for neighbor in row.evidence] == pytest.approx(
            cosines[nearest[:3]]
        )
        assert row.score == pytest.approx(calibrate_votes(vote, model.curve))


def test_keeps_long_clean_english_texts_with_few_labels(spark):
    clean_ids = {row["doc_id"] for row in read_table_rows("labels") if not row["toxic"]}
    texts = [
        doc["text"]
        for doc in read_table_rows("documents")
        if doc["lang"] == "en" and doc["doc_id"] in clean_ids
    ]
    words = " ".join(texts).split()
    long_docs_df = make_docs_df(
        spark,
        [
            " ".join(words[start : start + 20_000])
            for start in range(0, len(words), 20_000)
        ],
    )
    tables = (
        spark.read.parquet(f"{data_dir()}/{table}.parquet")
        for table in ("documents", "labels")
    )
    assert (
        ToxicityModel.fit(*tables).keep_clean(long_docs_df).count()
        == long_docs_df.count()
        > 3
    )


def test_breaks_neighbor_ties_by_doc_id(spark):
    texts = ["shared ant", "shared bee", "shared cat", "shared dog"]
    model = ToxicityModel.fit(
        make_docs_df(spark, texts),
        make_df(spark, [(0, 1), (1, 0), (2, 1), (3, 0)], LABELS_SCHEMA),
    )
    tied, *unmatched = predict_toxicity(spark, model, ["shared", "other", "", None])
    assert [(neighbor.doc_id, neighbor.toxic) for neighbor in tied.evidence] == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert all(pred.evidence == [] and pred.score <= tied.score for pred in unmatched)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(3)
    texts = [random_text(rng, 10) + " grx" * (n % 3 == 0) for n in range(3000)]
    labels = [
        (n, int(rng.random() < (0.6 if n % 3 == 0 else 0.1))) for n in range(3000)
    ]
    model = ToxicityModel.fit(
        make_docs_df(spark, texts), make_df(spark, labels, LABELS_SCHEMA)
    )
    scores = [
        pred.score
        for pred in predict_toxicity(
            spark, model, [random_text(rng, 10) + " grx" * (n % 2) for n in range(1000)]
        )
    ]
    positive_rates = [
        np.mean([label for n, label in labels if (n % 3 == 0) == has_toxic_word])
        for has_toxic_word in (True, False)
    ]
    assert [np.mean(scores[1::2]), np.mean(scores[::2])] == pytest.approx(
        positive_rates, abs=0.04
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.0), ([(0, 0), (1, None)], 0.0), ([(0, 1), (1, 1)], 0.75)],
)
def test_handles_empty_or_single_class_training_set(spark, labels, expected):
    model = ToxicityModel.fit(
        make_docs_df(spark, ["a", "b"][: len(labels)]),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert predict_toxicity(spark, model, ["a"])[0].score == pytest.approx(
        expected, abs=0.01
    )
    assert predict_toxicity(spark, model, []) == []


def test_query_held_out_accuracy(spark):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows("labels", "sf0.1")
    }
    rows = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert len(rows) == len(read_table_rows("documents", "sf0.1"))
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
