"""Tests for the quality classifier. The low-quality texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import data_dir, make_docs_df, random_text, read_table_rows
from tests.support.rows import make_df, to_tuples
from trawline.llm import queries
from trawline.llm.boosting import Forest, _bin_upper_edges, sigmoid
from trawline.llm.quality import QualityModel, text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"


def scores(spark, model, texts):
    return [
        score
        for _, score in sorted(
            to_tuples(make_docs_df(spark, texts).select("doc_id", model.score()))
        )
    ]


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    rows = np.random.default_rng(1).random((4000, 5))
    labels = ((rows[:, 1] > 0.3) ^ (rows[:, 3] > 0.6)).astype(float)
    forest = Forest.fit(rows[:3000], labels[:3000])
    assert ((forest.predict(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97

    def get_leaf_value(tree, row, node=0):
        if node >= forest.features.shape[1]:
            return forest.leaves[tree, node - forest.features.shape[1]]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(tree, row, 2 * node + (2 if goes_right else 1))

    expected_logits = [
        forest.prior
        + sum(get_leaf_value(tree, row) for tree in range(len(forest.leaves)))
        for row in rows[:50]
    ]
    assert np.allclose(forest.predict(rows[:50]), sigmoid(np.array(expected_logits)))


def test_text_statistics_match_hand_computed_values():
    stats = text_statistics(
        pa.array(["", "go go go GO.\n\ngo go go GO.\nend #", "# x"])
    )
    expected = {
        "words": 10,
        "distinct_words": 0.4,
        "commonest_word": 0.6,
        "echoed_words": 0.4,
        "distinct_phrases": 6 / 8,
    }
    expected |= {
        "shouted_words": 0.2,
        "lines": 3,
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
        "symbols": 1 / 32,
    }
    assert {name: stats[name][1] for name in expected} == pytest.approx(expected)
    assert not any(values[0] for values in stats.values())


def test_separates_junk_from_prose_using_full_text(spark):
    rng = random.Random(1)

    def generate_texts(count):
        clean_texts = [random_text(rng, rng.randrange(20, 200)) for _ in range(count)]
        return [
            text if n % 2 else text.replace(" ", "### ")
            for n, text in enumerate(clean_texts)
        ]

    labels = [(n, n % 2) for n in range(200)] + [
        (200, None),
        (None, 1),
        (999, 0),
        (3, 1),
    ]
    model = QualityModel.fit(
        make_docs_df(spark, [*generate_texts(200), None]),
        make_df(spark, labels, LABELS_SCHEMA),
        max_examples=150,
    )
    assert [score > 0.5 for score in scores(spark, model, generate_texts(50))] == [
        n % 2 == 1 for n in range(50)
    ]
    trailing_junk_score, null_score, empty_score = scores(
        spark, model, [random_text(rng, 5000) + " word###" * 300_000, None, ""]
    )
    assert trailing_junk_score < 0.5 and 0 <= null_score == empty_score <= 1


def test_handles_empty_or_single_class_training_set(spark):
    docs_df = make_docs_df(spark, ["a", "b"])
    assert scores(
        spark,
        QualityModel.fit(make_docs_df(spark, []), make_df(spark, [], LABELS_SCHEMA)),
        ["a"],
    ) == [0.5]
    single_class_model = QualityModel.fit(
        docs_df, make_df(spark, [(0, 1), (1, 1)], LABELS_SCHEMA)
    )
    assert (
        scores(spark, single_class_model, ["c"])[0] > 0.5
        and scores(spark, single_class_model, []) == []
    )


def test_query_held_out_accuracy(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows("labels", "sf0.1")
    }
    rows = queries.quality_scores(spark, data_dir("sf0.1")).collect()
    is_correct = [
        row.predicted == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(rows) == len(read_table_rows("documents", "sf0.1")) and sum(
        is_correct
    ) >= 0.98 * len(is_correct)


def reference_boosting(train_rows, labels, test_rows, num_trees, depth):
    """Predict `test_rows` with gradient boosting that evaluates every split on the raw rows instead of histograms."""
    splits = [
        (feature, edge)
        for feature, values in enumerate(train_rows.T)
        for edge in _bin_upper_edges(values)
        if edge < np.inf
    ]
    train_left, test_left = (
        np.array([rows[:, feature] <= edge for feature, edge in splits])
        for rows in (train_rows, test_rows)
    )
    prior = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    train_logits = np.full(len(train_rows), prior)
    test_logits = np.full(len(test_rows), prior)

    def grow_tree(train_mask, test_mask, remaining_depth):
        child_masks = [mask & train_mask for mask in (train_left, ~train_left)]
        gains = sum(
            (mask @ gradient) ** 2 / (mask @ hessian + 1) for mask in child_masks
        )
        gains[np.minimum(*(mask @ hessian for mask in child_masks)) < 0.25] = 0
        leaf_value = (gradient @ train_mask) / (hessian @ train_mask + 1)
        best_split = np.argmax(gains.round(9))
        if remaining_depth and gains[best_split] > leaf_value * (gradient @ train_mask):
            grow_tree(
                child_masks[0][best_split],
                test_mask & test_left[best_split],
                remaining_depth - 1,
            )
            grow_tree(
                child_masks[1][best_split],
                test_mask & ~test_left[best_split],
                remaining_depth - 1,
            )
        else:
            train_logits[train_mask] -= 0.2 * leaf_value
            test_logits[test_mask] -= 0.2 * leaf_value

    for _ in range(num_trees):
        gradient, hessian = sigmoid(train_logits) - labels, sigmoid(train_logits) * (
            1 - sigmoid(train_logits)
        )
        grow_tree(np.ones(len(train_rows), bool), np.ones(len(test_rows), bool), depth)
    return sigmoid(test_logits)


def test_histogram_splits_match_exhaustive_search_and_break_ties_by_feature_index():
    rng = np.random.default_rng(2)
    train_rows = rng.random((400, 3))[:, [0, 1, 2, 0]]
    test_rows = rng.random((200, 4))
    labels = (rng.random(400) < train_rows[:, 0] * train_rows[:, 1]).astype(float)
    forest = Forest.fit(train_rows, labels, trees=6, depth=2)
    assert forest.predict(test_rows) == pytest.approx(
        reference_boosting(train_rows, labels, test_rows, 6, 2)
    )
    assert 0 in forest.features and 3 not in forest.features


def test_query_scores_match_locally_fitted_forest(spark):
    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table_rows("documents")}
    train_labels = {}
    for label in sorted(read_table_rows("labels"), key=lambda label: label["doc_id"]):
        if zlib.crc32(str(label["doc_id"]).encode()) % 5:
            train_labels[texts[label["doc_id"]]] = max(
                label["quality"], train_labels.get(texts[label["doc_id"]], 0)
            )

    def extract_features(batch):
        return np.array(
            [
                [value[0] for value in text_statistics(pa.array([text])).values()]
                for text in batch
            ],
            float,
        )

    probabilities = Forest.fit(
        extract_features(train_labels), np.array(list(train_labels.values()), float)
    ).predict(extract_features(texts.values()))
    actual = dict(
        to_tuples(queries.quality_scores(spark, data_dir()).select("doc_id", "score"))
    )
    assert actual == pytest.approx(dict(zip(texts, probabilities)))


def test_duplicate_rows_get_identical_scores(spark):
    texts = ["a plain sentence of words.", "@@@ ### $$$"]
    model = QualityModel.fit(
        make_docs_df(spark, texts * 2),
        make_df(spark, [(0, 1), (1, 0), (0, 1)], LABELS_SCHEMA),
    )
    assert scores(spark, model, texts * 3) == scores(spark, model, texts) * 3
