"""Tests for language identification, using three synthetic languages."""

import random
import string

import pytest
import regex

from tests.llm.corpus import (
    data_dir,
    make_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.llm import language, queries
from trawline.llm.language import LanguageModel
from trawline.sources.tables import read_table

WORD_PATTERN = r"[\p{L}\p{M}]+"
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne"],
    "bb": ["schu", "ver", "keit", "ö"],
    "cc": ["жи", "ра", "ско", "ну"],
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (random_text(rng, 60, SYLLABLES[lang]), lang)
        for lang in ["aa"] * 60 + ["bb"] * 30 + ["cc"] * 10
    ]
    rows += [
        (None, "dd"),
        ("", "dd"),
        ("123", "dd"),
        ("no language", None),
        *[("kalo mine", "aa")] * 300,
    ]
    return LanguageModel.fit(
        with_conflicting_columns(
            make_df(spark, [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA)
        )
    )


def predict_languages(spark, model, texts):
    return [
        prediction
        for _, prediction in sorted(
            make_docs_df(spark, texts).select("doc_id", model.identify()).collect()
        )
    ]


def test_identifies_unseen_texts_regardless_of_case_and_punctuation(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 20
    texts = [random_text(rng, 15, SYLLABLES[lang]) for lang in langs]
    assert list(model.dictionaries) == list(SYLLABLES)
    assert [
        prediction.language for prediction in predict_languages(spark, model, texts)
    ] == langs
    assert predict_languages(
        spark, model, [text.upper().replace(" ", "!! ") for text in texts]
    ) == predict_languages(spark, model, texts)


def test_prediction_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    text = f"{random_text(rng, 20_000, SYLLABLES['aa'])} {random_text(rng, 200_000, SYLLABLES['bb'])}"
    assert predict_languages(spark, model, [text])[0].language == "bb"


def test_dictionaries_contain_every_sampled_text(spark):
    rng, langs = random.Random(4), ["aa", "bb"] * 400
    # Both languages are random letters, so a text can only be classified correctly if its dictionary contains it.
    texts = ["".join(rng.choices(string.ascii_lowercase, k=1000)) for _ in langs]
    labelled_df = make_df(
        spark, [(n, *row) for n, row in enumerate(zip(texts, langs))], LABELLED_SCHEMA
    )
    model = LanguageModel.fit(labelled_df, dictionary_bytes=400_000)
    assert all(
        text.encode() in model.dictionaries[lang] for text, lang in zip(texts, langs)
    )
    assert [
        prediction.language for prediction in predict_languages(spark, model, texts)
    ] == langs
    for limit in ({"dictionary_bytes": 2001}, {"texts_per_language": 3}):
        dictionary_words = [
            content.decode().split()
            for content in LanguageModel.fit(labelled_df, **limit).dictionaries.values()
        ]
        assert [len(set(words) & set(texts)) for words in dictionary_words] == [3, 3]


def test_fit_does_not_truncate_training_texts(spark):
    rng = random.Random(5)
    texts = {
        lang: "1 " * 10_000 + random_text(rng, 3000, SYLLABLES[lang])
        for lang in SYLLABLES
    }
    model = LanguageModel.fit(
        make_df(
            spark, [(1, text, lang) for lang, text in texts.items()], LABELLED_SCHEMA
        )
    )
    assert model.dictionaries == {
        lang: text.lstrip("1 ").encode() for lang, text in texts.items()
    }
    assert (
        predict_languages(spark, model, [random_text(rng, 20, SYLLABLES["bb"])])[
            0
        ].language
        == "bb"
    )


def test_low_margins_and_texts_without_letters_are_undetermined(spark, model):
    *no_letters, tied = predict_languages(spark, model, [None, "", "12 + 3 €", "索引"])
    assert to_tuples(no_letters) == [("und", "und", 0.0, 0.0)] * 3
    assert tied == ("und", "aa", 0.0, pytest.approx(1 / 3))


def test_fit_accepts_empty_input_and_rejects_too_many_languages(spark, monkeypatch):
    empty_model = LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        predict_languages(spark, empty_model, ["word"]) == [("und", "und", 0.0, 0.0)]
        and predict_languages(spark, empty_model, []) == []
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="lang"):
        LanguageModel.fit(
            make_df(spark, [(1, "a", "aa"), (2, "b", "bb")], LABELLED_SCHEMA)
        )


def test_query_meets_held_out_accuracy_threshold(spark):
    ground_truth = {doc["doc_id"]: doc["lang"] for doc in read_table_rows("documents")}
    rows = queries.predicted_languages(spark, data_dir()).collect()
    correct = [
        row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(ground_truth)
        and sum(correct) >= 0.97 * len(correct)
        and all(0 <= row.score <= 1 for row in rows)
    )


def test_query_selects_dictionary_with_best_compression(spark):
    docs = read_table(spark, f"{data_dir()}/documents.parquet")
    dictionaries = LanguageModel.fit(
        docs.where("crc32(binary(string(doc_id))) % 5 != 0")
    ).dictionaries
    max_dict_size = max(map(len, dictionaries.values()))
    compressors = {
        lang: language._build_compressor(content, max_dict_size)
        for lang, content in dictionaries.items()
    }

    def predict_language(text):
        normalized = f" {' '.join(regex.findall(WORD_PATTERN, text.lower()))} ".encode()
        blocks = [
            normalized[offset : offset + 1024]
            for offset in range(0, len(normalized), 1024)
        ]
        return min(
            compressors,
            key=lambda lang: sum(
                len(compressors[lang].compress(block)) for block in blocks
            ),
        )

    texts = {doc["doc_id"]: doc["text"] or "" for doc in read_table_rows("documents")}
    expected = [
        (doc_id, predict_language(text) if any(map(str.isalpha, text)) else "und")
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.predicted_languages(spark, data_dir()).select("doc_id", "lang_pred"),
        expected,
    )
