"""TF-IDF vectors over all words, with label-based term boosts, for comparing texts with labelled examples.

A term is a lowercase alphanumeric word. A stem (word prefix) that is associated with the label across several words
is also a term, written with a trailing `*`, so that inflected forms of a word share their evidence.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.block_max import SparseEntries
from trawline.llm.texts import (
    TokenizedTexts,
    count_pairs,
    lengths_to_offsets,
    normalize_letters,
    portions,
    concat_ranges,
    whole_text,
)
from trawline.plans.compute import spread
from trawline.plans.staging import stage_counted

STEM_LENGTHS = (3, 4, 5, 6, 7)
MIN_EXAMPLES_PER_TERM = 3
# Observed counts are shrunk towards chance by this amount, on a square-root scale.
EMPHASIS_Z_SCORE = 1.5


def _extract_stems(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all stems of the given words and the index of each stem's source word."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths >= length) for length in STEM_LENGTHS]
    prefixes = [
        pc.utf8_slice_codeunits(words.take(indices), 0, length)
        for indices, length in zip(word_indices, STEM_LENGTHS)
    ]
    return pc.binary_join_element_wise(
        pa.concat_arrays(prefixes), "*", ""
    ), np.concatenate(word_indices)


def _words(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array]:
    words = TokenizedTexts.of(normalize_letters(texts, digits=True))
    return words, words.spellings.cast(pa.string())


def _term_frequencies(
    words: TokenizedTexts, word_ids: np.ndarray, term_ids: np.ndarray
) -> SparseEntries:
    """Count terms per text, treating each occurrence of word `word_ids[n]` as an occurrence of term `term_ids[n]`."""
    pair_word_ids, term_ids, _ = count_pairs(word_ids, term_ids)
    terms_per_word = np.bincount(pair_word_ids, minlength=len(words.spellings))
    terms_per_token = terms_per_word[words.ids]
    occurrences = term_ids[
        concat_ranges(lengths_to_offsets(terms_per_word)[words.ids], terms_per_token)
    ]
    return SparseEntries(
        *count_pairs(np.repeat(words.owners, terms_per_token), occurrences)
    )


def count_all_terms(texts: pa.Array) -> tuple[pa.Array, SparseEntries]:
    """Return the vocabulary of all words and stems in `texts`, and the term frequencies of each text."""
    words, distinct_words = _words(texts)
    stems, stem_word_ids = _extract_stems(distinct_words)
    encoded = pa.concat_arrays([distinct_words, stems]).dictionary_encode()
    word_ids = np.concatenate((np.arange(len(distinct_words)), stem_word_ids))
    return encoded.dictionary, _term_frequencies(
        words, word_ids, encoded.indices.to_numpy()
    )


def count_terms(
    texts: pa.Array, vocabulary: pa.Array, num_boosted: int
) -> SparseEntries:
    """Count terms per text against a fixed vocabulary, whose stems must be among its first `num_boosted` terms.

    Out-of-vocabulary words get IDs of `len(vocabulary)` or higher.
    """
    (words, distinct_words), boosted_terms = _words(texts), vocabulary[:num_boosted]
    vocab_ids = pc.index_in(distinct_words, vocabulary).fill_null(-1).to_numpy()
    word_ids = np.arange(len(distinct_words))
    prefixes = (
        pc.utf8_slice_codeunits(terms, 0, min(STEM_LENGTHS))
        for terms in (distinct_words, boosted_terms)
    )
    candidate_ids = np.flatnonzero(pc.is_in(*prefixes))
    stems, source_indices = _extract_stems(distinct_words.take(candidate_ids))
    stem_ids = pc.index_in(stems, boosted_terms).fill_null(-1).to_numpy()
    term_ids = np.concatenate(
        (
            np.where(vocab_ids < 0, len(vocabulary) + word_ids, vocab_ids),
            stem_ids[stem_ids >= 0],
        )
    )
    return _term_frequencies(
        words,
        np.concatenate((word_ids, candidate_ids[source_indices[stem_ids >= 0]])),
        term_ids,
    )


def compute_term_boosts(examples: DataFrame) -> pa.Table:
    """Return the boost (`emphasis`) of each `term` significantly associated with a positive `label`.

    The boost is a conservative estimate of the term-label odds ratio; all other terms have an implicit boost of 1.
    Significance uses the log-likelihood ratio (Dunning, 1993), with a threshold that grows with the number of terms
    tested.
    """

    def count_term_labels(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, offset = np.asarray(batch["label"]), 0
            for texts in portions(batch["text"]):
                vocabulary, (text_indices, term_ids, _) = count_all_terms(texts)
                doc_freq = np.bincount(term_ids, minlength=len(vocabulary))
                positive_freq = np.bincount(
                    term_ids[labels[offset + text_indices]], minlength=len(vocabulary)
                )
                yield pa.record_batch(
                    [vocabulary, doc_freq, positive_freq],
                    names=["term", "holders", "positive"],
                )
                offset += len(texts)

    partial_counts = spread(examples).mapInArrow(
        count_term_labels, "term string, holders bigint, positive bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("positive").alias("positive")
    )
    candidates = stage_counted(totals.where(F.col("holders") >= MIN_EXAMPLES_PER_TERM))
    num_examples, num_positive = examples.agg(F.count("*"), F.count_if("label")).first()
    num_examples = F.lit(float(num_examples))
    num_positive = F.lit(float(num_positive))

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.coalesce(k * F.log(F.try_divide(k, trials)), F.lit(0.0))
            for k in (successes, trials - successes)
        )

    doc_freq = F.col("holders")
    positive_freq = F.col("positive")
    llr = (
        log_likelihood(positive_freq, doc_freq)
        + log_likelihood(num_positive - positive_freq, num_examples - doc_freq)
        - log_likelihood(num_positive, num_examples)
    )
    positive_lower = (F.sqrt(positive_freq) - EMPHASIS_Z_SCORE) ** 2
    negative_upper = (F.sqrt(doc_freq - positive_freq) + EMPHASIS_Z_SCORE) ** 2
    boost = F.try_divide(
        positive_lower * (num_examples - num_positive - negative_upper),
        negative_upper * (num_positive - positive_lower),
    )
    significant = candidates.rows.where(
        (positive_freq * num_examples > num_positive * doc_freq)
        & (llr > math.log(candidates.count + 1))
    )
    non_redundant = significant.join(
        _redundant_stems(significant, F.try_divide(num_positive, num_examples)),
        "term",
        "left_anti",
    )
    return (
        non_redundant.select("term", boost.alias("emphasis"))
        .where("emphasis > 1")
        .toArrow()
        .sort_by("term")
    )


def _redundant_stems(terms: DataFrame, base_rate: Column) -> DataFrame:
    """Find stems whose evidence all comes from one more specific term. Keeping them would boost unrelated words."""
    bare_term = F.rtrim("term", F.lit("*"))
    stem = F.explode(
        F.array(
            *[
                F.concat(F.left(bare_term, F.lit(length)), F.lit("*"))
                for length in STEM_LENGTHS
            ]
        )
    )
    pairs = terms.select(stem.alias("term"), F.struct("*").alias("narrower")).join(
        terms, "term"
    )
    residual_docs, residual_positives = (
        F.col(name) - F.col("narrower")[name] for name in ("holders", "positive")
    )
    return pairs.where("term != narrower.term").where(
        F.sqrt(residual_positives)
        < F.sqrt(base_rate * residual_docs) + EMPHASIS_Z_SCORE
    )


@dataclass(frozen=True)
class TfidfVectorizer:
    """Weights each term by `sqrt(count) * IDF * boost`, so repeating a text leaves its unit vector unchanged.

    `vocabulary` starts with the `emphasised` boosted terms, followed by all other words in the examples.
    Out-of-vocabulary words cannot match an example but still add to the vector norm. They use the last entry of
    `weights`, which is the weight of a word seen in only one document.
    """

    vocabulary: pa.Array
    emphasised: int
    weights: np.ndarray

    @classmethod
    def of(cls, examples: pa.Array, boosts: pa.Table, docs: DataFrame) -> Self:
        """Fit a vectorizer, computing the IDF over all of `docs` as `1 + ln((1 + num_docs) / (1 + doc_freq))`."""
        words = [_words(chunk)[1] for chunk in portions(examples)]
        vocabulary = pa.concat_arrays(
            [boosts["term"].combine_chunks().cast(pa.string()), *words]
        ).unique()
        *doc_freqs, num_docs = _document_frequencies(docs, vocabulary, len(boosts))
        weights = 1 + np.log(
            (1 + num_docs) / (1 + np.array([*doc_freqs, min(num_docs, 1)]))
        )
        weights[: len(boosts)] *= boosts["emphasis"].to_numpy()
        return cls(vocabulary, len(boosts), weights)

    def unit_vectors(self, texts: pa.Array) -> SparseEntries:
        """Return the in-vocabulary components of each text's L2-normalised TF-IDF vector."""
        text_indices, term_ids, counts = count_terms(
            texts, self.vocabulary, self.emphasised
        )
        in_vocab = term_ids < len(self.vocabulary)
        oov_squared_norms = (
            np.bincount(text_indices[~in_vocab], counts[~in_vocab], len(texts))
            * self.weights[-1] ** 2
        )
        text_indices = text_indices[in_vocab]
        term_ids = term_ids[in_vocab]
        values = np.sqrt(counts[in_vocab]) * self.weights[term_ids]
        return SparseEntries(
            text_indices,
            term_ids,
            values
            / np.sqrt(
                np.bincount(text_indices, values**2, len(texts)) + oov_squared_norms
            )[text_indices],
        )


def _document_frequencies(
    docs: DataFrame, vocabulary: pa.Array, num_boosted: int
) -> np.ndarray:
    """Return each term's document frequency, followed by the total document count. Counts are pre-aggregated per task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for texts in (chunk for batch in batches for chunk in portions(batch["text"])):
            term_ids = count_terms(texts, vocabulary, num_boosted).columns
            doc_freqs += np.append(
                np.bincount(term_ids, minlength=len(vocabulary))[: len(vocabulary)],
                len(texts),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select(whole_text("text").alias("text")).mapInArrow(
        count_partition, "term bigint, holders bigint"
    )
    term_ids, doc_freqs = (
        partial_counts.groupBy("term").sum("holders").toArrow().columns
    )
    return np.bincount(term_ids.to_numpy(), doc_freqs.to_numpy(), len(vocabulary) + 1)
