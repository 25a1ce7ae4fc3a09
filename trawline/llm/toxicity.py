"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are represented as TF-IDF vectors over all their words, and a block-max inverted index retrieves the top examples
by exact cosine similarity. Plain TF-IDF would capture only topic and language, so each term is also boosted by how well
it predicts the label (see `terms`). Unboosted terms are retained: a text with no discriminative terms is matched on its
other words, and the many words of a long text outweigh its incidental matches.

Neighbour votes are weighted by similarity, then calibrated to probabilities with an isotonic regression fitted to the
examples' leave-one-out votes (Zadrozny and Elkan, 2002).
"""

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.block_max import BlockMaxIndex, SparseEntries
from trawline.llm.examples import (
    MAX_EXAMPLES,
    bounded_sample,
    labelled_texts,
    with_is_original,
)
from trawline.llm.terms import TfidfVectorizer, compute_term_boosts
from trawline.llm.texts import map_texts, lengths_to_offsets, portions, concat_ranges
from trawline.plans.staging import staging_scope

NEIGHBOURS = 15
INDEXED_PER_LABEL = 1024
MAX_EVIDENCE_ITEMS = 3
THRESHOLD = 0.3
# Neighbour weight is cosine / (cosine distance + offset), so an exact match cannot decide the vote alone.
DISTANCE_OFFSET = 0.25
# Weight of the prior that a text is clean, so a few distant toxic examples cannot flag it.
PRIOR_WEIGHT = 0.25

_EVIDENCE_TYPE = "array<struct<doc_id bigint, cosine double, toxic boolean>>"

# Vote breakpoints in ascending order, and the calibrated probability at each.
CalibrationCurve = tuple[np.ndarray, np.ndarray]


class KnnIndex:
    """Index of labelled examples. Those with the same label and dominant common term share blocks, for tight bounds."""

    def __init__(
        self,
        vectors: SparseEntries,
        n_terms: int,
        ids: np.ndarray,
        labels: np.ndarray,
        neighbours: int,
    ):
        term_scores = (
            vectors.values
            * np.bincount(vectors.columns, vectors.values)[vectors.columns]
        )
        dominant_terms = np.zeros(len(ids), np.int64)
        score_order = np.argsort(term_scores, kind="stable")
        dominant_terms[vectors.rows[score_order]] = vectors.columns[score_order]
        order = np.lexsort((dominant_terms, labels))
        self.ids, self.labels = ids[order], labels[order]
        self._numbers = np.argsort(order)
        self._neighbours = neighbours
        self._index = BlockMaxIndex(
            vectors._replace(rows=self._numbers[vectors.rows]), n_terms, self.ids
        )

    def nearest(self, vectors: SparseEntries, n_texts: int) -> SparseEntries:
        """Return the cosine similarities between each text and its nearest examples."""
        return self._index.top(vectors, n_texts, self._neighbours)

    def nearest_others(self, examples: SparseEntries) -> SparseEntries:
        """Return the leave-one-out neighbours of the indexed examples, which must be in their original order."""
        matches = self._index.top(examples, len(self.ids), self._neighbours + 1)
        non_self = np.flatnonzero(matches.columns != self._numbers[matches.rows])
        top_k = non_self[
            concat_ranges(0, np.bincount(matches.rows[non_self])) < self._neighbours
        ]
        return SparseEntries(*(column[top_k] for column in matches))

    def votes(self, nearest: SparseEntries, n_texts: int) -> np.ndarray:
        """Return the similarity-weighted fraction of each text's neighbours that are toxic."""
        weights = nearest.values / (1 - nearest.values + DISTANCE_OFFSET)
        toxic_weights = np.bincount(
            nearest.rows, weights * self.labels[nearest.columns], n_texts
        )
        return toxic_weights / (
            np.bincount(nearest.rows, weights, n_texts) + PRIOR_WEIGHT
        )


def _fit_isotonic_curve(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> CalibrationCurve:
    """Fit an isotonic regression by pooling adjacent violators. Targets are smoothed so it never reaches 0 or 1."""
    positives = weights @ labels
    negatives = weights @ ~labels
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    unique_votes, inverse = np.unique(votes, return_inverse=True)
    pools = []
    for upper, weight, total in zip(
        unique_votes,
        np.bincount(inverse, weights),
        np.bincount(inverse, weights * targets),
    ):
        lower = upper
        while pools and pools[-1][2] >= total / weight:
            lower, _, pool_mean, pool_weight = pools.pop()
            weight = weight + pool_weight
            total = total + pool_mean * pool_weight
        pools.append((lower, upper, total / weight, weight))
    return np.array(pools)[:, :2].ravel(), np.array(pools)[:, 2].repeat(2)


def calibrate_votes(votes: np.ndarray, curve: CalibrationCurve) -> np.ndarray:
    """Map votes to probabilities. Between two steps of the curve, smoothstep interpolation favours the nearer one."""
    positions = np.arange(len(curve[0]))
    step, fraction = np.divmod(np.interp(votes, curve[0], positions), 1)
    return np.interp(step + fraction**2 * (3 - 2 * fraction), positions, curve[1])


def _group_by_text(rows: np.ndarray, n_texts: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(rows, minlength=n_texts)).astype(np.int32),
        values,
    )


def _score_texts(
    space: TfidfVectorizer, voters: KnnIndex, curve: CalibrationCurve, texts: pa.Array
) -> pa.Array:
    n_texts = len(texts)
    vectors = space.unit_vectors(texts)
    nearest = voters.nearest(vectors, n_texts)
    scores = calibrate_votes(voters.votes(nearest, n_texts), curve)
    is_boosted = vectors.columns < space.emphasised
    is_evidence = concat_ranges(0, np.bincount(nearest.rows)) < MAX_EVIDENCE_ITEMS
    terms = _group_by_text(
        vectors.rows[is_boosted],
        n_texts,
        space.vocabulary.take(vectors.columns[is_boosted]),
    )
    rows, example_indices, cosines = (column[is_evidence] for column in nearest)
    evidence_fields = [
        voters.ids[example_indices],
        cosines,
        voters.labels[example_indices],
    ]
    evidence = _group_by_text(
        rows,
        n_texts,
        pa.StructArray.from_arrays(evidence_fields, ["doc_id", "cosine", "toxic"]),
    )
    return pa.StructArray.from_arrays(
        [scores, terms, evidence], ["score", "terms", "evidence"]
    )


@dataclass(frozen=True)
class ToxicityModel:
    space: TfidfVectorizer
    electorate: KnnIndex
    curve: CalibrationCurve

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_examples: int = MAX_EXAMPLES,
        indexed_per_label: int = INDEXED_PER_LABEL,
        neighbours: int = NEIGHBOURS,
    ) -> Self:
        """Fit the model, learning term boosts from at most `max_examples` texts sampled by `labelled_texts`.

        Of those, up to `indexed_per_label` examples per class are indexed in full. That limit bounds the data sent to
        the tasks, and scoring time per text grows with it. Near-duplicate examples are excluded from both steps.
        Document frequencies are computed over all of `docs`.
        """
        with staging_scope(docs.sparkSession):
            examples = with_is_original(
                labelled_texts(docs, labels, label, max_examples)
            ).where("is_original")
            class_counts = examples.agg(
                F.count_if(~F.col("label")), F.count_if("label")
            ).first()
            clean_df, toxic_df = (
                bounded_sample(
                    examples.where(F.col("label") == bool(class_id)),
                    count,
                    indexed_per_label,
                    "text",
                )
                for class_id, count in enumerate(class_counts)
            )
            sample = clean_df.union(toxic_df).toArrow().sort_by("doc_id")
            boosts = compute_term_boosts(examples)
        return cls.of(
            sample,
            TfidfVectorizer.of(sample["text"].combine_chunks(), boosts, docs),
            class_counts,
            neighbours,
        )

    @classmethod
    def of(
        cls,
        examples: pa.Table,
        space: TfidfVectorizer,
        class_counts: tuple[int, int],
        neighbours: int,
    ) -> Self:
        """Index and calibrate on examples sampled from a population with the given (clean, toxic) `class_counts`."""
        labels = np.asarray(examples["label"], bool)
        parts = []
        row_offset = 0
        for texts in portions(examples["text"].combine_chunks()):
            chunk_vectors = space.unit_vectors(texts)
            parts.append(chunk_vectors._replace(rows=chunk_vectors.rows + row_offset))
            row_offset += len(texts)
        vectors = SparseEntries(*map(np.concatenate, zip(*parts)))
        index = KnnIndex(
            vectors,
            len(space.vocabulary),
            examples["doc_id"].to_numpy(),
            labels,
            neighbours,
        )
        if not labels.any():
            return cls(space, index, (np.zeros(1), np.zeros(1)))
        class_weights = np.array(class_counts) / np.maximum(
            np.bincount(labels, minlength=2), 1
        )
        votes = index.votes(index.nearest_others(vectors), len(labels))
        return cls(
            space,
            index,
            _fit_isotonic_curve(votes, labels, class_weights[labels.astype(int)]),
        )

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's `score` (0 to 1), its boosted `terms`, and its nearest examples as `evidence`.

        Each example has a `doc_id`, a `cosine` similarity and a `toxic` flag. Ties are broken by id. A text that is
        null, empty or shares no word with any example gets no evidence and the lowest score. Identical texts get
        identical scores. If no example was toxic, every score is 0. No shuffle is required.
        """
        score_fn = partial(_score_texts, self.space, self.electorate, self.curve)
        return map_texts(
            score_fn,
            f"struct<score double, terms array<string>, evidence {_EVIDENCE_TYPE}>",
            text,
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows whose toxicity score is below `threshold`."""
        return docs.where(self.assess()["score"] < threshold)
