"""Text quality classifier: gradient-boosted trees over document-level text statistics.

The features need no word list, so they work for any space-delimited language. They capture common signs of
low-quality web text: unusual character distributions, repeated words, phrases and lines, and non-sentence lines.
Scoring is row-wise, so it needs no shuffle and identical texts get identical scores.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from trawline.llm.boosting import Forest
from trawline.llm.examples import MAX_EXAMPLES, labelled_texts
from trawline.llm.texts import TokenizedTexts, count_pairs, map_texts, to_utf8
from trawline.plans.staging import staging_scope

BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "separators": b"|/\\_=-",
    "symbols": b"#$%&*+@^~`",
    "beyond_ascii": bytes(range(128, 256)),
}
SHORT_WORD_CHARS, LONG_WORD_CHARS = 3, 15
SHORT_LINE_CHARS = 30
PHRASE_WORDS = 3


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _mean_per_text(
    tokens: TokenizedTexts, token_values: pa.Array | np.ndarray
) -> np.ndarray:
    """Average `token_values`, which has one value per distinct token, over each text's tokens (words or lines)."""
    values = np.asarray(token_values, np.float64)[tokens.ids]
    return _safe_ratio(
        np.bincount(tokens.owners, values, len(tokens.per_text)), tokens.per_text
    )


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_utf8(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:])]
    )[:-1]
    sizes = np.diff(offsets)
    byte_freqs = _safe_ratio(counts, sizes[:, None])
    entropy = (byte_freqs * np.log2(1 / np.where(counts, byte_freqs, 1))).sum(axis=1)
    class_ratios = {
        name: _safe_ratio(counts[:, list(members)].sum(axis=1), sizes)
        for name, members in BYTE_CLASSES.items()
    }
    return {"bytes": sizes, "byte_entropy": entropy, **class_ratios}


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lengths = pc.utf8_length(words.spellings).to_numpy()
    text_indices, _, counts = count_pairs(words.owners, words.ids)
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, text_indices, counts)
    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    return {
        "words": words.per_text,
        "word_length": _mean_per_text(words, lengths),
        "short_words": _mean_per_text(words, lengths <= SHORT_WORD_CHARS),
        "long_words": _mean_per_text(words, lengths >= LONG_WORD_CHARS),
        "plain_words": _mean_per_text(words, pc.utf8_is_alpha(words.spellings)),
        "shouted_words": _mean_per_text(words, pc.utf8_is_upper(words.spellings)),
        "distinct_words": _safe_ratio(
            np.bincount(text_indices, minlength=len(texts)), words.per_text
        ),
        "commonest_word": _safe_ratio(max_word_counts, words.per_text),
        "echoed_words": _safe_ratio(
            np.bincount(words.owners[1:][repeats_previous], minlength=len(texts)),
            words.per_text,
        ),
        "distinct_phrases": _safe_ratio(
            words.distinct_shingles(PHRASE_WORDS)[1], words.per_text - PHRASE_WORDS + 1
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(lines.spellings).to_numpy()
    text_indices, line_ids, counts = count_pairs(lines.owners, lines.ids)
    repeated_chars = np.bincount(
        text_indices, (counts - 1) * lengths[line_ids], len(texts)
    )
    return {
        "lines": lines.per_text,
        "line_length": _mean_per_text(lines, lengths),
        "short_lines": _mean_per_text(lines, lengths <= SHORT_LINE_CHARS),
        "finished_lines": _mean_per_text(
            lines, pc.match_substring_regex(lines.spellings, r"""[.!?"'。]\s*$""")
        ),
        "distinct_lines": _safe_ratio(
            np.bincount(text_indices, minlength=len(texts)), lines.per_text
        ),
        "repeated_line_chars": _safe_ratio(
            repeated_chars, pc.utf8_length(texts).to_numpy()
        ),
    }


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named statistics for non-null texts. All are counts, means or ratios, and all are 0 for an empty text."""
    return (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )


STATISTICS = tuple(text_statistics(pa.array([""])))


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float64)


def statistics(text: Column | str = "text") -> Column:
    """Return a struct column with one double field for each name in `STATISTICS`."""
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return map_texts(
        lambda texts: pa.StructArray.from_arrays(_feature_matrix(texts).T, STATISTICS),
        f"struct<{fields}>",
        text,
    )


@dataclass(frozen=True)
class QualityModel:
    forest: Forest

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_examples: int = MAX_EXAMPLES,
    ) -> Self:
        """Train on at most `max_examples` labelled texts, selected by `labelled_texts`.

        Features are computed on the executors, so the texts themselves are not collected to the driver.
        """
        with staging_scope(docs.sparkSession):
            examples = labelled_texts(docs, labels, label, max_examples)
            sample = (
                examples.select("doc_id", "label", statistics().alias("measured"))
                .toArrow()
                .sort_by("doc_id")
            )
        features = np.column_stack(
            [column.to_numpy() for column in sample["measured"].flatten()]
        )
        return cls(Forest.fit(features, sample["label"].to_numpy().astype(np.float64)))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is high quality, or 0.5 if the model had no training examples.

        The score depends only on the text, so duplicates score the same. Empty texts get no special handling.
        """
        forest = self.forest
        return map_texts(
            lambda texts: pa.array(forest.predict(_feature_matrix(texts))),
            "double",
            text,
        )
