"""Helpers for processing text columns as NumPy arrays, in chunks that limit memory use per task."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

PORTION_BYTES = 2**20
# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def whole_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, one chunk at a time."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in portions(texts)])

    return F.arrow_udf(apply_in_chunks, result_type)(whole_text(text))


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their start offsets, followed by the final end offset."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes of `data` between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def portions(texts: pa.Array, chunk_bytes: int = PORTION_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of texts. All texts in a chunk start within `chunk_bytes` bytes of each other."""
    split_points = np.flatnonzero(np.diff(to_utf8(texts)[1][:-1] // chunk_bytes)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts[start:end]
    # Python workers are reused and would otherwise retain the peak memory of any earlier job.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (major, minor) index pairs in ascending order, with the count of each."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    run_starts = np.flatnonzero(changes(packed))
    return (
        packed[run_starts] >> 32,
        packed[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(packed)),
    )


def normalize_letters(texts: pa.Array, digits: bool = False) -> pa.Array:
    """Lowercase texts and replace all but letters, combining marks and (optionally) ASCII digits with spaces."""
    allowed = b"abcdefghijklmnopqrstuvwxyz" + b"0123456789" * digits
    lookup = np.array(
        [byte if byte in allowed or byte >= 128 else ord(" ") for byte in range(256)],
        np.uint8,
    )
    data, offsets = to_utf8(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM]", " "))
    )
    return from_utf8(lookup[data], offsets)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order: `ids` index into `spellings`, and `owners` index into the texts."""

    spellings: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> Self:
        """Build from one list of words per text, dropping empty strings."""
        strings = word_lists.flatten()
        encoded = strings.dictionary_encode()
        is_word = pc.binary_length(strings).to_numpy() > 0
        text_indices = lengths_to_run_ids(pc.list_value_length(word_lists).to_numpy())[
            is_word
        ]
        word_counts = np.bincount(text_indices, minlength=len(word_lists))
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_word],
            text_indices,
            word_counts,
        )

    def distinct_shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct `width`-word shingles, and the count per text.

        A text shorter than `width` produces a single shingle of all its words. A text with no words produces none.
        """
        word_bytes = self.spellings.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        offsets = lengths_to_offsets(np.maximum(self.per_text, width))
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[concat_ranges(offsets[:-1], self.per_text)] = word_hashes[self.ids]
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(rolling_hashes)]
            )

        counts = np.where(
            self.per_text > 0, np.maximum(self.per_text - width + 1, 1), 0
        )
        hashes = rolling_hashes[concat_ranges(offsets[:-1], counts)]
        text_indices = lengths_to_run_ids(counts)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:end].sort()
        is_first = changes(hashes, text_indices)
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(counts)
        )
