"""Parity sketches of shingle sets, and the filtering bounds implied by a Jaccard threshold.

Every shingle flips the bit selected by its hash (Mitzenmacher, Pagh and Pham, 2014). Shingles common to two sets cancel
out, so the Hamming distance between their sketches never exceeds the size of their symmetric difference.

Sketches are used at two widths. A full-width sketch has one bit per 64-bit hash and is split into equal parts, each
keyed by an XOR over its set bits. Sets that differ in d shingles differ in at most d parts, so by the pigeonhole
principle they agree in one of any d + 1. A folded sketch has a few bits per shingle and prunes most pairs on its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trawline.llm.texts import (
    GOLDEN_RATIO_64,
    TokenizedTexts,
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_utf8,
)

# Minimum ratio between the upper bounds of consecutive size bands.
BAND_GROWTH = Fraction(3, 2)
# Sketches have more parts than the pigeonhole principle requires, so that high-frequency keys can be dropped.
PARTS_PER_DIFFERENCE = 1.5
EXTRA_PARTS = 12
FOLDED_BITS_PER_SHINGLE = 4
WORDS_PER_BATCH = 2**17


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their sets of `shingle_words`-word shingles have a Jaccard index of at least `threshold`.

    Words are delimited by spaces and U+0009 to U+000D. Only ASCII letters are lower-cased.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def band_tops(self) -> np.ndarray:
        """The maximum set size of each band. Matching sets fall in the same or adjacent bands."""
        growth = max(BAND_GROWTH, 1 / Fraction(*self._ratio))
        upper_bounds = [8]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(int(upper_bounds[-1] * growth) + 1)
        return np.array(upper_bounds)

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return (sizes * numerator + denominator - 1) // denominator

    def largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._ratio
        return sizes * denominator // numerator

    def allowed_difference(self, size_sums: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets with the given combined size still match."""
        numerator, denominator = self._ratio
        return size_sums * (denominator - numerator) // (denominator + numerator)


@dataclass(frozen=True)
class ShingleSets:
    """The sorted shingle hashes of each text in a batch, concatenated, and the size of each set."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, rule: SimilarityRule) -> Self:
        return cls(
            *TokenizedTexts.of(pc.ascii_lower(texts)).distinct_shingles(
                rule.shingle_words
            )
        )

    @cached_property
    def members(self) -> list[np.ndarray]:
        return np.split(self.hashes, np.cumsum(self.sizes))[:-1]

    @cached_property
    def digests(self) -> np.ndarray:
        """A 128-bit digest of each set, as two 64-bit integers. Equal sets have equal digests."""
        return np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, self.members)), np.int64
        ).reshape(-1, 2)

    def sketches(self) -> pa.Array:
        """Return each set's sketch as bytes, folded to a power-of-two width based on the set's size."""
        word_counts = 1 << np.frexp(FOLDED_BITS_PER_SHINGLE * self.sizes // 64)[
            1
        ].astype(np.int64)
        word_offsets = lengths_to_offsets(word_counts)
        bit_idx = self.hashes.view(np.int64) & np.repeat(
            64 * word_counts - 1, self.sizes
        )
        bit_idx += np.repeat(64 * word_offsets[:-1], self.sizes)
        packed = np.zeros(word_offsets[-1], np.int64)
        np.bitwise_xor.at(packed, bit_idx >> 6, 1 << (bit_idx & 63))
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(word_counts),
            [None, *map(pa.py_buffer, (8 * word_offsets, packed))],
        )

    def folded(self) -> np.ndarray:
        return fold_to_common_width(self.sketches())


def fold_to_common_width(sketches: pa.Array) -> np.ndarray:
    """XOR-fold all sketches to the width of the narrowest, and return them as rows of 64-bit words."""
    data, offsets = to_utf8(sketches)
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(
        data.view(np.uint64).reshape(-1, width // 8), offsets[:-1] // width
    )


def candidate_pair_mask(
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Return a boolean matrix of the pairs that pass the size filter and the folded-sketch Hamming distance filter."""
    distances = np.zeros((len(left), len(right)), np.int32)
    step = WORDS_PER_BATCH // distances.size + 1
    for start in range(0, left.shape[1], step):
        diff_bits = (
            left.T[start : start + step, :, None]
            ^ right.T[start : start + step, None].copy()
        )
        distances += np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)
    left_sizes = left_sizes[:, None]
    return np.maximum(
        distances, np.abs(left_sizes - right_sizes)
    ) <= rule.allowed_difference(left_sizes + right_sizes)


@dataclass(frozen=True)
class Sketches:
    """Full-width sketches: one per set in its own size band, and one in the band below if a match could fall there.

    Sketch n belongs to text `texts[n]`, has the even id `ids[n]`, which is the same for equal sets, and has
    `key_counts[n]` entries in `keys`, one per part. Under any global key ordering, matching sets still share a key
    after each drops its last `spare[n]` keys (prefix filtering).
    """

    texts: np.ndarray
    ids: np.ndarray
    spare: np.ndarray
    key_counts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, rule: SimilarityRule) -> Self:
        own_bands, min_bands = (
            np.searchsorted(rule.band_tops, n)
            for n in (sets.sizes, rule.smallest_partner(sets.sizes))
        )
        band_counts = np.where(sets.sizes > 0, own_bands - min_bands + 1, 0)
        text_idx = lengths_to_run_ids(band_counts)
        bands = concat_ranges(min_bands, band_counts)
        sizes = sets.sizes[text_idx]
        upper_bounds = rule.band_tops[bands]
        # A pair is compared in the band of its smaller set, whose size bounds the pair's symmetric difference.
        capped_sizes = np.minimum(sizes, upper_bounds)
        min_keys = rule.largest_partner(capped_sizes) - capped_sizes + 1
        part_counts = (
            PARTS_PER_DIFFERENCE * (rule.largest_partner(upper_bounds) - upper_bounds)
        ).astype(np.int64) + EXTRA_PARTS

        hashes = sets.hashes[
            concat_ranges(lengths_to_offsets(sets.sizes)[text_idx], sizes)
        ]
        part_offsets = lengths_to_offsets(part_counts)
        high_bits = (hashes >> np.uint64(33)).view(np.int64)
        part_idx = np.repeat(part_offsets[:-1], sizes) + (
            high_bits * np.repeat(part_counts, sizes) >> 31
        )
        run_starts = np.flatnonzero(changes(part_idx))
        keys = concat_ranges(bands << 40, part_counts).view(np.uint64) * GOLDEN_RATIO_64
        keys[part_idx[run_starts]] ^= np.bitwise_xor.reduceat(
            hashes * GOLDEN_RATIO_64, run_starts
        )

        # Empty parts collide across texts, so they only pad sketches with too few non-empty parts, lowest index first.
        is_empty = np.ones(len(keys), bool)
        is_empty[part_idx[run_starts]] = False
        empty_cumsum = lengths_to_offsets(is_empty)
        non_empty_counts = part_counts - np.diff(empty_cumsum[part_offsets])
        key_counts = np.maximum(non_empty_counts, min_keys)
        is_padding = empty_cumsum[:-1] < np.repeat(
            empty_cumsum[part_offsets[:-1]] + key_counts - non_empty_counts, part_counts
        )
        ids = (sets.digests[text_idx, 0] ^ bands) << 1
        return cls(
            text_idx,
            ids,
            key_counts - min_keys,
            key_counts,
            keys[~is_empty | is_padding].view(np.int64),
        )


def verified_links(
    sets: ShingleSets, rule: SimilarityRule, groups: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield the matching pairs of sets that belong to different `groups`, with their Jaccard index.

    The caller may merge groups in place while iterating; pairs that end up in the same group are then skipped.
    """
    order = np.argsort(sets.sizes, kind="stable")
    ends = np.searchsorted(
        sets.sizes[order], rule.largest_partner(sets.sizes[order]), side="right"
    )
    folded = sets.folded()
    for i in range(np.count_nonzero(sets.sizes == 0), len(order) - 1):
        current = order[i]
        candidates = order[i + 1 : ends[i]]
        candidates = candidates[groups[candidates] != groups[current]]
        distances = np.bitwise_count(folded[candidates] ^ folded[current]).sum(
            axis=1, dtype=np.int64
        )
        is_near = distances <= rule.allowed_difference(
            sets.sizes[current] + sets.sizes[candidates]
        )
        for candidate in candidates[is_near][
            np.argsort(distances[is_near], kind="stable")
        ].tolist():
            if groups[candidate] != groups[current]:
                merged = np.concatenate(
                    (sets.members[current], sets.members[candidate])
                )
                merged.sort(kind="stable")
                intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
                if len(merged) - 2 * intersection_size <= rule.allowed_difference(
                    len(merged)
                ):
                    yield current, candidate, intersection_size / (
                        len(merged) - intersection_size
                    )
