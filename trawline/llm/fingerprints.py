"""Document fingerprinting with polynomial prefix hashes.

A text's code points are the coefficients of a polynomial, evaluated modulo three primes. The array of prefix hashes
gives the hash of any span in constant time (Karp and Rabin, 1987), so spans can be compared without scanning them, and
a binary search finds the longest common extension of two positions. Different spans collide on the 93-bit hash only by
chance; the bases are public, so the hash is not resistant to deliberately crafted collisions.

Positions are zero-based code point offsets, and null texts are treated as empty. All functions are row-wise, so there
is no shuffle and duplicate rows get identical results. A task needs 20 bytes of memory per code point in a row's texts,
and a comparison needs about 80 more per code point between the first and last edit.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from trawline.llm.texts import whole_text

# The three largest primes below 2**31, each with an arbitrary base.
HASH_PARAMS = (
    (2_147_483_647, 1_540_483_477),
    (2_147_483_629, 1_103_515_245),
    (2_147_483_587, 1_812_433_253),
)
# A code point times a power is below 2**52, so this many terms can be summed without overflow.
ROW_LENGTH = 4096
# Minimum match length between two edits, in code points. Unrelated texts share shorter spans by chance.
ANCHOR_LENGTH = 16

_MATCH_TYPE = "struct<fingerprint string, common_prefix bigint, common_suffix bigint, likeness double>"
_PRIMES = np.array([[prime] for prime, _ in HASH_PARAMS], np.uint64)
_POWERS = np.array(
    [
        [pow(base, n, prime) for n in range(ROW_LENGTH + 1)]
        for prime, base in HASH_PARAMS
    ],
    np.uint64,
)
_INVERSE_POWERS = np.array(
    [
        [pow(base, -n, prime) for n in range(ROW_LENGTH)]
        for prime, base in HASH_PARAMS[:2]
    ],
    np.uint64,
)


class PrefixHashes:
    """Polynomial hashes of every prefix of a text."""

    def __init__(self, text: str):
        self.length = len(text)
        # Add one so that trailing NUL characters affect the hash.
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
        self._sums = np.zeros((len(HASH_PARAMS), self.length + 1), np.uint32)
        scale = _POWERS[:, :1]
        for start in range(0, self.length, ROW_LENGTH):
            chunk = code_points[start : start + ROW_LENGTH]
            sums = np.cumsum(_POWERS[:, : len(chunk)] * chunk, axis=1) % _PRIMES
            if start:
                scale = scale * _POWERS[:, -1:] % _PRIMES
                sums = (sums * scale + self._sums[:, start : start + 1]) % _PRIMES
            self._sums[:, start + 1 : start + 1 + len(chunk)] = sums

    @property
    def fingerprint(self) -> str:
        """The length and hash of the full text, as 32 hexadecimal digits."""
        return "".join(
            f"{value:08x}" for value in (self.length, *self._sums[:, -1].tolist())
        )

    def span_equals(
        self, start: int, other: Self, other_start: int, length: int
    ) -> bool:
        """Check whether the spans of `length` code points at the given starts are both in bounds and equal."""
        if (
            min(start, other_start, length) < 0
            or start + length > self.length
            or other_start + length > other.length
        ):
            return False
        for i, (prime, base) in enumerate(HASH_PARAMS):
            self_hash = self._sums.item(i, start + length) - self._sums.item(i, start)
            other_hash = other._sums.item(i, other_start + length) - other._sums.item(
                i, other_start
            )
            # Each difference includes a factor of base**start, so scale the earlier span to align with the later one.
            earlier, later = (
                (self_hash, other_hash)
                if start < other_start
                else (other_hash, self_hash)
            )
            if (earlier * pow(base, abs(start - other_start), prime) - later) % prime:
                return False
        return True

    def extension(
        self, pos: int, other: Self, other_pos: int, backwards: bool = False
    ) -> int:
        """Return the number of matching code points after the given positions, or before them if `backwards`."""
        low = 0
        high = (
            min(pos, other_pos)
            if backwards
            else min(self.length - pos, other.length - other_pos)
        )
        while low < high:
            # Most positions mismatch immediately, so test a single code point first.
            length = (low + high + 1) // 2 if low else 1
            shift = length if backwards else 0
            if self.span_equals(pos - shift, other, other_pos - shift, length):
                low = length
            else:
                high = length - 1
        return low

    def _anchor_hashes(self, start: int, end: int) -> np.ndarray:
        """Return a 62-bit hash per `ANCHOR_LENGTH` span in a range, comparable only across ranges with equal `start`."""
        hashes = np.empty(end - start - ANCHOR_LENGTH + 1, np.uint64)
        primes = _PRIMES[:2]
        for offset in range(0, len(hashes), ROW_LENGTH):
            sums = self._sums[:2, start + offset : end + 1][
                :, : ROW_LENGTH + ANCHOR_LENGTH
            ]
            spans = sums[:, ANCHOR_LENGTH:] + primes - sums[:, :-ANCHOR_LENGTH]
            spans = spans * _INVERSE_POWERS[:, : spans.shape[1]] % primes
            if offset:
                spans = (
                    spans
                    * np.array(
                        [
                            [pow(base, -offset, prime)]
                            for prime, base in HASH_PARAMS[:2]
                        ],
                        np.uint64,
                    )
                    % primes
                )
            hashes[offset : offset + ROW_LENGTH] = spans[0] << 31 | spans[1]
        return hashes

    def _common_middle(self, other: Self, prefix: int, suffix: int) -> int:
        """Count the code points that match, in order, between the common prefix and suffix.

        After each mismatch, realign on the matching anchor that skips the fewest code points in total, then extend it.
        """
        if min(self.length, other.length) - prefix - suffix < ANCHOR_LENGTH:
            return 0
        self_hashes, other_hashes = (
            text._anchor_hashes(prefix, text.length - suffix) for text in (self, other)
        )
        sorted_other = np.sort(other_hashes)
        sorted_self = np.sort(self_hashes)
        # Fast path: most pairs share no span, which is much cheaper to check without tracking positions.
        if not (
            sorted_other.take(np.searchsorted(sorted_other, sorted_self), mode="clip")
            == sorted_self
        ).any():
            return 0
        other_positions = np.argsort(other_hashes, kind="stable")
        other_hashes = sorted_other
        starts = np.searchsorted(other_hashes, self_hashes)
        match_positions = np.flatnonzero(
            other_hashes.take(starts, mode="clip") == self_hashes
        )
        starts, ends = starts[match_positions], np.searchsorted(
            other_hashes, self_hashes[match_positions], "right"
        )

        def find_next_anchor(pos: int, other_pos: int) -> tuple[int, int] | None:
            anchor, best_cost = None, math.inf
            for i in range(bisect_left(match_positions, pos), len(match_positions)):
                if match_positions[i] + other_pos >= best_cost:
                    break
                j = bisect_left(other_positions, other_pos, starts[i], ends[i])
                if j < ends[i] and match_positions[i] + other_positions[j] < best_cost:
                    anchor = match_positions.item(i), other_positions.item(j)
                    best_cost = sum(anchor)
            return anchor

        matched = pos = other_pos = 0
        while anchor := find_next_anchor(pos, other_pos):
            pos, other_pos = (position + ANCHOR_LENGTH for position in anchor)
            remaining = (
                min(self.length - pos, other.length - other_pos) - prefix - suffix
            )
            extension = min(
                self.extension(prefix + pos, other, prefix + other_pos), remaining
            )
            matched, pos, other_pos = (
                matched + ANCHOR_LENGTH + extension,
                pos + extension,
                other_pos + extension,
            )
        return matched

    def match(self, other: Self) -> dict:
        prefix = self.extension(0, other, 0)
        suffix = self.extension(self.length, other, other.length, backwards=True)
        shorter, longer = sorted((self.length, other.length))
        matched = prefix + self._common_middle(other, prefix, suffix) + suffix
        similarity = min(matched, shorter) / longer if longer else 1.0
        return dict(
            fingerprint=other.fingerprint,
            common_prefix=prefix,
            common_suffix=suffix,
            likeness=similarity,
        )


def _iter_prefix_hashes(texts: Iterable[pa.Scalar]) -> Iterator[PrefixHashes]:
    return (PrefixHashes(text.as_py()) for text in texts)


def fingerprint(text: Column | str) -> Column:
    """Return a fingerprint of 32 hexadecimal digits. Identical texts have the same fingerprint."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.fingerprint for hashes in _iter_prefix_hashes(texts)], pa.string()
        )

    return F.arrow_udf(fingerprint_batch, "string")(whole_text(text))


def spans_equal(
    left: Column | str,
    left_start: Column | str,
    right: Column | str,
    right_start: Column | str,
    length: Column | str,
) -> Column:
    """Check whether two texts contain the same span at the given starts.

    Returns false if either span is out of bounds, and null if a start or the length is null.
    """

    def compare_spans(
        lefts: pa.Array,
        left_starts: pa.Array,
        rights: pa.Array,
        right_starts: pa.Array,
        lengths: pa.Array,
    ) -> pa.Array:
        rows = zip(
            _iter_prefix_hashes(lefts),
            left_starts.to_pylist(),
            _iter_prefix_hashes(rights),
            right_starts.to_pylist(),
            lengths.to_pylist(),
        )
        return pa.array(
            [None if None in row else PrefixHashes.span_equals(*row) for row in rows],
            pa.bool_(),
        )

    return F.arrow_udf(compare_spans, "boolean")(
        whole_text(left), left_start, whole_text(right), right_start, length
    )


def common_extension_length(
    left: Column | str,
    left_pos: Column | str,
    right: Column | str,
    right_pos: Column | str,
    backwards: bool = False,
) -> Column:
    """Return the number of matching code points after a position in each text, or before it if `backwards`.

    Returns 0 if a position is out of bounds, and null if a position is null.
    """

    def compute_extensions(
        lefts: pa.Array,
        left_positions: pa.Array,
        rights: pa.Array,
        right_positions: pa.Array,
    ) -> pa.Array:
        rows = zip(
            _iter_prefix_hashes(lefts),
            left_positions.to_pylist(),
            _iter_prefix_hashes(rights),
            right_positions.to_pylist(),
        )
        return pa.array(
            [
                None if None in row else PrefixHashes.extension(*row, backwards)
                for row in rows
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_extensions, "bigint")(
        whole_text(left), left_pos, whole_text(right), right_pos
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Compare a text with one or more others, returning a struct of its `fingerprint`, `n_chars` and `matches`.

    Each match has the other text's `fingerprint`, the lengths of the `common_prefix` and `common_suffix` (all edits lie
    between them), and a `likeness` score: the fraction of the longer text covered by the prefix, the suffix and the
    in-order common spans of at least `ANCHOR_LENGTH` between them. Identical texts score 1.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            dict(
                fingerprint=source.fingerprint,
                n_chars=source.length,
                matches=[source.match(other) for other in rest],
            )
            for source, *rest in zip(*map(_iter_prefix_hashes, columns))
        )

    return_type = (
        f"struct<fingerprint string, n_chars bigint, matches array<{_MATCH_TYPE}>>"
    )
    return F.arrow_udf(compare_batch, return_type)(*map(whole_text, (text, *others)))
