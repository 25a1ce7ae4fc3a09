"""Vectorised byte-pair encoding (BPE) merges over batches of independent fragments."""

import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np

from trawline.llm.texts import changes, lengths_to_offsets, lengths_to_run_ids

# Fragments up to this length are merged in vectorised passes. Longer ones would need too many, so each uses a heap.
SHORT_FRAGMENT_LENGTH = 48


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules.

    `pairs` packs two token ids into each integer, sorted ascending and ending with a sentinel that matches nothing.
    `products` holds the merged token ids, indexed by rank.
    """

    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, merges: list[list[str]], vocab: dict[str, int]) -> Self:
        ranks = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        pairs, ranks = np.array(
            [*sorted(ranks.items()), (2**63 - 1, len(merges))], np.int64
        ).T.copy()
        return cls(
            pairs,
            ranks,
            np.array([vocab[left + right] for left, right in merges], np.int32),
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge fragments of the given lengths and return the concatenated token ids and each fragment's token count.

        Within a fragment, the lowest-ranked pair is merged first, and ties go to the leftmost pair.
        """
        ids = symbols.astype(np.int64)
        fragment_ids = lengths_to_run_ids(lengths)
        offsets = lengths_to_offsets(lengths)
        self._merge_in_step(
            ids,
            fragment_ids,
            np.flatnonzero(lengths[fragment_ids] <= SHORT_FRAGMENT_LENGTH),
        )
        for fragment in np.flatnonzero(lengths > SHORT_FRAGMENT_LENGTH):
            span = slice(offsets[fragment], offsets[fragment + 1])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        return ids[ids >= 0].astype(np.int32), np.bincount(
            fragment_ids[ids >= 0], minlength=len(lengths)
        )

    def _merge_in_step(
        self, ids: np.ndarray, fragment_ids: np.ndarray, active: np.ndarray
    ) -> None:
        """Apply one merge per unfinished fragment per pass, in place. The right token of a merged pair becomes -1."""
        no_merge = len(self.products)
        while len(active):
            tokens = ids[active]
            starts = np.flatnonzero(changes(fragment_ids[active]))
            pairs = tokens << 32 | np.roll(tokens, -1)
            pair_idx = np.searchsorted(self.pairs, pairs)
            ranks = np.where(
                self.pairs[pair_idx] == pairs, self.ranks[pair_idx], no_merge
            )
            ranks[starts - 1] = no_merge
            min_rank, min_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts), 2**32
            )
            merge_idx = min_idx[min_rank < no_merge]
            ids[active[merge_idx]], ids[active[merge_idx + 1]] = (
                self.products[ranks[merge_idx]],
                -1,
            )
            active = active[
                np.repeat(min_rank < no_merge, np.diff(starts, append=len(active)))
                & (ids[active] >= 0)
            ]

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge a single fragment in O(n log n). Heap entries whose pair has changed are stale and are skipped."""
        ids, get_rank = [*symbols, -1], self._rank_of.get
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(ids) + 1))
        ranks = (get_rank(left << 32 | right) for left, right in pairwise(symbols))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank(ids[pos] << 32 | ids[right_pos]) != rank:
                continue
            ids[pos], ids[right_pos] = int(self.products[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left in (prev_pos[pos], pos):
                if (
                    left >= 0
                    and (new_rank := get_rank(ids[left] << 32 | ids[next_pos[left]]))
                    is not None
                ):
                    heapq.heappush(heap, (new_rank, left))
        return ids[:-1]
