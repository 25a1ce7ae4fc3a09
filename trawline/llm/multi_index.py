"""Binary quantisation of vectors and exact Hamming range search using multi-index hashing.

Codes are split into m substrings, with one hash table per substring (Norouzi, Punjani and Fleet, 2012). If two codes
differ in at most r = a * m + b bits, then by the pigeonhole principle one of the first b + 1 substrings differs in at
most a bits, or one of the others in at most a - 1. A search therefore probes only the buckets within those distances.

The tables are distributed across the cluster. A *shard* holds the buckets of one table that share a key prefix, and a
query is routed only to shards whose prefix is within its search radius. Oversized shards are split into several cells.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.cells import CellQueryHandler, cogroup_by_cell, slice_by_cost
from trawline.llm.texts import (
    changes,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_utf8,
)
from trawline.plans.staging import CountedRows, stage

ROTATION_STEPS = 30
# Log2 of the codes per bucket and per shard, assuming a uniform distribution, and the size limit for a cell.
BUCKET_BITS, SHARD_BITS = 1, 16
MAX_CELL_CODES = 2**18
MIN_SUBSTRING_BITS, MAX_SUBSTRING_BITS = 8, 40
PAIRS_AT_ONCE = 2**17

# A cell id is the shard id followed by this many bits for the cell's index within the shard.
_CELL_BITS = 24


def learn_rotation(unit_vectors: np.ndarray, bits: int) -> np.ndarray:
    """Learn a rotation that aligns unit vectors with hypercube vertices, minimising the sign quantisation error.

    This is iterative quantisation (Gong and Lazebnik, 2011) without centring, which would distort the angles.
    """
    initial = target = np.random.default_rng(0).standard_normal(
        (unit_vectors.shape[1], bits)
    )
    for _ in range(ROTATION_STEPS):
        left, _, right = np.linalg.svd(target, full_matrices=False)
        rotation = left @ right
        # Adding the random initial matrix regularises directions that a small sample leaves undetermined.
        target = unit_vectors.T @ np.sign(unit_vectors @ rotation) + initial
    return rotation


def pack_codes(bits: np.ndarray) -> pa.Array:
    """Pack each row of a boolean matrix into bytes, padded to whole 64-bit words."""
    packed = np.packbits(
        np.hstack((bits, np.zeros((len(bits), -bits.shape[1] % 64), bool))), axis=1
    )
    return pa.Array.from_buffers(
        pa.binary(packed.shape[1]), len(packed), [None, pa.py_buffer(packed)]
    ).cast("binary")


def _first_cell_id() -> Column:
    return F.shiftleft("shard", _CELL_BITS)


def _bit_flip_masks(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all masks of the given width sorted by popcount, and the cumulative number of masks per popcount."""
    popcounts = np.bitwise_count(np.arange(2**bits))
    return np.argsort(popcounts, kind="stable"), np.cumsum(np.bincount(popcounts))


@dataclass(frozen=True)
class SubstringLayout:
    """Splits codes of `bits` bits into keys of `width` bits. A key's low `local` bits select a bucket in its shard."""

    bits: int
    width: int
    local: int

    @classmethod
    def suiting(cls, bits: int, num_codes: int) -> Self:
        width = min(
            max(num_codes.bit_length() - BUCKET_BITS, MIN_SUBSTRING_BITS),
            MAX_SUBSTRING_BITS,
            bits,
        )
        return cls(bits, width, min(width, SHARD_BITS - BUCKET_BITS))

    @property
    def tables(self) -> int:
        return self.bits // self.width

    def words(self, codes: pa.Array) -> np.ndarray:
        return (
            to_utf8(codes)[0].view(np.uint64).reshape(len(codes), -(-self.bits // 64))
        )

    def keys(self, codes: pa.Array) -> np.ndarray:
        """Return each code's key in each table, prefixed with the table index."""
        bits = np.unpackbits(self.words(codes).view(np.uint8), axis=1)[
            :, : self.tables * self.width
        ]
        keys = bits.reshape(len(codes), self.tables, self.width) @ (
            1 << np.arange(self.width)
        )
        return np.arange(self.tables) << self.width | keys

    def budgets(self, radii: np.ndarray, table: np.ndarray | int) -> np.ndarray:
        """Return the bit flips allowed in a table's key for each radius; negative if the table can be skipped."""
        return (radii - table) // self.tables

    def missed_before(
        self, table: int, differences: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the code pairs, given as the XOR of their words, that no earlier table matches."""
        masks = self.words(
            pack_codes(
                np.arange(self.bits) // self.width == np.arange(self.tables)[:, None]
            )
        )
        unmatched = np.arange(len(radii))
        for earlier_table, mask in enumerate(masks[:table]):
            flips = sum(
                np.bitwise_count(differences[word, unmatched] & mask[word])
                for word in np.flatnonzero(mask)
            )
            unmatched = unmatched[flips > self.budgets(radii[unmatched], earlier_table)]
        return unmatched

    def probes(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Expand each query to one row per `shard` within its radius, with its `bucket` and remaining bit `flips`."""
        keys, (masks, mask_counts) = self.keys(
            queries["code"]
        ).ravel(), _bit_flip_masks(self.width - self.local)
        budgets = self.budgets(
            queries["radius"].to_numpy()[:, None], np.arange(self.tables)
        ).ravel()
        counts = np.where(
            budgets < 0, 0, mask_counts[np.clip(budgets, 0, len(mask_counts) - 1)]
        )
        for chunk in slice_by_cost(counts, PAIRS_AT_ONCE):
            key_idx = chunk.start + lengths_to_run_ids(counts[chunk])
            mask = masks[concat_ranges(0, counts[chunk])]
            shards, buckets = np.divmod(keys[key_idx], 2**self.local)
            routing = {
                "shard": shards ^ mask,
                "bucket": buckets,
                "flips": budgets[key_idx] - np.bitwise_count(mask),
            }
            repeated = queries.take(key_idx // self.tables)
            yield pa.record_batch(
                dict(zip(repeated.column_names, repeated.columns)) | routing
            )


class _CellIndex:
    """In-memory bucket index for one cell, which holds all or part of a shard's codes."""

    def __init__(self, entries: pa.Table, layout: SubstringLayout):
        buckets = entries["bucket"].to_numpy()
        order = np.lexsort((entries["row"].to_numpy(), buckets))
        self._rows = entries["row"].to_numpy()[order]
        self._substrings = layout
        self._words = layout.words(entries["code"].combine_chunks())[order].T.copy()
        self._table = (
            entries["cell"][0].as_py() >> _CELL_BITS + layout.width - layout.local
        )
        self._sizes = np.bincount(buckets, minlength=2**layout.local)
        self._starts, (self._masks, self._within) = lengths_to_offsets(
            self._sizes
        ), _bit_flip_masks(layout.local)

    def search(
        self, probes: pa.RecordBatch, blocks: int, nearest: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield the `rows` within the radius of each `query`, or if `nearest` is set, that many closest probed rows."""
        queries, radii, query_buckets = (
            probes[name].to_numpy() for name in ("query", "radius", "bucket")
        )
        words = self._substrings.words(probes["code"]).T.copy()
        counts = self._within[
            np.minimum(probes["flips"].to_numpy(), self._substrings.local)
        ]
        for chunk in slice_by_cost(counts, PAIRS_AT_ONCE):
            probe_idx = chunk.start + lengths_to_run_ids(counts[chunk])
            buckets = (
                query_buckets[probe_idx] ^ self._masks[concat_ranges(0, counts[chunk])]
            )
            sizes = self._sizes[buckets]
            for part in slice_by_cost(sizes, PAIRS_AT_ONCE):
                query_idx = np.repeat(probe_idx[part], sizes[part])
                entry_idx = concat_ranges(self._starts[buckets[part]], sizes[part])
                distances = np.zeros(len(entry_idx), np.int32)
                for entry_words, query_words in zip(self._words, words):
                    distances += np.bitwise_count(
                        entry_words.take(entry_idx) ^ query_words.take(query_idx)
                    )
                if nearest is None:
                    in_range = np.flatnonzero(distances <= radii[query_idx])
                    differences = (
                        self._words[:, entry_idx[in_range]]
                        ^ words[:, query_idx[in_range]]
                    )
                    hits = in_range[
                        self._substrings.missed_before(
                            self._table, differences, radii[query_idx[in_range]]
                        )
                    ]
                else:
                    hits = np.lexsort((distances, query_idx))[
                        concat_ranges(0, np.bincount(query_idx)) < nearest
                    ]
                yield _listed(
                    queries[query_idx[hits]], self._rows[entry_idx[hits]], blocks
                )


def _listed(queries: np.ndarray, rows: np.ndarray, blocks: int) -> pa.RecordBatch:
    order = np.lexsort((rows % blocks, queries))
    queries, rows = queries[order], rows[order]
    starts = np.flatnonzero(changes(queries, rows % blocks))
    row_lists = pa.ListArray.from_arrays(
        np.append(starts, len(rows)).astype(np.int32), rows
    )
    return pa.record_batch(
        {"query": queries[starts], "block": rows[starts] % blocks, "rows": row_lists}
    )


@dataclass(frozen=True)
class MultiIndex:
    """A distributed index holding the `entries` of all hash tables and the number of `cells` per non-empty `shard`."""

    entries: DataFrame
    shards: DataFrame
    substrings: SubstringLayout

    @classmethod
    def build(cls, codes: CountedRows, bits: int) -> Self:
        """Build the index from a staged table of `row` ids and their `code` from `pack_codes`."""
        layout = SubstringLayout.suiting(bits, codes.count)

        def compute_keys(packed: pa.Array) -> pa.Array:
            offsets = np.arange(len(packed) + 1, dtype=np.int32) * layout.tables
            return pa.ListArray.from_arrays(offsets, layout.keys(packed).ravel())

        keyed = stage(
            codes.rows.select(
                "row",
                "code",
                F.arrow_udf(compute_keys, "array<bigint>")("code").alias("keys"),
            )
        )
        routing = {
            "shard": F.shiftright("key", layout.local),
            "bucket": F.col("key") % 2**layout.local,
        }
        entries = (
            keyed.select("row", "code", F.explode("keys").alias("key"))
            .withColumns(routing)
            .drop("key")
        )
        shards = stage(
            entries.groupBy("shard").agg(
                F.ceil(F.count("*") / MAX_CELL_CODES).alias("cells")
            )
        )
        cell = (_first_cell_id() + F.pmod(F.xxhash64("row"), "cells")).alias("cell")
        return cls(
            entries.join(shards, "shard").select("row", "code", "bucket", cell),
            shards,
            layout,
        )

    def search(
        self, queries: DataFrame, blocks: int = 1, nearest: int | None = None
    ) -> DataFrame:
        """Return lists of the `rows` within `radius` of the `code` of each `query`, with each match exactly once.

        All rows in a list share a `block`, the row id modulo `blocks`. If `nearest` is set, the lists instead hold that
        many closest codes from each probed cell, regardless of distance, and a row may appear once per table.
        """
        layout = self.substrings

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (probes for batch in batches for probes in layout.probes(batch))

        def build_handler(entries: pa.Table) -> CellQueryHandler:
            cell_index = _CellIndex(entries, layout)
            return lambda probes: cell_index.search(probes, blocks, nearest)

        probe_schema = "query bigint, code binary, radius int, shard bigint, bucket bigint, flips bigint"
        probes = queries.select(
            "query", "code", F.col("radius").cast("int")
        ).mapInArrow(generate_probes, probe_schema)
        cell = F.explode(
            F.sequence(_first_cell_id(), _first_cell_id() + F.col("cells") - 1)
        )
        routed = (
            probes.join(self.shards, "shard")
            .withColumn("cell", cell)
            .drop("shard", "cells")
        )
        return cogroup_by_cell(
            self.entries,
            routed,
            build_handler,
            "query bigint, block bigint, rows array<bigint>",
        )
