"""Pack tokenised documents into training sequences with best-fit decreasing bin packing (Ding et al., 2024).

Documents longer than the context window are first split into full-window chunks and a remainder; shorter documents are
never split. Chunks are then placed longest first, each in the open window with the least capacity that still fits it.

Chunks of equal length are interchangeable, so placement is planned on the histogram of lengths, which has at most
`window` entries. The result equals a single best-fit pass over the whole corpus, regardless of partitioning.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.llm.texts import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    to_utf8,
    whole_text,
)
from trawline.llm.tokens import Encoder
from trawline.plans.ordering import OrderedGroups, running_row_number
from trawline.plans.staging import stage

WINDOW = 2048


class Placement(NamedTuple):
    """Assigns `pieces` equal-length chunks, starting at `first_rank`, to consecutive windows, `per_window` to each."""

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    first_offset: int


class OpenWindows:
    """Ranges of consecutive windows, indexed by remaining capacity in a segment tree."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(self._leaves)]

    def add(self, capacity: int, windows: range) -> None:
        if capacity and windows:
            self._runs[capacity].append(windows)
            self._refresh(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop a range with the smallest remaining capacity that fits `length`, and return the capacity and range."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        capacity = node - self._leaves
        windows = self._runs[capacity].pop()
        self._refresh(capacity)
        return capacity, windows

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._runs[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_plan(histogram: Mapping[int, int], window: int) -> list[Placement]:
    """Compute a best-fit decreasing plan from the number of chunks of each length.

    A window that receives a chunk becomes the best fit, so it keeps receiving chunks of that length while they fit, and
    whole ranges of windows can be filled at once. Each length adds at most two ranges, and filling a range more than
    halves its capacity, so the plan has fewer than `4 * window * log2(window)` entries for any number of chunks.
    """
    plan = []
    open_windows = OpenWindows(window)
    num_windows = 0
    for length in sorted(histogram, reverse=True):
        num_placed = 0
        while remaining := histogram[length] - num_placed:
            new_windows = range(
                num_windows, num_windows + 1 + (remaining - 1) // (window // length)
            )
            capacity, windows = open_windows.take_tightest(length) or (
                window,
                new_windows,
            )
            num_windows = max(num_windows, windows.stop)
            per_window = capacity // length
            num_chunks = min(remaining, per_window * len(windows))
            plan.append(
                Placement(
                    length,
                    num_placed,
                    num_chunks,
                    windows.start,
                    per_window,
                    window - capacity,
                )
            )
            num_placed += num_chunks

            num_filled, remainder = divmod(num_chunks, per_window)
            num_used = num_filled + (remainder > 0)
            open_windows.add(capacity - per_window * length, windows[:num_filled])
            open_windows.add(
                capacity - remainder * length, windows[num_filled:num_used]
            )
            open_windows.add(capacity, windows[num_used:])
    return plan


def tokenize_and_chunk(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    window: int = WINDOW,
    id_dtype: str = "<u4",
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into full-window chunks and a remainder.

    Returns `doc_id`, the chunk's `start` in its document, its `length`, the document's `doc_tokens`, and the chunk's
    `ids` as the bytes of a NumPy array of `id_dtype`. A null or empty text yields one chunk containing only `end_id`.
    Each row is treated as a separate document, even if its id is null or duplicated.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            row_offset = 0
            for ids, counts in encoder.encode(batch["text"]):
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(id_dtype)
                doc_tokens = counts + 1
                chunk_counts = counts // window + 1
                doc_idx = lengths_to_run_ids(chunk_counts)
                starts = concat_ranges(0, chunk_counts) * window
                lengths = np.minimum(doc_tokens[doc_idx] - starts, window)
                buffers = [
                    None,
                    pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
                    pa.py_buffer(ids),
                ]
                packed = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), buffers
                ).cast(pa.binary())
                columns = [
                    batch["doc_id"].take(row_offset + doc_idx),
                    starts,
                    lengths,
                    doc_tokens[doc_idx],
                    packed,
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
                )
                row_offset += len(counts)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
    )
    return texts.mapInArrow(
        chunk_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def place_pieces(chunks: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add each chunk's `sequence_id` and its `offset` in that sequence; both are 0-based and contiguous.

    `chunks` is read several times and should be materialised. Ties in `length` are broken by `doc_id` and `start`, and
    any number of chunks may have the same length.
    """
    is_valid_length = F.col("length").between(1, window)
    histogram = dict(
        chunks.groupBy(F.when(is_valid_length, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {window}"
        )
    placements = pa.array(
        best_fit_plan(histogram, window),
        pa.struct(dict.fromkeys(Placement._fields, pa.int64())),
    )
    plan = chunks.sparkSession.createDataFrame(pa.Table.from_struct_array(placements))

    keyed = chunks.select("length", "doc_id", "start", F.struct("*").alias("piece"))
    ranked = (
        OrderedGroups.of(keyed, ["length"], ["doc_id", "start"])
        .scan(rank=running_row_number())
        .rows
    )
    relative_rank = F.col("rank") - 1 - F.col("first_rank")
    placed = (
        ranked.join(F.broadcast(plan), "length")
        .withColumn("nth", relative_rank)
        .where("nth >= 0 AND nth < pieces")
    )
    chunk = F.col("piece").withField(
        "sequence_id", F.expr("first_window + nth DIV per_window")
    )
    chunk = chunk.withField(
        "offset", F.expr("first_offset + nth % per_window * length")
    )
    return placed.select(chunk.alias("piece")).select("piece.*")


def pack(
    docs: DataFrame, vocabulary: str, end_id: int, pad_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Pack documents into training sequences: `sequence_id`, `token_ids`, `n_tokens` before padding, and `pieces`.

    Sequences are padded to the window, except those whose length is a power of two and can be batched as is. `pieces`
    lists each chunk's `offset`, `doc_id`, `start` and `length`, from which attention masks can be derived. Null or
    empty texts and null or duplicate ids are handled as in `tokenize_and_chunk`.
    """
    id_dtype = np.min_scalar_type(
        max(end_id, Encoder(vocabulary).largest_id)
    ).newbyteorder("<")

    def pad_sequences(sequences: pa.Array) -> pa.Array:
        data, offsets = to_utf8(sequences)
        lengths = np.diff(offsets) // id_dtype.itemsize
        padded_offsets = lengths_to_offsets(
            np.where(lengths & (lengths - 1), window, lengths)
        )
        ids = np.full(padded_offsets[-1], pad_id, np.int32)
        for start, length, offset in zip(padded_offsets, lengths, offsets):
            ids[start : start + length] = np.frombuffer(data, id_dtype, length, offset)
        return pa.ListArray.from_arrays(padded_offsets.astype(np.int32), ids)

    tokenized = tokenize_and_chunk(docs, vocabulary, end_id, window, id_dtype.str)
    chunks = stage(tokenized.withColumn("piece_id", F.monotonically_increasing_id()))
    assignments = place_pieces(chunks.drop("ids"), window).select(
        "piece_id", "sequence_id", "offset"
    )
    chunk_metadata = F.struct("offset", "doc_id", "start", "length").alias("piece")
    # A sequence holds at most one window of ids, so there is no skew and no benefit from map-side aggregation.
    grouped = (
        chunks.join(assignments, "piece_id")
        .repartition("sequence_id")
        .groupBy("sequence_id")
    )
    sequences = grouped.agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(chunk_metadata, "ids"))).alias("parts"),
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    token_ids = F.arrow_udf(pad_sequences, "array<int>")(concatenated_ids)
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        "n_tokens",
        F.expr("parts.piece AS pieces"),
    )
