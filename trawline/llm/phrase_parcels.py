"""Packed phrase (n-gram) counts, so that billions of phrases can be shuffled without one row per phrase.

Each phrase is serialised as a line: its hex-encoded language followed by its words, separated by spaces. A packed
record (parcel) holds the `lines` of one bucket and their `counts`, both compressed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

from trawline.llm.texts import GOLDEN_RATIO_64, changes, portions, to_utf8

# Phrases never span a segment delimiter. Word separators split a segment into words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"
# Bytes and words of text pre-aggregated per chunk, and lines that a `PhraseCounter` buffers before compacting.
PORTION_BYTES = 2**21
PORTION_WORDS = 2**19
TALLY_LINES = 2**21


def build_phrase_batches(
    docs: pa.RecordBatch, max_words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield packed counts of all phrases of up to `max_words` words in `text`; the empty one counts once per word."""
    languages = docs["lang"].cast(pa.large_binary())
    for texts in portions(docs["text"], PORTION_BYTES):
        words, segment_ids, doc_idx = _words(texts)
        prefixes = languages[: len(texts)].dictionary_encode()
        languages = languages[len(texts) :]
        for start in range(0, len(words), PORTION_WORDS):
            chunk = slice(start, start + PORTION_WORDS)
            extended_chunk = slice(start, start + PORTION_WORDS + max_words - 1)
            encoded_words = words[extended_chunk].dictionary_encode()
            yield from _count_phrases(
                prefixes.take(doc_idx[chunk]),
                encoded_words,
                segment_ids[extended_chunk],
                max_words,
                buckets,
            )


def compress_lines(lines: pa.Array) -> bytes:
    return zstandard.compress(to_utf8(lines)[0], 1)


def decompress_lines(compressed: pa.Array) -> pa.Array:
    data = np.frombuffer(_decompress_all(compressed), np.uint8)
    return _binary_array(np.append(0, np.flatnonzero(data == ord("\n")) + 1), data)


class PhraseCounter:
    """Sums packed phrase counts, compacting periodically so that only a few copies of each phrase stay in memory."""

    def __init__(self):
        self._lines = [pa.array([], pa.large_binary())]
        self._counts = [np.empty(0, np.int64)]

    def add(self, batch: pa.RecordBatch) -> None:
        self._lines.append(decompress_lines(batch["lines"]))
        self._counts.append(np.frombuffer(_decompress_all(batch["counts"]), np.int32))
        if sum(map(len, self._lines)) > 2 * len(self._lines[0]) + TALLY_LINES:
            self.totals()

    def totals(self) -> tuple[pa.Array, np.ndarray]:
        """Compact the buffers and return the distinct lines with their total counts."""
        encoded = pa.concat_arrays(self._lines).dictionary_encode()
        totals = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(totals, encoded.indices.to_numpy(), np.concatenate(self._counts))
        self._lines, self._counts = [encoded.dictionary], [totals]
        return encoded.dictionary, totals


def _decompress_all(compressed: pa.Array) -> bytes:
    return b"".join(
        map(zstandard.ZstdDecompressor().decompress, compressed.to_pylist())
    )


def _binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _append_suffix(values: pa.Array, suffix: bytes) -> pa.Array:
    return pc.binary_join_element_wise(
        values, *(pa.scalar(part, pa.large_binary()) for part in (b"", suffix))
    )


def _hashes(values: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lower-case words, and return the words with the segment index and text index of each."""
    data, offsets = to_utf8(
        _append_suffix(pc.ascii_lower(texts).cast(pa.large_binary()), b"\n")
    )
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_SEPARATORS)], class_lookup[list(SEGMENT_DELIMITERS)] = 1, 2
    byte_classes = class_lookup[data]
    boundaries = np.flatnonzero(np.diff(byte_classes == 0, prepend=False))
    words = _binary_array(np.append(boundaries, len(data)), data).take(
        np.arange(0, len(boundaries), 2)
    )
    starts = boundaries[::2]
    return (
        words,
        np.searchsorted(np.flatnonzero(byte_classes == 2), starts),
        np.searchsorted(offsets, starts, "right") - 1,
    )


def _count_phrases(
    prefixes: pa.DictionaryArray,
    words: pa.DictionaryArray,
    segment_ids: np.ndarray,
    max_words: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Count the phrases that start at each word with a language prefix in `prefixes`.

    Phrases are grouped by integer id, so each distinct phrase is serialised only once.
    """
    vocabulary = pa.concat_arrays([words.dictionary, prefixes.dictionary])
    delimited_tokens = pa.concat_arrays(
        [_append_suffix(vocabulary, suffix) for suffix in (b" ", b"\n")]
    )
    word_ids = words.indices.to_numpy()
    prefix_ids = prefixes.indices.to_numpy() + len(words.dictionary)
    hashes = _hashes(vocabulary)
    segment_ids = np.append(segment_ids, [-1] * max_words)
    positions = np.arange(len(prefixes))
    keys = prefix_ids.astype(np.int64)
    for length in range(max_words + 1):
        phrase_ids = (
            pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        counts = np.bincount(phrase_ids).astype(np.int32)
        phrase_starts = np.empty(len(counts), np.int64)
        phrase_starts[phrase_ids] = positions
        token_ids = np.column_stack(
            [
                prefix_ids[phrase_starts],
                *(word_ids[phrase_starts + n] for n in range(length)),
            ]
        )
        bucket_ids = (
            (
                hashes[token_ids]
                * GOLDEN_RATIO_64 ** np.arange(length + 1, dtype=np.uint64)
            ).sum(axis=1)
            >> 16
        ) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        token_ids[:, -1] += len(vocabulary)
        data, offsets = to_utf8(delimited_tokens.take(token_ids[order].ravel()))
        yield _pack_by_bucket(
            bucket_ids[order], data, offsets[:: length + 1], counts[order]
        )

        can_extend = segment_ids[positions + length] == segment_ids[positions]
        positions = positions[can_extend]
        keys = phrase_ids[can_extend] << 32 | word_ids[positions + length]


def _pack_by_bucket(
    buckets: np.ndarray, lines: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    bounds = np.append(np.flatnonzero(changes(buckets)), len(buckets))
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_slices(values: np.ndarray, slice_bounds: np.ndarray) -> pa.Array:
        return pa.array(
            [compress(values[start:end]) for start, end in pairwise(slice_bounds)],
            pa.binary(),
        )

    compressed = {
        "lines": compress_slices(lines, offsets[bounds]),
        "counts": compress_slices(counts, bounds),
    }
    return pa.record_batch(
        {"bucket": buckets[bounds[:-1]].astype(np.int64)} | compressed
    )
