"""Byte-pair encoding (BPE) and decoding of full texts, split at boundaries implied by the vocabulary.

If two bytes are never adjacent in any token, no merge can join them. Words are therefore split between all such
pairs, the fragments are encoded independently, and their token ids are concatenated. Fragments repeat far more often
than texts do, so each batch deduplicates them and encodes every distinct fragment once.

No shuffle is required: the vocabulary lookup tables are serialized with the tasks.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.merges import MergeTable
from trawline.llm.spelling import SymbolEncoder, byte_alphabet, flatten_steps
from trawline.llm.texts import lengths_to_offsets, portions, to_utf8, whole_text

# Batch sizes: bytes of text deduplicated together when encoding, and token ids decoded at a time.
DEDUP_BATCH_BYTES = 2**22
DECODE_BATCH_IDS = 2**18
# Sentinel for symbols that do not map to a byte, such as special tokens.
NO_BYTE = 256

# A flat array of values and the length of each row.
RaggedArray = tuple[np.ndarray, np.ndarray]


def _gather_runs(
    runs: RaggedArray, indices: np.ndarray, row_offsets: np.ndarray
) -> RaggedArray:
    """Concatenate the runs at `indices`, grouped into output rows by `row_offsets` (offsets into `indices`)."""
    values, lengths = runs
    selected_lengths = lengths[indices]
    lists = pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), values)
    return lists.take(indices).flatten().to_numpy(), np.diff(
        lengths_to_offsets(selected_lengths)[row_offsets]
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _decode_batch_slices(id_lists: pa.Array) -> list[slice]:
    split_points = (
        np.flatnonzero(np.diff(_list_offsets(id_lists)[:-1] // DECODE_BATCH_IDS)) + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(id_lists)])
    ]


def _as_text(decoded: Column) -> Column:
    return F.make_valid_utf8(decoded.cast("string"))


@dataclass(frozen=True)
class Codec:
    """BPE encoder and decoder that matches `tokenizers` with no added special tokens, truncation or padding.

    Null texts are treated as empty and produce no ids. Texts of any length are encoded in full, in near-linear time
    even if they contain no split boundary. Rows are encoded independently, so identical texts get identical ids.
    """

    speller: SymbolEncoder
    byte_of: np.ndarray
    may_join: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    gap: bytes

    @classmethod
    def of(cls, tokenizer_json: str) -> Self:
        """Build a codec from the JSON of a byte-level BPE tokenizer, with or without an end-of-word suffix.

        Raises `ValueError` for any other kind of tokenizer.
        """
        config = json.loads(tokenizers.Tokenizer.from_str(tokenizer_json).to_str())
        model = config["model"]
        steps = flatten_steps(config["pre_tokenizer"])
        if (
            model["type"] != "BPE"
            or any(
                model[option]
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or all(step["type"] != "ByteLevel" for step in steps)
            or (config["decoder"] and config["decoder"]["type"] != "ByteLevel")
        ):
            raise ValueError("expected a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token
            for token, token_id in chain(vocab.items(), added_tokens.items())
        }

        symbols = {
            char + end: vocab[char + end]
            for char in alphabet
            for end in ("", suffix)
            if char + end in vocab
        }
        id_to_byte = np.full(max(id_to_token) + 1, NO_BYTE, np.int16)
        id_to_byte[list(symbols.values())] = [alphabet[symbol[0]] for symbol in symbols]
        can_merge = np.zeros((NO_BYTE + 1, NO_BYTE + 1), bool)
        for first, second in set(
            chain.from_iterable(pairwise(token.removesuffix(suffix)) for token in vocab)
        ):
            if first in alphabet and second in alphabet:
                can_merge[alphabet[first], alphabet[second]] = True

        def to_bytes(token: str | None) -> bytes | None:
            is_byte_level = (
                token and config["decoder"] and alphabet.keys() >= set(token)
            )
            return (
                bytes(map(alphabet.get, token))
                if is_byte_level
                else token and token.encode()
            )

        return cls(
            speller=SymbolEncoder.of(config, symbols),
            byte_of=id_to_byte,
            may_join=can_merge,
            merges=MergeTable.of(model["merges"], vocab),
            spellings=pa.array(
                [to_bytes(id_to_token.get(i)) for i in range(len(id_to_byte))],
                pa.large_binary(),
            ),
            gap=b"" if config["decoder"] else b" ",
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids. Special tokens that appear in the text map to their own ids."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self.encode_texts(chunk)
                    for chunk in portions(texts, DEDUP_BATCH_BYTES)
                ]
            )

        return F.arrow_udf(encode_batch, "array<int>")(whole_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens. Without a decoder, tokens are joined with spaces.

        Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD.
        """

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._decode_lists(id_lists[rows])
                    for rows in _decode_batch_slices(id_lists)
                ]
            )

        return _as_text(F.arrow_udf(decode_batch, "binary")(ids))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each `text` in a single Python worker, returning `doc_id`, `ids` and `decoded`."""

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"]
                for texts in portions(batch["text"], DEDUP_BATCH_BYTES):
                    ids = self.encode_texts(texts)
                    for rows in _decode_batch_slices(ids):
                        columns = [
                            doc_ids[rows],
                            ids[rows],
                            self._decode_lists(ids[rows]),
                        ]
                        yield pa.record_batch(
                            columns, names=["doc_id", "ids", "decoded"]
                        )
                    doc_ids = doc_ids[len(texts) :]

        texts = docs.select(
            F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
        )
        result = texts.mapInArrow(
            encode_and_decode, "doc_id bigint, ids array<int>, decoded binary"
        )
        return result.withColumn("decoded", _as_text(F.col("decoded")))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode an in-memory Arrow array of texts. This is the task-side implementation of `encode`."""
        segments, row_offsets = self.speller.stretches(texts)
        symbols, is_word_start, lengths = self.speller.spell(segments.dictionary)
        segment_tokens = self._encode_fragments(
            symbols, is_word_start | self.forced_cuts(symbols), lengths
        )
        ids, counts = _gather_runs(
            segment_tokens, segments.indices.to_numpy(), row_offsets
        )
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(counts), pa.int32()), ids
        )

    def forced_cuts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the symbols that can never be merged with the preceding symbol."""
        byte_values = self.byte_of[symbols]
        is_boundary = np.ones(len(symbols), bool)
        is_boundary[1:] = ~self.may_join[byte_values[:-1], byte_values[1:]]
        return is_boundary

    def _encode_fragments(
        self, symbols: np.ndarray, is_boundary: np.ndarray, lengths: np.ndarray
    ) -> RaggedArray:
        """Apply merges once per distinct fragment, then regroup the ids by input segments of the given `lengths`."""
        splits = np.append(np.flatnonzero(is_boundary), len(symbols))
        buffers = [None, pa.py_buffer(splits * symbols.itemsize), pa.py_buffer(symbols)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ).dictionary_encode()
        distinct, offsets = to_utf8(fragments.dictionary)
        merged = self.merges.apply(
            distinct.view(symbols.dtype), np.diff(offsets) // symbols.itemsize
        )
        return _gather_runs(
            merged,
            fragments.indices.to_numpy(),
            np.searchsorted(splits, lengths_to_offsets(lengths)),
        )

    def _decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = _list_offsets(id_lists)
        tokens = self.spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        valid_tokens = pa.LargeListArray.from_arrays(offsets, tokens.drop_null())
        return pc.binary_join(
            valid_tokens, pa.scalar(self.gap, pa.large_binary())
        ).cast(pa.binary())
