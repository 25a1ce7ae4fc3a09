"""Batch encoding of texts to token ids, using a vocabulary file from the `tokenizers` library."""

import os
import string
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from trawline.llm.texts import (
    from_utf8,
    lengths_to_offsets,
    portions,
    concat_ranges,
    to_utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Batch sizes for deduplicating words before encoding, and for each call to the tokenizer.
DEDUP_BATCH_BYTES = 2**24
ENCODE_BATCH_BYTES = 2**17
# The UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
# Latin, Greek and Cyrillic words that the byte-level pre-tokenizer never splits, in any Unicode version.
UNSPLIT_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# A byte-level vocabulary maps these bytes, in this order, to the code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)


def read_vocabulary(path: str | None = None, name: str = DEFAULT_VOCABULARY) -> str:
    """Read the tokenizer JSON from `path`, defaulting to the file `name` in TOKENIZER_DIR.

    It is read on the driver and serialized with the tasks, so executors do not need a copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(
        encoding="utf-8"
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class Encoder:
    """Batch encoder that produces the same ids as the tokenizer, without adding special tokens or truncating.

    A byte-level tokenizer never merges across the word boundaries of its regex, so texts are split at guaranteed
    boundaries and each distinct word is encoded only once. Other tokenizers receive whole texts.
    """

    def __init__(self, vocabulary: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._has_word_boundaries = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip
                or token.rstrip
                or token.single_word
                or " " in token.content
                for token in added_tokens
            )
        )
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._ends_word = _byte_mask(f"{string.punctuation}\n".encode())
        self._ends_word &= ~_byte_mask(
            "".join(token.content for token in added_tokens).encode()
        )
        self._begins_word = ~_byte_mask(
            WHITESPACE_LEAD_BYTES
            + bytes(token.content.encode()[0] for token in added_tokens)
        )

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the concatenated token ids and the token count per text for each chunk of texts."""
        for batch in portions(texts, DEDUP_BATCH_BYTES):
            distinct_words, chunks = self._distinct_words(batch)
            ids, counts = self._encode_each(distinct_words)
            offsets = lengths_to_offsets(counts)
            for word_ids, text_offsets in chunks:
                lengths = counts[word_ids]
                yield ids[concat_ranges(offsets[word_ids], lengths)], np.diff(
                    lengths_to_offsets(lengths)[text_offsets]
                )

    def _distinct_words(
        self, texts: pa.Array
    ) -> tuple[pa.Array, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """Return the distinct words and, per chunk, the word indices and each text's offset into those indices."""
        word_chunks, text_offsets = zip(*map(self._cut, portions(texts)))
        encoded = pa.chunked_array(word_chunks).dictionary_encode().combine_chunks()
        chunk_ends = np.cumsum([len(chunk) for chunk in word_chunks])
        return encoded.dictionary, zip(
            np.split(encoded.indices.to_numpy(), chunk_ends), text_offsets
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words, returning the words and each text's offset into them."""
        data, offsets = to_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._has_word_boundaries:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & self._begins_word[data[1:]]
            is_boundary[1:-1] |= self._is_letter[data[:-1]] & self._ends_word[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8(data, boundaries).cast(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for batch in portions(words, ENCODE_BATCH_BYTES):
            is_unsplit = (
                np.asarray(pc.match_substring_regex(batch, UNSPLIT_WORD_PATTERN))
                & self._has_word_boundaries
            )
            fast_path_ids = self._merge(batch.filter(is_unsplit))
            remaining_words = batch.filter(~is_unsplit).to_pylist()
            encodings = iter(
                self._tokenizer.encode_batch_fast(
                    remaining_words, add_special_tokens=False
                )
            )
            id_lists = [
                next(fast_path_ids) if unsplit else next(encodings).ids
                for unsplit in is_unsplit.tolist()
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts.append(np.fromiter(map(len, id_lists), np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def _merge(self, words: pa.Array) -> Iterator[list[int]]:
        """Encode words that need no splitting directly with the tokenizer's model, which takes a third of the time."""
        data, offsets = to_utf8(words)
        byte_to_char = np.arange(256, dtype="<u2")
        byte_to_char[list(UNPRINTABLE_BYTES)] = 256 + np.arange(len(UNPRINTABLE_BYTES))
        chars = byte_to_char[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return (
            [token.id for token in tokenize(chars[start:end])]
            for start, end in pairwise(offsets.tolist())
        )
