"""Pre-tokenize texts into words and encode each byte as a symbol, producing the input to byte-level BPE merges.

Normalisation and word splitting are delegated to the `tokenizers` library, loaded with the vocabulary but no merges.
Duplicate segments and plain (letters-only) words, which make up nearly all of a text, bypass the library.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from trawline.llm.texts import (
    changes,
    from_utf8,
    lengths_to_offsets,
    portions,
    concat_ranges,
    to_utf8,
)
from trawline.llm.tokens import UNPRINTABLE_BYTES

# Batch size for calls to the `tokenizers` library.
PRETOKENIZE_BATCH_BYTES = 2**16
# Tokenizer steps that give the same result on a whole text as on its individual segments.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Latin, Greek and Cyrillic letters that those steps map to exactly one letter in every Unicode version.
PLAIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-įı-ɏΑ-ΡΣ-ώЀ-џ]"
PUNCTUATION = ".,;:!?"

# (symbol IDs, word-start flag per symbol, symbol count per segment) for a batch of segments.
SymbolSequences = tuple[np.ndarray, np.ndarray, np.ndarray]


def byte_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = {
        chr(byte): byte for byte in range(256) if byte not in UNPRINTABLE_BYTES
    }
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(UNPRINTABLE_BYTES)
    }


def flatten_steps(config: dict | None) -> list[dict]:
    """Flatten a normaliser or pre-tokenizer config into a list of individual steps."""
    if not config or config["type"] != "Sequence":
        return [config] if config else []
    return [
        step
        for child in config.get("normalizers", config.get("pretokenizers"))
        for step in flatten_steps(child)
    ]


def _is_split_safe(token: dict) -> bool:
    content = token["content"]
    strips_whitespace = token["lstrip"] or token["rstrip"]
    return not (
        strips_whitespace
        or content.isalpha()
        or any(char.isspace() or char in PUNCTUATION for char in content)
    )


@dataclass(frozen=True)
class SymbolEncoder:
    """Encodes text segments as byte-level symbol IDs.

    `symbol_of` maps bytes to symbol IDs, with one row for non-final bytes of a word and one for the final byte.
    `steps` is empty unless the tokenizer is known to be safe to apply segment by segment.
    """

    unmerged: str
    steps: frozenset[str]
    symbol_of: np.ndarray

    @classmethod
    def of(cls, config: dict, symbols: dict[str, int]) -> Self:
        """Build an encoder from a tokenizer config and the IDs of its single-byte symbols."""
        model = config["model"]
        steps = flatten_steps(config["normalizer"]) + flatten_steps(
            config["pre_tokenizer"]
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unmerged_config = config | {
            "model": model | {"vocab": symbols | added_tokens, "merges": []}
        }
        alphabet = byte_alphabet()
        suffixes = ("", model["end_of_word_suffix"] or "")
        symbol_table = [
            [
                symbols.get(char + suffix, -1)
                for char in sorted(alphabet, key=alphabet.get)
            ]
            for suffix in suffixes
        ]
        is_word_level = (
            any(step["type"] == "Split" or step.get("use_regex") for step in steps)
            and all(
                any(supported.items() <= step.items() for supported in WORD_LEVEL_STEPS)
                for step in steps
            )
            and all(map(_is_split_safe, config["added_tokens"]))
            and -1 not in chain(*symbol_table)
        )
        return cls(
            json.dumps(
                unmerged_config
                | dict.fromkeys(("truncation", "padding", "post_processor"))
            ),
            frozenset(step["type"] for step in steps if is_word_level),
            np.array(symbol_table, np.int32),
        )

    def stretches(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts into segments where whitespace begins or punctuation follows a letter.

        Returns the dictionary-encoded segments and each text's offset into them.
        """
        data, offsets = to_utf8(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.steps:
            space_positions = (
                np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n"))) + 3
            )
            # Non-ASCII whitespace is two bytes with lead byte C2, or three bytes with lead byte E1 to E3.
            may_follow_space = (
                (data[space_positions - 1] <= 0x20)
                | (data[space_positions - 2] == 0xC2)
                | (data[space_positions - 3] - 0xE1 < 3)
            )
            is_boundary[space_positions[~may_follow_space]] = True
            before_punct = np.flatnonzero(
                np.isin(np.arange(256), list(PUNCTUATION.encode()))[data[1:]]
            )
            is_boundary[
                before_punct[
                    np.isin(data[before_punct], list(string.ascii_letters.encode()))
                ]
                + 1
            ] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_utf8(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def spell(self, segments: pa.Array) -> SymbolSequences:
        """Encode segments as symbol sequences, preserving input order."""
        prefix_pattern = "[ \n]*" if "Split" in self.steps else " ?"
        is_plain = np.asarray(
            pc.match_substring_regex(segments, f"^{prefix_pattern}{PLAIN_LETTERS}+$")
        ) & bool(self.steps)
        encoded_batches = self._spell_plain(
            segments.filter(is_plain)
        ), *self._spell_any(segments.filter(~is_plain))
        symbols, is_word_start, lengths = map(np.concatenate, zip(*encoded_batches))
        order = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        indices = concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])
        return symbols[indices], is_word_start[indices], lengths[order]

    def _spell_plain(self, words: pa.Array) -> SymbolSequences:
        words = pc.utf8_lower(words) if "Lowercase" in self.steps else words
        data, offsets = to_utf8(
            pc.ascii_ltrim_whitespace(words) if "Split" in self.steps else words
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        return (
            self.symbol_of[is_boundary[1:].view(np.uint8), data],
            is_boundary[:-1],
            np.diff(offsets),
        )

    def _spell_any(self, segments: pa.Array) -> Iterator[SymbolSequences]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_str(self.unmerged)
        for batch in portions(segments, PRETOKENIZE_BATCH_BYTES):
            encodings = tokenizer.encode_batch(
                batch.to_pylist(), add_special_tokens=False
            )
            symbols = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.int32
            )
            word_ids = np.fromiter(
                chain.from_iterable(encoding.word_ids for encoding in encodings),
                np.int32,
            )
            lengths = np.fromiter(map(len, encodings), np.int64)
            yield symbols, changes(word_ids) | (concat_ranges(0, lengths) == 0), lengths
