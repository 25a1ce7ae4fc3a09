import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCS_SCHEMA,
    data_dir,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.naive import group_by
from tests.support.rows import make_df, to_tuples
from trawline.llm import packing, queries
from trawline.llm.tokens import Encoder, read_vocabulary

TEXT_FRAGMENTS = [
    *"ab Z9 .,'\n\t!<|>é索",
    "  ",
    "'s",
    "'ll",
    "\r\n",
    "\xa0",
    "\x85",
    " ",
    "　",
    "\x1f",
    "<|endoftext|>",
]


def reference_token_ids(texts, vocabulary=None):
    tokenizer = Tokenizer.from_str(vocabulary or read_vocabulary())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_best_fit(lengths, window):
    capacities = []
    for length in sorted(lengths, reverse=True):
        capacity = min(
            (capacity for capacity in capacities if capacity >= length), default=window
        )
        if capacity < window:
            capacities.remove(capacity)
        capacities.append(capacity - length)
    return sorted(window - capacity for capacity in capacities)


def get_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence, offset, length) rows, asserting there are no gaps or overlaps."""
    sequences = group_by(placements, lambda row: row[0])
    assert sorted(sequences) == list(range(len(sequences)))
    for pieces in map(sorted, sequences.values()):
        assert [offset for _, offset, _ in pieces] == [
            0,
            *np.cumsum([length for *_, length in pieces])[:-1],
        ]
    return sorted(sum(length for *_, length in pieces) for pieces in sequences.values())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_tokenization(file):
    rng = random.Random(1)
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], file))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(20_000)
    ]
    ids, counts = map(np.concatenate, zip(*Encoder(vocabulary).encode(pa.array(texts))))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts))[:-1]
    ] == reference_token_ids(texts, vocabulary)


@pytest.mark.parametrize("seed", range(40))
def test_plan_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    window = rng.choice([1, 7, 16, 50])
    lengths = rng.choices(
        range(1, window + 1),
        [rng.random() ** 4 for _ in range(window)],
        k=rng.randrange(300),
    )
    placements = [
        (
            run.first_window + n // run.per_window,
            run.first_offset + n % run.per_window * run.length,
            run.length,
        )
        for run in packing.best_fit_plan(Counter(lengths), window)
        for n in range(run.pieces)
    ]
    assert get_sequence_lengths(placements) == reference_best_fit(lengths, window)


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(1)
    plan = packing.best_fit_plan(
        {length: rng.randrange(1, 10**10) for length in range(1, 2049)}, 2048
    )
    assert len(plan) < 4 * 2048 * 11


def test_packs_every_token_of_edge_case_documents_exactly_once(spark, at_scale):
    rng = random.Random(1)
    rows = [(n, random_text(rng, rng.randrange(40))) for n in range(60)] + [
        (n, "a hot copy") for n in range(60, 100)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, random_text(rng, 20_000)),
        (None, "no id"),
        rows[5],
        rows[5],
        (103, " a" * 47),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    sequences = packing.pack(
        docs_df, read_vocabulary(), end_id=1, pad_id=7, window=48
    ).collect()
    expected = Counter(
        (doc_id, start, tuple([*ids, 1][start : start + 48]))
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for start in range(0, len(ids) + 1, 48)
    )
    actual = [
        (p.doc_id, p.start, tuple(s.token_ids[p.offset :][: p.length]))
        for s in sequences
        for p in s.pieces
    ]
    assert Counter(actual) == expected
    placements = [
        (s.sequence_id, p.offset, p.length) for s in sequences for p in s.pieces
    ]
    assert get_sequence_lengths(placements) == reference_best_fit(
        [len(ids) for *_, ids in actual], 48
    )
    for s in sequences:
        assert s.token_ids[s.n_tokens :] == [7] * (
            0 if s.n_tokens.bit_count() == 1 else 48 - s.n_tokens
        )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        packing.pack(
            make_df(spark, [], DOCS_SCHEMA), read_vocabulary(), end_id=1
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="length"):
        packing.place_pieces(
            make_df(spark, [(1, 0, 9)], "doc_id bigint, start bigint, length bigint"),
            window=8,
        )


def test_query_packs_all_documents_with_low_padding(spark):
    docs = read_table_rows("documents")
    pieces = to_tuples(queries.packed_pieces(spark, data_dir()))
    tokens_by_doc = {
        doc["doc_id"]: np.array([*ids, 1], "<u4")
        for doc, ids in zip(docs, reference_token_ids(d["text"] for d in docs))
    }
    assert sorted(piece[:5] for piece in pieces) == [
        (
            doc_id,
            start,
            len(tokens[start:][:2048]),
            zlib.crc32(tokens[start:][:2048]),
            len(tokens),
        )
        for doc_id, tokens in sorted(tokens_by_doc.items())
        for start in range(0, len(tokens), 2048)
    ]
    lengths = get_sequence_lengths(
        [(sequence, offset, length) for _, _, length, _, _, sequence, offset in pieces]
    )
    assert max(lengths) == 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
