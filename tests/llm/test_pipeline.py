"""End-to-end tests for the corpus pipeline. The toxic word and the PII are synthetic."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support.naive import group_by
from tests.support.rows import make_arrow_table, make_df, write_table
from trawline.llm.queries import TOXICITY_FOLD
from trawline.llm.tokens import read_vocabulary
from trawline.plans.staging import stage


def write_input_tables(input_dir, docs, labels):
    write_table(input_dir / "documents.parquet", "documents", docs)
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, toxic int"),
        input_dir / "labels.parquet",
    )
    return str(input_dir)


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    texts = {n: random_text(rng, 80) + " grx" * (n % 10 == 0) for n in range(300)}
    texts |= {
        301: texts[1],
        302: f"{texts[2]} more",
        303: "write to a@b.example",
        304: None,
        305: "",
    }
    texts |= {306: random_text(rng, 3000), None: "a row without an id"}
    rows = [
        (n, text, None, rng.choice(["a", "a", "b", None]), len(text or ""))
        for n, text in texts.items()
    ]
    return [*rows, rows[3]], [(n, int(n % 10 == 0)) for n in range(200)]


def test_each_stage_processes_previous_stage_output(spark, tmp_path, planted):
    docs_df = with_conflicting_columns(make_df(spark, planted[0], "documents"))
    input_dir = write_input_tables(tmp_path, *planted)
    columns = docs_df.columns
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, input_dir))
        outputs[name] = docs_df.collect()

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(planted[0]) - count_ids(outputs["toxicity"]) == Counter(
        range(0, 300, 10)
    )
    assert count_ids(outputs["toxicity"]) - count_ids(
        outputs["near_duplicates"]
    ) == Counter([301, 302])
    (redacted,) = Counter(outputs["pii"]) - Counter(outputs["near_duplicates"])
    assert (redacted.text, redacted.n_chars) == ("write to <EMAIL>", 16)
    assert count_ids(outputs["pii"]) == count_ids(outputs["near_duplicates"])
    assert (
        set(outputs["mixing"]) < set(outputs["pii"])
        and max(count_ids(outputs["mixing"]).values()) > 1
    )

    pieces = [
        (p.doc_id, p.start, s.token_ids[p.offset :][: p.length])
        for s in outputs["packing"]
        for p in s.pieces
    ]
    assert count_ids(piece for piece in pieces if piece[1] == 0) == count_ids(
        outputs["mixing"]
    )
    tokenizer = Tokenizer.from_str(read_vocabulary())
    pieces_by_doc = group_by(pieces, lambda piece: piece[0])
    for row in outputs["mixing"]:
        *token_ids, end_id = [
            n
            for _, piece_tokens in sorted(
                {p[1]: p[2] for p in pieces_by_doc[row.doc_id]}.items()
            )
            for n in piece_tokens
        ]
        assert (tokenizer.decode(token_ids), end_id) == (row.text or "", 1)
    assert sorted(corpus_pipeline.run(spark, input_dir).collect()) == sorted(
        outputs["packing"]
    )


def test_toxicity_stage_trains_on_all_folds(spark, tmp_path):
    rng, (fold, num_folds) = random.Random(2), TOXICITY_FOLD
    toxic_ids = [
        n for n in range(200) if zlib.crc32(str(n).encode()) % num_folds == fold
    ][:20]
    rows = [
        (n, random_text(rng, 40) + " grx" * (n in toxic_ids), None, None, None)
        for n in range(200)
    ]
    input_dir = write_input_tables(
        tmp_path, rows, [(n, int(n in toxic_ids)) for n in range(200)]
    )
    clean_df = corpus_pipeline.drop_toxic(
        spark, make_df(spark, rows, "documents"), input_dir
    )
    assert {row.doc_id for row in clean_df.collect()} == set(range(200)) - set(
        toxic_ids
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [])).collect() == []
    )


def test_no_stage_truncates_long_texts(spark, tmp_path, planted):
    long_text = random_text(random.Random(3), 100_000)
    suffixes = {400: "grx", 401: "write to a@b.example", 402: "and a near copy"}
    rows = [(*row[:3], None, None) for row in planted[0]] + [
        (n, f"{long_text} {suffixes[n]}", None, None, None) for n in suffixes
    ]
    sequences = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, rows, planted[1])
    ).collect()
    pieces = [
        (p.doc_id, p.start, s.token_ids[p.offset :][: p.length])
        for s in sequences
        for p in s.pieces
    ]
    *token_ids, _ = [
        n
        for *_, piece_tokens in sorted(
            piece for piece in pieces if piece[0] in suffixes
        )
        for n in piece_tokens
    ]
    assert (
        Tokenizer.from_str(read_vocabulary()).decode(token_ids)
        == f"{long_text} write to <EMAIL>"
    )
