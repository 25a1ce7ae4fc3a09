import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCS_SCHEMA, data_dir, read_table_rows
from tests.support.rows import assert_same_rows, make_df
from trawline.llm import queries
from trawline.llm.examples import labelled_texts


def test_sample_size_is_bounded_with_duplicate_ids(spark):
    docs = make_df(spark, [(n % 50, f"text {n}") for n in range(500)], DOCS_SCHEMA)
    labels = make_df(
        spark, [(n, n % 2) for n in range(-1000, 50)], "doc_id bigint, flag int"
    )
    assert labelled_texts(docs, labels, "flag", 20).count() == 20


@pytest.mark.parametrize(
    ("query", "fold", "folds"),
    [
        (queries.toxicity_scores, 2, 4),
        (queries.quality_scores, 0, 5),
        (queries.predicted_languages, 0, 5),
    ],
)
def test_held_out_labels_and_sources_do_not_leak_into_scores(
    spark, tmp_path, query, fold, folds
):
    rng = random.Random(1)

    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == fold

    source_masked_docs = [
        doc | {"source": "other"} for doc in read_table_rows("documents")
    ]
    docs = [
        doc | {"lang": "xx"} if is_held_out(doc) else doc for doc in source_masked_docs
    ]
    random_labels = (
        {"quality": rng.randrange(2), "toxic": rng.randrange(2)} for _ in docs
    )
    labels = [
        row | next(random_labels) if is_held_out(row) else row
        for row in read_table_rows("labels")
    ]
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    baseline = query(spark, data_dir()).collect()
    assert_same_rows(query(spark, str(tmp_path)), baseline)
    assert all(row.held_out == is_held_out(row) for row in baseline)
