import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCS_SCHEMA,
    data_dir,
    make_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.naive import group_by
from tests.support.rows import make_df, to_tuples
from trawline.llm import queries, sharding


def row_size_bytes(text):
    return len((text or "").encode()) + 8


def assert_balanced(assignments, num_shards):
    """Assert that (shard, slot, size) rows form evenly sized shards with contiguous slots."""
    by_shard = group_by(assignments, lambda row: row[0])
    sizes = [size for *_, size in assignments]
    target_size = sum(sizes) / num_shards
    assert set(by_shard) <= set(range(num_shards))
    for rows in (by_shard[shard] for shard in range(num_shards)):
        assert sorted(slot for _, slot, _ in rows) == list(range(len(rows)))
        assert (
            abs(sum(size for *_, size in rows) - target_size)
            <= max(sizes) + target_size * 2 / sharding.RANGES_PER_SHARD
        )


@pytest.mark.parametrize("samples_per_range", [sharding.SAMPLES_PER_RANGE, 1])
def test_splits_hot_key_even_when_sampling_yields_oversized_ranges(
    spark, monkeypatch, samples_per_range
):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", samples_per_range)
    rng = random.Random(1)
    texts = [
        rng.choice(
            ["the hot text " * 3, random_text(rng, rng.randrange(12)), f"pair {n // 9}"]
        )
        for n in range(20_000)
    ]
    assignments = sharding.assign_shards(
        make_docs_df(spark, texts).repartition(4), 6
    ).collect()
    assert_balanced(
        [(row.shard, row.slot, row_size_bytes(row.text)) for row in assignments], 6
    )
    ordered_texts = [
        row.text for row in sorted(assignments, key=lambda row: (row.shard, row.slot))
    ]
    assert (
        sum(a != b for a, b in zip(ordered_texts, ordered_texts[1:]))
        == len(set(texts)) - 1
    )


def test_assigns_all_edge_case_rows_independently_of_partitioning(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "é" * 500_000),
        *[(4, "again")] * 50,
        (5, "other"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA)).withColumn(
        "shard", F.lit("old")
    )
    sharded_df = sharding.assign_shards(docs_df, 24)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert Counter(to_tuples(sharded_df.select("doc_id", "text", "size"))) == Counter(
        (*row, "extra") for row in rows
    )
    assert_balanced(
        [
            (row.shard, row.slot, row_size_bytes(row.text))
            for row in sharded_df.collect()
        ],
        24,
    )
    assert Counter(
        to_tuples(sharding.assign_shards(docs_df.repartition(7), 24))
    ) == Counter(to_tuples(sharded_df))
    assert sharding.assign_shards(docs_df.where("doc_id < 0"), 24).collect() == []


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    output_dir = sharding.write_shards(
        make_docs_df(spark, [f"text {n}" for n in range(200)]), 4, str(tmp_path)
    )
    files = spark.read.parquet(output_dir).inputFiles()
    slots = [
        [slot for (slot,) in to_tuples(spark.read.parquet(file).select("slot"))]
        for file in files
    ]
    assert (
        len(slots) == 4
        and sum(map(len, slots)) == 200
        and all(file_slots == list(range(len(file_slots))) for file_slots in slots)
    )


def test_query_balances_all_documents_without_python_udfs(spark, capsys):
    sharded_df = queries.balanced_shards(spark, data_dir())
    sharded_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    rows = sharded_df.collect()
    docs = read_table_rows("documents")
    expected = [
        (
            doc["doc_id"],
            row_size_bytes(doc["text"]),
            zlib.crc32(doc["text"].encode()),
            "bytes",
        )
        for doc in docs
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert_balanced([(row.shard, row.slot, row.size) for row in rows], 24)


def test_query_shard_boundaries_approximate_exact_quantiles(spark):
    keyed_df = spark.read.parquet(f"{data_dir()}/documents.parquet").selectExpr(
        "xxhash64(text)", "xxhash64(doc_id)", "*"
    )
    records = [
        (doc_id, row_size_bytes(text))
        for _, _, doc_id, text, *_ in sorted(to_tuples(keyed_df))
    ]
    assignments = sorted(
        to_tuples(
            queries.balanced_shards(spark, data_dir()).select("shard", "slot", "doc_id")
        )
    )
    assert [doc_id for *_, doc_id in assignments] == [doc_id for doc_id, _ in records]
    sizes = [size for _, size in records]
    target_size = sum(sizes) / queries.SHARDS
    boundaries = [
        sum(sizes[:index])
        for index, (_, slot, _) in enumerate(assignments)
        if slot == 0
    ]
    tolerance = max(sizes) / 2 + target_size / sharding.RANGES_PER_SHARD
    assert boundaries == pytest.approx(
        [shard * target_size for shard in range(queries.SHARDS)], abs=tolerance
    )
