import itertools
import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    data_dir,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support.naive import group_by
from tests.support.rows import make_df, to_tuples
from trawline.llm import mixing, queries

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
CYCLIC_WEIGHTS = mixing.cyclic_weights([1, 2, 3])


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: n % 3 + 1 for n, source in enumerate(sorted_sources)}, {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = {
            source: 3 * sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
    return capped | {
        source: weight * words_per_weight for source, weight in weights.items()
    }


def assert_matches_targets(report, rows):
    assert Counter(to_tuples(report.select("doc_id", "size"))) == Counter(
        (n, count_words(text)) for n, text, _ in rows
    )
    by_source = group_by(report.collect(), lambda row: row.source)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    max_doc_size = max(
        (row.size for source_rows in by_source.values() for row in source_rows),
        default=0,
    )
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken in [epochs * row.size for epochs in range(4)]
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * max_doc_size
        epochs = [row.taken // row.size for row in source_rows if row.size]
        assert max(epochs, default=0) - min(epochs, default=0) <= 1


def test_handles_skewed_sources_exhausted_sources_and_edge_case_rows(spark, at_scale):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "Z", "é", "￿", "🌱", "", None], [50, 20, 1, 2, 15, 1, 10], k=1500
    )
    rows = [
        (n, random_text(rng, rng.randrange(20)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "hot"),
        (-2, " \t", "blank"),
        (None, "a\xa0b\x0bc", None),
        (-3, "x", "Z"),
        (-3, "x", "Z"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, SOURCE_DOCS_SCHEMA))
    mixture = mixing.plan_mixture(docs, CYCLIC_WEIGHTS)
    assert_matches_targets(mixture.report(), rows)

    mixed_df = mixture.apply(docs)
    assert mixed_df.columns == docs.columns
    assert sum(count_words(row.text) for row in mixed_df.collect()) == sum(
        row.taken for row in mixture.report().collect()
    )
    repartitioned_mixture = mixing.plan_mixture(docs.repartition(5), CYCLIC_WEIGHTS)
    assert Counter(to_tuples(repartitioned_mixture.schedule)) == Counter(
        to_tuples(mixture.schedule)
    )


def test_every_output_prefix_respects_source_weights(spark):
    docs = make_df(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(600)], SOURCE_DOCS_SCHEMA
    )
    mixture = mixing.plan_mixture(
        docs, mixing.named_weights({"a": 3, "b": 1}), budget_share=0.5
    )
    ordered = sorted(
        to_tuples(mixture.apply(docs, "place").select("place", "source", "doc_id"))
    )
    assert [position for position, *_ in ordered] == list(range(1, 301))
    assert all(
        abs(sum(source == "b" for _, source, _ in ordered[:n]) - n / 4) <= 1
        for n in range(300)
    )
    assert {source for _, source, _ in ordered} == {"a", "b"} and ordered != sorted(
        ordered, key=lambda row: row[2]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None, None), (2, "", "a")], [(1, "word " * 400_000, "a"), (2, "x", "b")]],
)
def test_handles_empty_input_and_very_long_text(spark, rows):
    report = mixing.plan_mixture(
        make_df(spark, rows, SOURCE_DOCS_SCHEMA), CYCLIC_WEIGHTS
    ).report()
    assert_matches_targets(report, rows)


def test_query_matches_targets_on_full_table(spark):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_table_rows("documents")
    ]
    assert_matches_targets(queries.source_mixture(spark, data_dir()), rows)


def test_query_matches_reference_weighted_fair_queue(spark):
    docs_by_source = group_by(read_table_rows("documents"), lambda doc: doc["source"])
    epochs_df = spark.read.parquet(f"{data_dir()}/documents.parquet").selectExpr(
        "doc_id", "explode(array(0, 1, 2)) AS n"
    )
    sort_keys = {
        (doc_id, n): key
        for doc_id, n, key in to_tuples(
            epochs_df.selectExpr("*", "xxhash64(0, n, doc_id)")
        )
    }
    schedule = []
    for source_index, source in enumerate(sorted(docs_by_source)):
        sizes = {
            doc["doc_id"]: count_words(doc["text"]) for doc in docs_by_source[source]
        }
        queue = sorted(
            (n, sort_keys[doc_id, n], doc_id, size)
            for doc_id, size in sizes.items()
            for n in range(3)
        )
        end_offsets = itertools.accumulate(size for *_, size in queue)
        schedule += [
            (end / (source_index % 3 + 1), source, *entry)
            for end, entry in zip(end_offsets, queue)
        ]
    expected = Counter()
    remaining_budget = sum(size for *_, size in schedule) / 3
    for *_, doc_id, size in sorted(schedule):
        expected[doc_id] += size * (size / 2 <= remaining_budget)
        remaining_budget -= size
    assert (
        dict(
            to_tuples(
                queries.source_mixture(spark, data_dir()).select("doc_id", "taken")
            )
        )
        == expected
    )
