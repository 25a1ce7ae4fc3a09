import itertools
import random
import re
import string
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCS_SCHEMA,
    data_dir,
    make_docs_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import naive
from tests.support.rows import assert_same_rows, make_df, to_tuples
from trawline.llm import near_duplicates, queries
from trawline.llm.parity import ShingleSets, SimilarityRule, Sketches
from trawline.plans.staging import stage_counted

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SIMILARITY_CONFIGS = [
    SimilarityRule(),
    SimilarityRule(4, 0.85),
    SimilarityRule(1, 0.5),
    SimilarityRule(2, 1.0),
]


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return (
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_links(texts, rule):
    sets = [shingles(text, rule.shingle_words) for text in texts]
    threshold = Fraction(str(rule.threshold))
    pairs = (
        (i, j, sets[i], sets[j])
        for i, j in itertools.combinations(range(len(texts)), 2)
    )
    candidates = (
        (i, j, len(a & b), len(a) + len(b))
        for i, j, a, b in pairs
        if a and 0.4 < len(b) / len(a) < 2.5
    )
    return {
        (i, j): overlap / (total - overlap)
        for i, j, overlap, total in candidates
        if overlap and overlap >= threshold * (total - overlap)
    }


def brute_force_components(texts, rule):
    links = brute_force_links(texts, rule)
    adjacency = naive.build_adjacency_list([*links, *((j, i) for i, j in links)])
    return [
        (
            n,
            len(shingles(t, rule.shingle_words)),
            min(naive.bfs_distances([n], adjacency)),
        )
        for n, t in enumerate(texts)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_text(rng, rng.randrange(2)).split()
    return " ".join(words)


def make_near_duplicate_texts(rng, count):
    """Generate texts of varied length with variants above and below any threshold, plus a chain of growing prefixes."""
    originals = [random_text(rng, int(2 ** rng.uniform(0, 8))) for _ in range(count)]
    texts = [
        apply_random_edits(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(4)
    ]
    return texts + [
        " ".join(text.split()[:n])
        for text in [random_text(rng, 150)]
        for n in range(0, 150, 3)
    ]


@pytest.mark.parametrize("rule", SIMILARITY_CONFIGS)
def test_similar_sets_share_a_key_after_pruning_redundant_keys(rule):
    rng = random.Random(1)
    texts = make_near_duplicate_texts(rng, 100)
    sets = ShingleSets.of(pa.array(texts), rule)
    sketches = Sketches.of(sets, rule)
    bitmaps = sets.folded()
    retained_keys = [set() for _ in texts]
    key_frequencies = Counter(sketches.keys.tolist())
    for text_index, num_redundant, keys in zip(
        sketches.texts,
        sketches.spare,
        np.split(sketches.keys, sketches.key_counts.cumsum()),
    ):
        retained_keys[text_index].update(
            sorted(keys.tolist(), key=lambda key: (-key_frequencies[key], key))[
                num_redundant:
            ]
        )
    for i, j in brute_force_links(texts, rule):
        assert retained_keys[i] & retained_keys[j]
        assert np.bitwise_count(bitmaps[i] ^ bitmaps[j]).sum() <= len(
            np.setxor1d(sets.members[i], sets.members[j])
        )


@pytest.mark.parametrize("rule", SIMILARITY_CONFIGS[:3])
def test_components_match_brute_force(spark, rule):
    texts = make_near_duplicate_texts(random.Random(2), 120)
    result = near_duplicates.duplicate_components(make_docs_df(spark, texts), rule)
    assert_same_rows(result.drop("class_id"), brute_force_components(texts, rule))


def test_large_clusters_spanning_many_tiles_preserve_all_links(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 17 * near_duplicates.TEXT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_BUCKET", 2000)
    monkeypatch.setattr(near_duplicates, "BLOCKS_PER_GROUP", 3)
    rng = random.Random(3)
    rule = SimilarityRule(4, 0.85)
    template = random_text(rng, 110)
    passage = random_text(rng, 80)
    texts = [
        apply_random_edits(rng, template, rng.randrange(1, 6)) for _ in range(300)
    ] + ["a hot copy of one text"] * 200
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 25))}" for _ in range(150)]
    rng.shuffle(texts)
    docs = make_docs_df(spark, texts).repartition(5)
    result = near_duplicates.duplicate_components(docs, rule)
    assert_same_rows(result.drop("class_id"), brute_force_components(texts, rule))

    links, classes = near_duplicates.similar_pairs(docs, rule)
    class_by_doc = dict(to_tuples(classes))
    class_links = {
        (*sorted((class_by_doc[i], class_by_doc[j])), jaccard)
        for (i, j), jaccard in brute_force_links(texts, rule).items()
    }
    assert_same_rows(links, [link for link in class_links if link[2] < 1])


def test_sketches_prune_templated_pages_before_full_text_comparison(spark, monkeypatch):
    rng = random.Random(5)
    rule = SimilarityRule(4, 0.85)
    shuffled_counts = []
    original_tiles = near_duplicates._Candidates.tiles

    def tiles_spy(candidates, assignments, report):
        shuffled_counts.append(assignments.count())
        return original_tiles(candidates, assignments, report)

    monkeypatch.setattr(near_duplicates._Candidates, "tiles", tiles_spy)
    edit_positions = [set(rng.sample(range(200), 4)) for _ in range(1500)]
    pages = [
        " ".join(f"p{page}w{n}" if n in edits else f"t{n}" for n in range(200))
        for page, edits in enumerate(edit_positions)
    ]
    texts = [*pages, f"{pages[0]} again"]
    result = near_duplicates.duplicate_components(make_docs_df(spark, texts), rule)
    assert_same_rows(result.drop("class_id"), brute_force_components(texts, rule))
    assert 0 < sum(shuffled_counts) < len(texts) / 4


def test_link_counts_match_brute_force(spark, at_scale):
    texts = [
        *make_near_duplicate_texts(random.Random(4), 40),
        *["a hot copy of one text"] * 100,
        None,
        "",
    ]
    rule = SimilarityRule()
    degrees = Counter(
        doc_id for link in brute_force_links(texts, rule) for doc_id in link
    )
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    result = near_duplicates.link_counts(docs, rule).select("doc_id", "n_links")
    assert Counter(to_tuples(result)) == Counter((n, degrees[n]) for n, _ in rows)
    assert near_duplicates.link_counts(docs.where("doc_id < 0")).collect() == []


def test_large_cluster_links_are_counted_once_without_materializing_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 60 * near_duplicates.TEXT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "BLOCKS_PER_GROUP", 2)
    rng = random.Random(6)
    rule = SimilarityRule()
    staged_results = []
    original_partial_reach = near_duplicates._partial_reach

    def partial_reach_spy(candidates, sizes):
        staged_results.append(stage_counted(original_partial_reach(candidates, sizes)))
        return staged_results[0].rows

    monkeypatch.setattr(near_duplicates, "_partial_reach", partial_reach_spy)
    template = random_text(rng, 180)
    texts = [apply_random_edits(rng, template, rng.randrange(1, 5)) for _ in range(400)]
    degrees = Counter(
        doc_id for link in brute_force_links(texts, rule) for doc_id in link
    )
    result = near_duplicates.link_counts(make_docs_df(spark, texts), rule).select(
        "doc_id", "n_links"
    )
    assert_same_rows(result, [(n, degrees[n]) for n in range(len(texts))])
    assert staged_results[0].count < len(brute_force_links(list(set(texts)), rule)) / 5


def test_ids_with_multiple_texts_count_as_one_link(spark):
    rng = random.Random(7)
    first, second, third = (random_text(rng, 100) for _ in range(3))
    rows = [
        (1, first),
        (1, second),
        (1, third),
        (2, f"{first} more"),
        (2, f"{second} more"),
        (3, f"{third} more"),
    ]
    result = near_duplicates.link_counts(make_df(spark, rows, DOCS_SCHEMA)).select(
        "doc_id", "n_links"
    )
    assert Counter(to_tuples(result)) == {(1, 2): 3, (2, 1): 2, (3, 1): 1}


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(20)]
    texts = [" ".join(words), " ".join(words[:17]), " ".join(words[4:])]
    result = near_duplicates.duplicate_components(
        make_docs_df(spark, texts), SimilarityRule(1, 0.85)
    )
    assert_same_rows(result, [(0, 20, 0, 0), (1, 17, 0, 1), (2, 16, 2, 2)])


def test_deduplicates_edge_case_rows(spark):
    long_text = " ".join(f"w{n}" for n in range(600_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One TWO"),
        (5, "\tone\x0btwo "),
        (6, "É"),
        (7, "é"),
        (None, "one two"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} more"),
        (10, "twice"),
        (10, "twice"),
        (11, "twice"),
        (11, "é"),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    components = to_tuples(
        near_duplicates.duplicate_components(docs).select("doc_id", "component_id")
    )
    assert Counter(components) == Counter(
        zip([n for n, _ in rows], [1, 2, 3, 4, 4, 6, 7, None, 8, 8, 7, 7, 7, 7])
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 7, None, 8]
    )
    assert (
        near_duplicates.duplicate_components(docs.where("doc_id < 0")).collect() == []
    )


def test_query_matches_brute_force_components_on_full_table(spark):
    texts = [
        doc["text"]
        for doc in sorted(read_table_rows("documents"), key=lambda doc: doc["doc_id"])
    ]
    result = queries.near_duplicate_components(spark, data_dir()).drop("class_id")
    assert_same_rows(result, brute_force_components(texts, SimilarityRule(4, 0.85)))
