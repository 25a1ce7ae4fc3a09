import random
import re

import pytest
from pyspark.sql import functions as F

from tests.support import naive
from tests.support.meters import reading, stored_bytes
from tests.support.rows import assert_same_rows, at, make_df, to_tuples
from tests.support.settings import spark_settings
from trawline.operators import pruning
from trawline.operators.authority import pagerank
from trawline.operators.bm25 import top_k_by_bm25
from trawline.operators.indexing import build_index_for_queries, build_text_entries
from trawline.operators.phrases import find_phrase_matches
from trawline.operators.scoring import QueryBatch
from trawline.operators.search import search, with_snippets
from trawline.plans import seeks
from trawline.sources import postings
from trawline.sources.index_store import open_index, publish_index, stage_index


def queries(spark, *texts):
    return make_df(spark, [(text,) for text in texts], "query_text string")


def make_query_batch(spark, texts, queries_df):
    docs_df = make_df(spark, texts.items(), "id string, text string")
    return QueryBatch(
        build_index_for_queries(docs_df, "id", "text", queries_df), queries_df
    )


def test_bm25_authority_and_blended_scores_match_worked_example(spark):
    texts = {
        "A": "spark search engine",
        "B": "search search index",
        "C": "web crawler",
        "D": "spark",
    }
    texts["E"] = "link graph rank"
    edges_df = make_df(spark, ["AB", "AC", "BC", "CA", "CD"], "src string, dst string")
    ranks_df = pagerank(make_df(spark, texts, "id string"), edges_df).ranks.select(
        F.col("id").alias("doc"), "authority"
    )
    hits_df = search(
        make_query_batch(spark, texts, queries(spark, "spark search")), ranks_df
    ).drop("query_text")
    expected = [
        (1, "A", 1.588479, 0.215229, 1.0),
        (2, "D", 1.149869, 0.215229, 0.806716),
        (3, "B", 1.124690, 0.171635, 0.734857),
    ]
    assert_same_rows(hits_df, expected, tolerance=1e-5)


@pytest.mark.parametrize(("k", "run_length"), [(1, 5000), (10, 500)])
def test_pruning_preserves_top_k_and_total_hits(spark, monkeypatch, k, run_length):
    monkeypatch.setattr(postings, "POSTINGS_PER_RUN", run_length)
    monkeypatch.setattr(postings, "MIN_POSTINGS_PER_BUCKET", 1000)
    rng = random.Random(k)

    def random_text(word_limit):
        return " ".join(
            f"w{int(rng.paretovariate(0.4))}"
            for _ in range(rng.randrange(1, word_limit))
        )

    texts = {
        f"{n:04}": "everywhere "
        + rng.choice([random_text(60), random_text(60), "w1 w2 w3"])
        for n in range(3000)
    }
    query_texts = {random_text(6) for _ in range(300)} | {
        "everywhere",
        "everywhere w1",
        "everywhere w999",
    }
    hits_df = make_query_batch(
        spark, texts, queries(spark, *query_texts)
    ).best_with_totals(k)
    corpus = naive.BM25Corpus(texts)
    expected = [
        (query, rank, doc, scores[doc], len(scores))
        for query, scores in zip(query_texts, map(corpus.scores, query_texts))
        for rank, doc in enumerate(naive.ranked(scores)[:k], 1)
    ]
    assert_same_rows(
        hits_df.select("query_text", "rank", "doc", "bm25", "total_hits"), expected
    )


@pytest.mark.parametrize(
    ("asked", "published"), [(100, False), (1000, False), (100, True), (1000, True)]
)
def test_postings_are_filtered_to_query_terms_before_shuffle(
    spark, tmp_path, capsys, asked, published
):
    docs_df = make_df(
        spark, [(n, f"w{n} w{n + 1}") for n in range(2000)], "id bigint, text string"
    )
    entries = build_text_entries(docs_df, "id", "text")
    index = publish_index(entries, str(tmp_path)) if published else stage_index(entries)
    term_filter_pattern = (
        r"BroadcastHashJoin .*LeftSemi"
        if published or asked > 400
        else r"Filter .*INSET"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores_df = QueryBatch(
            index, queries(spark, *[f"w{n + 1}" for n in range(asked)])
        ).scores()
        scores_df.explain()
        assert scores_df.count() == 2 * asked
    plan_above_scan = re.split(
        r"FileScan parquet \[term#\d+,doc", capsys.readouterr().out
    )[0]
    assert re.search(
        term_filter_pattern, plan_above_scan.rpartition("Exchange hashpartitioning")[2]
    )


@pytest.fixture(scope="module")
def large_index(spark, tmp_path_factory):
    """Return an index of 20,000 documents and the size of its postings in bytes.

    Each document has one unique term and up to 80 drawn from a 100-term vocabulary.
    """
    common_terms_expr = "transform(sequence(0, id % 80), n -> concat('c', pmod(hash(id, n), 1 + pmod(hash(n, id), 100))))"
    docs_df = spark.range(20_000).selectExpr(
        "id", f"concat_ws(' ', concat('own', id), {common_terms_expr}) AS text"
    )
    publish_index(
        build_text_entries(docs_df, "id", "text"),
        str(index_dir := tmp_path_factory.mktemp("index")),
    )
    return open_index(spark, str(index_dir)), stored_bytes(
        next(index_dir.glob("*/postings"))
    )


@pytest.mark.parametrize(("terms", "share"), [(2000, 0.12), (2, 0.03)])
def test_rare_terms_read_small_fraction_of_postings(spark, large_index, terms, share):
    index, postings_bytes = large_index
    batch = QueryBatch(
        index, queries(spark, *[f"own{n}" for n in range(0, 20_000, 20_000 // terms)])
    )
    with reading(spark) as read_metrics:
        actual = to_tuples(batch.scores().where("bm25 > 0").select("query_text", "doc"))
    assert sorted(actual) == sorted(
        (f"own{n}", n) for n in range(0, 20_000, 20_000 // terms)
    )
    assert read_metrics.bytes < share * postings_bytes


def test_top_postings_of_common_terms_avoid_full_scan(spark, large_index):
    (index, _), terms = large_index, [f"c{n}" for n in range(10)]
    batch = QueryBatch(index, queries(spark, *terms))
    with reading(spark) as full_scan_metrics:
        rows_by_term = naive.group_by(to_tuples(batch.scores()), lambda row: row[0])
    with reading(spark) as top_k_metrics:
        top_postings = to_tuples(
            batch.best_postings(20).select(
                "term", "rank", "doc", "impact", "df", "rest_bound"
            )
        )
    assert top_k_metrics.bytes < 0.8 * full_scan_metrics.bytes
    expected = []
    for term in terms:
        score_by_doc = {doc: bm25 for _, doc, bm25, _ in rows_by_term[term]}
        ranked_docs = naive.ranked(score_by_doc)
        term_stats = len(ranked_docs), max(map(score_by_doc.get, ranked_docs[20:]))
        expected += [
            (term, rank, doc, score_by_doc[doc], *term_stats)
            for rank, doc in enumerate(ranked_docs[:20], 1)
        ]
    assert_same_rows(top_postings, expected)


def test_search_prunes_most_postings_of_common_terms(spark, large_index, monkeypatch):
    scored_counts = []
    original_scores_of = pruning.Scorer.scores_of
    monkeypatch.setattr(
        pruning.Scorer,
        "scores_of",
        lambda *args: scored_counts.append(args[2].count())
        or original_scores_of(*args),
    )
    queries_df = queries(spark, "c0", "c1 c70", "c2 own5", "c3 c60 own7")
    for bm25_params in ({}, {"k1": 0.5, "b": 0.2}):
        batch = QueryBatch(large_index[0], queries_df, **bm25_params)
        columns = ("query_text", "rank", "doc", "bm25")
        assert_same_rows(
            batch.best(10).select(*columns),
            top_k_by_bm25(batch.scores(), 10).select(*columns),
        )
    assert scored_counts[0] < 0.05 * batch.scores().count()


@pytest.mark.parametrize("documents", [10**6, 10**7, 10**8])
def test_postings_per_bucket_stay_bounded_as_corpus_grows(spark, documents):
    doc_frequencies = [documents // rank for rank in range(1, 5001)]
    dictionary_df = make_df(
        spark,
        [(f"w{n}", doc_freq) for n, doc_freq in enumerate(doc_frequencies)],
        "term string, df bigint",
    )
    buckets = postings.TermBuckets.for_postings(sum(doc_frequencies), cores=4)
    runs_df = dictionary_df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), buckets.runs() - 1))
    )
    bucketed_df = seeks.with_bucket(runs_df.select("df", buckets.address(F.col("run"))))
    bucket_sizes = to_tuples(
        bucketed_df.groupBy("bucket").agg(F.sum(F.col("df") / buckets.runs()))
    )
    assert max(size for _, size in bucket_sizes) < 2_000_000


@pytest.mark.parametrize("published", [True, False])
def test_postings_per_task_are_bounded_during_bucketing(
    spark, tmp_path, monkeypatch, published
):
    partition_sizes = []
    original_with_bucket = seeks.with_bucket

    def spy_with_bucket(df):
        if "doc" in df.columns:
            partition_sizes.extend(
                size
                for _, size in to_tuples(df.groupBy(F.spark_partition_id()).count())
            )
        return original_with_bucket(df)

    monkeypatch.setattr(seeks, "with_bucket", spy_with_bucket)
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 500)
    entries = build_text_entries(
        spark.range(0, 1000, 1, 1).selectExpr("id", "'a b c' AS text"), "id", "text"
    )
    with spark_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        index = (
            publish_index(entries, str(tmp_path)) if published else stage_index(entries)
        )
        top_postings_df = (
            QueryBatch(index, queries(spark, "a b c"))
            .best_postings(1000)
            .select("term", "rank", "doc", "df")
        )
    assert_same_rows(
        top_postings_df,
        [(term, doc + 1, doc, 1000) for term in "abc" for doc in range(1000)],
    )
    assert sum(partition_sizes) == (4000 if published else 3000)
    assert max(partition_sizes) <= 1000


def test_phrase_matches_can_overlap_but_not_span_oversized_tokens(spark):
    oversized_token = "x" * 40
    docs_df = make_df(
        spark,
        [(1, "go Go, GO go"), (2, f"go {oversized_token} go go"), (3, None)],
        "id bigint, text string",
    )
    matches_df = find_phrase_matches(
        docs_df,
        "id",
        "text",
        queries(spark, "go", "go go", '"go go go"', f"go {oversized_token}", "go on"),
    )
    assert_same_rows(
        matches_df, [("go go", 1, 3, 0), ("go go", 2, 1, 2), ('"go go go"', 1, 2, 0)]
    )


def test_snippet_offsets_count_code_points_of_original_text(spark):
    text = "İ🌱 sparkle " * 6 + "SPARK" + "." * 200
    docs_df = make_df(
        spark,
        [(n, "u", "h", None, body, at(), None) for n, body in enumerate([text, None])],
        "page_docs",
    )
    hits_df = make_df(
        spark,
        [("no Spark", 0), ("park", 0), ("spark", 1), ("spark", 2)],
        "query_text string, doc bigint",
    )
    snippets_df = with_snippets(hits_df, docs_df).select(
        "query_text", "match_at", "snippet"
    )
    assert_same_rows(
        snippets_df,
        [
            ("no Spark", 66, text[26:186]),
            ("park", None, text[:160]),
            ("spark", None, None),
        ],
    )
