"""Queries that run the logged searches and evaluate ranking quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.jobs.end_to_end import crawl_and_answer
from trawline.jobs.indexing import index_documents, index_pages
from trawline.jobs.searching import answer_queries, look_up_postings, tune_weight
from trawline.jobs.versions import replay_requests
from trawline.operators import quality, search
from trawline.operators.indexing import build_index_for_queries
from trawline.operators.phrases import find_phrase_matches
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.queries.indexing import (
    POSTINGS_AND_DICTIONARY_CTES,
    terms_sql,
    tokenize_sql,
)
from trawline.queries.workspace import Workspace
from trawline.settings import NUM_RESULTS
from trawline.sources.index_store import Index
from trawline.streaming.searcher import read_search_responses, start_searcher

PRUNED_RECALL = 0.9

_HITS_CTE = f"""
{POSTINGS_AND_DICTIONARY_CTES},
asked AS (
    SELECT *, count(*) OVER (PARTITION BY query_text) AS n_terms
    FROM (SELECT DISTINCT query_text, unnest({terms_sql("query_text")}) AS term FROM search_log)),
corpus AS (SELECT sum(tf) / (SELECT count(*) FROM page_docs) AS avgdl FROM postings),
hits AS (
    SELECT query_text, doc_id, count(*) = max(n_terms) AS has_all,
           sum(idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avgdl FROM corpus)))) AS bm25
    FROM asked JOIN postings USING (term) JOIN dictionary USING (term)
    GROUP BY query_text, doc_id),
authorities AS (
    SELECT doc_id, CASE WHEN prior_authority > 0 AND isfinite(prior_authority) THEN prior_authority ELSE 0 END
                       AS authority
    FROM page_docs)
"""

_BM25_RANK = "(row_number() OVER (PARTITION BY query_text ORDER BY round(bm25, 6) DESC, doc_id))::INT"
_NORMALIZED_SCORES_SQL = """
coalesce(bm25 / nullif(max(bm25) OVER (PARTITION BY query_text), 0), 0) AS relevance,
coalesce(authority / nullif(max(authority) OVER (PARTITION BY query_text), 0), 0) AS standing
"""

_JUDGED_CTE = f"""
{_HITS_CTE},
rated AS (
    SELECT query_text, doc_id, authority, first(grade ORDER BY searched_at DESC, request_id DESC) AS grade
    FROM search_log JOIN authorities ON doc_id = rated_doc_id
    WHERE query_text IS NOT NULL AND search_log.grade BETWEEN 0 AND 3
    GROUP BY query_text, doc_id, authority),
judged AS (
    SELECT *, {_NORMALIZED_SCORES_SQL}, count(*) OVER (PARTITION BY query_text) AS n_rated
    FROM (SELECT rated.*, coalesce(bm25, 0) AS bm25 FROM rated LEFT JOIN hits USING (query_text, doc_id))
    QUALIFY n_rated > 1 AND max(grade) OVER (PARTITION BY query_text) > 0)
"""


def _ndcg_sql(score_expr: str) -> str:
    def dcg_sql(order_by: str) -> str:
        grades = f"list(grade ORDER BY {order_by} DESC, doc_id)[:10]"
        return f"list_sum(list_transform({grades}, lambda g, place: (pow(2, g) - 1) / log2(place + 1)))"

    return f"{dcg_sql(score_expr)} / {dcg_sql('grade')}"


def _build_logged_query_batch(
    workspace: Workspace, index: Index | None = None
) -> QueryBatch:
    """Batch the logged queries against `index`, or against a document store index built for just those queries."""
    queries = get_distinct_queries(workspace.read("search_log"))
    return QueryBatch(
        index
        or build_index_for_queries(
            workspace.read("page_docs"), "doc_id", "body_text", queries
        ),
        queries,
    )


def _publish_index(spark: SparkSession, workspace: Workspace) -> dict[str, str]:
    paths = {"docs": workspace.source("page_docs"), "index": workspace.output("index")}
    index_documents(spark, **paths)
    return paths


def _format_ranked_hits(hits: DataFrame) -> DataFrame:
    return hits.select(
        "query_text", "rank", F.col("doc").alias("doc_id"), "bm25", "total_hits"
    )


def bm25_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the BM25 score of every document that shares a term with a logged query."""
    scores = _build_logged_query_batch(Workspace(spark, data_dir)).scores()
    return scores.select("query_text", F.col("doc").alias("doc_id"), "bm25")


BM25_SCORES_SQL = f"WITH {_HITS_CTE} SELECT query_text, doc_id, bm25 FROM hits"


def scatter_gather_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 documents and total hit count across all shards of the published index."""
    workspace = Workspace(spark, data_dir)
    index = index_documents(
        spark, docs=workspace.source("page_docs"), index=workspace.output("index")
    )
    return _format_ranked_hits(
        _build_logged_query_batch(workspace, index).best_with_totals(NUM_RESULTS)
    )


TOP_MATCHES_SQL = f"""
WITH {_HITS_CTE}
SELECT query_text, {_BM25_RANK} AS rank, doc_id, bm25, count(*) OVER (PARTITION BY query_text) AS total_hits
FROM hits QUALIFY rank <= 10
"""


def lookup_best_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index and return each logged term's top 100 postings, with an upper bound on the other scores."""
    workspace = Workspace(spark, data_dir)
    index_path = _publish_index(spark, workspace)["index"]
    queries_path = workspace.source("search_log")
    return look_up_postings(
        spark,
        index=index_path,
        queries=queries_path,
        output=workspace.output("postings"),
    )


TOP_POSTINGS_SQL = f"""
WITH {_HITS_CTE},
scored AS (
    SELECT term, doc_id, df, idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avgdl FROM corpus))) AS score
    FROM postings JOIN dictionary USING (term) WHERE term IN (SELECT term FROM asked)),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY term ORDER BY round(score, 6) DESC, doc_id))::INT AS rank FROM scored)
SELECT term, rank, doc_id, score, df, max(if(rank > 100, score, 0)) OVER (PARTITION BY term) AS rest_bound
FROM ranked QUALIFY rank <= 100
"""


def all_terms_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 documents among those that contain all of its terms."""
    return _format_ranked_hits(
        _build_logged_query_batch(Workspace(spark, data_dir)).best_with_all_terms(
            NUM_RESULTS
        )
    )


TOP_CONJUNCTIVE_MATCHES_SQL = f"""
WITH {_HITS_CTE}
SELECT query_text, {_BM25_RANK} AS rank, doc_id, bm25, count(*) OVER (PARTITION BY query_text) AS total_hits
FROM hits WHERE has_all QUALIFY rank <= 10
"""


def approx_pruned_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's approximate top 10 from pruned postings; at least the first nine results are exact."""
    hits = _build_logged_query_batch(Workspace(spark, data_dir)).pruned(
        NUM_RESULTS, PRUNED_RECALL
    )
    return hits.select("query_text", F.col("doc").alias("doc_id"), "bm25", "rank")


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a logged query as an exact phrase."""
    workspace = Workspace(spark, data_dir)
    return find_phrase_matches(
        workspace.read("page_docs"),
        "doc_id",
        "body_text",
        get_distinct_queries(workspace.read("search_log")),
    )


PHRASE_MATCHES_SQL = f"""
WITH phrases AS (
    SELECT query_text, len(runs) AS n, generate_subscripts(runs, 1) AS place, unnest(runs) AS run
    FROM (SELECT DISTINCT query_text, {tokenize_sql("query_text")} AS runs FROM search_log)),
words AS (
    SELECT doc_id, generate_subscripts(runs, 1) AS pos, unnest(runs) AS run
    FROM (SELECT doc_id, {tokenize_sql("body_text")} AS runs FROM page_docs)),
starts AS (
    SELECT query_text, doc_id, pos - place AS start
    FROM phrases JOIN words USING (run) WHERE n > 1 AND strlen(run) < 40
    GROUP BY query_text, doc_id, start HAVING count(*) = max(n))
SELECT query_text, doc_id, count(*) AS occurrences, min(start)::INT AS first_pos FROM starts GROUP BY query_text, doc_id
"""


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 100 candidates, ranked by BM25 and by the blended relevance and authority score."""
    workspace = Workspace(spark, data_dir)
    reranked = search.rerank_candidates(
        _build_logged_query_batch(workspace),
        search.get_authority_scores(workspace.read("page_docs")),
    )
    return reranked.selectExpr(
        "query_text",
        "doc AS doc_id",
        "bm25_rank",
        "relevance",
        "standing",
        "score",
        "rank AS final_rank",
    )


RERANKED_CANDIDATES_SQL = f"""
WITH {_HITS_CTE},
candidates AS (SELECT *, {_BM25_RANK} AS bm25_rank FROM hits JOIN authorities USING (doc_id) QUALIFY bm25_rank <= 100),
blended AS (
    SELECT query_text, doc_id, bm25_rank, {_NORMALIZED_SCORES_SQL}, 0.7 * relevance + 0.3 * standing AS score FROM candidates)
SELECT *, (row_number() OVER (PARTITION BY query_text ORDER BY round(score, 6) DESC, doc_id))::INT AS final_rank
FROM blended
"""


def result_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and a snippet around the first query term match for every rated result."""
    workspace = Workspace(spark, data_dir)
    hits = (
        workspace.read("search_log")
        .select("query_text", F.col("rated_doc_id").alias("doc"))
        .dropna()
        .distinct()
    )
    snippets = search.with_snippets(hits, workspace.read("page_docs"))
    return snippets.select(
        "query_text", F.col("doc").alias("doc_id"), "title", "match_at", "snippet"
    )


def search_top_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index and return each logged query's top 10 results by blended score, with titles and snippets."""
    workspace = Workspace(spark, data_dir)
    paths = _publish_index(spark, workspace)
    return answer_queries(
        spark,
        **paths,
        queries=workspace.source("search_log"),
        output=workspace.output("answers"),
    )


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index, stream the search log as requests, and return each request's top 10 by blended score."""
    workspace = Workspace(spark, data_dir)
    paths = _publish_index(spark, workspace) | workspace.outputs("output", "progress")
    start_searcher(
        spark, requests=workspace.source("search_log"), **paths
    ).awaitTermination()
    return read_search_responses(spark, paths["output"])


REQUEST_RESULTS_SQL = f"""
SELECT request_id, final_rank AS rank, doc_id, score
FROM (SELECT DISTINCT request_id, query_text FROM search_log) JOIN ({RERANKED_CANDIDATES_SQL}) USING (query_text)
WHERE final_rank <= 10
"""


def replay_index_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one index version per crawl day, and replay each logged request against the version as of its time."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "results": workspace.source("crawl_results"),
        "requests": workspace.source("search_log"),
    }
    return replay_requests(spark, **sources, **workspace.outputs("index", "output"))


def search_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the index from the raw HTML in the page table and return each query's top 10 pages by BM25."""
    workspace = Workspace(spark, data_dir)
    index = index_pages(
        spark, pages=workspace.source("crawled_pages"), index=workspace.output("index")
    )
    return (
        _build_logged_query_batch(workspace, index)
        .best(NUM_RESULTS)
        .selectExpr("query_text", "rank", "doc AS source_url", "bm25")
    )


def crawl_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: crawl the archive from the seed URLs, index and rank its pages, and run the logged queries."""
    workspace = Workspace(spark, data_dir)
    return crawl_and_answer(
        spark,
        start_urls=workspace.source("start_urls"),
        archive=workspace.source("web_responses"),
        queries=workspace.source("search_log"),
        state=workspace.output("state"),
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NDCG@10 over each query's rated results when ranked by relevance, authority and the blended score."""
    workspace = Workspace(spark, data_dir)
    return quality.evaluate_rankings(
        quality.get_judged_results(
            workspace.read("search_log"), workspace.read("page_docs")
        )
    )


RANKING_QUALITY_SQL = f"""
WITH {_JUDGED_CTE}
SELECT query_text, n_rated, {_ndcg_sql("round(bm25, 6)")} AS ndcg_bm25, {_ndcg_sql("authority")} AS ndcg_authority,
       {_ndcg_sql("round(0.7 * relevance + 0.3 * standing, 6)")} AS ndcg_blend
FROM judged GROUP BY query_text, n_rated
"""


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 11 relevance-versus-authority weights by mean NDCG, flagging and saving the best one."""
    workspace = Workspace(spark, data_dir)
    sources = {
        "search_log": workspace.source("search_log"),
        "docs": workspace.source("page_docs"),
    }
    return tune_weight(spark, **sources, output=workspace.output("tuning"))


WEIGHT_EVALUATION_SQL = f"""
WITH {_JUDGED_CTE},
trials AS (
    SELECT weight_pct,
           {_ndcg_sql("round(weight_pct / 100 * relevance + (1 - weight_pct / 100) * standing, 6)")} AS ndcg
    FROM (SELECT *, unnest(range(0, 101, 10))::INT AS weight_pct FROM judged)
    GROUP BY weight_pct, query_text)
SELECT weight_pct, count(*) AS n_queries, avg(ndcg) AS mean_ndcg,
       row_number() OVER (ORDER BY round(avg(ndcg), 6) DESC, weight_pct DESC) = 1 AS chosen
FROM trials GROUP BY weight_pct
"""


def unanswered_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged queries with out-of-vocabulary terms, which indicate gaps in crawl coverage."""
    workspace = Workspace(spark, data_dir)
    return quality.find_out_of_vocabulary_queries(
        workspace.read("search_log"), workspace.read("page_docs")
    )


OUT_OF_VOCABULARY_QUERIES_SQL = f"""
WITH asked AS (
    SELECT *, array_to_string(terms, ' ') AS query_key, unnest(terms) AS term
    FROM (SELECT *, list_sort(list_distinct({terms_sql("query_text")})) AS terms FROM search_log))
SELECT query_key, list(DISTINCT term ORDER BY term) AS missing_terms, count(DISTINCT term) = max(len(terms)) AS no_hits,
       count(DISTINCT request_id) AS requests, max(searched_at) AS last_searched_at
FROM asked ANTI JOIN (SELECT unnest({terms_sql("body_text")}) AS term FROM page_docs) USING (term)
GROUP BY query_key
"""
