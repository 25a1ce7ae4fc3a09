"""Jobs that run queries against a published index and tune result ranking."""

from pyspark.sql import DataFrame, SparkSession

from trawline.operators.quality import get_judged_results, evaluate_relevance_weights
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.operators.search import search, get_authority_scores, with_snippets
from trawline.plans.sizing import session_for_tables
from trawline.settings import NUM_CANDIDATES, RELEVANCE_WEIGHT, NUM_RESULTS
from trawline.sources.document_store import read_documents
from trawline.sources.index_store import open_index
from trawline.sources.tables import publish, read_table


def answer_queries(
    spark: SparkSession,
    *,
    index: str,
    docs: str,
    queries: str,
    output: str,
    results: int = NUM_RESULTS,
    candidates: int = NUM_CANDIDATES,
    tuning: str | None = None,
) -> DataFrame:
    """Publish the top results, with titles and snippets, for each distinct query in a search log.

    `index` and `docs` are the paths used by `index_documents`, or a streaming indexer's `index` and `metadata` paths.
    `tuning` is the output of `tune_weight`; if omitted, the default relevance weight is used.
    """
    queries_df = get_distinct_queries(read_table(spark, queries, "search_log"))
    return publish(
        get_query_results(queries_df, index, docs, results, candidates, tuning), output
    )


def get_query_results(
    queries: DataFrame,
    index: str,
    docs: str,
    results: int = NUM_RESULTS,
    candidates: int = NUM_CANDIDATES,
    tuning: str | None = None,
) -> DataFrame:
    """Return the results that `answer_queries` publishes, for any DataFrame of distinct `query_text` values."""
    spark = queries.sparkSession
    docs_df = read_documents(session_for_tables(spark, docs), docs)
    batch = QueryBatch(open_index(spark, index), queries)
    hits_df = search(
        batch,
        get_authority_scores(docs_df),
        results,
        candidates,
        relevance_weight(spark, tuning),
    )
    results_df = with_snippets(hits_df, docs_df).withColumnRenamed("doc", "doc_id")
    return results_df.select(
        "query_text",
        "rank",
        "doc_id",
        "url",
        "title",
        "bm25",
        "authority",
        "score",
        "snippet",
    )


def look_up_postings(
    spark: SparkSession,
    *,
    index: str,
    queries: str,
    output: str,
    postings: int = NUM_CANDIDATES,
) -> DataFrame:
    """Publish the top `postings` for each term in a search log, with an upper bound on its score in other documents.

    This is all a searcher needs to hold in memory. For a common term, only the first pages of postings are read.
    """
    batch = QueryBatch(
        open_index(spark, index),
        get_distinct_queries(read_table(spark, queries, "search_log")),
    )
    columns = "term", "rank", "doc AS doc_id", "impact AS score", "df", "rest_bound"
    return publish(batch.best_postings(postings).selectExpr(*columns), output)


def tune_weight(
    spark: SparkSession, *, search_log: str, docs: str, output: str
) -> DataFrame:
    """Evaluate relevance-versus-authority weights on rated results, and publish the trials with the best flagged."""
    judgments_df = get_judged_results(
        read_table(spark, search_log, "search_log"),
        read_table(spark, docs, "page_docs"),
    )
    return publish(evaluate_relevance_weights(judgments_df), output)


def relevance_weight(spark: SparkSession, tuning_path: str | None) -> float:
    """Return the weight selected by `tune_weight`, or the default if there is no tuning run or it had no ratings."""
    best_trial = (
        read_table(spark, tuning_path).where("chosen").first() if tuning_path else None
    )
    return best_trial["weight_pct"] / 100 if best_trial else RELEVANCE_WEIGHT
