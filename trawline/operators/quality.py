"""Search quality evaluation from the search log: ranking metrics and gaps in corpus coverage."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.functions.relevance import quantize_score
from trawline.functions.terms import distinct_terms
from trawline.operators.indexing import build_index_for_queries
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.operators.search import (
    blended_score,
    normalize_by_max,
    get_authority_scores,
)
from trawline.plans.compute import spread
from trawline.plans.joins import prefilter, with_group_aggregates
from trawline.plans.ordering import get_latest_records, top_k
from trawline.plans.staging import stage, stage_counted
from trawline.settings import RELEVANCE_WEIGHT, NUM_RESULTS

MAX_GRADE = 3
WEIGHT_PERCENTAGES = range(0, 101, 10)

_IDEAL = "ideal"


def extract_ratings(search_log: DataFrame) -> DataFrame:
    """Return the requests that gave a result a valid grade, with `rated_doc_id` renamed to `doc`."""
    ratings = search_log.where(F.col("grade").between(0, MAX_GRADE)).dropna(
        subset=["query_text", "rated_doc_id"]
    )
    return ratings.withColumnRenamed("rated_doc_id", "doc")


def get_judged_results(search_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each rated document's latest grade, `relevance` and `standing`, for queries that can be evaluated."""
    latest_ratings = get_latest_records(
        extract_ratings(search_log),
        ["query_text", "doc"],
        ["searched_at", "request_id"],
    )
    rated_docs = stage(
        latest_ratings.select("query_text", "doc", "grade").join(
            get_authority_scores(docs), "doc"
        )
    )
    batch = QueryBatch(
        build_index_for_queries(docs, "doc_id", "body_text", rated_docs),
        get_distinct_queries(rated_docs),
    )
    scored_docs = rated_docs.join(
        batch.scores_of(rated_docs), ["query_text", "doc"], "left"
    ).fillna({"bm25": 0.0})
    max_aggs = {f"top_{name}": F.max(name) for name in ("grade", "bm25", "authority")}
    return (
        with_group_aggregates(
            scored_docs, "query_text", "doc", n_rated=F.count("*"), **max_aggs
        )
        .where((F.col("n_rated") > 1) & (F.col("top_grade") > 0))
        .withColumn("relevance", normalize_by_max("bm25", F.col("top_bm25")))
        .withColumn("standing", normalize_by_max("authority", F.col("top_authority")))
    )


def ndcg(
    judged_results: DataFrame, score_exprs: dict[str, Column], depth: int = NUM_RESULTS
) -> DataFrame:
    """Compute each query's normalised discounted cumulative gain (NDCG), with one column per named score expression."""
    score_structs = [
        F.struct(F.lit(name).alias("ordering"), score.cast("double").alias("score"))
        for name, score in (score_exprs | {_IDEAL: F.col("grade")}).items()
    ]
    exploded_scores = judged_results.select(
        "query_text", "n_rated", "doc", "grade", F.inline(F.array(*score_structs))
    )
    discounted_gain = (F.pow(2, "grade") - 1) / F.log2(F.col("rank") + 1)

    def dcg(name: str) -> Column:
        return F.sum(F.when(F.col("ordering") == name, discounted_gain))

    return (
        top_k(
            exploded_scores, ["query_text", "ordering"], [F.desc("score"), "doc"], depth
        )
        .groupBy("query_text", "n_rated")
        .agg(*[(dcg(name) / dcg(_IDEAL)).alias(name) for name in score_exprs])
    )


def evaluate_rankings(
    judged_results: DataFrame, weight: float = RELEVANCE_WEIGHT
) -> DataFrame:
    """Compute each query's NDCG when its rated results are ranked by BM25, by authority and by the blended score."""
    score_exprs = {
        "ndcg_bm25": quantize_score(F.col("bm25")),
        "ndcg_authority": F.col("authority"),
        "ndcg_blend": quantize_score(blended_score(weight)),
    }
    return ndcg(judged_results, score_exprs)


def evaluate_relevance_weights(
    judged_results: DataFrame, percentages: Iterable[int] = WEIGHT_PERCENTAGES
) -> DataFrame:
    """Compute the mean NDCG of each relevance weight and flag the best as `chosen`. Ties go to the larger weight."""
    score_exprs = {
        str(percent): quantize_score(blended_score(percent / 100))
        for percent in percentages
    }
    # An unpartitioned window is safe here because there is only one row per weight.
    ndcg_window = Window.orderBy(
        quantize_score(F.col("mean_ndcg")).desc(), F.desc("weight_pct")
    )
    return (
        ndcg(judged_results, score_exprs)
        .unpivot([], list(score_exprs), "weight", "ndcg")
        .groupBy(F.col("weight").cast("int").alias("weight_pct"))
        .agg(F.count("*").alias("n_queries"), F.avg("ndcg").alias("mean_ndcg"))
        .withColumn("chosen", F.row_number().over(ndcg_window) == 1)
    )


def find_out_of_vocabulary_queries(search_log: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the logged queries, grouped by term set, that have a term not found in any document."""
    request_aggs = F.sum("requests").alias("requests"), F.max("last_searched_at").alias(
        "last_searched_at"
    )
    query_terms = stage_counted(
        search_log.groupBy("query_text")
        .agg(
            F.count_distinct("request_id").alias("requests"),
            F.max("searched_at").alias("last_searched_at"),
        )
        .groupBy(
            F.array_join(F.sort_array(distinct_terms(F.col("query_text"))), " ").alias(
                "query_key"
            )
        )
        .agg(*request_aggs)
        .withColumn("term", F.explode(F.split("query_key", " ")))
        .where(F.col("term") != "")
    )
    corpus_terms = spread(docs.select("body_text")).select(
        F.explode(distinct_terms(F.col("body_text"))).alias("term")
    )
    no_hits = F.array_join("missing_terms", " ") == F.col("query_key")
    return (
        query_terms.rows.join(
            prefilter(corpus_terms, query_terms, "term").distinct().hint("rebalance"),
            "term",
            "left_anti",
        )
        .groupBy("query_key", "requests", "last_searched_at")
        .agg(F.sort_array(F.collect_list("term")).alias("missing_terms"))
        .select(
            "query_key",
            "missing_terms",
            no_hits.alias("no_hits"),
            "requests",
            "last_searched_at",
        )
    )
