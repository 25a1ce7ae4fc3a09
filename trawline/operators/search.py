"""Rank search results by a blend of relevance and authority, and generate snippets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.functions.relevance import ranking_order
from trawline.functions.terms import distinct_terms, first_term_offset
from trawline.operators.authority import valid_authority
from trawline.operators.scoring import QueryBatch
from trawline.plans.compute import repartition_by_row_count
from trawline.plans.joins import lookup_join
from trawline.plans.sizing import session_for_rows
from trawline.plans.staging import stage_counted
from trawline.settings import NUM_CANDIDATES, RELEVANCE_WEIGHT, NUM_RESULTS

SNIPPET_LENGTH = 160
SNIPPET_LEADING_CONTEXT = 40


def get_authority_scores(docs: DataFrame) -> DataFrame:
    """Return the `authority` of each `doc` in the document store, or 0 where the stored score is invalid."""
    authority = F.coalesce(valid_authority(F.col("prior_authority")), F.lit(0.0))
    return docs.select(F.col("doc_id").alias("doc"), authority.alias("authority"))


def normalize_by_max(column: str, max_value: Column) -> Column:
    """Divide `column` by `max_value`, returning 0 if `max_value` is 0."""
    return F.coalesce(F.try_divide(column, max_value), F.lit(0.0))


def blended_score(weight: float) -> Column:
    return weight * F.col("relevance") + (1 - weight) * F.col("standing")


def rerank_candidates(
    batch: QueryBatch,
    authority: DataFrame,
    num_candidates: int = NUM_CANDIDATES,
    weight: float = RELEVANCE_WEIGHT,
) -> DataFrame:
    """Return each query's most relevant documents with their blended `score` and the resulting `rank`.

    Candidates are selected across the whole corpus before blending, so results do not depend on the shard layout.
    """
    hits = stage_counted(
        batch.best(num_candidates).withColumnRenamed("rank", "bm25_rank")
    )
    query_window = Window.partitionBy("query_text")
    return (
        lookup_join(hits, authority, "doc", "left")
        .fillna({"authority": 0.0})
        .withColumn(
            "relevance", normalize_by_max("bm25", F.max("bm25").over(query_window))
        )
        .withColumn(
            "standing",
            normalize_by_max("authority", F.max("authority").over(query_window)),
        )
        .withColumn("score", blended_score(weight))
        .withColumn(
            "rank", F.row_number().over(query_window.orderBy(*ranking_order("score")))
        )
    )


def search(
    batch: QueryBatch,
    authority: DataFrame,
    k: int = NUM_RESULTS,
    num_candidates: int = NUM_CANDIDATES,
    weight: float = RELEVANCE_WEIGHT,
) -> DataFrame:
    """Return each query's top `k` documents by blended relevance and authority."""
    ranked = rerank_candidates(batch, authority, num_candidates, weight).where(
        F.col("rank") <= k
    )
    return ranked.select("query_text", "rank", "doc", "bm25", "authority", "score")


def with_snippets(hits: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each hit's `url`, `title` and a `snippet` around `match_at`, the first whole-word match of a query term."""
    doc_fields = docs.select(F.col("doc_id").alias("doc"), "url", "title", "body_text")
    staged_hits = stage_counted(hits)
    # With many hits every document body is shuffled, so the join needs at least the parallelism of the docs' session.
    staged_hits = staged_hits.in_session(
        session_for_rows(docs.sparkSession, staged_hits.count)
    )
    start = F.greatest(F.col("match_at") - SNIPPET_LEADING_CONTEXT, F.lit(0)) + 1
    return (
        repartition_by_row_count(
            lookup_join(staged_hits, doc_fields, "doc"), staged_hits.count
        )
        .withColumn(
            "match_at",
            first_term_offset(F.col("body_text"), distinct_terms(F.col("query_text"))),
        )
        .withColumn("snippet", F.substr("body_text", start, F.lit(SNIPPET_LENGTH)))
        .drop("body_text")
    )
