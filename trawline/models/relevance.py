"""Search relevance prediction from text match and authority features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.terms import distinct_terms
from trawline.models.training import Examples, weeks_ago
from trawline.operators.authority import valid_authority
from trawline.operators.indexing import build_index_for_queries
from trawline.operators.quality import extract_ratings
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.plans.staging import stage_counted

MIN_RELEVANT_GRADE = 2


def relevance_examples(search_log: DataFrame, docs: DataFrame) -> Examples:
    """Build one example per rating of a stored document. No feature depends on a grade, which avoids label leakage."""
    query_terms = distinct_terms(F.col("query_text"))
    title_coverage = F.try_divide(
        F.size(F.array_intersect(query_terms, distinct_terms(F.col("title")))),
        F.size(query_terms),
    )
    ratings = stage_counted(
        extract_ratings(search_log)
        .distinct()
        .join(docs.withColumnRenamed("doc_id", "doc"), "doc")
        .select(
            "request_id",
            "query_text",
            "doc",
            (F.col("grade") >= MIN_RELEVANT_GRADE).alias("relevant"),
            weeks_ago(search_log, "searched_at").alias("weeks_ago"),
            title_coverage.alias("title_coverage"),
            F.log(valid_authority(F.col("prior_authority"))).alias("log_authority"),
        ),
        typical=F.avg(F.when(F.col("weeks_ago") > 0, F.col("log_authority"))),
    )
    batch = QueryBatch(
        build_index_for_queries(docs, "doc_id", "body_text", ratings.rows),
        get_distinct_queries(ratings.rows),
    )
    scores = batch.scores_of(ratings.rows.select("query_text", "doc").distinct()).hint(
        "rebalance"
    )
    features = {
        "log_bm25": F.log1p("bm25"),
        # Stored authority scores have an arbitrary scale, so center their logs on the training mean.
        "standing": F.col("log_authority") - (ratings.measures["typical"] or 0.0),
        "unranked": F.col("log_authority").isNull().cast("double"),
    }
    feature_cols = ["bm25", "coverage", "title_coverage", *features]
    df = (
        ratings.rows.join(scores, ["query_text", "doc"], "left")
        .withColumns(features)
        .fillna(0.0, feature_cols)
    )
    return Examples(
        df.withColumnRenamed("doc", "doc_id"),
        ["request_id", "doc_id"],
        feature_cols,
        "relevant",
        "p_relevant",
    )
