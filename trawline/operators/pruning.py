"""Top-k retrieval and hit counting without evaluating every match.

Both the number of queries and the number of documents containing a common term grow with the data. These plans avoid
their cross product in two ways: common terms are processed once for all queries that share them, and postings that
cannot reach the top k are pruned.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.functions.relevance import SCORE_SCALE, ranking_order
from trawline.operators.bm25 import Scorer, top_k_by_bm25, top_k_with_total_hits
from trawline.plans.joins import prefilter
from trawline.plans.ordering import earliest, top_k
from trawline.plans.staging import CountedRows, stage, stage_counted
from trawline.sources.postings import RankedPostings

# Number of tiers per unit of impact. Bucketing impacts turns a range condition into a few equi-join keys.
NUM_TIERS = 4


def _deduplicate_queries(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate queries by term set. Return their terms and a mapping from each original query to its `shared` key.

    In a deduplicated query, `n_terms` counts only the terms passed in.
    """
    sorted_terms = F.sort_array(
        F.collect_list("term").over(Window.partitionBy("query_text"))
    )
    keyed_terms = terms.withColumn("together", sorted_terms).withColumn(
        "n_terms", F.size("together")
    )
    keyed_terms = keyed_terms.withColumn(
        "shared", F.sha2(F.array_join("together", " "), 256)
    )
    deduped_terms = keyed_terms.select(
        "shared", "term", "df", "idf", "n_terms"
    ).distinct()
    query_mapping = keyed_terms.where(F.col("term") == F.col("together")[0]).select(
        "query_text", "shared"
    )
    combined = stage(deduped_terms.unionByName(query_mapping, allowMissingColumns=True))
    deduped_terms = (
        combined.where("term IS NOT NULL")
        .drop("query_text")
        .withColumnRenamed("shared", "query_text")
    )
    return deduped_terms, combined.where("term IS NULL").select("query_text", "shared")


def _expand_to_original_queries(
    shared_results: DataFrame, query_mapping: DataFrame
) -> DataFrame:
    return query_mapping.join(
        shared_results.withColumnRenamed("query_text", "shared"), "shared"
    ).drop("shared")


def _get_top_postings(
    postings: RankedPostings, terms: CountedRows, limit: int
) -> DataFrame:
    impact = postings.weighting.impact(postings.weighting.idf()).alias("impact")
    return (
        postings.of(terms)
        .where(F.col("place") <= limit)
        .select("term", "doc", "df", "bound", impact)
    )


def best_postings(postings: RankedPostings, terms: CountedRows, k: int) -> DataFrame:
    """Return each term's top `k` postings with `impact`, `rank` and `rest_bound`, the highest remaining impact.

    Only the first k + 1 postings of each sorted run are read, since the stored bound of the last one covers the rest.
    """
    term_window = Window.partitionBy("term")
    is_outside_top_k = F.col("rank") > k
    return (
        _get_top_postings(postings, terms, k + 1)
        .join(terms.rows, "term", "left_semi")
        .withColumn(
            "rank", F.row_number().over(term_window.orderBy(*ranking_order("impact")))
        )
        .withColumn(
            "rest_bound",
            F.max(F.when(is_outside_top_k, F.col("bound")).otherwise(0.0)).over(
                term_window
            ),
        )
        .where(~is_outside_top_k)
        .drop("bound")
    )


def find_top_matches(
    postings: RankedPostings,
    terms: DataFrame,
    vocabulary: CountedRows,
    k: int,
    exact_k: int,
) -> DataFrame:
    """Return `k` results per query with exact scores. At least the first `exact_k` are the true top results.

    A term's top `k` postings form its champion list, which for a rare term is its full posting list. A document with
    none of a query's rare terms is ranked on the common terms alone, once for all queries that share them. Other
    postings are scored only for the remaining candidate documents, and never for single-term queries.
    """
    is_common = F.col("df") > k
    join_keys = ["shared", "doc"]
    top_postings = _get_top_postings(postings, vocabulary, k)
    champions = stage(
        top_k(top_postings, ["term"], ranking_order("impact"), k).drop("df")
    )
    common_terms, query_mapping = _deduplicate_queries(terms.where(is_common))
    champion_scores = terms.where(~is_common | (F.col("n_terms") == 1)).join(
        champions, "term"
    )
    champion_scores = champion_scores.groupBy("query_text", "doc", "n_terms").agg(
        F.sum("impact").alias("bm25")
    )
    partial_scores = champion_scores.where("n_terms > 1").join(
        query_mapping, "query_text"
    )

    lookup_terms = (
        terms.where(is_common & (F.col("n_terms") > 1)).select("term", "df").distinct()
    )
    common_postings = postings.of(replace(vocabulary, rows=lookup_terms))
    candidates = _select_candidates(common_postings, champions, common_terms, exact_k)
    query_doc_pairs = stage_counted(
        candidates.union(partial_scores.select(*join_keys)).distinct()
    )
    common_scores = stage(
        Scorer(
            prefilter(common_postings, query_doc_pairs, "doc"), postings.weighting
        ).scores_of(common_terms, query_doc_pairs.rows)
    )

    top_common_scores = _expand_to_original_queries(
        top_k_by_bm25(common_scores, k).hint("rebalance"), query_mapping
    )
    joined_scores = partial_scores.join(
        common_scores.selectExpr("query_text AS shared", "doc", "bm25 AS more"),
        join_keys,
    )
    # A document can appear in several of these DataFrames. Impacts are positive, so its maximum is its full score.
    score_dfs = [
        champion_scores,
        top_common_scores,
        joined_scores.withColumn("bm25", F.col("bm25") + F.col("more")),
    ]
    all_scores = reduce(
        DataFrame.union, [df.select("query_text", "doc", "bm25") for df in score_dfs]
    )
    return top_k_by_bm25(
        all_scores.repartition("query_text")
        .groupBy("query_text", "doc")
        .agg(F.max("bm25").alias("bm25")),
        k,
    )


def _select_candidates(
    postings: DataFrame, champions: DataFrame, terms: DataFrame, exact_k: int
) -> DataFrame:
    """Return the champion-list documents of each query's terms, plus any others that could rank in its top `exact_k`.

    This is MaxScore pruning (Turtle and Flood, 1995). A term's n-th highest impact is a lower bound on the n-th highest
    score of any query with that term. With a query's terms in descending order of maximum impact, a document first seen
    under a term scores at most its stored bound there plus the maximum impacts of the remaining terms. It is pruned if
    that sum is below the lower bound.
    """
    term_bounds = champions.groupBy("term").agg(
        F.max("bound").alias("peak"),
        F.min("impact").alias("cutoff"),
        F.max(F.when(F.col("rank") == exact_k, F.col("impact")).otherwise(0.0)).alias(
            "floor"
        ),
    )

    def to_tier(impact: Column) -> Column:
        return F.floor(NUM_TIERS * F.greatest(impact, F.lit(0.0)))

    query_window = Window.partitionBy("query_text")
    tolerance = 1 / SCORE_SCALE
    remaining_terms_window = query_window.orderBy(F.desc("peak"), "term").rowsBetween(
        1, Window.unboundedFollowing
    )
    required_impact = F.col("needed")
    max_remaining_impact = F.col("cutoff") + tolerance
    # `needed` is null for the last term: a document first seen there has no other term, so the champion list suffices.
    thresholds = stage_counted(
        terms.join(term_bounds, "term")
        .withColumn(
            "needed",
            F.max("floor").over(query_window)
            - F.sum("peak").over(remaining_terms_window)
            - 2 * tolerance,
        )
        .where(required_impact <= max_remaining_impact)
        .select(
            "query_text",
            "term",
            required_impact,
            F.explode(
                F.sequence(to_tier(required_impact), to_tier(max_remaining_impact))
            ).alias("tier"),
        ),
        least=F.coalesce(F.min("needed"), F.lit(float("inf"))),
    )
    tiered_postings = postings.where(
        F.col("bound") >= thresholds.measures["least"]
    ).withColumn("tier", to_tier(F.col("bound")))
    extra_candidates = tiered_postings.join(thresholds.rows, ["term", "tier"]).where(
        F.col("bound") >= required_impact
    )
    return extra_candidates.select("query_text", "doc").union(
        terms.join(champions, "term").select("query_text", "doc")
    )


def count_matches(scorer: Scorer, terms: DataFrame) -> DataFrame:
    """Compute `total_hits` for each query.

    In descending order of document frequency, each term adds its documents minus those already counted for an earlier
    term. Queries with the same prefix of terms share those steps, and the first step reads no postings.
    """
    preceding_terms_window = (
        Window.partitionBy("query_text")
        .orderBy(F.desc("df"), "term")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps = stage(
        terms.withColumn(
            "commoner", F.collect_list("term").over(preceding_terms_window)
        )
        .withColumn("step", F.unhex(F.sha2(F.concat_ws(" ", "term", "commoner"), 256)))
        .select("query_text", "step", "term", "df", "commoner")
    )
    overlap_counts = (
        scorer.matches(
            stage(steps.where(F.size("commoner") > 0).drop("query_text").distinct())
        )
        .select("step", "doc", F.explode("commoner").alias("term"))
        .join(scorer.asked_postings, ["term", "doc"], "left_semi")
        .groupBy("step")
        .agg(F.count_distinct("doc").alias("repeats"))
    )
    new_hits = F.col("df") - F.coalesce("repeats", F.lit(0))
    return (
        steps.join(stage(overlap_counts), "step", "left")
        .groupBy("query_text")
        .agg(F.sum(new_hits).alias("total_hits"))
    )


def find_top_conjunctive_matches(scorer: Scorer, terms: DataFrame, k: int) -> DataFrame:
    """Apply `top_k_with_total_hits` to documents containing all query terms. Candidates come from the rarest term."""
    terms_with_counts = terms.withColumn(
        "known", F.count("*").over(Window.partitionBy("query_text"))
    )
    deduped_terms, query_mapping = _deduplicate_queries(
        terms_with_counts.where(F.col("known") == F.col("n_terms"))
    )
    candidates = scorer.matches(
        stage(earliest(deduped_terms, ["query_text"], ["df", "term"]))
    )
    return _expand_to_original_queries(
        stage(
            top_k_with_total_hits(
                scorer.scores_of(deduped_terms, candidates).where("coverage = 1"), k
            )
        ),
        query_mapping,
    )
