"""BM25 scoring over the postings of an inverted index.

Queries are given as a table of *query terms*, with one row for each distinct indexed `term` of each `query_text`.
Each row has the term's `df` and `idf`, and `n_terms`, the query's term count including out-of-vocabulary terms.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.relevance import ScoringParams, ranking_order
from trawline.plans.joins import salted_join
from trawline.plans.ordering import top_k
from trawline.plans.staging import stage


def top_k_by_bm25(scores: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per query by `bm25`, with their `rank`."""
    return top_k(scores, ["query_text"], ranking_order("bm25"), k)


def top_k_with_total_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` scored `hits` per query, with the query's full hit count as `total_hits`."""
    hits = stage(hits)
    return top_k_by_bm25(hits, k).join(
        hits.groupBy("query_text").agg(F.count("*").alias("total_hits")), "query_text"
    )


class Scorer:
    """Scores queries against the postings of their terms."""

    def __init__(self, postings: DataFrame, weighting: ScoringParams):
        self._document_count = weighting.document_count
        self.asked_postings = postings.select("term", "doc", "tf", "dl")
        self.impact = weighting.impact(F.col("idf"))

    def matches(self, terms: DataFrame) -> DataFrame:
        """Join each row of a materialized table with `term` and `df` to every posting of that term."""
        return salted_join(
            self.asked_postings, terms, "term", "df", self._document_count, "doc"
        )

    def scores(self, terms: DataFrame) -> DataFrame:
        """Compute `bm25` and query term `coverage` for every document that shares a term with a query."""
        return self._add_up(self.matches(terms))

    def scores_of(self, terms: DataFrame, candidates: DataFrame) -> DataFrame:
        """Compute `scores` only for `candidates`, which must be distinct pairs of `query_text` and `doc`."""
        candidate_terms = candidates.select("query_text", "doc").join(
            terms, "query_text"
        )
        return self._add_up(candidate_terms.join(self.asked_postings, ["term", "doc"]))

    def _add_up(self, matches: DataFrame) -> DataFrame:
        coverage = F.count("*") / F.max("n_terms")
        return matches.groupBy("query_text", "doc").agg(
            F.sum(self.impact).alias("bm25"), coverage.alias("coverage")
        )
