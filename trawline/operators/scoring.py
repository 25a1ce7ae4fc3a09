"""BM25 relevance scoring for batches of queries."""

import math
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.terms import distinct_terms
from trawline.operators import pruning
from trawline.operators.bm25 import Scorer
from trawline.plans.sizing import session_for_rows
from trawline.plans.staging import CountedRows, stage_counted, new_staging_folder
from trawline.settings import BM25_B, BM25_K1, NUM_CANDIDATES, NUM_RESULTS
from trawline.sources.index_store import Index, PublishedIndex
from trawline.sources.postings import RankedPostings


def get_distinct_queries(search_log: DataFrame) -> DataFrame:
    return (
        search_log.select("query_text")
        .where(F.col("query_text").isNotNull())
        .distinct()
    )


class QueryBatch:
    """Distinct `query_text` values looked up in an index. A query is a set of terms, without operators.

    Top-k results always come from the `pruning` plans, which are exact without scoring every match. A large batch
    runs in its own session, with shuffles sized for its queries and their postings (see `sizing`).
    """

    def __init__(
        self, index: Index, queries: DataFrame, k1: float = BM25_K1, b: float = BM25_B
    ):
        query_terms = (
            queries.select(
                "query_text", distinct_terms(F.col("query_text")).alias("terms")
            )
            .withColumn("n_terms", F.size("terms"))
            .select("query_text", "n_terms", F.explode_outer("terms").alias("term"))
        )
        self._weighting = replace(index.weighting, k1=k1, b=b)
        vocabulary = stage_counted(query_terms.select("term").dropna().distinct())
        term_stats = index.statistics_of(vocabulary).select(
            "term", "df", self._weighting.idf().alias("idf")
        )
        terms = stage_counted(
            query_terms.join(term_stats, "term"),
            highest_df=F.max("df"),
            matches=F.sum("df"),
        )
        # A pruned search shuffles postings (at most one per token in the corpus) and each query term's candidates.
        max_shuffle_rows = (
            index.document_count * index.average_length + terms.count * NUM_CANDIDATES
        )
        terms = terms.in_session(
            session_for_rows(
                queries.sparkSession,
                min(max_shuffle_rows, terms.measures["matches"] or 0),
            )
        )
        self._index = (
            index.in_session(terms.rows.sparkSession)
            if isinstance(index, PublishedIndex)
            else index
        )
        self._terms = terms.rows
        self._vocabulary = CountedRows(
            terms.rows.select("term", "df").distinct(), vocabulary.count, terms.measures
        )

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer(self._index.postings_of(self._vocabulary), self._weighting)

    @cached_property
    def _ranked(self) -> RankedPostings:
        """The index's impact-ordered postings. If it has none for this weighting, they are built for the query terms."""
        if (
            isinstance(self._index, PublishedIndex)
            and self._index.weighting == self._weighting
        ):
            return self._index.ranked
        terms = self._vocabulary.rows
        postings = self._scorer.asked_postings.join(terms, "term", "left_semi")
        count = terms.agg(F.sum("df")).first()[0]
        folder = f"{new_staging_folder(terms.sparkSession)}/postings"
        return RankedPostings.write(
            CountedRows(postings, count or 0), terms, self._weighting, folder
        )

    def scores(self) -> DataFrame:
        """Return the `bm25` score and query term `coverage` of every document that shares a term with a query."""
        return self._scorer.scores(self._terms)

    def scores_of(self, pairs: DataFrame) -> DataFrame:
        """Return `scores` for only the given distinct pairs of `query_text` and `doc`."""
        return self._scorer.scores_of(self._terms, pairs)

    def best(self, k: int = NUM_RESULTS) -> DataFrame:
        """Return each query's `k` most relevant documents, with their `rank`."""
        return self.pruned(k)

    def pruned(self, k: int = NUM_RESULTS, recall: float = 1.0) -> DataFrame:
        """Like `best`, but only the top `recall` fraction of each query's results is guaranteed to be exact."""
        if not 0 < recall <= 1:
            raise ValueError("recall must lie above 0 and at most at 1")
        return pruning.find_top_matches(
            self._ranked, self._terms, self._vocabulary, k, math.ceil(k * recall)
        )

    def best_postings(self, k: int) -> DataFrame:
        """Return the top `k` postings of each query term, with an upper bound on the impact of the rest."""
        return pruning.best_postings(self._ranked, self._vocabulary, k)

    def best_with_totals(self, k: int = NUM_RESULTS) -> DataFrame:
        """Like `best`, with the number of documents that match the query as `total_hits`."""
        return self.pruned(k).join(
            pruning.count_matches(self._scorer, self._terms), "query_text"
        )

    def best_with_all_terms(self, k: int = NUM_RESULTS) -> DataFrame:
        """Like `best_with_totals`, but a document matches only if it contains every query term."""
        return pruning.find_top_conjunctive_matches(self._scorer, self._terms, k)
