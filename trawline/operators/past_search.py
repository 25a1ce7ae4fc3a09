"""Point-in-time search: run each request against the index version current at its time, all in one batch.

Terms and queries are prefixed with their version, so each version has its own key space. With document lengths
normalised by their version's average, the regular pruned search can then rank all versions at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trawline.functions.clock import utc_date
from trawline.functions.relevance import ScoringParams, inverse_document_frequency
from trawline.functions.terms import distinct_terms, is_document_entry
from trawline.operators.pruning import find_top_matches
from trawline.plans.joins import prefilter
from trawline.plans.sizing import session_for_rows
from trawline.plans.staging import stage, stage_counted, new_staging_folder
from trawline.sources.index_versions import IndexVersions, is_in_version
from trawline.sources.postings import RankedPostings


class _PerVersionWeighting(ScoringParams):
    """Scoring parameters that compute IDF from the per-version document count in the `documents` column."""

    def idf(self) -> Column:
        return inverse_document_frequency(F.col("documents"))


def with_index_version(requests: DataFrame, index: IndexVersions) -> DataFrame:
    """Add the `version_date` in effect at `searched_at`, or drop the request. Versions apply from the next midnight."""
    version_date = F.col("version_date")
    last_day = F.coalesce(
        F.date_sub(F.lead(version_date).over(Window.orderBy(version_date)), 1),
        version_date,
    )
    calendar = (
        index.versions()
        .withColumn("last_day", last_day)
        .select(version_date, F.explode(F.sequence(version_date, "last_day")))
    )
    as_of_date = F.least(
        F.date_sub(utc_date(F.col("searched_at")), 1),
        F.lit(index.newest()).cast("date"),
    )
    return (
        requests.withColumn("eve", as_of_date)
        .join(stage(calendar.toDF("version_date", "eve")), "eve")
        .drop("eve")
    )


def search_index_versions(
    queries: DataFrame, index: IndexVersions, k: int
) -> DataFrame:
    """Return the top `k` documents and their `write_id` for distinct (`version_date`, `query_text`) pairs."""

    def prefix_with_version(col_name: str) -> Column:
        return F.concat_ws(" ", F.unix_date("version_date"), col_name).alias(col_name)

    tokenized_queries = queries.withColumn(
        "terms", distinct_terms(F.col("query_text"))
    ).withColumn("n_terms", F.size("terms"))
    query_terms = stage(
        tokenized_queries.withColumn("term", F.explode("terms")).drop("terms")
    )
    version_terms = stage_counted(
        query_terms.select("version_date", "term")
        .distinct()
        .join(index.versions(), "version_date")
    )
    is_current = is_in_version(F.col("version_date"))
    current_entries = (
        prefilter(index.entries(), version_terms, "term")
        .join(version_terms.rows, "term")
        .where(is_current)
    )
    relative_length = (F.col("dl") / (F.col("length") / F.col("documents"))).alias("dl")
    postings = stage_counted(
        current_entries.select(
            prefix_with_version("term"), "doc", "tf", relative_length, "documents"
        )
    )

    weighting = _PerVersionWeighting(postings.count, 1.0)
    postings_path = f"{new_staging_folder(queries.sparkSession)}/postings"
    doc_frequencies = postings.rows.groupBy("term", "documents").agg(
        F.count("*").alias("df")
    )
    vocabulary = stage_counted(
        doc_frequencies.select("term", "df", weighting.idf().alias("idf")),
        highest_df=F.max("df"),
    )
    matched_terms = stage_counted(
        query_terms.select(
            prefix_with_version("query_text"), "n_terms", prefix_with_version("term")
        ).join(vocabulary.rows, "term")
    )
    session = session_for_rows(
        queries.sparkSession, postings.count + matched_terms.count * k
    )
    terms = matched_terms.in_session(session).rows
    vocabulary = vocabulary.in_session(session)
    hits = find_top_matches(
        RankedPostings.write(postings, vocabulary.rows, weighting, postings_path),
        terms,
        vocabulary,
        k,
        k,
    )

    epoch_day, query_text = (F.split("query_text", " ", 2)[i] for i in (0, 1))
    decoded_hits = stage(
        hits.withColumns(
            {
                "version_date": F.date_from_unix_date(epoch_day.cast("int")),
                "query_text": query_text,
            }
        )
    )
    doc_entries = (
        index.entries()
        .where(is_document_entry())
        .select("doc", "write_id", "segment", "ended")
    )
    return (
        decoded_hits.join(doc_entries, "doc").where(is_current).drop("segment", "ended")
    )
