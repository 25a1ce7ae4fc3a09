"""Jobs that publish daily index versions and replay search requests against them as point-in-time queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import utc_date
from trawline.operators.indexing import build_daily_segments
from trawline.operators.past_search import search_index_versions, with_index_version
from trawline.plans.staging import stage, staging_scope
from trawline.settings import NUM_RESULTS
from trawline.sources.folders import TableFolder
from trawline.sources.index_versions import IndexVersions
from trawline.sources.tables import read_table

_ANSWERS_SCHEMA = "request_id bigint, rank int, version_date date, url string, result_id bigint, bm25 double"


def publish_versions(
    spark: SparkSession, *, results: str, index: str, through: str | None = None
) -> IndexVersions:
    """Publish a version for each day of crawl history after the latest published one, up to and including `through`.

    Published versions are immutable, so publish a day only once its late-arriving results are in.
    """
    versions = IndexVersions(spark, index)
    fetch_date = utc_date(F.col("fetched_at"))
    is_published = fetch_date <= F.lit(versions.newest())
    is_after_cutoff = fetch_date > F.lit(through).cast("date")
    new_results_df = read_table(spark, results, "crawl_results").where(
        ~(is_published | is_after_cutoff).eqNullSafe(True)
    )
    if not new_results_df.isEmpty():
        versions.publish(build_daily_segments(new_results_df))
    return versions


def replay_requests(
    spark: SparkSession,
    *,
    results: str,
    requests: str,
    index: str,
    output: str,
    answers: int = NUM_RESULTS
) -> DataFrame:
    """Update the daily index versions, and run each logged request against the version current at request time.

    Requests that already have results in `output` are skipped. Returns all stored results.
    """
    versions = publish_versions(spark, results=results, index=index)
    output_table = TableFolder(spark, output, _ANSWERS_SCHEMA)
    requests_df = (
        read_table(spark, requests, "search_log")
        .select("request_id", "searched_at", "query_text")
        .dropna()
    )
    join_keys = ["version_date", "query_text"]
    with staging_scope(spark):
        pending_df = stage(
            with_index_version(
                requests_df.distinct().join(
                    output_table.scan(), "request_id", "left_anti"
                ),
                versions,
            )
        )
        hits_df = stage(
            search_index_versions(
                pending_df.select(*join_keys).distinct(), versions, answers
            )
        )
        columns = (
            "request_id",
            "rank",
            "version_date",
            "doc AS url",
            "write_id AS result_id",
            "bm25",
        )
        output_table.upsert(pending_df.join(hits_df, join_keys).selectExpr(*columns))
    return output_table.read()
