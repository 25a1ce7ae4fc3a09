"""Streaming search job that reads search requests and writes ranked results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trawline.jobs.searching import relevance_weight
from trawline.operators.scoring import QueryBatch, get_distinct_queries
from trawline.operators.search import search, get_authority_scores
from trawline.plans.staging import CountedRows, stage
from trawline.settings import NUM_CANDIDATES, NUM_RESULTS
from trawline.sources.document_store import read_documents
from trawline.sources.folders import TableFolder
from trawline.sources.index_store import open_index
from trawline.sources.queues import stream_files
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.streaming.runtime import Pace, deduplicate_stream, start


def _answers(spark: SparkSession, location: str, id_type: str) -> TableFolder:
    return TableFolder(
        spark, location, f"request_id bigint, rank int, doc_id {id_type}, score double"
    )


def start_searcher(
    spark: SparkSession,
    *,
    requests: str,
    index: str,
    docs: str,
    output: str,
    progress: str,
    results: int = NUM_RESULTS,
    candidates: int = NUM_CANDIDATES,
    tuning: str | None = None,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Serve each search request once, using the most recently published index and authority scores.

    Each distinct query runs once per batch, regardless of how many requests share it. When searching the `index` and
    `metadata` outputs of a streaming indexer, a result's `doc_id` is its URL.
    """
    responses_table = _answers(
        spark, output, dict(read_documents(spark, docs).dtypes)["doc_id"]
    )
    weight = relevance_weight(spark, tuning)

    def search_batch(batch: CountedRows, label: str) -> None:
        queries = QueryBatch(open_index(spark, index), get_distinct_queries(batch.rows))
        hits_df = search(
            queries,
            get_authority_scores(read_documents(spark, docs)),
            results,
            candidates,
            weight,
        )
        responses_df = batch.rows.join(stage(hits_df), "query_text").withColumnRenamed(
            "doc", "doc_id"
        )
        responses_table.upsert(
            responses_df.select("request_id", "rank", "doc_id", "score"), label
        )

    request_stream = stream_files(
        spark, requests, TABLE_SCHEMAS["search_log"], pace.batch_limit
    )
    return start(
        deduplicate_stream(request_stream.select("request_id", "query_text").dropna()),
        search_batch,
        progress,
        pace,
    )


def read_search_responses(
    spark: SparkSession, output: str, id_type: str = "bigint"
) -> DataFrame:
    return _answers(spark, output, id_type).read()
