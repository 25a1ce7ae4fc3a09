"""Fetch URLs from a response archive or from live servers, and convert the responses to crawl results."""

from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from trawline.functions.links import with_discovered_urls, with_hrefs, with_links
from trawline.functions.status import (
    FETCH_ERROR,
    HTTP_ERROR,
    REQUEST_ERROR_PREFIX,
    SUCCESS,
    URL_ERROR_PREFIX,
    has_kind,
    make_status,
)
from trawline.functions.urls import url_scheme, with_parsed_url
from trawline.plans.compute import spread, repartition_by_row_count
from trawline.plans.joins import disable_broadcast, prefilter
from trawline.plans.staging import CountedRows, stage_counted
from trawline.session import get_shuffle_partitions
from trawline.sources.archive import open_archive
from trawline.sources.http import Client, ClientFactory, Response

RESPONSE_COLUMNS = pa.schema(
    {
        "http_status": pa.int32(),
        "final_url": pa.string(),
        "content_type": pa.string(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
# A task flushes its buffered responses once their combined body length reaches this limit.
MAX_BUFFERED_CHARS = 2**22
NOT_ARCHIVED = "not in the archive"

# Adds the response columns to staged requests that have a canonical `url`.
Fetcher = Callable[[CountedRows], DataFrame]


def prepare_requests(df: DataFrame) -> DataFrame:
    """Prepare rows with a `source_url` for fetching: add the canonical `url` to request, or `url_error`."""
    return with_parsed_url(df, "source_url")


def fetch_archived(requests: CountedRows, archive: DataFrame) -> DataFrame:
    """Join each request to its archived response. A URL missing from the archive fails like an unreachable server."""
    archived = archive.select(
        "url", *RESPONSE_COLUMNS.names, F.lit(True).alias("_archived")
    )
    error = F.when(F.col("_archived"), F.col("error")).otherwise(NOT_ARCHIVED)
    responses = requests.rows.join(
        disable_broadcast(prefilter(archived, requests, "url")), "url", "left"
    )
    return repartition_by_row_count(
        responses.withColumn("error", error).drop("_archived"), requests.count
    )


def fetch_live(
    requests: CountedRows, client_factory: ClientFactory, connections: int = 8
) -> DataFrame:
    """Send one GET for each request with a valid URL, and add the response columns.

    Each task opens one client and keeps up to `connections` requests in flight. Requests are partitioned round-robin
    rather than by host, because the coordinator handles per-host rate limiting. Every action on the result resends
    the requests, so write it out before using it.
    """

    def fetch_url(client: Client, url: str | None) -> dict:
        try:
            return (client(url) if url else Response())._asdict()
        except Exception as exc:
            return Response(error=f"{type(exc).__name__}: {exc}")._asdict()

    def iter_responses(
        urls: list[str | None], client: Client, pool: ThreadPoolExecutor
    ) -> Iterator[dict]:
        in_flight = deque()
        for url in urls:
            in_flight.append(pool.submit(fetch_url, client, url))
            if len(in_flight) == connections:
                yield in_flight.popleft().result()
        yield from (future.result() for future in in_flight)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        buffer = []
        buffered_chars = 0
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for end, response in enumerate(
                    iter_responses(batch["url"].to_pylist(), client, pool), 1
                ):
                    buffer.append(response)
                    buffered_chars += len(response["body"] or "")
                    if buffered_chars >= MAX_BUFFERED_CHARS or end == batch.num_rows:
                        request_batch, response_batch = batch[
                            end - len(buffer) : end
                        ], pa.RecordBatch.from_pylist(buffer, RESPONSE_COLUMNS)
                        buffer, buffered_chars = [], 0
                        yield pa.record_batch(
                            request_batch.columns + response_batch.columns,
                            request_batch.schema.names + response_batch.schema.names,
                        )

    schema = StructType(
        requests.rows.schema.fields + from_arrow_schema(RESPONSE_COLUMNS).fields
    )
    num_partitions = min(
        get_shuffle_partitions(requests.rows.sparkSession),
        requests.count // connections + 1,
    )
    return requests.rows.repartition(num_partitions).mapInArrow(fetch_partition, schema)


def create_fetcher(
    spark: SparkSession, archive: str | None, live: bool, client_factory: ClientFactory
) -> Fetcher:
    """Create a `live` or `archive` fetcher. Each archive fetch reads little more than the requested bodies."""
    if live == bool(archive):
        raise ValueError("choose either an archive or live fetching")
    if live:
        return lambda requests: fetch_live(requests, client_factory)
    return create_archive_fetcher(spark, archive)


def create_archive_fetcher(spark: SparkSession, archive: str) -> Fetcher:
    archive_reader = open_archive(spark, archive)
    return lambda requests: fetch_archived(requests, archive_reader.near(requests))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the `status` and `content` of each response.

    A non-2xx response is an HTTP error regardless of any request error, because its body is never read. `content` is
    non-null (possibly empty) on success and null on failure.
    """
    http_code = F.col("http_status")
    error = F.col("error")
    url_error = F.col("url_error") if "url_error" in responses.columns else F.lit(None)
    url_error_status = make_status(
        FETCH_ERROR, error=F.concat(F.lit(URL_ERROR_PREFIX), url_error)
    )
    request_error_status = make_status(
        FETCH_ERROR, error=F.concat_ws("", F.lit(REQUEST_ERROR_PREFIX), error)
    )
    status = (
        F.when(url_error.isNotNull(), url_error_status)
        .when(
            ~http_code.between(200, 299), make_status(HTTP_ERROR, http_code=http_code)
        )
        .when(http_code.isNull() | error.isNotNull(), request_error_status)
        .otherwise(make_status(SUCCESS))
    )
    content = F.when(has_kind(SUCCESS), F.coalesce("body", F.lit("")))
    return responses.withColumn("status", status).withColumn("content", content)


def to_crawl_results(responses: DataFrame) -> DataFrame:
    """Convert responses to crawl results. Links resolve against the requested `url`, not the final redirect target."""
    classified = classify_responses(responses).drop(
        "url_error", "http_status", "final_url", "body", "error"
    )
    return with_discovered_urls(classified, "url", "content")


def crawl(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Return exactly one crawl result for each row with a `source_url`, including duplicates and failures."""
    return to_crawl_results(
        fetch_archived(stage_counted(prepare_requests(df)), archive)
    )


def _select_parseable_pages(responses: DataFrame) -> DataFrame:
    is_parseable = (
        F.col("http_status").between(200, 299)
        & F.col("error").isNull()
        & F.col("body").isNotNull()
    )
    return spread(responses.where(is_parseable).select("url", "body"))


def page_hrefs(responses: DataFrame) -> DataFrame:
    """Return one row for each distinct `href` on each successfully fetched page."""
    return with_hrefs(_select_parseable_pages(responses), "body").select(
        "url", F.explode("hrefs").alias("href")
    )


def resolve_link_targets(responses: DataFrame) -> DataFrame:
    """Return `page_hrefs` with the canonical `target` and its `scheme`, dropping hrefs that do not resolve."""
    links = with_links(_select_parseable_pages(responses), "url", "body").select(
        "url", F.inline("links")
    )
    return links.withColumn("scheme", url_scheme(F.col("target")))
