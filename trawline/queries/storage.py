"""Queries that persist crawl output: pages, bodies, metadata, versions and links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import micros_to_iso
from trawline.functions.status import content_hash
from trawline.jobs import storage
from trawline.operators.history import build_version_history
from trawline.queries.workspace import Workspace
from trawline.sources.content_store import ContentStore
from trawline.sources.link_store import read_links
from trawline.sources.page_table import read_pages
from trawline.sources.tables import read_table
from trawline.streaming.stores import start_link_writer, start_page_writer


def _page_table_args(workspace: Workspace) -> dict[str, str]:
    table = "crawled_pages"
    return {
        "table": workspace.output(table),
        "name": workspace.table_name(table),
        "initial_pages": workspace.source(table),
    }


def page_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the crawl results into a copy of the page table and return each row with its merge action."""
    workspace = Workspace(spark, data_dir)
    return storage.upsert_pages(
        spark, results=workspace.source("crawl_results"), **_page_table_args(workspace)
    )


UPSERTED_PAGES_SQL = """
WITH writes AS (
    SELECT source_url, content,
           CASE status.kind WHEN 'Success' THEN 200 WHEN 'HttpError' THEN status.http_code END AS http_status_code
    FROM crawl_results
    QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY fetched_at DESC, result_id DESC) = 1),
merged AS (SELECT * FROM writes UNION ALL SELECT * FROM crawled_pages ANTI JOIN writes USING (source_url))
SELECT merged.*,
       CASE WHEN stored.source_url IS NULL THEN 'inserted'
            WHEN stored.content IS DISTINCT FROM merged.content
              OR stored.http_status_code IS DISTINCT FROM merged.http_status_code THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged LEFT JOIN crawled_pages AS stored ON stored.source_url = merged.source_url
"""


def page_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result queue into a copy of the page table and return the updated table."""
    workspace = Workspace(spark, data_dir)
    writer_args = _page_table_args(workspace) | workspace.outputs(
        "quarantine", "progress"
    )
    start_page_writer(
        spark, queue=workspace.source("result_messages"), **writer_args
    ).awaitTermination()
    return read_pages(spark, writer_args["table"])


def content_store_offload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offload page bodies to the content store; return each pointer with the size and hash of the stored body."""
    workspace = Workspace(spark, data_dir)
    pointers = storage.offload_content(
        spark,
        results=workspace.source("crawl_results"),
        **workspace.outputs("store", "pointers")
    )
    metadata_cols = {
        "content_bytes": F.octet_length("content").cast("bigint"),
        "content_sha256": content_hash(),
    }
    bodies = (
        ContentStore(spark, workspace.output("store"))
        .bodies()
        .withColumns(metadata_cols)
    )
    return pointers.join(
        bodies.select("content_key", "location", *metadata_cols),
        ["content_key", "location"],
    ).select(
        "source_url",
        "result_id",
        "content_type",
        "content_key",
        *metadata_cols,
        "location"
    )


def sweep_content_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the content store and garbage-collect it as of the latest fetch time.

    Returns each body's retention state and, if it still has a pointer afterwards, the hash of the referenced content.
    """
    workspace = Workspace(spark, data_dir)
    paths = {"results": workspace.source("crawl_results")} | workspace.outputs(
        "store", "pointers"
    )
    storage.offload_content(spark, **paths)
    now = (
        workspace.read("crawl_results")
        .agg(F.unix_micros(F.max("fetched_at")))
        .first()[0]
    )
    report = storage.sweep_content(
        spark, **paths, report=workspace.output("report"), now=micros_to_iso(now or 0)
    ).report
    join_keys = ["content_key", "location"]
    hashes = (
        ContentStore(spark, paths["store"])
        .bodies()
        .select(*join_keys, content_hash().alias("content_sha256"))
    )
    referenced_hashes = hashes.join(
        read_table(spark, paths["pointers"]), join_keys, "left_semi"
    )
    return report.join(referenced_hashes, "content_key", "left").select(
        "source_url",
        "content_key",
        "content_bytes",
        "state",
        "unused_since",
        "content_sha256",
    )


def document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the host, title, type, size, hash, link count and crawl time of each page whose latest fetch succeeded."""
    workspace = Workspace(spark, data_dir)
    return storage.write_metadata(
        spark,
        results=workspace.source("crawl_results"),
        output=workspace.output("metadata"),
    )


def page_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's version history with validity intervals (SCD Type 2)."""
    return build_version_history(Workspace(spark, data_dir).read("crawl_results"))


PAGE_VERSIONS_SQL = """
WITH fetches AS (
    SELECT DISTINCT source_url, fetched_at, result_id, status.kind, status.http_code, sha256(content) AS content_sha256
    FROM crawl_results),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY fetched_at, result_id) AS n,
           row_number() OVER (PARTITION BY source_url, kind, http_code, content_sha256 ORDER BY fetched_at, result_id)
               AS n_alike
    FROM fetches),
runs AS (
    SELECT source_url, kind, http_code, content_sha256, count(*) AS fetches, min(fetched_at) AS valid_from,
           min(n) AS first_n
    FROM numbered GROUP BY source_url, kind, http_code, content_sha256, n - n_alike)
SELECT source_url, (row_number() OVER by_time)::INT AS version_no, * EXCLUDE (source_url, first_n),
       lead(valid_from) OVER by_time AS valid_to
FROM runs WINDOW by_time AS (PARTITION BY source_url ORDER BY first_n)
"""


def build_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlinks of every live page, flagging those usable for ranking as `closed`."""
    workspace = Workspace(spark, data_dir)
    return storage.write_link_graph(
        spark,
        results=workspace.source("crawl_results"),
        **workspace.outputs("vertices", "edges")
    )


def stream_link_graph_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the result queue into the link graph and return the updated graph."""
    workspace = Workspace(spark, data_dir)
    paths = workspace.outputs("graph", "quarantine", "progress")
    start_link_writer(
        spark, queue=workspace.source("result_messages"), **paths
    ).awaitTermination()
    return read_links(spark, paths["graph"])
