"""Queries over the stored link graph: graph structure and authority scores for pages and hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.jobs.ranking import rank_documents
from trawline.operators import authority, connectivity, graph
from trawline.operators.sketches import find_heavy_hitter_targets
from trawline.plans.sizing import session_for_ids
from trawline.queries.workspace import Workspace
from trawline.sources.tables import read_table

CONVERGENCE_TOLERANCE = 0.001
REFRESH_STEPS = 5


def _read_docs_and_links(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    return workspace.read("page_docs"), workspace.read("page_links")


def _build_document_graph(
    workspace: Workspace, *vertex_cols: str
) -> tuple[DataFrame, DataFrame]:
    docs, links = _read_docs_and_links(workspace)
    vertices = (
        graph.with_start_flag(docs, workspace.read("start_urls"))
        if "is_start" in vertex_cols
        else docs
    )
    return vertices.select(
        F.col("doc_id").alias("id"), *vertex_cols
    ), graph.build_document_edges(docs, links)


def _build_host_graph(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    docs, links = _read_docs_and_links(workspace)
    return docs.groupBy(F.col("host").alias("id")).agg(
        F.count("*").alias("n_docs")
    ), graph.build_host_edges(docs, links)


def _ranking_locations(workspace: Workspace) -> dict[str, str]:
    return {
        "docs": workspace.source("page_docs"),
        "links": workspace.source("page_links"),
        "output": workspace.output("page_docs"),
    }


def authority_rank_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten PageRank iterations, write the scores to a copy of the document store, and read them back."""
    locations = _ranking_locations(Workspace(spark, data_dir))
    rank_documents(spark, **locations)
    return read_table(spark, locations["output"], "page_docs").selectExpr(
        "doc_id", "url", "prior_authority AS authority"
    )


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank until every document converges within `CONVERGENCE_TOLERANCE`. Log and save the iteration count."""
    workspace = Workspace(spark, data_dir)
    ranking = authority.converged_pagerank(
        *_build_document_graph(workspace), CONVERGENCE_TOLERANCE
    )
    report_path = workspace.output("convergence.json")
    HadoopFileSystem(spark, report_path).write_json(
        report_path, {"steps": ranking.steps, "last_change": ranking.last_change}
    )
    return ranking.ranks.selectExpr("id AS doc_id", "authority")


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stale stored scores with five warm-started PageRank iterations on the current graph."""
    locations = _ranking_locations(Workspace(spark, data_dir))
    ranking = rank_documents(spark, **locations, steps=REFRESH_STEPS, warm_start=True)
    return ranking.ranks.selectExpr("id AS doc_id", "start_rank", "authority")


def trusted_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's TrustRank: personalized PageRank that restarts only at the curated start pages."""
    ranking = authority.pagerank(
        *_build_document_graph(Workspace(spark, data_dir), "is_start"),
        restart=F.col("is_start"),
    )
    return ranking.ranks.selectExpr(
        "id AS doc_id", "is_start AS is_trusted", "authority AS trust"
    )


def host_authority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the host graph, with edges weighted by page link count."""
    ranking = authority.pagerank(*_build_host_graph(Workspace(spark, data_dir)))
    return ranking.ranks.selectExpr("id AS host", "n_docs", "authority")


def uncrawled_page_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uncrawled link targets by their incoming PageRank, so that important pages can be crawled first."""
    workspace = Workspace(spark, data_dir)
    return graph.rank_uncrawled_targets(
        authority.pagerank(*_build_document_graph(workspace)).ranks,
        workspace.read("page_links"),
    )


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's HITS scores as a hub (links to good pages) and an authority (linked from good hubs)."""
    return authority.hits(
        *_build_document_graph(Workspace(spark, data_dir))
    ).withColumnRenamed("id", "doc_id")


def approx_harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's harmonic centrality, which is more resistant to link farms than PageRank."""
    return authority.harmonic_centrality(
        *_build_host_graph(Workspace(spark, data_dir))
    ).withColumnRenamed("id", "host")


def link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hop count from the nearest start page, or null if a fresh crawl could not reach it."""
    distances = connectivity.distances(
        *_build_document_graph(Workspace(spark, data_dir), "is_start")
    )
    return distances.withColumnRenamed("id", "doc_id")


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weakly connected component, with the component's document and host counts."""
    return connectivity.weak_component_stats(
        *_build_document_graph(Workspace(spark, data_dir), "host")
    ).withColumnRenamed("id", "doc_id")


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strongly connected component and whether it is a crawler trap and rank sink."""
    return connectivity.find_rank_traps(
        *_build_document_graph(Workspace(spark, data_dir))
    ).withColumnRenamed("id", "doc_id")


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's in-degree, out-degree, referring host count and uncrawled target count."""
    spark = session_for_ids(
        spark, *map(Workspace(spark, data_dir).source, ("page_docs", "page_links"))
    )
    return graph.compute_degrees(*_read_docs_and_links(Workspace(spark, data_dir)))


_PAGE_EDGES_CTE = """
pairs AS (
    SELECT DISTINCT src_id, dst_id, src.host AS src_host, dst.host AS dst_host
    FROM page_links JOIN page_docs AS src ON src.doc_id = src_id LEFT JOIN page_docs AS dst ON dst.doc_id = dst_id
    WHERE src_id != dst_id)
"""

DEGREES_SQL = f"""
WITH {_PAGE_EDGES_CTE}
SELECT doc_id,
       (SELECT count(*) FROM pairs WHERE dst_id = doc_id) AS in_degree,
       (SELECT count(dst_host) FROM pairs WHERE src_id = doc_id) AS out_degree,
       (SELECT count(DISTINCT src_host) FROM pairs WHERE dst_id = doc_id AND src_host != dst_host) AS referring_hosts,
       (SELECT count(*) FROM pairs WHERE src_id = doc_id AND dst_host IS NULL) AS uncrawled_targets
FROM page_docs
"""


def host_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the page graph into weighted edges between hosts."""
    return graph.compute_host_link_stats(
        *_read_docs_and_links(Workspace(spark, data_dir))
    )


HOST_LINKS_SQL = f"""
WITH {_PAGE_EDGES_CTE},
linked AS (
    SELECT src_host, dst_host, count(*) AS edges, count(DISTINCT src_id) AS src_pages,
           count(DISTINCT dst_id) AS dst_pages
    FROM pairs WHERE src_host != dst_host GROUP BY src_host, dst_host)
SELECT *, edges / sum(edges) OVER (PARTITION BY src_host) AS share,
       EXISTS (FROM linked AS back WHERE back.src_host = forth.dst_host AND back.dst_host = forth.src_host) AS mutual
FROM linked AS forth
"""


def approx_top_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most linked-to pages and their approximate link counts using bounded memory."""
    return find_heavy_hitter_targets(Workspace(spark, data_dir).read("page_links"))
