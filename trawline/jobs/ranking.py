"""Jobs that compute authority scores offline and write them back to the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.operators.authority import (
    Ranking,
    converged_pagerank,
    pagerank,
    valid_authority,
)
from trawline.operators.graph import build_document_edges, build_id_graph
from trawline.plans.staging import staging_scope
from trawline.settings import DAMPING, PAGERANK_ITERATIONS
from trawline.sources.document_store import DocumentStore
from trawline.sources.link_store import read_links
from trawline.sources.tables import publish, read_table


def rank_documents(
    spark: SparkSession,
    *,
    docs: str,
    links: str,
    output: str,
    damping: float = DAMPING,
    steps: int = PAGERANK_ITERATIONS,
    tolerance: float | None = None,
    warm_start: bool = False,
) -> Ranking:
    """Compute PageRank and publish a copy of the documents with `prior_authority` set to the new score.

    The copy is a standalone document store that search jobs and the next ranking run can read. If `tolerance` is set,
    iterate until that relative error is reached instead of for a fixed number of `steps`. `warm_start` initializes
    from the stored scores, so a few iterations are enough to refresh them.
    """
    docs_df = read_table(spark, docs, "page_docs")
    vertices_df = docs_df.select(
        F.col("doc_id").alias("id"),
        valid_authority(F.col("prior_authority")).alias("prior"),
    )
    edges_df = build_document_edges(docs_df, read_table(spark, links, "page_links"))
    initial_rank = F.col("prior") if warm_start else None
    if tolerance is None:
        ranking = pagerank(vertices_df, edges_df, steps, damping, start=initial_rank)
    else:
        ranking = converged_pagerank(
            vertices_df, edges_df, tolerance, damping, initial_rank
        )
    scores_df = ranking.ranks.select(
        F.col("id").alias("doc_id"), F.col("authority").alias("prior_authority")
    )
    publish(docs_df.drop("prior_authority").join(scores_df, "doc_id"), output)
    return ranking


def rank_crawl(
    spark: SparkSession,
    *,
    graph: str,
    metadata: str,
    damping: float = DAMPING,
    steps: int = PAGERANK_ITERATIONS,
) -> DataFrame:
    """Compute PageRank on the link writer's graph, write the scores to the indexer's store and return its documents.

    Only links between two live documents count. The streams can run concurrently, and a rerun overwrites the scores.
    """
    store = DocumentStore(spark, metadata)
    with staging_scope(spark):
        vertices_df, edges_df = build_id_graph(
            store.documents().select("url"), read_links(spark, graph)
        )
        endpoints_by_id = edges_df.select(
            F.posexplode(F.array("dst", "src")).alias("is_source", "id")
        ).groupBy("id")
        degrees_df = endpoints_by_id.agg(
            F.expr("sum(1 - is_source) AS in_links"),
            F.expr("sum(is_source) AS out_links"),
        )
        ranks_df = (
            pagerank(vertices_df, edges_df, steps, damping)
            .ranks.join(degrees_df, "id", "left")
            .fillna(0)
        )
        store.scores.append(
            ranks_df.select("url", "in_links", "out_links", "authority"), replace=True
        )
    return store.read()
