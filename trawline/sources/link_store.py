"""The link graph of a running crawl, with edges between canonical URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.plans.ordering import earliest
from trawline.sources.folders import TableFolder


def last_link_sets(rows: DataFrame) -> DataFrame:
    """Return each page's latest link set. A purge removes links but keeps the version, so the smaller set wins ties."""
    return earliest(
        rows, ["src"], [F.desc("updated_at"), F.desc("msg_id"), F.size("targets")]
    )


def open_link_sets(spark: SparkSession, graph_location: str) -> TableFolder:
    """Open the adjacency list table.

    It has one row per page, so a recrawl replaces all of the page's edges. An empty set still supersedes older messages.
    """
    schema = "src string, updated_at timestamp, msg_id bigint, targets array<string>"
    return TableFolder(spark, graph_location, schema, last_link_sets)


def read_links(spark: SparkSession, graph_location: str) -> DataFrame:
    """Read the current edges."""
    return (
        open_link_sets(spark, graph_location)
        .read()
        .select("src", F.explode("targets").alias("dst"), "updated_at")
    )


def remove_pages(graph_location: str, urls: DataFrame) -> None:
    """Delete all edges from or to the given distinct `url` values. Only the affected link sets are rewritten."""
    link_sets = open_link_sets(urls.sparkSession, graph_location)
    incoming = read_links(urls.sparkSession, graph_location).join(
        urls.selectExpr("url AS dst"), "dst", "left_semi"
    )
    removed_targets = incoming.groupBy("src").agg(F.collect_list("dst").alias("lost"))
    removals = removed_targets.join(
        urls.selectExpr("url AS src", "true AS is_removed"), "src", "full"
    )
    remaining_targets = F.array_except(
        "targets",
        F.when(F.col("is_removed"), F.col("targets")).otherwise(F.col("lost")),
    )
    link_sets.upsert(
        link_sets.read()
        .join(removals, "src")
        .withColumn("targets", remaining_targets)
        .drop("lost", "is_removed")
    )
