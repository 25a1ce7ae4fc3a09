"""Page-level and host-level link graphs. Edge tables have the columns `src` and `dst`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trawline.functions.status import SUCCESS, has_kind
from trawline.functions.urls import filter_valid_urls, with_canonical_links
from trawline.operators.pages import FETCH_ORDER
from trawline.plans.components import with_endpoint_columns
from trawline.plans.joins import with_group_aggregates
from trawline.plans.ordering import (
    OrderedGroups,
    get_latest_records,
    running_row_number,
)
from trawline.plans.staging import stage


def get_latest_pages(results: DataFrame) -> DataFrame:
    """Return the latest result for each canonical `url`, without its content."""
    projected = results.select("source_url", *FETCH_ORDER, "status", "discovered_urls")
    return get_latest_records(
        filter_valid_urls(projected, "source_url").drop("source_url"),
        ["url"],
        FETCH_ORDER,
    )


def out_links(pages: DataFrame) -> DataFrame:
    """Return the distinct edges from the successful pages of `get_latest_pages` to their canonical link targets."""
    successful_pages = with_canonical_links(
        pages.where(has_kind(SUCCESS)), "discovered_urls"
    )
    return successful_pages.select(
        F.col("url").alias("src"), F.explode("discovered_urls").alias("dst")
    )


def build_url_graph(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the vertices and edges of the current link graph. An edge is `closed` if its target is another vertex."""
    pages = stage(get_latest_pages(results).where(has_kind(SUCCESS)))
    vertices = pages.select("url")
    is_closed = F.col("url").isNotNull() & (F.col("src") != F.col("dst"))
    edges = out_links(pages).join(vertices, F.col("dst") == F.col("url"), "left")
    return vertices, edges.select("src", "dst", is_closed.alias("closed"))


def _distinct_pairs(links: DataFrame, *extra_cols: str) -> DataFrame:
    pairs = links.select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), *extra_cols
    )
    return pairs.where(F.col("src") != F.col("dst")).distinct()


def _select_endpoint(docs: DataFrame, endpoint: str, *extra_cols: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").alias(endpoint),
        F.col("host").alias(f"{endpoint}_host"),
        *extra_cols,
    )


def _edges_with_hosts(docs: DataFrame, links: DataFrame) -> DataFrame:
    return (
        _distinct_pairs(links)
        .join(_select_endpoint(docs, "dst"), "dst")
        .join(_select_endpoint(docs, "src"), "src")
    )


def build_document_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct links between stored documents, excluding self-loops."""
    return _edges_with_hosts(docs, links).select("src", "dst")


def with_start_flag(docs: DataFrame, start_urls: DataFrame) -> DataFrame:
    """Add `is_start`: whether the document's URL matches a canonicalized entry of `start_urls`."""
    start_flags = stage(
        filter_valid_urls(start_urls, "url")
        .select("url", F.lit(True).alias("is_start"))
        .distinct()
    )
    return docs.join(start_flags, "url", "left").fillna({"is_start": False})


def compute_degrees(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each document's in-degree, out-degree, external referring host count and uncrawled target count.

    Links are shuffled as integers, once by source and once by target, and are counted within those partitions.
    Each task builds a hash table of its partition's document ids, so size the session's shuffle partitions for `docs`.
    """
    pages = stage(_encode_host_ids(docs))
    links_with_source = links.join(
        _select_endpoint(pages, "src", "copy").hint("shuffle_hash"),
        F.col("src_id") == F.col("src"),
    )
    # The join has already co-located duplicate links, so deduplicating them needs no extra shuffle.
    pairs = stage(_distinct_pairs(links_with_source, "src_host", "copy").drop("copy"))
    uncrawled_count = F.coalesce(F.sum("uncrawled"), F.lit(0))
    counts = (
        pairs.select(F.col("src").alias("doc_id"), F.lit(1).alias("targets"))
        .unionByName(_count_links_by_target(pages, pairs), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sum("incoming").alias("in_degree"),
            (F.sum("targets") - uncrawled_count).alias("out_degree"),
            F.count("referrer").alias("referring_hosts"),
            uncrawled_count.alias("uncrawled_targets"),
        )
    )
    return docs.select("doc_id").join(counts, "doc_id", "left").fillna(0)


def _encode_host_ids(docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `host` encoded as an integer. `copy` is the 1-based row number within an id."""
    # The generated ids are non-deterministic, so materialize them before anything depends on them.
    host_ids = stage(
        docs.select("host")
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("number"))
    return docs.join(host_ids, "host", "left").select(
        "doc_id", F.col("number").alias("host"), row_number.alias("copy")
    )


def _count_links_by_target(pages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute partial counts per `doc_id`: its `incoming` links by `referrer`, and its links to `uncrawled` pages.

    A duplicated id counts as a target once per row, so each extra row adds to the `targets` of its sources.
    """
    is_crawled = F.col("dst_host").isNotNull()
    is_duplicate = F.col("copy") > 1
    endpoints = F.array(
        F.when(is_crawled, F.col("dst")),
        F.when(~is_crawled | is_duplicate, F.col("src")),
    )
    is_incoming = F.col("doc_id") == F.col("dst")
    referrer = F.when(
        is_incoming & (F.col("src_host") != F.col("dst_host")), F.col("src_host")
    )
    return (
        pairs.join(
            _select_endpoint(pages, "dst", "copy").hint("shuffle_hash"), "dst", "left"
        )
        .withColumn("doc_id", F.explode(endpoints))
        .where(F.col("doc_id").isNotNull())
        .groupBy("dst", "doc_id", referrer.alias("referrer"))
        .agg(
            F.count_if(is_incoming).alias("incoming"),
            F.count_if(~is_crawled).alias("uncrawled"),
            F.count_if(~is_incoming & is_duplicate).alias("targets"),
        )
        .drop("dst")
    )


def rank_uncrawled_targets(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """For each unranked link target, count its ranked `referrers` and sum their rank / out-degree as `inflow`.

    Ordering a frontier by `inflow` finds important pages early (Cho, Garcia-Molina and Page, 1998).
    """
    pairs = with_group_aggregates(
        _distinct_pairs(links), "src", "dst", out_degree=F.count("*")
    )
    return (
        pairs.join(ranks.select(F.col("id").alias("dst")), "dst", "left_anti")
        .join(ranks.select(F.col("id").alias("src"), "authority"), "src")
        .groupBy(F.col("dst").alias("dst_id"))
        .agg(
            F.count("*").alias("referrers"),
            F.sum(F.col("authority") / F.col("out_degree")).alias("inflow"),
        )
    )


def _cross_host_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    return _edges_with_hosts(docs, links).where(F.col("src_host") != F.col("dst_host"))


def build_host_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Return the edges between different hosts, with the number of underlying page edges as `weight`."""
    group_keys = F.col("src_host").alias("src"), F.col("dst_host").alias("dst")
    return (
        _cross_host_edges(docs, links)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("weight"))
    )


def compute_host_link_stats(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each host pair's edge and page counts, `share` of the source's cross-host edges, and `mutual` flag."""
    host_pair_window = Window.partitionBy(
        F.least("src_host", "dst_host"), F.greatest("src_host", "dst_host")
    )
    pairs = (
        _cross_host_edges(docs, links)
        .groupBy("src_host", "dst_host")
        .agg(
            F.count("*").alias("edges"),
            F.count_distinct("src").alias("src_pages"),
            F.count_distinct("dst").alias("dst_pages"),
        )
        .withColumn("mutual", F.count("*").over(host_pair_window) == 2)
    )
    share = (F.col("edges") / F.col("all_edges")).alias("share")
    return with_group_aggregates(
        pairs, "src_host", "dst_host", all_edges=F.sum("edges")
    ).select("src_host", "dst_host", "edges", "src_pages", "dst_pages", share, "mutual")


def build_id_graph(urls: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign a dense `id` to already distinct `url` values, and return them with the `links` between them as id pairs.

    URLs are joined to the links once here, so that iterative graph algorithms only shuffle integers.
    """
    vertices = stage(
        OrderedGroups.of(urls, [], ["url"]).scan(id=running_row_number()).rows
    )
    links_with_ids = with_endpoint_columns(
        links.select("src", "dst"), vertices.selectExpr("url AS id", "id AS number")
    )
    return vertices, stage(
        links_with_ids.selectExpr("src_number AS src", "dst_number AS dst")
    )
