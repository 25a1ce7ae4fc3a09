"""Building and merging inverted indexes.

An index is built from *entries*: one row per term and document, with the term frequency `tf` and document length `dl`,
plus one sentinel row per document under the empty term. The sentinel row keeps empty documents in the corpus and, in a
segment, records which version of the page was indexed or acts as a tombstone for a deleted page.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.functions.clock import utc_date
from trawline.functions.markup import with_page_text
from trawline.functions.status import SUCCESS, has_kind
from trawline.functions.terms import (
    DOCUMENT_SENTINEL_TERM,
    distinct_terms,
    is_document_entry,
    is_term,
    terms,
    tokenize,
)
from trawline.functions.urls import filter_valid_urls
from trawline.plans.compute import spread
from trawline.plans.joins import prefilter, with_group_aggregates
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import stage_counted
from trawline.session import get_shuffle_partitions
from trawline.sources.index_store import Index, PublishedIndex, stage_index

VERSION_COLUMNS = ("written_at", "write_id")
SEGMENT_ENTRY_SCHEMA = "term string, doc string, tf long, dl long, written_at timestamp, write_id long, deleted boolean"


def extract_term_positions(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return one row per term occurrence. `pos` counts all tokens, so filtered tokens leave gaps."""
    tokens = F.posexplode(tokenize(F.col(text_col))).alias("pos", "term")
    return (
        spread(docs.select(key_col, text_col))
        .select(key_col, tokens)
        .where(is_term(F.col("term")))
    )


def invert(docs: DataFrame) -> DataFrame:
    """Build index entries from documents with `doc` and `text` columns. Other columns are passed through.

    Term frequencies are computed by run-length encoding each document's sorted terms. This happens within a single
    row, so unlike grouping by term and document it needs no shuffle and no hash table.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    last_index = F.size("terms") - 1
    run_ends = F.filter(
        F.sequence(F.lit(0), last_index),
        lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i + 1)),
    )
    run_length = F.col("end") - F.coalesce(F.get("ends", F.col("run") - 1), F.lit(-1))
    return (
        docs.select(
            *passthrough_cols,
            F.sort_array(
                F.array_append(terms(F.col("text")), DOCUMENT_SENTINEL_TERM)
            ).alias("terms"),
        )
        .withColumn("ends", run_ends)
        .select("*", F.posexplode_outer("ends").alias("run", "end"))
        .select(
            F.get("terms", "end").alias("term"),
            *passthrough_cols,
            last_index.cast("bigint").alias("dl"),
            run_length.cast("bigint").alias("tf"),
        )
    )


def build_text_entries(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Build index entries from plain-text documents."""
    return invert(
        spread(docs.select(F.col(key_col).alias("doc"), F.col(text_col).alias("text")))
    )


def build_html_entries(pages: DataFrame, key_col: str, html_col: str) -> DataFrame:
    """Build index entries from stored raw HTML pages."""
    parsed_pages = with_page_text(
        spread(pages.select(F.col(key_col).alias("doc"), html_col)), html_col
    )
    return invert(parsed_pages.selectExpr("doc", "indexable_text AS text"))


def build_index_for_queries(
    docs: DataFrame, key_col: str, text_col: str, queries: DataFrame
) -> Index:
    """Build a staged index for one query batch. It keeps full corpus statistics but skips terms no query uses."""
    query_terms = F.array_append(
        distinct_terms(F.col("query_text")), DOCUMENT_SENTINEL_TERM
    )
    vocabulary = stage_counted(
        queries.select(F.explode(query_terms).alias("term")).distinct()
    )
    return stage_index(
        prefilter(build_text_entries(docs, key_col, text_col), vocabulary, "term")
    )


def get_postings_with_doc_frequency(index: PublishedIndex) -> DataFrame:
    """Return the postings, each with its term's document frequency `df`."""
    return index.ranked.rows.where(~is_document_entry()).select(
        *index.entries.columns, "df"
    )


def to_page_versions(
    results: DataFrame, written_at_col: str, write_id_col: str
) -> DataFrame:
    """Convert crawl results to document versions keyed by canonical URL. Failed fetches are marked `deleted`."""
    versions = filter_valid_urls(results, "source_url", "doc").withColumn(
        "deleted", ~has_kind(SUCCESS)
    )
    return versions.withColumnsRenamed(
        {written_at_col: "written_at", write_id_col: "write_id"}
    ).drop("source_url", "status")


def build_version_entries(versions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build index entries from versions in the document store's schema, keeping each version's `ordinal`."""
    return invert(
        versions.selectExpr("doc", "ordinal", *passthrough_cols, "body_text AS text")
    )


def build_segment_entries(versions: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build a segment's entries from `to_page_versions` output, which must have at most one version per document."""
    pages = with_page_text(
        versions.withColumn("content", F.when(~F.col("deleted"), F.col("content"))),
        "content",
    )
    entries = invert(
        pages.selectExpr(
            *passthrough_cols,
            "doc",
            *VERSION_COLUMNS,
            "deleted",
            "indexable_text AS text",
        )
    )
    return entries.withColumns(
        {name: F.when(is_document_entry(), F.col(name)) for name in VERSION_COLUMNS}
    )


def build_daily_segments(results: DataFrame) -> DataFrame:
    """Build the entries of one `segment` per UTC day, using each page's latest version from that day."""
    versions = to_page_versions(results, "fetched_at", "result_id").withColumn(
        "segment", utc_date(F.col("written_at"))
    )
    # Range partitioning keeps each day in few files while still splitting a large day across tasks.
    latest_versions = get_latest_records(
        versions, ["segment", "doc"], VERSION_COLUMNS
    ).repartitionByRange(get_shuffle_partitions(results.sparkSession), "segment", "doc")
    return build_segment_entries(latest_versions, "segment")


def merge_segments(entries: DataFrame) -> DataFrame:
    """For each document, keep only the entries from the `segment` that holds its latest version.

    Entries are replaced per document rather than per term; otherwise terms removed from a page would stay searchable.
    Tombstones are kept because they must also suppress late-arriving older versions.
    """
    latest_versions = get_latest_records(
        entries.where(is_document_entry()), ["doc"], [*VERSION_COLUMNS, "segment"]
    )
    return entries.join(latest_versions, ["doc", "segment"], "left_semi").select(
        *entries.columns
    )


def get_live_entries(merged_entries: DataFrame) -> DataFrame:
    """Drop tombstones and version columns from merged entries so they can be published."""
    return merged_entries.where(~F.col("deleted")).drop(*VERSION_COLUMNS, "deleted")


def build_anchor_postings(links: DataFrame) -> DataFrame:
    """Index link targets by anchor term, counting `n_sources` per term and target, and `n_targets` per term."""
    anchors = spread(
        links.where(F.col("src_id") != F.col("dst_id")).select(
            "src_id", "dst_id", "anchor_text"
        )
    )
    postings = (
        anchors.select(
            F.explode(tokenize(F.col("anchor_text"))).alias("term"), "dst_id", "src_id"
        )
        .where(is_term(F.col("term")))
        .groupBy("term", "dst_id")
        .agg(F.count_distinct("src_id").alias("n_sources"))
    )
    return with_group_aggregates(postings, "term", "dst_id", n_targets=F.count("*"))
