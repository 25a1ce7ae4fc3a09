"""Queries for text extraction, tokenization and building inverted indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.jobs import indexing
from trawline.operators.indexing import (
    extract_term_positions,
    get_postings_with_doc_frequency,
)
from trawline.operators.pages import page_texts
from trawline.queries.workspace import Workspace
from trawline.streaming.indexer import run_indexer


def tokenize_sql(text_expr: str) -> str:
    """Return a DuckDB expression that splits `text_expr` into lowercase tokens.

    DuckDB lowercases one character at a time, so the two special casing rules (final sigma and dotted I) are applied first.
    """
    normalized = rf"replace(regexp_replace({text_expr}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))"
    return rf"regexp_extract_all(lower({normalized}), '[\pL\pN]+')"


def terms_sql(text_expr: str) -> str:
    return f"list_filter({tokenize_sql(text_expr)}, lambda run: strlen(run) < 40)"


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and plain text of each raw page."""
    return page_texts(Workspace(spark, data_dir).read("pages"), "page_id", "html")


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowercase terms of each document with their positions."""
    return extract_term_positions(
        Workspace(spark, data_dir).read("documents"), "doc_id", "text"
    )


TERM_POSITIONS_SQL = f"""
SELECT * FROM (
    SELECT doc_id, (generate_subscripts(runs, 1) - 1)::INT AS pos, unnest(runs) AS term
    FROM (SELECT doc_id, {tokenize_sql("text")} AS runs FROM documents))
WHERE strlen(term) < 40
"""


def build_index_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the document corpus and return the stored postings with document lengths and document frequencies."""
    workspace = Workspace(spark, data_dir)
    index = indexing.index_corpus(
        spark, corpus=workspace.source("documents"), index=workspace.output("segment")
    )
    return get_postings_with_doc_frequency(index).select(
        "term", F.col("doc").alias("doc_id"), "tf", "dl", "df"
    )


CORPUS_POSTINGS_SQL = f"""
SELECT term, doc_id, count(*) AS tf, (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS dl,
       count(*) OVER (PARTITION BY term) AS df
FROM (SELECT doc_id, unnest({terms_sql("text")}) AS term FROM documents)
GROUP BY term, doc_id
"""


def publish_sharded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sharded search index, reopen it and return its term dictionary."""
    workspace = Workspace(spark, data_dir)
    return indexing.index_documents(
        spark, docs=workspace.source("page_docs"), index=workspace.output("index")
    ).dictionary


POSTINGS_AND_DICTIONARY_CTES = f"""
postings AS (
    SELECT term, doc_id, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS dl
    FROM (SELECT doc_id, unnest({terms_sql("body_text")}) AS term FROM page_docs)
    GROUP BY term, doc_id),
dictionary AS (
    SELECT term, count(*) AS df, sum(tf)::BIGINT AS total_tf, max(tf) AS max_tf,
           ln(1 + ((SELECT count(*) FROM page_docs) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM postings GROUP BY term)
"""
TERM_DICTIONARY_SQL = f"WITH {POSTINGS_AND_DICTIONARY_CTES} SELECT * FROM dictionary"


def merge_index_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one segment per crawl day, merge the segments, and return the merged postings with their segment date."""
    workspace = Workspace(spark, data_dir)
    indexing.write_daily_segments(
        spark,
        results=workspace.source("crawl_results"),
        segments=workspace.output("segments"),
    )
    index = indexing.merge_daily_segments(
        spark, **workspace.outputs("segments", "index")
    )
    return get_postings_with_doc_frequency(index).selectExpr(
        "term", "doc AS url", "tf", "df", "segment AS segment_date"
    )


def indexer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the indexer over the result queue and return the postings of the published index."""
    workspace = Workspace(spark, data_dir)
    locations = workspace.outputs(
        "segments", "index", "metadata", "quarantine", "progress"
    )
    index = run_indexer(spark, queue=workspace.source("result_messages"), **locations)
    return index.postings.select("term", F.col("doc").alias("url"), "tf", "dl")


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each page by the anchor text of its inbound links, which makes even uncrawled pages searchable."""
    workspace = Workspace(spark, data_dir)
    return indexing.index_anchors(
        spark, links=workspace.source("page_links"), output=workspace.output("anchors")
    )


ANCHOR_POSTINGS_SQL = f"""
SELECT term, dst_id, count(DISTINCT src_id) AS n_sources, count(*) OVER (PARTITION BY term) AS n_targets
FROM (SELECT src_id, dst_id, unnest({terms_sql("anchor_text")}) AS term FROM page_links WHERE src_id != dst_id)
GROUP BY term, dst_id
"""
