"""Streaming indexer: consumes the result queue, publishes the index and updates the document store."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawline.functions.terms import terms
from trawline.functions.wire import decode_result_messages, with_pointer_fields
from trawline.operators import indexing
from trawline.operators.pages import analyse_content
from trawline.plans.compute import repartition_by_row_count
from trawline.plans.staging import CountedRows, stage_counted
from trawline.sources.content_store import ContentStore
from trawline.sources.document_store import DocumentStore, last_versions
from trawline.sources.index_store import Index, publish_segments
from trawline.sources.queues import stream_queue
from trawline.sources.segments import SegmentStore
from trawline.streaming.runtime import Pace, start

MAX_DOCUMENTS_PER_BUCKET = 2**16


def run_indexer(
    spark: SparkSession,
    *,
    queue: str,
    segments: str,
    index: str,
    metadata: str,
    quarantine: str,
    progress: str,
    content_store: str | None = None,
    pace: Pace = Pace(),
) -> Index:
    """Index the result queue, one segment per micro-batch, until the stream terminates. Returns the published index.

    A segment contains the pages that are newer than their versions in the `metadata` store, plus deletions for the
    versions they replace. Every batch publishes the segment list, and only similar-sized segments are merged, so no
    batch rewrites the whole index. If `content_store` is set, page bodies are loaded from it via the results' pointers.
    """
    segment_store = SegmentStore(spark, segments)
    versions_table = DocumentStore(spark, metadata).versions
    body_store = ContentStore(spark, content_store) if content_store else None

    def index_batch(batch: CountedRows, label: str) -> None:
        incoming = stage_counted(
            last_versions(indexing.to_page_versions(batch.rows, "sent_at", "msg_id"))
        )
        newer_df = _filter_newer_versions(
            _assign_doc_ordinals(incoming),
            last_versions(versions_table.matching(incoming)),
        )
        pages_df = repartition_by_row_count(
            body_store.load(stage_counted(newer_df)) if body_store else newer_df,
            incoming.count,
        )
        changes = stage_counted(
            _analyze_pages(pages_df), replaced=F.expr("count_if(NOT replaces.deleted)")
        )
        replaced_df = changes.rows.where("NOT replaces.deleted").select(
            "doc", "replaces.*"
        )
        removed_df = (
            indexing.build_version_entries(replaced_df, "segment")
            if changes.measures["replaced"]
            else None
        )
        # Commit the segment first: once a version is in the document store, a replay no longer treats it as new.
        segment_number = segment_store.add(
            indexing.build_version_entries(changes.rows.where("NOT deleted")),
            removed_df,
            label,
        )
        versions_df = changes.rows.withColumn("segment", F.lit(segment_number))
        versions_table.upsert(
            versions_df.select(*versions_table.scan([]).columns), label, changes.count
        )
        publish_segments(segment_store, index)

    versions_table.create()
    results_df = decode_result_messages(stream_queue(spark, queue, pace.batch_limit))
    start(
        with_pointer_fields(results_df) if body_store else results_df,
        index_batch,
        progress,
        pace,
        quarantine,
    ).awaitTermination()
    return publish_segments(segment_store, index)


def _assign_doc_ordinals(versions: CountedRows) -> DataFrame:
    """Number distinct documents consecutively within hash buckets of bounded size. Deterministic across replays."""
    bucket = F.pmod(
        F.xxhash64("doc"), F.lit(versions.count // MAX_DOCUMENTS_PER_BUCKET + 1)
    )
    ordinal = F.shiftleft(bucket, 32) + F.row_number().over(
        Window.partitionBy(bucket).orderBy("doc")
    )
    return versions.rows.join(
        versions.rows.select("doc", ordinal.alias("ordinal")), "doc"
    )


def _filter_newer_versions(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return incoming versions that are new or supersede a stored version, with the stored version in `replaces`."""
    replaces = F.struct(
        F.struct(*indexing.VERSION_COLUMNS).alias("version"),
        "deleted",
        "segment",
        "ordinal",
        "body_text",
    )
    joined_df = incoming_df.join(
        stored_df.select("doc", replaces.alias("replaces")), "doc", "left"
    )
    return joined_df.where(
        F.col("replaces").isNull()
        | (F.struct(*indexing.VERSION_COLUMNS) > F.col("replaces.version"))
    )


def _analyze_pages(pages_df: DataFrame) -> DataFrame:
    masked_df = pages_df.withColumn(
        "content", F.when(~F.col("deleted"), F.col("content"))
    )
    analyzed_df = analyse_content(masked_df).withColumnRenamed("text", "body_text")
    return analyzed_df.withColumn(
        "dl", F.size(terms(F.col("body_text"))).cast("bigint")
    )
