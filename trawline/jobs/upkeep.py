"""Crawl maintenance jobs: state recovery, recrawls and retroactive enforcement of robots rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.clock import timestamp_literal, iso_to_micros
from trawline.functions.status import SUCCESS, content_hash, has_kind, stored_code
from trawline.functions.urls import is_web_url, url_host
from trawline.functions.wire import (
    decode_result_messages,
    decode_url_messages,
    unencodable_reason,
)
from trawline.operators.fetch import prepare_requests, create_fetcher, to_crawl_results
from trawline.operators.frontier import check_urls_against_robots
from trawline.operators.history import get_due_pages, build_recrawl_plan
from trawline.operators.indexing import build_version_entries
from trawline.operators.recovery import reconstruct_url_states
from trawline.operators.robots import parse_host_policies, with_robots_verdict
from trawline.plans.compute import spread
from trawline.plans.joins import anti_join
from trawline.plans.ordering import OrderedGroups, running_row_number
from trawline.plans.sizing import session_for_tables
from trawline.plans.staging import CountedRows, stage, stage_counted, staging_scope
from trawline.settings import USER_AGENT
from trawline.sources import queues
from trawline.sources.document_store import DocumentStore
from trawline.sources.folders import TableFolder, distinct
from trawline.sources.http import ClientFactory, standard_client
from trawline.sources.index_store import open_index, publish_index, publish_segments
from trawline.sources.link_store import remove_pages
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.sources.seen_set import SeenSet
from trawline.sources.segments import SegmentStore
from trawline.sources.tables import publish, read_table


def recover_state(
    spark: SparkSession,
    *,
    crawl_state: str,
    url_queue: str,
    result_queue: str,
    state: str,
    output: str,
    label: str,
) -> DataFrame:
    """Rebuild a failed coordinator's state from its last snapshot and both queues, and requeue URLs with no result.

    Writes `urls`, `seen`, `frontier` and `quarantine` under `state`, and sends the lost URLs to the `output` queue.
    `label` is the idempotency key: rerunning with it sends no duplicates. Returns every URL with its state.
    """
    with staging_scope(spark):
        url_messages_df = decode_url_messages(queues.read_queue(spark, url_queue))
        result_messages_df = decode_result_messages(
            spread(queues.read_queue(spark, result_queue))
        ).drop("content")
        decoded_dfs = [
            stage(queues.drop_valid_message_bytes(messages_df))
            for messages_df in (url_messages_df, result_messages_df)
        ]
        for topic, messages_df in zip(
            (queues.URL_TOPIC, queues.RESULT_TOPIC), decoded_dfs
        ):
            publish(
                queues.get_rejected_messages(messages_df),
                f"{state}/quarantine/{topic.name}",
                label,
            )
        snapshot_df = read_table(spark, crawl_state, "crawl_state")
        urls_df = publish(
            reconstruct_url_states(
                snapshot_df, *map(queues.accepted_messages, decoded_dfs)
            ),
            f"{state}/urls",
            label,
        )

    SeenSet(spark, f"{state}/seen").merge(urls_df.where("state != 'pending'"), label)
    publish(
        urls_df.where("state = 'pending'").select("host", "url", "depth", "inlinks"),
        f"{state}/frontier",
        label,
    )
    lost_df = urls_df.where("state = 'lost'")
    queues.send(
        queues.url_messages(
            lost_df, F.xxhash64("url"), F.col("url"), F.current_timestamp()
        ),
        output,
        label,
    )
    return urls_df


def recrawl_due(
    spark: SparkSession,
    *,
    results: str,
    robots: str,
    state: str,
    queue: str,
    now: str,
    archive: str | None = None,
    live: bool = False,
    agent: str = USER_AGENT,
    open_client: ClientFactory = standard_client,
) -> DataFrame:
    """Fetch every allowed page that is due for a recrawl at `now`, an ISO 8601 timestamp, and schedule the next ones.

    Writes the crawl history including the new results to `state/history`, and the new plan for all pages to
    `state/schedule`. Results are sent to the result `queue`, or to `state/quarantine` if they cannot be serialized.
    Reruns with the same `now` are idempotent. Returns each due page's `outcome`: denied, failed, changed or unchanged.
    """
    history_df = read_table(spark, results, "crawl_results")
    now_ts = timestamp_literal(iso_to_micros(now))
    label = f"at{iso_to_micros(now)}"
    visits_table = TableFolder(
        spark,
        f"{state}/visits",
        f"{TABLE_SCHEMAS['crawl_results']}, last_sha256 string",
    )

    def fetch_due_pages() -> DataFrame:
        numbered_df = (
            OrderedGroups.of(get_due_pages(history_df, now_ts), [], ["source_url"])
            .scan(number=running_row_number())
            .rows
        )
        result_id = F.col("number") + (
            history_df.agg(F.max("result_id")).first()[0] or 0
        )
        requests_df = prepare_requests(numbered_df).withColumns(
            {"result_id": result_id, "host": url_host(F.col("url"))}
        )
        verdicts_df = stage(
            with_robots_verdict(
                requests_df,
                parse_host_policies(read_table(spark, robots, "robots_files"), agent),
            )
        )
        is_denied = F.col("url").isNotNull() & ~F.col("allowed")
        fetched_df = to_crawl_results(
            create_fetcher(spark, archive, live, open_client)(
                stage_counted(verdicts_df.where(~is_denied))
            )
        )
        combined_df = fetched_df.withColumn("fetched_at", now_ts).unionByName(
            verdicts_df.where(is_denied), allowMissingColumns=True
        )
        return combined_df.select(*history_df.columns, "last_sha256")

    with staging_scope(spark):
        visits_df = (
            visits_table.written(label)
            or visits_table.append(fetch_due_pages(), label, replace=True)
        ).rows
        new_results_df = visits_df.where("status IS NOT NULL").drop("last_sha256")
        updated_history_df = publish(
            history_df.union(new_results_df), f"{state}/history", label
        )
        validated_df = new_results_df.withColumn("reason", unencodable_reason())
        publish(validated_df.where("reason IS NOT NULL"), f"{state}/quarantine", label)
        queues.send(
            queues.result_messages(
                validated_df.where("reason IS NULL"), F.col("result_id"), now_ts
            ),
            queue,
            label,
        )
        schedule_df = publish(
            build_recrawl_plan(updated_history_df), f"{state}/schedule", label
        )

    outcome = (
        F.when(F.col("status").isNull(), "denied")
        .when(~has_kind(SUCCESS), "failed")
        .when(content_hash() == F.col("last_sha256"), "unchanged")
        .otherwise("changed")
    )
    report_cols = {
        "outcome": outcome,
        "http_status_code": stored_code(),
        "content_sha256": content_hash(),
    }
    report_df = visits_df.withColumns(report_cols).join(
        schedule_df.selectExpr("source_url", "due_at AS next_due_at"), "source_url"
    )
    return report_df.select("source_url", *report_cols, "next_due_at")


def purge_denied(
    spark: SparkSession,
    *,
    robots: str,
    docs: str,
    links: str,
    index: str,
    removed: str,
    agent: str = USER_AGENT,
) -> DataFrame:
    """Delete pages denied by the current robots rules from the published documents, links and index.

    Each store is fully overwritten, documents last, so rerunning completes an interrupted purge. Nothing is written if
    no page is denied. Returns the removal log stored in `removed`, with the `pattern` that denied each page.
    """
    if DocumentStore(spark, docs).versions.exists():
        raise ValueError(f"{docs} is kept by a streaming indexer; use purge_streamed")
    removal_log = TableFolder(
        spark,
        removed,
        "doc_id bigint, url string, pattern string, reason string",
        distinct,
    )
    spark = session_for_tables(spark, docs, links, index)
    docs_df = read_table(spark, docs, "page_docs")
    policies = parse_host_policies(read_table(spark, robots, "robots_files"), agent)
    reason = (
        F.when(F.col("pattern").isNull(), "invalid_url")
        .otherwise("denied_by_robots")
        .alias("reason")
    )
    with staging_scope(spark):
        verdicts_df = check_urls_against_robots(
            docs_df.select("doc_id", "host", "url"), policies
        )
        denied = stage_counted(
            verdicts_df.where("NOT allowed").select("doc_id", "url", "pattern", reason)
        )

        def select_denied_ids(join_key: str) -> CountedRows:
            return replace(
                denied, rows=denied.rows.select(F.col("doc_id").alias(join_key))
            )

        if denied.count:
            removal_log.upsert(denied.rows)
            publish_index(
                anti_join(
                    open_index(spark, index).entries, select_denied_ids("doc"), "doc"
                ),
                index,
            )
            allowed_src_links_df = anti_join(
                read_table(spark, links), select_denied_ids("src_id"), "src_id"
            )
            publish(
                anti_join(allowed_src_links_df, select_denied_ids("dst_id"), "dst_id"),
                links,
            )
            publish(anti_join(docs_df, denied, "doc_id"), docs)
    return removal_log.read()


def purge_streamed(
    spark: SparkSession,
    *,
    robots: str,
    segments: str,
    index: str,
    metadata: str,
    graph: str,
    removed: str,
    agent: str = USER_AGENT,
) -> DataFrame:
    """Delete pages denied by the current robots rules from the indexer's and link writer's stores.

    Both streams must be paused during the purge and can resume afterwards. Nothing is rebuilt: the index gets a segment
    of deletions, and the other stores get tombstones that supersede the deleted rows. Only a newer fetch restores a
    page. Documents are deleted last, so rerunning completes an interrupted purge. Returns the removal log stored in
    `removed`.
    """
    removal_log = TableFolder(
        spark, removed, "url string, pattern string, reason string", distinct
    )
    document_store = DocumentStore(spark, metadata)
    segment_store = SegmentStore(spark, segments)
    if not document_store.versions.exists():
        raise FileNotFoundError(f"no indexer keeps its documents at {metadata}")
    policies = parse_host_policies(read_table(spark, robots, "robots_files"), agent)
    with staging_scope(spark):
        verdicts_df = with_robots_verdict(
            document_store.documents()
            .select("url", "host")
            .where(is_web_url(F.col("url"))),
            policies,
        )
        denied = stage_counted(
            verdicts_df.where("NOT allowed").selectExpr(
                "url", "pattern", "'denied_by_robots' AS reason"
            )
        )
        if denied.count:
            removal_log.upsert(denied.rows)
            versions_df = stage(document_store.versions_of(denied))
            segment_store.add(
                build_version_entries(versions_df.limit(0)),
                build_version_entries(versions_df, "segment"),
            )
            publish_segments(segment_store, index)
            remove_pages(graph, denied.rows)
            document_store.remove(versions_df)
    return removal_log.read()
