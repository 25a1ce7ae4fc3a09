"""Explicit schemas for the input tables. Schema inference is not used."""

STATUS_TYPE = "struct<kind string, http_code int, error string>"

# Queue message envelope. Messages with the same key are ordered by `msg_id` and `sent_at`.
MESSAGE_SCHEMA = (
    "msg_id bigint, partition_no int, sent_at timestamp, msg_key binary, payload binary"
)
RESPONSE_SCHEMA = "url string, http_status int, final_url string, content_type string, body string, error string"

TABLE_SCHEMAS = {
    "start_urls": "entry_id bigint, url string",
    "url_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "web_responses": RESPONSE_SCHEMA,
    "robots_responses": RESPONSE_SCHEMA,
    "crawl_results": (
        f"result_id bigint, source_url string, host string, fetched_at timestamp, status {STATUS_TYPE}, "
        "content_type string, content string, discovered_urls array<string>"
    ),
    "crawled_pages": "source_url string, content string, http_status_code int",
    "robots_files": "host string, fetched_at timestamp, body string",
    "crawl_state": "url string, host string, depth int, referrer string, found_at timestamp, dispatched_at timestamp",
    "scheduled_urls": "schedule_id bigint, url string, host string, scheduled_at timestamp, not_before timestamp",
    "page_docs": (
        "doc_id bigint, url string, host string, title string, body_text string, fetched_at timestamp, "
        "prior_authority double"
    ),
    "page_links": "src_id bigint, dst_id bigint, anchor_text string, found_at timestamp",
    "search_log": "request_id bigint, searched_at timestamp, query_text string, rated_doc_id bigint, grade int",
    "queue_events": (
        "event_id bigint, topic string, partition_no int, trace_id bigint, direction string, event_at timestamp, "
        "size_bytes bigint"
    ),
    "pages": "page_id bigint, url string, html string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
