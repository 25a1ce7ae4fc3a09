"""Expected output schema (column names, types and order) for each query."""

EXPECTED_SCHEMAS = {
    "all_terms_search": "query_text string, rank int, doc_id bigint, bm25 double, total_hits bigint",
    "anchor_text_index": "term string, dst_id bigint, n_sources bigint, n_targets bigint",
    "apply_robots_rules": "host string, url string, allowed boolean, pattern string",
    "approx_harmonic_centrality": "host string, centrality double",
    "approx_host_url_counts": "host string, sightings bigint, active_days bigint, approx_urls bigint",
    "approx_pruned_search": "query_text string, doc_id bigint, bm25 double, rank int",
    "approx_queue_wait_quantiles": "topic string, messages bigint, p50_s double, p90_s double, p99_s double",
    "approx_seen_filter": "url string, maybe_seen boolean",
    "approx_top_link_targets": "dst_id bigint, approx_links bigint, total_links bigint",
    "authority_rank_writeback": "doc_id bigint, url string, authority double",
    "blend_scores": (
        "query_text string, doc_id bigint, bm25_rank int, relevance double, standing double, score double, "
        "final_rank int"
    ),
    "bm25_scores": "query_text string, doc_id bigint, bm25 double",
    "broken_links": "src string, dst string, kind string, http_code int, checked_at timestamp, last_ok_at timestamp",
    "build_index_segment": "term string, doc_id bigint, tf bigint, dl bigint, df bigint",
    "build_link_graph": "src string, dst string, closed boolean",
    "classify_fetches": "url string, kind string, http_code int, message string, content string, stored_code int",
    "sweep_content_store": (
        "source_url string, content_key string, content_bytes bigint, state string, unused_since timestamp, "
        "content_sha256 string"
    ),
    "content_store_offload": (
        "source_url string, result_id bigint, content_type string, content_key string, content_bytes bigint, "
        "content_sha256 string, location string"
    ),
    "continuous_crawl_loop": "url string, host string, kind string, http_code int",
    "coordinator_stream": "url string, host string, delay_s double, not_before timestamp",
    "crawl_to_search": "query_text string, rank int, url string, bm25 double, authority double, score double",
    "crawl_trap_patterns": (
        "host string, pattern string, urls bigint, host_share double, max_depth int, example_url string"
    ),
    "crawl_until_exhausted": "url string, depth int, kind string, http_code int",
    "crawl_url_list": (
        "entry_id bigint, source_url string, kind string, http_code int, error_prefix string, content string, "
        "discovered_urls array<string>"
    ),
    "crawl_worker_stream": (
        "msg_id bigint, source_url string, kind string, http_code int, error_prefix string, content string, "
        "discovered_urls array<string>"
    ),
    "decode_result_messages": (
        "msg_id bigint, valid boolean, source_url string, kind string, http_code int, error string, content string, "
        "discovered_urls array<string>"
    ),
    "dispatch_round": "host string, url string, slot int, offset_s double",
    "document_metadata": (
        "url string, host string, title string, content_type string, content_bytes bigint, content_sha256 string, "
        "n_links int, fetched_at timestamp"
    ),
    "encode_result_messages": "result_id bigint, msg_key string, payload string",
    "extract_hrefs": "url string, href string",
    "extract_page_text": "page_id bigint, title string, text string",
    "fetch_failure_model": "result_id bigint, failed boolean, p_fail double",
    "filter_unseen_content": (
        "content_sha256 string, result_id bigint, source_url string, n_fetches bigint, n_urls bigint"
    ),
    "filter_unseen_urls": "url string, host string, n_sources bigint, first_found_at timestamp",
    "frontier_fetch_risk": "host string, url string, p_fail double",
    "host_authority": "host string, n_docs bigint, authority double",
    "host_crawl_health": (
        "host string, fetches bigint, urls bigint, successes bigint, http_errors bigint, fetch_errors bigint, "
        "throttled bigint, server_errors bigint, success_rate double, content_bytes bigint, "
        "last_success_at timestamp"
    ),
    "host_link_graph": (
        "src_host string, dst_host string, edges bigint, src_pages bigint, dst_pages bigint, share double, "
        "mutual boolean"
    ),
    "hubs_and_authorities": "doc_id bigint, hub double, authority double",
    "index_coverage_audit": "url string, n_stored bigint, n_docs bigint, state string",
    "indexer_stream": "term string, url string, tf bigint, dl bigint",
    "learned_relevance_ranker": "request_id bigint, doc_id bigint, relevant boolean, p_relevant double",
    "link_components": "doc_id bigint, component_id bigint, n_docs bigint, n_hosts bigint",
    "link_degrees": (
        "doc_id bigint, in_degree bigint, out_degree bigint, referring_hosts bigint, uncrawled_targets bigint"
    ),
    "link_distance": "doc_id bigint, distance int, nearest_start_id bigint",
    "link_strong_components": "doc_id bigint, component_id bigint, n_docs bigint, is_trap boolean",
    "lookup_best_postings": "term string, rank int, doc_id bigint, score double, df bigint, rest_bound double",
    "lookup_url_status": (
        "entry_id bigint, url string, state string, first_found_at timestamp, first_dispatched_at timestamp, "
        "last_fetched_at timestamp, kind string, doc_id bigint"
    ),
    "merge_index_segments": "term string, url string, tf bigint, df bigint, segment_date date",
    "normalize_urls": "entry_id bigint, valid boolean, url_norm string, scheme string, host string, url_error string",
    "page_change_model": "result_id bigint, changed boolean, p_changed double",
    "page_outlink_sets": "page_id bigint, discovered_urls array<string>, n_links int",
    "page_table_upsert": "source_url string, content string, http_status_code int, action string",
    "page_table_upsert_stream": "source_url string, content string, http_status_code int",
    "page_version_history": (
        "source_url string, version_no int, kind string, http_code int, content_sha256 string, fetches bigint, "
        "valid_from timestamp, valid_to timestamp"
    ),
    "pagerank_converged": "doc_id bigint, authority double",
    "pagerank_refresh": "doc_id bigint, start_rank double, authority double",
    "parse_robots_rules": "host string, allow boolean, pattern string",
    "phrase_search": "query_text string, doc_id bigint, occurrences bigint, first_pos int",
    "pointer_results_stream": (
        "msg_id bigint, source_url string, kind string, content_type string, content_key string, location string, "
        "content_bytes bigint, content_sha256 string, title string, dl bigint"
    ),
    "polite_crawl_rounds": "url string, host string, round int, slot int, depth int, inlinks bigint, kind string",
    "politeness_audit": (
        "host string, fetches bigint, denied_fetches bigint, delay_s double, early_fetches bigint, min_gap_s double"
    ),
    "prioritize_frontier": "host string, url string, depth int, inlinks bigint, priority bigint",
    "publish_sharded_index": "term string, df bigint, total_tf bigint, max_tf bigint, idf double",
    "purge_denied_documents": (
        "doc_id bigint, removed boolean, pattern string, n_terms bigint, out_links bigint, in_links bigint"
    ),
    "purge_streamed_stores": (
        "url string, removed boolean, pattern string, n_terms bigint, authority double, hits bigint"
    ),
    "queue_key_skew": (
        "host string, messages bigint, share double, wrong_keys bigint, n_partitions int, main_partition int, "
        "main_partition_share double"
    ),
    "queue_monitor_stream": "topic string, tick timestamp, produced bigint, consumed bigint, lag bigint",
    "queue_partition_lag": (
        "topic string, partition_no int, produced bigint, consumed bigint, final_lag bigint, peak_lag bigint, "
        "peak_at timestamp"
    ),
    "queue_throughput": "topic string, tick timestamp, produced_per_s bigint, consumed_per_s bigint, mib_per_s double",
    "rank_streamed_graph": (
        "url string, title string, fetched_at timestamp, in_links bigint, out_links bigint, authority double"
    ),
    "ranking_quality": "query_text string, n_rated bigint, ndcg_bm25 double, ndcg_authority double, ndcg_blend double",
    "rate_limit_schedule": "host string, url string, slot bigint, delay_s double, offset_s double",
    "recover_crawl_state": (
        "url string, state string, last_sent_at timestamp, last_answered_at timestamp, inlinks bigint"
    ),
    "recrawl_due_pages": (
        "source_url string, outcome string, http_status_code int, content_sha256 string, next_due_at timestamp"
    ),
    "recrawl_schedule": (
        "source_url string, fetches bigint, changes bigint, last_fetched_at timestamp, interval_s bigint, "
        "due_at timestamp"
    ),
    "refresh_robots_cache": (
        "host string, outcome string, fetched_at timestamp, body string, delay_s double, denied_before bigint, "
        "denied_after bigint"
    ),
    "release_due_urls": "schedule_id bigint, host string, url string, state string, released_at timestamp",
    "replay_index_versions": (
        "request_id bigint, rank int, version_date date, url string, result_id bigint, bm25 double"
    ),
    "resolve_links": "url string, href string, target string, scheme string",
    "result_snippets": "query_text string, doc_id bigint, title string, match_at int, snippet string",
    "retry_held_urls": "url string, robots_url string, state string, attempts int, backoff_s bigint",
    "robots_crawl_delays": "host string, matched string, declared boolean, delay_s double",
    "robots_gated_crawl": "url string, robots_url string, state string, kind string, http_code int",
    "robots_refresh_list": "host string, robots_url string, pending_urls bigint, cached_at timestamp",
    "scatter_gather_top_k": "query_text string, rank int, doc_id bigint, bm25 double, total_hits bigint",
    "search_page_table": "query_text string, rank int, source_url string, bm25 double",
    "search_streamed_index": (
        "query_text string, rank int, url string, title string, bm25 double, authority double, score double, "
        "snippet string"
    ),
    "search_top_results": (
        "query_text string, rank int, doc_id bigint, url string, title string, bm25 double, authority double, "
        "score double, snippet string"
    ),
    "seed_url_queue": "entry_id bigint, msg_key string, payload string, partition_no int",
    "stream_dispatch_outcomes": (
        "msg_id bigint, url string, n_results bigint, result_msg_id bigint, turnaround_s double"
    ),
    "stream_first_seen_urls": "url string, host string, msg_id bigint",
    "stream_host_error_rates": (
        "host string, window_start timestamp, fetches bigint, failures bigint, throttled bigint, "
        "failure_rate double"
    ),
    "stream_host_rate_limit": "msg_id bigint, host string, release_at timestamp, wait_s double",
    "stream_link_graph_upsert": "src string, dst string, updated_at timestamp",
    "stream_search_requests": "request_id bigint, rank int, doc_id bigint, score double",
    "tokenize_documents": "doc_id bigint, pos int, term string",
    "triage_url_messages": "msg_id bigint, verdict string, url string",
    "trusted_authority": "doc_id bigint, is_trusted boolean, trust double",
    "tune_blend_weight": "weight_pct int, n_queries bigint, mean_ndcg double, chosen boolean",
    "unanswered_queries": (
        "query_key string, missing_terms array<string>, no_hits boolean, requests bigint, "
        "last_searched_at timestamp"
    ),
    "uncrawled_page_priority": "dst_id bigint, referrers bigint, inflow double",
    "update_seen_set": "url string, first_dispatched_at timestamp, is_new boolean",
    "url_alias_groups": (
        "url string, spellings array<string>, n_spellings bigint, n_contents bigint, has_canonical boolean"
    ),
}
