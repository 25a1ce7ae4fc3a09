"""Tests for job side effects, idempotent reruns and crash recovery."""

import json
import uuid
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import expected, naive
from tests.support.rows import assert_same_rows, at, make_df, to_tuples, write_table
from trawline import cli
from trawline.files import HadoopFileSystem
from trawline.functions.wire import decode_result_messages
from trawline.jobs import (
    crawl_loops,
    crawling,
    end_to_end,
    learning,
    ranking,
    scheduling,
    searching,
    storage,
    upkeep,
)
from trawline.jobs.indexing import index_documents
from trawline.jobs.versions import publish_versions, replay_requests
from trawline.operators.frontier import pending_urls
from trawline.operators.robots import DISALLOW_ALL, find_hosts_to_refresh
from trawline.sources import seen_set
from trawline.sources.folders import PartFolder
from trawline.sources.http import Response
from trawline.sources.index_store import open_index
from trawline.sources.queues import read_queue
from trawline.sources.tables import publish, read_table
from trawline.streaming.crawl_loop import crawl_continuously
from trawline.streaming.worker import start_worker

SOURCES = {
    "start_urls": "start_urls",
    "archive": "web_responses",
    "robots": "robots_files",
    "crawl_state": "crawl_state",
    "results": "crawl_results",
    "docs": "page_docs",
    "links": "page_links",
    "queries": "search_log",
    "search_log": "search_log",
}


@pytest.fixture
def places(awkward, tmp_path):
    """Return a function mapping job parameters to paths: edge-case tables for inputs, new directories otherwise."""

    def resolve_path(name):
        return (
            f"{awkward.folder}/{SOURCES[name]}.parquet"
            if name in SOURCES
            else str(tmp_path / name)
        )

    return lambda *names: {name: resolve_path(name) for name in names}


@contextmanager
def crash_before_committing(path_piece):
    original_touch = HadoopFileSystem.touch

    def failing_touch(fs, path):
        if path_piece in path:
            raise OSError("power cut")
        original_touch(fs, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (OSError, StreamingQueryException), match="power cut"
    ):
        patch.setattr(HadoopFileSystem, "touch", failing_touch)
        yield


def test_cli_seed_queue_enqueues_or_rejects_each_entry_once(spark, awkward, places):
    paths = places("start_urls", "queue", "rejects", "seen")
    options = [f"--{name.replace('_', '-')}={path}" for name, path in paths.items()]
    for _ in range(2):
        cli.main(["seed-queue", "--label=first", *options])
    rejected = (
        read_table(spark, paths["rejects"]).where("reason != ''").select("entry_id")
    )
    entries = read_queue(spark, paths["queue"]).select("msg_id").union(rejected)
    assert_same_rows(entries, [(entry.entry_id,) for entry in awkward.start_urls])
    assert_same_rows(
        seen_set.SeenSet(spark, paths["seen"]).scan().select("url"),
        zip(expected.seed_urls(awkward)),
    )


def test_cli_runs_streams_and_queries(spark, awkward, tmp_path):
    queue_arg = f"--queue={awkward.folder}/url_messages.parquet"
    cli.main(
        [
            "start-deduplicator",
            queue_arg,
            f"--output={tmp_path}/a",
            f"--progress={tmp_path}/b",
            "--batch-limit=1",
        ]
    )
    assert read_queue(spark, f"{tmp_path}/a").count() == len(
        {url for _, url in expected.web_url_messages(awkward)}
    )
    cli.main(
        [
            "query",
            "--name=normalize_urls",
            f"--data-dir={awkward.folder}",
            f"--output={tmp_path}/c",
        ]
    )
    assert read_table(spark, f"{tmp_path}/c").count() == len(awkward.start_urls)


def test_cli_indexes_and_searches_documents(spark, awkward, places, capsys):
    options = [f"--{name}={path}" for name, path in places("docs", "index").items()]
    cli.main(["index-documents", "--shards=3", *options])
    cli.main(["search", "--text=spark index", *options])
    hits = sorted(
        hit for hit in expected.search_top_results(awkward) if hit[0] == "spark index"
    )
    assert [line.strip() for line in capsys.readouterr().out.splitlines()[1::3]] == [
        hit[3] for hit in hits
    ]


def make_recording_client(log_dir):
    """Return a factory for a fake HTTP client that records each request as a file in `log_dir`."""

    def get(url):
        (log_dir / uuid.uuid4().hex).write_text(url)
        if "slow" in url:
            raise TimeoutError("too slow")
        return Response(200, url, "text/html", "<a href=/next>")

    log_dir.mkdir()
    return lambda: get


def test_live_fetch_sends_one_request_per_message_across_reruns(
    spark, awkward, tmp_path
):
    options = {
        "output": str(tmp_path / "responses"),
        "open_client": make_recording_client(tmp_path / "requests"),
    }
    for _ in range(2):
        responses = crawling.fetch_queue(
            spark, queue=f"{awkward.folder}/url_messages.parquet", **options
        )
    payloads = {
        m.msg_id: text
        for m in awkward.url_messages
        if (text := naive.decode_utf8(m.payload)) is not None
    }
    urls = {msg_id: naive.canonical(text) for msg_id, text in payloads.items()}
    assert sorted(
        file.read_text() for file in (tmp_path / "requests").iterdir()
    ) == sorted(filter(None, urls.values()))
    errors = [
        (n, url, "TimeoutError: too slow" if url and "slow" in url else None)
        for n, url in urls.items()
    ]
    assert_same_rows(responses.select("msg_id", "url", "error"), errors)


def test_worker_supports_live_fetching(spark, places, tmp_path):
    messages = [
        (n, 0, at(), None, url)
        for n, url in enumerate([b"HTTP://a/x", b"http://slow/", b"x"])
    ]
    queue = write_table(tmp_path / "queue.parquet", "url_messages", messages)
    paths = places("output", "quarantine", "progress") | {"queue": queue}
    start_worker(
        spark,
        **paths,
        live=True,
        open_client=make_recording_client(tmp_path / "requests"),
    ).awaitTermination()
    results = decode_result_messages(read_queue(spark, paths["output"])).select(
        "status.error", "discovered_urls"
    )
    failures = [
        "Request error: TimeoutError: too slow",
        "URL parsing error: not an absolute URL",
    ]
    assert_same_rows(
        results, [(None, ["http://a/next"]), *((error, []) for error in failures)]
    )


def test_robots_refresh_disallows_only_unavailable_uncached_hosts(spark, tmp_path):
    status_codes = {"new": 200, "old": 200, "none": 404, "down": 503, "busy": 429}
    state_rows = [
        (f"https://{host}/page", host, 0, None, at(), None) for host in status_codes
    ]
    cached = [(host, at(), "cached") for host in ("old", "none", "down", "idle")]
    refreshed = scheduling.refresh_robots(
        spark,
        crawl_state=write_table(tmp_path / "state.parquet", "crawl_state", state_rows),
        robots=write_table(tmp_path / "robots.parquet", "robots_files", cached),
        output=str(tmp_path / "refreshed"),
        open_client=lambda: lambda url: Response(
            status_codes[url.split("/")[2]], body=url
        ),
    )
    bodies = {host: f"https://{host}/robots.txt" for host in ("new", "old")}
    bodies |= {"none": None, "down": "cached", "idle": "cached", "busy": DISALLOW_ALL}
    assert_same_rows(refreshed.select("host", "body"), bodies.items())


def test_robots_url_omits_credentials_and_prefers_default_port(spark):
    # The credentials are dummy test values.
    urls = {
        "g": ["https://g/a", "https://user:pw@g/"],
        "h": ["http://h/", "https://h:8443/"],
    }
    urls |= {
        "i": ["http://i/", "https://me@i/"],
        "j": ["http://j:81/", "https://j:82/?a@b"],
        "k": ["https://other/"],
    }
    pending = make_df(
        spark,
        [(host, url) for host, group in urls.items() for url in group],
        "host string, url string",
    )
    due = find_hosts_to_refresh(
        pending, make_df(spark, [], "robots_files"), F.current_timestamp()
    ).select("robots_url")
    origins = ["https://g", "http://h", "https://i", "https://j:82"]
    assert_same_rows(due, [*((f"{origin}/robots.txt",) for origin in origins), (None,)])


def test_interrupted_recovery_requeues_each_lost_url_once(spark, awkward, places):
    params = places("crawl_state", "state", "output") | {"label": "once"}
    params |= {
        f"{name}_queue": f"{awkward.folder}/{name}_messages.parquet"
        for name in ("url", "result")
    }
    with crash_before_committing("/frontier/"):
        upkeep.recover_state(spark, **params)
    for _ in range(2):
        upkeep.recover_state(spark, **params)
    by_state = naive.build_adjacency_list(
        (state, (url,)) for url, state, *_ in expected.recover_crawl_state(awkward)
    )
    assert_same_rows(
        read_queue(spark, params["output"]).selectExpr("string(payload)"),
        by_state["lost"],
    )
    assert_same_rows(
        read_table(spark, f"{params['state']}/frontier").select("url"),
        by_state["pending"],
    )
    seen = seen_set.SeenSet(spark, f"{params['state']}/seen").scan().select("url")
    assert_same_rows(seen, by_state["lost"] | by_state["seen"])


def test_interrupted_recrawl_appends_and_publishes_each_result_once(
    spark, awkward, places
):
    params = places("results", "robots", "archive", "state", "queue") | {
        "now": "2025-04-25"
    }
    with crash_before_committing("/schedule/"):
        upkeep.recrawl_due(spark, **params)
    history = f"{params['state']}/history"
    outcomes = to_tuples(upkeep.recrawl_due(spark, **params | {"results": history}))
    assert_same_rows(outcomes, expected.recrawl_due_pages(awkward))
    fetched = [
        (url, code) for url, outcome, code, *_ in outcomes if outcome != "denied"
    ]
    appended = read_table(spark, history).exceptAll(
        read_table(spark, params["results"])
    )
    assert_same_rows(appended.select("source_url"), [(url,) for url, _ in fetched])
    published = decode_result_messages(read_queue(spark, params["queue"])).select(
        "source_url"
    )
    assert_same_rows(
        published, [(url,) for url, code in fetched if code in (None, *range(65536))]
    )
    assert read_table(spark, history).select("result_id").distinct().count() == len(
        expected.fetches(awkward) + fetched
    )


def test_purge_matches_index_rebuild_and_is_idempotent(spark, places, tmp_path):
    stores = {name: str(tmp_path / name) for name in ("docs", "links", "index")}
    for name, source in places("docs", "links").items():
        publish(read_table(spark, source), stores[name])
    original = index_documents(spark, docs=stores["docs"], index=stores["index"])
    with crash_before_committing("/docs/"):
        upkeep.purge_denied(spark, **stores, **places("robots", "removed"))
    removed = upkeep.purge_denied(spark, **stores, **places("robots", "removed"))
    files_after_purge = sorted(tmp_path.rglob("*"))
    upkeep.purge_denied(spark, **stores, **places("robots", "removed"))
    assert sorted(tmp_path.rglob("*")) == files_after_purge

    purged = open_index(spark, stores["index"])
    rebuilt = index_documents(
        spark, docs=stores["docs"], index=str(tmp_path / "rebuilt")
    )
    assert original.document_count > purged.document_count == rebuilt.document_count
    assert removed.count() == original.document_count - purged.document_count
    assert purged.average_length == pytest.approx(rebuilt.average_length)
    assert_same_rows(purged.dictionary, rebuilt.dictionary)


def test_unserializable_results_are_quarantined(spark, awkward, places):
    paths = places("results", "queue", "quarantine")
    crawling.publish_results(spark, **paths)
    quarantined = read_table(spark, paths["quarantine"]).select("result_id").distinct()
    all_ids = quarantined.union(read_queue(spark, paths["queue"]).select("msg_id"))
    assert not quarantined.isEmpty()
    assert_same_rows(
        all_ids, [(result.result_id,) for result in expected.fetches(awkward)]
    )


def test_seen_set_merge_is_idempotent(spark, awkward, places):
    paths = places("crawl_state", "seen") | {
        "queue": f"{awkward.folder}/url_messages.parquet"
    }
    scheduling.merge_seen(spark, **paths)
    replayed = scheduling.merge_seen(spark, **paths).select(
        "url", "dispatched_at", "is_new"
    )
    assert_same_rows(
        replayed,
        [(url, time, False) for url, time, _ in expected.update_seen_set(awkward)],
    )
    assert [part.count for part in PartFolder(spark, paths["seen"]).parts()][2:] == [
        0,
        0,
    ]


def test_interrupted_dispatch_neither_duplicates_nor_loses_urls(
    spark, awkward, places, monkeypatch
):
    paths = places("crawl_state", "robots", "seen", "queue", "frontier", "denied")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(seen_set, "send", None)
        scheduling.dispatch_next(spark, **paths, label="first")
    with crash_before_committing("/frontier/"):
        scheduling.dispatch_next(spark, **paths, label="first")
    sent = read_queue(spark, paths["queue"]).selectExpr(
        "string(msg_key)", "string(payload)"
    )
    assert_same_rows(sent, [row[:2] for row in expected.dispatch_round(awkward)])

    second = scheduling.dispatch_next(spark, **paths, label="second")
    url_dfs = [
        sent.select("payload"),
        second.select("url"),
        read_table(spark, paths["frontier"]).select("url"),
    ]
    first, second, frontier = (set(to_tuples(df)) for df in url_dfs)
    denied = set(to_tuples(read_table(spark, paths["denied"]).select("url")))
    assert second and not first & second and not (first | second) & frontier
    pending = pending_urls(read_table(spark, paths["crawl_state"], "crawl_state"))
    assert first | second | frontier | denied == set(to_tuples(pending.select("url")))


def test_polite_crawl_resumes_after_crash_with_more_rounds(spark, awkward, places):
    paths = places("start_urls", "archive", "robots", "state")
    with crash_before_committing("/results/000001"):
        crawl_loops.crawl_politely(spark, **paths, rounds=2, host_cap=2)
    results = crawl_loops.crawl_politely(spark, **paths, rounds=3, host_cap=2)
    actual = results.select(
        "url", "host", "round", "slot", "depth", "inlinks", "status.kind"
    )
    assert_same_rows(
        actual, expected.polite_crawl_rounds(awkward, rounds=3, host_cap=2)
    )
    frontier = read_table(spark, f"{paths['state']}/frontier")
    assert not frontier.isEmpty() and frontier.join(results, "url").isEmpty()


def test_end_to_end_pipeline_resumes_from_last_committed_step(spark, awkward, places):
    paths = places("start_urls", "archive", "queries", "state")
    for step in ("/crawl/frontier/000002", "/index/"):
        with crash_before_committing(step):
            end_to_end.crawl_and_answer(spark, **paths)
    assert_same_rows(
        end_to_end.crawl_and_answer(spark, **paths), expected.crawl_to_search(awkward)
    )
    for stage in ("pages", "links", "metadata", "index"):
        assert len(PartFolder(spark, f"{paths['state']}/{stage}").committed()) == 1


def test_continuous_crawl_resumes_both_streams_after_crash(spark, awkward, places):
    paths = places("start_urls", "archive", "robots", "state")
    with crash_before_committing("/seen/000002"):
        crawl_continuously(spark, **paths)
    assert not spark.streams.active
    fetched = crawl_continuously(spark, **paths).select("source_url")
    assert_same_rows(
        fetched, [row[:1] for row in expected.continuous_crawl_loop(awkward)]
    )


def test_vertex_table_includes_pages_without_links(spark, awkward, places):
    paths = places("results", "vertices", "edges")
    storage.write_link_graph(spark, **paths)
    assert_same_rows(
        read_table(spark, paths["vertices"]),
        [(url,) for url in expected.live_pages(awkward)],
    )


def test_in_place_ranking_changes_only_scores(spark, places, capsys):
    paths = places("docs", "links", "output")
    ranking.rank_documents(spark, **paths, steps=1)
    ranking.rank_documents(
        spark, **paths | {"docs": paths["output"]}, steps=1, warm_start=True
    )
    ranked = read_table(spark, paths["output"])
    original = read_table(spark, paths["docs"])
    assert_same_rows(ranked.drop("prior_authority"), original.drop("prior_authority"))
    two_step_ranks = ranking.rank_documents(spark, **paths, steps=2).ranks
    assert_same_rows(
        ranked.select("doc_id", "prior_authority"),
        two_step_ranks.select("id", "authority"),
    )
    cli.main(["superseded", f"--location={paths['output']}"])
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_search_jobs_read_tuned_weight(spark, places):
    paths = places("search_log", "docs", "output")
    chosen = searching.tune_weight(spark, **paths).where("chosen").first()
    assert searching.relevance_weight(spark, paths["output"]) == chosen.weight_pct / 100


def test_outcomes_after_cutoff_do_not_leak_into_failure_predictions(
    spark, awkward, tmp_path
):
    cutoff = max(result.fetched_at for result in awkward.crawl_results) - (
        at(days=7) - at()
    )

    def train_and_predict(name, get_overrides):
        rows = [
            tuple((vars(result) | get_overrides(result)).values())
            for result in awkward.crawl_results
        ]
        results = write_table(tmp_path / f"{name}.parquet", "crawl_results", rows)
        return learning.train_fetch_failure(
            spark, results=results, model=str(tmp_path / name)
        ).drop("failed")

    failure = {"status": {"kind": "FetchError", "http_code": None, "error": "x"}}
    baseline = train_and_predict("original", lambda result: {})
    assert_same_rows(
        train_and_predict("later", lambda r: failure if r.fetched_at > cutoff else {}),
        baseline,
        1e-7,
    )
    assert to_tuples(
        train_and_predict("all", lambda result: failure).select("p_fail").distinct()
    ) == [(0.5,)]
    metrics = json.loads(next(tmp_path.glob("original/*/quality.json")).read_text())
    assert metrics["held_out"] == baseline.count() and 0 < metrics["area_under_roc"] < 1


def write_modified_table(folder, table, rows, get_overrides):
    return write_table(
        folder / uuid.uuid4().hex,
        table,
        [tuple((vars(r) | get_overrides(r)).values()) for r in rows],
    )


def test_grades_after_cutoff_do_not_leak_into_relevance_predictions(
    spark, awkward, places, tmp_path
):
    cutoff = max(request.searched_at for request in awkward.search_log) - (
        at(days=7) - at()
    )

    def train_and_predict(should_invert):
        def invert_grade(request):
            return (
                {"grade": 3 - request.grade}
                if request.grade is not None and should_invert(request)
                else {}
            )

        log_path = write_modified_table(
            tmp_path, "search_log", awkward.search_log, invert_grade
        )
        scored = learning.train_relevance(
            spark, search_log=log_path, **places("docs", "model")
        )
        return dict(to_tuples(scored.select("request_id", "p_relevant")))

    baseline = train_and_predict(lambda request: False)
    assert train_and_predict(
        lambda request: request.searched_at > cutoff
    ) == pytest.approx(baseline)
    assert train_and_predict(
        lambda request: request.searched_at <= cutoff
    ) != pytest.approx(baseline)


def test_change_prediction_ignores_own_label_and_other_pages_after_cutoff(
    spark, awkward, tmp_path
):
    cutoff = max(result.fetched_at for result in awkward.crawl_results) - (
        at(days=7) - at()
    )
    fetches = [
        r
        for r in expected.fetches(awkward)
        if expected.succeeded(r) and r.content is not None
    ]
    history = max(
        naive.group_by(fetches, lambda result: result.source_url).values(), key=len
    )
    prior_ids = {result.result_id for result in history[:-1]}

    def train_and_predict(get_overrides):
        results = write_modified_table(
            tmp_path, "crawl_results", awkward.crawl_results, get_overrides
        )
        scored = learning.train_page_change(
            spark, results=results, model=str(tmp_path / "model")
        ).collect()
        return {
            row.result_id: row.p_changed
            for row in scored
            if row.result_id in {*prior_ids, history[-1].result_id}
        }

    def override_holdout_content(content):
        holdout_ids = {
            result.result_id for result in fetches if result.fetched_at > cutoff
        } - prior_ids
        return lambda result: (
            {"content": content} if result.result_id in holdout_ids else {}
        )

    baseline = train_and_predict(lambda result: {})
    assert history[-1].result_id in baseline
    for content in (history[-2].content, "something new"):
        assert train_and_predict(override_holdout_content(content)) == pytest.approx(
            baseline
        )


def test_daily_index_versions_are_append_only(spark, awkward, places, tmp_path):
    paths = places("results", "index")
    log_path = f"{awkward.folder}/search_log.parquet"
    days = sorted({result.fetched_at.date() for result in awkward.crawl_results})
    initial = to_tuples(
        publish_versions(
            spark, **paths, through=days[len(days) // 2].isoformat()
        ).versions()
    )
    with crash_before_committing("/index/"):
        publish_versions(spark, **paths)
    for _ in range(2):
        replayed = replay_requests(
            spark, **paths, requests=log_path, output=str(tmp_path / "answers")
        )
    assert not replayed.isEmpty()
    assert_same_rows(replayed, expected.replay_index_versions(awkward))
    rebuilt = to_tuples(
        publish_versions(
            spark, results=paths["results"], index=str(tmp_path / "whole")
        ).versions()
    )
    assert_same_rows(publish_versions(spark, **paths).versions(), rebuilt)
    assert (
        set() < set(initial) < set(rebuilt)
        and len(PartFolder(spark, paths["index"]).parts()) == 2
    )
