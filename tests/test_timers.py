"""Tests that a replay partitions retry timer state by queue size, while URLs use the session's shuffle partitions."""

import json

import pytest

from tests.support.rows import assert_same_rows, at, write_table
from trawline.session import get_shuffle_partitions
from trawline.sources.queues import read_queue
from trawline.streaming import replay
from trawline.streaming.permissions import RobotsFilter
from trawline.streaming.runtime import read_quarantine


def result(*links):
    return json.dumps(
        {"source_url": "http://from/", "status": "Success", "discovered_urls": links}
    ).encode()


def test_small_queue_with_malformed_messages_uses_one_timer_partition(
    spark, tmp_path, monkeypatch
):
    # Synthetic messages; the last three are intentionally malformed.
    links_payload = result(
        "http://back/yes", "http://back/no", "http://down/", "", "mailto:x"
    )
    payloads = [
        links_payload,
        links_payload,
        result(),
        None,
        b"{",
        result("http://rejected/", None),
    ]
    tables = {
        "queue": (
            "result_messages",
            [(max(n, 1), 0, at(), None, payload) for n, payload in enumerate(payloads)],
        ),
        "robots_archive": ("robots_responses", []),
        "recovered_robots": (
            "robots_files",
            [("back", at(), "User-agent: *\nDisallow: /no")],
        ),
    }
    paths = {
        name: write_table(tmp_path / f"{name}.parquet", *table)
        for name, table in tables.items()
    }
    paths |= {name: str(tmp_path / name) for name in ("state", "output", "progress")}
    shuffle_partition_counts = set()
    original_keep_allowed = RobotsFilter.keep_allowed

    def spy_keep_allowed(robots_filter, urls_df, label):
        shuffle_partition_counts.add(get_shuffle_partitions(urls_df.sparkSession))
        return original_keep_allowed(robots_filter, urls_df, label)

    monkeypatch.setattr(RobotsFilter, "keep_allowed", spy_keep_allowed)
    url_states_df = replay.replay_coordinator(
        spark, **paths, clock=at().isoformat(), max_requests=2, archived_requests=1
    )
    expected_states = [
        ("http://back/yes", "dispatched"),
        ("http://back/no", "denied"),
        ("http://down/", "held"),
    ]
    assert_same_rows(
        url_states_df.drop("robots_url"), [(*state, 2, 60) for state in expected_states]
    )
    assert_same_rows(
        read_queue(spark, paths["output"]).select("payload"), [(b"http://back/yes",)]
    )
    assert_same_rows(
        read_quarantine(spark, f"{paths['state']}/quarantine").select("msg_id"),
        [(3,), (4,), (5,)],
    )
    assert shuffle_partition_counts == {get_shuffle_partitions(spark)}
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 1


@pytest.mark.parametrize(
    ("size", "partitions"), [(0, 1), (100, 1), (250, 3), (10_000, 8)]
)
def test_timer_partitions_scale_with_queue_size_up_to_session_shuffle_partitions(
    spark, tmp_path, monkeypatch, size, partitions
):
    monkeypatch.setattr(replay, "QUEUE_BYTES_PER_TIMER_PARTITION", 100)
    (tmp_path / "messages").write_bytes(bytes(size))
    assert replay._estimate_timer_partitions(spark, str(tmp_path)) == partitions


def test_unknown_queue_size_falls_back_to_session_shuffle_partitions(spark, tmp_path):
    assert (
        replay._estimate_timer_partitions(spark, "kafka://broker:9092/crawl-results")
        is None
    )
    assert replay._estimate_timer_partitions(spark, str(tmp_path / "absent")) is None
