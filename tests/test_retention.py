import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.rows import assert_same_rows, at, make_df, to_tuples, write_table
from trawline.files import HadoopFileSystem
from trawline.jobs.storage import sweep_content
from trawline.operators.retention import with_unused_since
from trawline.sources.content_store import ContentStore
from trawline.sources.folders import PartFolder
from trawline.sources.tables import publish, read_table

SUCCESS = ("Success", None, None)
GONE = ("HttpError", 410, None)
FETCH_SCHEMA = "source_url string, fetched_at timestamp, result_id bigint"
A, B, C = (f"https://{name}.example/" for name in "abc")

# Three batches of (URL, day, body). Sweeps run on day 20, so the grace period starts on day 13.
WRITE_BATCHES = [
    [(A, 1, "first"), (B, 1, "één"), (C, 1, ""), ("no URL", 1, "kept")],
    [(A, 13, "second"), ("HTTPS://B.example#top", 2, None)],
    [(A, 14, "third"), (C, 19, None)],
]
EXPECTED_POINTER_BODIES = {A: b"third", C: b"", "no URL": b"kept"}


@pytest.fixture
def places(spark, tmp_path):
    paths = {
        name: str(tmp_path / f"the {name}") for name in ("store", "pointers", "report")
    }
    store, history = ContentStore(spark, paths["store"]), []
    for batch in WRITE_BATCHES:
        rows = [
            (
                len(history) + n,
                url,
                None,
                at(days=day),
                GONE if body is None else SUCCESS,
                None,
                body,
                [],
            )
            for n, (url, day, body) in enumerate(batch)
        ]
        store.put(make_df(spark, rows, "crawl_results"))
        history += rows
    publish(store.pointers(), paths["pointers"])
    results_path = write_table(
        tmp_path / "results.parquet", "crawl_results", history * 2
    )
    return paths | {"results": results_path, "now": at(days=20).isoformat()}


def read_pointer_bodies(spark, paths):
    """Return the body each published pointer references, keyed by URL.

    Asserts that no pointer references a superseded part, which a retention policy could expire.
    """
    store = ContentStore(spark, paths["store"])
    pointers = read_table(spark, paths["pointers"]).collect()
    superseded_parts = [
        path.rpartition("/")[2]
        for path in PartFolder(spark, paths["store"]).superseded()
    ]
    assert not any(
        part in row.location for part in superseded_parts for row in pointers
    )
    return {
        row.source_url: store.get(row.location, row.content_key) for row in pointers
    }


def test_sweep_retains_live_and_grace_period_bodies_and_is_idempotent(spark, places):
    folders = [PartFolder(spark, places[name]) for name in ("store", "pointers")]
    old_parts = [part.path for part in folders[0].parts()]
    report, *deletion_counts = sweep_content(spark, **places)
    assert deletion_counts == [2, len("firstéén".encode())]
    expected_states = [
        (A, "deleted"),
        (A, "retained"),
        (A, "live"),
        (B, "deleted"),
        (C, "retained"),
        ("no URL", "live"),
    ]
    assert_same_rows(report.select("source_url", "state"), expected_states)
    assert read_pointer_bodies(spark, places) == EXPECTED_POINTER_BODIES
    assert folders[0].superseded() == old_parts

    store = ContentStore(spark, places["store"])
    stored_bodies = [
        store.get(*address)
        for address in to_tuples(store.bodies().select("location", "content_key"))
    ]
    assert Counter(stored_bodies) == Counter(
        [*EXPECTED_POINTER_BODIES.values(), b"second"]
    )

    parts_after_sweep = [folder.parts() for folder in folders]
    assert sweep_content(spark, **places)[1:] == (0, 0)
    assert [folder.parts() for folder in folders] == parts_after_sweep


def test_pointers_stay_valid_when_either_sweep_commit_fails(spark, places, monkeypatch):
    original_touch = HadoopFileSystem.touch
    for failing_dir, expected_bodies in [
        ("the pointers", EXPECTED_POINTER_BODIES | {B: "één".encode()}),
        ("the store", EXPECTED_POINTER_BODIES),
    ]:

        def failing_touch(fs, path, failing_dir=failing_dir):
            if failing_dir in path:
                raise OSError("crash")
            original_touch(fs, path)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="crash"):
            patch.setattr(HadoopFileSystem, "touch", failing_touch)
            sweep_content(spark, **places)
        assert read_pointer_bodies(spark, places) == expected_bodies
    assert sweep_content(spark, **places).deleted_bodies == 2
    assert read_pointer_bodies(spark, places) == EXPECTED_POINTER_BODIES


def test_sweep_can_delete_all_bodies(spark, places, tmp_path):
    gone_rows = [
        (100 + n, url, None, at(days=20), GONE, None, None, [])
        for n, url in enumerate([B, *EXPECTED_POINTER_BODIES])
    ]
    places["results"] = write_table(
        tmp_path / "gone.parquet", "crawl_results", gone_rows
    )
    assert sweep_content(spark, **places, grace_s=0).deleted_bodies == 6
    assert read_pointer_bodies(spark, places) == {}
    assert ContentStore(spark, places["store"]).bodies().count() == 0


def test_finds_next_fetch_of_skewed_url_across_slices(spark, at_scale):
    rng = random.Random(1)
    history = [
        (rng.choice([A, f"{A}#x"]), at(rng.randrange(500)), n) for n in range(2000)
    ]
    history.sort(key=lambda fetch: fetch[1:])
    next_fetch_times = [*(time for _, time, _ in history[1:]), None]
    results_df = make_df(spark, history, FETCH_SCHEMA)
    actual_df = with_unused_since(
        results_df.where(F.col("source_url") == A), results_df.union(results_df)
    )
    assert_same_rows(
        actual_df,
        [
            (*fetch, time)
            for fetch, time in zip(history, next_fetch_times)
            if fetch[0] == A
        ],
    )
