import io
import urllib.request
import urllib.response
from email import message_from_string

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.naive import sha256
from tests.support.rows import assert_same_rows, at, make_df, to_tuples
from trawline.files import HadoopFileSystem
from trawline.operators.indexing import build_text_entries
from trawline.plans.ordering import get_latest_records
from trawline.sources import folders
from trawline.sources.content_store import ContentStore
from trawline.sources.folders import PartFolder, TableFolder
from trawline.sources.http import Response, standard_client
from trawline.sources.index_store import open_index, publish_index
from trawline.sources.page_table import PageTable, read_pages
from trawline.sources.tables import publish, read_table

SUCCESS = ("Success", None, None)


def results(spark, *rows):
    """Build a crawl results DataFrame from (id, URL, time offset in seconds, status, content) tuples."""
    full_rows = [
        (result_id, url, "h", at(offset_s), status, None, body, [])
        for result_id, url, offset_s, status, body in rows
    ]
    return make_df(spark, full_rows, "crawl_results")


def inject_failure(df, column):
    return df.withColumn(
        column,
        F.when(F.col(column).isNull(), F.col(column)).otherwise(F.raise_error("crash")),
    )


def test_publish_replaces_table_atomically(spark, tmp_path):
    location = str(tmp_path / "a table")
    first_version_df = publish(spark.range(3), location)
    with pytest.raises(PySparkException):
        publish(inject_failure(spark.range(9), "id"), location)
    assert read_table(spark, location).count() == 3
    publish(spark.range(0), location)
    assert (read_table(spark, location).count(), first_version_df.count()) == (0, 3)


def test_compaction_preserves_rows_and_write_labels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "MERGE_FANOUT", 2)
    table = TableFolder(
        spark,
        str(tmp_path),
        "key int, n int",
        lambda df: get_latest_records(df, ["key"], ["n"]),
    )
    for n in range(7):
        table.upsert(make_df(spark, [(n % 3, n)], table.schema), f"write-{n}")
    replayed_write = table.upsert(make_df(spark, [(0, 99)], table.schema), "write-0")
    assert to_tuples(replayed_write.rows) == [(0, 0)]
    assert [part.writes for part in table.parts()] == [4, 2, 1]
    assert len(table.superseded()) == 8
    assert_same_rows(table.read(), [(0, 6), (1, 4), (2, 5)])
    with pytest.raises(ValueError, match="several writes"):
        read_table(spark, str(tmp_path))
    with pytest.raises(ValueError, match="must start"):
        table.append(spark.range(1), "../elsewhere")


def test_current_parts_lookup_does_not_list_full_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "WRITES_PER_CHAPTER", 8)
    writer = PartFolder(spark, str(tmp_path))
    idle_reader = PartFolder(spark, str(tmp_path))
    assert idle_reader.parts() == []
    for n in range(203):
        writer.add_part(lambda path: 1, f"write-{n}")
        writer.merge_parts(lambda parts, path: sum(part.count for part in parts))
    assert [part.count for part in idle_reader.parts()] == [64, 64, 64, 8, 1, 1, 1]

    listed_paths = []
    original_find = HadoopFileSystem.find
    monkeypatch.setattr(
        HadoopFileSystem,
        "find",
        lambda *args: listed_paths.extend(paths := original_find(*args)) or paths,
    )
    assert (
        writer.add_part(None, "write-3").first == 3
        and writer.add_part(lambda path: 1, "next").first == 203
    )
    assert len(listed_paths) < 10
    assert (
        PartFolder(spark, str(tmp_path)).next_number() == 204 and len(listed_paths) < 90
    )


def test_reads_start_urls_from_csv(spark, tmp_path):
    (tmp_path / "seeds.csv").write_text('entry_id,url\n1,"http://a.example/x,y"\n')
    assert to_tuples(read_table(spark, str(tmp_path / "seeds.csv"), "start_urls")) == [
        (1, "http://a.example/x,y")
    ]


def test_index_reopens_intact_after_failed_publish(spark, tmp_path, at_scale):
    docs_df = make_df(
        spark,
        [(1, "a b a"), (2, None), *((n, "b") for n in range(3, 21))],
        "id bigint, text string",
    )
    publish_index(build_text_entries(docs_df, "id", "text"), str(tmp_path), shards=6)
    with pytest.raises(PySparkException):
        publish_index(
            build_text_entries(
                inject_failure(docs_df.repartition(2), "text"), "id", "text"
            ),
            str(tmp_path),
        )
    index = open_index(spark, str(tmp_path))
    assert (index.document_count, index.postings.count(), index.average_length) == (
        20,
        20,
        21 / 20,
    )
    assert_same_rows(index.lengths.where("doc < 3"), [(1, 3), (2, 0)])
    doc_shards_df = (
        index.postings.where("term = 'b'")
        .select("doc", F.input_file_name().alias("shard"))
        .distinct()
    )
    assert (
        doc_shards_df.count(),
        doc_shards_df.select("shard").distinct().count(),
    ) == (19, 3)


def test_page_table_upsert_is_last_write_wins_and_visible_in_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MERGE_FANOUT", 2)
    batches = [
        [(2, "a", 5, ("HttpError", 404, None), None), (1, "a", 5, SUCCESS, "tied")],
        [(3, "a", 1, SUCCESS, "late"), (4, "A", 1, SUCCESS, "")],
        [(3, "a", 1, SUCCESS, "late")],
    ]
    for batch in batches:
        table = PageTable(spark, str(tmp_path / "pages"), "catalog_test.pages")
        table.create_if_absent(
            make_df(spark, [("a", "old", 200), ("b", "old", 200)], "crawled_pages")
        )
        table.upsert(results(spark, *batch), "fetched_at", "result_id")
    for pages_df in (
        table.read(),
        read_pages(spark, str(tmp_path / "pages")),
        spark.table("catalog_test.pages"),
    ):
        assert_same_rows(
            pages_df, [("a", None, 404), ("A", "", 200), ("b", "old", 200)]
        )
    with pytest.raises(ValueError, match="another page table"):
        PageTable(
            spark, str(tmp_path / "elsewhere"), "catalog_test.pages"
        ).create_if_absent()


def test_content_store_writes_only_newer_bodies(spark, tmp_path):
    store = ContentStore(spark, str(tmp_path / "the store"))
    first_batch_df = results(
        spark, (1, "a", 1, SUCCESS, "één"), (2, "b", 1, SUCCESS, "")
    )
    assert (store.put(first_batch_df), store.put(first_batch_df)) == (2, 0)
    assert (
        store.put(
            results(spark, (3, "a", 0, SUCCESS, "older"), (4, "b", 2, SUCCESS, "newer"))
        )
        == 1
    )
    pointers = store.pointers().collect()
    bodies = {
        row.source_url: store.get(row.location, row.content_key) for row in pointers
    }
    assert bodies == {"a": "één".encode(), "b": b"newer"}
    assert store.get(pointers[0].location, sha256("c")) is None


class FakeServer(urllib.request.BaseHandler):
    """A urllib handler that returns synthetic responses without making network requests."""

    handler_order = 1
    ANSWERS = {
        "/moved": (301, "Location: /latin", b""),
        "/latin": (200, "Content-Type: text/html; charset=latin-1", b"\xe9"),
        "/odd": (200, "Content-Type: text/html; charset=nonsense", "é".encode()),
        "/gone": (410, "Content-Type: text/plain", b"unread"),
        "/local": (302, "Location: ftp://h/file", b""),
    }

    def http_open(self, request):
        assert request.get_header("User-agent") == "tarnbot"
        status_code, header, body = self.ANSWERS[request.selector]
        response = urllib.response.addinfourl(
            io.BytesIO(body), message_from_string(header), request.full_url, status_code
        )
        response.msg = "canned"
        return response


def test_standard_client_handles_redirects_charsets_and_errors():
    fetch = standard_client(handlers=(FakeServer(),))
    assert fetch("http://h/moved") == Response(
        200, "http://h/latin", "text/html; charset=latin-1", "é"
    )
    assert fetch("http://h/odd").body == "é"
    oversized_response = standard_client(handlers=(FakeServer(),), max_body_bytes=1)(
        "http://h/odd"
    )
    assert oversized_response.body is None and "exceeds" in oversized_response.error
    assert fetch("http://h/gone") == Response(410, "http://h/gone", "text/plain")
    for url in (f"file://{__file__}", "http://h/local"):
        with pytest.raises(OSError, match="unknown url type"):
            fetch(url)
