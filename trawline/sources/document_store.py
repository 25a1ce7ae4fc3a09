"""Document store for a running crawl: per-page data from the indexer and authority scores from ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.urls import url_host
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import CountedRows
from trawline.sources.folders import TableFolder
from trawline.sources.keyed import PAGE_WEIGHT, KeyedTable
from trawline.sources.tables import read_table

_VERSIONS_SCHEMA = (
    "doc string, written_at timestamp, write_id bigint, deleted boolean, segment int, ordinal bigint, "
    "title string, content_bytes bigint, content_sha256 string, n_links int, dl bigint, body_text string"
)


def last_versions(rows: DataFrame) -> DataFrame:
    """Return each document's latest version. A purge reuses the version it deletes, so tombstones win ties."""
    return get_latest_records(rows, ["doc"], ["written_at", "write_id", "deleted"])


class DocumentStore:
    """One record per canonical URL, split into two column groups so that each has a single writer.

    The indexer upserts `versions`, marking failed fetches as `deleted`. Each ranking run replaces `scores`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.versions = KeyedTable(
            spark,
            f"{location}/versions",
            _VERSIONS_SCHEMA,
            "doc",
            last_versions,
            PAGE_WEIGHT,
        )
        scores_schema = (
            "url string, in_links bigint, out_links bigint, authority double"
        )
        self.scores = TableFolder(spark, f"{location}/scores", scores_schema)

    def documents(self) -> DataFrame:
        """Return the pages whose latest fetch succeeded."""
        live = (
            self.versions.read()
            .where("NOT deleted")
            .drop("deleted", "write_id", "segment", "ordinal")
        )
        renamed = live.withColumnsRenamed({"doc": "url", "written_at": "fetched_at"})
        return renamed.withColumn("host", url_host(F.col("url")))

    def read(self) -> DataFrame:
        """Return `documents` joined with their scores, which are null for pages added since the last ranking run."""
        return self.documents().join(self.scores.read(), "url", "left")

    def versions_of(self, urls: CountedRows) -> DataFrame:
        """Return the latest version for each of the given distinct `url` values."""
        docs = CountedRows(urls.rows.selectExpr("url AS doc"), urls.count)
        return last_versions(self.versions.matching(docs)).join(
            docs.rows, "doc", "left_semi"
        )

    def remove(self, versions: DataFrame) -> None:
        """Delete the given versions and their scores, leaving tombstones so that replayed messages are ignored."""
        if self.scores.parts():
            remaining_scores = self.scores.read().join(
                versions, F.col("url") == F.col("doc"), "left_anti"
            )
            self.scores.append(remaining_scores, replace=True)
        tombstones = versions.selectExpr(
            "doc", "written_at", "write_id", "true AS deleted"
        )
        self.versions.upsert(
            self.versions.scan([]).unionByName(tombstones, allowMissingColumns=True)
        )


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents for search from a `page_docs` table, or from a `DocumentStore` with the URL as `doc_id`."""
    store = DocumentStore(spark, location)
    if not store.versions.exists():
        return read_table(spark, location, "page_docs")
    return store.read().selectExpr(
        "url AS doc_id", "url", "title", "body_text", "authority AS prior_authority"
    )
