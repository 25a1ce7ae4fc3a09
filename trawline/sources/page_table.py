"""The page table: the latest content and status code for each URL, keyed by the URL as it was submitted."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.functions.status import stored_code
from trawline.plans.ordering import get_latest_records
from trawline.sources.folders import TableFolder
from trawline.sources.schemas import TABLE_SCHEMAS
from trawline.sources.tables import read_table

COLUMNS = ("source_url", "content", "http_status_code")
DEFAULT_NAME = "crawl.crawled_pages"

_WRITES_SCHEMA = (
    f"{TABLE_SCHEMAS['crawled_pages']}, written_at timestamp, write_id bigint"
)


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    return get_latest_records(writes, ["source_url"], ["written_at", "write_id"])


def read_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read the pages at `location`, which may be a `PageTable` or a plain table."""
    folder = TableFolder(spark, location, _WRITES_SCHEMA, _get_latest_writes)
    return (
        folder.read().select(*COLUMNS)
        if len(folder.parts()) > 1
        else read_table(spark, location, "crawled_pages")
    )


class PageTable:
    """A last-write-wins table keyed by `source_url`. A write replaces the whole row, so a failed fetch clears the body.

    An upsert writes only its own rows, and writes are ordered by timestamp rather than arrival. SQL users can query
    the pages in the catalog as `name`, a view over the external table `<name>_writes`.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = DEFAULT_NAME):
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"expected namespace.table, got {name!r}")
        self._spark = spark
        self._name = name
        self._folder = TableFolder(spark, location, _WRITES_SCHEMA, _get_latest_writes)

    def create_if_absent(self, initial_pages: DataFrame | None = None) -> None:
        """Create the namespace and table. `initial_pages` are loaded once, and any crawl result overrides them."""
        location = _quote_sql_string(self._folder.location)
        namespace_location = _quote_sql_string(f"{self._folder.location}/_namespace")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._name.split('.')[0]} LOCATION {namespace_location}"
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name}_writes ({_WRITES_SCHEMA}, part string) "
            f"USING parquet PARTITIONED BY (part) LOCATION {location} TBLPROPERTIES (folder = {location})"
        )
        registered_location = self._spark.sql(
            f"SHOW TBLPROPERTIES {self._name}_writes ('folder')"
        ).first()["value"]
        if registered_location != self._folder.location:
            raise ValueError(
                f"the name {self._name} belongs to another page table: {registered_location}"
            )
        self._spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self._name} AS SELECT {', '.join(COLUMNS)} FROM ("
            "SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY written_at DESC, write_id DESC) AS age "
            f"FROM {self._name}_writes) WHERE age = 1"
        )
        if initial_pages is not None:
            self._folder.append(initial_pages.select(*COLUMNS), "initial")
        self._register_parts()

    def upsert(
        self,
        results: DataFrame,
        written_at: str,
        write_id: str,
        label: str | None = None,
    ) -> None:
        """Upsert crawl results, versioned by the columns named in `written_at` and `write_id`. Links are not stored."""
        version_columns = F.col(written_at).alias("written_at"), F.col(write_id).alias(
            "write_id"
        )
        writes = results.select(
            "source_url",
            "content",
            stored_code().alias("http_status_code"),
            *version_columns,
        )
        self._folder.upsert(_get_latest_writes(writes), label)
        self._register_parts()

    def read(self) -> DataFrame:
        return self._folder.read().select(*COLUMNS)

    def _register_parts(self) -> None:
        """Sync the catalog partitions with the folder's current parts. The table is external, so no files change."""
        table = f"{self._name}_writes"
        part_paths = {
            part.path.rpartition("/")[2]: part.path for part in self._folder.parts()
        }
        registered_parts = {
            row[0].removeprefix("part=")
            for row in self._spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        for part in part_paths.keys() - registered_parts:
            self._spark.sql(
                f"ALTER TABLE {table} ADD PARTITION (part='{part}') LOCATION {_quote_sql_string(part_paths[part])}"
            )
        for part in registered_parts - part_paths.keys():
            self._spark.sql(f"ALTER TABLE {table} DROP PARTITION (part='{part}')")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
