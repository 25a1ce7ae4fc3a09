"""The content store: raw page bodies as bytes, keyed by the SHA-256 of their URL."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawline.functions.status import is_success_with_body
from trawline.plans.joins import prefilter
from trawline.plans.ordering import get_latest_records
from trawline.plans.staging import CountedRows, stage, write_counted
from trawline.sources.folders import TableFolder

SCHEMA = "content_key string, source_url string, result_id bigint, fetched_at timestamp, content_type string, content binary"
_VERSION_COLUMNS = ("fetched_at", "result_id")


def _get_latest_bodies(results: DataFrame) -> DataFrame:
    key = F.sha2("source_url", 256).alias("content_key")
    columns = (
        "source_url",
        "result_id",
        "fetched_at",
        "content_type",
        F.col("content").cast("binary"),
    )
    return get_latest_records(
        results.where(is_success_with_body()).select(key, *columns),
        ["content_key"],
        _VERSION_COLUMNS,
    )


def _with_file_location(df: DataFrame, has_files: bool) -> DataFrame:
    return df.withColumn(
        "location",
        F.col("_metadata.file_path") if has_files else F.lit(None).cast("string"),
    )


def _get_latest_pointers(bodies: DataFrame) -> DataFrame:
    return get_latest_records(bodies.drop("content"), ["content_key"], _VERSION_COLUMNS)


class ContentStore:
    """Page bodies stored in key-sorted Parquet files, because billions of small objects are unmanageable.

    A body's `location` is the path of its file. Files are immutable, so a location stays valid. A refetched page is
    written to a new location and its pointer is updated.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = TableFolder(spark, location, SCHEMA)

    def put(self, results: DataFrame) -> int:
        """Store each URL's latest body unless the same or a newer version exists. Return the number of new bodies."""
        existing_versions = self.pointers().select(
            "content_key", F.struct(*_VERSION_COLUMNS).alias("held")
        )
        new_bodies = (
            _get_latest_bodies(results)
            .join(existing_versions, "content_key", "left")
            .where(
                F.col("held").isNull() | (F.struct(*_VERSION_COLUMNS) > F.col("held"))
            )
        )
        return self._folder.append(
            new_bodies.drop("held").sortWithinPartitions("content_key")
        ).count

    def offload(self, results: DataFrame, label: str) -> DataFrame:
        """Store the bodies from a persisted batch of worker results, and return the results with pointers instead."""
        versions = results.withColumns(
            {"result_id": F.col("msg_id"), "fetched_at": F.current_timestamp()}
        )
        stored = self._folder.append(
            _get_latest_bodies(versions).sortWithinPartitions("content_key"), label
        )
        locations = _with_file_location(stored.rows, stored.count > 0).select(
            "source_url", "content_key", "location"
        )
        joined = results.join(locations, "source_url", "left")
        # On replay, a live fetch may succeed where the stored attempt failed. Its body then stays inline.
        has_pointer = is_success_with_body() & F.col("location").isNotNull()
        pointer_columns = {
            name: F.when(has_pointer, F.col(name))
            for name in ("content_type", "content_key", "location")
        }
        return joined.withColumns(
            pointer_columns | {"content": F.when(~has_pointer, F.col("content"))}
        )

    def load(self, results: CountedRows) -> DataFrame:
        """Restore `content` for a batch of results that point to this store, reading only the referenced files.

        Only file paths are collected to the driver, as in any scan. Pointers outside this store are ignored.
        """
        location_rows = results.rows.select("location").dropna().distinct().collect()
        paths = [
            path
            for (location,) in location_rows
            if self._folder.holds(path := unquote(location))
        ]
        stored = (
            self._spark.read.schema(SCHEMA).parquet(*paths)
            if paths
            else self._folder.scan([])
        )
        bodies = _with_file_location(stored, bool(paths)).selectExpr(
            "location", "content_key", "string(content) AS _body"
        )
        joined = results.rows.join(
            prefilter(bodies, results, "content_key"),
            ["location", "content_key"],
            "left",
        )
        return joined.withColumn("content", F.coalesce("_body", "content")).drop(
            "_body"
        )

    def keep_only(
        self, retained: DataFrame, update_pointers: Callable[[DataFrame], object]
    ) -> None:
        """Compact the store by copying the `retained` rows of `bodies` to new files that supersede all others.

        `retained` does not need a `content` column. `update_pointers` is called with the new pointers after the new
        files are complete and before the old ones are superseded. If a run fails at any point, published pointers
        therefore still reference files that exist and that no retention policy will expire.
        """
        # (location, content_key) must be unique, so each version of a key (at most one per write) goes to its own file.
        version_rank = F.row_number().over(
            Window.partitionBy("content_key").orderBy(*map(F.desc, _VERSION_COLUMNS))
        )
        ranked_pointers = stage(
            retained.select("location", "content_key", version_rank.alias("age"))
        )
        retained_bodies = (
            self.bodies()
            .join(ranked_pointers, ["location", "content_key"])
            .drop("location")
        )

        def write(path: str) -> int:
            count = write_counted(
                retained_bodies.sortWithinPartitions("age", "content_key"),
                path,
                partition_by="age",
            )
            written = self._spark.read.schema(SCHEMA).parquet(
                path, recursiveFileLookup=True
            )
            update_pointers(
                _get_latest_pointers(_with_file_location(written, count > 0))
            )
            return count

        self._folder.add_part(write, replace=True)

    def pointers(self) -> DataFrame:
        """Return the latest fetch metadata for each key, with a `location` instead of the body."""
        return _get_latest_pointers(self.bodies())

    def bodies(self) -> DataFrame:
        """Return every stored body with its `location`. Join to pointers on `location` and `content_key`."""
        return _with_file_location(
            self._folder.scan(), any(part.count for part in self._folder.parts())
        )

    def get(self, location: str, content_key: str) -> bytes | None:
        """Look up a single body, reading only the row groups of its file that may contain the key."""
        matches = (
            self._spark.read.schema(SCHEMA)
            .parquet(unquote(location))
            .where(F.col("content_key") == content_key)
        )
        row = matches.select("content").first()
        return bytes(row[0]) if row else None
