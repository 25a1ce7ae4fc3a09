"""The response archive, with a storage layout optimized for repeated lookups during a crawl.

    responses/   the rows in input order, each with the `address` of the small Parquet page that contains it
    addresses/   a narrow keyed table mapping URL to address

Bodies use late materialization: a batch is joined to the address table, and only the referenced pages are read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.plans import seeks
from trawline.plans.staging import CountedRows, new_staging_folder, write_counted
from trawline.sources.folders import Part, PartFolder
from trawline.sources.keyed import PAGE_WEIGHT, KeyedTable
from trawline.sources.schemas import RESPONSE_SCHEMA
from trawline.sources.tables import read_table

# For an archive small enough for a single task, a full scan is faster than point lookups.
SCANNED_BYTES = 2**27


@dataclass(frozen=True)
class Archive:
    responses: DataFrame
    addresses: KeyedTable | None = None
    pages: int = 0

    def near(self, requests: CountedRows) -> DataFrame:
        """Return a superset of the responses for a batch's `url` values, pruned by address when available."""
        if not self.addresses:
            return self.responses
        matched_addresses = self.addresses.matching(requests).join(
            requests.rows, "url", "left_semi"
        )
        return seeks.read_by_address(self.responses, self.pages, matched_addresses)


def pack(spark: SparkSession, responses: str, location: str) -> Archive:
    """Rewrite a plain response table into small Parquet pages and index their addresses, without shuffling bodies."""
    rows_per_page = seeks.rows_per_page(PAGE_WEIGHT)
    numbered_df = read_table(spark, responses, "web_responses").withColumn(
        "_row", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id() puts the partition ID in the upper bits and the row number in the lower 33 bits.
    address = seeks.address(
        F.shiftright("_row", 33), F.floor(F.col("_row") % 2**33 / rows_per_page)
    )
    paged_df = (
        seeks.with_bucket(numbered_df.select("*", address))
        .sortWithinPartitions("bucket", "address")
        .drop("_row")
    )

    def write_version(path: str) -> int:
        row_count = write_counted(
            paged_df,
            f"{path}/responses",
            "bucket",
            seeks.seek_write_options("address", rows_per_page),
        )
        _open_address_table(spark, path).append(
            _read_responses(spark, path).select("url", "address"),
            expected_rows=row_count,
        )
        return row_count

    return _opened(
        spark,
        _open_packed_folder(spark, location).add_part(write_version, replace=True),
    )


def open_archive(spark: SparkSession, location: str) -> Archive:
    """Open the archive at `location`. A large plain table is first packed into a staging folder for this run only."""
    if versions := _open_packed_folder(spark, location).parts():
        return _opened(spark, versions[-1])
    if (fs := HadoopFileSystem(spark, location)).exists(location) and fs.size(
        location
    ) < SCANNED_BYTES:
        return Archive(read_table(spark, location, "web_responses"))
    return pack(spark, location, new_staging_folder(spark))


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read all responses from a packed archive or a plain table, for jobs that scan them only once."""
    if versions := _open_packed_folder(spark, location).parts():
        return _read_responses(spark, versions[-1].path).drop("address", "bucket")
    return read_table(spark, location, "web_responses")


def _open_packed_folder(spark: SparkSession, location: str) -> PartFolder:
    return PartFolder(spark, f"{location}/packed")


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{RESPONSE_SCHEMA}, address bigint, bucket int").parquet(
        f"{path}/responses"
    )


def _open_address_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, f"{path}/addresses", "url string, address bigint", "url")


def _opened(spark: SparkSession, version: Part) -> Archive:
    num_pages = version.count // seeks.rows_per_page(PAGE_WEIGHT)
    return Archive(
        _read_responses(spark, version.path),
        _open_address_table(spark, version.path),
        num_pages,
    )
