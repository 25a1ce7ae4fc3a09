"""An index with daily versions that share a single copy of each page's postings.

Each commit publishes one or more new days:

    entries/    one `segment` per day, with the end-of-day state of its pages
    endings/    the date on which a page's entries in a segment were replaced or deleted
    versions/   the document count and total document length at the end of each day

Commits are immutable, so publishing later versions never changes an earlier one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trawline.functions.terms import is_document_entry
from trawline.plans.staging import write_counted
from trawline.sources.folders import PartFolder

_SCHEMAS = {
    "entries": "term string, doc string, tf bigint, dl bigint, write_id bigint, deleted boolean, segment date",
    "endings": "doc string, segment date, ended date, ended_length bigint",
    "versions": "version_date date, documents bigint, length bigint",
}


def is_in_version(version_date: Column) -> Column:
    """Return a predicate for the rows of `IndexVersions.entries` that are valid as of `version_date`."""
    return (F.col("segment") <= version_date) & (
        F.col("ended").isNull() | (version_date < F.col("ended"))
    )


class IndexVersions:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = PartFolder(spark, location)

    def versions(self) -> DataFrame:
        """Return each published `version_date` with its `documents` count and their total `length`."""
        return self._read("versions")

    def newest(self) -> date | None:
        return self.versions().agg(F.max("version_date")).first()[0]

    def entries(self) -> DataFrame:
        """Return the entries of all versions, each valid from `segment` until `ended` (exclusive, null if current)."""
        end_dates = self._read("endings").drop("ended_length")
        return (
            self._read("entries")
            .where("NOT deleted")
            .drop("deleted")
            .join(end_dates, ["doc", "segment"], "left")
        )

    def publish(self, segments: DataFrame) -> None:
        """Publish one version per daily segment. All must be later than `newest`. Existing postings are not read."""

        def write(path: str) -> int:
            count = write_counted(
                segments.sortWithinPartitions("term"), f"{path}/entries"
            )
            new_pages = self._read("entries", [path]).where(is_document_entry())
            current_pages = self.entries().where(
                is_document_entry() & F.col("ended").isNull()
            )
            all_pages = new_pages.unionByName(
                current_pages.drop("ended").withColumn("deleted", F.lit(False))
            )
            # Both windows stay small: each page has at most one row per day, and the totals have one row per day.
            with_end_date = all_pages.withColumn(
                "ended",
                F.lead("segment").over(Window.partitionBy("doc").orderBy("segment")),
            )
            superseded = with_end_date.where("ended IS NOT NULL AND NOT deleted")
            write_counted(
                superseded.selectExpr("doc", "segment", "ended", "dl AS ended_length"),
                f"{path}/endings",
            )

            previous_totals = self.versions().orderBy(F.desc("version_date")).limit(1)
            deltas = (
                previous_totals.withColumn("version_date", F.lit(None))
                .union(new_pages.selectExpr("segment", "int(NOT deleted)", "dl"))
                .union(
                    self._read("endings", [path]).selectExpr(
                        "ended", "-1", "-ended_length"
                    )
                )
            )
            date_window = Window.orderBy("version_date")
            running_totals = [
                F.sum(F.sum(name)).over(date_window).alias(name)
                for name in ("documents", "length")
            ]
            write_counted(
                deltas.groupBy("version_date").agg(*running_totals).dropna(),
                f"{path}/versions",
            )
            return count

        self._folder.add_part(write)

    def _read(self, table: str, commit_paths: list[str] | None = None) -> DataFrame:
        if paths := commit_paths or [part.path for part in self._folder.parts()]:
            return self._spark.read.schema(_SCHEMAS[table]).parquet(
                *[f"{path}/{table}" for path in paths]
            )
        return self._spark.createDataFrame([], _SCHEMAS[table]).limit(0)
