"""Helpers for reading and publishing whole tables."""

from pyspark.sql import DataFrame, SparkSession

from trawline.plans.staging import write_counted
from trawline.sources.folders import PartFolder
from trawline.sources.schemas import TABLE_SCHEMAS

TEXT_FORMATS = {".csv": "csv", ".json": "json", ".jsonl": "json"}


def read_table(
    spark: SparkSession, location: str, name: str | None = None
) -> DataFrame:
    """Read a table using the schema declared for `name`, or its stored schema if no name is given.

    `location` can be a Parquet file or directory, a published table, or a manually maintained CSV or JSON Lines file.
    """
    reader = spark.read.schema(TABLE_SCHEMAS[name]) if name else spark.read
    for suffix, text_format in TEXT_FORMATS.items():
        if location.endswith(suffix):
            return reader.load(
                location,
                text_format,
                header=True,
                escape='"',
                enforceSchema=False,
                mode="FAILFAST",
            )
    parts = PartFolder(spark, location).parts()
    if len(parts) > 1:
        raise ValueError(
            f"{location} holds several writes that must be combined; use the reader of its store"
        )
    return reader.parquet(parts[0].path if parts else location)


def publish(rows: DataFrame, location: str, label: str | None = None) -> DataFrame:
    """Atomically overwrite the table at `location` with `rows` and return the published data.

    If `label` has already been published there, return that version without writing.
    """
    spark = rows.sparkSession
    part = PartFolder(spark, location).add_part(
        lambda path: write_counted(rows, path), label, replace=True
    )
    return spark.read.schema(rows.schema).parquet(part.path)
