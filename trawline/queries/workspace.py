"""Input and output paths for a single query run."""

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trawline.plans.staging import new_folder_path
from trawline.session import configure
from trawline.sources.tables import read_table


class Workspace:
    """Resolves input tables in a data directory and output paths in a shared-storage directory unique to the run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def source(self, table: str) -> str:
        return f"{self._data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self._spark, self.source(table), table)

    def output(self, name: str) -> str:
        return f"{self._run_folder}/{name}"

    def outputs(self, *names: str) -> dict[str, str]:
        """Map each name to its output path, for passing to a job as keyword arguments."""
        return {name: self.output(name) for name in names}

    def table_name(self, table: str) -> str:
        """Return a catalog table name that is unique across runs."""
        return f"run_{uuid.uuid4().hex}.{table}"

    @cached_property
    def _run_folder(self) -> str:
        return new_folder_path(self._spark, "run")
