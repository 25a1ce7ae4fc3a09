"""Persistent set of dispatched URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.plans.ordering import earliest
from trawline.plans.staging import CountedRows, stage_counted, staging_scope
from trawline.sources.folders import TableFolder
from trawline.sources.keyed import KeyedTable
from trawline.sources.queues import send, url_messages

# The columns after `dispatched_at` describe the URL's slot in its host's schedule, if it was assigned one.
SCHEMA = (
    "url string, dispatched_at timestamp, "
    "host string, slot bigint, delay_s double, not_before timestamp, host_free_at timestamp, never_due boolean"
)


def _get_busy_hosts(rows: DataFrame) -> DataFrame:
    busy_df = rows.where(F.col("host_free_at") > F.current_timestamp())
    return busy_df.groupBy("host").agg(F.max("host_free_at").alias("host_free_at"))


class SeenSet(KeyedTable):
    """The earliest dispatch record of each URL. URLs are added on dispatch, so failed fetches are not retried."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark,
            location,
            SCHEMA,
            "url",
            lambda rows: earliest(rows, ["url"], ["dispatched_at"]),
        )
        self._hosts = TableFolder(
            spark,
            f"{location}/hosts",
            "host string, host_free_at timestamp",
            _get_busy_hosts,
        )

    def busy_hosts(self) -> DataFrame:
        """Return each `host` whose schedule ends in the future, with the end time as `host_free_at`."""
        return _get_busy_hosts(self._hosts.scan())

    def merge(self, dispatches_df: DataFrame, label: str | None = None) -> CountedRows:
        """Upsert (`url`, `dispatched_at`) rows, writing only URLs that are new or have an earlier timestamp."""
        if label and (committed := self.written(label)):
            return committed
        with staging_scope(self.spark):
            first_dispatches = stage_counted(
                dispatches_df.groupBy("url").agg(
                    F.min("dispatched_at").alias("dispatched_at")
                )
            )
            existing_df = self.matching(first_dispatches).selectExpr(
                "url AS known_url", "dispatched_at AS known_at"
            )
            already_recorded = (F.col("url") == F.col("known_url")) & (
                F.col("known_at") <= F.col("dispatched_at")
            )
            return self._add(
                first_dispatches.rows.join(existing_df, already_recorded, "left_anti"),
                label,
                first_dispatches.count,
            )

    def dispatch(self, rows: DataFrame, queue: str | None, label: str) -> CountedRows:
        """Record unseen URLs, then publish them keyed by `host` if a `queue` is given.

        Messages are built from the committed rows. A replay with the same label therefore sends the same URLs if the
        first attempt failed before publishing, and sends nothing otherwise.
        """
        recorded = self._add(
            rows.withColumn("dispatched_at", F.current_timestamp()), label
        )
        if recorded.count and "host_free_at" in rows.columns:
            self._hosts.upsert(_get_busy_hosts(recorded.rows), label)
        if recorded.count and queue:
            send(
                url_messages(
                    recorded.rows,
                    F.xxhash64("url"),
                    F.col("url"),
                    F.col("dispatched_at"),
                ),
                queue,
                label,
            )
        return recorded

    def _add(
        self, rows: DataFrame, label: str | None, expected_rows: int = 0
    ) -> CountedRows:
        empty_df = self.scan([])
        aligned_df = empty_df.unionByName(rows, allowMissingColumns=True).select(
            *empty_df.columns
        )
        return self.upsert(aligned_df, label, expected_rows)
