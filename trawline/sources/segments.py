"""Streaming index storage: immutable segments, each holding the additions and deletions of one batch.

    entries/     postings sorted by term, with the `segment` and `ordinal` of their document version
    counts/      the batch's deltas to each term's statistics
    deletions/   the ordinals of the earlier versions it deleted, as 64-bit words of a per-segment bitmap
    applied/     deletions already applied by a merge, retained only so that no version is deleted twice
    totals.json  the batch's deltas to the document count and total document length

Statistics for any list of segments are sums over small tables, and a posting is live unless its deletion bit is set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.terms import is_document_entry
from trawline.plans.joins import broadcast_if_small
from trawline.plans.staging import stage_counted, write_counted, write_with_metrics
from trawline.sources.folders import Part, PartFolder

_SCHEMAS = {
    "entries": "term string, doc string, dl bigint, tf bigint, segment int, ordinal bigint",
    "counts": "term string, df bigint, total_tf bigint",
    "deletions": "segment int, word bigint, bits bigint",
    "applied": "segment int, word bigint, bits bigint",
}


class SegmentList:
    """A list of segments read as a single index. `totals` maps each segment's path to its totals."""

    def __init__(self, spark: SparkSession, totals: dict[str, dict]):
        self._spark, self.totals = spark, totals

    def total(self, name: str) -> int:
        """Sum a metric across segments: `documents`, `length`, or the row count of the named table."""
        return sum(totals.get(name, 0) for totals in self.totals.values())

    def read(self, table: str) -> DataFrame:
        if paths := [
            f"{path}/{table}"
            for path, totals in self.totals.items()
            if totals.get(table)
        ]:
            return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)
        return self._spark.createDataFrame([], _SCHEMAS[table]).limit(0)

    def statistics(self) -> DataFrame:
        """Return the `df` and `total_tf` of each term."""
        return (
            _add_up(self.read("counts"))
            if len(self.totals) > 1
            else self.read("counts")
        )

    def live(
        self, versions_df: DataFrame, deletions_table: str = "deletions"
    ) -> DataFrame:
        """Filter out rows whose (`segment`, `ordinal`) is marked as deleted in any of these segments."""
        if not self.total(deletions_table):
            return versions_df
        bitmaps_df = broadcast_if_small(
            _merge_bitmaps(self.read(deletions_table)), self.total(deletions_table)
        )
        joined_df = versions_df.withColumn("word", _bitmap_word_index()).join(
            bitmaps_df, ["segment", "word"], "left"
        )
        return joined_df.where(
            F.col("bits").isNull() | (F.col("bits").bitwiseAND(_bitmap_bit_mask()) == 0)
        ).select(*versions_df.columns)


class SegmentStore:
    """The segments stored at a location. Similar-sized segments are merged, which applies the deletions among them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = PartFolder(spark, location)
        self._files = HadoopFileSystem(spark, location)

    def listed(self, parts: list[Part] | None = None) -> SegmentList:
        """Return the segments for `parts`, or the current segments by default."""
        paths = [
            part.path for part in (self._folder.parts() if parts is None else parts)
        ]
        return SegmentList(
            self.spark,
            {path: self._files.read_json(f"{path}/totals.json") for path in paths},
        )

    def add(
        self,
        added_df: DataFrame,
        removed_df: DataFrame | None,
        label: str | None = None,
    ) -> int:
        """Commit the entries of added and removed document versions as a new segment, and return its number.

        Added entries need an `ordinal`; removed entries also need their `segment`. Deleting a version is idempotent.
        """

        def write_segment(path: str) -> int:
            entries_df = added_df.withColumn(
                "segment", F.lit(self._folder.next_number())
            ).sortWithinPartitions("term")
            totals = write_with_metrics(
                entries_df,
                f"{path}/entries",
                entries=F.expr("count(1)"),
                **_corpus_size_aggregates(),
            )
            deltas_df = _term_count_deltas(
                SegmentList(self.spark, {path: totals}).read("entries"), 1
            )
            deletions_df = None
            if removed_df is not None:
                existing = self.listed()
                deleted = stage_counted(
                    existing.live(existing.live(removed_df), "applied"),
                    **_corpus_size_aggregates(),
                )
                totals |= {
                    name: totals[name] - amount
                    for name, amount in deleted.measures.items()
                }
                deltas_df = deltas_df.union(_term_count_deltas(deleted.rows, -1))
                deletions_df = deleted.rows.where(is_document_entry()).withColumns(
                    {"word": _bitmap_word_index(), "bits": _bitmap_bit_mask()}
                )
            return self._finish(path, totals, deltas_df, deletions_df)

        segment_number = self._folder.add_part(write_segment, label).first
        self._folder.merge_parts(self._merge)
        return segment_number

    def _merge(self, parts: list[Part], path: str) -> int:
        segments = self.listed(parts)
        live_entries_df = segments.live(segments.read("entries")).sortWithinPartitions(
            "term"
        )
        totals = {name: segments.total(name) for name in ("documents", "length")}
        totals["entries"] = write_counted(live_entries_df, f"{path}/entries")
        deletions_df = segments.read("deletions")
        is_applied = F.col("segment") >= parts[0].first
        applied_df = _merge_bitmaps(
            deletions_df.where(is_applied).union(segments.read("applied"))
        )
        totals["applied"] = write_counted(applied_df, f"{path}/applied")
        return self._finish(
            path, totals, segments.read("counts"), deletions_df.where(~is_applied)
        )

    def _finish(
        self,
        path: str,
        totals: dict,
        deltas_df: DataFrame,
        deletions_df: DataFrame | None,
    ) -> int:
        num_terms = write_counted(
            _add_up(deltas_df).sortWithinPartitions("term"), f"{path}/counts"
        )
        num_bitmap_words = (
            0
            if deletions_df is None
            else write_counted(_merge_bitmaps(deletions_df), f"{path}/deletions")
        )
        self._files.write_json(
            f"{path}/totals.json",
            totals | {"counts": num_terms, "deletions": num_bitmap_words},
        )
        return totals["entries"]


def _bitmap_word_index() -> Column:
    return F.shiftright("ordinal", 6)


def _bitmap_bit_mask() -> Column:
    return F.expr("shiftleft(1L, int(ordinal % 64))")


def _merge_bitmaps(bitmaps_df: DataFrame) -> DataFrame:
    return bitmaps_df.groupBy("segment", "word").agg(F.bit_or("bits").alias("bits"))


def _corpus_size_aggregates() -> dict[str, Column]:
    total_length = F.coalesce(F.sum(F.when(is_document_entry(), F.col("dl"))), F.lit(0))
    return {"documents": F.count_if(is_document_entry()), "length": total_length}


def _term_count_deltas(entries_df: DataFrame, sign: int) -> DataFrame:
    return entries_df.where(~is_document_entry()).selectExpr(
        "term", f"{sign} AS df", f"{sign} * tf AS total_tf"
    )


def _add_up(deltas_df: DataFrame) -> DataFrame:
    sums_df = deltas_df.groupBy("term").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
    return sums_df.where("df != 0 OR total_tf != 0")
