"""Storage layout of an inverted index.

    postings/     all entries, partitioned by term and ordered by impact (see `postings`)
    dictionary/   per-term statistics, as a keyed table
    index.json    corpus size and postings parameters

A streaming index consists only of a `segments.json` manifest, which lists immutable segments (see `segments`).
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trawline.files import HadoopFileSystem
from trawline.functions.relevance import ScoringParams
from trawline.functions.terms import is_document_entry
from trawline.plans.joins import push_down_keys
from trawline.plans.sizing import session_for_rows
from trawline.plans.staging import (
    CountedRows,
    StagedTable,
    stage_in_chunks,
    staging_scope,
)
from trawline.sources.folders import PartFolder
from trawline.sources.keyed import KeyedTable
from trawline.sources.postings import RankedPostings, max_postings_per_task
from trawline.sources.segments import SegmentList, SegmentStore


@dataclass(frozen=True)
class Index:
    """An open index. Document length is denormalized into the postings to avoid a join on every search."""

    entries: DataFrame
    statistics: DataFrame
    weighting: ScoringParams

    @property
    def document_count(self) -> int:
        return self.weighting.document_count

    @property
    def average_length(self) -> float:
        return self.weighting.average_length

    @property
    def postings(self) -> DataFrame:
        return self.entries.where(~is_document_entry())

    @property
    def lengths(self) -> DataFrame:
        return self.entries.where(is_document_entry()).select("doc", "dl")

    @property
    def dictionary(self) -> DataFrame:
        return self.statistics.where(~is_document_entry()).withColumn(
            "idf", self.weighting.idf()
        )

    def statistics_of(self, terms: CountedRows) -> DataFrame:
        """Return statistics for the given distinct terms. The filter is pushed down unless there are too many terms."""
        return push_down_keys(self.statistics, terms, "term")

    def postings_of(self, terms: CountedRows) -> DataFrame:
        """Return postings for the given distinct terms, filtered as in `statistics_of`. `terms` must include `df`."""
        return push_down_keys(self.entries, terms, "term")


@dataclass(frozen=True)
class PublishedIndex(Index):
    """An index with a search-optimized layout, so that a term lookup reads only that term's Parquet pages."""

    ranked: RankedPostings
    terms: KeyedTable

    def statistics_of(self, terms: CountedRows) -> DataFrame:
        return self.terms.matching(terms)

    def postings_of(self, terms: CountedRows) -> DataFrame:
        return self.ranked.of(terms)

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy of the index whose postings are read and joined with the given session's configuration."""
        ranked = self.ranked.in_session(spark)
        return replace(self, entries=ranked.unranked(), ranked=ranked)


def stage_index(entries: DataFrame) -> Index:
    """Stage a temporary index for a single job, where a search-optimized layout is not worth the cost."""
    staged, scoring_params = _stage_with_weighting(entries)
    return Index(staged.rows, _compute_term_statistics(staged.rows), scoring_params)


def publish_index(
    entries: DataFrame,
    location: str,
    label: str | None = None,
    shards: int | None = None,
) -> PublishedIndex:
    """Atomically replace the index at `location` and open the new one. Searches see the old index until the commit.

    `shards` is the number of term buckets, at least two. By default it is derived from the index size.
    """
    spark = entries.sparkSession

    def write(folder: str) -> int:
        staged, scoring_params = _stage_with_weighting(entries)
        session = session_for_rows(spark, term_count := staged.measures["terms"])
        dictionary = _terms(session, folder).append(
            _compute_term_statistics(staged.in_session(session).rows),
            expected_rows=term_count,
        )
        ranked = RankedPostings.write(
            staged, dictionary.rows, scoring_params, f"{folder}/postings", shards
        )
        HadoopFileSystem(spark, folder).write_json(
            f"{folder}/index.json", ranked.describe()
        )
        return scoring_params.document_count

    with staging_scope(spark):
        return _read_published(
            spark, PartFolder(spark, location).add_part(write, label, replace=True).path
        )


def publish_segments(segments: SegmentStore, location: str) -> Index:
    """Publish the current segments as the index at `location` and open it. No segment is read or rewritten."""
    spark = segments.spark
    fs = HadoopFileSystem(segments.spark, location)
    index_folder = PartFolder(segments.spark, location)
    manifest_paths = [
        path
        for part in index_folder.parts()
        if fs.exists(path := f"{part.path}/segments.json")
    ]
    manifest = segments.listed().totals

    def write_manifest(path: str) -> int:
        fs.write_json(f"{path}/segments.json", manifest)
        return len(manifest)

    if not manifest_paths or manifest != fs.read_json(manifest_paths[0]):
        index_folder.add_part(write_manifest, replace=True)
    return open_index(spark, location)


def open_index(spark: SparkSession, location: str) -> Index:
    """Open the latest index published at `location`."""
    folder = PartFolder(spark, location).current().path
    fs = HadoopFileSystem(spark, location)
    if not fs.exists(f"{folder}/segments.json"):
        return _read_published(spark, folder)
    segments = SegmentList(spark, fs.read_json(f"{folder}/segments.json"))
    entries = segments.live(segments.read("entries"))
    document_count = segments.total("documents")
    scoring_params = ScoringParams(
        document_count, segments.total("length") / max(document_count, 1)
    )
    return Index(
        entries.drop("segment", "ordinal"), segments.statistics(), scoring_params
    )


def _read_published(spark: SparkSession, folder: str) -> PublishedIndex:
    ranked = RankedPostings.open(
        spark,
        f"{folder}/postings",
        HadoopFileSystem(spark, folder).read_json(f"{folder}/index.json"),
    )
    terms = _terms(spark, folder)
    return PublishedIndex(
        ranked.unranked(), terms.scan(), ranked.weighting, ranked, terms
    )


def _terms(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{folder}/dictionary",
        "term string, df bigint, total_tf bigint, max_tf bigint",
        "term",
    )


def _stage_with_weighting(entries: DataFrame) -> tuple[StagedTable, ScoringParams]:
    staged = stage_in_chunks(
        entries,
        max_postings_per_task(),
        documents=F.count_if(is_document_entry()),
        average_length=F.coalesce(
            F.avg(F.when(is_document_entry(), F.col("dl"))), F.lit(0.0)
        ),
        terms=F.approx_count_distinct("term", 0.2),
    )
    return staged, ScoringParams(
        staged.measures["documents"], staged.measures["average_length"]
    )


def _compute_term_statistics(entries: DataFrame) -> DataFrame:
    aggregations = (
        F.count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        F.max("tf").alias("max_tf"),
    )
    return entries.groupBy("term").agg(*aggregations)
