"""Search-optimized postings storage, partitioned by term and ordered by impact within each term.

A rare term is stored in a single bucket that contains only rare terms. A frequent term is salted by document into
*runs* of bounded size in different buckets, so no single task holds its whole posting list. In both cases the
addresses are derived from the term and its document frequency, so a search reads only the matching buckets and pages.

Each posting stores its 1-based rank within its run (`place`) and an upper bound on the impact of itself and all
lower-ranked postings (`bound`). A term's top postings and bounds can therefore be read without scanning the rest.
"""

import math
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trawline.functions.relevance import ScoringParams, quantize_score
from trawline.plans import seeks
from trawline.plans.joins import prefilter
from trawline.plans.staging import CountedRows, read_in_chunks

# Each bucket is written by one task, which holds it in two sorts at once, at roughly 300 bytes of memory per posting.
POSTINGS_PER_BUCKET = 2**20
# Runs are hash-partitioned, so bucket sizes are balanced only if each bucket receives many runs.
POSTINGS_PER_RUN = POSTINGS_PER_BUCKET // 16
# A small index still gets one bucket per core, down to this minimum bucket size.
MIN_POSTINGS_PER_BUCKET = 50_000
# Terms above this document frequency are frequent. They are broadcast, so the threshold is raised to cap their number.
RARE_DF = 100
MAX_FREQUENT_TERMS = 500_000


def max_postings_per_task() -> int:
    """Return the maximum postings per map task. A shuffle to many buckets buffers them all in memory."""
    return 2 * POSTINGS_PER_BUCKET


@dataclass(frozen=True)
class TermBuckets:
    """The assignment of terms to buckets. Rare terms use the lower bucket numbers."""

    count: int
    rare_df: int
    run_length: int

    @classmethod
    def for_postings(
        cls, num_postings: int, cores: int, count: int | None = None
    ) -> Self:
        default_count = max(
            2 * math.ceil(num_postings / POSTINGS_PER_BUCKET),
            min(cores, num_postings // MIN_POSTINGS_PER_BUCKET),
        )
        return cls(
            max(count or default_count, 2),
            max(RARE_DF, num_postings // MAX_FREQUENT_TERMS),
            POSTINGS_PER_RUN,
        )

    def is_frequent(self) -> Column:
        return F.col("df") > self.rare_df

    def runs(self) -> Column:
        num_runs = F.least(
            F.ceil(F.col("df") / self.run_length), F.lit(self.count - self.count // 2)
        )
        return F.when(self.is_frequent(), num_runs).otherwise(1)

    def address(self, run: Column) -> Column:
        """Return the storage address of one run of a `term`. `df` may be null for rare terms."""
        term_hash = F.xxhash64("term")
        num_rare = self.count // 2
        frequent_bucket = num_rare + (
            F.pmod(term_hash, F.lit(self.count - num_rare)) + run
        ) % (self.count - num_rare)
        bucket = F.when(self.is_frequent(), frequent_bucket).otherwise(
            F.pmod(term_hash, F.lit(num_rare))
        )
        return seeks.address(bucket, F.shiftrightunsigned(term_hash, 32))


@dataclass(frozen=True)
class RankedPostings:
    """Stored postings with their term's `df`, plus the rank (`place`) and impact `bound` computed from `weighting`."""

    rows: DataFrame
    weighting: ScoringParams
    buckets: TermBuckets
    pages: int
    folder: str

    @classmethod
    def write(
        cls,
        postings: CountedRows,
        term_stats_df: DataFrame,
        weighting: ScoringParams,
        folder: str,
        shards: int | None = None,
    ) -> Self:
        """Bucket, rank and write postings in one shuffle. `term_stats_df` must provide the `df` of every term."""
        spark = term_stats_df.sparkSession
        rows_per_page = seeks.rows_per_page()
        buckets = TermBuckets.for_postings(
            postings.count, spark.sparkContext.defaultParallelism, shards
        )
        frequent_terms_df = F.broadcast(
            term_stats_df.where(buckets.is_frequent()).select("term", "df")
        )
        address = buckets.address(F.pmod(F.xxhash64("doc"), buckets.runs()))
        postings_df = read_in_chunks(postings, max_postings_per_task())
        bucketed_df = seeks.with_bucket(
            postings_df.join(frequent_terms_df, "term", "left").select("*", address)
        )

        run_window = Window.partitionBy("bucket", "address", "term")
        impact_asc_window = run_window.orderBy("_step", F.desc("doc")).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        rank = F.col("_length") - F.row_number().over(impact_asc_window) + 1
        ranked_df = (
            bucketed_df.repartitionById(buckets.count, "bucket")
            .withColumn(
                "_length",
                F.count("*").over(Window.partitionBy("address", "bucket", "term")),
            )
            .withColumn("df", F.coalesce("df", "_length"))
            .withColumn("_impact", weighting.impact(weighting.idf()))
            .withColumn("_step", quantize_score(F.col("_impact")))
            .withColumns(
                {
                    "place": rank.cast("int"),
                    "bound": F.max("_impact").over(impact_asc_window),
                }
            )
            .drop("_length", "_impact", "_step")
        )
        ranked_df.write.options(
            **seeks.seek_write_options("address", rows_per_page)
        ).parquet(folder, partitionBy="bucket")
        stored_df = spark.read.schema(ranked_df.schema).parquet(folder)
        return cls(
            stored_df, weighting, buckets, postings.count // rows_per_page, folder
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str, described: dict) -> Self:
        postings_df = spark.read.schema(
            StructType.fromJson(described["schema"])
        ).parquet(folder)
        weighting = ScoringParams(**described["weighting"])
        buckets = TermBuckets(**described["buckets"])
        return cls(postings_df, weighting, buckets, described["pages"], folder)

    def in_session(self, spark: SparkSession) -> Self:
        """Return these postings bound to `spark`, so that queries run with that session's configuration."""
        if spark is self.rows.sparkSession:
            return self
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self.folder)
        )

    def describe(self) -> dict:
        """Return the metadata that `open` needs to load these postings."""
        parameters = {
            "weighting": asdict(self.weighting),
            "buckets": asdict(self.buckets),
            "pages": self.pages,
        }
        return parameters | {"schema": self.rows.schema.jsonValue()}

    def unranked(self) -> DataFrame:
        """Return the postings without the columns added by `write`."""
        return self.rows.drop("df", "address", "bucket", "place", "bound")

    def of(self, terms: CountedRows) -> DataFrame:
        """Return the postings for the given distinct terms.

        `terms` must have a `df` column and may have a `highest_df` metric. Its count is treated as an upper bound.
        """
        if (
            terms.measures.get("highest_df") or 0
        ) > self.buckets.rare_df and self._is_everywhere(terms.count):
            return prefilter(self.rows, terms, "term")
        runs_df = terms.rows.withColumn(
            "_run", F.explode(F.sequence(F.lit(0), self.buckets.runs() - 1))
        )
        addresses_df = runs_df.select(self.buckets.address(F.col("_run")))
        return prefilter(
            seeks.read_by_address(self.rows, self.pages, addresses_df, terms.count),
            terms,
            "term",
        )

    def _is_everywhere(self, terms: int) -> bool:
        """Return whether looking up this many terms is expected to read most pages and all buckets."""
        return terms > max(self.pages, 16 * self.buckets.count)
