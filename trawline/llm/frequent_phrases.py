"""All phrases that occur often enough in a language, by the two passes of Savasere, Omiecinski and Navathe (1995).

The documents are dealt into shards. A phrase that is frequent in the corpus must reach, in at least one shard, that
shard's share of the support. The first pass therefore mines each shard completely at its lowered support, and the
second counts the union of what they found exactly, in all shards.

The support is a fixed count. With more shards than that, every local support would be 1 and the first pass would
rule nothing out. So the shards stay few however large the corpus is, and many tasks mine each: a shard is divided into
buckets of bounded size by a hash of the phrase. Equal phrases are combined before they travel and again as they arrive,
so a very common word or passage takes no more room than any other.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trawline.llm.phrase_parcels import (
    PhraseCounter,
    compress_lines,
    build_phrase_batches,
    decompress_lines,
)
from trawline.llm.texts import whole_text
from trawline.plans.staging import stage
from trawline.session import get_shuffle_partitions

UNKNOWN_LANGUAGE = "und"
SHARDS = 3
# The text whose phrases fill one bucket of a shard.
BUCKET_BYTES = 2**22

_CELL_KEYS = "shard", "bucket"
_PHRASE_BATCH_SCHEMA = "bucket bigint, lines binary, counts binary, shard int"


def frequent_phrases(
    docs: DataFrame, min_count: int, max_words: int, shards: int = SHARDS
) -> DataFrame:
    """Each `lang` and `phrase` of up to `max_words` words whose `count` is at least `min_count`, as a stored table.

    `words` is the length of the phrase. The empty phrase is counted once for each word of its language. A to Z are
    lower-cased, occurrences may overlap, every row counts however often it is repeated, and a null `lang` is `und`.
    The result does not depend on the number of `shards`.
    """
    if min(min_count, max_words, shards) < 1:
        raise ValueError("min_count, max_words and shards must be positive")
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"),
        F.hex(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE))).alias("lang"),
        whole_text("text").alias("text"),
    )
    sizes = dict(
        texts.groupBy("shard").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    supports = local_support_thresholds(sizes, min_count)
    tasks = get_shuffle_partitions(docs.sparkSession)
    cores = docs.sparkSession.sparkContext.defaultParallelism
    buckets = max(math.ceil(max(sizes.values(), default=1) / BUCKET_BYTES), cores)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in pc.unique(batch["shard"]):
                for some in build_phrase_batches(
                    batch.filter(pc.field("shard") == shard), max_words, buckets
                ):
                    yield some.append_column("shard", pa.repeat(shard, len(some)))

    def mine(
        cell: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (shard, bucket), tally = (key.as_py() for key in cell), PhraseCounter()
        for batch in batches:
            tally.add(batch)
        lines, counts = tally.totals()
        yield pa.record_batch(
            {
                "bucket": [bucket],
                "lines": [compress_lines(lines.filter(counts >= supports[shard]))],
            }
        )

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, candidates = PhraseCounter(), []
        for batch in batches:
            tally.add(batch.filter(batch["counts"].is_valid()))
            candidates.append(
                decompress_lines(batch["lines"].filter(batch["counts"].is_null()))
            )
        lines, counts = tally.totals()
        counted = pa.record_batch({"line": lines.cast(pa.binary()), "count": counts})
        yield counted.filter(pc.is_in(lines, pa.concat_arrays(candidates)))

    # Both passes lie in one plan and are partitioned alike, so that they read the same shuffle of the parcels.
    parcels = texts.mapInArrow(pack, _PHRASE_BATCH_SCHEMA).repartition(
        tasks, *_CELL_KEYS
    )
    found = parcels.groupBy(*_CELL_KEYS).applyInArrow(
        mine, "bucket bigint, lines binary"
    )
    everywhere = found.withColumn(
        "shard", F.explode_outer(F.lit(list(range(shards))))
    ).repartition(tasks, *_CELL_KEYS)
    both = parcels.unionByName(everywhere, allowMissingColumns=True)
    counted = both.groupBy(*_CELL_KEYS).applyInArrow(
        recount, "line binary, count bigint"
    )
    totals = (
        counted.groupBy("line")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") >= min_count)
    )
    parts = F.split(F.replace(F.col("line").cast("string"), F.lit("\n")), " ")
    return stage(
        totals.select(
            F.unhex(parts[0]).cast("string").alias("lang"),
            F.array_join(F.slice(parts, 2, max_words), " ").alias("phrase"),
            (F.size(parts) - 1).alias("words"),
            "count",
        )
    )


def local_support_thresholds(sizes: dict[int, int], min_count: int) -> dict[int, int]:
    """Each shard's share of the support, rounded up. Counts that all stay below these add up to less than the whole."""
    return {
        shard: -(-min_count * size // sum(sizes.values()))
        for shard, size in sizes.items()
    }
