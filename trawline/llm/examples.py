"""Bounded samples of labelled training data, and holdout folds for model evaluation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trawline.llm.texts import (
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    normalize_letters,
    concat_ranges,
    whole_text,
)
from trawline.plans.staging import stage, stage_counted

MAX_EXAMPLES = 50_000
# Each example is sketched by its smallest shingle hashes (bottom-k MinHash), most of which near-duplicates share.
PHRASE_WORDS = 5
PHRASES_PER_EXAMPLE = 8


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the decimal `doc_id` modulo `folds` is `fold`. Other tools can reproduce this split."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def bounded_sample(df: DataFrame, row_count: int, max_rows: int, by: str) -> DataFrame:
    """Sample the `max_rows` rows with the smallest hash of `by` from a DataFrame of `row_count` rows.

    Rows are prefiltered so that only slightly more than `max_rows` are shuffled.
    """
    prefiltered = df.where(uniform(by) * row_count < 1.2 * max_rows + 100)
    return prefiltered.orderBy(uniform(by), by).limit(max_rows)


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` distinct texts, each with its minimum `doc_id` and a boolean `label`.

    `labels` must have `doc_id` and the column named by `label_col`. Null labels and labels with no matching document
    are ignored. A text with conflicting labels is treated as positive.
    """
    non_null_labels = labels.select(
        "doc_id", F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    matched_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs, "doc_id", "left_semi")
    )
    staged_labels = stage_counted(matched_labels)
    sampled_labels = stage(
        bounded_sample(staged_labels.rows, staged_labels.count, max_examples, "doc_id")
    )
    by_text = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(whole_text("text").alias("text"))
    )
    deduplicated = stage_counted(
        by_text.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    if deduplicated.count <= max_examples:
        return deduplicated.rows
    # Some ids map to multiple texts, so sample again to stay within the limit.
    return stage(
        bounded_sample(deduplicated.rows, deduplicated.count, max_examples, "text")
    )


def _min_phrase_hashes(texts: pa.Array) -> pa.Array:
    hashes, shingle_counts = TokenizedTexts.of(
        normalize_letters(texts)
    ).distinct_shingles(PHRASE_WORDS)
    sketch_sizes = np.minimum(shingle_counts, PHRASES_PER_EXAMPLE)
    min_hashes = hashes[
        concat_ranges(lengths_to_offsets(shingle_counts)[:-1], sketch_sizes)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(sketch_sizes).astype(np.int32), min_hashes.view(np.int64)
    )


def with_is_original(examples: DataFrame) -> DataFrame:
    """Add an `is_original` column to the output of `labelled_texts`, set to false for near-duplicates.

    An example is a near-duplicate if most of its sketch hashes occur in examples with the same label and a lower id.
    Near-duplicates are not independent samples: counting each one makes every word in their text look predictive.
    At most one id per example is broadcast.
    """
    sketches = examples.select(
        "doc_id",
        "label",
        map_texts(_min_phrase_hashes, "array<bigint>", "text").alias("phrases"),
    )
    doc_info = F.struct("doc_id", F.size("phrases").alias("phrases"))
    exploded = sketches.select(
        "label", doc_info.alias("holder"), F.explode_outer("phrases").alias("phrase")
    )
    by_first_doc = (
        exploded.groupBy("label", "phrase")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder.doc_id")
    )
    flags = stage(
        by_first_doc.agg(
            (2 * F.count("*") >= F.max("holder.phrases")).alias("is_original")
        )
    )
    return examples.join(F.broadcast(flags), "doc_id", "left").fillna(
        {"is_original": False}
    )
